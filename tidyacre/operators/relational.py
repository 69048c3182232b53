"""Projections and simple aggregations whose semantics differ from the Spark built-ins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tidyacre.functions.casting import strict_cast
from tidyacre.functions.columns import as_column, quote
from tidyacre.functions.missing import nan_to_null


def require_columns(
    available: Sequence[str], required: Iterable[str], message: str
) -> None:
    """Raise a KeyError listing any required columns that are missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise KeyError(f"{message}: {', '.join(missing)}")


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by exact name, quoting the names to allow special characters."""
    return df.selectExpr(*map(quote, columns))


def add_missing_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each column in `dtypes` that is missing from `df`."""
    existing = set(df.columns)
    return df.withColumns(
        {c: lit(None).cast(t) for c, t in dtypes.items() if c not in existing}
    )


def conform_to_schema(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in `dtypes`, adding missing ones as nulls.

    This keeps the output schema stable regardless of which columns were pruned.
    """
    return select_columns(add_missing_columns(df, dtypes), dtypes)


def columns_at(df: DataFrame, selector: slice | Sequence[bool]) -> list[str]:
    """Return the column names selected by a slice or a boolean mask with one flag per column."""
    if isinstance(selector, slice):
        return df.columns[selector]
    if len(selector) != len(df.columns):
        raise ValueError(f"{len(selector)} flags cannot mask {len(df.columns)} columns")
    return list(compress(df.columns, selector))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop columns. Unlike `DataFrame.drop`, this raises if a column does not exist."""
    require_columns(df.columns, columns, "cannot drop unknown columns")
    return df.drop(*columns)


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so two columns can swap names. Unknown names are ignored."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Deduplicate columns by name, keeping the first occurrence even if their values differ."""
    names = df.columns
    positional_df = df.toDF(*(f"_{position}" for position in range(len(names))))
    return positional_df.selectExpr(
        *(f"_{names.index(name)} AS {quote(name)}" for name in dict.fromkeys(names))
    )


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Integer casts truncate; values that do not fit raise."""
    require_columns(df.columns, dtypes, "cannot cast unknown columns")
    casts = {name: strict_cast(name, dtype) for name, dtype in dtypes.items()}
    return nan_to_null(df, dtypes).withColumns(casts)


def head(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first `limit` rows in the given order, with a 1-based `row_no`.

    Each task keeps only its top rows, which avoids a full sort.
    """
    fields = [*order_by, *(name for name in df.columns if name not in order_by)]
    top_df = df.orderBy(*map(as_column, order_by)).limit(limit)
    sorted_rows = sort_array(collect_list(struct(*map(as_column, fields))))
    return top_df.select(posexplode(sorted_rows).alias("position", "row")).selectExpr(
        "position + 1 AS row_no", *(f"row.{quote(name)}" for name in df.columns)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (default: all)."""
    return df.na.drop(
        subset=[quote(name) for name in (df.columns if columns is None else columns)]
    )


def group_max(
    df: DataFrame, key: str, column: str, count_as: str | None = None
) -> DataFrame:
    """Compute `max_<column>` per non-null key, with an optional row count named `count_as`."""
    grouped = nan_to_null(drop_null_rows(df, [key]), [column]).groupBy(as_column(key))
    count_exprs = [count("*").alias(count_as)] if count_as else []
    return grouped.agg(F.max(as_column(column)).alias(f"max_{column}"), *count_exprs)


def group_mean(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute the mean of each column per non-null key, keeping the original column names."""
    valid_df = nan_to_null(drop_null_rows(df, [key]), columns)
    return valid_df.groupBy(as_column(key)).agg(
        *(avg(as_column(c)).alias(c) for c in columns)
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str,
    keep: Sequence[str] = (),
    placeholders: bool = False,
) -> DataFrame:
    """Unpivot columns into `(keep..., column_no, value)` rows, dropping null and NaN values.

    This lets one aggregation cover all the columns in a single scan. Columns are identified by
    their list index, which is cheaper to group by than a name; `column_name` maps it back.
    `placeholders` adds one null row per column, so a column without values still forms a group.
    """
    casts_sql = ", ".join(f"CAST({quote(name)} AS {dtype})" for name in columns)
    long_df = (
        nan_to_null(select_columns(df, dict.fromkeys([*keep, *columns])))
        .selectExpr(
            *map(quote, keep), f"posexplode(array({casts_sql})) AS (column_no, value)"
        )
        .filter("value IS NOT NULL")
    )
    if not placeholders:
        return long_df
    index_df = df.sparkSession.range(0, len(columns), numPartitions=1)
    return long_df.unionByName(
        index_df.selectExpr("int(id) AS column_no"), allowMissingColumns=True
    )


def column_name(columns: Sequence[str], alias: str = "column_name") -> Column:
    """Map the `column_no` produced by `unpivot_columns` back to the column name."""
    return get(lit(list(columns)), "column_no").alias(alias)
