"""Each key's latest rows.

A ranking window would gather all the rows of a key in one task. These operators aggregate first,
which shrinks a hot key before the shuffle, and join the result back where rows are needed.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by

from tidyacre.operators.joins import join_many_to_one
from tidyacre.operators.relational import drop_null_rows, group_max
from tidyacre.sources.workspace import materialise


def latest_per_key(
    df: DataFrame,
    key: str,
    date: str,
    row_id: str,
    attach: Sequence[DataFrame] = (),
    until: datetime.date | None = None,
) -> DataFrame:
    """Every row at its key's greatest date, ties included, with that date as `max_<date>`.

    Rows without a key or a date go, and so do keys whose greatest date is after `until`. The tables
    in `attach`, with one row per key, are inner-joined in the same shuffle. `df` is scanned twice:
    the aggregate that finds the dates also finds the hot keys.
    """
    dated = drop_null_rows(df, [key, date])
    maxima = materialise(group_max(dated, key, date, count_as="n_rows"))
    counts = maxima.select(key, "n_rows")
    maxima = maxima.drop("n_rows")
    if until is not None:
        dated = dated.filter(col(date) <= until)
        maxima = maxima.filter(col(f"max_{date}") <= until)
    return rows_at_latest_date(dated, [maxima, *attach], key, date, row_id, counts)


def latest_with_counts(df: DataFrame, key: str, date: str, row_id: str) -> DataFrame:
    """The rows of `latest_per_key`, each with the columns of its key's `summarise_latest`."""
    dated = drop_null_rows(df, [key, date])
    summary = materialise(summarise_latest(dated, key, date))
    return rows_at_latest_date(
        dated, [summary], key, date, row_id, summary.select(key, "n_rows")
    )


def summarise_latest(
    df: DataFrame, key: str, date: str, earlier: DataFrame | None = None
) -> DataFrame:
    """Per key, null included: `max_<date>`, `n_rows`, `n_dated` and `n_latest`.

    The counts are of all rows, of those with a date, and of those at the greatest date. `earlier`,
    a summary of other rows, is folded in.
    """
    latest = f"max_{date}"
    has_date = col(date).isNotNull().cast("long")
    rows = df.select(
        key,
        col(date).alias(latest),
        lit(1).cast("long").alias("n_rows"),
        has_date.alias("n_dated"),
        has_date.alias("n_latest"),
    )
    if earlier is not None:
        rows = rows.unionByName(earlier)
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_dated")]
    per_day = rows.groupBy(key, latest).agg(
        *totals, F.sum("n_latest").alias("n_latest")
    )
    on_last_day = coalesce(max_by("n_latest", latest), lit(0)).alias("n_latest")
    return per_day.groupBy(key).agg(F.max(latest).alias(latest), *totals, on_last_day)


def rows_at_latest_date(
    dated: DataFrame,
    per_key: Sequence[DataFrame],
    key: str,
    date: str,
    row_id: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner-join tables with one row per key, and keep the rows at the `max_<date>` one gives."""
    joined = join_many_to_one(dated, per_key, [key], row_id, key_counts=key_counts)
    # An equality would become a second join key, and each attached table a shuffle of its own.
    return joined.filter(col(date) >= col(f"max_{date}"))
