"""CSV I/O: a lossless round-trip writer and reader, plus a reader for external files."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidyacre.functions.columns import as_column, quote
from tidyacre.functions.csv_fields import MISSING_TOKENS, null_if_missing
from tidyacre.functions.missing import nan_to_null
from tidyacre.operators.relational import cast_columns, require_columns, select_columns
from tidyacre.session import run_concurrently
from tidyacre.sources.files import Files, escape_glob
from tidyacre.sources.sinks import safe_overwrite_writer

# Multiline CSV files are not splittable across tasks, so keep them small.
ROWS_PER_FILE = 500_000

_PLACEHOLDER_COLUMN = "_empty"
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # By default this is the NUL character, which the parser then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_ROUND_TRIP_CSV_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_NUMBER_PATTERN = (
    "(?i)^ *[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?|inf(inity)?) *$"
)
# SQL predicates that check whether a string parses as each type, narrowest type first.
_TYPE_PREDICATES = {
    "bigint": "try_cast({0} AS BIGINT) IS NOT NULL",
    "double": f"{{0}} RLIKE '{_NUMBER_PATTERN}'",
    "boolean": "lower({0}) IN ('true', 'false')",
}


def write_csv(df: DataFrame, path: str, keep_empty_text: bool = False) -> None:
    """Overwrite the directory at `path` with UTF-8 CSV files, each with a header.

    Nulls and empty strings are written as empty fields. With `keep_empty_text`, empty strings are
    quoted so that `read_written_csv` can distinguish them from nulls. A single-column DataFrame
    gets an empty placeholder column, as its nulls would otherwise be blank lines that readers skip.
    """
    if len(df.columns) == 1:
        df = df.withColumn(_PLACEHOLDER_COLUMN, lit(None).cast("string"))
    safe_overwrite_writer(nan_to_null(df), path).options(
        **_ROUND_TRIP_CSV_OPTIONS,
        emptyValue='""' if keep_empty_text else "",
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output, preserving strings such as `NA` and failing on malformed records."""
    # Spark reads unquoted empty fields as `nullValue`, which by default also matches quoted ones.
    # A sentinel that never occurs in the data keeps nulls and empty strings distinct.
    null_sentinel = uuid.uuid4().hex
    file_schema = (
        StructType(list(schema)).add(_PLACEHOLDER_COLUMN, "string")
        if len(schema) == 1
        else schema
    )
    return (
        spark.read.schema(file_schema)
        .options(
            **_ROUND_TRIP_CSV_OPTIONS,
            multiLine=True,
            mode="FAILFAST",
            nullValue=null_sentinel,
        )
        .csv(path)
        .drop(_PLACEHOLDER_COLUMN)
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    null_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV files with a header, treating any of `null_tokens` as null.

    Schema columns are matched to the header by name, ignoring order and case; `aliases` maps
    alternative header names to column names. Missing columns and inconsistent headers across files
    raise an error. Without a schema, an extra pass infers the narrowest type for each column.
    Enable `multiline` only when fields contain line breaks, since each file is then read by a
    single task.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    ).csv(path)
    if schema:
        column_mapping = {name: name for name in schema.names} | dict(aliases or {})
        column_mapping = {
            header.lower(): name for header, name in column_mapping.items()
        }
        raw_df = raw_df.toDF(
            *(
                column_mapping.get(header.strip().lower(), header)
                for header in raw_df.columns
            )
        )
        first_path = path if isinstance(path, str) else path[0]
        require_columns(
            raw_df.columns, schema.names, f"the header of {first_path} lacks columns"
        )
        raw_df = select_columns(raw_df, schema.names)
    types = {field.name: field.dataType.simpleString() for field in schema or ()}
    # A token such as NA can be a valid string, but never a valid number or date.
    tokens_by_column = {
        name: (*null_tokens, *MISSING_TOKENS)
        for name in types
        if types[name] != "string"
    }
    string_df = raw_df.select(
        *(
            null_if_missing(as_column(c), tokens_by_column.get(c, null_tokens)).alias(c)
            for c in raw_df.columns
        )
    )
    return nan_to_null(cast_columns(string_df, types or infer_types(string_df)))


def group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files at `path` by header, so each group can be read with one `read_csv` call.

    Only the first line of each file is read. Empty files are skipped.
    """
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    fs = Files(spark)
    headers = run_concurrently(spark, *(partial(fs.first_line, file) for file in paths))
    files_by_header = defaultdict(list)
    for header, file in zip(headers, paths):
        if header is not None:
            files_by_header[header].append(escape_glob(file))
    return list(files_by_header.values())


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits each string column. All-null columns stay `string`."""
    type_exprs = []
    for name in map(quote, df.columns):
        when_clauses = " ".join(
            f"WHEN count_if({predicate.format(name)}) THEN '{dtype}'"
            for dtype, predicate in _TYPE_PREDICATES.items()
        )
        type_exprs.append(
            f"CASE count({name}) WHEN 0 THEN 'string' {when_clauses} ELSE 'string' END"
        )
    return dict(zip(df.columns, df.selectExpr(*type_exprs).first()))
