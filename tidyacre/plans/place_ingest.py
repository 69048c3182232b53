"""Parse raw lines of the places CSV into typed records and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, get, lit, posexplode, when

from tidyacre.functions.csv_fields import (
    is_integer,
    is_decimal,
    null_if_missing,
    split_fields,
)
from tidyacre.jobs import job
from tidyacre.operators.relational import column_name
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import DOUBLE, PLACE_LINES, PLACES
from tidyacre.sources.sinks import write_tables
from tidyacre.sources.workspace import materialise, output_folder

HEADER = "Name,Latitude,Longitude,Language"
COORDINATE_COLUMNS = PLACES.columns_of(DOUBLE)
OK = "ok"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
SKIPPED = "skipped"


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's `status` and its four fields as strings. Headers and blanks are `skipped`."""
    line = col("raw_line")
    # Wrap the split in a generator so it runs once per line. As a plain column, the optimizer would
    # inline it into every downstream filter on a field or on the status.
    split_expr = explode(array(split_fields(line, len(PLACES.columns))))
    fields = {
        name: null_if_missing(get("fields", position), PLACES.missing)
        for position, name in enumerate(PLACES.columns)
    }
    status = when(line.isNull() | line.isin("", HEADER), SKIPPED)
    status = status.when(col("fields").isNull(), BAD_SHAPE)
    for name in COORDINATE_COLUMNS:
        status = status.when(~is_decimal(col(name)), BAD_NUMBER)
    return (
        lines_df.withColumn("fields", split_expr)
        .withColumns(fields)
        .select(*lines_df.columns, status.otherwise(OK).alias("status"), *fields)
    )


def get_valid_records(classified_df: DataFrame) -> DataFrame:
    """Return the `ok` lines as typed place records, with their `line_no`."""
    valid_df = classified_df.filter(col("status") == OK).select(
        "line_no", *PLACES.columns
    )
    return valid_df.withColumns(
        {name: col(name).try_cast("double") for name in COORDINATE_COLUMNS}
    )


def get_malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    malformed_df = classified_df.filter(col("status").isin(BAD_SHAPE, BAD_NUMBER))
    return malformed_df.select("line_no", "raw_line", "status")


@job
def place_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write valid records to `<output>/places` and malformed lines to `<output>/quarantine`.

    A line is `bad_shape` unless it has four well-formed fields, and `bad_number` if a coordinate is
    not a plain decimal. Returns every line except headers and blanks, with its status.
    """
    lines_df = classify_lines(PLACE_LINES.read(spark, source))
    # Materialise so both tables share one parse. Only malformed lines still need their raw text.
    lines_df = materialise(
        lines_df.withColumn("raw_line", when(lines_df.status != OK, lines_df.raw_line))
    )
    tables = {
        "places": get_valid_records(lines_df),
        "quarantine": get_malformed_lines(lines_df),
    }
    written_tables = write_tables(
        tables, output_folder(spark, output, "place_csv_ingest")
    )
    valid_df = written_tables["places"].select(
        "line_no", lit(OK).alias("status"), *PLACES.columns
    )
    return valid_df.unionByName(
        written_tables["quarantine"].drop("raw_line"), allowMissingColumns=True
    )


@job
def place_csv_type_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each column's type from all its values, with and without the `bad_number` lines.

    One row per column and line set (`accepted` or `well_shaped`). Shows how a single invalid value
    would cause a coordinate column to be inferred as a string.
    """
    fields_df = (
        classify_lines(PLACE_LINES.read(spark, source))
        .filter(col("status").isin(OK, BAD_NUMBER))
        .select(
            "status", posexplode(array(*PLACES.columns)).alias("column_no", "field")
        )
    )
    field = col("field")
    field_type = (
        when(field.isNull(), "missing")
        .when(is_integer(field), "integer")
        .when(is_decimal(field), "decimal")
        .otherwise("text")
    )
    counts_df = fields_df.groupBy(
        "status", "column_no", field_type.alias("kind")
    ).count()
    zero_count_rows = (
        (OK, position, "missing", 0) for position in range(len(PLACES.columns))
    )
    line_sets = when(col("status") == OK, lit(["accepted", "well_shaped"]))
    type_totals = {
        f"n_{name}": F.sum(when(col("kind") == name, col("count")).otherwise(0))
        for name in ("missing", "integer", "decimal", "text")
    }
    inferred_type = expr(
        "CASE WHEN n_text > 0 OR n_integer + n_decimal = 0 THEN 'string' "
        "WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type"
    )
    return (
        counts_df.union(create_local_df(spark, zero_count_rows, counts_df.schema))
        .withColumn("line_set", explode(line_sets.otherwise(lit(["well_shaped"]))))
        .groupBy("line_set", "column_no")
        .agg(*(total.alias(name) for name, total in type_totals.items()))
        .select("line_set", column_name(PLACES.columns), *type_totals, inferred_type)
    )
