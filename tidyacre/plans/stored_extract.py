"""A persisted property extract, updated incrementally by merging batches of sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidyacre.jobs import job
from tidyacre.operators.joins import lookup_join
from tidyacre.operators.latest import rows_at_latest_date
from tidyacre.operators.relational import drop_null_rows, group_max
from tidyacre.plans.acquisition import ExtractBuilder, filter_by_cutoff_date
from tidyacre.sources.catalog import SALES
from tidyacre.sources.stored_table import DEFAULT_NUM_BUCKETS, VersionedTable
from tidyacre.sources.workspace import output_folder, materialize_summary


class IncrementalExtract:
    """The extract of all sales merged so far. Merges are idempotent and order-independent.

    Homes last sold after the cutoff date are filtered out on read. Their rows remain in the table
    so that a late-arriving older sale cannot make them reappear.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        path: str,
        buckets: int = DEFAULT_NUM_BUCKETS,
    ) -> None:
        self._homes = ExtractBuilder(spark, source)
        self.table = VersionedTable(spark, path, ["parcelid", "row_key"], buckets)

    def read(self) -> DataFrame:
        return filter_by_cutoff_date(self.table.read())

    def merge(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert incoming sales that are the latest for their parcel and delete superseded rows.

        Only three columns are read from the affected buckets of the table, only the rows of parcels
        in the batch are shuffled, and only changes are written.
        """
        if not self.table.exists():
            self.table.replace(self._homes.with_latest_sales(batch_df), batch_id)
            return
        sale_columns = ["row_key", "parcelid", "transactiondate"]
        existing_sales = self.table.read(get_distinct_parcels(batch_df)).select(
            *sale_columns
        )
        combined_sales = batch_df.select(*sale_columns).union(existing_sales)
        latest_dates = materialize_summary(
            group_max(combined_sales, "parcelid", "transactiondate")
        )
        homes = lookup_join(
            self._homes.parcels, latest_dates, ["parcelid"], "parcelid", "inner"
        )
        latest_sales = rows_at_latest_date(
            batch_df, [homes], "parcelid", "transactiondate", "row_key"
        )
        superseded_sales = lookup_join(
            existing_sales, latest_dates, ["parcelid"], "row_key", "inner"
        ).filter("transactiondate < max_transactiondate")
        self.table.merge(
            self._homes.as_extract(latest_sales), superseded_sales, batch_id
        )


def get_distinct_parcels(sales: DataFrame) -> DataFrame:
    """Return the distinct non-null parcel IDs, materialised so that their size is known."""
    return materialize_summary(drop_null_rows(sales.select("parcelid")).distinct())


def diff_extracts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two versions of the extract, labelling each sale `inserted`, `deleted` or `kept`."""
    sale_columns = ["row_key", "parcelid", "transactiondate", "logerror"]
    tagged_df = before_df.select(*sale_columns, lit(-1).alias("side")).union(
        after_df.select(*sale_columns, lit(1))
    )
    net_change = F.sum("side")
    change_kind = (
        when(net_change < 0, "deleted")
        .when(net_change > 0, "inserted")
        .otherwise("kept")
    )
    changes = tagged_df.groupBy(*sale_columns).agg(change_kind.alias("change_kind"))
    return changes.select("row_key", "change_kind", *sale_columns[1:])


@job
def property_extract_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: date = date(2017, 10, 1),
    buckets: int = DEFAULT_NUM_BUCKETS,
) -> DataFrame:
    """Merge sales dated on or after `since` into `<output>/extract` and return the diff.

    If the extract does not exist yet, it is first initialised from the sales before that date.
    """
    output_dir = output_folder(spark, output, "property_extract_merge")
    extract = IncrementalExtract(spark, source, f"{output_dir}/extract", buckets)
    sales = SALES.read(spark, source)
    if not extract.table.exists():
        extract.merge(sales.filter(col("transactiondate") < since))
    before_df = extract.read()
    extract.merge(sales.filter(col("transactiondate") >= since))
    return diff_extracts(before_df, extract.read())
