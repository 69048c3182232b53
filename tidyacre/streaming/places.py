"""Streaming jobs for place data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyacre.jobs import job
from tidyacre.operators.clustering.kmeans import point_table
from tidyacre.operators.clustering.seeding import Seeds, KMeansSettings, seed_centres
from tidyacre.plans.place_ingest import (
    COORDINATE_COLUMNS,
    OK,
    get_malformed_lines,
    classify_lines,
    get_valid_records,
)
from tidyacre.session import create_local_df
from tidyacre.sources.catalog import PLACE_LINES, PLACES
from tidyacre.sources.stored_table import VersionedTable
from tidyacre.sources.workspace import cached, output_folder
from tidyacre.streaming.batches import append_batch, process_batches_into, last_batch

MAX_COST_RATIO = 1.25

_CENTRES_SCHEMA = (
    "cluster_id INT, n_points BIGINT, centre_latitude DOUBLE, centre_longitude DOUBLE"
)


@job
def stream_place_csv_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append lines to `<output>/places` or `<output>/quarantine` and maintain totals by status.

    Lines are validated as in `place_csv_ingest`. The totals also include header and blank lines
    under the `skipped` status.
    """
    folder = output_folder(spark, output, "stream_place_csv_ingest")
    totals_table = VersionedTable(spark, f"{folder}/totals")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(classify_lines(batch_df)) as lines_df:
            tables = {
                "places": get_valid_records(lines_df),
                "quarantine": get_malformed_lines(lines_df),
            }
            append_batch(tables, folder, batch_id)
            previous_totals_df = totals_table.read() if totals_table.exists() else None
            totals_table.replace(
                _aggregate_status_totals(lines_df, previous_totals_df), batch_id
            )

    last_batch_ids = {
        p: last_batch(spark, p) for p in (f"{folder}/places", f"{folder}/quarantine")
    }
    process_batches_into(
        totals_table,
        PLACE_LINES.stream(spark, source, files_per_batch),
        ingest_batch,
        last_batch_ids,
    )
    return totals_table.read()


def _aggregate_status_totals(
    lines_df: DataFrame, previous_totals_df: DataFrame | None
) -> DataFrame:
    counts_df = lines_df.selectExpr(
        "status",
        "1L AS n_lines",
        f"bigint(status = '{OK}' AND latitude IS NOT NULL AND longitude IS NOT NULL) AS n_located",
        "line_no AS first_line_no",
        "line_no AS last_line_no",
    )
    if previous_totals_df is not None:
        counts_df = counts_df.unionByName(previous_totals_df)
    return counts_df.groupBy("status").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_located").alias("n_located"),
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
    )


@job
def stream_place_clusters(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    k: int = 3,
    max_cells: int = KMeansSettings.max_cells,
) -> DataFrame:
    """Maintain geographic cluster centres in `<output>/centres`, reading each place only once.

    Updating the centres incrementally would give poor results if the first files all came from one
    continent. Instead, the state is a grid summary of all points seen, with at most `max_cells`
    cells. Each batch is merged into the summary and the centres are refitted from scratch. The job
    fails without publishing if the grid approximation could make the k-means cost more than 25%
    higher than a fit on the raw points.
    """
    folder = output_folder(spark, output, "stream_place_clusters")
    summary_table = VersionedTable(spark, f"{folder}/summary")
    centres_table = VersionedTable(spark, f"{folder}/centres")

    def update_clusters(batch_df: DataFrame, batch_id: int) -> None:
        if summary_table.exists():
            batch_df = batch_df.unionByName(
                summary_table.read(), allowMissingColumns=True
            )
        with cached(batch_df) as points_df:
            commit_clusters(
                seed_centres(points_df, [k], KMeansSettings(max_cells=max_cells)),
                batch_id,
            )

    def commit_clusters(seeds: Seeds, batch_id: int) -> None:
        # Replacing each point with its cell mean changes sqrt(cost) by at most the square root of
        # the within-cell sum of squares (`seeds.hidden`).
        cost_lower_bound = max(seeds.cost**0.5 - abs(seeds.hidden) ** 0.5, 0) ** 2
        if seeds.cost + seeds.hidden > MAX_COST_RATIO * cost_lower_bound:
            raise RuntimeError(
                f"{max_cells} cells hide too much of the places; raise max_cells"
            )
        centres = sorted(
            centre for fit in seeds.centres.values() for centre in fit.tolist()
        )
        rows = (
            (cluster_id, seeds.n_points, *centre)
            for cluster_id, centre in enumerate(centres)
        )
        # Commit the summary last, so any earlier failure replays the whole batch on restart.
        centres_table.replace(create_local_df(spark, rows, _CENTRES_SCHEMA), batch_id)
        summary_table.replace(seeds.summary, batch_id)

    stream_df = point_table(
        PLACES.stream(spark, source, files_per_batch), COORDINATE_COLUMNS
    )
    process_batches_into(
        summary_table,
        stream_df,
        update_clusters,
        {centres_table.path: centres_table.last_batch()},
    )
    return centres_table.read()
