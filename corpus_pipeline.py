"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All stages
except the last preserve the input columns, regardless of their names. Null text is treated as
empty, and empty input produces empty output. See each operator's docstring for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyacre.cli import main
from tidyacre.llm.exact_dedup import drop_exact_duplicates
from tidyacre.llm.mixing import mix_sources, compute_sampling_rates
from tidyacre.llm.queries import THRESHOLD, pack_for_training, read_table
from tidyacre.llm.simhash import drop_near_duplicates
from tidyacre.llm.toxicity import fit_from_labels
from tidyacre.sources.sinks import write_table
from tidyacre.sources.workspace import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the source documents and labels."""
    training_docs, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return docs.filter(fit_from_labels(training_docs, labels).score("text") < THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources, weighted by the square root of their size. Copies keep the original ID."""
    return mix_sources(
        docs, compute_sampling_rates(docs), copy_col=None, order_col=None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the packed pieces.

    Each stage's result is written as Parquet and read back by the next stage. Results go to
    `<output>/<stage>` if `output` is set. Otherwise they go to the shared workspace, where they
    are kept for the lifetime of the application.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        docs = (
            write_table(result, f"{output}/{name}") if output else materialise(result)
        )
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
