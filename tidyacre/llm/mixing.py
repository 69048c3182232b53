"""Mixing sources to target weights by Poisson resampling, with DataFrame functions only.

A source's sampling rate is its target size in the mixture divided by its current size. The number
of copies of each document is Poisson-distributed with that mean, so the weights are met in
expectation without sorting or collecting any source. Random draws are derived from a hash of the
document, so the result is deterministic across task retries and reruns.

A document's size is its character count plus one for the end of the document; null text is treated
as empty. Null is treated as a separate source. Empty input gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from tidyacre.functions.columns import as_column
from tidyacre.llm.rows import text_or_empty, uniform, unique_column_name
from tidyacre.operators.joins import lookup_join
from tidyacre.sources.workspace import materialise

# Beyond this many standard deviations from the mean, plus a margin for small means, the Poisson
# tail mass is below the resolution of a 53-bit uniform draw.
TAIL_DEVIATIONS, TAIL_MARGIN = 9, 12


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return the `size`, normalised target `weight` and sampling `rate` of each `source`.

    `weights` need not sum to one, and unlisted sources get zero weight. By default, each source is
    weighted by `size ** (1 / temperature)`: 1 keeps the current proportions, and higher
    temperatures make them more uniform. The mixture is `epochs` times the size of the corpus.
    """
    values = [epochs, *(weights or {}).values()]
    if not temperature > 0 or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "temperature must be positive; epochs and weights finite, not negative"
        )
    source, size = col("source"), col("size")
    sizes = materialise(
        docs.groupBy(as_column(source_col).alias("source")).agg(
            F.sum(length(text_or_empty(text_col)) + 1).alias("size")
        )
    )
    if weights is None:
        raw_weight = F.pow(size, 1 / temperature)
    else:
        weight_cases = (
            when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        raw_weight = coalesce(*weight_cases, lit(0.0))
    total_size, total_weight = sizes.agg(F.sum(size), F.sum(raw_weight)).first()
    weight = raw_weight / (total_weight or 1.0)
    rate = weight * epochs * (total_size or 0) / size
    return sizes.withColumns({"weight": weight, "rate": rate})


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    copy_col: str | None = "copy",
    order_col: str | None = "shuffle_key",
) -> DataFrame:
    """Resample documents at their source's `rate` and return the copies in random order.

    `copy_col` is the zero-based copy index, and rows are sorted by `order_col` within and across
    partitions. Both overwrite existing columns of the same name; pass None to omit either. Sources
    without a rate are dropped. Sampling is keyed on the id, which may be null, and the text, so
    rows with the same id and text get the same draw.
    """
    join_key, rate_col, draw_col, index_col, sort_key = (
        unique_column_name(docs, name)
        for name in ("_source", "_rate", "_draw", "_copy", "_order")
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed = docs.withColumns(
        {
            join_key: struct(as_column(source_col).alias("source")),
            draw_col: uniform(seed, as_column(id_col), as_column(text_col)),
        }
    )
    lookup = rates.select(struct("source").alias(join_key), col("rate").alias(rate_col))
    num_copies = poisson_quantile(col(draw_col), col(rate_col)).cast("int")
    copy_indices = transform(array_repeat(lit(True), num_copies), lambda _, i: i)
    copies = (
        lookup_join(keyed, lookup, [join_key], spread_by=draw_col, how="inner")
        .withColumn(index_col, explode(copy_indices))
        .withColumn(sort_key, uniform(seed, col(draw_col), col(index_col)))
    )
    # Sort keys are uniform, so partition bounds are known without a range partitioner's extra scan.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = copies.repartitionById(
        num_partitions, (col(sort_key) * num_partitions).cast("int")
    )
    output_cols = {
        name: col(temp_col)
        for name, temp_col in ((copy_col, index_col), (order_col, sort_key))
        if name
    }
    return (
        partitioned.sortWithinPartitions(sort_key)
        .withColumns(output_cols)
        .drop(join_key, rate_col, draw_col, index_col, sort_key)
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose cumulative Poisson probability exceeds `probability`.

    Masses are computed relative to that of the lowest reachable count and then normalised, because
    `exp(-mean)` underflows for a small source with a large weight.
    """
    half_width = TAIL_DEVIATIONS * sqrt(mean)
    min_count = greatest(floor(mean - half_width), lit(0))
    counts = sequence(min_count + 1, ceil(mean + half_width) + TAIL_MARGIN)

    def make_state(
        count: Column, mass: Column, total: Column, target: Column
    ) -> Column:
        return struct(
            count.alias("count"),
            mass.alias("mass"),
            total.alias("total"),
            target.alias("goal"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * mean / count
        updated = make_state(count, mass, acc["total"] + mass, acc["goal"])
        return when(acc["total"] > acc["goal"], acc).otherwise(updated)

    def accumulate_until(target: Column) -> Column:
        return aggregate(
            counts, make_state(min_count, lit(1.0), lit(1.0), target), update_state
        )

    return accumulate_until(probability * accumulate_until(lit(math.inf))["total"])[
        "count"
    ]
