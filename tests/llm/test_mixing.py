import math
import re
from itertools import count

import pytest
from pyspark.sql.functions import col, lit, when
from pytest import approx

from tests.support import assert_same_rows, get_physical_plan, settings
from tidyacre.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source = when(col("id") < 16_000, "web").when(col("id") < 19_900, "books")
    df = spark.range(20_000, numPartitions=4)
    return df.select(
        col("id").alias("doc_id"), lit("text").alias("text"), source.alias("source")
    )


def reference_poisson_quantile(probability: float, mean: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) if mean else 1.0
        if cdf > probability:
            return k


def test_poisson_quantile_is_exact_for_small_and_large_means(table):
    probabilities = (1e-9, 0.01, 0.37, 0.5, 0.9, 0.999999)
    cases = [
        (p, mean)
        for p in probabilities
        for mean in (0.0, 1e-4, 0.3, 1.0, 7.5, 82.0, 5e4)
    ]
    quantiles = table("p double, mean double", cases).select(
        poisson_quantile(col("p"), col("mean"))
    )
    assert [k for (k,) in quantiles.collect()] == [
        reference_poisson_quantile(*case) for case in cases
    ]


def test_computes_sampling_rates_from_weights_or_temperature(table):
    docs = table(SCHEMA, [(1, "x" * 7, "a"), (2, None, "a"), (3, "", None)])
    assert_same_rows(
        compute_sampling_rates(docs), [("a", 9, 0.75, 7.5 / 9), (None, 1, 0.25, 2.5)]
    )
    weighted_rates = compute_sampling_rates(docs, {"a": 3, "absent": 5}, epochs=1.8)
    assert_same_rows(weighted_rates, [("a", 9, 1.0, 2.0), (None, 1, 0.0, 0.0)])
    with pytest.raises(ValueError):
        compute_sampling_rates(docs, {"a": -1})


def test_poisson_sampling_matches_target_weights(corpus):
    mixed_df = mix_sources(
        corpus, compute_sampling_rates(corpus, {"web": 2, "books": 2, None: 1})
    )
    rows = mixed_df.toPandas().fillna({"source": "none"})
    shares = rows.source.value_counts(normalize=True).to_dict()
    assert shares == approx({"web": 0.4, "books": 0.4, "none": 0.2}, abs=0.015)
    assert len(rows) == approx(20_000, rel=0.03)
    assert rows[rows.source == "web"].doc_id.nunique() == approx(
        16_000 * 0.3935, rel=0.04
    )
    assert not rows.duplicated(["doc_id", "copy"]).any()
    assert rows.shuffle_key.is_monotonic_increasing
    assert abs(rows.doc_id.corr(rows.shuffle_key)) < 0.03
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))
    assert (
        len(
            re.findall(
                r"\bExchange ", get_physical_plan(mixed_df).split("Initial Plan")[0]
            )
        )
        == 1
    )


def test_mixture_depends_on_seed_not_partitioning(spark, corpus):
    rates = compute_sampling_rates(corpus)
    baseline = mix_sources(corpus, rates).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(corpus.repartition(7), rates).collect() == baseline
    assert mix_sources(corpus, rates, seed=1).collect() != baseline


def test_handles_edge_case_rows_and_conflicting_column_names(table):
    rows = [(None, None, None, "own", 1.5), *[(1, "x" * 10**6, "a", "own", 2.5)] * 2]
    docs = table(f"{SCHEMA}, copy string, _rate double", rows)
    rates = table("source string, rate double", [(None, 20.0), ("a", 3.0)])
    mixed_df = mix_sources(docs, rates, copy_col=None, order_col=None)
    assert mixed_df.columns == docs.columns
    assert set(map(tuple, mixed_df.collect())) == set(rows)
    assert dict(mix_sources(docs, rates).dtypes)["copy"] == "int"
    assert mix_sources(docs.limit(0), compute_sampling_rates(docs.limit(0))).isEmpty()
