"""Univariate feature selection using the F-statistic of a simple linear regression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, posexplode, size, transform, when

from tidyacre.operators.correlation import pearson
from tidyacre.operators.relational import column_name, drop_null_rows

# Treat an R-squared this close to 1 as a perfect fit, to allow for floating-point error.
_PERFECT_FIT_R2 = 1 - 1e-14


def score_features(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    best: int = 3,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each feature's `f_score` per group in one pass and flag the top `best` as selected.

    Rows missing the target or any feature are excluded; `n_rows` counts the remaining rows.
    Constant features score 0 and perfect fits score infinity. Ties go to the later feature.
    """
    correlations = array(*(pearson(feature, target) for feature in features))
    higher_ranked = "filter(scores, (other, no) -> (other, no) > (f_score AS other, column_no AS no))"
    return (
        drop_null_rows(df, [*features, target])
        .groupBy(*by)
        .agg(F.count("*").alias("n_rows"), correlations.alias("correlations"))
        .withColumn("scores", transform("correlations", _f_score))
        .select("*", posexplode("scores").alias("column_no", "f_score"))
        .select(
            *by,
            column_name(features, "feature"),
            (col("column_no") + 1).alias("feature_no"),
            "n_rows",
            "f_score",
            (size(expr(higher_ranked)) < best).alias("selected"),
        )
    )


def selected_features(scores_df: DataFrame) -> list[str]:
    """Return the features selected by an ungrouped `score_features` call, in input order."""
    selected_rows = (
        scores_df.filter("selected").select("feature_no", "feature").collect()
    )
    return [name for _, name in sorted(selected_rows)]


def _f_score(correlation: Column) -> Column:
    r_squared = correlation * correlation
    count = col("n_rows")
    return (
        when(correlation.isNull() | (count < 3), 0.0)
        .when(r_squared >= _PERFECT_FIT_R2, math.inf)
        .otherwise(r_squared / (1 - r_squared) * (count - 2))
    )
