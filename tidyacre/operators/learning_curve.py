"""Cross-validated learning curve for least-squares regression, without a scan per model.

Folds and training sets are ranges of rows in key order. Their boundaries split the table into a few
dozen segments. A single aggregation computes each segment's moments, from which all models and
their errors are derived. Input rows are never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidyacre.functions.columns import as_column, quote
from tidyacre.functions.missing import all_finite, balanced_sum
from tidyacre.operators.linear import Covariance, fit_moments, solve_least_squares
from tidyacre.operators.order_statistics import order_statistics
from tidyacre.session import create_local_df

TRAINING_FRACTIONS = tuple(
    Fraction(thousandths, 1000) for thousandths in (100, 325, 550, 775, 1000)
)

_SCHEMA = "fold_no INT, step_no INT, n_train BIGINT, n_fold BIGINT, train_mse DOUBLE, fold_mse DOUBLE"


def learning_curve(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    num_folds: int = 5,
    train_fractions: Sequence[Fraction] = TRAINING_FRACTIONS,
) -> DataFrame:
    """Compute the training and validation mean squared error for each fold and training size.

    Rows with finite values are split into near-equal folds, larger first, ordered by the unique
    BIGINT `key`. Each model trains on the first rows outside its fold, sized as a fraction of the
    rows outside the first fold (minimum one). Returns no rows if there are fewer rows than folds.
    """

    def build_splits(count: int) -> dict[tuple[int, int], tuple[range, int]]:
        """Map each (fold, step) to its validation ranks and exclusive training end rank."""
        edges = [
            i * (count // num_folds) + min(i, count % num_folds)
            for i in range(num_folds + 1)
        ]
        train_sizes = [
            max(int((count - edges[1]) * fraction), 1) for fraction in train_fractions
        ]
        return {
            (fold_no, step_no): (
                range(start, stop),
                size if size <= start else size + stop - start,
            )
            for fold_no, (start, stop) in enumerate(pairwise(edges), start=1)
            for step_no, size in enumerate(train_sizes, start=1)
        }

    def get_boundaries(count: int) -> list[int]:
        ranks = {
            rank
            for fold, end in build_splits(count).values()
            for rank in (fold.start, end)
        }
        return sorted(rank for rank in ranks if rank < count)

    finite_df = df.filter(all_finite([*features, target]))
    key_stats = order_statistics(
        finite_df.select(as_column(key).alias("value")), [], get_boundaries
    ).get(())
    if key_stats is None or key_stats.count < num_folds:
        return create_local_df(df.sparkSession, [], _SCHEMA)
    starts = get_boundaries(key_stats.count)
    segment = expr(
        balanced_sum([f"int({quote(key)} >= {key_stats.at[r]}L)" for r in starts[1:]])
    )
    moments = {
        starts[i]: m
        for i, m in fit_moments(finite_df, [*features, target], segment).items()
    }

    def merge_segments(start_ranks) -> Covariance:
        return reduce(add, (moments[rank] for rank in start_ranks)).covariance()

    curve = []
    for split_id, (fold, end) in build_splits(key_stats.count).items():
        train_cov = merge_segments(
            rank for rank in starts if rank < end and rank not in fold
        )
        validation_cov = merge_segments(rank for rank in starts if rank in fold)
        model = solve_least_squares(train_cov, features)
        errors = (model.mean_squared_error(cov) for cov in (train_cov, validation_cov))
        curve.append((*split_id, train_cov.count, validation_cov.count, *errors))
    return create_local_df(df.sparkSession, curve, _SCHEMA)
