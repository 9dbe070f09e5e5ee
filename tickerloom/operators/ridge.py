"""Walk-forward ridge regression, used as a baseline for the random forest."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.folds import Fold, assign_folds, fold_table
from tickerloom.operators.moments import Moments, moments_by_range
from tickerloom.runtime.session import create_small_df
from tickerloom.schemas import DOUBLE, INT, schema

RIDGE_PENALTY = 0.01


def linear_baseline(
    features: DataFrame,
    folds: Sequence[Fold],
    feature_cols: Sequence[str],
    penalty: float = RIDGE_PENALTY,
) -> DataFrame:
    """Return each fold's test rows with the ``prediction`` of a ridge model fitted on its standardised training rows.

    All folds are fitted exactly in one pass over the table, since a fit needs only the co-moments of its date range.
    """
    spark = features.sparkSession
    fold_moments = moments_by_range(
        features,
        [*feature_cols, "target"],
        [(fold.train_start, fold.train_end) for fold in folds],
    )
    coefficients_df = create_small_df(
        spark,
        [
            (fold.number, *_solve_ridge(moments, penalty))
            for fold, moments in zip(folds, fold_moments)
        ],
        schema(
            fold=INT,
            intercept=DOUBLE,
            **{f"slope_{name}": DOUBLE for name in feature_cols},
        ),
    )
    test_df = assign_folds(features, fold_table(spark, folds)).filter(
        F.col("fold_role") == "test"
    )
    prediction = sum(
        (F.col(name) * F.col(f"slope_{name}") for name in feature_cols),
        F.col("intercept"),
    )
    return test_df.join(coefficients_df, "fold").select(
        *features.columns, prediction.alias("prediction"), "fold"
    )


def _solve_ridge(moments: Moments, penalty: float) -> list[float]:
    """Return the intercept and slopes on the original feature scale. The last column of ``moments`` is the label."""
    scale = moments.inverse_std[:-1]
    covariance = moments.scatter / moments.count
    regularised_cov = covariance[:-1, :-1] * np.outer(scale, scale) + penalty * np.eye(
        len(scale)
    )
    slopes = np.linalg.solve(regularised_cov, covariance[:-1, -1] * scale) * scale
    return [moments.mean[-1] - slopes @ moments.mean[:-1], *slopes]
