"""Redundancy and drift checks for model features."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.folds import Fold
from tickerloom.operators.moments import moments_by_range
from tickerloom.runtime.session import create_small_df
from tickerloom.schemas import DOUBLE, INT, LONG, STRING, schema

_CORRELATIONS_SCHEMA = schema(
    feature_a=STRING, feature_b=STRING, row_count=LONG, correlation=DOUBLE
)
_DRIFT_SCHEMA = schema(
    fold=INT,
    feature=STRING,
    train_mean=DOUBLE,
    train_std=DOUBLE,
    test_mean=DOUBLE,
    test_std=DOUBLE,
)


def feature_correlations(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over all rows; null if either feature is constant."""
    columns = sorted(columns)
    (moments,) = moments_by_range(features, columns, [(date.min, date.max)])
    count = moments.count if moments else 0
    matrix = np.full((len(columns), len(columns)), np.nan)
    if count > 1:
        scale = np.outer(moments.inverse_std, moments.inverse_std)
        matrix = np.where(
            scale > 0, np.clip(moments.scatter * scale / (count - 1), -1, 1), np.nan
        )
    rows = [
        (columns[a], columns[b], count, matrix[a, b])
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_small_df(features.sparkSession, rows, _CORRELATIONS_SCHEMA)


def feature_drift(
    features: DataFrame, folds: Sequence[Fold], columns: Sequence[str]
) -> DataFrame:
    """Compute the train-to-test mean shift per fold and feature, in training standard deviations."""
    ranges = [(fold.train_start, fold.train_end) for fold in folds]
    ranges += [(fold.test_start, fold.test_end) for fold in folds]
    moments = moments_by_range(features, columns, ranges)
    rows = [
        (fold.number, *feature_stats)
        for fold, train, test in zip(folds, moments, moments[len(folds) :])
        for feature_stats in zip(columns, train.mean, train.std, test.mean, test.std)
    ]
    shift = F.try_divide(F.col("test_mean") - F.col("train_mean"), "train_std")
    return create_small_df(features.sparkSession, rows, _DRIFT_SCHEMA).withColumn(
        "mean_shift", shift
    )
