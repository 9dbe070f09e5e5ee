"""Queries for the feature matrix, its walk-forward folds, and quality checks on both."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.features import (
    build_features,
    build_features_as_known,
    publish_latest_features,
    store_fold_datasets,
)
from tickerloom.jobs.sentiment import audit_findings, check_merge
from tickerloom.jobs.updates import refresh_features
from tickerloom.operators import (
    calendar,
    evaluation,
    feature_health,
    features,
    folds,
    frames,
    sentiment,
)
from tickerloom.plans import stages
from tickerloom.schemas import DAILY_SENTIMENT, FEATURES, MODEL_FEATURES, PANEL
from tickerloom.sources.tables import read_table

FIRST_BUILD_UNTIL = datetime(2024, 10, 1)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 26-column feature matrix.

    One row per ticker and day with its bar, returns, label and 16 features. Incomplete rows are dropped in the final
    step, so each ticker loses at least its first 20 rows and its last.
    """
    return build_features(
        spark,
        *stages.write_panel_and_signal(spark, data_dir),
        stages.new_output_path(spark, "features")
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest model features for live scoring.

    The feature matrix excludes these rows because they have no label yet. ``is_complete`` and ``is_current`` flag the
    rows that can be scored.
    """
    return publish_latest_features(
        spark,
        *stages.write_panel_and_signal(spark, data_dir),
        stages.new_output_path(spark, "latest")
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's model features using only the bars and news available by the end of that day.

    One row per ticker and day whose bar arrived on time. This prevents look-ahead bias from late or corrected data.
    """
    return build_features_as_known(
        spark, data_dir, stages.new_output_path(spark, "as-known")
    )


def feature_refresh(
    spark: SparkSession, data_dir: str, first_build_until: datetime = FIRST_BUILD_UNTIL
) -> DataFrame:
    """Build the feature matrix as of ``first_build_until``, then incrementally refresh it with the remaining data.

    ``is_new`` flags the added rows. The result matches a full rebuild, but only rows affected by late-arriving or
    corrected data are recomputed.
    """
    store_path = stages.new_output_path(spark, "store")
    refresh_features(spark, data_dir, store_path, until=first_build_until)
    refreshed = refresh_features(spark, data_dir, store_path)
    return refreshed.select(
        *FEATURES.names, (F.col("added_in_build") > 0).alias("is_new")
    )


def sentiment_merge_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the row count and match rate when joining sentiment to the panel and to the feature matrix.

    One row per stage. An increased row count indicates duplicate sentiment dates; a match rate under 80% indicates
    mismatched date ranges.
    """
    panel_path, signal_path = stages.write_panel_and_signal(spark, data_dir)
    panel = read_table(spark, panel_path, PANEL)
    signal = read_table(spark, signal_path, DAILY_SENTIMENT)
    features_path = stages.write_stage(
        features.feature_matrix(panel, signal), "features"
    )
    audits = {
        "clean_panel": sentiment.join_audit(panel, signal),
        "feature_matrix": check_merge(
            spark, features_path, signal_path, stages.new_output_path(spark, "merged")
        ),
    }
    audit_findings(audits["clean_panel"])
    return frames.union_panels(
        audit.select(F.lit(stage).alias("stage"), "*")
        for stage, audit in audits.items()
    )


def spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three feature rows per ticker, with price and sentiment.

    Intended for manual review after a join.
    """
    return frames.spot_check(
        stages.model_table(spark, data_dir), ["close_price", "macro_sentiment"]
    )


def feature_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows dropped from the feature matrix, by ticker and reason.

    The only reasons are warm-up, the unlabelled last day and undefined features. A ticker may lose all of its rows.
    """
    return features.dropped_row_counts(
        stages.panel(spark, data_dir), stages.dates(spark, data_dir)
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates in the feature matrix with a sequential index.

    The calendar is derived from the data alone, and folds are split on its ``day_index``.
    """
    return calendar.trading_calendar(stages.model_table_without_news(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's training and test ranges, with their sizes.

    A fold trains on 503 dates and tests on up to 60. The date in between is purged because its label would leak data
    from the test range.
    """
    return folds.walk_forward_folds(stages.model_table_without_news(spark, data_dir))


def fold_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each fold's training and test sets.

    One row per fold and feature row in that fold, with only keys, label and features, for training external models.
    """
    features_path = stages.write_stage(stages.model_table(spark, data_dir), "features")
    return store_fold_datasets(
        spark, features_path, stages.new_output_path(spark, "fold_datasets")
    )


def feature_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's information coefficient (IC): its daily rank correlation with the label.

    One row per feature with the mean and dispersion across dates, measuring its standalone predictive power.
    """
    features_df = stages.model_table(spark, data_dir, evaluation.FEATURE_ROWS_PER_TASK)
    return evaluation.feature_ic(
        features_df, MODEL_FEATURES, stages.dates(spark, data_dir)
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features.

    One row per pair, pooled across all tickers and dates.
    """
    return feature_health.feature_correlations(
        stages.model_table(spark, data_dir), MODEL_FEATURES
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between each fold's training and test ranges.

    One row per fold and feature. A random forest cannot extrapolate, so a large ``mean_shift`` warns of poor
    predictions.
    """
    return feature_health.feature_drift(*stages.training_data(spark, data_dir))
