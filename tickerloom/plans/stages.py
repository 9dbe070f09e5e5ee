"""Intermediate pipeline stages shared by the queries, built from the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators import (
    cleaning,
    distribution,
    features,
    headlines,
    portfolio,
    scores,
    scoring,
    sentiment,
)
from tickerloom.operators.cross_section import date_groups
from tickerloom.operators.folds import Fold, list_folds, stored_by_date
from tickerloom.operators.groups import Groups
from tickerloom.runtime.scratch import materialize, scratch_path
from tickerloom.runtime.session import run_concurrently
from tickerloom.schemas import MODEL_FEATURES
from tickerloom.sources.inputs import load, load_word_tables
from tickerloom.sources.landing import land_files
from tickerloom.sources.tables import write_table


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean panel, with one bar per ticker and day."""
    return cleaning.clean_panel(load(spark, data_dir, "raw_bars"))


def dates(spark: SparkSession, data_dir: str) -> Groups:
    """Return the per-date groups for any stage derived from the bars, sized without computing that stage."""
    return date_groups(load(spark, data_dir, "raw_bars"))


def returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily log returns used in the exploratory analysis."""
    return distribution.study_returns(panel(spark, data_dir))


def stored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the returns for queries that read them more than once, e.g. per ticker and pooled."""
    return materialize(returns(spark, data_dir), "returns")


def news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headlines in the research period that have a valid date and title."""
    return headlines.clean_headlines(load(spark, data_dir, "headlines"))


def scored_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and sentiment score of each clean headline."""
    return scoring.score_headlines(
        news(spark, data_dir), load_word_tables(spark, data_dir)
    )


def signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sentiment signal."""
    return sentiment.macro_sentiment(scored_news(spark, data_dir))


def broadcast_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signal with a broadcast hint. It has at most one row per day, which Spark's planner cannot infer."""
    return F.broadcast(signal(spark, data_dir))


def model_table(
    spark: SparkSession, data_dir: str, rows_per_task: int | None = None
) -> DataFrame:
    """Build the feature matrix (complete rows only), in partitions of about ``rows_per_task`` rows if specified."""
    inputs = (
        panel(spark, data_dir),
        broadcast_signal(spark, data_dir),
        dates(spark, data_dir),
    )
    return features.feature_matrix(*inputs, rows_per_task)


def model_table_without_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build :func:`model_table` with neutral sentiment. The rows are the same, since news never affects filtering."""
    return features.feature_matrix(panel(spark, data_dir), dates=dates(spark, data_dir))


def training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Fold], tuple[str, ...]]:
    """Return a materialized table of keys, label and features, along with its folds and the feature names."""
    features_df = stored_by_date(features.select_features(model_table(spark, data_dir)))
    return features_df, list_folds(features_df), MODEL_FEATURES


def current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the external model's latest score per ticker and day."""
    return scores.latest_scores(load(spark, data_dir, "model_scores"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores that have a tradable bar, with their volatility and next-day return."""
    return scores.scored_panel(
        current_scores(spark, data_dir), scores.tradable_bars(panel(spark, data_dir))
    )


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the predictions for queries that read them more than once, e.g. for picks and for the benchmark."""
    return materialize(predictions(spark, data_dir), "predictions")


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the predictions and return the daily returns and equity."""
    return portfolio.backtest(stored_predictions(spark, data_dir))


def write_stage(df: DataFrame, name: str) -> str:
    """Write a staging table for a job to read, and return its path. ``name`` may end in ``.csv``."""
    path = new_output_path(df.sparkSession, name)
    write_table(df, path)
    return path


def write_panel_and_signal(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the clean panel and the daily sentiment signal concurrently, and return their paths."""
    return run_concurrently(
        spark,
        lambda stage: write_stage(stage(spark, data_dir), stage.__name__),
        [panel, signal],
    )


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a new scratch path for a job's output."""
    return f"{scratch_path(spark, 'job')}/{name}"


def land_bar_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived price downloads into a new landing directory, and return its path."""
    landing_dir = scratch_path(spark, "downloads")
    land_files(load(spark, data_dir, "bar_files"), landing_dir, F.col("ticker"))
    return landing_dir


def land_news_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived news files into a new landing directory, and return its path."""
    landing_dir = scratch_path(spark, "back-issues")
    land_files(load(spark, data_dir, "news_files"), landing_dir, F.lit("news"))
    return landing_dir
