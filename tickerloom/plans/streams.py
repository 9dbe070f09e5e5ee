"""Streaming jobs, backfilled by replaying the input tables in arrival order.

Each batch is written to the job's inbox directory, and the job is then restarted from its checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.plans import stages
from tickerloom.sources.inputs import load
from tickerloom.sources.landing import land_files
from tickerloom.stores.panel import PanelStore
from tickerloom.streaming import bars, news, scores
from tickerloom.streaming.launch import build_stream_writer
from tickerloom.streaming.runner import split_by_arrival_time, run


def stream_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw panel by ingesting downloaded files as they arrive.

    Each file's bars are appended exactly once, so the result matches batch ingestion.
    """
    store_path = _backfill(
        spark, data_dir, "downloads", "bar_files", "fetched_at", land=_land_downloads
    )
    return spark.read.schema(schemas.COLLECTED_BARS).parquet(store_path)


def stream_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean panel incrementally from the bar stream.

    Deduplication keeps the highest ``bar_id`` regardless of arrival order. A price correction also updates the days
    that were forward-filled from it.
    """
    store_path = _backfill(spark, data_dir, "panel", "raw_bars", "loaded_at")
    return PanelStore(spark, store_path).read().drop("file_id")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's latest indicators incrementally from the bar stream.

    Returns one row per ticker as of its latest bar. A late-arriving bar is inserted in date order, and all subsequent
    values are recomputed.
    """
    store_path = _backfill(spark, data_dir, "indicators", "raw_bars", "loaded_at")
    return bars.get_indicator_table(spark, store_path).read()


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily sentiment signal incrementally from the headline stream.

    Headlines are aggregated by event date however late they arrive; ``late_headlines`` counts those over a day late.
    """
    store_path = _backfill(spark, data_dir, "sentiment", "headlines", "received_at")
    return news.get_sentiment_store(spark, store_path).signal.read()


def stream_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily picks incrementally from the model score stream.

    Returns one row per date and rank. A revised score can remove a pick and promote a previously unselected ticker.
    """
    store_path = _backfill(spark, data_dir, "picks", "model_scores", "scored_at")
    return scores.get_picks_table(spark, store_path).read()


def _land_rows(rows: DataFrame, inbox: str) -> None:
    rows.write.mode("append").parquet(inbox)


def _land_downloads(files: DataFrame, inbox: str) -> None:
    land_files(files, inbox, F.col("ticker"))


def _backfill(
    spark: SparkSession,
    data_dir: str,
    stream: str,
    table: str,
    arrival: str,
    land: Callable[[DataFrame, str], None] = _land_rows,
) -> str:
    """Replay the input ``table`` through the named ``stream`` and return the path of its output store."""
    inbox = stages.new_output_path(spark, "inbox")
    store_path = stages.new_output_path(spark, "store")
    writer = build_stream_writer(spark, stream, inbox, store_path, data_dir)
    for batch_df in split_by_arrival_time(load(spark, data_dir, table), arrival):
        land(batch_df, inbox)
        run(spark, writer)
    return store_path
