"""Individual pipeline steps, exposed for inspecting intermediate results between persisted stage tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.parsing import finite_or_null
from tickerloom.operators import (
    cleaning,
    cross_section,
    features,
    frames,
    indicators,
    sentiment,
    watchlists,
    wide,
)
from tickerloom.plans import stages
from tickerloom.runtime.sizing import repartition_if_small
from tickerloom.schemas import PANEL_KEY
from tickerloom.sources.bar_files import ingest_bars
from tickerloom.sources.inputs import load


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bar's original date string alongside its parsed trade date."""
    return frames.normalize_date(
        load(spark, data_dir, "raw_bars").select("bar_id", "ticker", "date_text")
    )


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bars rejected during cleaning, with the rejection reason."""
    return cleaning.get_rejected_bars(load(spark, data_dir, "raw_bars"))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw bars per ticker, both in total and with a finite close price."""
    return frames.row_counts(
        load(spark, data_dir, "raw_bars"),
        ["ticker"],
        where=finite_or_null("close_price").isNotNull(),
    )


def union_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from the feed and the downloaded files, preserving each source's ID columns."""
    feed_df = cleaning.normalize_bars(load(spark, data_dir, "raw_bars"))
    files_df = repartition_if_small(load(spark, data_dir, "bar_files"), "file_id")
    return frames.union_panels(
        [feed_df, ingest_bars(files_df, load(spark, data_dir, "watchlists"))]
    )


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bar with prices forward-filled, before any rows are dropped."""
    return cleaning.forward_fill(
        cleaning.get_latest_bars(load(spark, data_dir, "raw_bars"))
    )


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the clean panel by date and ticker, the order in which a backtest processes it."""
    return frames.sort_panel(stages.panel(spark, data_dir), ["trade_date", "ticker"])


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close price with its 50-day and 200-day exponential moving averages."""
    close_prices_df = stages.panel(spark, data_dir).select(*PANEL_KEY, "close_price")
    return indicators.ema(
        close_prices_df, "close_price", {"ema_50": 50, "ema_200": 200}
    )


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and news volume for each date with news, before smoothing drops the first two dates."""
    return sentiment.daily_sentiment(
        sentiment.daily_totals(stages.scored_news(spark, data_dir))
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the keys, the label and the 16 features from the model table."""
    return features.select_features(stages.model_table(spark, data_dir))


def watchlist_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-to-ticker mapping for each watchlist's return matrix."""
    return wide.list_columns(
        stages.returns(spark, data_dir), load(spark, data_dir, "watchlists")
    )


def pivot_returns(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Join the daily market return with one return column per ticker, defaulting to the largest watchlist."""
    universe = (
        watchlists.largest_watchlist_tickers(load(spark, data_dir, "watchlists"))
        if tickers is None
        else tickers
    )
    returns_df = stages.stored_returns(spark, data_dir)
    market_df = cross_section.market_returns(returns_df)
    return market_df.join(
        wide.pivot_returns(returns_df, universe, reserved=market_df.columns),
        "trade_date",
        "left",
    )
