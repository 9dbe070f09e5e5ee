"""Data quality reports on missing and invalid price data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.windows import ticker_window, date_window
from tickerloom.operators.calendar import join_daily, trading_calendar
from tickerloom.operators.cleaning import normalize_bars
from tickerloom.operators.frames import fill_missing


def bar_quality_report(raw: DataFrame) -> DataFrame:
    """Reconcile raw row counts per ticker, and count defects in the latest version of each bar."""
    defect_checks = {
        "missing_close": F.isnull("close_price"),
        "missing_volume": F.isnull("volume"),
        "nonpositive_close": F.col("close_price") <= 0,
        "high_below_low": F.col("high_price") < F.col("low_price"),
    }
    bars_df = (
        normalize_bars(raw.filter(F.isnotnull("ticker")))
        .groupBy("ticker", "trade_date", "bar_id")
        .agg(
            F.count("*").alias("copies"),
            *(F.max(check).alias(name) for name, check in defect_checks.items()),
        )
    )
    daily_df = bars_df.groupBy("ticker", "trade_date").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        *(F.max_by(name, "bar_id").alias(name) for name in defect_checks),
    )
    has_date = F.isnotnull("trade_date")
    version_count = F.col("versions")
    return daily_df.groupBy("ticker").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.col("copies") - version_count).alias("repeated_rows"),
        F.sum(F.when(has_date, 0).otherwise(version_count)).alias("bad_dates"),
        F.sum(F.when(has_date, version_count - 1).otherwise(0)).alias("superseded"),
        F.count("trade_date").alias("current_bars"),
        *(F.count_if(has_date & F.col(name)).alias(name) for name in defect_checks),
    )


def calendar_gaps(panel: DataFrame) -> DataFrame:
    """Find runs of missing trading days within each ticker's history. Returns and windows silently span these gaps."""
    calendar_window = date_window()
    calendar_df = trading_calendar(panel).select(
        "trade_date",
        "day_index",
        F.lag("trade_date").over(calendar_window).alias("previous_day"),
        F.lead("trade_date").over(calendar_window).alias("next_day"),
    )
    history_window = ticker_window()
    gaps_df = join_daily(panel, calendar_df).select(
        "ticker",
        F.lag("next_day").over(history_window).alias("gap_start"),
        F.col("previous_day").alias("gap_end"),
        (F.col("day_index") - F.lag("day_index").over(history_window) - 1)
        .cast("long")
        .alias("missing_days"),
        F.lag("close_price").over(history_window).alias("close_before"),
        F.col("close_price").alias("close_after"),
    )
    return gaps_df.filter(F.col("missing_days") > 0)


def collection_log(universe: DataFrame, files: DataFrame, bars: DataFrame) -> DataFrame:
    """Summarise download coverage for every ticker in ``universe``, including tickers with no data.

    ``files`` has one ``(file_id, ticker)`` row per download, and ``bars`` are the rows ingested from them.
    """
    bar_stats_df = bars.groupBy("ticker").agg(
        F.count_distinct("file_id").alias("useful_files"),
        F.count("*").alias("row_count"),
        F.count_distinct("trade_date").alias("day_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    file_counts_df = files.groupBy("ticker").agg(F.count("*").alias("file_count"))
    tickers_df = universe.select("ticker").dropna().distinct()
    report_df = tickers_df.join(file_counts_df, "ticker", "left").join(
        bar_stats_df, "ticker", "left"
    )
    return fill_missing(
        report_df,
        dict.fromkeys(("file_count", "useful_files", "row_count", "day_count"), 0),
    ).select(
        "ticker",
        "file_count",
        (F.col("file_count") - F.col("useful_files")).alias("empty_files"),
        "row_count",
        "day_count",
        "first_date",
        "last_date",
    )
