"""Build and join tables with one row per date, whose size does not grow with the number of tickers or headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.windows import date_window


def trading_calendar(panel: DataFrame) -> DataFrame:
    """Return the distinct dates in ``panel``, each with a zero-based ``day_index`` and its ``ticker_count``."""
    daily_counts = panel.groupBy("trade_date").agg(F.count("*").alias("ticker_count"))
    return daily_counts.select(
        "trade_date",
        (F.row_number().over(date_window()) - 1).alias("day_index"),
        "ticker_count",
    )


def join_daily(panel: DataFrame, daily: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``panel`` on ``trade_date`` to a table with one row, or a small fixed number of rows, per date.

    A century has fewer than 37,000 dates, so ``daily`` is broadcast. This avoids both a panel shuffle and date skew.
    """
    daily_columns = [name for name in daily.columns if name != "trade_date"]
    return panel.join(F.broadcast(daily), "trade_date", how).select(
        *panel.columns, *daily_columns
    )
