"""Clean raw bars into a panel with one valid row per ticker and trading day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.parsing import finite_or_null, wall_clock_date
from tickerloom.functions.windows import ticker_window, expanding_window
from tickerloom.operators.frames import (
    drop_incomplete,
    fill_missing,
    deduplicate_by_version,
    normalize_date,
)
from tickerloom.schemas import PANEL_KEY, PRICES


def clean_panel(raw: DataFrame) -> DataFrame:
    """Return the latest version of each bar, with missing values filled."""
    return fill_gaps(get_latest_bars(raw).drop("bar_id"))


def normalize_bars(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Parse each raw bar's trade date and replace NaN and infinite prices with null. ``volume`` is optional."""
    volume = (
        "volume"
        if "volume" in raw.columns
        else F.lit(None).cast("long").alias("volume")
    )
    parsed = normalize_date(raw, formats=formats)
    return parsed.select(
        *PANEL_KEY,
        *(finite_or_null(price).alias(price) for price in PRICES),
        volume,
        "bar_id"
    )


def get_latest_bars(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Return the full record with the highest ``bar_id`` for each ticker and date, without filling nulls."""
    return deduplicate_by_version(normalize_bars(raw, formats), PANEL_KEY, "bar_id")


def get_rejected_bars(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Return the raw bars with a null ticker or an unparseable date, unchanged except for an added ``reason``."""
    is_invalid_date = wall_clock_date(F.col("date_text"), formats).isNull()
    reason = F.when(F.isnull("ticker"), "no_ticker").when(
        is_invalid_date, "unreadable_date"
    )
    return raw.withColumn("reason", reason).filter(F.isnotnull("reason"))


def forward_fill(panel: DataFrame, columns: Sequence[str] = PRICES) -> DataFrame:
    """Fill nulls with the ticker's last non-null value in that column, with no lookback limit. Leading nulls remain."""
    history_window = expanding_window(ticker_window())
    return panel.withColumns(
        {name: F.last(name, ignorenulls=True).over(history_window) for name in columns}
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill prices, fill missing volume with 0, and drop rows before each ticker's first close."""
    return drop_incomplete(
        fill_missing(forward_fill(bars), {"volume": 0}), ["close_price"]
    )
