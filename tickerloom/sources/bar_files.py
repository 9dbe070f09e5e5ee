"""Ingestion of price downloads: one unquoted CSV file per ticker and request, each with its own header."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.parsing import finite_number, wall_clock_date, whole_number
from tickerloom.runtime.sizing import broadcast_if_small
from tickerloom.schemas import PRICES

# Default ingestion date range; the end is exclusive.
COLLECTION_START = date(2020, 1, 1)
COLLECTION_END = date(2025, 1, 1)

_CSV_HEADERS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
}


def ingest_bars(
    landed_df: DataFrame,
    universe_df: DataFrame | None = None,
    start: date = COLLECTION_START,
    end: date = COLLECTION_END,
) -> DataFrame:
    """Parse landed CSV files into a single panel, with one row per line where ``start <= trade_date < end``.

    If ``universe_df`` is given, only its tickers are parsed. Column positions come from each file's first line and the
    date is the first field, so extra header lines, blank lines and error messages are dropped for having no valid date.
    Duplicates are kept and distinguished by ``line_no``. Supports both batch and streaming DataFrames.
    """
    files_df = landed_df.withColumnRenamed("label", "ticker")
    if universe_df is not None:
        files_df = files_df.join(
            broadcast_if_small(universe_df.select("ticker").distinct()),
            "ticker",
            "left_semi",
        )

    header = F.split(_first_line(), ",")
    lines_df = files_df.withColumns(
        {
            f"{column}_at": F.array_position(header, name).cast("int") - 1
            for column, name in _CSV_HEADERS.items()
        }
    ).select("*", F.posexplode(F.split("csv_text", r"\r?\n")).alias("line_no", "line"))

    raw_values = {column: F.get("fields", f"{column}_at") for column in _CSV_HEADERS}
    records_df = lines_df.filter(F.col("line_no") > 0).withColumn(
        "fields", F.split("line", ",")
    )
    bars_df = records_df.select(
        "file_id",
        "ticker",
        wall_clock_date(F.col("line")).alias("trade_date"),
        *(
            finite_number(raw_values[price_col]).alias(price_col)
            for price_col in PRICES
        ),
        whole_number(raw_values["volume"]).alias("volume"),
        "line_no",
    )
    return bars_df.filter((F.col("trade_date") >= start) & (F.col("trade_date") < end))


def unusable_bar_files(landed_df: DataFrame) -> DataFrame:
    """Return the files that have no usable prices because their ``header`` has no field named exactly ``Close``."""
    lacks_close = ~F.array_contains(
        F.split(_first_line(), ","), _CSV_HEADERS["close_price"]
    )
    return landed_df.filter(lacks_close).select(
        "file_id", F.col("label").alias("ticker"), _first_line().alias("header")
    )


def _first_line() -> Column:
    return F.regexp_extract("csv_text", r"^[^\r\n]*", 0)
