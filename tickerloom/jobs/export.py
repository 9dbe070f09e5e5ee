"""Export a stage table for use in spreadsheets, notebooks and dashboards."""

from pyspark.sql import SparkSession

from tickerloom import schemas
from tickerloom.operators.frames import sort_panel
from tickerloom.sources.tables import read_table, write_table

# Conventional market-data headers that cannot be derived by capitalising each word of the column name.
_HEADERS = {
    "trade_date": "Date",
    "news_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "price_to_sma_20": "Price_to_SMA_20",
    "rsi_14": "RSI_14",
    "obv_signal": "OBV_Signal",
    "macd_histogram": "MACD_Histogram",
    "bb_width": "BB_Width",
    "sentiment_x_vol": "Sentiment_x_Vol",
    "sentiment_x_zscore": "Sentiment_x_ZScore",
    "sentiment_x_sma": "Sentiment_x_SMA",
}


def export_table(
    spark: SparkSession, table_path: str, output_path: str, by_date: bool = False
) -> None:
    """Overwrite the output with a copy of a stage table using conventional headers (``Date``, ``Close``, ``RSI_14``).

    Rows are sorted by ticker and date, or by date and ticker if ``by_date`` is set. Every job accepts the exported
    copy in place of the original.
    """
    df = read_table(spark, table_path, schemas.schema(), keep_others=True)
    sort_keys = [
        name for name in (*schemas.PANEL_KEY, "news_date") if name in df.columns
    ]
    sorted_df = (
        sort_panel(df, sort_keys[::-1] if by_date else sort_keys) if sort_keys else df
    )
    write_table(sorted_df.toDF(*map(_format_header, df.columns)), output_path)


def _format_header(column: str) -> str:
    return _HEADERS.get(column) or "_".join(
        word[:1].upper() + word[1:] for word in column.split("_")
    )
