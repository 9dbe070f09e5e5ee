"""Ingest files from the landing directory into tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.jobs.reporting import write_report, write_side_table
from tickerloom.operators.frames import row_counts
from tickerloom.runtime.session import create_small_df
from tickerloom.sources.bar_files import (
    COLLECTION_END,
    COLLECTION_START,
    ingest_bars,
    unusable_bar_files,
)
from tickerloom.sources.landing import materialize_landed
from tickerloom.sources.news_files import news_records, unusable_news_files
from tickerloom.sources.tables import store


def collect_bars(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    tickers: DataFrame | Sequence[str] | None = None,
    start: date = COLLECTION_START,
    end: date = COLLECTION_END,
) -> DataFrame:
    """Overwrite the raw panel with landed price data for ``tickers``, from ``start`` (inclusive) to ``end`` (exclusive).

    Row counts per ticker are written to the side table ``<output>_counts``. Files with no close column in their header
    are listed in ``<output>_unusable``.
    """
    if tickers is not None and not isinstance(tickers, DataFrame):
        tickers = create_small_df(
            spark,
            [(ticker,) for ticker in tickers],
            schemas.schema(ticker=schemas.STRING),
        )
    landed_df = materialize_landed(spark, landing_dir)
    bars_df = ingest_bars(landed_df, tickers, start, end)
    panel_df = store(bars_df.select(*schemas.COLLECTED_BARS.names), output_path)
    counts_summary = write_side_table(
        row_counts(panel_df, ["ticker"]), output_path, "counts"
    )
    unusable_summary = write_side_table(
        unusable_bar_files(landed_df), output_path, "unusable"
    )
    write_report(
        spark,
        output_path,
        rows_per_ticker=counts_summary,
        unusable_files=unusable_summary,
    )
    return panel_df


def collect_news(spark: SparkSession, landing_dir: str, output_path: str) -> DataFrame:
    """Overwrite the output table with the dates and titles from the landed news files.

    Files with either column missing from their header are listed in the side table ``<output>_unusable``.
    """
    landed_df = materialize_landed(spark, landing_dir)
    news_df = store(news_records(landed_df), output_path)
    write_report(
        spark,
        output_path,
        unusable_files=write_side_table(
            unusable_news_files(landed_df), output_path, "unusable"
        ),
    )
    return news_df
