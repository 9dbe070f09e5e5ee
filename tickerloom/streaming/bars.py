"""Streaming jobs for price bars.

Late bars are always accepted, so there is no watermark, and state is persisted in tables instead of executor memory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickerloom.operators.cleaning import get_rejected_bars
from tickerloom.operators.frames import deduplicate_by_version
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import COLLECTED_BARS, DATE, DOUBLE, LONG, STRING, schema
from tickerloom.sources.bar_files import COLLECTION_END, COLLECTION_START, ingest_bars
from tickerloom.sources.landing import read_landed_stream
from tickerloom.sources.merged import HashPartitioning, UpsertTable
from tickerloom.sources.tables import sidecar_path, write_table
from tickerloom.stores.panel import IndicatorStore, PanelStore, from_feed
from tickerloom.streaming.runner import on_each_batch

PUBLISHED_INDICATORS = (
    "sma_20",
    "bb_width",
    "volatility_14d",
    "rsi_14",
    "obv",
    "macd_line",
    "macd_histogram",
)
_INDICATORS_SCHEMA = schema(
    ticker=STRING,
    trade_date=DATE,
    bar_count=LONG,
    close_price=DOUBLE,
    **dict.fromkeys(PUBLISHED_INDICATORS, DOUBLE),
)


def ingest_downloads(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    universe: DataFrame | None = None,
    start: date = COLLECTION_START,
    end: date = COLLECTION_END,
    files_per_batch: int = 100_000,
) -> DataStreamWriter:
    """Append bars from newly landed files to the raw panel. Spark's file sink guarantees exactly-once ingestion."""
    # Repartition so each batch writes at most one file per core, instead of one per few dozen input files. Coalescing
    # would also limit the file count, but would repeat the universe join setup within a task for each input partition.
    files_df = read_landed_stream(spark, landing_dir, files_per_batch)
    shuffled_df = files_df.repartition(
        spark.sparkContext.defaultParallelism, "file_id", "label"
    )
    writer = (
        ingest_bars(shuffled_df, universe, start, end)
        .select(*COLLECTED_BARS.names)
        .writeStream.format("parquet")
    )
    return writer.options(
        path=output_path, checkpointLocation=sidecar_path(output_path, "checkpoint")
    )


def maintain_panel(raw_df: DataFrame, store_path: str) -> DataStreamWriter:
    """Upsert a stream of raw bars into a :class:`PanelStore`. Rejected rows are written to ``<store>/rejected``."""
    store = PanelStore(raw_df.sparkSession, store_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_table(
            get_rejected_bars(batch_df), f"{store_path}/rejected/batch={batch_id}"
        )
        store.upsert(from_feed(batch_df))

    return on_each_batch(raw_df, store_path, process_batch)


def get_indicator_table(spark: SparkSession, store_path: str) -> UpsertTable:
    """Return the output table of :func:`maintain_indicators`, which has one row per ticker."""
    return UpsertTable(
        spark,
        f"{store_path}/indicators",
        _INDICATORS_SCHEMA,
        ("ticker",),
        HashPartitioning("ticker"),
    )


def maintain_indicators(raw_df: DataFrame, store_path: str) -> DataStreamWriter:
    """After each micro-batch of raw bars, publish each affected ticker's indicators as of its latest bar."""
    store = IndicatorStore(
        raw_df.sparkSession, f"{store_path}/history", PUBLISHED_INDICATORS
    )
    indicator_table = get_indicator_table(raw_df.sparkSession, store_path)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bars_df = from_feed(batch_df)
        if start := store.upsert(bars_df):
            affected_tickers_df = materialize(
                bars_df.select("ticker").distinct(), "touched-tickers"
            )
            recent_df = (
                store.read(start)
                .join(affected_tickers_df, "ticker")
                .select(*indicator_table.schema.names)
            )
            latest_df = deduplicate_by_version(recent_df, ["ticker"], "trade_date")
            indicator_table.recover()
            indicator_table.merge(
                latest_df,
                replaces=indicator_table.read().join(affected_tickers_df, "ticker"),
            )

    return on_each_batch(raw_df, store_path, process_batch)
