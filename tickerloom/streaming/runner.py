"""Helpers for running streaming jobs. Each job returns a ``DataStreamWriter``, so the caller chooses the trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickerloom.runtime.scratch import scratch_scope

# Maximum input size per micro-batch when processing a backlog.
MAX_BATCH_BYTES = 64 << 30

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files that arrive in ``input_dir`` as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(input_dir)
    )


def on_each_batch(
    df: DataFrame, store_path: str, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``batch_fn`` must be idempotent, as a restart replays the uncommitted batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_cleanup).option(
        "checkpointLocation", f"{store_path}/checkpoint"
    )


def run(
    spark: SparkSession, writer: DataStreamWriter, trigger_interval: str | None = None
) -> None:
    """Run from the checkpoint until all available data is processed, or indefinitely if ``trigger_interval`` is set."""
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    # Cap listing parallelism: by default Spark uses one task per file, which takes longer than reading small files.
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        min(int(original_parallelism), spark.sparkContext.defaultParallelism),
    )
    try:
        writer.trigger(**trigger).start().awaitTermination()
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by the ``arrival_col`` timestamp, oldest first."""
    epoch_seconds = F.timestamp_diff(
        "second", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(arrival_col)
    )
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = sorted(
        set(df.agg(F.percentile_approx(epoch_seconds, quantiles, 100)).first()[0] or [])
    )
    batch_index = sum(
        ((epoch_seconds > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.filter(batch_index == i) for i in range(len(boundaries) + 1)]
