"""Size-based heuristics for tuning query execution. None of them affects query results."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES_SETTING = "spark.tickerloom.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 << 20

_MAX_LITERAL_MAP_ENTRIES = 50_000
_BYTES_WORTH_A_CORE = 32 << 20
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Feature engineering expands stored bars roughly 10x, so this much input gives each task about 300 MB to sort.
_BYTES_PER_SHUFFLE_PARTITION = 32 << 20
# Above this limit, tracking shuffle blocks costs more than letting the sorts spill to disk.
_MAX_SHUFFLE_PARTITIONS = 200_000
# Indicators sort progressively wider rows several times in one task, totaling about 250 MB for this many bars.
_BARS_PER_TASK = 250_000
_STORED_BYTES_PER_BAR = 16
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 4 << 20


def input_bytes(df: DataFrame) -> int:
    """Estimate the on-disk size of the sources of ``df`` without running a job. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def storage_memory_bytes(spark: SparkSession) -> int:
    """Return the cluster's current total storage memory for caching, including the driver's."""
    memory_statuses = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toIndexedSeq()
    )
    return sum(memory_statuses.apply(i)._1() for i in range(memory_statuses.size()))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``lookup_df`` if its source tables are small, to avoid join key skew.

    Larger tables use a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def literal_lookup_if_small(
    lookup_df: DataFrame, key: str, value: str
) -> Callable[[Column], Column] | None:
    """Return a lookup function from string ``key`` to ``value``, or None if the table is large or has duplicate keys.

    The table is embedded in the plan as a literal hash table. Unlike a join, this can look up array elements without
    exploding the array.
    """
    if not is_broadcastable(lookup_df):
        return None
    entries = (
        lookup_df.select(F.hash(key), key, value)
        .dropna(subset=key)
        .limit(_MAX_LITERAL_MAP_ENTRIES + 1)
        .collect()
    )
    if len(entries) > min(
        _MAX_LITERAL_MAP_ENTRIES, len({entry_key for _, entry_key, _ in entries})
    ):
        return None
    # Spark map lookups are linear scans, so hash the entries into many small buckets.
    buckets = [{} for _ in range(len(entries) + 1)]
    for entry in entries:
        key_hash, entry_key, entry_value = entry.asDict(recursive=True).values()
        buckets[key_hash % len(buckets)][entry_key] = entry_value
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)),
        f"array<map<string, {dict(lookup_df.dtypes)[value]}>>",
    )
    return lambda key_col: F.try_element_at(
        hash_table[F.pmod(F.hash(key_col), F.lit(len(buckets)))], key_col
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs have enough splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if input_bytes(df) < num_cores * _BYTES_WORTH_A_CORE
        else df
    )


def repartition_for_windows(
    df: DataFrame,
    key: str,
    count: Callable[[], int] | None = None,
    share: int | None = None,
) -> DataFrame:
    """Hash-partition a large table of bars by ``key`` to bound the rows per task before applying window functions.

    Adaptive query execution sizes tasks by compressed input, which underestimates rows that are about to widen.
    The row count is estimated from the on-disk size and, if high, verified with the optional ``count`` callback.
    Inputs that are small or of unknown size are returned unchanged. ``share`` is the target number of rows per task;
    its default is tuned for the indicators.
    """
    share = share or _BARS_PER_TASK
    row_threshold = df.sparkSession.sparkContext.defaultParallelism * share
    num_rows = input_bytes(df) // _STORED_BYTES_PER_BAR
    num_rows = count() if count and num_rows > row_threshold else num_rows
    num_tasks = math.ceil(num_rows / share)
    return (
        df.repartition(num_tasks, key)
        if num_rows > row_threshold and num_tasks <= _MAX_SHUFFLE_PARTITIONS
        else df
    )


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the shuffle partition count to match the input size, unless it was set explicitly.

    Adaptive query execution coalesces the partitions of smaller shuffles, but never increases their number.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None:
        num_partitions = min(
            stored_bytes // _BYTES_PER_SHUFFLE_PARTITION, _MAX_SHUFFLE_PARTITIONS
        )
        if num_partitions > int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)):
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, num_partitions)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few MB to bound memory use on large rows, unless the size was set explicitly.

    A Python worker keeps a full batch in memory while reading the next, even if it only needs part of it at a time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, _MAX_ARROW_BATCH_BYTES)


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether the source tables of ``lookup_df`` fit within the broadcast size limit."""
    max_bytes = int(
        lookup_df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return input_bytes(lookup_df) <= max_bytes
