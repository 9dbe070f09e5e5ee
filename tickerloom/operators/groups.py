"""Exact ranks and group statistics for groups that grow with the data, such as all the tickers of one date.

A window function processes each group in a single task, so :class:`Groups` checks group sizes first. It uses plain
windows if every group is within the limit, and otherwise a distributed plan that produces the same results.
That plan materializes its small lookup tables before joining them, so Spark has accurate sizes for broadcasting.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import input_bytes

MAX_GROUP_ROWS_SETTING = "spark.tickerloom.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 1_000_000
# At the default limit this comes to 128 MB, the size of one Spark input partition. Smaller inputs skip the row count.
_BYTES_PER_ROW = 128
# Both plans produce the same results, so an estimate is good enough to choose between them.
_SKETCH_ERROR = 0.05


@dataclass(frozen=True)
class Groups:
    """A grouping by ``keys``, where null is a valid key. ``oversized`` is true if any group is too large for a task."""

    keys: tuple[str, ...]
    oversized: bool

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> "Groups":
        """Detect oversized groups in ``df`` using exact row counts."""
        limit = _max_group_rows(df)
        return cls(
            keys,
            _is_large(df)
            and not df.groupBy(*keys).count().filter(F.col("count") > limit).isEmpty(),
        )

    @classmethod
    def with_one_row_per(cls, member_col: str, df: DataFrame, *keys: str) -> "Groups":
        """Detect oversized groups from the approximate distinct count of ``member_col``, unique within each group."""
        cardinality_df = df.agg(F.approx_count_distinct(member_col, _SKETCH_ERROR))
        return cls(
            keys, _is_large(df) and cardinality_df.first()[0] > _max_group_rows(df)
        )

    def within(self, *keys: str) -> "Groups":
        """Subdivide the groups by additional ``keys``, which cannot make any group larger."""
        return Groups((*self.keys, *keys), self.oversized)

    def with_aggregates(
        self, df: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add a column for each named aggregate, computed over the row's group."""
        if self.oversized:
            agg_df = df.groupBy(*self.keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return _look_up(df, materialize(agg_df, "totals"), self.keys)
        window = Window.partitionBy(*self.keys)
        return df.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )

    def with_row_number(
        self, df: DataFrame, order_by: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group, sorted by ``order_by``."""
        if self.oversized:
            return self._numbered_in_slices(df, order_by).select(
                *df.columns, F.col("_number").alias(output_col)
            )
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*order_by))
            .cast("long"),
        )

    def with_average_rank(
        self,
        df: DataFrame,
        value_col: str,
        output_col: str,
        aggregates: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Rank ``value_col`` ascending from 1 within each group. Ties get their average rank; nulls are not ranked.

        ``aggregates`` are added as in :meth:`with_aggregates`, without recomputing ``df``.
        """
        sort_order = F.asc_nulls_last(value_col)
        if not self.oversized:
            window = Window.partitionBy(*self.keys).orderBy(sort_order)
            rank = (F.rank().over(window) + F.count(value_col).over(window)) / 2
            return self.with_aggregates(
                df.withColumn(output_col, F.when(F.isnotnull(value_col), rank)),
                aggregates or {},
            )

        # Range partitioning reads its input twice, first to sample the partition bounds.
        df = materialize(df, "unranked")
        df = self.with_aggregates(df, aggregates) if aggregates else df
        # Also sorting by ticker lets a large tie span several partitions. Such a value is the minimum of a later
        # partition, so only those few boundary values need their rank averaged across partitions.
        tie_keys = [*self.keys, value_col]
        numbered_df = self._numbered_in_slices(df, [sort_order, "ticker"])
        boundaries_df = (
            numbered_df.groupBy(*self.keys, "_slice")
            .agg(F.min(value_col).alias(value_col))
            .drop("_slice")
        )
        boundary_ranks_df = (
            _look_up(
                numbered_df, materialize(boundaries_df, "edges"), tie_keys, "left_semi"
            )
            .groupBy(*tie_keys)
            .avg("_number")
        )
        local_rank = F.avg("_number").over(Window.partitionBy("_slice", *tie_keys))
        return _look_up(
            numbered_df,
            materialize(boundary_ranks_df.toDF(*tie_keys, "_spanning"), "ties"),
            tie_keys,
            "left",
        ).select(
            *df.columns,
            F.when(F.isnotnull(value_col), F.coalesce("_spanning", local_rank)).alias(
                output_col
            ),
        )

    def _numbered_in_slices(
        self, df: DataFrame, order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Range-partition and sort, then offset each partition's row numbers by the group's preceding row count.

        The partitions are materialized because their bounds are sampled and must not change between the two reads.
        """
        partitioned_df = df.repartitionByRange(
            _shuffle_partitions(df), *self.keys, *order_by
        )
        partitioned_df = partitioned_df.sortWithinPartitions(*self.keys, *order_by)
        partitioned_df = partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
        partitioned_df = materialize(partitioned_df, "slices")

        sizes_df = partitioned_df.groupBy(*self.keys, "_slice").agg(
            F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
        )
        running_count = F.sum("_rows").over(
            Window.partitionBy(*self.keys).orderBy("_slice")
        )
        offsets_df = sizes_df.select(
            *self.keys, "_slice", (running_count - F.col("_last_id")).alias("_shift")
        )
        joined_df = _look_up(
            partitioned_df, materialize(offsets_df, "shifts"), [*self.keys, "_slice"]
        )
        return joined_df.withColumn("_number", F.col("_id") + F.col("_shift"))


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based row number in ``rank_col``.

    For up to 1,000 rows Spark applies the limit in every task before the shuffle, so a group may be of any size.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = Groups.measure(df, *by).with_row_number(df, order_by, rank_col)
        return numbered_df.filter(F.col(rank_col) <= n).withColumn(
            rank_col, F.col(rank_col).cast("int")
        )
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(F.col(rank_col) <= n)


def _look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how window partitions treat nulls."""
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        F.lit(True),
        *(F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def _max_group_rows(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )


def _is_large(df: DataFrame) -> bool:
    return input_bytes(df) > _max_group_rows(df) * _BYTES_PER_ROW


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
