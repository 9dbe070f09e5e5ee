"""Upserts and deletes on a partitioned Parquet table, implemented by overwriting only the affected partitions."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tickerloom import schemas
from tickerloom.functions.parsing import date_literal
from tickerloom.runtime import filesystem
from tickerloom.runtime.session import create_small_df
from tickerloom.runtime.sizing import input_bytes
from tickerloom.sources.tables import parquet_codec, store, write_table

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
DAYS_PER_PARTITION_SETTING = "spark.tickerloom.daysPerPartition"

_HALF_YEAR_DAYS = 183
_GIGABYTE = 1 << 30


@dataclass(frozen=True)
class DatePartitioning:
    """Range partitioning on a date column."""

    column: str = "trade_date"

    def grain(self, initial_df: DataFrame) -> int:
        """Return the number of days per partition.

        A merge rewrites whole partitions, so the number decreases as the input grows, unless set explicitly.
        """
        default_days = _HALF_YEAR_DAYS // (1 + input_bytes(initial_df) // _GIGABYTE)
        return int(
            initial_df.sparkSession.conf.get(
                DAYS_PER_PARTITION_SETTING, str(max(1, default_days))
            )
        )

    def number(self, value: Column, days_per_partition: int) -> Column:
        """Return the partition ID for a date."""
        return F.floor(F.unix_date(value) / days_per_partition).cast("int")


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitioning on a column."""

    column: str

    def grain(self, initial_df: DataFrame) -> int:
        """Return the number of partitions: one per gigabyte of input, clamped to between 4 and 1,024."""
        return min(max(input_bytes(initial_df) // _GIGABYTE, 4), 1024)

    def number(self, value: Column, num_partitions: int) -> Column:
        """Return the partition ID for a value."""
        return F.pmod(F.hash(value), F.lit(num_partitions))


@dataclass(frozen=True, eq=False)
class UpsertTable:
    """A single-writer table that supports upserts and deletes, with ``keys`` as its primary key.

    Other consumers read ``<path>/rows`` as plain Parquet. The table is partitioned on one of the key columns, and the
    partition granularity is fixed by the first write.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    layout: DatePartitioning | HashPartitioning = DatePartitioning()

    def exists(self) -> bool:
        """Return whether the initial merge has completed."""
        return bool(filesystem.read_metadata(self.spark, self._built))

    def read(self, start_date: date | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first merge.

        For date-partitioned tables, ``start_date`` sets an inclusive lower bound.
        """
        table_df = self._stored()
        if start_date is not None:
            start_literal = date_literal(start_date)
            start_partition = self.layout.number(start_literal, self._grain)
            table_df = table_df.filter(
                (F.col(PARTITION_COLUMN) >= start_partition)
                & (F.col(self.layout.column) >= start_literal)
            )
        return table_df.drop(PARTITION_COLUMN)

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the stored rows that match ``df`` on ``join_keys``, reading only the partitions ``df`` maps to."""
        partition_ids = [
            partition_id
            for (partition_id,) in df.select(self._partition).distinct().collect()
        ]
        pruned_df = (
            self._stored()
            .filter(F.col(PARTITION_COLUMN).isin(partition_ids))
            .drop(PARTITION_COLUMN)
        )
        return pruned_df.join(
            df.select(*join_keys).distinct(), list(join_keys), "left_semi"
        )

    def recover(self) -> None:
        """Finish publishing an interrupted merge. The writer must call this before reading the rows it will replace."""
        if filesystem.read_metadata(self.spark, self._pending):
            self._publish()

    def merge(self, source_df: DataFrame, replaces: DataFrame) -> None:
        """Merge ``source_df`` into the table in place of ``replaces``, the rows of :meth:`read` that were recomputed.

        Keys only in ``source_df`` are inserted, keys only in ``replaces`` are deleted, and matching keys are updated
        if a value differs, so the merge is idempotent. Rewritten partitions are staged before they are published;
        if the application fails while publishing, :meth:`recover` completes the merge.
        """
        if filesystem.read_metadata(self.spark, self._pending):
            raise RuntimeError(
                f"The last merge into {self.path} was cut off. Recover the table before reading it."
            )
        source_df = source_df.select(*self.schema.names)
        if not self.exists():
            granularity = self.layout.grain(source_df)
            write_table(
                self._laid_out(source_df, granularity), self._rows, [PARTITION_COLUMN]
            )
            filesystem.write_metadata(self.spark, self._built, {"grain": granularity})
            return

        target_df = self._stored()
        changes_df = store(self._changes(source_df, replaces), self._staged_changes)
        change_counts = (
            changes_df.groupBy(self._partition.alias(PARTITION_COLUMN), "action")
            .count()
            .collect()
        )
        action_totals = sum(
            (Counter({row.action: row["count"]}) for row in change_counts), Counter()
        )
        log.info(
            "Merging into %s: %s", self.path, dict(action_totals) or "nothing changed"
        )
        if not change_counts:
            return

        affected_partitions = sorted({row[PARTITION_COLUMN] for row in change_counts})
        upserted_partitions = {
            row[PARTITION_COLUMN] for row in change_counts if row.action != "deleted"
        }
        unchanged_df = (
            target_df.filter(F.col(PARTITION_COLUMN).isin(affected_partitions))
            .drop(PARTITION_COLUMN)
            .join(changes_df, list(self.keys), "left_anti")
        )
        write_table(unchanged_df, self._staged_unchanged)
        pending = {
            "touched": affected_partitions,
            "shrinking": sorted(set(affected_partitions) - upserted_partitions),
        }
        filesystem.write_metadata(self.spark, self._pending, pending)
        self._publish()

    @property
    def _rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def _staged_changes(self) -> str:
        return f"{self.path}/staged/changes"

    @property
    def _staged_unchanged(self) -> str:
        return f"{self.path}/staged/unchanged"

    @property
    def _built(self) -> str:
        return f"{self.path}/built.json"

    @property
    def _pending(self) -> str:
        return f"{self.path}/pending.json"

    @property
    def _grain(self) -> int:
        return filesystem.read_metadata(self.spark, self._built).get("grain", 1)

    @property
    def _partition(self) -> Column:
        return self.layout.number(F.col(self.layout.column), self._grain)

    def _scan(self, path: str, **extra_fields: DataType) -> DataFrame:
        return self.spark.read.schema(
            schemas.schema(self.schema, **extra_fields)
        ).parquet(path)

    def _stored(self) -> DataFrame:
        if not self.exists():
            return create_small_df(self.spark, [], self.schema).withColumn(
                PARTITION_COLUMN, F.lit(0)
            )
        table_df = self._scan(self._rows, part=schemas.INT)
        if pending := filesystem.read_metadata(self.spark, self._pending):
            # Read partitions that are still being published from staging, since readers must never write.
            staged_df = self._staged().withColumn(PARTITION_COLUMN, self._partition)
            return table_df.filter(
                ~F.col(PARTITION_COLUMN).isin(pending["touched"])
            ).unionByName(staged_df)
        return table_df

    def _staged(self) -> DataFrame:
        upserts_df = self._scan(self._staged_changes, action=schemas.STRING).filter(
            F.col("action") != "deleted"
        )
        return self._scan(self._staged_unchanged).unionByName(upserts_df.drop("action"))

    def _laid_out(self, df: DataFrame, granularity: int) -> DataFrame:
        """Add the partition column, then rebalance and sort the rows for writing.

        Rebalancing produces one file per small partition and splits large partitions across many tasks.
        """
        partition_id = self.layout.number(F.col(self.layout.column), granularity)
        return (
            df.withColumn(PARTITION_COLUMN, partition_id)
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, *self.keys)
        )

    def _changes(self, new_df: DataFrame, old_df: DataFrame) -> DataFrame:
        value_struct = F.struct(
            *(name for name in self.schema.names if name not in self.keys)
        )
        joined_df = new_df.select(*self.keys, value_struct.alias("new")).join(
            old_df.select(*self.keys, value_struct.alias("old")),
            list(self.keys),
            "full",
        )
        action = (
            F.when(F.isnull("old"), "inserted")
            .when(F.isnull("new"), "deleted")
            .otherwise("updated")
        )
        return joined_df.filter(~F.equal_null("new", "old")).select(
            *self.keys, "new.*", action.alias("action")
        )

    def _publish(self) -> None:
        staged_df = self._staged()
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate delete-only partitions first.
        for partition_id in filesystem.read_metadata(self.spark, self._pending)[
            "shrinking"
        ]:
            write_table(
                staged_df.limit(0), f"{self._rows}/{PARTITION_COLUMN}={partition_id}"
            )
        writer = (
            self._laid_out(staged_df, self._grain)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(PARTITION_COLUMN).parquet(
            self._rows, compression=parquet_codec(self.spark)
        )
        filesystem.write_metadata(self.spark, self._pending, {})
