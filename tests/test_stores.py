"""Test that table merges match a full rebuild, are idempotent and recover from interruptions."""

import csv
import io
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from tests.support import column, day, session_settings, create_df
from tickerloom import schemas
from tickerloom.plans import features
from tickerloom.sources.merged import DAYS_PER_PARTITION_SETTING, UpsertTable

ROW_SCHEMA = schemas.schema(trade_date=schemas.DATE, value=schemas.STRING)


def die(*_):
    raise OSError("the application is gone")


def list_published_files(table_path) -> set[Path]:
    return set(Path(table_path).glob("**/rows/*/*.parquet"))


def create_dated_df(spark, **day_by_value: int):
    return create_df(
        spark,
        [(day(day_index), value) for value, day_index in day_by_value.items()],
        ROW_SCHEMA,
    )


@pytest.fixture
def merged(spark, tmp_path):
    """An upsert table with three partitions: one with a and b, one with c, and one with d."""
    table = UpsertTable(spark, str(tmp_path), ROW_SCHEMA, ("trade_date",))
    table.merge(create_dated_df(spark, a=1, b=2, c=500, d=1000), replaces=table.read())
    return table


def test_merge_rewrites_only_changed_partitions(spark, merged):
    files_before = list_published_files(merged.path)
    updates = create_dated_df(spark, updated=2, c=500, inserted=1500)
    merged.merge(updates, replaces=merged.read().filter("value <> 'a'"))
    assert column(merged.read(), "value") == ["a", "updated", "c", "inserted"]
    files_after = list_published_files(merged.path)
    assert files_before & files_after == {sorted(files_before)[1]}
    merged.merge(updates, replaces=merged.read().filter("value <> 'a'"))
    assert list_published_files(merged.path) == files_after


def test_rewritten_partitions_keep_compression_codec(spark, merged):
    merged.merge(
        create_dated_df(spark, updated=2), replaces=merged.read().filter("value = 'b'")
    )
    assert {file.suffixes[-2] for file in list_published_files(merged.path)} == {
        ".zstd"
    }


def test_table_keeps_original_partitioning_when_setting_changes(spark, merged):
    daily_table = replace(merged, path=f"{merged.path}/daily")
    with session_settings(spark, {DAYS_PER_PARTITION_SETTING: "1"}):
        updates = create_dated_df(spark, updated=500)
        merged.merge(updates, replaces=merged.matching(updates, ["trade_date"]))
        daily_table.merge(merged.read(), replaces=daily_table.read())
    assert (
        column(merged.read(day(2)), "value")
        == column(daily_table.read(day(2)), "value")
        == ["b", "updated", "d"]
    )
    assert len(list_published_files(daily_table.path)) == 4


def test_merge_interrupted_during_publish_is_readable_and_recoverable(
    spark, merged, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(UpsertTable, "_publish", die)
        merged.merge(
            create_dated_df(spark, updated=2),
            replaces=merged.read().filter("value IN ('b', 'd')"),
        )
    min(list_published_files(merged.path)).write_bytes(b"half-written")
    files = list_published_files(merged.path)
    assert (
        column(merged.read(), "value") == ["a", "updated", "c"]
        and list_published_files(merged.path) == files
    )
    merged.recover()
    assert column(spark.read.parquet(f"{merged.path}/rows"), "value") == [
        "a",
        "updated",
        "c",
    ]
