"""Tests for scratch storage, filesystem helpers and shuffle sizing."""

import os

import pytest

from tests.support import column
from tickerloom.runtime import filesystem
from tickerloom.runtime.scratch import materialize, scratch_scope
from tickerloom.runtime.sizing import input_bytes, scale_shuffle_partitions

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_scratch_tables_use_checkpoint_dir_and_scope_deletes_only_its_own(spark):
    (unscoped_file,) = materialize(spark.range(1, numPartitions=1), "kept").inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(
            spark.range(1, numPartitions=1), "passing"
        ).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in unscoped_file
    assert filesystem.exists(spark, unscoped_file) and not filesystem.exists(
        spark, scoped_file
    )


def test_materialized_table_is_independent_of_source(spark, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    materialized = materialize(spark.read.parquet(source_path), "copy")
    spark.range(0).write.mode("overwrite").parquet(source_path)
    assert column(materialized, "id", "id") == [0, 1, 2]


def test_byte_counts_match_file_sizes(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text("x" * 100)
    assert (
        filesystem.stored_bytes(spark, str(tmp_path))
        == input_bytes(spark.read.text(str(tmp_path)).limit(1))
        == 200
    )
    assert filesystem.stored_bytes(spark, str(tmp_path / "absent")) == 0


@pytest.mark.parametrize(
    ("stored_bytes", "partitions"), [(0, 200), (1 << 40, 32_768), (100 << 40, 200_000)]
)
def test_shuffle_partitions_scale_with_input_unless_set_explicitly(
    spark, stored_bytes, partitions
):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "8")
    scale_shuffle_partitions(session, stored_bytes)
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "8"
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    scale_shuffle_partitions(session, stored_bytes)
    assert int(session.conf.get(SHUFFLE_PARTITIONS_KEY)) == partitions


def test_failed_metadata_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path / "note.json")
    for build in (1, 22):
        filesystem.write_metadata(spark, path, {"build": build})
    with pytest.raises(TypeError):
        filesystem.write_metadata(spark, path, {"build": object()})
    assert filesystem.read_metadata(spark, path) == {"build": 22}


def test_fingerprint_changes_with_modification_time(spark, tmp_path):
    (tmp_path / "a").write_text("x")
    before = filesystem.fingerprint(spark, str(tmp_path))
    os.utime(tmp_path / "a", (0, 0))
    assert filesystem.fingerprint(spark, str(tmp_path)) not in (before, None)
