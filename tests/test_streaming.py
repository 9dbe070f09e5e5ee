"""Test that streaming results match batch results despite out-of-order arrival and micro-batch replay."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_query
from tickerloom.sources.inputs import load
from tickerloom.sources.landing import land_files
from tickerloom.streaming import bars, news, scores
from tickerloom.streaming.runner import split_by_arrival_time, on_each_batch, run


@pytest.fixture
def dying_after_second_batch(monkeypatch):
    """Simulate a single crash after the second micro-batch is written but before Spark commits it."""
    applied_batch_ids = []

    def create_failing_writer(stream, store_path, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            applied_batch_ids.append(batch_id)
            if applied_batch_ids == [0, 1]:
                raise OSError("the application is gone")

        return on_each_batch(stream, store_path, apply_then_fail)

    for module in (bars, news, scores):
        monkeypatch.setattr(module, "on_each_batch", create_failing_writer)
    return applied_batch_ids


def test_downloads_are_ingested_exactly_once(spark, awkward_dir, tmp_path):
    files = load(spark, awkward_dir, "bar_files")
    universe = load(spark, awkward_dir, "watchlists")
    landing_dir = str(tmp_path / "landing")
    output_path = str(tmp_path / "raw")
    for file_batch in (files.filter("file_id > 4"), files):
        land_files(file_batch, landing_dir, F.col("ticker"))
        run(
            spark,
            bars.ingest_downloads(
                spark, landing_dir, output_path, universe, files_per_batch=3
            ),
        )
    expected = run_reference_query(awkward_dir, "collect_raw_panel")
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_split_by_arrival_time_covers_all_rows_in_order(spark, awkward_dir):
    archive = load(spark, awkward_dir, "headlines")
    batch_stats = [
        batch_df.agg(F.min("received_at"), F.max("received_at"), F.count("*")).first()
        for batch_df in split_by_arrival_time(archive, "received_at")
    ]
    assert (
        len(batch_stats) == 3
        and sum(stats[2] for stats in batch_stats) == archive.count()
    )
    assert all(
        earlier[1] < later[0] for earlier, later in zip(batch_stats, batch_stats[1:])
    )
