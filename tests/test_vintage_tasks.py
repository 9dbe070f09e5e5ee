"""Test that point-in-time recomputation scales by adding tasks instead of increasing task size."""

from datetime import datetime, time

from pyspark import SparkContext

from tests.support import assert_same_rows, day, make_raw_bar, create_df
from tickerloom import schemas
from tickerloom.operators.point_in_time import point_in_time_indicators
from tickerloom.runtime import sizing


def test_partition_count_scales_to_limit_bars_per_task(spark, monkeypatch):
    bars = [
        make_raw_bar(
            i,
            f"T{i % 4}",
            i // 4,
            i + 1.0,
            loaded_at=datetime.combine(day(i // 4 + (i == 50)), time(22)),
        )
        for i in range(100)
    ]
    raw_bars = create_df(spark, bars, schemas.RAW_BARS)
    expected = point_in_time_indicators(raw_bars)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    monkeypatch.setattr(sizing, "_BARS_PER_TASK", 25)
    actual = point_in_time_indicators(raw_bars)
    assert actual.rdd.getNumPartitions() >= 4
    assert_same_rows(actual, expected)
