"""Compare point-in-time features with a SQL recomputation over only the rows that had arrived by each date."""

import math
from datetime import date, datetime, time, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests import awkward
from tests.support import assert_same_rows, day, connect_duckdb, make_raw_bar
from tickerloom.plans import features
from tickerloom.plans.statements import build_statement
from tickerloom.schemas import MODEL_FEATURES
from tickerloom.sources.inputs import input_path

DAYS = 70


def recompute_features_as_of(data_dir: str, as_of: date) -> pa.Table:
    connection = connect_duckdb(data_dir)
    for name, arrival_col in (("raw_bars", "loaded_at"), ("headlines", "received_at")):
        as_of_filter = (
            f"{arrival_col} < DATE '{as_of}' + 1 AND left(date_text, 10) <= '{as_of}'"
        )
        connection.read_parquet(input_path(data_dir, name)).filter(
            as_of_filter
        ).create_view(name)
    return connection.sql(f"""
        SELECT ticker, trade_date, known_bars, close_price, {", ".join(MODEL_FEATURES)}
        FROM ({build_statement("latest_features")}) JOIN (
            SELECT ticker, count(*) AS known_bars, arg_max(close_price, trade_date) AS close_price
            FROM ({build_statement("clean_panel")}) GROUP BY ticker
        ) USING (ticker)
        WHERE trade_date = DATE '{as_of}'
    """).to_arrow_table()


def assert_matches_recomputed(
    actual: pa.Table, data_dir: str, dates: list[date]
) -> None:
    for as_of in dates:
        assert_same_rows(
            actual.filter(pc.field("trade_date") == as_of),
            recompute_features_as_of(data_dir, as_of),
        )


@pytest.fixture(scope="module")
def unpunctual_dir(tmp_path_factory) -> str:
    """Synthetic feeds where a third of the rows arrive early or late, and IDs are independent of arrival order."""
    rng = np.random.default_rng(11)

    def sample_arrival_time(day_index: int) -> datetime:
        delay = int(rng.choice([0, 0, 0, 0, 0, 0, 0, 0, -2, 1, 4, 30]))
        return datetime.combine(
            day(day_index + delay), rng.choice([time.min, time.max])
        )

    def sample_close_price() -> float | None:
        return rng.choice(
            [None, math.nan, 0.0, 50 + rng.normal()], p=[0.05, 0.05, 0.01, 0.89]
        )

    bar_keys = [
        (ticker, day_index)
        for ticker in "ABCD"
        for day_index in range(DAYS)
        for _ in range(rng.integers(0, 4))
    ]
    bars = [
        make_raw_bar(
            int(bar_id),
            ticker,
            day_index,
            sample_close_price(),
            volume=int(rng.integers(1000)),
            loaded_at=sample_arrival_time(day_index),
        )
        for bar_id, (ticker, day_index) in zip(rng.permutation(len(bar_keys)), bar_keys)
    ]
    evening = datetime.combine(day(3), time(22))
    edge_case_bars = [
        make_raw_bar(
            -1, "NEVER ON TIME", 3, 1.0, loaded_at=evening + timedelta(hours=2)
        ),
        make_raw_bar(-2, "NO CLOSE", 3, None, loaded_at=evening),
        make_raw_bar(-3, None, 3, 1.0, loaded_at=evening),
        make_raw_bar(-4, "A", "n/a", 1.0, loaded_at=evening),
    ]
    news = [
        (
            i,
            day(day_index).isoformat(),
            str(rng.choice(list(awkward.LEXICON))),
            "wire",
            sample_arrival_time(int(day_index)),
        )
        for i, day_index in enumerate(rng.integers(DAYS, size=90))
    ]
    rows = {
        "raw_bars": bars + bars[:9] + edge_case_bars,
        "headlines": news,
        "sentiment_lexicon": list(awkward.LEXICON.items()),
    }
    return awkward.write(tmp_path_factory.mktemp("unpunctual"), rows)


def test_empty_feeds_return_no_rows(spark, empty_dir):
    assert features.point_in_time_features(spark, empty_dir).isEmpty()
