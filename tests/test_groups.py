"""Tests for skew handling: splitting an oversized group across tasks must not change the results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, day, create_df
from tickerloom.operators.cross_section import date_groups, rank_target
from tickerloom.operators.groups import Groups, top_n_per_group

RANKING_QUERIES = (
    "feature_matrix",
    "latest_features",
    "daily_ic",
    "ic_decay",
    "feature_ic",
    "portfolio_positions",
    "prediction_quintiles",
    "backtest_portfolio",
    "watchlist_columns",
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where one date has most of the rows and about half of those are tied."""
    rng = np.random.default_rng(0)
    values = rng.choice([0.0, 0.0, 0.0, -0.0, None, 1.0, 2.0], 3000)
    values[::5] = rng.normal(size=600)
    day_offsets = rng.choice([0, 0, 0, 0, 1, 2], 3000)
    records = [(f"T{i}", day(day_offsets[i]), values[i]) for i in range(3000)]
    return create_df(
        spark,
        [*records, ("lone", day(3), 1.0), ("void", day(4), None)],
        "ticker string, trade_date date, x double",
    )


@pytest.mark.parametrize("oversized", [False, True])
def test_ranks_row_numbers_and_aggregates_match_pandas(rows, oversized):
    groups = Groups(("trade_date",), oversized)
    ranked = groups.with_row_number(
        groups.with_average_rank(rows, "x", "mean_rank"),
        [F.desc_nulls_last("x"), "ticker"],
        "number",
    )
    actual = (
        groups.with_aggregates(ranked, {"filled": F.count("x")})
        .toPandas()
        .sort_values(["x", "ticker"], ascending=[False, True])
    )
    pandas_groups = actual.groupby("trade_date")
    assert len(actual) == 3002
    np.testing.assert_array_equal(actual.mean_rank, pandas_groups.x.rank())
    np.testing.assert_array_equal(actual.number, pandas_groups.cumcount() + 1)
    np.testing.assert_array_equal(actual.filled, pandas_groups.x.transform("count"))


def test_null_key_forms_a_group_with_or_without_skew_handling(spark):
    records = [("A", None, 1.0), ("B", None, 1.0), ("C", None, 0.0), ("A", day(0), 2.0)]
    returns = create_df(
        spark, records, "ticker string, trade_date date, target_fwd_return double"
    )
    assert_same_rows(
        *(
            rank_target(returns, Groups(("trade_date",), oversized))
            for oversized in (True, False)
        )
    )


def test_groups_above_size_limit_are_flagged_oversized(rows, oversized_groups):
    assert Groups.measure(rows, "trade_date").oversized
    assert not Groups.measure(rows, "ticker").oversized


def test_date_group_size_uses_distinct_ticker_count(rows, oversized_groups):
    assert date_groups(rows).oversized
    assert not date_groups(rows.withColumn("ticker", F.lit("HOT"))).oversized


def test_groups_below_default_limit_are_not_oversized(rows):
    assert not Groups.measure(rows, "trade_date").oversized


def test_top_n_above_window_group_limit_threshold(rows, oversized_groups):
    top_df = top_n_per_group(rows, ["trade_date"], ["ticker"], 1200, "place").where(
        F.col("trade_date") == day(0)
    )
    expected = sorted(
        row.ticker for row in rows.where(F.col("trade_date") == day(0)).collect()
    )[:1200]
    assert [row.ticker for row in top_df.orderBy("place").collect()] == expected
