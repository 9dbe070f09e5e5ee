"""Physical plan checks that guard against query performance regressions on a cluster."""

import re

import pytest

from tests.support import assert_same_rows, session_settings, run_reference_query
from tickerloom.operators.cross_section import rank_target
from tickerloom.operators.features import feature_matrix
from tickerloom.operators.headlines import clean_headlines
from tickerloom.operators.indicators import forward_return, log_return
from tickerloom.operators.portfolio import portfolio_returns
from tickerloom.plans import stages
from tickerloom.plans.catalog import QUERIES
from tickerloom.runtime import sizing
from tickerloom.runtime.sizing import MAX_BROADCAST_BYTES_SETTING
from tickerloom.sources.inputs import load

UDF_FREE_QUERIES = (
    "attach_sentiment",
    "calendar_gaps",
    "collection_log",
    "extreme_headlines",
    "feature_ic",
    "feature_strategy_backtests",
    "headline_scores_full_rules",
    "ic_decay",
    "lexicon_coverage",
    "macd",
    "return_density",
    "return_histogram",
    "trading_day_sentiment",
    "volatility_autocorrelation",
    "watchlist_backtests",
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df) -> list[str]:
    """Return the partitioning keys of each hash shuffle, ordered from the scan upwards."""
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(df))
    return [re.sub(r"#\d+L?", "", key) for key in reversed(keys)]


@pytest.mark.parametrize("name", UDF_FREE_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, delivered_dir, name):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        get_physical_plan(QUERIES[name](spark, delivered_dir)),
    )


def test_feature_matrix_uses_three_shuffles(spark, delivered_dir):
    features = feature_matrix(stages.panel(spark, delivered_dir))
    assert get_shuffle_keys(features) == ["ticker, trade_date", "ticker", "trade_date"]
    assert (
        "SinglePartition" not in get_physical_plan(features)
        and get_physical_plan(features).count("- Window ") <= 8
    )


def test_bars_are_deduplicated_map_side_before_first_shuffle(spark, delivered_dir):
    assert (
        "partial_max_by"
        in get_physical_plan(stages.panel(spark, delivered_dir)).rpartition("Exchange")[
            2
        ]
    )


def test_unused_indicator_and_price_columns_are_pruned(spark, delivered_dir):
    assert "ema_" not in get_physical_plan(
        QUERIES["trading_calendar"](spark, delivered_dir)
    )
    assert not re.search(
        "open_price|volume", get_physical_plan(QUERIES["macd"](spark, delivered_dir))
    )


def test_news_date_filter_is_pushed_down(spark, delivered_dir, capsys):
    stages.news(spark, delivered_dir).explain("formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_text,2020-01-31\)",
        capsys.readouterr().out,
    )


def test_backtest_applies_window_group_limit_before_shuffle(spark, delivered_dir):
    plan = get_physical_plan(
        portfolio_returns(stages.stored_predictions(spark, delivered_dir))
    )
    assert re.search(
        r"Exchange hashpartitioning\(trade_date.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_oversized_groups_are_not_shuffled_by_date_alone(
    spark, awkward_dir, oversized_groups
):
    ranked = rank_target(forward_return(log_return(stages.panel(spark, awkward_dir))))
    assert get_shuffle_keys(ranked) and "trade_date" not in get_shuffle_keys(ranked)


def test_word_tables_are_inlined_only_within_broadcast_limit(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Join|from_json", get_physical_plan(stages.scored_news(spark, awkward_dir))
        )
        with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "0"}):
            scores = stages.scored_news(spark, awkward_dir)
            assert "Broadcast" not in get_physical_plan(scores)
            assert_same_rows(
                scores, run_reference_query(awkward_dir, "headline_scores")
            )


def test_large_news_archive_shuffles_only_daily_aggregates(
    spark, delivered_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "_BYTES_WORTH_A_CORE", 0)
    assert get_shuffle_keys(stages.signal(spark, delivered_dir)) == ["news_date"]


@pytest.mark.parametrize(
    "name",
    ["approx_return_quantiles", "calendar_gaps", "pivot_returns", "return_histogram"],
)
def test_queries_that_reuse_panel_do_not_recompute_it(spark, awkward_dir, name):
    assert "max_by" not in get_physical_plan(QUERIES[name](spark, awkward_dir))
