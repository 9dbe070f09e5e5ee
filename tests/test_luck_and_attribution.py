"""Tests for backtest P&L attribution and statistical significance."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pytest import approx

from tests.support import assert_same_rows, day, create_df
from tickerloom import schemas
from tickerloom.cli import main
from tickerloom.jobs.reporting import read_report
from tickerloom.operators.attribution import alpha_attribution
from tickerloom.operators.significance import (
    TrialConfig,
    backtest_significance,
    random_portfolio_returns,
)


def create_predictions_df(spark, forward_returns):
    """Create backtest input from day-by-ticker returns. Predictions rise with ticker index; volatility is constant."""
    rows = [
        (
            f"T{ticker_index}",
            day(day_offset),
            float(ticker_index),
            0.01,
            float(forward_return),
        )
        for day_offset, daily_returns in enumerate(forward_returns)
        for ticker_index, forward_return in enumerate(daily_returns)
    ]
    return create_df(spark, rows, schemas.BACKTEST_INPUT)


def collect_by_metric(df):
    return {row.metric: row for row in df.collect()}


def test_offsetting_gains_and_losses_are_attributed(spark):
    attribution = (
        alpha_attribution(
            create_predictions_df(spark, [[-0.1, 0.1]]), top_n=1, capital=1000
        )
        .orderBy("ticker")
        .collect()
    )
    gain = 1000 * math.expm1(0.1)
    assert [row[1:] for row in attribution] == [
        approx((1, 0, 0, -50, 50)),
        approx((1, 1, gain, 50, gain - 50)),
    ]


def test_random_portfolios_are_sampled_uniformly(spark):
    trial_returns = random_portfolio_returns(
        create_predictions_df(spark, [2.0 ** np.arange(6)]),
        top_n=3,
        chance=TrialConfig(10_000),
    )
    portfolio_counts = Counter(
        round(3 * row.strategy_return) for row in trial_returns.collect()
    )
    assert set(portfolio_counts) == {
        sum(selection) for selection in combinations(2 ** np.arange(6), 3)
    }
    assert list(portfolio_counts.values()) == approx([500] * 20, abs=90)


def test_monte_carlo_trials_approximate_exact_distribution(spark):
    forward_returns = np.random.default_rng(3).normal(0, 0.02, (4, 5))
    possible_returns = np.expm1(
        [
            np.sum(selection) / 2
            for selection in product(*(combinations(row, 2) for row in forward_returns))
        ]
    )
    actual = collect_by_metric(
        backtest_significance(create_predictions_df(spark, forward_returns), top_n=2)
    )["total_return"]
    assert (actual.strategy, actual.trial_count) == (
        approx(math.expm1(forward_returns[:, -2:].sum() / 2)),
        1000,
    )
    assert actual.p_value == approx(
        np.mean(possible_returns >= actual.strategy - 1e-9), abs=0.05
    )
    quantile_levels = [
        np.mean(possible_returns <= value)
        for value in (actual.chance_p05, actual.chance_p50, actual.chance_p95)
    ]
    assert quantile_levels == approx([0.05, 0.5, 0.95], abs=0.05)


def test_trials_match_strategy_when_only_one_portfolio_is_possible(spark):
    rows = [
        ("A", day(0), 1.0, 0.01, 0.1),
        ("B", day(0), math.nan, 0.01, 9.0),
        ("A", day(1), None, 0.01, 9.0),
    ]
    predictions = create_df(
        spark, [*rows, ("A", day(2), 1.0, 0.01, -0.05)], schemas.BACKTEST_INPUT
    )
    actual = collect_by_metric(backtest_significance(predictions))
    for metric in ("total_return", "sharpe"):
        assert actual[metric][2:] == approx((1000, *[actual[metric].strategy] * 3, 1))
    assert actual["sortino"][1:] == (None, 0, None, None, None, None)
    assert backtest_significance(predictions.limit(0)).isEmpty()


def test_trials_depend_only_on_input_rows_and_seed(spark, request):
    predictions = create_predictions_df(
        spark, np.random.default_rng(4).normal(0, 0.02, (12, 9))
    )
    baseline = backtest_significance(predictions).toArrow()
    assert (
        backtest_significance(predictions, chance=TrialConfig(draw_seed=1)).toArrow()[
            "chance_p50"
        ]
        != baseline["chance_p50"]
    )
    request.getfixturevalue("oversized_groups")
    assert_same_rows(
        backtest_significance(predictions.repartition(5, "target_fwd_return")), baseline
    )
    with pytest.raises(ValueError, match="at least one trial"):
        TrialConfig(0)


def test_attribute_and_significance_cli_commands(spark, tmp_path):
    predictions_path, attribution_path, significance_path = (
        str(tmp_path / name) for name in ("predictions", "parts", "luck")
    )
    create_predictions_df(spark, [np.arange(8) / 100] * 6).write.parquet(
        predictions_path
    )
    main(
        [
            "attribute",
            predictions_path,
            attribution_path,
            "--top-n",
            "1",
            "--capital",
            "1000",
        ]
    )
    assert spark.read.parquet(attribution_path).filter(
        "held_days = 6"
    ).first().strategy_pnl == approx(1000 * math.expm1(0.42))
    main(
        [
            "significance",
            predictions_path,
            significance_path,
            "--top-n",
            "2",
            "--trials",
            "50",
        ]
    )
    total_return = read_report(spark, significance_path)["significance"][-1]
    assert (total_return["trial_count"], total_return["p_value"]) == (50, 0)
