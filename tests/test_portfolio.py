import numpy as np
import pytest
from pytest import approx

from tests.support import column, day, create_df
from tickerloom import schemas
from tickerloom.operators.portfolio import (
    backtest,
    equity_curve,
    portfolio_positions,
    portfolio_turnover,
)


def build_equity_curve(spark, strategy, benchmark=None):
    rows = [
        (day(i), *returns)
        for i, returns in enumerate(zip(strategy, benchmark or strategy))
    ]
    return equity_curve(
        create_df(
            spark,
            rows,
            "trade_date date, strategy_return double, benchmark_return double",
        )
    )


def test_positions_break_ties_by_ticker_and_weight_by_inverse_volatility(spark):
    rows = [("C", 0.1, 0.02), ("B", 0.1, 0.03), ("A", 0.2, 0.01), ("D", None, 0.01)]
    predictions = create_df(
        spark,
        [(ticker, day(0), *values, 0.0) for ticker, *values in rows],
        schemas.BACKTEST_INPUT,
    )
    positions = portfolio_positions(predictions, top_n=2)
    assert column(positions, "daily_rank") == [1, 2, 3, None]
    assert column(positions, "position_weight") == approx(
        [0.749988, 0.250012, 0, 0], abs=1e-6
    )


def test_portfolio_holds_cash_on_dates_without_predictions(spark):
    predictions = create_df(
        spark,
        [
            ("A", day(i), value, 0.01, 0.1)
            for i, value in enumerate([1.0, 1.0, None, 1.0])
        ],
        schemas.BACKTEST_INPUT,
    )
    assert column(backtest(predictions), "strategy_return") == approx(
        [0.1, 0.1, 0, 0.1]
    )
    turnover_rows = [
        (row.entries, row.exits, row.turnover)
        for row in sorted(portfolio_turnover(predictions).collect())
    ]
    assert turnover_rows == [(1, 0, 1), (0, 0, 0), (0, 1, 1), (1, 0, 1)]
    with pytest.raises(ValueError, match="at least one pick"):
        backtest(predictions, top_n=0)
