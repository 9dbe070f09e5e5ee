"""Risk parity weights: each pick contributes equal risk, accounting for the correlations between picks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.calendar import join_daily, trading_calendar
from tickerloom.operators.indicators import log_return
from tickerloom.operators.portfolio import inverse_volatility
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import repartition_if_small
from tickerloom.schemas import DATE, DOUBLE, STRING, schema

LOOKBACK_DAYS = 60
# Shrink correlations towards 0 by this factor to keep the correlation matrix positive definite.
SHRINKAGE = 0.9

_WEIGHTS_SCHEMA = schema(
    trade_date=DATE, ticker=STRING, position_weight=DOUBLE, parity_weight=DOUBLE
)


def risk_parity_weights(
    picks: DataFrame, panel: DataFrame, lookback: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each pick's ``parity_weight`` alongside its ``position_weight``. Missing returns are treated as 0.

    Only the picks' trailing returns are passed to the solver, so each date's problem size is its number of picks.
    """
    calendar = materialize(
        trading_calendar(panel).select("trade_date", "day_index"), "calendar"
    )
    positions = join_daily(picks, calendar).select(
        "trade_date",
        "ticker",
        "position_weight",
        inverse_volatility().alias("inv_vol"),
        F.col("day_index").alias("pick_index"),
        F.least(F.col("day_index") + 1, F.lit(lookback)).alias("days"),
    )
    lags = positions.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    pick_days = materialize(
        lags.withColumn("day_index", F.col("pick_index") - F.col("age")), "pick-days"
    )
    returns = join_daily(log_return(panel), calendar).select(
        "ticker", "day_index", "log_return"
    )
    trailing_returns = repartition_if_small(
        returns.join(pick_days, ["ticker", "day_index"]), "trade_date"
    )
    return trailing_returns.groupBy("trade_date").applyInArrow(
        _solve_weights_for_date, _WEIGHTS_SCHEMA
    )


def _solve_weights_for_date(rows: pa.Table) -> pa.Table:
    """Compute one date's weights from one row per pick and lookback day. Every pick has a row for the date itself."""
    _, first_indices, pick_indices = np.unique(
        rows["ticker"].to_numpy(), return_index=True, return_inverse=True
    )
    picks = rows.take(first_indices)
    returns = np.zeros((len(picks), rows["days"][0].as_py()))
    returns[pick_indices, rows["age"].to_numpy()] = (
        rows["log_return"].fill_null(0.0).to_numpy()
    )
    exposure = (
        _solve_risk_parity(_shrunk_correlations(returns)) * picks["inv_vol"].to_numpy()
    )
    return picks.append_column(
        "parity_weight", pa.array(exposure / exposure.sum())
    ).select(_WEIGHTS_SCHEMA.names)


def _shrunk_correlations(returns: np.ndarray) -> np.ndarray:
    centred = returns - returns.mean(axis=1, keepdims=True)
    varies = np.ptp(returns, axis=1, keepdims=True) > 0
    unit = np.divide(
        centred,
        np.linalg.norm(centred, axis=1, keepdims=True),
        out=np.zeros_like(centred),
        where=varies,
    )
    correlations = SHRINKAGE * unit @ unit.T
    np.fill_diagonal(correlations, 1.0)
    return correlations


def _solve_risk_parity(correlations: np.ndarray) -> np.ndarray:
    """Solve ``y * (R y) = 1`` for positive ``y`` by minimizing ``y'Ry / 2 - sum(log y)`` (Spinu, 2013).

    The objective is self-concordant, so damped Newton iterates stay positive and converge from any starting point.
    """
    y, decrement = np.ones(len(correlations)), np.inf
    while decrement > 1e-10:
        gradient = correlations @ y - 1 / y
        step = np.linalg.solve(correlations + np.diag(y**-2), gradient)
        decrement = np.sqrt(abs(gradient @ step))
        y = y - step / (1 + decrement)
    return y
