"""Attribute the strategy's dollar alpha to individual tickers, both held and not held."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.metrics import DEFAULT_CAPITAL
from tickerloom.functions.windows import preceding_window, date_window
from tickerloom.operators.calendar import join_daily
from tickerloom.operators.frames import fill_missing, union_panels
from tickerloom.operators.portfolio import TOP_N, daily_picks
from tickerloom.runtime.scratch import materialize


def alpha_attribution(
    predictions: DataFrame, top_n: int = TOP_N, capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Return per-ticker ``scored_days``, ``held_days``, strategy and benchmark P&L, and the excess, ``dollar_alpha``.

    Daily P&L is allocated in proportion to each ticker's contribution to that day's log return, so the allocations
    sum to the compounded total. ``predictions`` is scanned three times and should be materialized; only per-date and
    per-ticker aggregates and the daily picks are shuffled.
    """
    forward_return = F.col("target_fwd_return")
    picks = materialize(daily_picks(predictions, top_n), "picks")
    strategy_pnl = _allocate_profit(
        picks, F.col("position_weight") * forward_return, F.lit(1), capital
    ).toDF("ticker", "strategy_pnl")
    benchmark_pnl = _allocate_profit(
        predictions, forward_return, F.count(forward_return), capital
    ).toDF("ticker", "benchmark_pnl")
    combined_pnl = union_panels(
        [
            strategy_pnl.withColumn("held", F.lit(True)),
            benchmark_pnl.withColumn("held", F.lit(False)),
        ]
    )
    ticker_totals = (
        fill_missing(combined_pnl, {"strategy_pnl": 0, "benchmark_pnl": 0})
        .groupBy("ticker")
        .agg(
            F.count_if(~F.col("held")).alias("scored_days"),
            F.count_if("held").alias("held_days"),
            F.sum("strategy_pnl").alias("strategy_pnl"),
            F.sum("benchmark_pnl").alias("benchmark_pnl"),
        )
    )
    return ticker_totals.withColumn(
        "dollar_alpha", F.col("strategy_pnl") - F.col("benchmark_pnl")
    )


def _allocate_profit(
    df: DataFrame, contribution: Column, divisor: Column, capital: float
) -> DataFrame:
    """Return each row's ticker and P&L. A date's log return is ``sum(contribution)`` over the aggregate ``divisor``."""
    daily_totals = df.groupBy("trade_date").agg(
        F.sum(contribution).alias("total"), divisor.alias("divisor")
    )
    log_return = F.try_divide("total", "divisor")
    opening_equity = capital * F.exp(
        F.coalesce(F.sum(log_return).over(preceding_window(date_window())), F.lit(0.0))
    )
    compounding_factor = F.coalesce(
        F.try_divide(F.expm1(log_return), log_return), F.lit(1.0)
    )
    daily_rates = daily_totals.select(
        "trade_date",
        F.try_divide(opening_equity * compounding_factor, "divisor").alias(
            "_dollars_per_unit"
        ),
    )
    return join_daily(df, daily_rates).select(
        "ticker", contribution * F.col("_dollars_per_unit")
    )
