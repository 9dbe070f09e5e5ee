"""A long-only portfolio of the tickers with the highest predictions, inverse-volatility weighted and rebalanced daily.

Log returns are weighted and summed, which closely approximates the portfolio return for daily moves. ``by`` lists the
grouping columns that identify independent portfolios, so that any number of them can be computed in one pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.windows import expanding_window, date_window
from tickerloom.operators.calendar import join_daily
from tickerloom.operators.cross_section import date_groups
from tickerloom.operators.frames import drop_incomplete, fill_missing
from tickerloom.operators.groups import Groups, top_n_per_group

TOP_N = 5
# Added to every volatility so that a flat price gets a finite weight.
VOLATILITY_FLOOR = 1e-6
# Transaction cost per unit of weight bought or sold.
TRADING_COST = 0.001
SIDES = ("strategy", "benchmark")


def backtest(predictions: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Compute daily return and equity for the strategy and an equal-weight benchmark, keyed by decision date."""
    return equity_curve(portfolio_returns(predictions, top_n))


def top_predictions(
    predictions: DataFrame, top_n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Return each date's ``top_n`` rows with their ``daily_rank``: highest prediction first, ties broken by ticker."""
    if top_n < 1:
        raise ValueError(f"A portfolio needs at least one pick, not {top_n}.")
    valid_df = drop_incomplete(predictions, ["prediction"])
    return top_n_per_group(
        valid_df, ["trade_date", *by], _prediction_sort_order(), top_n, "daily_rank"
    )


def daily_picks(predictions: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return :func:`top_predictions` with each pick's ``position_weight``."""
    weight = inverse_volatility() / F.sum(inverse_volatility()).over(
        Window.partitionBy("trade_date")
    )
    return top_predictions(predictions, top_n).withColumn("position_weight", weight)


def strategy_returns(picks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the inverse-volatility-weighted return of each date's picks and the number of ``holdings``."""
    weighted_return = F.sum(inverse_volatility() * F.col("target_fwd_return")) / F.sum(
        inverse_volatility()
    )
    return picks.groupBy("trade_date", *by).agg(
        weighted_return.alias("strategy_return"), F.count("*").alias("holdings")
    )


def portfolio_returns(
    predictions: DataFrame, top_n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Compute daily ``strategy_return`` (0 without picks) and ``benchmark_return`` (the mean over all the date's rows).

    Both sides are reduced map-side, so the full predictions are never shuffled.
    """
    keys = ["trade_date", *by]
    benchmark_df = predictions.groupBy(*keys).agg(
        F.avg("target_fwd_return").alias("benchmark_return")
    )
    joined_df = benchmark_df.join(
        strategy_returns(top_predictions(predictions, top_n, by), by), keys, "left"
    )
    return fill_missing(joined_df, {"strategy_return": 0}).select(
        *keys, "strategy_return", "benchmark_return"
    )


def equity_curve(daily_returns: DataFrame) -> DataFrame:
    """Add cumulative equity for the strategy and benchmark, starting from 1 and including each date's return."""
    return daily_returns.withColumns(
        {f"{side}_equity": cumulative_equity(f"{side}_return") for side in SIDES}
    )


def portfolio_positions(
    predictions: DataFrame, top_n: int = TOP_N, dates: Groups | None = None
) -> DataFrame:
    """Add a rank and weight to every row, including rows that are not picked."""
    dates = dates or date_groups(predictions)
    return inverse_vol_weights(rank_predictions(predictions, top_n, dates), dates)


def rank_predictions(
    predictions: DataFrame, top_n: int = TOP_N, dates: Groups | None = None
) -> DataFrame:
    """Add ``daily_rank`` (null where the prediction is null) and ``is_top_pick``."""
    ranked_df = (dates or date_groups(predictions)).with_row_number(
        predictions, _prediction_sort_order(), "daily_rank"
    )
    has_prediction = F.isnotnull("prediction")
    rank = F.col("daily_rank")
    return ranked_df.withColumns(
        {
            "daily_rank": F.when(has_prediction, rank),
            "is_top_pick": has_prediction & (rank <= top_n),
        }
    )


def inverse_vol_weights(ranked_df: DataFrame, dates: Groups | None = None) -> DataFrame:
    """Add ``inv_vol`` and ``position_weight``, its share of the date's total. Both are 0 for rows not picked."""
    inv_vol_df = ranked_df.withColumn(
        "inv_vol", F.when(F.col("is_top_pick"), inverse_volatility()).otherwise(0.0)
    )
    with_totals_df = (dates or date_groups(ranked_df)).with_aggregates(
        inv_vol_df, {"_total": F.sum("inv_vol")}
    )
    weight = F.coalesce(F.try_divide("inv_vol", "_total"), F.lit(0.0))
    return with_totals_df.withColumn("position_weight", weight).drop("_total")


def portfolio_turnover(
    predictions: DataFrame, top_n: int = TOP_N, cost: float = TRADING_COST
) -> DataFrame:
    """Compute turnover per rebalance, ignoring price drift, and the return and equity net of transaction costs."""
    calendar_df = predictions.select("trade_date").distinct()
    calendar_df = calendar_df.withColumn(
        "next_day", F.lead("trade_date").over(date_window())
    )
    # Model each position as a buy on its date and a sell on the next; the legs net out for any weight that is retained.
    legs_df = join_daily(daily_picks(predictions, top_n), calendar_df).withColumn(
        "sign", F.explode(F.lit([1, -1]))
    )
    weight = F.col("position_weight")
    is_buy = F.col("sign") > 0
    execution_date = F.when(is_buy, F.col("trade_date")).otherwise(F.col("next_day"))
    trades_df = legs_df.groupBy(execution_date.alias("trade_date"), "ticker").agg(
        F.sum("sign").alias("held"),
        F.sum(F.col("sign") * weight).alias("bought"),
        F.sum(F.when(is_buy, weight * F.col("target_fwd_return")).otherwise(0.0)).alias(
            "earned"
        ),
    )
    turnover = F.sum(F.abs("bought"))
    turnover_df = trades_df.groupBy("trade_date").agg(
        F.count_if(F.col("held") > 0).alias("entries"),
        F.count_if(F.col("held") < 0).alias("exits"),
        turnover.alias("turnover"),
        (F.sum("earned") - turnover * cost).alias("net_return"),
    )
    daily_df = calendar_df.select("trade_date").join(turnover_df, "trade_date", "left")
    return fill_missing(daily_df, dict.fromkeys(turnover_df.columns[1:], 0)).withColumn(
        "net_equity", cumulative_equity("net_return")
    )


def prediction_quintiles(
    predictions: DataFrame, num_quantiles: int = 5, dates: Groups | None = None
) -> DataFrame:
    """Split each date's tickers into prediction quantiles, highest first, and compute each one's return and equity."""
    valid_df = drop_incomplete(predictions, ["prediction"])
    dates = dates or date_groups(valid_df)
    ranked_df = dates.with_aggregates(
        dates.with_row_number(valid_df, _prediction_sort_order(), "rank"),
        {"ranked": F.count("*")},
    )
    quintile = (
        F.expr(f"({num_quantiles} * (rank - 1)) div ranked + 1")
        .cast("int")
        .alias("quintile")
    )
    daily_df = (
        ranked_df.filter(F.col("ranked") >= num_quantiles)
        .groupBy("trade_date", quintile)
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("target_fwd_return").alias("mean_fwd_return"),
        )
    )
    return daily_df.withColumn(
        "equity", cumulative_equity("mean_fwd_return", ["quintile"])
    )


def inverse_volatility() -> Column:
    """Return the unnormalised position weight, which allocates more to less volatile tickers."""
    return 1 / (F.col("volatility_14d") + VOLATILITY_FLOOR)


def cumulative_equity(log_return_col: str, by: Sequence[str] = ()) -> Column:
    """Compound log returns through each date from an initial equity of 1. Expects one row per date and ``by`` group."""
    return F.exp(F.sum(log_return_col).over(expanding_window(date_window(by=by))))


def _prediction_sort_order() -> list[Column]:
    return [F.desc_nulls_last("prediction"), F.asc("ticker")]
