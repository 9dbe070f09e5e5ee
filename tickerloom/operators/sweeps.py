"""Run multiple backtests in one pass: per watchlist, per portfolio size and per ranking signal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.parsing import finite_or_null
from tickerloom.functions.stats import quantize
from tickerloom.operators.calendar import join_daily
from tickerloom.operators.frames import fill_missing
from tickerloom.operators.performance import by_side, figures
from tickerloom.operators.portfolio import (
    TOP_N,
    top_predictions,
    portfolio_returns,
    strategy_returns,
)
from tickerloom.operators.watchlists import watchlist_members, fan_out_to_watchlists
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import PANEL_KEY, TECHNICAL_FEATURES

PORTFOLIO_SIZES = (1, 3, 5, 10, 20, 50, 100)


def watchlist_backtests(
    predictions: DataFrame, watchlists: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Compute backtest metrics for each watchlist against its own equal-weight benchmark."""
    members = watchlist_members(watchlists)
    daily = portfolio_returns(
        materialize(fan_out_to_watchlists(members, predictions), "listed"),
        top_n,
        by=["list_id"],
    )
    metrics = by_side(daily).groupBy("list_id", "side").agg(*figures("daily_return"))
    scored_members = members.join(predictions.select("ticker").distinct(), "ticker")
    ticker_counts = scored_members.groupBy("list_id").agg(
        F.count("*").alias("ticker_count")
    )
    return metrics.join(ticker_counts, "list_id").select(
        "list_id", "side", "ticker_count", *metrics.columns[2:]
    )


def top_n_sweep(
    predictions: DataFrame, sizes: Sequence[int] = PORTFOLIO_SIZES
) -> DataFrame:
    """Compute strategy metrics for each portfolio size. Predictions are ranked once per date, for the largest size."""
    top_n = F.explode(F.lit(sorted(set(sizes))))
    picks = top_predictions(predictions, max(sizes)).withColumn("top_n", top_n)
    returns = strategy_returns(
        picks.filter(F.col("daily_rank") <= F.col("top_n")), ["top_n"]
    )
    date_spine = predictions.select("trade_date").distinct().withColumn("top_n", top_n)
    daily = fill_missing(
        date_spine.join(returns, ["trade_date", "top_n"], "left"),
        {"strategy_return": 0, "holdings": 0},
    )
    return daily.groupBy("top_n").agg(
        F.avg("holdings").alias("mean_holdings"), *figures("strategy_return")
    )


def feature_strategy_backtests(
    features: DataFrame,
    feature_names: Sequence[str] = TECHNICAL_FEATURES,
    top_n: int = TOP_N,
) -> DataFrame:
    """Backtest model-free strategies that buy the tickers with the highest or lowest values of each feature."""
    columns = dict.fromkeys(
        (*PANEL_KEY, "volatility_14d", "target_fwd_return", *feature_names)
    )
    values = [quantize(finite_or_null(name)) for name in feature_names]
    signals = [*values, *(-value for value in values)]
    predictions = _top_n_candidates(
        materialize(features.select(*columns), "signals"), signals, top_n
    )
    daily = strategy_returns(
        top_predictions(predictions, top_n, ["signal"]), ["signal"]
    )
    signal_index = F.col("signal")
    feature = F.get(
        F.lit(list(feature_names)), signal_index % len(feature_names)
    ).alias("feature")
    direction = (
        F.when(signal_index < len(feature_names), "high")
        .otherwise("low")
        .alias("direction")
    )
    return daily.groupBy(feature, direction).agg(*figures("strategy_return"))


def _top_n_candidates(
    df: DataFrame, signals: Sequence[Column], top_n: int
) -> DataFrame:
    """Explode ``signals`` into ``signal`` and ``prediction``, keeping rows that could be in their date's ``top_n``.

    Pruning avoids sorting the other rows. Tickers are hashed into ``top_n`` buckets, and any row below the smallest
    bucket maximum is outranked by at least ``top_n`` rows. If a bucket is empty, that date and signal are not pruned.
    """
    max_exprs = {f"best_{index}": F.max(signal) for index, signal in enumerate(signals)}
    bucket = F.pmod(F.hash("ticker"), F.lit(top_n))
    bucket_maxima = df.groupBy("trade_date", bucket).agg(
        *(expr.alias(name) for name, expr in max_exprs.items())
    )
    cutoffs = F.array(
        *(F.when(F.count(name) == top_n, F.min(name)) for name in max_exprs)
    ).alias("cutoffs")
    with_cutoffs = join_daily(df, bucket_maxima.groupBy("trade_date").agg(cutoffs))
    exploded = with_cutoffs.select(
        "*", F.posexplode(F.array(*signals)).alias("signal", "prediction")
    )
    cutoff = F.get("cutoffs", "signal")
    return exploded.filter(cutoff.isNull() | (F.col("prediction") >= cutoff)).drop(
        "cutoffs"
    )
