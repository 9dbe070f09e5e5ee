"""Cross-sectional statistics, computed across all tickers on each date.

Call :func:`date_groups` once and pass the result as ``dates`` to every step that uses the same panel.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.calendar import join_daily
from tickerloom.operators.groups import Groups

_STATISTICS = {"_mean": F.avg, "_std": F.stddev_samp, "_low": F.min, "_high": F.max}


def date_groups(universe: DataFrame) -> Groups:
    """Build the ``trade_date`` grouping for any panel whose tickers all occur in ``universe``.

    Passing the panel's source data works equally well, and avoids computing the panel just to size its groups.
    """
    return Groups.with_one_row_per("ticker", universe, "trade_date")


def rank_target(panel: DataFrame, dates: Groups | None = None) -> DataFrame:
    """Add ``target``, the per-date percentile rank of ``target_fwd_return`` minus 0.5, in the range (-0.5, 0.5]."""
    return _with_rank_target(panel, dates or date_groups(panel), {})


def cross_sectional_z(panel: DataFrame, dates: Groups | None = None) -> DataFrame:
    """Add ``cross_sectional_z``, the per-date z-score of ``log_return``; null with fewer than two distinct values."""
    return _with_z_score(
        (dates or date_groups(panel)).with_aggregates(panel, _return_statistics())
    )


def target_and_z(panel: DataFrame, dates: Groups) -> DataFrame:
    """Compute :func:`rank_target` and :func:`cross_sectional_z` using a single per-date aggregation."""
    return _with_z_score(_with_rank_target(panel, dates, _return_statistics()))


def z_score_against(subset_df: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute :func:`cross_sectional_z` for a subset of ``panel``, aggregating the panel without shuffling its rows."""
    statistics = (value.alias(name) for name, value in _return_statistics().items())
    return _with_z_score(
        join_daily(subset_df, panel.groupBy("trade_date").agg(*statistics))
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """Compute ``market_return``, the mean ``log_return`` across tickers, for each date with a non-null return."""
    valid_returns = returns.filter(F.isnotnull("log_return"))
    return valid_returns.groupBy("trade_date").agg(
        F.avg("log_return").alias("market_return")
    )


def _return_statistics() -> dict[str, Column]:
    return {name: agg_func("log_return") for name, agg_func in _STATISTICS.items()}


def _with_rank_target(
    panel: DataFrame, dates: Groups, statistics: dict[str, Column]
) -> DataFrame:
    aggregates = {"_ranked": F.count("target_fwd_return"), **statistics}
    ranked = dates.with_average_rank(panel, "target_fwd_return", "target", aggregates)
    return ranked.withColumn("target", F.try_divide("target", "_ranked") - 0.5).drop(
        "_ranked"
    )


def _with_z_score(panel_with_stats: DataFrame) -> DataFrame:
    z_score = F.when(
        F.col("_low") < F.col("_high"),
        F.try_divide(F.col("log_return") - F.col("_mean"), "_std"),
    )
    return panel_with_stats.withColumn("cross_sectional_z", z_score).drop(*_STATISTICS)
