"""Distribution statistics for daily returns, per ticker and pooled across all tickers.

Results are keyed by ``pooled`` and ``ticker``; the pooled group uses the ticker ``*``. Its rows are never moved to a
single partition: every statistic is built from partial aggregates that tasks compute locally.
"""

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.arrays import (
    collect_sparse_entries,
    to_dense_array,
    grid_step,
)
from tickerloom.functions.stats import (
    normal_density,
    sample_std,
    fraction_true,
    has_multiple_values,
)
from tickerloom.functions.windows import ticker_window, preceding_window
from tickerloom.operators.frames import drop_incomplete
from tickerloom.operators.indicators import log_return
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.sizing import broadcast_if_small
from tickerloom.schemas import PANEL_KEY, PRICES

POOLED_TICKER = "*"
PERCENT_LEVELS = (1, 5, 25, 50, 75, 95, 99)
# Returns more than this many standard deviations from the mean count as tail returns.
TAIL_DEVIATIONS = 3
# Two-sided 95% critical value of the standard normal distribution.
_Z_95 = 1.96
# Beyond ten bandwidths a Gaussian kernel is under 1e-21 of its peak, which is negligible at double precision.
_KERNEL_CUTOFF = 10
# A Taylor series of this degree matches the kernel to double precision within a quarter bandwidth of the bin centre.
_KERNEL_DEGREE = 16
_SKETCH_BUCKETS = 128

_GROUP_KEYS = ("pooled", "ticker")

# Assigns returns to groups and adds the named group statistics to each row.
Grouping = Callable[..., DataFrame]


def study_returns(panel: DataFrame) -> DataFrame:
    """Compute log returns, dropping rows where the return or any of the four prices is missing."""
    return drop_incomplete(log_return(panel), [*PRICES, "log_return"]).select(
        *PANEL_KEY, "log_return"
    )


def own_and_pooled(returns: DataFrame, **statistics: Column) -> DataFrame:
    """Emit each return twice, for its ticker group and the pooled group, with that group's ``statistics``."""
    by_ticker = Window.partitionBy("ticker")

    def build_group_struct(
        pooled: bool, label: Column, values: Iterable[Column]
    ) -> Column:
        stat_columns = (value.alias(name) for name, value in zip(statistics, values))
        return F.struct(
            F.lit(pooled).alias("pooled"), label.alias("ticker"), *stat_columns
        )

    ticker_stats = build_group_struct(
        False, F.col("ticker"), (value.over(by_ticker) for value in statistics.values())
    )
    pooled_stats = returns.agg(
        build_group_struct(True, F.lit(POOLED_TICKER), statistics.values())
    ).scalar()
    groups = F.array(ticker_stats, pooled_stats)
    return returns.select("log_return", groups.alias("groups")).select(
        "log_return", F.inline_outer("groups")
    )


def as_pools(returns: DataFrame, **statistics: Column) -> DataFrame:
    """Join each return to its pool's ``statistics``, treating ``ticker`` as the label of a pool of any size."""
    pool_stats = returns.groupBy("ticker").agg(
        *(value.alias(name) for name, value in statistics.items())
    )
    return returns.join(
        broadcast_if_small(materialize(pool_stats, "pools")), "ticker"
    ).withColumn("pooled", F.lit(True))


def return_moments(returns: DataFrame, groups: Grouping = own_and_pooled) -> DataFrame:
    """Compute summary statistics, skewness, excess kurtosis and the fraction of tail returns per group."""
    value = F.col("log_return")
    in_tail = F.abs(value - F.col("mean")) > F.col("std") * TAIL_DEVIATIONS
    shape_stats = {
        "skewness": F.skewness(value),
        "excess_kurtosis": F.kurtosis(value),
        "tail_share": fraction_true(in_tail),
    }
    return (
        groups(returns, mean=F.avg(value), std=F.stddev_samp(value))
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("return_count"),
            F.avg(value).alias("mean_return"),
            sample_std(value).alias("std_return"),
            F.min(value).alias("min_return"),
            F.max(value).alias("max_return"),
            *(
                F.when(has_multiple_values(value), stat).alias(name)
                for name, stat in shape_stats.items()
            ),
        )
    )


def return_histogram(
    returns: DataFrame, bins: int = 100, groups: Grouping = own_and_pooled
) -> DataFrame:
    """Compute a density histogram with equal-width bins from the min to the max return, including empty bins.

    If all returns in a group are equal, the bins span a range of 1 centred on that value.
    """
    value = F.col("log_return")
    low = F.col("low")
    high = F.col("high")
    padding = F.when(low == high, 0.5).otherwise(0.0)
    range_fraction = F.coalesce(F.try_divide(value - low, high - low), F.lit(0.5))
    binned = groups(
        returns, n=F.count(value), low=F.min(value), high=F.max(value)
    ).withColumn("bin_no", F.least(F.floor(range_fraction * bins), F.lit(bins - 1)))
    counts = _aggregate_per_position(
        binned, ["n", "low", "high"], "bin_no", F.count("*"), bins
    )
    width = (high - low + padding * 2) / bins
    start = low - padding + F.col("bin_no") * width
    return counts.select(
        *_GROUP_KEYS,
        "bin_no",
        start.alias("bin_start"),
        (start + width).alias("bin_end"),
        F.col("total").alias("return_count"),
        (F.col("total") / (F.col("n") * width)).alias("density"),
    )


def return_density(
    returns: DataFrame, points: int = 200, groups: Grouping = own_and_pooled
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth, on a uniform grid from the min to the max return.

    Uses the fast Gauss transform of Greengard and Strain. Returns are aggregated into bins half a bandwidth wide, each
    storing the Taylor coefficients of its kernels. Only the bins, not individual returns, are exploded over the grid.
    """
    value = F.col("log_return")
    low = F.col("low")
    high = F.col("high")
    returns_with_stats = groups(
        returns,
        n=F.count(value),
        low=F.min(value),
        high=F.max(value),
        std=F.stddev_samp(value),
    )
    scales = {
        "step": grid_step(low, high, points),
        "bandwidth": F.col("std") * F.pow("n", -0.2),
    }
    bin_moments = _kernel_bin_moments(
        returns_with_stats.filter(low < high).withColumns(scales)
    )
    density = F.sum(_bin_kernel_sum() / (F.col("bandwidth") * F.col("n")))
    grid = _aggregate_per_position(
        _explode_grid_points(bin_moments, points),
        ["low", "step"],
        "point_no",
        density,
        points,
    )
    grid_return = low + F.col("point_no") * F.col("step")
    return grid.select(
        *_GROUP_KEYS,
        "point_no",
        grid_return.alias("grid_return"),
        F.col("total").alias("density"),
    )


def _kernel_bin_moments(df: DataFrame) -> DataFrame:
    """Compute each non-empty bin's ``centre``, in bandwidths above the min return, and its weighted moments."""
    position = (F.col("log_return") - F.col("low")) / F.col("bandwidth")
    binned = (
        df.withColumn("centre", F.rint(position * 2) / 2)
        .withColumn("offset", position - F.col("centre"))
        .withColumn("weight", F.expr("exp(-offset * offset / 2)"))
    )
    moments = (
        F.expr(f"sum(weight{' * offset' * degree}) AS moment_{degree}")
        for degree in range(_KERNEL_DEGREE + 1)
    )
    constants = (
        F.first(name).alias(name) for name in ("n", "low", "step", "bandwidth")
    )
    return binned.groupBy(*_GROUP_KEYS, "centre").agg(*constants, *moments)


def _explode_grid_points(bin_moments: DataFrame, points: int) -> DataFrame:
    """Explode each bin to one row per grid point within the kernel cutoff, adding their ``distance`` in bandwidths."""
    centre = F.col("centre")
    spacing = F.col("step") / F.col("bandwidth")
    first = F.greatest(F.floor((centre - _KERNEL_CUTOFF) / spacing), F.lit(0))
    last = F.least(F.ceil((centre + _KERNEL_CUTOFF) / spacing), F.lit(points - 1))
    # Repartition by group while there are few rows, to avoid a larger shuffle after the explode.
    exploded = bin_moments.repartition(*_GROUP_KEYS).withColumn(
        "point_no", F.explode(F.sequence(first, last))
    )
    return exploded.withColumn("distance", F.col("point_no") * spacing - centre)


def _bin_kernel_sum() -> Column:
    """Evaluate the sum of a bin's kernels at ``distance`` from its moments, using Horner's rule."""
    distance, series = F.col("distance"), F.lit(0.0)
    for degree in range(_KERNEL_DEGREE, -1, -1):
        series = F.col(f"moment_{degree}") + series * distance / (degree + 1)
    return series * normal_density(distance, F.lit(0.0), F.lit(1.0))


def normal_fit(
    returns: DataFrame,
    points: int = 100,
    bounds: tuple[float, float] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate a normal density fitted to the pooled returns, over ``bounds`` or their range padded by 5% per side."""
    value = F.col("log_return")
    margin = (F.max(value) - F.min(value)) * 0.05
    low, high = (
        map(F.lit, bounds) if bounds else (F.min(value) - margin, F.max(value) + margin)
    )
    fit = returns.groupBy(*by).agg(
        F.avg(value).alias("mean_return"),
        sample_std(value).alias("std_return"),
        low.alias("low"),
        grid_step(low, high, points).alias("step"),
    )
    grid = fit.filter(F.col("std_return") > 0).withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    grid_return = F.col("low") + F.col("point_no") * F.col("step")
    density = normal_density(grid_return, F.col("mean_return"), F.col("std_return"))
    return grid.select(
        *by,
        "point_no",
        grid_return.alias("grid_return"),
        density.alias("density"),
        "mean_return",
        "std_return",
    )


def approx_return_quantiles(
    returns: DataFrame,
    levels: Sequence[int] = PERCENT_LEVELS,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate the percentiles in ``levels`` from mergeable sketches, with a relative error of about ``rank_error``."""
    probabilities = [level / 100 for level in levels]
    accuracy = math.ceil(1 / rank_error)
    quantiles = F.percentile_approx("log_return", probabilities, accuracy).alias(
        "quantiles"
    )
    per_ticker = returns.groupBy("ticker").agg(
        F.count("*").alias("return_count"), quantiles, F.lit(False).alias("pooled")
    )
    pooled = _pooled_quantiles(returns, probabilities, accuracy)
    exploded = per_ticker.unionByName(pooled).select(
        "*", F.posexplode("quantiles").alias("at", "quantile_return")
    )
    return exploded.select(
        *_GROUP_KEYS,
        F.get(F.lit(list(levels)), "at").alias("percent_level"),
        "return_count",
        "quantile_return",
    )


def _pooled_quantiles(
    returns: DataFrame, probabilities: Sequence[float], accuracy: int
) -> DataFrame:
    """Estimate pooled quantiles by merging sketches into buckets, each reduced to ``accuracy`` equal-weight points."""
    midpoints = F.split(
        F.lit(" ".join(str((step + 0.5) / accuracy) for step in range(accuracy))), " "
    )
    sketch = F.percentile_approx(
        "log_return", midpoints.cast("array<double>"), accuracy
    )
    buckets = returns.withColumn(
        "lot", F.spark_partition_id() % _SKETCH_BUCKETS
    ).groupBy("lot")
    points = buckets.agg(F.count("*").alias("rows"), sketch.alias("values")).select(
        "rows", F.explode("values").alias("x")
    )
    cdf = F.sum("rows").over(Window.orderBy("x")) / F.sum("rows").over(
        Window.partitionBy()
    )
    return (
        points.withColumn("reached", cdf)
        .agg(
            (F.sum(F.col("rows").cast("decimal(20)")) / accuracy)
            .cast("long")
            .alias("return_count"),
            F.array(
                *(
                    F.min(F.when(F.col("reached") >= p, F.col("x")))
                    for p in probabilities
                )
            ).alias("quantiles"),
            F.lit(True).alias("pooled"),
            F.lit(POOLED_TICKER).alias("ticker"),
        )
        .filter(F.col("return_count") > 0)
    )


def autocorrelation(df: DataFrame, value: Column, lags: int = 40) -> DataFrame:
    """Compute per-ticker autocorrelation of ``value`` up to ``lags`` rows, with the half-width of Bartlett's 95% band.

    All lags use the mean and variance of the full series. Tickers with a constant series are excluded.
    """
    window = ticker_window()
    centred = df.select(
        *PANEL_KEY, (value - F.avg(value).over(Window.partitionBy("ticker"))).alias("x")
    )
    lagged = centred.select(
        "ticker",
        "x",
        *(F.lag("x", lag).over(window).alias(f"x{lag}") for lag in range(lags + 1)),
    )
    products = F.array(*(F.expr(f"sum(x * x{lag})") for lag in range(lags + 1)))
    sums = lagged.groupBy("ticker").agg(
        F.count("*").alias("n"),
        F.when(has_multiple_values("x"), products).alias("products"),
    )
    exploded = sums.select(
        "*", F.posexplode("products").alias("lag_rows", "product")
    ).filter(F.isnotnull("product"))
    correlations = exploded.withColumn("acf", F.col("product") / F.get("products", 0))

    # The sum over preceding lags includes lag 0, whose squared autocorrelation is 1.
    preceding_lags = preceding_window(Window.partitionBy("ticker").orderBy("lag_rows"))
    band = (
        F.sqrt((F.sum(F.col("acf") ** 2).over(preceding_lags) * 2 - 1) / F.col("n"))
        * _Z_95
    )
    return correlations.select(
        "ticker", "lag_rows", "acf", F.coalesce(band, F.lit(0.0)).alias("band")
    )


def volatility_autocorrelation(returns: DataFrame, lags: int = 40) -> DataFrame:
    """Compute the :func:`autocorrelation` of absolute returns to measure volatility clustering."""
    return autocorrelation(returns, F.abs("log_return"), lags)


def _aggregate_per_position(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    position: str,
    agg_expr: Column,
    length: int,
) -> DataFrame:
    """Compute ``agg_expr`` per group and position, filling empty positions with 0 and keeping ``passthrough_columns``."""
    constants = [F.first(name).alias(name) for name in passthrough_columns]
    totals = df.groupBy(*_GROUP_KEYS, position).agg(agg_expr.alias("total"), *constants)
    groups = totals.groupBy(*_GROUP_KEYS).agg(
        collect_sparse_entries(position, "total").alias("cells"), *constants
    )
    exploded = groups.select(
        *_GROUP_KEYS,
        *passthrough_columns,
        F.posexplode(to_dense_array(F.col("cells"), F.lit(length))).alias(
            position, "total"
        ),
    )
    return exploded.withColumn("total", F.coalesce("total", F.lit(0)))
