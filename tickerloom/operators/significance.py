"""Monte Carlo significance test that compares a backtest against portfolios with randomly sampled daily picks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.stats import fraction_true
from tickerloom.operators.cross_section import date_groups
from tickerloom.operators.frames import drop_incomplete, fill_missing, union_panels
from tickerloom.operators.groups import Groups
from tickerloom.operators.performance import figures
from tickerloom.operators.portfolio import TOP_N, portfolio_returns, strategy_returns
from tickerloom.runtime.scratch import materialize

METRICS = ("total_return", "sharpe", "sortino")
PERCENTILES = (5, 50, 95)
# A trial with the same picks as the strategy sums them in a different order, but must still count as a tie.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TrialConfig:
    """The number of random portfolios to simulate and the seed used to sample their picks."""

    trials: int = 1000
    draw_seed: int = 42

    def __post_init__(self) -> None:
        if self.trials < 1:
            raise ValueError(f"A test needs at least one trial, not {self.trials}.")


def backtest_significance(
    predictions: DataFrame,
    top_n: int = TOP_N,
    chance: TrialConfig = TrialConfig(),
    dates: Groups | None = None,
) -> DataFrame:
    """Return one row per metric with the ``strategy`` value, the trial percentiles and a ``p_value``.

    ``p_value`` is the fraction of trials that match or exceed the strategy. ``trial_count`` counts the trials in which
    the metric is defined. ``predictions`` is read several times and should be materialized.
    """
    actual_returns = portfolio_returns(predictions, top_n).select("strategy_return")
    trial_returns = random_portfolio_returns(predictions, top_n, chance, dates).select(
        "trial", "strategy_return"
    )
    results = (
        union_panels([trial_returns, actual_returns])
        .groupBy("trial")
        .agg(*figures("strategy_return"))
    )
    metric_values = results.unpivot("trial", list(METRICS), "metric", "value")
    # Each metric group has one row per trial, so its size does not depend on the number of tickers.
    strategy_value = F.max(F.when(F.isnull("trial"), F.col("value")))
    with_strategy = Groups(("metric",), oversized=False).with_aggregates(
        metric_values, {"strategy": strategy_value}
    )
    trial_value = F.when(F.isnotnull("trial"), F.col("value"))
    return (
        with_strategy.withColumn("by_chance", trial_value)
        .groupBy("metric", "strategy")
        .agg(
            F.count("by_chance").alias("trial_count"),
            *(
                _percentile("by_chance", percent).alias(f"chance_p{percent:02}")
                for percent in PERCENTILES
            ),
            fraction_true(
                F.col("by_chance") >= F.col("strategy") - _TIE_TOLERANCE
            ).alias("p_value"),
        )
    )


def random_portfolio_returns(
    predictions: DataFrame,
    top_n: int = TOP_N,
    chance: TrialConfig = TrialConfig(),
    dates: Groups | None = None,
) -> DataFrame:
    """Compute ``strategy_return`` per date and ``trial`` for ``top_n`` rows sampled from those with a prediction.

    Each trial samples row numbers and joins them to the date's tickers, so predictions are not replicated per trial
    and the sample does not grow with the number of tickers. Dates without predictions have a return of 0.
    """
    eligible = drop_incomplete(predictions, ["prediction"])
    candidates = eligible.select(
        "trade_date", "ticker", "volatility_14d", "target_fwd_return"
    )
    indexed_candidates = (dates or date_groups(predictions)).with_row_number(
        candidates, ["ticker"], "place"
    )
    has_prediction = F.isnotnull("prediction") & ~F.isnan("prediction")
    counts = materialize(
        predictions.groupBy("trade_date").agg(
            F.count_if(has_prediction).alias("places")
        ),
        "days",
    )
    num_partitions = predictions.sparkSession.sparkContext.defaultParallelism
    trials = counts.repartition(num_partitions, "trade_date").withColumn(
        "trial", F.explode(F.sequence(F.lit(1), F.lit(chance.trials)))
    )
    indices = _sample_distinct_indices(
        F.col("places"),
        top_n,
        F.xxhash64(F.lit(chance.draw_seed), "trade_date", "trial"),
    )
    samples = trials.select(
        "trade_date", "trial", F.explode_outer(indices).alias("place")
    )
    picks = samples.join(indexed_candidates, ["trade_date", "place"], "left")
    return fill_missing(
        strategy_returns(picks, ["trial"]).drop("holdings"), {"strategy_return": 0}
    )


def _sample_distinct_indices(
    max_index: Column, sample_size: int, seed: Column
) -> Column:
    """Sample ``min(sample_size, max_index)`` indices from 1 to ``max_index``, uniformly and without replacement.

    Uses Floyd's algorithm from Bentley, "A Sample of Brilliance" (1987), which needs one random draw per index.
    """

    def draw_index(sampled: Column, upper_bound: Column) -> Column:
        index = F.pmod(F.xxhash64(seed, upper_bound), upper_bound) + 1
        return F.array_append(
            sampled,
            F.when(F.array_contains(sampled, index), upper_bound).otherwise(index),
        )

    upper_bounds = F.when(
        max_index > 0,
        F.sequence(F.greatest(max_index - sample_size + 1, F.lit(1)), max_index),
    )
    return F.aggregate(upper_bounds, F.array().cast("array<long>"), draw_index)


def _percentile(column: str, percent: int) -> Column:
    """Aggregate the nearest-rank percentile: the smallest value with at least ``percent``% of values at or below it."""
    index = F.expr(f"(count({column}) * {percent} + 99) div 100 - 1").cast("int")
    return F.get(F.sort_array(F.collect_list(column)), index)
