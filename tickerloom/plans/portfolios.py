"""Queries that evaluate an external model's scores and the portfolios built from them."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.backtest import (
    backtest_predictions,
    compare_with_chance,
    prepare_scores,
    publish_report,
)
from tickerloom.operators import (
    attribution,
    evaluation,
    performance,
    portfolio,
    risk_parity,
    scores,
    sweeps,
)
from tickerloom.plans import stages
from tickerloom.runtime.scratch import materialize
from tickerloom.schemas import PANEL_KEY
from tickerloom.sources.inputs import input_path, load


def scored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest scores with their volatility, next-day return and label.

    One row per ticker and day with a tradable bar, meaning that position size and return can be computed. Scores
    without one are reported.
    """
    panel_path = stages.write_stage(stages.panel(spark, data_dir), "panel")
    return prepare_scores(
        spark,
        input_path(data_dir, "model_scores"),
        panel_path,
        stages.new_output_path(spark, "predictions"),
    )


def daily_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily information coefficient (IC): the rank correlation of scores with next-day returns.

    Next-day returns rank identically to the label. One row per date, excluding dates where the correlation is
    undefined: those with a single score, or with constant scores or returns.
    """
    predictions = stages.predictions(spark, data_dir)
    return evaluation.daily_ic(
        predictions, outcome="target_fwd_return", dates=stages.dates(spark, data_dir)
    )


def ic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean information coefficient, hit rate and verdict as a single row.

    The verdict is ``adaptive_edge`` for a mean above 0.02, ``stable`` above 0, and ``regime_inversion`` otherwise.
    """
    return evaluation.ic_summary(daily_ic(spark, data_dir))


def ic_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the information coefficient decays over ten trading days.

    One row per horizon. Slow decay would allow less frequent rebalancing.
    """
    latest_scores = stages.current_scores(spark, data_dir)
    panel = stages.panel(spark, data_dir)
    return evaluation.ic_decay(
        latest_scores, panel, dates=stages.dates(spark, data_dir)
    )


def prediction_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns by score quintile.

    One row per date and quintile. Useful scores rank all five quintiles correctly, not just the top one.
    """
    return portfolio.prediction_quintiles(
        stages.predictions(spark, data_dir), dates=stages.dates(spark, data_dir)
    )


def portfolio_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's scores and assign position weights to the top five.

    One row per score, selected or not. Ties are broken by ascending ticker, and each date's weights sum to 1.
    """
    positions = portfolio.portfolio_positions(
        stages.predictions(spark, data_dir), dates=stages.dates(spark, data_dir)
    )
    return positions.select(
        *PANEL_KEY, "daily_rank", "is_top_pick", "inv_vol", "position_weight"
    )


def backtest_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return and equity of the top-five portfolio and an equal-weight benchmark.

    One row per rebalance date. Positions are weighted by inverse volatility, and transaction costs are ignored.
    """
    predictions_path = stages.write_stage(
        stages.predictions(spark, data_dir), "predictions"
    )
    return backtest_predictions(
        spark, predictions_path, stages.new_output_path(spark, "portfolio.csv")
    )


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return, risk and P&L metrics for the strategy and the benchmark.

    One row for each: total return, CAGR, volatility, Sharpe and Sortino ratios, and P&L on initial capital of 100,000.
    """
    predictions_path = stages.write_stage(
        stages.predictions(spark, data_dir), "predictions"
    )
    return publish_report(
        spark,
        predictions_path,
        stages.new_output_path(spark, "portfolio"),
        stages.new_output_path(spark, "report"),
    )


def benchmark_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy with the benchmark on each metric.

    One row per metric. The difference in ``pnl`` is the dollar alpha, and the higher Sortino ratio decides the winner.
    """
    return performance.benchmark_comparison(
        performance.performance_report(stages.backtest(spark, data_dir))
    )


def alpha_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the dollar P&L of the strategy and the benchmark to individual tickers.

    One row per scored ticker, held or not, since a rising ticker that was never selected reduces alpha. Contributions
    sum to each portfolio's ``pnl``.
    """
    return attribution.alpha_attribution(stages.stored_predictions(spark, data_dir))


def backtest_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the statistical significance of the strategy's return, Sharpe ratio and Sortino ratio.

    One row per metric, compared with 1,000 simulated portfolios of five random daily picks using the same weighting.
    """
    predictions_path = stages.write_stage(
        stages.predictions(spark, data_dir), "predictions"
    )
    return compare_with_chance(
        spark, predictions_path, stages.new_output_path(spark, "significance")
    )


def valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily dollar value of the strategy and the benchmark, as numbers and formatted strings.

    One row per date, for an equity curve chart and its accompanying table.
    """
    return performance.valuation_report(stages.backtest(spark, data_dir))


def yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report backtest performance and maximum drawdown by calendar year.

    One row per year and portfolio (strategy or benchmark), showing whether a single year drives the overall result.
    """
    return performance.yearly_performance(stages.backtest(spark, data_dir))


def portfolio_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnover from daily rebalancing, and the return net of transaction costs.

    One row per date. Each unit of weight bought or sold costs ten basis points.
    """
    return portfolio.portfolio_turnover(stages.stored_predictions(spark, data_dir))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the daily picks for equal risk contribution.

    One row per pick. Inverse volatility overweights correlated picks; these weights account for their correlations.
    """
    closes = materialize(
        stages.panel(spark, data_dir).select(*PANEL_KEY, "close_price"), "closes"
    )
    predictions = scores.scored_panel(
        stages.current_scores(spark, data_dir), scores.tradable_bars(closes)
    )
    return risk_parity.risk_parity_weights(portfolio.daily_picks(predictions), closes)


def top_n_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest for several portfolio sizes.

    One row per size from 1 to 100. Smaller portfolios track the scores closely; larger ones diversify risk.
    """
    return sweeps.top_n_sweep(stages.stored_predictions(spark, data_dir))


def watchlist_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest separately for each watchlist.

    One row per watchlist and portfolio (strategy or benchmark). Picks, weights and benchmark use only its members.
    """
    predictions = stages.stored_predictions(spark, data_dir)
    return sweeps.watchlist_backtests(predictions, load(spark, data_dir, "watchlists"))


def feature_strategy_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each technical feature as a ranking signal, in both directions.

    One row per feature and direction, giving model-free momentum and reversal baselines.
    """
    return sweeps.feature_strategy_backtests(
        stages.model_table_without_news(spark, data_dir)
    )
