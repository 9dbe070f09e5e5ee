"""Queries for daily return statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.study import publish_return_matrices, study_returns
from tickerloom.jobs.universes import study_universes
from tickerloom.operators import correlation, distribution, factor, performance
from tickerloom.plans import stages
from tickerloom.sources.inputs import input_path, load


def return_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full exploratory analysis and return the moments and tail statistics of returns.

    One row per ticker plus one pooled row. The job also writes correlations, histograms, densities and
    autocorrelation.
    """
    return study_returns(
        spark,
        stages.write_stage(stages.panel(spark, data_dir), "panel"),
        stages.new_output_path(spark, "study"),
    )


def universe_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploratory analysis separately for each watchlist.

    One row per watchlist and member, plus one pooled row per watchlist, with the gaps in its return matrix and its mean
    correlation.
    """
    panel_path = stages.write_stage(stages.panel(spark, data_dir), "panel")
    return study_universes(
        spark,
        panel_path,
        input_path(data_dir, "watchlists"),
        stages.new_output_path(spark, "universes"),
    )


def return_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-bin density histogram of returns, per ticker and pooled.

    One row per group and bin, including empty bins, from the minimum return to the maximum.
    """
    return distribution.return_histogram(stages.stored_returns(spark, data_dir))


def return_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density of returns, per ticker and pooled.

    Evaluated at 200 evenly spaced points per group, to overlay on its histogram. Outliers get no special treatment.
    """
    return distribution.return_density(stages.stored_returns(spark, data_dir))


def normal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a normal distribution to the pooled returns, as a baseline for assessing fat tails.

    Evaluated at 100 evenly spaced points that extend slightly beyond the minimum and maximum return.
    """
    return distribution.normal_fit(stages.returns(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles (historical value at risk) of returns, per ticker and pooled.

    Seven rows per group. Each value is an observed return, with a rank error of at most 0.03% of the row count.
    """
    return distribution.approx_return_quantiles(stages.stored_returns(spark, data_dir))


def volatility_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of absolute returns for up to 40 lags, per ticker.

    Values that stay outside the 95% confidence ``band`` indicate volatility clustering, which is why volatility is a
    feature.
    """
    return distribution.volatility_autocorrelation(stages.returns(spark, data_dir))


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's buy-and-hold return, risk and maximum drawdown.

    One row per ticker, with the same metrics used to evaluate portfolios.
    """
    return performance.ticker_performance(stages.panel(spark, data_dir))


def returns_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each watchlist's returns into a date-by-ticker matrix.

    One row per watchlist and date, with an array of member returns in ticker order. Missing returns are null.
    """
    panel_path = stages.write_stage(stages.panel(spark, data_dir), "panel")
    return publish_return_matrices(
        spark,
        panel_path,
        input_path(data_dir, "watchlists"),
        stages.new_output_path(spark, "matrices"),
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation for every pair of tickers.

    One row per unordered pair, over their overlapping dates. For a large universe use :func:`correlated_peers` instead.
    """
    return correlation.correlation_matrix(stages.returns(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each watchlist's diversification by year.

    One row per watchlist and year with the mean and range of its pairwise correlations. A high mean indicates poor
    diversification.
    """
    return correlation.watchlist_correlations(
        stages.returns(spark, data_dir), load(spark, data_dir, "watchlists")
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers.

    One row per ticker and peer with at least 60 overlapping days. The search is exact, but never materializes the full
    correlation matrix.
    """
    return correlation.correlated_peers(stages.returns(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into the connected components of their correlation graph.

    One row per ticker. The correlation threshold for an edge is 0.7. Picks from the same cluster are effectively a
    single exposure.
    """
    return correlation.correlation_clusters(stages.returns(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the common market factor.

    One row per ticker. ``explained_share`` is the systematic (non-diversifiable) fraction of total variance.
    """
    return factor.market_factor(stages.returns(spark, data_dir))
