"""Exploratory analysis of daily returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.operators import distribution
from tickerloom.operators.correlation import correlation_matrix
from tickerloom.operators.wide import list_columns, pivot_returns, returns_wide
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.session import run_concurrently
from tickerloom.sources.tables import sidecar_path, read_table, store, write_table

STUDY_TABLES = {
    "return_moments": distribution.return_moments,
    "correlation_matrix": correlation_matrix,
    "return_histogram": distribution.return_histogram,
    "return_density": distribution.return_density,
    "normal_fit": distribution.normal_fit,
    "volatility_autocorrelation": distribution.volatility_autocorrelation,
}


def study_returns(
    spark: SparkSession, panel_path: str, output_dir: str, tickers: Sequence[str] = ()
) -> DataFrame:
    """Write the moments, correlations, histograms, densities and autocorrelation of returns; return the moments.

    If ``tickers`` is given, filter to those tickers and also write ``return_matrix`` with one column per ticker.
    """
    returns_df = _materialize_returns(spark, panel_path, tickers)
    if tickers:
        write_table(pivot_returns(returns_df, tickers), f"{output_dir}/return_matrix")
    return run_concurrently(
        spark,
        lambda name: store(STUDY_TABLES[name](returns_df), f"{output_dir}/{name}"),
        STUDY_TABLES,
    )[0]


def publish_return_matrices(
    spark: SparkSession, panel_path: str, watchlists_path: str, output_path: str
) -> DataFrame:
    """Overwrite each watchlist's date-by-ticker return matrix. Column labels go to the side table ``<output>_columns``."""
    returns_df = _materialize_returns(spark, panel_path)
    watchlists_df = read_table(spark, watchlists_path, schemas.WATCHLISTS)
    column_labels_df = store(
        list_columns(returns_df, watchlists_df), sidecar_path(output_path, "columns")
    )
    return store(returns_wide(returns_df, column_labels_df), output_path)


def _materialize_returns(
    spark: SparkSession, panel_path: str, tickers: Sequence[str] = ()
) -> DataFrame:
    panel_df = read_table(spark, panel_path, schemas.PANEL, optional=["volume"])
    panel_df = panel_df.filter(panel_df.ticker.isin(*tickers)) if tickers else panel_df
    return materialize(distribution.study_returns(panel_df), "returns")
