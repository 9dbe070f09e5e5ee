"""Exploratory analysis of returns for multiple ticker universes in a single pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators import distribution
from tickerloom.operators.correlation import watchlist_pair_correlations
from tickerloom.operators.distribution import POOLED_TICKER, as_pools
from tickerloom.operators.watchlists import fan_out_to_watchlists
from tickerloom.operators.wide import csv_line, csv_lines, list_columns, returns_wide
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.session import run_concurrently
from tickerloom.sources.tables import read_table, store, write_lines

_MOMENT_COLUMNS = (
    "return_count",
    "mean_return",
    "std_return",
    "excess_kurtosis",
    "tail_share",
)


def study_universes(
    spark: SparkSession, panel_path: str, watchlists_path: str, output_dir: str
) -> DataFrame:
    """Compute return statistics per watchlist and return a summary with one row per member and one per watchlist.

    ``matrices`` contains one CSV file per watchlist, with a named column per member. The other tables hold each
    watchlist's correlations and pooled distribution, and each ticker's distribution and autocorrelation. Per-ticker
    results are stored once, even if the ticker is on several watchlists.
    """
    watchlists_df = read_table(spark, watchlists_path, schemas.WATCHLISTS)
    panel_df = read_table(spark, panel_path, schemas.PANEL, optional=["volume"])
    filtered_panel_df = panel_df.join(
        watchlists_df.select("ticker").distinct(), "ticker"
    )
    returns_df = materialize(distribution.study_returns(filtered_panel_df), "returns")
    members_df = store(list_columns(returns_df, watchlists_df), f"{output_dir}/members")
    watchlist_returns_df = materialize(
        fan_out_to_watchlists(members_df.select("list_id", "ticker"), returns_df),
        "listed",
    )
    pooled_returns_df = watchlist_returns_df.withColumn("ticker", F.col("list_id"))

    def key_by_list_id(df: DataFrame) -> DataFrame:
        return df.withColumnRenamed("ticker", "list_id").drop("pooled")

    def drop_pooled_rows(df: DataFrame) -> DataFrame:
        return df.filter("NOT pooled").drop("pooled")

    tables = {
        "correlations": watchlist_pair_correlations(returns_df, members_df),
        "pooled_moments": key_by_list_id(
            distribution.return_moments(pooled_returns_df, groups=as_pools)
        ),
        "pooled_histogram": key_by_list_id(
            distribution.return_histogram(pooled_returns_df, groups=as_pools)
        ),
        "pooled_density": key_by_list_id(
            distribution.return_density(pooled_returns_df, groups=as_pools)
        ),
        "normal_fit": distribution.normal_fit(watchlist_returns_df, by=["list_id"]),
        "return_moments": drop_pooled_rows(distribution.return_moments(returns_df)),
        "return_histogram": drop_pooled_rows(distribution.return_histogram(returns_df)),
        "return_density": drop_pooled_rows(distribution.return_density(returns_df)),
        "volatility_autocorrelation": distribution.volatility_autocorrelation(
            returns_df
        ),
    }
    stored_tables = dict(
        zip(
            tables,
            run_concurrently(
                spark, lambda name: store(tables[name], f"{output_dir}/{name}"), tables
            ),
        )
    )
    write_lines(
        csv_lines(returns_wide(returns_df, members_df), members_df),
        f"{output_dir}/matrices",
        "list_id",
        csv_line(),
    )
    day_counts_df = watchlist_returns_df.groupBy("list_id").agg(
        F.count_distinct("trade_date").alias("days")
    )
    return store(
        _build_summary(members_df.join(day_counts_df, "list_id"), stored_tables),
        f"{output_dir}/summary",
    )


def _build_summary(members_df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Return the moments, empty matrix cell count and mean correlation for each member and each watchlist."""
    pairs_df = tables["correlations"]
    mean_correlation = F.avg("correlation").alias("mean_correlation")
    exploded_pairs_df = pairs_df.withColumn(
        "ticker", F.explode(F.array("ticker_a", "ticker_b"))
    )
    member_stats_df = (
        members_df.join(tables["return_moments"], "ticker")
        .join(
            exploded_pairs_df.groupBy("list_id", "ticker").agg(mean_correlation),
            ["list_id", "ticker"],
            "left",
        )
        .withColumns({"pooled": F.lit(False), "cells": F.col("days")})
    )
    pooled_stats_df = (
        members_df.groupBy("list_id")
        .agg(F.sum("days").alias("cells"))
        .join(tables["pooled_moments"], "list_id")
        .join(pairs_df.groupBy("list_id").agg(mean_correlation), "list_id", "left")
        .withColumns({"pooled": F.lit(True), "ticker": F.lit(POOLED_TICKER)})
    )
    empty_cells = (F.col("cells") - F.col("return_count")).alias("empty_cells")
    columns = (
        "list_id",
        "pooled",
        "ticker",
        *_MOMENT_COLUMNS,
        empty_cells,
        "mean_correlation",
    )
    return member_stats_df.select(*columns).union(pooled_stats_df.select(*columns))
