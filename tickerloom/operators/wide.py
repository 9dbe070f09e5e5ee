"""Reshape returns into wide date-by-ticker matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.arrays import collect_sparse_entries, to_dense_array
from tickerloom.operators.groups import Groups
from tickerloom.operators.watchlists import watchlist_members, fan_out_to_watchlists


def pivot_returns(
    returns: DataFrame, tickers: Sequence[str], reserved: Sequence[str] = ()
) -> DataFrame:
    """Pivot returns to one column per ticker in ``tickers`` and one row per date on which any of them has a return.

    Column names are case-insensitive, so duplicate or ``reserved`` names get trailing underscores: ``AAA``, ``aaa_``.
    """
    columns = []
    used_names = {name.lower() for name in ("trade_date", *reserved)}
    for label in (tickers := list(dict.fromkeys(tickers))):
        while label.lower() in used_names:
            label += "_"
        used_names.add(label.lower())
        columns.append(label)
    position = F.array_position(F.lit(tickers).cast("array<string>"), F.col("ticker"))
    selected = returns.filter(F.col("ticker").isin(tickers)).withColumn(
        "place", position
    )
    matrix = (
        selected.groupBy("trade_date")
        .pivot("place", list(range(1, len(tickers) + 1)))
        .agg(F.first("log_return"))
    )
    return matrix.toDF("trade_date", *columns)


def list_columns(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return each watchlist's matrix columns: its tickers with returns, sorted and given a zero-based ``column_no``."""
    members = watchlist_members(watchlists)
    groups = Groups.measure(members, "list_id")
    matched = members.join(returns.select("ticker").distinct(), "ticker")
    numbered = groups.with_aggregates(
        groups.with_row_number(matched, ["ticker"], "number"), {"columns": F.count("*")}
    )
    return numbered.select(
        "list_id",
        (F.col("number") - 1).cast("int").alias("column_no"),
        "ticker",
        F.col("columns").cast("int").alias("column_count"),
    )


def returns_wide(returns: DataFrame, columns: DataFrame) -> DataFrame:
    """Build each watchlist's matrix as one row per date, with ``ticker_returns`` in :func:`list_columns` order.

    Returns are packed into one row per ticker and month before the fan-out, to avoid shuffling the keys for every cell.
    """
    daily_return = F.struct("trade_date", "log_return")
    monthly = returns.groupBy(
        "ticker", F.trunc("trade_date", "month").alias("month")
    ).agg(F.sort_array(F.collect_list(daily_return)).alias("days"))
    rows = (
        fan_out_to_watchlists(
            columns,
            monthly.select("ticker", "month", "days.trade_date", "days.log_return"),
        )
        .repartition("list_id", "month")
        .select(
            "list_id",
            "month",
            "column_no",
            "column_count",
            F.inline(F.arrays_zip("trade_date", "log_return")),
        )
        .groupBy("list_id", "month", "trade_date", "column_count")
        .agg(collect_sparse_entries("column_no", "log_return").alias("cells"))
    )
    return rows.withColumn(
        "ticker_returns", to_dense_array(F.col("cells"), F.col("column_count"))
    ).drop("month", "cells")


def csv_lines(matrices: DataFrame, columns: DataFrame) -> DataFrame:
    """Build each watchlist's header and data rows for :func:`csv_line`. Sorting by ``place`` puts the header first."""
    quoted = F.concat(
        F.lit('"'), F.replace("ticker", F.lit('"'), F.lit('""')), F.lit('"')
    )
    names = (
        columns.withColumn("name", quoted)
        .groupBy("list_id")
        .agg(collect_sparse_entries("column_no", "name").alias("cells"))
    )
    headers = names.select("list_id", F.col("cells.value").alias("names"))
    data_rows = matrices.select(
        "list_id", F.col("trade_date").alias("place"), "ticker_returns"
    )
    return headers.unionByName(data_rows, allowMissingColumns=True)


def csv_line() -> Column:
    """Format a row from :func:`csv_lines` as a line of CSV text."""
    fields = F.coalesce("names", F.col("ticker_returns").cast("array<string>"))
    first_field = F.when(F.isnotnull("names"), "trade_date").otherwise(
        F.col("place").cast("string")
    )
    return F.concat_ws(",", first_field, F.array_join(fields, ",", ""))
