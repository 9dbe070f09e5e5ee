"""General-purpose DataFrame transformations for the research tables."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.parsing import date_literal, wall_clock_date
from tickerloom.operators.groups import top_n_per_group
from tickerloom.schemas import PANEL_KEY


def normalize_date(
    df: DataFrame,
    text_column: str = "date_text",
    into: str = "trade_date",
    formats: Sequence[str] = (),
) -> DataFrame:
    """Add a date column parsed from ``text_column`` without time zone conversion; null if parsing fails."""
    return df.withColumn(into, wall_clock_date(F.col(text_column), formats))


def filter_date_range(df: DataFrame, column: str, start: date, end: date) -> DataFrame:
    """Filter to rows dated between ``start`` and ``end``, inclusive."""
    return df.filter(F.col(column).between(date_literal(start), date_literal(end)))


def fill_missing(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with a constant per column."""
    return df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()}
    )


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any ``subset`` column, checking all columns by default."""
    return df.dropna(how="any", subset=None if subset is None else list(subset))


def deduplicate_by_version(
    df: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, dropping rows with a null key.

    Uses an aggregation rather than a window, so heavily duplicated keys are combined map-side before the shuffle.
    """
    latest_values = (
        F.max_by(name, version).alias(name) for name in df.columns if name not in keys
    )
    return (
        df.filter(reduce(and_, map(F.isnotnull, keys)))
        .groupBy(*keys)
        .agg(*latest_values)
    )


def union_panels(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_panel(df: DataFrame, by: Sequence[str] = PANEL_KEY) -> DataFrame:
    """Sort a DataFrame for output. No operator depends on row order; windows define their own ordering."""
    return df.orderBy(*by)


def row_counts(
    df: DataFrame, by: Sequence[str] = (), where: Column | None = None
) -> DataFrame:
    """Compute ``row_count`` per group and, if ``where`` is given, the number of ``matching_rows``."""
    conditional_counts = (
        [] if where is None else [F.count_if(where).alias("matching_rows")]
    )
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *conditional_counts)


def spot_check(
    df: DataFrame, columns: Sequence[str], ticker: str | None = None, num_rows: int = 3
) -> DataFrame:
    """Return the earliest ``num_rows`` rows per ticker for manual inspection, optionally filtered to one ``ticker``."""
    filtered = df if ticker is None else df.filter(F.col("ticker") == ticker)
    earliest = top_n_per_group(filtered, ["ticker"], ["trade_date"], num_rows, "row_no")
    return earliest.select("ticker", "row_no", "trade_date", *columns)
