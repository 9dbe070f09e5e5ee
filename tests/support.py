"""Test helpers for building small DataFrames and comparing tables."""

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.plans.statements import build_statement
from tickerloom.sources.inputs import INPUT_SCHEMAS, input_path

FIRST_DAY = date(2021, 1, 1)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=int(offset))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set Spark config values, resetting them to their defaults on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        connection.read_parquet(input_path(data_dir, name)).create_view(name)
    return connection


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()


def create_arrow_table(rows: Sequence[tuple], schema: StructType) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    return pa.table(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(arrow_schema)
        ],
        schema=arrow_schema,
    )


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, preserving NaN values."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def make_raw_bar(
    bar_id: int,
    ticker: str | None,
    bar_date: int | str | None,
    close: float | None,
    **overrides: object,
) -> tuple:
    """Build a raw bar for ``bar_date``, a day offset or date string. OHLC prices default to ``close``."""
    defaults = {
        "bar_id": bar_id,
        "date_text": (
            day(bar_date).isoformat() if isinstance(bar_date, int) else bar_date
        ),
        **dict.fromkeys(schemas.PRICES, close),
        "volume": 100,
        "ticker": ticker,
        "loaded_at": datetime(2024, 1, 1),
    }
    return tuple({**defaults, **overrides}.values())


def create_panel_df(
    spark: SparkSession,
    closes: Mapping[str, Sequence[float]],
    volumes: Sequence[int] = (),
) -> DataFrame:
    """Create a clean panel over consecutive days, with all OHLC prices set to the close."""
    rows = [
        (ticker, day(i), *[float(close)] * 4, volumes[i] if volumes else 1)
        for ticker, series in closes.items()
        for i, close in enumerate(series)
    ]
    return create_df(spark, rows, schemas.PANEL)


def create_returns_df(
    spark: SparkSession, returns: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Create a DataFrame of log returns over consecutive days, omitting days whose return is NaN."""
    rows = [
        (ticker, day(i), float(value))
        for ticker, series in returns.items()
        for i, value in enumerate(series)
        if not math.isnan(value)
    ]
    return create_df(spark, rows, "ticker string, trade_date date, log_return double")


def generate_random_walks(
    n_tickers: int, n_days: int, seed: int = 0
) -> dict[str, np.ndarray]:
    log_returns = np.random.default_rng(seed).normal(0, 0.02, (n_tickers, n_days))
    return {
        f"T{i:03}": 50 * np.exp(np.cumsum(series))
        for i, series in enumerate(log_returns)
    }


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values sorted by ``order_by``, defaulting to any ticker and date columns present."""
    order_by = order_by or [
        key for key in (*schemas.PANEL_KEY, "news_date") if key in df.columns
    ]
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        if actual_row != expected_row:
            mismatches = {
                name: (value, expected_row[name])
                for name, value in actual_row.items()
                if not _values_match(value, expected_row[name], tolerance)
            }
            assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
