"""Helpers for building the Spark session, creating small DataFrames and running jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature plan alone fills the default codegen cache of 100 classes, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Unspecified settings come from ``spark-submit`` and the cluster defaults."""
    builder = SparkSession.builder.appName("tickerloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, converting NaN to null.

    The rows are passed through Arrow, so no Python worker is needed to read them.
    """
    arrow_schema = to_arrow_schema(schema)
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), schema)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run independent Spark jobs for the items concurrently in the caller's job group. Results are in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
