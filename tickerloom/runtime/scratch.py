"""Intermediate tables, stored in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime.filesystem import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    return f"{_scope_folder.get() or _application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage. Unlike a cache, it survives executor loss, and downstream queries retain column
    pruning, filter pushdown and accurate size statistics for join planning.
    """
    path = scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Put the block's scratch tables in a new directory and delete it on exit, so streaming jobs do not leak files."""
    scope_dir = scratch_path(spark, "scope")
    fs, hadoop_path = resolve_hadoop_path(spark, scope_dir)
    fs.mkdirs(hadoop_path)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs.delete(hadoop_path, True)


def _application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory, creating it on first use. Hadoop deletes it on application exit."""
    checkpoint_dir = _checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_folders:
        app_dir = f"{checkpoint_dir}/tickerloom-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, app_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders.setdefault(cache_key, app_dir)
    return _application_folders[cache_key]


def _checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return spark.sparkContext.getCheckpointDir()
