"""Report job metrics to the log and to a machine-readable JSON sidecar file."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime import filesystem
from tickerloom.sources.tables import sidecar_path, store

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 20


def write_report(spark: SparkSession, output_path: str, **metrics: object) -> None:
    """Log ``metrics`` for the table at ``output_path`` and save them for :func:`read_report`."""
    report = json.loads(json.dumps(metrics, default=str))
    log.info("Wrote %s", output_path)
    for name, value in report.items():
        for line in value if isinstance(value, list) else [value]:
            log.info("  %s: %s", name, line)
    filesystem.write_metadata(spark, sidecar_path(output_path, "report.json"), report)


def read_report(spark: SparkSession, output_path: str) -> dict:
    """Return the latest metrics reported for the table at ``output_path``, or an empty dict if there is no report."""
    return filesystem.read_metadata(spark, sidecar_path(output_path, "report.json"))


def preview(df: DataFrame) -> list[dict]:
    """Return the first few rows as dicts for logging."""
    return [row.asDict() for row in df.take(_PREVIEW_ROWS)]


def write_side_table(df: DataFrame, output_path: str, suffix: str) -> dict:
    """Write ``df`` as a side table of ``output_path`` and return its row count, path and preview for the report."""
    path = sidecar_path(output_path, suffix)
    stored_df = store(df, path)
    return {
        "total": stored_df.count(),
        "table": path,
        "first": preview(stored_df.orderBy(*stored_df.columns)),
    }
