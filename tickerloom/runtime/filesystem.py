"""Small-file I/O through the Hadoop FileSystem API, so it works on any storage backend that holds the tables."""

import json
from collections.abc import Iterator
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_TEMP_SUFFIX = ".draft"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names in the directory ``path``. A file yields its own name; a missing path yields nothing."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory at ``path``, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def fingerprint(spark: SparkSession, path: str) -> int | None:
    """Hash the paths, sizes and modification times of the files at ``path``. Return None if there are no files."""
    if not exists(spark, path):
        return None
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file fully into memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the directory if it does not exist and return its fully qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Persist a small dict, such as job progress, as JSON. A crash leaves either the old or the new version intact."""
    fs, temp_path = resolve_hadoop_path(spark, path + _TEMP_SUFFIX)
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop.Path(path)), rename_options
    )


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the metadata written by :func:`write_metadata`, or return an empty dict if no write has completed."""
    # Some file systems delete the old file before renaming the temp file, which is fully written by then.
    existing_path = next(
        (
            candidate
            for candidate in (path, path + _TEMP_SUFFIX)
            if exists(spark, candidate)
        ),
        None,
    )
    try:
        return json.loads(read_bytes(spark, existing_path)) if existing_path else {}
    except json.JSONDecodeError:
        return {}
