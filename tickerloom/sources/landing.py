"""Landing directory I/O: one CSV file per download, named ``<file id>_<label>.csv``.

The label is percent-encoded; for price files it is the ticker. A file named just ``<label>.csv`` gets ID 0.
A label too long for a file name is prepended to the file as its own line and replaced by ``%`` in the name.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.runtime import filesystem
from tickerloom.runtime.scratch import materialize
from tickerloom.runtime.session import create_small_df
from tickerloom.runtime.sizing import repartition_if_small
from tickerloom.schemas import STRING, schema
from tickerloom.sources.tables import MissingInputError

_FILE_NAME_PATTERN = r"^(?:(-?\d+)_)?(.*)\.csv$"
# Most file systems limit file names to 255 bytes, which must also fit the ID and the extension.
_MAX_LABEL_BYTES = 200
_EMBEDDED_LABEL_MARKER = "%"
_WHOLE_FILE_READ_OPTIONS = {"wholetext": True, "pathGlobFilter": "*.csv"}


def land_files(files_df: DataFrame, landing_dir: str, label: Column) -> None:
    """Write each archived ``(file_id, csv_text)`` row to a file in ``landing_dir``, byte for byte, from the executors.

    A file is moved to its final name only once fully written. Task retries are idempotent, as they reuse those names.
    """
    landing_uri = quote(
        filesystem.make_folder(files_df.sparkSession, landing_dir), safe=":/@"
    ).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = pyarrow.fs.FileSystem.from_uri(landing_uri)
        temp_path = f"{base_path}/.landing-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for file_id, file_label, csv_text in zip(*batch.columns):
                encoded_label = quote(file_label.as_py(), safe="")
                with fs.open_output_stream(temp_path) as stream:
                    if len(encoded_label) > _MAX_LABEL_BYTES:
                        stream.write(f"{encoded_label}\n".encode())
                        encoded_label = _EMBEDDED_LABEL_MARKER
                    stream.write(csv_text.as_buffer())
                fs.move(temp_path, f"{base_path}/{file_id}_{encoded_label}.csv")
            yield batch.select(["file_id"])

    contents_df = repartition_if_small(
        files_df.select("file_id", label.alias("label"), "csv_text"), "file_id"
    )
    contents_df.mapInArrow(write_partition, "file_id long").write.format("noop").mode(
        "append"
    ).save()


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return one ``(file_id, label, csv_text)`` row per non-empty landed file."""
    return _parse_file_id_and_label(_with_file_name(_open(spark, landing_dir)))


def materialize_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Materialize :func:`read_landed` to a scratch table for reuse, including the empty files that Spark skips."""
    files_df = _open(spark, landing_dir)
    non_empty_df = materialize(_with_file_name(files_df).hint("rebalance"), "landed")
    file_names = [(path.rpartition("/")[2],) for path in files_df.inputFiles()]
    empty_files_df = create_small_df(spark, file_names, schema(name=STRING)).join(
        non_empty_df, "name", "left_anti"
    )
    return _parse_file_id_and_label(
        non_empty_df.union(
            materialize(empty_files_df.withColumn("value", F.lit("")), "empty")
        )
    )


def read_landed_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Return the same rows as :func:`read_landed`, as a streaming DataFrame."""
    reader = spark.readStream.format("text").options(
        **_WHOLE_FILE_READ_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return _parse_file_id_and_label(_with_file_name(reader.load(landing_dir)))


def _open(spark: SparkSession, landing_dir: str) -> DataFrame:
    if not filesystem.exists(spark, landing_dir):
        raise MissingInputError(f"There is no landing folder at {landing_dir}.")
    return (
        spark.read.format("text").options(**_WHOLE_FILE_READ_OPTIONS).load(landing_dir)
    )


def _with_file_name(files_df: DataFrame) -> DataFrame:
    return files_df.select(F.col("_metadata.file_name").alias("name"), "value")


def _parse_file_id_and_label(files_df: DataFrame) -> DataFrame:
    file_name = _percent_decode(F.col("name"))
    label = F.regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
    text = F.col("value")
    has_embedded_label = label == _EMBEDDED_LABEL_MARKER
    return files_df.select(
        F.coalesce(
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, 1).try_cast("long"),
            F.lit(0),
        ).alias("file_id"),
        _percent_decode(
            F.when(has_embedded_label, F.substring_index(text, "\n", 1)).otherwise(
                label
            )
        ).alias("label"),
        F.when(has_embedded_label, F.substr(text, F.instr(text, "\n") + 1))
        .otherwise(text)
        .alias("csv_text"),
    )


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
