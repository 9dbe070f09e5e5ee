"""Read and write stage tables. Paths ending in ``.csv`` or ``.csv.gz`` are CSV with a header; others are Parquet."""

import re
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tickerloom import schemas
from tickerloom.functions.parsing import wall_clock_date, whole_number
from tickerloom.runtime import filesystem
from tickerloom.runtime.sizing import input_bytes

# Case-insensitive column aliases for the headers used in market-data and news exports.
_HEADER_ALIASES = {
    "trade_date": ("date",),
    "news_date": ("date",),
    "date_text": ("trade_date", "news_date", "date"),
    "open_price": ("open",),
    "high_price": ("high",),
    "low_price": ("low",),
    "close_price": ("close",),
    "bar_id": ("file_id",),
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null. A sentinel that never occurs in the data preserves quoted empty strings.
_NULL_SENTINEL = "\0\0"
# A multiline CSV file is read by a single task, so limit the size of output files.
_CSV_ROWS_PER_FILE = 1_000_000
_CSV_BYTES_PER_TASK = 128 << 20
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A\uFEFF?{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
# Matches Spark output in a table directory: data files, markers, checksums, and staging and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_|spark-staging-)|\w+=")


class MissingInputError(FileNotFoundError):
    """Raised when a job's input does not exist."""


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


class UnsafeOverwriteError(FileExistsError):
    """Raised when an output path contains files that must not be overwritten."""


def is_csv(path: str) -> bool:
    """Return whether ``path`` has a CSV extension."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def sidecar_path(path: str, label: str) -> str:
    """Return the path of a Parquet sidecar table for the table at ``path``."""
    return f"{path.rstrip('/').removesuffix('.csv').removesuffix('.parquet')}_{label}"


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional: Collection[str] = (),
    keep_others: bool = False,
) -> DataFrame:
    """Read a table, matching columns to ``schema`` by case-insensitive name and casting them to the declared types.

    Extra columns are dropped unless ``keep_others`` is set. Missing columns are null if in ``optional``, else an error.
    """
    source_df = _open(spark, path)
    unmatched_fields = {
        field.name.lstrip("\ufeff").lower(): field for field in source_df.schema
    }
    columns, missing_columns = [], []
    for target in schema:
        candidate_names = (target.name, *_HEADER_ALIASES.get(target.name, ()))
        source = next(
            (
                unmatched_fields.pop(name)
                for name in candidate_names
                if name in unmatched_fields
            ),
            None,
        )
        if source is not None:
            columns.append(_resolve_column(source, target))
        elif target.name in optional:
            columns.append(F.lit(None).cast(target.dataType).alias(target.name))
        else:
            missing_columns.append(target.name)
    if missing_columns:
        raise MissingColumnError(
            f"{path} lacks {', '.join(missing_columns)}; its columns are {source_df.columns}."
        )
    extra_columns = (
        [f"`{field.name}`" for field in unmatched_fields.values()]
        if keep_others
        else []
    )
    return source_df.select(*columns, *extra_columns)


def parquet_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or Zstandard if unset. Spark's default compresses float columns poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the table at ``path``. CSV is written with a header, no index column, and all values verbatim.

    Only complete or partial Spark output is overwritten, so a mistyped path cannot delete unrelated files.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    if is_csv(path):
        writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE).csv(path)
    else:
        writer.parquet(path, compression=parquet_codec(df.sparkSession))


def write_lines(
    df: DataFrame, path: str, partition_col: str, line_col: Column | str = "line"
) -> None:
    """Overwrite ``path`` with one text file of ``line_col`` values per ``partition_col`` value, sorted by ``place``.

    ``line_col`` is evaluated after the shuffle and sort, so numeric values need not be shuffled as strings.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    sorted_df = (
        df.repartition(partition_col)
        .sortWithinPartitions(partition_col, "place")
        .select(partition_col, line_col)
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(partition_col).text(path)


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` and read it back, so downstream steps do not recompute it."""
    write_table(df, path, partition_by)
    if is_csv(path):
        return read_table(df.sparkSession, path, df.schema)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    if filesystem.exists(spark, f"{path}/_SUCCESS"):
        return
    for name in filesystem.entries(spark, path):
        if not _SPARK_OUTPUT_PATTERN.match(name):
            raise UnsafeOverwriteError(
                f"Writing a table to {path} would destroy {name}. Choose another output path."
            )


def _open(spark: SparkSession, path: str) -> DataFrame:
    try:
        if not is_csv(path):
            return spark.read.parquet(path)
        options = {
            "multiLine": not _should_split_csv(spark, path),
            "nullValue": _NULL_SENTINEL,
        }
        return spark.read.options(**_CSV_OPTIONS, **options, enforceSchema=False).csv(
            path
        )
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(
                f"There is no table at {path}. Run the stage that writes it first."
            ) from None
        raise


def _should_split_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a CSV table has a file too large for one task and a parallel scan finds one record per line."""
    lines_df = spark.read.text(path)
    line = F.col("value")
    if input_bytes(lines_df) <= _CSV_BYTES_PER_TASK:
        return False
    large_files_df = lines_df.filter(F.col("_metadata.file_size") > _CSV_BYTES_PER_TASK)
    return (
        not large_files_df.isEmpty()
        and lines_df.filter(
            line.contains('"') & ~line.rlike(_CSV_RECORD_PATTERN)
        ).isEmpty()
    )


def _resolve_column(source: StructField, target: StructField) -> Column | str:
    if (source.name, source.dataType) == (target.name, target.dataType):
        return target.name
    column = F.col(f"`{source.name}`")
    typed = (
        _cast_string(column, target.dataType)
        if source.dataType == schemas.STRING
        else column.try_cast(target.dataType)
    )
    return typed.alias(target.name)


def _cast_string(text: Column, kind: DataType) -> Column:
    if kind == schemas.DATE:
        return wall_clock_date(text)
    if kind == schemas.LONG:
        return whole_number(text)
    if kind == schemas.DOUBLE:
        return F.nanvl(text.try_cast(kind), F.lit(None))
    return text.try_cast(kind)
