"""Shared helpers for corpus operators: word tokenization, document keys, result joins and sampling.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators add columns to their input,
replacing any of the same name. All other columns pass through unchanged, regardless of their names.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY_COLUMNS = ("doc", "version")
# Makes documents with a null id sort last.
NULL_ID_SENTINEL = 2**63 - 1
MAX_EXAMPLES = 20_000

_UNIFORM_RESOLUTION = 2**53


def extract_words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. A null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def document_key() -> dict[str, Column]:
    """Return the key that identifies and orders documents: id, then text hash. Rows with equal keys are one document."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        "version": F.xxhash64("text"),
    }


def select_with_key(docs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the :func:`document_key` columns followed by ``columns``."""
    return docs_df.select(
        *(expr.alias(name) for name, expr in document_key().items()), *columns
    )


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_output: Callable[[Column], Column],
    join_keys: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left-join ``results_df`` to ``docs_df`` and add the fields of the struct returned by ``build_output``.

    ``build_output`` receives the matching result row as a struct, or null if there is no match. ``join_keys`` maps each
    key column of ``results_df`` to an expression on ``docs_df``. Results grow with the corpus, so they are never
    broadcast, and a shuffle hash join avoids sorting the texts.
    """
    join_keys = join_keys or document_key()
    result_col = temp_column_name()
    temp_key_cols = {name: temp_column_name() for name in join_keys}
    joined_df = docs_df.withColumns(
        {temp_key_cols[name]: expr for name, expr in join_keys.items()}
    ).join(
        results_df.select(F.struct("*").alias(result_col)).hint("shuffle_hash"),
        [F.col(temp_key_cols[name]) == F.col(result_col)[name] for name in join_keys],
        "left",
    )
    return with_struct_fields(joined_df, build_output(F.col(result_col))).drop(
        result_col, *temp_key_cols.values()
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform pseudo-random value strictly between 0 and 1 that is deterministic across runs."""
    return (
        F.pmod(F.xxhash64(*columns), F.lit(_UNIFORM_RESOLUTION)).bitwiseOR(1)
        / _UNIFORM_RESOLUTION
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows for model fitting. The sample is deterministic and independent of partitioning."""
    sample_key = hash_to_uniform(*df.columns)
    # Pre-filter so that each task does not send ``limit`` rows to the single task that applies the final limit.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit)


def sample_labelled_texts(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``text`` and ``label_col`` for at most ``max_examples`` documents with a non-null label."""
    sampled_labels_df = bounded_sample(
        labels_df.select("doc_id", label_col).dropna(), max_examples
    )
    return (
        docs_df.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .select("text", label_col)
    )


def sample_trusted_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the ``text`` of at most ``max_examples`` documents whose ``quality`` label is 1."""
    return sample_labelled_texts(
        docs_df, labels_df.filter(F.col("quality") == 1), "quality", max_examples
    ).select("text")
