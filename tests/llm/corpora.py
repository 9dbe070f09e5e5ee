"""Helpers for building small synthetic test corpora and checking results."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that collide with the operators' intermediate or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "version",
    "row",
    "lines",
    "words",
    "size",
    "kept",
    "score",
    "first",
    "parts",
    "a.b",
    "two words",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, vocab_size: int = 3000) -> str:
    """Generate deterministic text with a Zipf-like word frequency distribution."""
    rng = random.Random(str(seed))
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def create_corpus_df(
    spark: SparkSession, rows: Sequence[tuple | str | None]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their zero-based index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(df: DataFrame, *overwritten_columns: str) -> list[dict]:
    """Assert that the conflicting columns, except ``overwritten_columns``, are unchanged and return the sorted rows.

    Also checks that the result is non-empty and has no duplicate or intermediate columns.
    """
    assert len(set(df.columns)) == len(df.columns)
    assert not [name for name in df.columns if name.startswith("_")]
    rows = collect_sorted_rows(df)
    assert rows
    assert all(
        (row[name] == "mine") != (name in overwritten_columns)
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    return rows


def collect_sorted_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by the first column with nulls last."""
    return df.toArrow().sort_by(df.columns[0]).to_pylist()


def values(df: DataFrame, column: str) -> list:
    return [row[column] for row in collect_sorted_rows(df)]
