"""Deduplicate lines, paragraphs and passages across a corpus by hashing normalised text units."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    WordBatch,
    hash_words,
    get_bytes_and_offsets,
    slice_by_bytes,
    hash_windows,
)
from tickerloom.llm.documents import (
    KEY_COLUMNS,
    WORD_PATTERN,
    join_results,
    select_with_key,
)

_OCCURRENCES_SCHEMA = "doc long, version long, first int, end int, digest long, check int, sure boolean, beaten boolean"
_RESULT_SCHEMA = "text string, removed_spans array<struct<start: int, end: int>>, n_removed_words long"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ANCHOR_WORDS = 3


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting a text into deduplication units.

    A block ends at ``line_breaks`` consecutive line breaks: 1 for lines, 2 for paragraphs. Every block containing a
    word is a unit. The whole text is also a unit, compared verbatim, so an exact duplicate is removed along with its
    short lines. Short phrases recur naturally, so a block or text of fewer than ``min_words`` words is deduplicated
    only if it is boilerplate, meaning it occurs in at least ``min_documents`` documents across the corpus.

    Copied passages rarely start on a line boundary, so line matching misses them. Unless ``passage_words`` is None,
    windows of four fifths that many words are therefore units too. Their start positions are content-defined
    (winnowing) and dense enough that every repeated passage of ``passage_words`` words contains one window. Up to a
    fifth that many words may remain at either end of a passage, unless both texts begin or end there.
    """

    line_breaks: int = 1
    min_words: int = 3
    passage_words: int | None = 50
    min_documents: int = 10

    def cut(self, texts: pa.Array, words: WordBatch) -> tuple[np.ndarray, ...]:
        """Return each block's and window's word range (end exclusive) and whether its repeats are always removed."""
        unit_ranges = [
            self._blocks(texts, words),
            *([self._passages(words)] if self.passage_words else []),
        ]
        return tuple(map(np.concatenate, zip(*unit_ranges)))

    def between(self, boundaries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the non-empty word ranges between consecutive ``boundaries``, in the same format as :meth:`cut`."""
        boundaries = np.unique(boundaries)
        return boundaries[:-1], boundaries[1:], np.diff(boundaries) >= self.min_words

    def _blocks(self, texts: pa.Array, words: WordBatch) -> tuple[np.ndarray, ...]:
        line_ends = np.flatnonzero(get_bytes_and_offsets(texts)[0] == ord("\n"))
        next_word, break_counts = np.unique(
            np.searchsorted(words.byte_starts, line_ends), return_counts=True
        )
        return self.between(
            np.union1d(words.bounds, next_word[break_counts >= self.line_breaks])
        )

    def _passages(self, words: WordBatch) -> tuple[np.ndarray, ...]:
        n_candidates = self.passage_words // 5 + 1
        length = self.passage_words - n_candidates + 1
        anchors, words_left = hash_windows(words, min(_ANCHOR_WORDS, length))
        min_hash_offsets = sliding_window_view(
            np.pad(anchors, (0, n_candidates)), n_candidates
        ).argmin(axis=1)
        passage_starts = np.flatnonzero(words_left >= self.passage_words)
        long_enough = np.diff(words.bounds) >= self.passage_words
        edge_starts = (
            words.bounds[:-1][long_enough],
            words.bounds[1:][long_enough] - length,
        )
        starts = np.flatnonzero(
            np.bincount(
                np.concatenate(
                    (passage_starts + min_hash_offsets[passage_starts], *edge_starts)
                )
            )
        )
        return starts, starts + length, np.ones(len(starts), bool)


def remove_repeated_units(
    docs: DataFrame, units: UnitConfig = UnitConfig()
) -> DataFrame:
    """Keep the first occurrence of each unit, ordered by ``doc_id`` and position, and remove its duplicates.

    Matching ignores case and whitespace. Returns all rows, with the remaining ``text``, ``n_removed_words`` and
    ``removed_spans``. Each span is a zero-based, end-exclusive range of code points removed from the original text,
    including the whitespace on one side.

    Null and empty texts are unchanged, long texts are not truncated, and an exact duplicate of at least ``min_words``
    words becomes empty. Null ids sort last. Rows with the same id and text are treated as one document and get the
    same result; different texts with the same id are ordered by hash. Empty input produces empty output, and other
    columns pass through.
    """
    occurrences = select_with_key(docs, "text").mapInArrow(
        lambda batches: _iter_occurrences(batches, units), _OCCURRENCES_SCHEMA
    )
    duplicates = _find_duplicate_units(occurrences, units.min_documents)
    duplicates_by_doc = duplicates.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(F.array("first", "end"))).alias("units")
    )
    return join_results(
        docs,
        duplicates_by_doc,
        lambda matched: F.arrow_udf(_remove_units_from_batch, _RESULT_SCHEMA)(
            "text", matched["units"]
        ),
    )


def _find_duplicate_units(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return all but the first occurrence of each unit that is eligible for deduplication.

    If a batch already marked a unit as eligible (``sure``), only its first occurrence there needs global ranking. The
    known duplicates (``beaten``) are salted by document, so a unit in a third of the corpus does not skew one task.
    """
    unit_window = Window.partitionBy("digest", "check", "salt")
    ranked = occurrences.withColumn(
        "salt", F.when(F.col("beaten"), F.xxhash64(*KEY_COLUMNS))
    )
    ranked = ranked.withColumn(
        "later",
        F.col("beaten")
        | (F.rank().over(unit_window.orderBy(*KEY_COLUMNS, "first")) > 1),
    )
    ranked = ranked.withColumn(
        "documents", F.dense_rank().over(unit_window.orderBy(*KEY_COLUMNS))
    )
    is_eligible = F.bool_or(F.col("sure") | (F.col("documents") >= min_documents)).over(
        unit_window
    )
    return ranked.withColumn("counts", is_eligible).filter(
        F.col("later") & F.col("counts")
    )


def _iter_occurrences(
    batches: Iterator[pa.RecordBatch], units: UnitConfig
) -> Iterator[pa.RecordBatch]:
    """Yield unit occurrences, setting ``sure`` for units that are long enough or in enough of the batch's documents."""
    for batch in batches:
        occurrences = pa.concat_tables(
            _hash_units(batch[rows], units) for rows in slice_by_bytes(batch["text"])
        )
        occurrences = occurrences.sort_by(
            [(name, "ascending") for name in ("digest", "check", *KEY_COLUMNS, "first")]
        )
        is_new_unit = _changes(occurrences, "digest", "check")
        is_new_position = _changes(occurrences, *KEY_COLUMNS, "first")
        position_ids = np.cumsum(is_new_unit | is_new_position)
        first_position_ids = np.maximum.accumulate(
            np.where(is_new_unit, position_ids, 0)
        )
        unit_ids = np.cumsum(is_new_unit)
        doc_counts = np.bincount(
            unit_ids[is_new_unit | _changes(occurrences, *KEY_COLUMNS)]
        )[unit_ids]
        is_eligible = occurrences["sure"].to_numpy() | (
            doc_counts >= units.min_documents
        )
        occurrences = occurrences.drop_columns("sure").append_column(
            "sure", pa.array(is_eligible)
        )
        yield from occurrences.append_column(
            "beaten", pa.array(is_eligible & (position_ids > first_position_ids))
        ).to_batches(1 << 16)


def _changes(table: pa.Table, *columns: str) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any of ``columns``."""
    changed = np.ones(len(table), bool)
    changed[1:] = np.any(
        [np.diff(table[name].to_numpy()) != 0 for name in columns], axis=0
    )
    return changed


def _hash_units(docs: pa.RecordBatch, units: UnitConfig) -> pa.Table:
    """Return each unit's word range within its document and a 96-bit digest; 64 bits would collide at web scale."""
    texts = pc.utf8_lower(docs["text"])
    words = hash_words(texts)
    substring_units = np.array(units.cut(texts, words))
    doc_units = np.array(units.between(words.bounds))
    starts, ends, is_eligible = np.hstack((substring_units, doc_units))
    rows = words.rows[starts]
    hashes = memoryview(words.hashes)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in zip(*substring_units[:2].tolist())
    ]
    digests += [
        xxhash.xxh3_128_digest(text.as_buffer())
        for text in docs["text"].take(rows[len(digests) :])
    ]
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return pa.table(
        {
            **{name: docs[name].take(rows) for name in KEY_COLUMNS},
            "first": (starts - words.bounds[rows]).astype(np.int32),
            "end": (ends - words.bounds[rows]).astype(np.int32),
            "digest": digest_halves[:, 0],
            "check": digest_halves[:, 1].astype(np.int32),
            "sure": is_eligible.astype(bool),
        }
    )


def _remove_units_from_batch(texts: pa.Array, units: pa.Array) -> pa.Array:
    results = [
        _remove_units_from_text(text.as_py(), duplicates.as_py() or [])
        for text, duplicates in zip(texts, units)
    ]
    return pa.array(
        results,
        pa.struct(
            {
                "text": pa.string(),
                "removed_spans": _SPANS_TYPE,
                "n_removed_words": pa.int64(),
            }
        ),
    )


def _remove_units_from_text(
    text: str | None, units: list[list[int]]
) -> tuple[str | None, list[tuple[int, int]], int]:
    if not units:
        return text, [], 0
    merged_ranges = units[:1]
    for first, end in units:
        if first > merged_ranges[-1][1]:
            merged_ranges.append([first, end])
        merged_ranges[-1][1] = max(merged_ranges[-1][1], end)

    offsets = [
        0,
        *(offset for word in re.finditer(WORD_PATTERN, text) for offset in word.span()),
        len(text),
    ]
    spans = []
    for first, end in merged_ranges:
        (prev_end, start), (stop, next_start) = (
            offsets[2 * first : 2 * first + 2],
            offsets[2 * end : 2 * end + 2],
        )
        at_start = first == 0
        at_end = 2 * end + 2 == len(offsets)
        # Keep the whitespace on the side with more line breaks, so the surrounding lines are not joined.
        keep_trailing = (
            at_end
            or not at_start
            and text.count("\n", stop, next_start) > text.count("\n", prev_end, start)
        )
        spans.append(
            (
                prev_end if keep_trailing or at_start else start,
                stop if keep_trailing and not at_end else next_start,
            )
        )
    retained_spans = zip(
        [0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]
    )
    return (
        "".join(text[start:end] for start, end in retained_spans),
        spans,
        sum(end - first for first, end in merged_ranges),
    )
