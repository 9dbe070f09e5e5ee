"""Executor-side word tokenization and hashing that operates directly on the byte buffers of Arrow text batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are about 40 times the size of the text, so this bounds task memory and improves CPU cache locality.
SLICE_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return counts_to_group_ids(np.diff(self.bounds))


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of about ``slice_bytes``, never splitting a text."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_bytes(texts, slice_bytes):
                yield kernel(texts[row_slice])

    return F.arrow_udf(apply_in_slices, return_type)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each, never splitting a text."""
    _, offsets = get_bytes_and_offsets(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // slice_bytes, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array. Nulls are treated as empty values."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset followed by the final end offset, given the sizes of contiguous groups."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST_FACTOR
    values = (values ^ (values >> np.uint64(27))) * _SECOND_FACTOR
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array | pa.ChunkedArray) -> WordBatch:
    """Split texts on ASCII whitespace and compute a 64-bit hash of each word. Null texts yield no words."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = np.concatenate(
        ([False], (data != 0x20) & ((data < 0x09) | (data > 0x0D)), [False])
    )
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return WordBatch(
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def hash_windows(words: WordBatch, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and the number of words from there to the end of its text.

    N-grams are truncated at the end of each text.
    """
    num_words = len(words.hashes)
    remaining_words = words.bounds[1:][words.rows] - np.arange(num_words)
    padded = np.concatenate((words.hashes, np.zeros(ngram_size, np.uint64)))
    hashes = words.hashes
    for offset in range(1, ngram_size):
        hashes = mix_bits(
            hashes * _GAMMA
            + padded[offset : offset + num_words] * (remaining_words > offset)
        )
    return hashes, remaining_words


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span by reading 8-byte chunks, mixing each chunk with its position and summing the results."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate((data, np.zeros(8, np.uint8))),
        strides=(1,),
    )
    chunk_counts = (lengths + 7) >> 3
    span_ids = counts_to_group_ids(chunk_counts)
    byte_offsets = concat_ranges(np.zeros_like(starts), chunk_counts) << 3
    remaining_bytes = lengths[span_ids] - byte_offsets
    chunks = (
        uint64_view[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    return np.add.reduceat(
        mix_bits(mix_bits(chunks) + remaining_bytes.view(np.uint64) * _GAMMA),
        counts_to_offsets(chunk_counts)[:-1],
    )
