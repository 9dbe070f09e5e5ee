"""Build the word shingle set of each distinct text, ordered rarest first using exact corpus-wide counts.

One row per shingle would be ten times the size of the corpus. Instead, texts are partitioned into shards (``sheaf``),
and the shingle hash range into the same number of buckets (``desk``). Each shard sends each bucket one packed row of
its distinct shingles, and the bucket returns a one-byte frequency bin per shingle. This limits skew: even a shingle
found in a third of the corpus is sent to its bucket at most once per shard.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    counts_to_offsets,
    hash_words,
    pack_binary_array,
    get_bytes_and_offsets,
    slice_by_bytes,
    hash_windows,
)
from tickerloom.runtime.scratch import materialize

_SHARD_BYTES = 4 << 20
_FREQUENCY_BINS_PER_DOUBLING = 4
_HALF_HASH_BITS = np.uint64(32)
_FREQUENCY_REQUEST_SCHEMA = "desk long, sheaf long, tails binary, holders binary"
_FREQUENCY_RESPONSE_SCHEMA = "sheaf long, desk long, grades binary"
_SHINGLE_SETS_SCHEMA = (
    "digest binary, set_id long, size long, n_shared long, shared array<long>"
)


def build_ordered_shingle_sets(
    texts: DataFrame, text_bytes: int, width: int, min_shared: Fraction
) -> DataFrame:
    """Return ``set_id, size, n_shared, shared`` per distinct ``digest`` in ``texts``, which total about ``text_bytes``.

    ``size`` is the number of distinct shingles of ``width`` words. ``shared`` lists those that also occur in another
    text, in a single global order, rarest first. It is empty if their fraction of the set is below ``min_shared``.
    """
    n_shards = max(
        math.ceil(text_bytes / _SHARD_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = texts.mapInArrow(_deduplicate_partition, texts.schema)
    sharded = sharded.withColumn("sheaf", F.pmod(F.xxhash64("digest"), F.lit(n_shards)))
    # Both passes over the shards reuse this shuffle.
    by_shard = (
        sharded.repartition("sheaf")
        .dropDuplicates(["sheaf", "digest"])
        .groupBy("sheaf")
    )
    requests = by_shard.applyInArrow(
        lambda shard: _build_frequency_requests(shard, width, n_shards),
        _FREQUENCY_REQUEST_SCHEMA,
    )
    responses = (
        requests.groupBy("desk")
        .applyInArrow(_compute_frequency_bins, _FREQUENCY_RESPONSE_SCHEMA)
        .groupBy("sheaf")
    )
    shingle_sets = by_shard.cogroup(responses).applyInArrow(
        lambda shard, bins: _order_by_frequency(shard, bins, width, min_shared),
        _SHINGLE_SETS_SCHEMA,
    )
    return materialize(shingle_sets, "sets")


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate within a partition before the shuffle, so a heavily duplicated text does not skew its shard."""
    seen = set()
    for batch in batches:
        row_by_digest = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(row_by_digest)
        yield batch.take(pa.array(row_by_digest.values(), pa.int64()))


def _compute_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes with their row indices. Texts under ``width`` words are one shingle."""
    texts = pc.ascii_lower(texts).combine_chunks()
    chunks = []
    for row_slice in slice_by_bytes(texts):
        words = hash_words(texts[row_slice])
        hashes, words_left = hash_windows(words, width)
        rows = words.rows
        is_shingle = (words_left >= width) | (np.diff(rows, prepend=-1) > 0)
        hashes = hashes[is_shingle]
        rows = rows[is_shingle]
        is_first = np.diff(rows, prepend=-1) > 0
        for start, end in pairwise([*np.flatnonzero(is_first).tolist(), len(rows)]):
            hashes[start:end].sort()
        is_first[1:] |= np.diff(hashes) != 0
        chunks.append((hashes[is_first], rows[is_first] + row_slice.start))
    hashes, rows = zip(*chunks)
    return np.concatenate(hashes), np.concatenate(rows)


def _build_frequency_requests(shard: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Build one request row per bucket. The upper 32 hash bits select the bucket, and only the lower 32 are sent.

    Shingles that collide within a bucket get inflated frequencies. This changes their order, but the order is the
    same for all texts, so results are unaffected.
    """
    unique_hashes, doc_counts = np.unique(
        _compute_shingle_sets(shard["text"], width)[0], return_counts=True
    )
    bucket_ids, bucket_sizes = np.unique(
        ((unique_hashes >> _HALF_HASH_BITS) * np.uint64(n_buckets)) >> _HALF_HASH_BITS,
        return_counts=True,
    )
    offsets = counts_to_offsets(bucket_sizes)
    return pa.table(
        {
            "desk": bucket_ids.view(np.int64),
            "sheaf": pa.repeat(shard["sheaf"][0], len(bucket_ids)),
            "tails": pack_binary_array(unique_hashes.astype(np.uint32), offsets),
            "holders": pack_binary_array(
                np.minimum(doc_counts, 255).astype(np.uint8), offsets
            ),
        }
    )


def _compute_frequency_bins(desk: pa.Table) -> pa.Table:
    """Return each shingle's log-scale document frequency bin, in request order. Bin 0 means it occurs in one text."""
    doc_counts, offsets = get_bytes_and_offsets(desk["holders"])
    _, shingle_ids = np.unique(
        get_bytes_and_offsets(desk["tails"])[0].view(np.uint32), return_inverse=True
    )
    bins = np.ceil(
        _FREQUENCY_BINS_PER_DOUBLING * np.log2(np.bincount(shingle_ids, doc_counts))
    ).astype(np.uint8)
    return desk.select(["sheaf", "desk"]).append_column(
        "grades", pack_binary_array(bins[shingle_ids], offsets)
    )


def _order_by_frequency(
    shard: pa.Table, responses: pa.Table, width: int, min_shared: Fraction
) -> pa.Table:
    shard = shard.sort_by("digest")
    hashes, rows = _compute_shingle_sets(shard["text"], width)
    bins = get_bytes_and_offsets(responses.sort_by("desk")["grades"])[0][
        np.unique(hashes, return_inverse=True)[1]
    ]
    sizes, n_shared = (
        np.bincount(row_indices, minlength=len(shard))
        for row_indices in (rows, rows[bins > 0])
    )
    n_shared[n_shared * min_shared.denominator < sizes * min_shared.numerator] = 0
    shared_mask = (bins > 0) & (n_shared[rows] > 0)
    # The sort is stable, so shingles in the same frequency bin stay in hash order.
    shared = hashes[shared_mask][np.lexsort((bins[shared_mask], rows[shared_mask]))]
    return pa.table(
        {
            "digest": shard["digest"],
            "set_id": (shard["sheaf"][0].as_py() << 32) + np.arange(len(shard)),
            "size": sizes,
            "n_shared": n_shared,
            "shared": pa.ListArray.from_arrays(
                counts_to_offsets(n_shared), shared.view(np.int64)
            ),
        }
    )
