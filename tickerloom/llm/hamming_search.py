"""Exact k-nearest-neighbour search over binary codes using multi-index hashing.

Implements Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing" (2014).
Two codes at a small Hamming distance must nearly match in at least one segment, so candidates can be retrieved from
per-segment hash tables.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.batches import (
    counts_to_offsets,
    counts_to_group_ids,
    pack_binary_array,
    concat_ranges,
    get_bytes_and_offsets,
)
from tickerloom.llm.large_groups import explode_salts, assign_salt, compute_salt_counts
from tickerloom.operators.groups import top_n_per_group
from tickerloom.runtime.scratch import materialize

_SEGMENT_BITS = 16
# Maximum number of (query, bucket) or (query, code) pairs held in memory in one search step.
_PAIRS_PER_STEP = 1 << 21
_NO_MATCH_SENTINEL = np.iinfo(np.int64).max


def binarize_vector(vector: Column | str) -> Column:
    """Encode a vector as a binary code with one bit per element, set if positive. Null and NaN elements map to 0."""
    return F.arrow_udf(_pack_signs, "binary")(vector)


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    block_size: int = 1 << 17,
) -> DataFrame:
    """Return each query's ``k`` nearest items by Hamming distance, as ``query_id, rank, vec_id, distance``.

    Both inputs need an integer ``vec_id`` and a binary ``code``; other columns are ignored. Items are indexed in
    shards and queries are searched in blocks, each of about ``block_size`` rows. Results are exact.

    Ties are broken by lowest id. Rows with a null id or a null or empty code are skipped. Codes can be any length, but
    only codes of equal length are compared. Duplicate ids are deduplicated, keeping the lowest code. A query returns
    fewer than ``k`` rows if there are too few comparable items, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"A search needs at least one neighbour, not {k}.")
    search_k = k + skip_own_id
    # Ties are broken by lowest id, so only the first search_k items with the same code can appear in a result.
    items = materialize(
        top_n_per_group(
            _prepare_codes(items), ["code"], ["vec_id"], search_k, "copy"
        ).drop("copy"),
        "items",
    )
    queries = materialize(_prepare_codes(queries), "queries")
    queries_per_core = math.ceil(
        queries.count() / queries.sparkSession.sparkContext.defaultParallelism
    )
    shard_counts = compute_salt_counts(items, ["width"], F.lit(1), block_size)
    block_counts = compute_salt_counts(
        queries, ["width"], F.lit(1), min(block_size, max(queries_per_core, 1))
    )

    def salt_and_replicate(
        df: DataFrame,
        counts: DataFrame,
        salt_col: str,
        other_counts: DataFrame,
        other_salt_col: str,
    ) -> DataFrame:
        salted = (
            df.join(counts, "width")
            .withColumn(salt_col, assign_salt("vec_id"))
            .drop("parts")
        )
        replicated = salted.join(other_counts, "width").withColumn(
            other_salt_col, explode_salts()
        )
        # Both sides of the cogroup share lineage, so Spark needs fresh aliases to disambiguate their columns.
        return replicated.select(
            *(
                F.col(column).alias(column)
                for column in ("width", "shard", "block", "vec_id", "code")
            )
        )

    tile_keys = "width", "shard", "block"
    grouped_items = salt_and_replicate(
        items, shard_counts, "shard", block_counts, "block"
    ).groupBy(*tile_keys)
    grouped_queries = salt_and_replicate(
        queries, block_counts, "block", shard_counts, "shard"
    ).groupBy(*tile_keys)
    candidates = grouped_items.cogroup(grouped_queries).applyInArrow(
        lambda shard, block: _search_tile(shard, block, search_k),
        "query_id long, vec_id long, distance int",
    )
    if skip_own_id:
        candidates = candidates.filter(F.col("query_id") != F.col("vec_id"))
    nearest = top_n_per_group(
        candidates, ["query_id"], ["distance", "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "distance")


class MultiIndex:
    """Index with one hash table per 16-bit segment. ``codes`` has one row per code and one column per segment."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._tables = [
            (
                np.argsort(segment, kind="stable"),
                counts_to_offsets(np.bincount(segment, minlength=1 << _SEGMENT_BITS)),
            )
            for segment in codes.T
        ]
        masks = np.arange(1 << _SEGMENT_BITS)
        self._flips = [
            masks[np.bitwise_count(masks) == radius]
            for radius in range(_SEGMENT_BITS + 1)
        ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes. Requires at least ``k`` codes.

        Step ``s`` increases one segment's search radius by one bit. Any code not yet seen is outside the radius in
        every segment, so its total distance exceeds ``s``. A query can therefore stop once its ``k``-th distance is at
        most ``s``.
        """
        n_codes, n_segments = self._codes.shape
        top_k = np.full((len(queries), k), _NO_MATCH_SENTINEL)
        active_queries, step = np.arange(len(queries)), 0
        while len(active_queries):
            radius, segment = divmod(step, n_segments)
            query_idx, code_idx = self._look_up(
                queries[active_queries, segment], segment, radius
            )
            query_idx = active_queries[query_idx]
            segment_distances = np.bitwise_count(
                queries[query_idx] ^ self._codes[code_idx]
            )
            sort_keys = (
                segment_distances.sum(axis=1, dtype=np.int64) * n_codes + code_idx
            )
            # A code is retrieved once per segment. Keep only the first hit, which comes from its closest segment.
            is_better = (segment_distances.argmin(axis=1) == segment) & (
                sort_keys < top_k[query_idx, -1]
            )
            top_k = _merge_top_k(top_k, query_idx[is_better], sort_keys[is_better])
            active_queries = active_queries[top_k[active_queries, -1] // n_codes > step]
            step += 1
        return np.divmod(top_k, n_codes)

    def _look_up(
        self, values: np.ndarray, segment: int, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired indices of ``values`` and of codes whose ``segment`` differs by exactly ``radius`` bits."""
        rows, offsets = self._tables[segment]
        buckets = (values[:, None] ^ self._flips[radius]).ravel()
        counts = offsets[buckets + 1] - offsets[buckets]
        return (
            counts_to_group_ids(counts) // len(self._flips[radius]),
            rows[concat_ranges(offsets[buckets], counts)],
        )


def _merge_top_k(top_k: np.ndarray, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Merge ``values`` into the given ``rows`` of ``top_k``, keeping each row's k smallest in ascending order."""
    n_rows, k = top_k.shape
    rows = np.concatenate((np.repeat(np.arange(n_rows), k), rows))
    values = np.concatenate((top_k.ravel(), values))
    row_starts = counts_to_offsets(np.bincount(rows))[:-1]
    return values[np.lexsort((values, rows))][row_starts[:, None] + np.arange(k)]


def _prepare_codes(df: DataFrame) -> DataFrame:
    min_code = F.min(F.when(F.length("code") > 0, F.col("code"))).alias("code")
    deduplicated = df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        min_code
    )
    return deduplicated.dropna().withColumn("width", F.length("code"))


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    shard, k = shard.sort_by("vec_id"), min(k, len(shard))
    distances, rows = np.zeros((2, len(block), k), np.int64)
    if distances.size:
        index = MultiIndex(_split_into_segments(shard["code"]))
        queries = _split_into_segments(block["code"])
        batch_size = max(
            _PAIRS_PER_STEP
            // max(len(shard), math.comb(_SEGMENT_BITS, _SEGMENT_BITS // 2)),
            1,
        )
        for start in range(0, len(block), batch_size):
            batch = slice(start, start + batch_size)
            distances[batch], rows[batch] = index.nearest(queries[batch], k)
    return pa.table(
        {
            "query_id": np.repeat(block["vec_id"].to_numpy(), k),
            "vec_id": shard["vec_id"].to_numpy()[rows.ravel()],
            "distance": distances.ravel().astype(np.int32),
        }
    )


def _split_into_segments(codes: pa.ChunkedArray) -> np.ndarray:
    code_bytes = get_bytes_and_offsets(codes)[0].reshape(len(codes), -1)
    return np.ascontiguousarray(
        np.pad(code_bytes, ((0, 0), (0, code_bytes.shape[1] % 2)))
    ).view(np.uint16)


def _pack_signs(vectors: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    offsets = counts_to_offsets((lengths + 7) // 8)
    bits = np.zeros(8 * offsets[-1], bool)
    bits[concat_ranges(8 * offsets[:-1], lengths)] = (
        vectors.flatten().to_numpy(zero_copy_only=False) > 0
    )
    return pc.if_else(
        vectors.is_valid(), pack_binary_array(np.packbits(bits), offsets), None
    )
