"""Multi-match prefix filter bounds, and the per-tile set similarity join that uses them.

If two sets sorted in the same order share ``t`` elements, their prefixes still share ``m`` after the last ``t - m``
elements are dropped from each. Sets here store only their shared shingles, along with their full ``size``.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tickerloom.llm.batches import counts_to_offsets, counts_to_group_ids, concat_ranges
from tickerloom.operators.components import merge_components

MAX_MATCHES = 6
LINKS_SCHEMA = "set_id long, root long, partners long"

# Matrix multiplication counts this many pairs in the time taken by one scatter-add.
_MATMUL_SPEEDUP = 512
_MAX_MATMUL_CELLS = 1 << 21

Entries = tuple[np.ndarray, np.ndarray]


def min_overlap_fraction(threshold: Fraction) -> Fraction:
    """Return the minimum overlap as a fraction of the smaller of two linked sets. For the larger, it is ``threshold``."""
    return 2 * threshold / (1 + threshold)


def join_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Link each probe set (one with a nonzero required ``matches`` count) to similar indexed sets no larger than it.

    Pairs are aggregated locally. Returns one row per linked set, with the lowest set id in its connected component
    within the tile and the number of documents it is linked to, including ``copies``.
    """
    ids, sizes, n_shared, copies, matches = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "n_shared", "copies", "matches")
    )
    shingles = tile["shared"].combine_chunks().flatten().to_numpy()
    offsets = counts_to_offsets(n_shared)
    probes = np.flatnonzero(matches)
    indexed = np.flatnonzero(matches == 0)

    def get_leading_entries(sets: np.ndarray, lengths: np.ndarray) -> Entries:
        lengths = np.clip(lengths, 0, n_shared[sets])
        return (
            counts_to_group_ids(lengths),
            shingles[concat_ranges(offsets[sets], lengths)],
        )

    def get_prefixes(
        sets: np.ndarray, overlap_fraction: Fraction, min_matches: np.ndarray | int
    ) -> Entries:
        min_overlap = -(
            -sizes[sets] * overlap_fraction.numerator // overlap_fraction.denominator
        )
        return get_leading_entries(sets, n_shared[sets] - min_overlap + min_matches)

    shape = len(probes), len(indexed)
    probe_sizes = sizes[probes, None]
    indexed_sizes = sizes[indexed]
    prefix_overlap = count_shared_shingles(
        get_prefixes(probes, threshold, matches[probes]),
        get_prefixes(indexed, min_overlap_fraction(threshold), MAX_MATCHES),
        shape,
    )
    candidates = (
        (prefix_overlap >= matches[probes, None])
        & (
            (indexed_sizes < probe_sizes)
            | (indexed_sizes == probe_sizes) & (ids[indexed] < ids[probes, None])
        )
        & (indexed_sizes * threshold.denominator >= probe_sizes * threshold.numerator)
    )
    overlap = count_shared_shingles(
        get_leading_entries(probes, n_shared[probes] * candidates.any(axis=1)),
        get_leading_entries(indexed, n_shared[indexed] * candidates.any(axis=0)),
        shape,
    )
    linked = candidates & (
        overlap * threshold.denominator
        >= (probe_sizes + indexed_sizes - overlap) * threshold.numerator
    )
    row, column = np.nonzero(linked)
    return _summarise_links(ids, copies, probes[row], indexed[column])


def _summarise_links(
    ids: np.ndarray, copies: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> pa.Table:
    unique_ids, node_by_row = np.unique(ids, return_inverse=True)
    roots = merge_components(
        np.arange(len(unique_ids)), node_by_row[left_rows], node_by_row[right_rows]
    )
    link_counts = np.zeros(len(unique_ids), np.int64)
    np.add.at(link_counts, node_by_row[left_rows], copies[right_rows])
    np.add.at(link_counts, node_by_row[right_rows], copies[left_rows])
    return pa.table(
        {"set_id": unique_ids, "root": unique_ids[roots], "partners": link_counts}
    ).filter(link_counts > 0)


def count_shared_shingles(
    left: Entries, right: Entries, shape: tuple[int, int]
) -> np.ndarray:
    """Count the shingles shared by each pair of left and right sets. Each entry is a (set, shingle) pair."""
    unique_shingles, shingle_ids = np.unique(
        np.concatenate((left[1], right[1])), return_inverse=True
    )
    left, right = (left[0], shingle_ids[: len(left[0])]), (
        right[0],
        shingle_ids[len(left[0]) :],
    )
    pair_counts = np.bincount(left[1], minlength=len(unique_shingles)) * np.bincount(
        right[1], minlength=len(unique_shingles)
    )
    is_frequent = pair_counts * _MATMUL_SPEEDUP > shape[0] * shape[1]
    counts = np.zeros(shape, np.int64)
    _add_counts_by_matmul(
        counts, _filter_entries(left, is_frequent), _filter_entries(right, is_frequent)
    )
    _add_counts_by_postings(
        counts,
        _filter_entries(left, ~is_frequent & (pair_counts > 0)),
        _filter_entries(right, ~is_frequent & (pair_counts > 0)),
    )
    return counts


def _filter_entries(entries: Entries, shingle_mask: np.ndarray) -> Entries:
    """Keep the entries whose shingle is in ``shingle_mask``, and reindex those shingles from 0."""
    sets, shingles = entries
    entry_mask = shingle_mask[shingles]
    return sets[entry_mask], (np.cumsum(shingle_mask) - 1)[shingles[entry_mask]]


def _add_counts_by_matmul(counts: np.ndarray, left: Entries, right: Entries) -> None:
    n_shingles = left[1].max(initial=-1) + 1
    chunk_size = max(_MAX_MATMUL_CELLS // max(*counts.shape, 1), 1)

    def build_incidence_matrix(entries: Entries, n_sets: int, start: int) -> np.ndarray:
        matrix = np.zeros((n_sets, min(chunk_size, n_shingles - start)), np.float32)
        in_chunk = (entries[1] >= start) & (entries[1] < start + chunk_size)
        matrix[entries[0][in_chunk], entries[1][in_chunk] - start] = 1
        return matrix

    for start in range(0, n_shingles, chunk_size):
        counts += (
            build_incidence_matrix(left, len(counts), start)
            @ build_incidence_matrix(right, counts.shape[1], start).T
        ).astype(np.int64)


def _add_counts_by_postings(counts: np.ndarray, left: Entries, right: Entries) -> None:
    """Scan the right-side posting lists for all left entries in lockstep, to avoid materializing every pair at once."""
    postings = right[0][np.argsort(right[1])]
    offsets = counts_to_offsets(np.bincount(right[1]))
    sets = left[0]
    cursors = offsets[left[1]]
    ends = offsets[left[1] + 1]
    while len(sets):
        np.add.at(counts.reshape(-1), sets * counts.shape[1] + postings[cursors], 1)
        has_next = cursors + 1 < ends
        sets = sets[has_next]
        cursors = cursors[has_next] + 1
        ends = ends[has_next]
