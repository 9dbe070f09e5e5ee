"""Pairwise return correlations between tickers, each computed over the dates that both tickers have."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.components import connected_components, merge_components
from tickerloom.operators.frames import fill_missing
from tickerloom.operators.groups import top_n_per_group
from tickerloom.operators.tiles import (
    TICKERS_PER_BLOCK,
    Tile,
    block_count,
    map_tiles,
    pack_series,
)
from tickerloom.operators.watchlists import watchlist_members, fan_out_to_watchlists
from tickerloom.runtime.scratch import materialize

# Minimum overlapping days for a meaningful correlation, over the full history and within a single year.
MIN_SHARED_DAYS = 60
MIN_SHARED_DAYS_PER_YEAR = 20
# Tickers correlated at or above this threshold are treated as the same risk exposure.
LINK_CORRELATION_THRESHOLD = 0.7

_PAIRS_SCHEMA = "ticker string, peer string, shared_days long, correlation double"
# Emit pairs for this many tickers at a time, since an output row takes far more memory than a matrix cell.
_TICKERS_PER_BATCH = 16
_PEER_SORT_ORDER = [
    ("ticker", "ascending"),
    ("correlation", "descending"),
    ("peer", "ascending"),
]


def correlation_matrix(returns: DataFrame, blocks: int | None = None) -> DataFrame:
    """Return the upper triangle, including the diagonal. Output is quadratic; the functions below return less data."""
    series = materialize(pack_series(returns), "series")
    return _normalize_pair_order(
        map_tiles(
            series,
            F.lit(blocks or block_count(series)),
            _iter_pair_batches,
            _PAIRS_SCHEMA,
        )
    )


def watchlist_pair_correlations(returns: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Compute the correlation of every pair of distinct tickers in each watchlist."""

    def emit_pairs(tile: Tile) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("list_id", pa.repeat(tile.key[0], len(batch)))
            for batch in _iter_pair_batches(tile)
        )

    pairs = _map_watchlist_tiles(
        returns,
        watchlists,
        emit_pairs,
        f"{_PAIRS_SCHEMA}, list_id long",
        TICKERS_PER_BLOCK,
    )
    return _normalize_pair_order(
        pairs.filter(F.col("ticker") != F.col("peer")), "list_id"
    )


def correlated_peers(
    returns: DataFrame,
    max_peers: int = 5,
    min_days: int = MIN_SHARED_DAYS,
    blocks: int | None = None,
) -> DataFrame:
    """Return each ticker's exact top peers by correlation. Each tile emits only its top ``max_peers`` per ticker."""
    series = materialize(pack_series(returns), "series")
    num_blocks = F.lit(blocks or block_count(series))
    candidates = map_tiles(
        series,
        num_blocks,
        lambda tile: top_peers_in_tile(tile, max_peers, min_days).to_batches(),
        _PAIRS_SCHEMA,
    )
    ranked = top_n_per_group(
        candidates, ["ticker"], [F.desc("correlation"), "peer"], max_peers, "peer_rank"
    )
    return ranked.select("ticker", "peer_rank", "peer", "shared_days", "correlation")


def top_peers_in_tile(tile: Tile, max_peers: int, min_days: int) -> pa.Table:
    """Return up to ``max_peers`` pairs per ticker in a tile. Runs within a task, updating the top k after each strip."""
    top_pairs = []
    for strip in tile.strips():
        # Round so that floating-point error, which depends on the tiling, does not break ties between peers.
        scores = strip.comparable(min_days)
        scores.round(12, out=scores)
        left = tile.left.tickers[strip.start :]
        right = tile.right.tickers
        days = strip.shared_days
        rows, columns = _top_k_per_row(scores, max_peers)
        top_pairs.append(
            pa.table(
                _build_pair_batch(
                    left.take(rows),
                    right.take(columns),
                    days[rows, columns],
                    scores[rows, columns],
                )
            )
        )
        columns, rows = _top_k_per_row(scores.T, max_peers)
        top_pairs.append(
            pa.table(
                _build_pair_batch(
                    right.take(columns),
                    left.take(rows),
                    days[rows, columns],
                    scores[rows, columns],
                )
            )
        )
        sorted_pairs = pa.concat_tables(top_pairs).sort_by(_PEER_SORT_ORDER)
        peer_rank = (
            np.arange(1, len(sorted_pairs) + 1)
            - pc.rank(sorted_pairs["ticker"], tiebreaker="min").to_numpy()
        )
        top_pairs = [sorted_pairs.filter(peer_rank < max_peers)]
    return top_pairs[0]


def correlation_clusters(
    returns: DataFrame,
    threshold: float = LINK_CORRELATION_THRESHOLD,
    min_days: int = MIN_SHARED_DAYS,
    blocks: int | None = None,
) -> DataFrame:
    """Find connected components of highly correlated tickers, labelling each with its lowest ticker.

    Each tile emits at most one edge per ticker, so the full edge list is never built, even if all tickers are correlated.
    """

    def reduce_edges(tile: Tile) -> Iterator[pa.RecordBatch]:
        offset = 0 if tile.left is tile.right else len(tile.left.tickers)
        tickers = pa.concat_arrays([tile.left.tickers[:offset], tile.right.tickers])
        roots = np.arange(len(tickers))
        degrees = np.zeros(len(tickers), np.int64)
        for strip in tile.strips():
            for rows, columns in _iter_mask_indices(
                strip.comparable(min_days) >= threshold
            ):
                endpoints = rows + strip.start, columns + offset
                degrees += np.bincount(
                    np.concatenate(endpoints), minlength=len(tickers)
                )
                roots = merge_components(roots, *endpoints)
        yield pa.record_batch(
            {"ticker": tickers, "root": tickers.take(roots), "links": degrees}
        ).filter(degrees > 0)

    series = materialize(pack_series(returns), "series")
    edges = map_tiles(
        series,
        F.lit(blocks or block_count(series)),
        reduce_edges,
        "ticker string, root string, links long",
    )
    edges = materialize(edges, "links")
    labels = connected_components(edges.select("ticker", "root")).toDF(
        "ticker", "cluster_label"
    )
    link_counts = edges.groupBy("ticker").agg(F.sum("links").alias("link_count"))
    tickers = (
        series.select("ticker")
        .join(labels, "ticker", "left")
        .join(link_counts, "ticker", "left")
    )
    label = F.coalesce("cluster_label", "ticker")
    tickers = fill_missing(tickers, {"link_count": 0}).withColumn(
        "cluster_label", label
    )
    # A very large cluster skews the join key, and Spark splits the skewed partition only if the other side is materialized.
    sizes = materialize(
        tickers.groupBy("cluster_label").agg(F.count("*").alias("cluster_size")),
        "sizes",
    )
    return tickers.join(sizes, "cluster_label").select(
        "ticker", "cluster_label", "cluster_size", "link_count"
    )


def watchlist_correlations(
    returns: DataFrame,
    watchlists: DataFrame,
    min_days: int = MIN_SHARED_DAYS_PER_YEAR,
    tickers_per_block: int = TICKERS_PER_BLOCK,
) -> DataFrame:
    """Compute the count, mean, min and max of pairwise correlations per watchlist and year.

    Watchlists with more than ``tickers_per_block`` members are tiled in the same way as the full universe.
    """

    def summarise_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        rows = []
        for year, year_tile in tile.years():
            for strip in year_tile.strips():
                values = strip.comparable(min_days)
                if (values := values[~np.isnan(values)]).size:
                    rows.append(
                        (
                            tile.key[0].as_py(),
                            year,
                            values.size,
                            values.sum(),
                            values.min(),
                            values.max(),
                        )
                    )
        if rows:
            yield pa.record_batch(
                list(zip(*rows)), ["list_id", "year", "pairs", "sum", "min", "max"]
            )

    schema = "list_id long, year long, pairs long, sum double, min double, max double"
    partial_stats = _map_watchlist_tiles(
        returns, watchlists, summarise_tile, schema, tickers_per_block
    )
    return partial_stats.groupBy(
        "list_id", F.col("year").cast("int").alias("trade_year")
    ).agg(
        F.sum("pairs").alias("pair_count"),
        (F.sum("sum") / F.sum("pairs")).alias("mean_correlation"),
        F.min("min").alias("min_correlation"),
        F.max("max").alias("max_correlation"),
    )


def _map_watchlist_tiles(
    returns: DataFrame,
    watchlists: DataFrame,
    reduce_tile: Callable[[Tile], Iterator[pa.RecordBatch]],
    schema: str,
    tickers_per_block: int,
) -> DataFrame:
    members = watchlist_members(watchlists)
    block_counts = members.groupBy("list_id").agg(
        F.ceil(F.count("*") / tickers_per_block).alias("blocks")
    )
    series = fan_out_to_watchlists(
        members.join(block_counts.filter(F.col("blocks") > 1), "list_id", "left"),
        pack_series(returns),
    )
    return map_tiles(
        series, F.coalesce("blocks", F.lit(1)), reduce_tile, schema, by=["list_id"]
    )


def _iter_pair_batches(tile: Tile) -> Iterator[pa.RecordBatch]:
    for strip in tile.strips():
        for rows, columns in _iter_mask_indices(strip.side >= 0):
            pair_tickers = tile.left.tickers.take(
                rows + strip.start
            ), tile.right.tickers.take(columns)
            yield _build_pair_batch(
                *pair_tickers,
                strip.shared_days[rows, columns],
                strip.correlation[rows, columns],
            )


def _iter_mask_indices(mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row and column indices where ``mask`` is true, one batch of rows at a time."""
    for start in range(0, len(mask), _TICKERS_PER_BATCH):
        rows, columns = np.nonzero(mask[start : start + _TICKERS_PER_BATCH])
        yield rows + start, columns


def _normalize_pair_order(pairs: DataFrame, *by: str) -> DataFrame:
    ticker_columns = F.least("ticker", "peer").alias("ticker_a"), F.greatest(
        "ticker", "peer"
    ).alias("ticker_b")
    return pairs.select(*by, *ticker_columns, "shared_days", "correlation")


def _build_pair_batch(
    tickers: pa.Array, peers: pa.Array, shared_days: np.ndarray, correlation: np.ndarray
) -> pa.RecordBatch:
    nullable_correlation = pa.array(correlation, mask=np.isnan(correlation))
    return pa.record_batch(
        {
            "ticker": tickers,
            "peer": peers,
            "shared_days": shared_days,
            "correlation": nullable_correlation,
        }
    )


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``k`` largest non-NaN values in each row, breaking ties by lowest column index."""
    remaining = np.fmax(scores, -np.inf, order="C")
    rows = np.arange(len(scores))
    indices = []
    for _ in range(k):
        columns = remaining.argmax(axis=1)
        indices.append(np.stack([rows, columns])[:, remaining[rows, columns] > -np.inf])
        remaining[rows, columns] = -np.inf
    return tuple(np.concatenate(indices, axis=1))
