"""Pairwise correlations as a block matrix product.

Each ticker's returns are packed into one row, and tickers are hashed into blocks. Each task correlates one pair of
blocks (a tile) using a few matrix products. Task memory is bounded by the block size, only packed series are shuffled
rather than row pairs, and callers that do not need the full matrix reduce each tile in the task that computes it.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.runtime.sizing import limit_arrow_batch_size

# Approximate limits per block: ticker-days (32 MB as a dense array) and tickers.
CELLS_PER_BLOCK = 4_000_000
TICKERS_PER_BLOCK = 4_096
# Process tiles in chunks of this many tickers per side, so that only the returns matrix is as large as a block.
_STRIP_TICKERS = 256
# Reorder a tile's rows this many days at a time to avoid a second full copy of its returns.
_DAYS_PER_COPY = 32
# A one-pass variance below this fraction of the sum of squares indicates catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-4


def pack_series(returns: DataFrame) -> DataFrame:
    """Collect one row per ticker with ``days`` (since the epoch) and ``returns`` arrays, bounded by calendar length."""
    point = F.struct(
        F.unix_date("trade_date").alias("days"), F.col("log_return").alias("returns")
    )
    points = returns.groupBy("ticker").agg(F.collect_list(point).alias("points"))
    return points.select("ticker", "points.days", "points.returns")


def unpack_series(series: pa.Table | pa.RecordBatch, days: np.ndarray) -> np.ndarray:
    """Convert packed series to a ticker-by-day matrix with NaN for missing values. ``days`` must be ascending."""
    matrix = np.full((len(series), len(days)), np.nan)
    rows = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    columns = np.searchsorted(days, pc.list_flatten(series["days"]).to_numpy())
    matrix[rows, columns] = pc.list_flatten(series["returns"]).to_numpy()
    return matrix


def block_count(series: DataFrame) -> int:
    """Return the number of blocks needed for each block to fit in memory and for the tiles to use all cores."""
    # A tile's columns are the union of its tickers' days, which may far exceed any single ticker's days.
    num_tickers = series.count()
    num_days = series.select(F.explode("days")).distinct().count()
    blocks_for_memory = math.ceil(
        num_tickers * max(num_days / CELLS_PER_BLOCK, 1 / TICKERS_PER_BLOCK)
    )
    blocks_for_parallelism = math.isqrt(
        2 * series.sparkSession.sparkContext.defaultParallelism
    )
    return max(1, blocks_for_memory, min(blocks_for_parallelism, num_tickers // 8))


@dataclass(frozen=True)
class Block:
    """Tickers in code-point order and their returns matrix, with one row per ticker."""

    tickers: pa.Array
    values: np.ndarray

    def parts(self) -> Iterator[tuple[slice, "Block"]]:
        """Yield ``(row slice, sub-block)`` chunks. A sub-block's cached arrays are freed along with it."""
        for start in range(0, len(self.tickers), _STRIP_TICKERS):
            rows = slice(start, start + _STRIP_TICKERS)
            yield rows, (
                self
                if len(self.tickers) <= _STRIP_TICKERS
                else Block(self.tickers[rows], self.values[rows])
            )

    @cached_property
    def present(self) -> np.ndarray:
        """A mask that is 1 where a ticker has a return and 0 otherwise."""
        return (~np.isnan(self.values)).astype(np.float64)

    @cached_property
    def centred(self) -> np.ndarray:
        """The returns centred on each ticker's mean, with 0 for missing values."""
        centred = np.where(np.isnan(self.values), 0.0, self.values)
        centred -= centred.sum(axis=1, keepdims=True) / np.maximum(
            self.present.sum(axis=1, keepdims=True), 1
        )
        centred *= self.present
        return centred

    @cached_property
    def squared(self) -> np.ndarray:
        """The element-wise square of :attr:`centred`."""
        return self.centred**2


@dataclass(frozen=True)
class Strip:
    """A range of a tile's rows, beginning at ``start``. Undefined correlations are NaN."""

    start: int
    shared_days: np.ndarray
    correlation: np.ndarray
    # -1, 0 or 1 for cells below, on or above the full matrix's diagonal. Each pair appears above it exactly once.
    side: np.ndarray

    def comparable(self, min_days: int) -> np.ndarray:
        """Return the correlations above the diagonal with at least ``min_days`` shared days, and NaN elsewhere."""
        return np.where(
            (self.side > 0) & (self.shared_days >= min_days), self.correlation, np.nan
        )


@dataclass(frozen=True)
class Tile:
    """The correlation submatrix of ``left`` by ``right`` tickers. Diagonal tiles use the same block for both."""

    key: tuple[pa.Scalar, ...]
    days: np.ndarray
    left: Block
    right: Block

    def years(self) -> Iterator[tuple[int, "Tile"]]:
        """Split the tile by calendar year, yielding ``(year, tile)`` pairs with the same tickers."""
        years = (
            self.days.astype("datetime64[D]").astype("datetime64[Y]").astype(int) + 1970
        )
        for year in np.unique(years):
            year_mask = years == year
            left = Block(self.left.tickers, self.left.values[:, year_mask])
            right = (
                left
                if self.left is self.right
                else Block(self.right.tickers, self.right.values[:, year_mask])
            )
            yield int(year), Tile(self.key, self.days[year_mask], left, right)

    def strips(self) -> Iterator[Strip]:
        """Compute the correlations, yielding one strip per chunk of left tickers."""
        columns = np.arange(len(self.right.tickers))
        for row_slice, left in self.left.parts():
            shape = len(left.tickers), len(columns)
            overlap = np.empty(shape, np.int64)
            correlation = np.empty(shape)
            for column_slice, right in self.right.parts():
                overlap[:, column_slice], correlation[:, column_slice] = _correlate(
                    left, right
                )
            diagonal = columns[row_slice, None]
            side = (
                (columns > diagonal).astype(np.int8) - (columns < diagonal)
                if self.left is self.right
                else 1
            )
            yield Strip(
                row_slice.start, overlap, correlation, np.broadcast_to(side, shape)
            )


def map_tiles(
    series: DataFrame,
    num_blocks: Column,
    reduce_tile: Callable[[Tile], Iterator[pa.RecordBatch]],
    schema: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Partition each ``by`` group's matrix into ``num_blocks`` blocks per side and reduce each upper-triangle tile."""

    def process_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        labels, days, values = _assemble_tile(batches)
        tickers = labels["ticker"].combine_chunks()
        split = int((labels["block"].to_numpy() == key[-2].as_py()).sum())
        left = Block(tickers[:split], values[:split])
        right = left if key[-2] == key[-1] else Block(tickers[split:], values[split:])
        if len(left.tickers) and len(right.tickers):
            yield from reduce_tile(Tile(key[:-2], days, left, right))

    limit_arrow_batch_size(series.sparkSession)
    copies = series.select(
        *by,
        "ticker",
        "days",
        "returns",
        F.pmod(F.xxhash64("ticker"), num_blocks).alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("partner"),
    )
    tiled = copies.withColumns(
        {
            "tile_row": F.least("block", "partner"),
            "tile_column": F.greatest("block", "partner"),
        }
    )
    return (
        tiled.drop("partner")
        .groupBy(*by, "tile_row", "tile_column")
        .applyInArrow(process_tile, schema)
    )


def _assemble_tile(
    batches: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Build a tile's sorted ``(block, ticker)`` labels, days and returns, releasing each batch once it is unpacked."""
    label_batches = []
    days = np.empty(0, np.int32)
    values = np.empty((0, 0))
    for chunk in (
        batch[i : i + _STRIP_TICKERS]
        for batch in batches
        for i in range(0, len(batch), _STRIP_TICKERS)
    ):
        all_days = np.union1d(
            days, pc.unique(pc.list_flatten(chunk["days"])).to_numpy()
        )
        if len(all_days) > len(days):
            days, values = all_days, _reindex_days(values, days, all_days)
        values.resize((len(values) + len(chunk), len(days)), refcheck=False)
        values[-len(chunk) :] = unpack_series(chunk, days)
        # take() copies the labels; a zero-copy slice would keep the whole batch's buffer alive.
        label_batches.append(
            chunk.select(["block", "ticker"]).take(np.arange(len(chunk)))
        )
    labels = pa.Table.from_batches(label_batches)
    order = pc.sort_indices(
        labels, [("block", "ascending"), ("ticker", "ascending")]
    ).to_numpy()
    for i in range(0, len(days), _DAYS_PER_COPY):
        values[:, i : i + _DAYS_PER_COPY] = values[order, i : i + _DAYS_PER_COPY]
    return labels.take(order), days, values


def _reindex_days(
    values: np.ndarray, days: np.ndarray, all_days: np.ndarray
) -> np.ndarray:
    """Reindex the columns of ``values`` from ``days`` to the superset ``all_days``, filling new columns with NaN."""
    matrix = np.full((len(values), len(all_days)), np.nan)
    matrix[:, np.searchsorted(all_days, days)] = values
    return matrix


def _correlate(left: Block, right: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the shared day count and the Pearson correlation over those days for each left-right ticker pair."""
    overlap = left.present @ right.present.T
    left_sum = left.centred @ right.present.T
    right_sum = left.present @ right.centred.T
    left_sum_sq = left.squared @ right.present.T
    right_sum_sq = left.present @ right.squared.T
    with np.errstate(divide="ignore", invalid="ignore"):
        left_m2 = left_sum_sq - left_sum**2 / overlap
        right_m2 = right_sum_sq - right_sum**2 / overlap
        comoment = left.centred @ right.centred.T - left_sum * right_sum / overlap
        correlation = np.where(
            overlap > 1, comoment / np.sqrt(left_m2 * right_m2), np.nan
        )

    unstable = (left_m2 <= left_sum_sq * _MIN_VARIANCE_RATIO) | (
        right_m2 <= right_sum_sq * _MIN_VARIANCE_RATIO
    )
    unstable &= overlap > 1
    for row in np.flatnonzero(unstable.any(axis=1)):
        correlation[row, unstable[row]] = _correlate_in_two_passes(
            left.values[row], right.values[unstable[row]]
        )
    return overlap.astype(np.int64), np.clip(correlation, -1.0, 1.0)


def _correlate_in_two_passes(
    left_row: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Correlate with a slower, numerically stable method, for pairs with a (nearly) constant series on shared days."""
    present = ~np.isnan(left_row)
    y = right_rows[:, present]
    x = np.where(np.isnan(y), np.nan, left_row[present])
    varies = (np.nanmin(x, axis=1) < np.nanmax(x, axis=1)) & (
        np.nanmin(y, axis=1) < np.nanmax(y, axis=1)
    )
    x = x - np.nanmean(x, axis=1, keepdims=True)
    y = y - np.nanmean(y, axis=1, keepdims=True)
    denominator = np.sqrt(np.nansum(x * x, axis=1) * np.nansum(y * y, axis=1))
    return np.divide(
        np.nansum(x * y, axis=1), denominator, out=np.full(len(y), np.nan), where=varies
    )
