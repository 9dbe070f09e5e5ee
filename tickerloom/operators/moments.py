"""Single-pass means and co-moments of multiple columns over multiple date ranges."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCHEMA = "range_no long, count long, mean array<double>, scatter array<double>, low array<double>, high array<double>"


@dataclass(frozen=True)
class Moments:
    """Mergeable summary statistics. ``scatter`` is the sum of outer products of the rows' deviations from ``mean``."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        """The summary of a matrix with at least one row."""
        mean = matrix.mean(axis=0)
        centred = matrix - mean
        return cls(
            len(matrix),
            mean,
            centred.T @ centred,
            matrix.min(axis=0),
            matrix.max(axis=0),
        )

    def merge(self, other: "Moments") -> "Moments":
        """Merge using the pairwise update of Chan, Golub and LeVeque, which is numerically stable for large means."""
        count = self.count + other.count
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count)
        )
        bounds = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return Moments(
            count, self.mean + delta * (other.count / count), scatter, *bounds
        )

    @property
    def std(self) -> np.ndarray:
        """Sample standard deviations: exactly 0 for a constant column, NaN for a single row."""
        if self.count < 2:
            return np.full_like(self.mean, np.nan)
        return np.sqrt(np.diag(self.scatter) / (self.count - 1)) * (
            self.low < self.high
        )

    @property
    def inverse_std(self) -> np.ndarray:
        """Scale factors that standardise the columns; 0 for a zero-variance column."""
        return np.divide(
            1.0, self.std, out=np.zeros_like(self.mean), where=self.std > 0
        )


def moments_by_range(
    df: DataFrame, columns: Sequence[str], ranges: Sequence[tuple[date, date]]
) -> list[Moments | None]:
    """Return the :class:`Moments` of ``columns`` for each inclusive ``trade_date`` range, or None if it has no rows.

    Partial aggregates are computed per partition and merged on executors, so the driver collects one small matrix per range.
    """
    bounds = np.array(ranges, dtype="datetime64[D]").reshape(-1, 2) + [0, 1]
    # Split overlapping ranges into shared, disjoint bins so that each row's products are computed only once.
    bin_edges = np.unique(bounds)
    bins_by_range = [
        range(first + 1, last + 1) for first, last in np.searchsorted(bin_edges, bounds)
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bin_moments: dict[int, Moments] = {}
        for batch in batches:
            bin_ids = np.searchsorted(
                bin_edges, batch[0].to_numpy(zero_copy_only=False), side="right"
            )
            values = np.column_stack(
                [column.to_numpy() for column in batch.columns[1:]]
            )
            for bin_id in np.unique(bin_ids):
                moments = Moments.of(values[bin_ids == bin_id])
                bin_moments[bin_id] = (
                    bin_moments[bin_id].merge(moments)
                    if bin_id in bin_moments
                    else moments
                )
        for range_no, bins in enumerate(bins_by_range):
            if partials := [
                bin_moments[bin_id] for bin_id in bins if bin_id in bin_moments
            ]:
                yield _to_batch(range_no, reduce(Moments.merge, partials))

    def merge_partials(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (_from_row(row) for batch in batches for row in batch.to_pylist())
        yield _to_batch(key[0].as_py(), reduce(Moments.merge, partials))

    numeric_df = df.select(
        "trade_date", *(F.col(name).cast("double") for name in columns)
    )
    merged_df = (
        numeric_df.mapInArrow(aggregate_partition, _SCHEMA)
        .groupBy("range_no")
        .applyInArrow(merge_partials, _SCHEMA)
    )
    range_moments = {
        row.range_no: _from_row(row.asDict()) for row in merged_df.collect()
    }
    return [range_moments.get(range_no) for range_no in range(len(ranges))]


def _to_batch(range_no: int, moments: Moments) -> pa.RecordBatch:
    arrays = {
        name: [getattr(moments, name).ravel()]
        for name in ("mean", "scatter", "low", "high")
    }
    return pa.record_batch({"range_no": [range_no], "count": [moments.count], **arrays})


def _from_row(row: dict) -> Moments:
    mean, scatter, low, high = (
        np.array(row[name]) for name in ("mean", "scatter", "low", "high")
    )
    return Moments(row["count"], mean, scatter.reshape(len(mean), len(mean)), low, high)
