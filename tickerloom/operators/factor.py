"""The market factor, estimated as the first principal component of the standardised returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.tiles import CELLS_PER_BLOCK, pack_series, unpack_series
from tickerloom.runtime.scratch import materialize

_RESIDUAL_TOLERANCE = 1e-10
_DAYS_PER_STRIP = 4


def market_factor(
    returns: DataFrame, max_cells: int = CELLS_PER_BLOCK, max_passes: int = 500
) -> DataFrame:
    """Compute each ticker's factor ``loading`` and the factor's explained variance ratio.

    Returns are standardised per ticker, then missing values are set to 0. The eigenproblem is solved in the date
    dimension, which is bounded by the calendar, so no single process holds an array spanning all tickers.
    """
    series = materialize(
        pack_series(returns).filter(F.array_min("returns") < F.array_max("returns")),
        "series",
    )
    days = np.sort(series.select(F.explode("days")).distinct().toArrow()[0].to_numpy())
    factor = (
        _top_eigenvector(series, days, max_cells, max_passes) if len(days) else days
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tickers, z_scores in _iter_standardised_returns(batches, days):
            yield pa.record_batch(
                {
                    "ticker": tickers,
                    "exposure": z_scores @ factor,
                    "variation": (z_scores**2).sum(axis=1),
                }
            )

    exposures = materialize(
        series.mapInArrow(project, "ticker string, exposure double, variation double"),
        "exposures",
    )
    exposure = F.col("exposure")
    explained_variation = F.sum(exposure * exposure)
    signed_norm = F.sqrt(explained_variation) * F.when(
        F.sum(exposure) < 0, -1
    ).otherwise(1)
    return exposures.select(
        "ticker",
        (exposure / exposures.agg(signed_norm).scalar()).alias("loading"),
        exposures.agg(explained_variation / F.sum("variation"))
        .scalar()
        .alias("explained_share"),
    )


def _top_eigenvector(
    series: DataFrame, days: np.ndarray, max_cells: int, max_passes: int
) -> np.ndarray:
    """Find the top eigenvector of the date-by-date Gram matrix by subspace iteration on at most ``max_cells`` values.

    For up to 2,000 dates the basis spans the full space, so it converges in a single pass over the data.
    """
    subspace_dim = min(len(days), max(1, max_cells // len(days)))
    sample_normal = np.random.default_rng(0).standard_normal
    basis = (
        np.eye(subspace_dim)
        if subspace_dim == len(days)
        else np.linalg.qr(sample_normal((len(days), subspace_dim))).Q
    )
    for _ in range(max_passes):
        product = _gram_product(series, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        ritz_vector = basis @ eigenvectors[:, -1]
        residual = product @ eigenvectors[:, -1] - eigenvalues[-1] * ritz_vector
        if np.linalg.norm(residual) <= _RESIDUAL_TOLERANCE * eigenvalues[-1]:
            return ritz_vector
        basis = np.linalg.qr(product).Q
    raise RuntimeError(
        f"The market factor did not settle in {max_passes} passes; raise max_cells or max_passes."
    )


def _gram_product(series: DataFrame, days: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``Z Z' basis`` as one partial product per partition, then sum the partial products by row strip."""
    sc = series.sparkSession.sparkContext
    broadcast_basis = sc.broadcast(basis)

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros_like(broadcast_basis.value)
        for _, z_scores in _iter_standardised_returns(batches, days):
            product += z_scores.T @ (z_scores @ broadcast_basis.value)
        for start in range(0, len(days), _DAYS_PER_STRIP):
            yield pa.record_batch(
                {
                    "start": [start],
                    "cells": [product[start : start + _DAYS_PER_STRIP].tobytes()],
                }
            )

    def sum_partials(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cells = sum(
            np.frombuffer(part.as_buffer())
            for batch in batches
            for part in batch["cells"]
        )
        yield pa.record_batch({"start": [key[0]], "cells": [cells.tobytes()]})

    schema = "start long, cells binary"
    # Each task emits a full-size matrix, so cap the partition count by cluster parallelism rather than data size.
    partials = series.coalesce(2 * sc.defaultParallelism).mapInArrow(
        compute_partial_product, schema
    )
    cells = (
        partials.groupBy("start")
        .applyInArrow(sum_partials, schema)
        .toArrow()
        .sort_by("start")["cells"]
    )
    broadcast_basis.destroy()
    return np.concatenate([np.frombuffer(part.as_buffer()) for part in cells]).reshape(
        basis.shape
    )


def _iter_standardised_returns(
    batches: Iterator[pa.RecordBatch], days: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    chunk_size = max(1, CELLS_PER_BLOCK // max(1, len(days)))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            values = unpack_series(batch[start : start + chunk_size], days)
            mean = np.nanmean(values, axis=1, keepdims=True)
            std = np.nanstd(values, axis=1, ddof=1, keepdims=True)
            yield batch["ticker"][start : start + chunk_size], np.nan_to_num(
                (values - mean) / std, copy=False
            )
