"""Salting and selection helpers that process large or skewed groups without sending a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.runtime.scratch import materialize

_HISTOGRAM_BINS = 4096


def compute_salt_counts(
    df: DataFrame, keys: Sequence[str], weight: Column, target_weight: int
) -> DataFrame:
    """Return ``keys`` and ``parts``, the salt count at which each salt's ``weight`` sums to about ``target_weight``.

    The result is materialized because Spark's skew join optimization only applies to a join of two plain shuffles.
    """
    return materialize(
        df.groupBy(*keys).agg(F.ceil(F.sum(weight) / target_weight).alias("parts")),
        "parts",
    )


def assign_salt(*id_cols: Column | str) -> Column:
    """Hash ``id_cols`` to a deterministic salt in ``[0, parts)``."""
    return F.pmod(F.xxhash64(*id_cols), F.col("parts"))


def explode_salts() -> Column:
    """Replicate a row once for each salt in ``[0, parts)``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """Return the exact ``k``-th largest value in a column of finite numbers.

    Returns the minimum if there are fewer than ``k`` values, or None if there are none. Each pass builds a histogram
    of the remaining range and narrows it to one bin, so the data is never sorted, regardless of ``k``.
    """
    value = F.col(column)
    low, high = df.agg(F.min(value), F.max(value)).first()
    while low != high:
        bins = df.filter(value.between(low, high)).groupBy(
            F.floor((value - low) / (high - low) * _HISTOGRAM_BINS)
        )
        *upper_bins, lowest_bin = sorted(
            bins.agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True
        )
        for _, count, low, high in upper_bins:
            if k <= count:
                break
            k -= count
        else:
            *_, low, high = lowest_bin
    return low
