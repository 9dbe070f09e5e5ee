"""Statistics that return null when undefined, rather than returning NaN or raising an error.

Merging partial aggregates can leave a constant column with a variance of about 1e-35. Constant columns are therefore
detected by comparing the minimum with the maximum, which is exact under any partitioning.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate: whether the group has at least two distinct values."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Aggregate: the sample standard deviation; null for a single value and exactly 0 for a constant column."""
    return F.stddev_samp(value) * has_multiple_values(value).cast("double")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    correlation = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        correlation / F.greatest(F.abs(correlation), F.lit(1.0)),
    )


def fraction_true(condition: Column) -> Column:
    """Aggregate: the fraction of rows, from 0 to 1, where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def quantize(value: Column, decimals: int = 9) -> Column:
    """Round ``value`` so that floating-point error cannot break a tie or flip a sign."""
    return F.rint(value * 10.0**decimals) / 10.0**decimals


def normal_density(x: Column, mean: Column, std: Column) -> Column:
    """Return the normal probability density at ``x``. ``std`` must be positive."""
    z = (x - mean) / std
    return F.exp(z * z * -0.5) / (std * math.sqrt(2 * math.pi))
