"""Array helpers, most of them for fixed-length results such as histograms and matrix rows."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sparse_entries(position_col: str, value_col: str) -> Column:
    """Aggregate: sorted (position, value) structs for :func:`to_dense_array`. Positions must be unique and 0-based."""
    return F.sort_array(
        F.collect_list(
            F.struct(
                F.col(position_col).alias("position"), F.col(value_col).alias("value")
            )
        )
    )


def to_dense_array(entries: Column, length: Column) -> Column:
    """Expand sparse entries into an array of ``length`` elements, with nulls at the missing positions.

    Runs in linear time; looking up each position in a map would be quadratic.
    """

    def nulls_between(lower: Column, upper: Column) -> Column:
        return F.array_repeat(F.lit(None), (upper - lower - 1).cast("int"))

    def pad_entry(entry: Column, index: Column) -> Column:
        previous_position = F.coalesce(F.get(entries, index - 1)["position"], F.lit(-1))
        return F.concat(
            nulls_between(previous_position, entry["position"]), F.array(entry["value"])
        )

    return F.concat(
        F.flatten(F.transform(entries, pad_entry)),
        nulls_between(F.element_at(entries, -1)["position"], length),
    )


def grid_step(low: Column, high: Column, num_points: int) -> Column:
    """Return the step size of ``num_points`` evenly spaced points from ``low`` to ``high``, inclusive."""
    if num_points < 2:
        raise ValueError(f"A grid needs at least two points, not {num_points}.")
    return (high - low) / (num_points - 1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
