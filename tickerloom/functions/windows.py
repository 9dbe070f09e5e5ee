"""Time-series window specs. Frames are measured in rows, not calendar days.

Each partition holds one row per date, so its size is bounded by the number of dates regardless of the ticker count.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date, for a panel with one row per ticker and date."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def date_window(
    date_col: Column | str = "trade_date", by: Sequence[str] = ()
) -> WindowSpec:
    """Return a date-ordered window, for data already aggregated to one row per date within each ``by`` group."""
    return Window.partitionBy(*by).orderBy(date_col)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of the current row and all preceding rows."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a frame of the current row and the ``num_rows - 1`` preceding rows."""
    if num_rows < 1:
        raise ValueError(f"A window needs at least one row, not {num_rows}.")
    return window.rowsBetween(1 - num_rows, Window.currentRow)


def rolling(
    agg_func: Callable[[str], Column], column: str, num_rows: int, window: WindowSpec
) -> Column:
    """Apply ``agg_func`` over the trailing ``num_rows`` rows. Returns null if the frame is incomplete or has nulls."""
    frame = trailing_window(window, num_rows)
    return F.when(F.count(column).over(frame) == num_rows, agg_func(column).over(frame))
