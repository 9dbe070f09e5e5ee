"""Number formatting for display. Spark's number formatting is locale-independent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_dollars(amount: Column) -> Column:
    """Format an amount in dollars, for example ``$1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as a percentage with one or two decimals: ``1.5%``, ``-0.37%``, ``2.0%``.

    Uses half-even rounding. A negative value that rounds to zero keeps its sign: ``-0.0%``.
    """
    return F.concat(
        F.call_function("format_number", fraction * 100, F.lit("0.0#")), F.lit("%")
    )
