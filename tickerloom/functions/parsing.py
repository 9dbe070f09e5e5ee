"""Parse dates and numbers from dirty text. Unparseable values become null instead of raising an error."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def wall_clock_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse the leading ``YYYY-MM-DD`` date of ``text``, ignoring any trailing time or UTC offset.

    ``formats`` are fallback Spark date patterns, such as ``dd/MM/yyyy``, tried in order on the whole string.
    """
    iso_date = F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )
    return F.coalesce(iso_date, *(F.try_to_date(text, pattern) for pattern in formats))


def date_literal(value: date) -> Column:
    """Build a date literal via a string, since sentinel dates such as ``0001-01-01`` fail to convert directly."""
    return F.lit(value.isoformat()).cast("date")


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(F.abs(value) < float("inf"), value)


def finite_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept Java literals such as ``1f`` and ``0x1p3``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def whole_number(text: Column) -> Column:
    """Parse an integer in any notation (``1200``, ``1200.0``, ``1.2e3``) with full 64-bit precision."""
    decimal_value = text.try_cast("decimal(38, 18)")
    return F.when(
        decimal_value == F.floor(decimal_value), decimal_value.try_cast("long")
    )
