"""Infer the date format of an export from its values."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.parsing import wall_clock_date

DATE_FORMATS = ("YYYY-MM-DD", "MM/DD/YYYY", "DD/MM/YYYY", "YYYY/MM/DD", "DD-Mon-YYYY")

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_FIELDS = {"YYYY": r"\d{4}", "MM": r"\d{2}", "DD": r"\d{2}", "Mon": "[A-Z][a-z]{2}"}


def parse_date_prefix(text: Column, date_format: str) -> Column:
    """Parse the leading date in ``text``; null if invalid. ``date_format`` uses the :data:`DATE_FORMATS` notation."""
    month_token = "Mon" if "Mon" in date_format else "MM"
    if not all(field in date_format for field in ("YYYY", month_token, "DD")):
        raise ValueError(f"{date_format} lacks one of YYYY, MM or Mon, and DD.")
    year, month, day = (
        F.substring(text, date_format.index(field) + 1, len(field))
        for field in ("YYYY", month_token, "DD")
    )
    if month_token == "Mon":
        month = F.lpad(F.array_position(F.lit(_MONTHS), month).cast("string"), 2, "0")
    pattern = re.sub(
        "|".join(_FIELDS), lambda match: _FIELDS[match[0]], re.escape(date_format)
    )
    return F.when(
        text.rlike(f"^{pattern}"), wall_clock_date(F.concat_ws("-", year, month, day))
    )


def infer_date_formats(
    exports: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> dict[int, str]:
    """Map each ``export_no`` to the format that parses the most ``date_text`` values; ties go to the first listed."""
    parsed_counts = F.array(
        *(
            F.count(parse_date_prefix(F.col("date_text"), date_format))
            for date_format in date_formats
        )
    )
    counts_by_export = exports.groupBy("export_no").agg(parsed_counts).collect()
    return {
        export_no: date_formats[counts.index(max(counts))]
        for export_no, counts in counts_by_export
    }
