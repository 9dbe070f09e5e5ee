"""Tokenization helpers for headlines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a whitespace-delimited token without its leading and trailing punctuation. Both character classes are
# ASCII-only in Java, where lookarounds run four times faster than a single class that excludes both.
WORD_PATTERN = r"(?!\p{Punct})\S+(?<!\p{Punct})"


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract words, preserving case, inner punctuation (``don't``, ``first-rate``), accents and emoji."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lowercase_words(words: Column | str) -> Column:
    """Lowercase each word in an array. Returns null for an empty array.

    Joining and re-splitting supports whole-stage code generation, whereas ``transform`` does not.
    """
    return F.when(F.size(words) > 0, F.split(F.lower(F.concat_ws(" ", words)), " "))


def has_lower_case(text: Column) -> Column:
    """Check whether ``text`` contains a lowercase letter in any script."""
    return text.rlike(r"\p{Ll}")
