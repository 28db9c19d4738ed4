"""Text rules: word counts and folding of names for grouping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of characters that are neither Unicode white space
# nor the information separators U+001C..U+001F, which Python's str.split()
# also treats as white space.
WORD_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def word_count(text: Column) -> Column:
    """Number of white-space-separated words; 0 for null or blank text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long"))


def fold_spacing(text: Column) -> Column:
    """Trim, collapse runs of Unicode white space to one space and lower-case."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def fold_identifier(text: Column) -> Column:
    """Trim (Unicode white space included) and lower-case an identifier."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))
