"""Page-count rule of the research classifier.

The classifier builds ``first-last`` from the two page labels, deletes
characters in four steps and reads the remainder as integers joined by runs of
hyphens, the way an arithmetic expression would read them: an odd run
subtracts the next number, an even run adds it. The result is the absolute
value plus one. Any label it cannot read counts as one page.

The whole rule is built from JVM expressions, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deletions applied in this order. ``(?U)`` makes ``\d`` match every Unicode
# decimal digit, as Python's ``re`` does.
CLEANUP_PATTERNS = (
    r"(?U)\.e\d*",
    r"(?U)\.\d*",
    r"(?U)(?<=\d)e\d*",
    r"(?U)[^\d-]",
)

# What remains must read as numbers joined by hyphen runs. A number is either
# all zeros or has no leading zero; non-ASCII digits do not read as numbers.
READABLE_PATTERN = r"^-*(0+|[1-9][0-9]*)(-+(0+|[1-9][0-9]*))*$"

_MIN_LONG = -(2**63)


def page_label(first_page: Column, last_page: Column) -> Column:
    """``first-last`` when both labels are non-empty, else the first label."""
    both = (F.length(first_page) > 0) & (F.length(last_page) > 0)
    return F.when(both, F.concat(first_page, F.lit("-"), last_page)).otherwise(first_page)


def clean_page_label(label: Column) -> Column:
    """Apply the four deletions in order."""
    out = label
    for pattern in CLEANUP_PATTERNS:
        out = F.regexp_replace(out, pattern, "")
    return out


def page_count(first_page: Column, last_page: Column) -> Column:
    """Page count as a ``bigint``; 1 whenever the label cannot be read."""
    raw = page_label(first_page, last_page)
    cleaned = clean_page_label(raw)
    # Each token is a hyphen run followed by a number. Removing pairs of
    # hyphens leaves the sign the run stands for.
    tokens = F.regexp_extract_all(cleaned, F.lit(r"-*[0-9]+"), 0)
    total = F.aggregate(
        tokens,
        F.lit(0).cast("long"),
        lambda acc, tok: F.try_add(acc, F.regexp_replace(tok, "--", "").try_cast("long")),
    )
    magnitude = F.when(total != F.lit(_MIN_LONG), F.try_add(F.abs(total), F.lit(1).cast("long")))
    readable = (
        (F.length(first_page) > 0)
        & raw.contains("-")
        & cleaned.rlike(READABLE_PATTERN)
    )
    return F.when(readable, F.coalesce(magnitude, F.lit(1).cast("long"))).otherwise(F.lit(1).cast("long"))
