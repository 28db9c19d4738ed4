"""Partial-date rule of the registry normaliser.

A registry date is ``{"date_parts": [[year, month, day], ...]}`` where only
the first inner list counts and month and day may be missing. The year must
be exactly four digits, every part a string of decimal digits, and the date
must exist; anything else is null rather than clamped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part_number(part: Column) -> Column:
    """Integer value of a digit string, tolerant of leading zeros."""
    return F.regexp_replace(part, r"^0+(?=[0-9])", "").try_cast("int")


def first_date_parts(date_parts: Column) -> Column:
    """The first inner list of a ``date_parts`` value, null if there is none."""
    return F.get(date_parts, 0)


def parts_to_date(parts: Column) -> Column:
    """Date of one ``array<string>`` of year, month and day parts."""
    n = F.size(parts)
    year = F.get(parts, 0)
    month = F.when(n >= 2, _part_number(F.get(parts, 1))).otherwise(F.lit(1))
    day = F.when(n >= 3, _part_number(F.get(parts, 2))).otherwise(F.lit(1))
    well_formed = (
        n.between(1, 3)
        & year.rlike(r"^[0-9]{4}\z")
        & F.forall(parts, lambda x: x.isNotNull() & x.rlike(r"^[0-9]+\z"))
    )
    text = F.format_string("%s-%02d-%02d", year, month, day)
    valid_year = year != F.lit("0000")
    return F.when(well_formed & valid_year & (month <= 99) & (day <= 99), text.try_cast("date"))


def date_parts_to_date(date_struct: Column) -> Column:
    """Date of a ``struct<date_parts: array<array<string>>, ...>`` column."""
    return parts_to_date(first_date_parts(date_struct.getField("date_parts")))


def date_precision(date_struct: Column) -> Column:
    """``'day'``, ``'month'`` or ``'year'`` for a valid date, else ``'invalid'``."""
    parts = first_date_parts(date_struct.getField("date_parts"))
    n = F.size(parts)
    return (
        F.when(parts_to_date(parts).isNull(), F.lit("invalid"))
        .when(n == 3, F.lit("day"))
        .when(n == 2, F.lit("month"))
        .otherwise(F.lit("year"))
    )
