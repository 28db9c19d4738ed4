"""Normalisation of nested registry work records.

The rules apply by key name at every depth, through structs and lists of
structs:

- ``DOI``, ``URL``, ``ISBN``, ``ORCID`` and ``ISSN`` become lower case, and
  every ``-`` in a key becomes ``_``; no other key changes case.
- ``title`` and ``container_title``: a non-empty list becomes its first
  element, an empty list null; a scalar passes through.
- ``issn`` and ``archive``: a list becomes its distinct values, sorted by code
  point and joined with commas (``''`` for an empty list); a scalar passes
  through.
- ``abstract`` becomes whether it is a non-empty string.
- date keys: a ``{date_parts: [[y, m, d]]}`` object becomes a date, other
  fields of the object are dropped; a value of another kind becomes null.

The rewrite is generated once on the driver by walking the input schema, so
the per-row work is one projection of built-in expressions. Null structs stay
null and empty lists stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scriptorium.functions.dates import date_parts_to_date

# Keys that change case; all other keys keep theirs.
LOWER_CASED_KEYS = ("DOI", "URL", "ISBN", "ORCID", "ISSN")

# Keys whose value is a partial date, after renaming.
DATE_KEYS = (
    "approved", "created", "content_created", "content_updated", "deposited", "indexed", "issued",
    "posted", "accepted", "published", "published_print", "published_online", "role_start", "role_end",
    "updated", "award_start", "award_planned_end", "award_end", "end", "start",
)

FIRST_ELEMENT_KEYS = ("title", "container_title")
JOINED_KEYS = ("issn", "archive")
FLAG_KEYS = ("abstract",)


class KeyCollisionError(ValueError):
    """Two keys of one object normalise to the same name."""


def normalized_key(key: str) -> str:
    k = key.lower() if key in LOWER_CASED_KEYS else key
    return k.replace("-", "_")


def _date_value(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        names = {f.name: f.dataType for f in dtype.fields}
        for candidate in ("date_parts", "date-parts"):
            if candidate in names and isinstance(names[candidate], T.ArrayType):
                parts = col.getField(candidate)
                inner = names[candidate].elementType
                if isinstance(inner, T.ArrayType) and not isinstance(inner.elementType, T.StringType):
                    parts = F.transform(parts, lambda p: F.transform(p, lambda x: x.cast("string")))
                return date_parts_to_date(F.struct(parts.alias("date_parts")))
    return F.lit(None).cast("date")


def _rule(key: str, col: Column, dtype: T.DataType) -> Column:
    """The value rule for normalised key ``key``, or the recursive rewrite."""
    if key in DATE_KEYS:
        return _date_value(col, dtype)
    if key in FIRST_ELEMENT_KEYS and isinstance(dtype, T.ArrayType):
        return F.get(col, 0)
    if key in JOINED_KEYS and isinstance(dtype, T.ArrayType):
        return F.array_join(F.array_sort(F.array_distinct(col)), ",")
    if key in FLAG_KEYS:
        if isinstance(dtype, T.VariantType):
            text = F.try_variant_get(col, "$", "string")
            return F.when(col.isNotNull(), F.coalesce(F.length(text) > 0, F.lit(False)))
        return F.coalesce(F.length(col) > 0, F.lit(False))
    return normalize_value(col, dtype)


def normalize_value(col: Column, dtype: T.DataType) -> Column:
    """Rewrite a value of type ``dtype`` by the rules, recursively."""
    if isinstance(dtype, T.StructType):
        seen: dict[str, str] = {}
        fields = []
        for f in dtype.fields:
            key = normalized_key(f.name)
            if key in seen:
                raise KeyCollisionError(f"keys {seen[key]!r} and {f.name!r} both normalise to {key!r}")
            seen[key] = f.name
            fields.append(_rule(key, col.getField(f.name), f.dataType).alias(key))
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType) and _has_struct(dtype.elementType):
        return F.transform(col, lambda e: normalize_value(e, dtype.elementType))
    return col


def _has_struct(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.StructType):
        return True
    if isinstance(dtype, T.ArrayType):
        return _has_struct(dtype.elementType)
    return False


def normalize_records(df: DataFrame) -> DataFrame:
    """Rewrite every top-level column of ``df`` by the rules."""
    seen: dict[str, str] = {}
    cols = []
    for f in df.schema.fields:
        key = normalized_key(f.name)
        if key in seen:
            raise KeyCollisionError(f"columns {seen[key]!r} and {f.name!r} both normalise to {key!r}")
        seen[key] = f.name
        cols.append(_rule(key, F.col(f"`{f.name}`"), f.dataType).alias(key))
    return df.select(*cols)
