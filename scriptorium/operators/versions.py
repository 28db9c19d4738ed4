"""Version resolution: one current record per registry DOI or catalogue id.

Both snapshots deliver the same work more than once (repeats, re-deposits,
case variants, re-deliveries in later partitions). The current record is the
maximum of an ordering struct, computed with ``max_by`` in a grouped
aggregation. Spark evaluates it partially on the map side, so a DOI or id
delivered millions of times is combined before the shuffle and never gathers
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.doi import registry_doi_key

LATE_AFTER_DAYS = 7


def _winner(group_key: Column, key_name: str, df: DataFrame, order: Column, payload: Sequence[str],
            extra: Sequence[Column] = ()) -> DataFrame:
    carried = F.struct(*[F.col(c) for c in payload])
    out = df.groupBy(group_key.alias(key_name)).agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(carried, order).alias("_winner"),
        *extra,
    )
    return out.select(key_name, "versions", *[c for c in out.columns if c not in (key_name, "versions", "_winner")],
                      *[F.col("_winner").getField(c).alias(c) for c in payload])


def registry_winners(registry: DataFrame, payload: Sequence[str] = ("member", "indexed", "source_file",
                                                                    "is_referenced_by_count")) -> DataFrame:
    """One row per lower-cased registry DOI: its current record.

    The winner has the greatest ``indexed.timestamp``, then the greatest
    ``source_file``. Returns ``doi`` (lower-cased), ``versions`` (rows in the
    group) and the ``payload`` columns of the winner.
    """
    order = F.struct(F.col("indexed.timestamp"), F.col("source_file"))
    payload = [c for c in payload if c != "doi"]
    return _winner(registry_doi_key(F.col("doi")), "doi", registry, order, payload)


def dedupe_registry_works(registry: DataFrame) -> DataFrame:
    """Current record per DOI with its version count and indexed time."""
    w = registry_winners(registry, ("member", "indexed", "source_file", "is_referenced_by_count"))
    return w.select(
        "doi",
        "versions",
        "member",
        F.timestamp_millis(F.col("indexed.timestamp")).alias("indexed"),
        "source_file",
        "is_referenced_by_count",
    )


def catalog_latest(catalog: DataFrame, payload: Sequence[str] | None = None, key: str = "id") -> DataFrame:
    """One row per catalogue id, held in column ``key``: its latest version.

    Latest means the greatest ``updated_date``, then the greatest ``updated``.
    Returns ``key``, ``versions`` and the ``payload`` columns of that version
    (every column by default). Only the payload is shuffled, so callers should
    derive what they need first and name no wide columns.
    """
    if payload is None:
        payload = catalog.columns
    payload = [c for c in payload if c != key]
    order = F.struct(F.col("updated_date"), F.col("updated"))
    return _winner(F.col(key), key, catalog, order, payload)


def latest_versions(catalog: DataFrame) -> DataFrame:
    """Catalogue rows reduced to each id's latest version, same columns as the input."""
    latest = catalog_latest(catalog)
    return latest.select(*catalog.columns)


def dedupe_catalog_versions(catalog: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Version and partition counts per id, and whether its latest version came late."""
    order = F.struct(F.col("updated_date"), F.col("updated"))
    latest = F.max_by(F.struct("updated_date", "updated"), order)
    out = catalog.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("updated_date").alias("partitions"),
        latest.alias("_latest"),
    )
    latest_date = F.col("_latest.updated_date")
    latest_ts = F.col("_latest.updated")
    # Compared in microseconds since the epoch, so the session time zone does
    # not matter: the partition date stands for midnight UTC.
    cutoff = (F.unix_date(latest_date) - late_after_days).cast("long") * F.lit(86_400_000_000)
    late = F.unix_micros(latest_ts) < cutoff
    return out.select(
        "id",
        "versions",
        "partitions",
        latest_date.alias("latest_updated_date"),
        latest_ts.alias("latest_updated"),
        late.alias("late"),
    )
