"""Reports over the DOI registry: nested lists flattened, then aggregated.

Nested lists (authors, affiliations, references, licences, funders, update
links) are flattened with generators after version resolution, and each
report is a grouped aggregation with map-side partial aggregation. Counts of
distinct works are computed by deduplicating (key, work) pairs first, a
two-level aggregation that never gathers a hot key's raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.functions.dates import date_parts_to_date, date_precision
from scriptorium.functions.doi import registry_doi_key
from scriptorium.functions.text import fold_identifier, fold_spacing
from scriptorium.operators.versions import registry_winners


def explode_authors(registry: DataFrame) -> DataFrame:
    """One row per author element with its position and affiliation count."""
    a = registry.select(registry_doi_key(F.col("doi")).alias("doi"),
                        F.posexplode("author").alias("position", "a"))
    return a.select(
        "doi",
        F.col("position").cast("int").alias("position"),
        F.col("a.orcid").alias("orcid"),
        F.col("a.authenticated_orcid").alias("authenticated_orcid"),
        F.col("a.given").alias("given"),
        F.col("a.family").alias("family"),
        F.col("a.sequence").alias("sequence"),
        F.coalesce(F.array_size("a.affiliation"), F.lit(0)).cast("int").alias("affiliations"),
    )


def explode_references(registry: DataFrame) -> DataFrame:
    """One row per reference element with citing and cited DOI lower-cased."""
    r = registry.select(registry_doi_key(F.col("doi")).alias("citing_doi"),
                        F.posexplode("reference").alias("position", "r"))
    return r.select(
        "citing_doi",
        F.col("position").cast("int").alias("position"),
        F.col("r.key").alias("key"),
        F.lower(F.col("r.doi")).alias("cited_doi"),
        F.col("r.year").alias("year"),
        F.col("r.unstructured").alias("unstructured"),
    )


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct lower-cased DOIs of the registry, for existence checks."""
    return registry.select(registry_doi_key(F.col("doi")).alias("doi")).distinct()


def _with_found(df: DataFrame, key: str, registry: DataFrame, out: str) -> DataFrame:
    """Add ``out``: whether ``key`` names a registry DOI (left join on distinct keys)."""
    keys = registry_keys(registry).select(F.col("doi").alias("_found_key"), F.lit(True).alias("_found"))
    joined = df.join(keys, df[key] == keys["_found_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_found"), F.lit(False))).drop("_found_key", "_found")


def update_links(registry: DataFrame) -> DataFrame:
    """One row per update_to element, with the target's presence in the registry."""
    u = registry.select(registry_doi_key(F.col("doi")).alias("doi"), F.explode("update_to").alias("u"))
    links = u.select(
        "doi",
        F.lower(F.col("u.doi")).alias("target_doi"),
        F.col("u.type").alias("type"),
        F.col("u.label").alias("label"),
        date_parts_to_date(F.col("u.updated")).alias("updated"),
    )
    return _with_found(links, "target_doi", registry, "target_found")


def retraction_notices(registry: DataFrame, update_type: str = "retraction") -> DataFrame:
    """Per retracted DOI: distinct notices and the first retraction date."""
    winners = registry_winners(registry, ("update_to",))
    u = winners.select(F.col("doi").alias("notice"), F.explode("update_to").alias("u")).where(
        F.col("u.type") == update_type)
    per_target = u.groupBy(F.lower(F.col("u.doi")).alias("target_doi")).agg(
        F.count_distinct("notice").alias("notices"),
        F.min(date_parts_to_date(F.col("u.updated"))).alias("first_retracted"),
    )
    return _with_found(per_target, "target_doi", registry, "target_found")


def works_per_member_month(registry: DataFrame) -> DataFrame:
    """Current works per member and first day of the month of issue."""
    w = registry_winners(registry, ("member", "issued"))
    month = F.trunc(date_parts_to_date(F.col("issued")), "month")
    return w.groupBy("member", month.alias("month")).agg(F.count(F.lit(1)).alias("works"))


def date_completeness_by_member(registry: DataFrame) -> DataFrame:
    """Per member, how many current works state the issue date to the day, month or year."""
    w = registry_winners(registry, ("member", "issued"))
    p = date_precision(F.col("issued"))
    return w.groupBy("member").agg(
        F.count(F.lit(1)).alias("works"),
        *[F.count(F.when(p == level, 1)).alias(level) for level in ("day", "month", "year", "invalid")],
    )


def top_cited_per_member(registry: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most cited current works of each member.

    ``row_number() <= k`` over a member window lets Spark insert a partial
    group limit before the shuffle, so each task forwards at most ``k`` rows
    per member however large the member is.
    """
    w = registry_winners(registry, ("member", "is_referenced_by_count"))
    win = Window.partitionBy("member").orderBy(F.col("is_referenced_by_count").desc(), F.col("doi").asc())
    ranked = w.select("member", "doi", F.col("is_referenced_by_count").alias("cited"),
                      F.row_number().over(win).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("member", F.col("rank").cast("int").alias("rank"), "doi", "cited")


def incoming_citation_counts(registry: DataFrame) -> DataFrame:
    """Distinct current citing works per cited current work, next to its stated count."""
    w = registry_winners(registry, ("reference", "is_referenced_by_count"))
    pairs = (
        w.select(F.col("doi").alias("citing"), F.explode("reference").alias("r"))
        .select("citing", F.lower(F.col("r.doi")).alias("cited"))
        .where(F.col("cited").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("citing_works"))
    stated = w.select(F.col("doi"), F.col("is_referenced_by_count").alias("stated"))
    return counts.join(stated, counts["cited"] == stated["doi"], "inner").select("doi", "citing_works", "stated")


def reference_doi_resolution(registry: DataFrame) -> DataFrame:
    """Per member: references, those with a DOI and those resolving to a registry DOI."""
    w = registry_winners(registry, ("member", "reference"))
    refs = w.select("member", F.explode("reference").alias("r")).select(
        "member", F.lower(F.col("r.doi")).alias("cited"))
    # Counted first, so that a much-cited DOI is one row per member; references without one stay out of the join.
    refs = refs.groupBy("member", "cited").agg(F.count(F.lit(1)).alias("n"))
    named = _with_found(refs.where(F.col("cited").isNotNull()), "cited", registry, "resolved")
    rest = refs.where(F.col("cited").isNull()).withColumn("resolved", F.lit(False))
    per_member = named.unionByName(rest).groupBy("member").agg(
        F.sum("n").alias("references"),
        F.sum(F.when(F.col("cited").isNotNull(), F.col("n")).otherwise(0)).alias("with_doi"),
        F.sum(F.when(F.col("resolved"), F.col("n")).otherwise(0)).alias("resolved"),
    )
    members = w.select("member").distinct()
    out = members.join(per_member, "member", "left").select(
        "member",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("references", "with_doi", "resolved")],
    )
    return out.withColumn("share", F.when(F.col("with_doi") > 0, F.col("resolved") / F.col("with_doi")))


def works_per_orcid(registry: DataFrame) -> DataFrame:
    """Distinct current works per author identifier, and whether any asserts it authenticated."""
    w = registry_winners(registry, ("author",))
    a = w.select("doi", F.explode("author").alias("a")).where(F.col("a.orcid").isNotNull())
    per_pair = a.groupBy(fold_identifier(F.col("a.orcid")).alias("orcid"), "doi").agg(
        F.bool_or(F.coalesce(F.col("a.authenticated_orcid"), F.lit(False))).alias("auth"))
    return per_pair.groupBy("orcid").agg(F.count(F.lit(1)).alias("works"), F.bool_or("auth").alias("authenticated"))


def works_per_affiliation_id(registry: DataFrame) -> DataFrame:
    """Distinct current works and distinct name spellings per affiliation identifier."""
    w = registry_winners(registry, ("author",))
    aff = (
        w.select("doi", F.explode("author").alias("a"))
        .select("doi", F.explode("a.affiliation").alias("f"))
        .select("doi", F.col("f.name").alias("name"), F.explode("f.id").alias("i"))
        .select("doi", fold_spacing(F.col("name")).alias("name"), fold_identifier(F.col("i.id")).alias("affiliation_id"))
        .where(F.col("affiliation_id").isNotNull())
    )
    works = aff.select("affiliation_id", "doi").distinct().groupBy("affiliation_id").agg(
        F.count(F.lit(1)).alias("works"))
    names = aff.where(F.col("name").isNotNull()).select("affiliation_id", "name").distinct().groupBy(
        "affiliation_id").agg(F.count(F.lit(1)).alias("names"))
    return works.join(names, "affiliation_id", "left").select(
        "affiliation_id", "works", F.coalesce(F.col("names"), F.lit(0)).cast("long").alias("names"))


def works_per_issn(registry: DataFrame) -> DataFrame:
    """Distinct current works and members per serial number."""
    w = registry_winners(registry, ("member", "issn"))
    pairs = (
        w.select("doi", "member", F.explode("issn").alias("issn"))
        .where(F.col("issn").isNotNull())
        .select(F.upper(fold_identifier(F.col("issn"))).alias("issn"), "doi", "member")
        .distinct()
    )
    works = pairs.groupBy("issn").agg(F.count(F.lit(1)).alias("works"))
    members = pairs.select("issn", "member").distinct().groupBy("issn").agg(F.count("member").alias("members"))
    return works.join(members, "issn", "left").select(
        "issn", "works", F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"))


def funder_award_counts(registry: DataFrame) -> DataFrame:
    """Distinct current works and award numbers per funder name, folded for case and spacing."""
    w = registry_winners(registry, ("funder",))
    f = (
        w.select("doi", F.explode("funder").alias("f"))
        .where(F.col("f.name").isNotNull())
        .select("doi", fold_spacing(F.col("f.name")).alias("funder"), F.col("f.award").alias("award"))
    )
    works = f.select("funder", "doi").distinct().groupBy("funder").agg(F.count(F.lit(1)).alias("works"))
    awards = (
        f.select("funder", F.explode("award").alias("award"))
        .select("funder", F.regexp_replace("award", r"(?U)^\s+|\s+$", "").alias("award"))
        .where(F.length("award") > 0)
        .distinct()
        .groupBy("funder")
        .agg(F.count(F.lit(1)).alias("awards"))
    )
    return works.join(awards, "funder", "left").select(
        "funder", "works", F.coalesce(F.col("awards"), F.lit(0)).cast("long").alias("awards"))


def license_embargo_summary(registry: DataFrame) -> DataFrame:
    """Per licence URL: elements, distinct current works and the spread of embargo delays."""
    w = registry_winners(registry, ("license",))
    lic = (
        w.select("doi", F.explode("license").alias("l"))
        .where(F.col("l.url").isNotNull())
        .select("doi", F.lower(F.col("l.url")).alias("url"), F.col("l.delay_in_days").alias("delay"))
    )
    stats = lic.groupBy("url").agg(
        F.count(F.lit(1)).alias("licences"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
    )
    works = lic.select("url", "doi").distinct().groupBy("url").agg(F.count(F.lit(1)).alias("works"))
    return stats.join(works, "url").select("url", "licences", "works", "min_delay", "max_delay", "mean_delay")


def approx_distinct_orcids_per_member(registry: DataFrame, log_entries: int = 13) -> DataFrame:
    """Estimated distinct author identifiers per member.

    A theta sketch keeps the ``2 ** log_entries`` smallest hashes: it counts exactly
    while a member has fewer identifiers, and has a standard error of about 1%
    beyond. Sketches are combined before the shuffle.
    """
    w = registry_winners(registry, ("member", "author"))
    ids = (
        w.select("member", F.explode("author").alias("a"))
        .select("member", fold_identifier(F.col("a.orcid")).alias("orcid"))
        .where(F.col("orcid").isNotNull())
    )
    sketch = F.call_function("theta_sketch_agg", F.col("orcid"), F.lit(log_entries))
    return ids.groupBy("member").agg(F.call_function("theta_sketch_estimate", sketch).cast("double").alias("orcids"))
