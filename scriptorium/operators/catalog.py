"""Reports over the classified catalogue and its match to the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.doi import catalog_doi_key, registry_doi_key
from scriptorium.operators.classify import classify_features, eligible, feature_rows, work_features
from scriptorium.operators.common import attach_totals
from scriptorium.operators.scoring import score_features
from scriptorium.operators.versions import catalog_latest, registry_winners


def classify_works(works: DataFrame, scorer, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(openalex_id, doi, is_research, proba, *keep)`` for eligible works."""
    feats = work_features(works, keep=keep)
    scored = score_features(feats, scorer)
    return classify_features(scored, F.col("p"), keep=keep)


def classify_latest(works: DataFrame, scorer, keep: tuple[str, ...] = ()) -> DataFrame:
    """``classify_works`` over each id's latest version.

    Features and eligibility are derived before the latest version is picked, so
    the shuffle carries a narrow row per version rather than whole records.
    """
    rows = feature_rows(works.withColumn("eligible", eligible()), keep=("eligible", "updated_date", "updated", *keep))
    payload = [c for c in rows.columns if c not in ("updated_date", "updated")]
    latest = catalog_latest(rows, payload, key="openalex_id").where("eligible")
    return classify_features(score_features(latest, scorer), F.col("p"), keep=keep)


def raw_scores(works: DataFrame, scorer) -> DataFrame:
    """``(openalex_id, z, p)`` before any override, for the linear scorer."""
    feats = work_features(works)
    return feats.select("openalex_id", scorer.z().alias("z"), scorer.probability().alias("p"))


def overrides_and_threshold(works: DataFrame, scorer) -> DataFrame:
    """The override flags and the label next to the overridden probability."""
    from scriptorium.operators.classify import issue_override, overridden_probability, research_label

    feats = score_features(work_features(works), scorer)
    proba = overridden_probability(F.col("p"), F.col("issue"), F.col("is_paratext"))
    out = feats.select(
        "openalex_id",
        issue_override(F.col("issue")).alias("issue_override"),
        F.col("is_paratext").alias("paratext_override"),
        proba.alias("proba"),
    )
    return out.withColumn("is_research", research_label(F.col("proba")))


def page_count_distribution(works: DataFrame) -> DataFrame:
    """How often each page count occurs among eligible works, with its share."""
    counts = work_features(works).groupBy("page_count").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_all"))
    return attach_totals(counts, total).select("page_count", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def research_share_by_year_type(works: DataFrame, scorer) -> DataFrame:
    """Research share per publication year and type over each id's latest version."""
    labelled = classify_latest(works, scorer, keep=("publication_year", "type"))
    return labelled.groupBy("publication_year", "type").agg(
        F.count(F.lit(1)).alias("works"),
        F.count(F.when(F.col("is_research"), 1)).alias("research"),
    ).withColumn("share", F.col("research") / F.col("works"))


def label_changes_between_snapshots(works: DataFrame, scorer) -> DataFrame:
    """Ids whose label differs between their earliest and latest classified partition.

    Per (id, partition) the row with the latest ``updated`` stands for the
    partition; then ``min_by``/``max_by`` over partitions pick the first and
    last. Both steps are aggregations with map-side combine.
    """
    labelled = classify_works(works, scorer, keep=("updated_date", "updated"))
    per_partition = labelled.groupBy("openalex_id", "updated_date").agg(
        F.max_by(F.struct("is_research", "proba"), F.col("updated")).alias("v"))
    per_id = per_partition.groupBy("openalex_id").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.min("updated_date").alias("first_date"),
        F.max("updated_date").alias("last_date"),
        F.min_by("v", "updated_date").alias("first"),
        F.max_by("v", "updated_date").alias("last"),
    )
    return per_id.where((F.col("partitions") >= 2) & (F.col("first.is_research") != F.col("last.is_research"))).select(
        "openalex_id",
        "first_date",
        "last_date",
        F.col("first.is_research").alias("first_is_research"),
        F.col("last.is_research").alias("last_is_research"),
        F.col("first.proba").alias("first_proba"),
        F.col("last.proba").alias("last_proba"),
    )


def match_registry_catalog_by_doi(registry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per DOI from either source: registry rows, catalogue rows and ids, and overlap.

    Each side is aggregated to one row per DOI before the full outer join, so
    the join sees distinct keys only.
    """
    reg = registry.groupBy(registry_doi_key(F.col("doi")).alias("doi")).agg(
        F.count(F.lit(1)).alias("registry_rows"))
    cat_pairs = catalog.select(catalog_doi_key(F.col("doi")).alias("doi"), "id").where(F.col("doi").isNotNull())
    per_id = cat_pairs.groupBy("doi", "id").agg(F.count(F.lit(1)).alias("n"))
    cat = per_id.groupBy("doi").agg(F.sum("n").alias("catalog_rows"), F.count(F.lit(1)).alias("catalog_ids"))
    out = reg.join(cat, "doi", "full_outer")
    return out.select(
        "doi",
        F.coalesce(F.col("registry_rows"), F.lit(0)).cast("long").alias("registry_rows"),
        F.coalesce(F.col("catalog_rows"), F.lit(0)).cast("long").alias("catalog_rows"),
        F.coalesce(F.col("catalog_ids"), F.lit(0)).cast("long").alias("catalog_ids"),
    ).withColumn("in_both", (F.col("registry_rows") > 0) & (F.col("catalog_rows") > 0))


def research_share_by_member(registry: DataFrame, catalog: DataFrame, scorer) -> DataFrame:
    """Per registry member: matched catalogue works classified, and how many are research."""
    # The classifier's doi has its prefix stripped by character set; matching
    # uses the raw doi, so its match key is carried alongside.
    keyed = catalog.withColumn("key", catalog_doi_key(F.col("doi")))
    labelled = classify_latest(keyed, scorer, keep=("key",)).where(F.col("key").isNotNull())
    winners = registry_winners(registry, ("member",)).select(F.col("doi").alias("key"), "member")
    matched = labelled.join(winners, "key")
    # Latest versions are unique per id and each key has one winner, so every
    # matched id occurs once and plain counts are distinct counts.
    out = matched.groupBy("member").agg(
        F.count(F.lit(1)).alias("classified"),
        F.count(F.when(F.col("is_research"), 1)).alias("research"),
    )
    return out.withColumn("share", F.col("research") / F.col("classified"))


def approx_proba_quantiles(works: DataFrame, scorer, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the research probability per publication year.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose
    rank error is at most ``1 / accuracy`` of the group size; the default is
    100 times tighter than the 1% bound. Summaries merge map-side, so a
    large year never gathers in one task.
    """
    labelled = classify_works(works, scorer, keep=("publication_year",)).where(~F.isnan("proba"))
    per_year = labelled.groupBy("publication_year").agg(
        F.percentile_approx("proba", list(quantiles), accuracy).alias("qs"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return per_year.select(
        "publication_year",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("qs").alias("proba"))).alias("e"),
    ).select("publication_year", F.col("e.q").alias("q"), F.col("e.proba").alias("proba"))


def stratified_label_sample(works: DataFrame, labels: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample of unlabelled eligible works, per type.

    Each member of the population is kept when a hash of (seed, id) falls
    below ``fraction``, which draws independently per id with the same
    probability in every type. Because the draw depends only on the id and
    the seed, the sample does not change with partitioning or retries.
    """
    latest = catalog_latest(works.withColumn("eligible", eligible()), ("type", "eligible")).where("eligible")
    population = latest.join(labels.select(F.col("work_id").alias("id")).distinct(), "id", "left_anti")
    # 63 hash bits read as a fraction of 2^63: uniform on [0, 1).
    u = F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(2**63 - 1)) / F.lit(float(2**63))
    return population.where(u < F.lit(fraction)).select("id", "type")
