"""Human labels of catalogue works: resolution, agreement, evaluation, training.

Labels are resolved to one majority vote per work with grouped aggregations.
Scorer evaluation and threshold calibration compare the classifier with the
resolved labels; both reduce to sums over a sorted probability column, which
Spark computes with window functions over one row per distinct probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.operators.catalog import classify_works
from scriptorium.operators.classify import work_features
from scriptorium.operators.common import attach_totals
from scriptorium.operators.versions import latest_versions


def resolve_work_labels(labels: DataFrame) -> DataFrame:
    """Majority label per work; null on a tie. Exact repeats count once."""
    votes = labels.where(F.col("is_research").isNotNull()).distinct()
    out = votes.groupBy("work_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count(F.when(F.col("is_research"), 1)).alias("research_votes"),
    )
    twice = F.col("research_votes") * 2
    return out.withColumn(
        "is_research",
        F.when(twice > F.col("labels"), F.lit(True)).when(twice < F.col("labels"), F.lit(False)),
    )


def label_agreement(labels: DataFrame) -> DataFrame:
    """Agreement per pair of annotators on works both labelled.

    Pairs are formed within a work, so the cost is the sum over works of the
    squared number of annotators of that work, which is bounded by the
    number of annotators rather than by the data size.
    """
    votes = labels.where(F.col("is_research").isNotNull()).distinct()
    last = votes.groupBy("work_id", "annotator").agg(
        F.max_by("is_research", F.struct("labeled_at", "is_research")).alias("label"))
    a = last.select("work_id", F.col("annotator").alias("annotator_a"), F.col("label").alias("label_a"))
    b = last.select("work_id", F.col("annotator").alias("annotator_b"), F.col("label").alias("label_b"))
    pairs = a.join(b, "work_id").where(F.col("annotator_a") < F.col("annotator_b"))
    return pairs.groupBy("annotator_a", "annotator_b").agg(
        F.count(F.lit(1)).alias("works"),
        F.count(F.when(F.col("label_a") == F.col("label_b"), 1)).alias("agreements"),
    ).withColumn("share", F.col("agreements") / F.col("works"))


def labelled_predictions(works: DataFrame, labels: DataFrame, scorer) -> DataFrame:
    """``(openalex_id, actual, is_research, proba)`` for works with a resolved label."""
    resolved = resolve_work_labels(labels).where(F.col("is_research").isNotNull()).select(
        F.col("work_id").alias("id"), F.col("is_research").alias("actual"))
    latest = latest_versions(works.join(resolved.select("id"), "id", "left_semi"))
    predicted = classify_works(latest, scorer)
    return predicted.join(resolved.withColumnRenamed("id", "openalex_id"), "openalex_id")


def evaluate_scorer(works: DataFrame, labels: DataFrame, scorer) -> DataFrame:
    """Confusion counts, precision and recall of the classifier against resolved labels."""
    p = labelled_predictions(works, labels, scorer)
    pred, act = F.col("is_research"), F.col("actual")
    out = p.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count(F.when(pred & act, 1)).alias("tp"),
        F.count(F.when(pred & ~act, 1)).alias("fp"),
        F.count(F.when(~pred & ~act, 1)).alias("tn"),
        F.count(F.when(~pred & act, 1)).alias("fn"),
    )
    return out.select(
        "*",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def calibrate_threshold(works: DataFrame, labels: DataFrame, scorer, buckets: int = 4096) -> DataFrame:
    """The probability threshold with the best F1 against resolved labels.

    Every distinct probability is a candidate; a work is predicted research
    at candidate ``t`` when its probability is at least ``t``. True and false
    positives at ``t`` are running sums over candidates in descending order.
    They are computed in two levels so no single task sorts all candidates:
    probabilities fall into ``buckets`` fixed ranges of [0, 1]; a small
    window over the per-bucket totals gives what lies above each bucket, and a
    window partitioned by bucket gives the running sum inside it.
    """
    p = labelled_predictions(works, labels, scorer).where(~F.isnan("proba"))
    bucket = F.least(F.greatest(F.floor(F.col("proba") * buckets), F.lit(0)), F.lit(buckets)).cast("int")
    per_value = p.groupBy("proba").agg(
        F.count(F.when(F.col("actual"), 1)).alias("pos"),
        F.count(F.when(~F.col("actual"), 1)).alias("neg"),
    ).withColumn("bucket", bucket)
    per_bucket = per_value.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # At most buckets + 1 rows: one ordered window over them is cheap.
    higher = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("bpos").over(higher), F.lit(0)).alias("above_pos"),
        F.coalesce(F.sum("bneg").over(higher), F.lit(0)).alias("above_neg"),
    )
    inside = Window.partitionBy("bucket").orderBy(F.col("proba").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cum = per_value.join(F.broadcast(above), "bucket").select(
        "proba",
        (F.col("above_pos") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("above_neg") + F.sum("neg").over(inside)).alias("fp"),
    )
    cum = attach_totals(cum, per_value.agg(F.sum("pos").alias("positives")))
    cum = cum.withColumn("fn", F.col("positives") - F.col("tp"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    scored = cum.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom).otherwise(F.lit(0.0)))
    best = scored.orderBy(F.col("f1").desc(), F.col("proba").asc()).limit(1)
    return best.select(
        F.col("proba").alias("threshold"),
        "f1",
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
    )


def training_rows(works: DataFrame, labels: DataFrame) -> DataFrame:
    """Features of each id's latest eligible version with its resolved label as 0/1."""
    resolved = resolve_work_labels(labels).where(F.col("is_research").isNotNull()).select(
        F.col("work_id").alias("openalex_id"), F.col("is_research").cast("double").alias("label"))
    latest = latest_versions(works.join(resolved.select(F.col("openalex_id").alias("id")), "id", "left_semi"))
    return work_features(latest).join(resolved, "openalex_id")
