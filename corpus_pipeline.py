"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes all documents that the one before it kept, and its result is
written as Parquet before the next one reads it. Rows with null or empty texts pass
every filter; repeated rows and extra columns pass unless a stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.llm import credentials, decontamination, jobs, near_duplicates, packing, toxicity
from scriptorium.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents scored as toxic by a model trained on the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.withColumn("_toxicity", toxicity.toxicity(F.col("text"), model))
    return scored.where(F.col("_toxicity") < 0.5).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), "_hits")
    return found.where(~decontamination.contamination("_hits")["contaminated"]).drop("_hits")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces credentials in the texts by a mask, and updates ``n_chars`` where that column exists."""
    found = credentials.find_secrets(docs, "_secrets")
    clean = found.withColumn("text", credentials.redacted(F.col("text"), F.col("_secrets")))
    if "n_chars" in docs.columns:
        changed = F.when(F.size("_secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training sequence and position of every piece of every document."""
    placed = packing.pack(jobs.with_lengths(docs), jobs.SEQUENCE_TOKENS, length="_length", cluster="_cluster")
    return placed.withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
