"""Reading the input tables of a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.operators.scoring import LinearScorer


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def linear_scorer(spark: SparkSession, data_dir: str) -> LinearScorer:
    """The linear scorer stored as ``scorer_weights`` in ``data_dir``."""
    return LinearScorer.from_table(read_table(spark, data_dir, "scorer_weights"))
