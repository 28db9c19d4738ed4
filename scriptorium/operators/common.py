"""Small helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of a one-row global aggregate to every row of ``df``.

    ``totals`` must be an aggregation without grouping keys, so it holds
    exactly one row; it is broadcast and joined on a constant key, and ``df``
    is never moved.
    """
    key = "_totals_key"
    return df.withColumn(key, F.lit(1)).join(F.broadcast(totals.withColumn(key, F.lit(1))), key).drop(key)
