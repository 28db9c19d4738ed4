"""Citation and update graphs built from the work tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.functions.doi import registry_doi_key
from scriptorium.operators.graph import connected_components, pagerank, reachability
from scriptorium.operators.versions import catalog_latest


def citation_graph(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (distinct ids) and edges (latest version -> cited node, no loops, no repeats)."""
    nodes = catalog.select("id").distinct()
    latest = catalog_latest(catalog, ("referenced_works",))
    cited = latest.select(F.col("id").alias("src"), F.explode("referenced_works").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()
    edges = cited.join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return nodes, edges


def citation_pagerank(catalog: DataFrame, damping: float = 0.85) -> DataFrame:
    nodes, edges = citation_graph(catalog)
    return pagerank(nodes, edges, damping=damping)


def citation_components(catalog: DataFrame) -> DataFrame:
    nodes, edges = citation_graph(catalog)
    return connected_components(nodes, edges)


def update_chain_closure(registry: DataFrame) -> DataFrame:
    """Per updated DOI: direct updaters and all DOIs that reach it through update chains."""
    edges = registry.select(registry_doi_key(F.col("doi")).alias("src"), F.explode("update_to").alias("u")).select(
        "src", F.lower(F.col("u.doi")).alias("dst")).where(F.col("dst").isNotNull()).distinct()
    direct = edges.groupBy(F.col("dst").alias("doi")).agg(F.count(F.lit(1)).alias("direct"))
    reach = reachability(edges).where(F.col("src") != F.col("dst"))
    updaters = reach.groupBy(F.col("dst").alias("doi")).agg(F.count(F.lit(1)).alias("updaters"))
    return direct.join(updaters, "doi", "left").select(
        "doi", "direct", F.coalesce(F.col("updaters"), F.lit(0)).cast("long").alias("updaters"))
