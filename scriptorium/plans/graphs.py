"""Graph jobs over the catalogue citations and the registry update links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.operators import links
from scriptorium.plans.inputs import read_table


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.citation_pagerank(read_table(spark, data_dir, "catalog_works"))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.citation_components(read_table(spark, data_dir, "catalog_works"))


def update_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.update_chain_closure(read_table(spark, data_dir, "registry_works"))


# Expected results stated as SQL (DuckDB, input tables as views under their own names).
UPDATE_CHAIN_CLOSURE_SQL = """WITH RECURSIVE
edges AS (SELECT DISTINCT lower(doi) AS src, lower(unnest(update_to).doi) AS dst FROM registry_works),
e AS (SELECT * FROM edges WHERE dst IS NOT NULL),
reach(src, dst) AS (SELECT src, dst FROM e UNION SELECT e.src, reach.dst FROM e JOIN reach ON e.dst = reach.src),
direct AS (SELECT dst AS doi, count(*) AS direct FROM e GROUP BY dst),
up AS (SELECT dst AS doi, count(*) AS updaters FROM reach WHERE src <> dst GROUP BY dst)
SELECT direct.doi, direct, coalesce(updaters, 0) AS updaters FROM direct LEFT JOIN up USING (doi)"""

CITATION_COMPONENTS_SQL = """WITH RECURSIVE
nodes AS (SELECT DISTINCT id FROM catalog_works),
latest AS (SELECT id, referenced_works FROM (
  SELECT id, referenced_works, row_number() OVER (PARTITION BY id ORDER BY updated_date DESC, updated DESC) AS rn
  FROM catalog_works) WHERE rn = 1),
cites AS (SELECT DISTINCT id AS src, unnest(referenced_works) AS dst FROM latest),
e AS (SELECT src, dst FROM cites WHERE src <> dst AND dst IN (SELECT id FROM nodes)),
u AS (SELECT src, dst FROM e UNION SELECT dst, src FROM e),
cc(id, comp) AS (SELECT id, id FROM nodes UNION SELECT u.dst, cc.comp FROM cc JOIN u ON u.src = cc.id)
SELECT id, min(comp) AS component FROM cc GROUP BY id"""
