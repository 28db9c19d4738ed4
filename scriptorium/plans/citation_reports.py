"""Reports on how works, institutions and journals relate through citations, over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.dates import date_parts_to_date
from scriptorium.operators import citations
from scriptorium.operators.versions import registry_winners
from scriptorium.plans import sql_parts as _q
from scriptorium.plans.inputs import read_table
from scriptorium.sources.envelopes import envelope_items

CHANGED_SINCE = "2024-01-01T00:00:00Z"


def related_works_by_shared_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten works to recommend next to each catalogue work."""
    return citations.related_works(read_table(spark, data_dir, "catalog_works"))


def institution_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many works each two institutions published together, and over which years."""
    return citations.institution_collaborations(read_table(spark, data_dir, "registry_works"))


def registry_changes_since(spark: SparkSession, data_dir: str, since: str = CHANGED_SINCE) -> DataFrame:
    """DOIs added or changed since a moment, with the names of the changed fields."""
    return citations.registry_changes(read_table(spark, data_dir, "registry_works"), since)


def journal_impact_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-year impact factor of every journal and year."""
    return citations.journal_impact_factors(read_table(spark, data_dir, "registry_works"))


def institution_citation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works, citations, h-index and share of highly cited works of every institution."""
    return citations.institution_citation_profile(read_table(spark, data_dir, "registry_works"))


def link_references_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works cited without a DOI, found by title and year.

    References come from the current registry records and from all works in the raw envelope files.
    """
    works = registry_winners(read_table(spark, data_dir, "registry_works"), ("title", "issued", "reference"))
    files = read_table(spark, data_dir, "registry_files").unionByName(read_table(spark, data_dir, "registry_full_files"))
    # Elements are parsed one by one, so a malformed one costs only itself.
    raw = envelope_items(files).select(F.from_json("item", "DOI string, reference array<string>").alias("w")).select(
        F.lower("w.DOI").alias("citing_doi"), F.posexplode("w.reference").alias("position", "r")).select(
        "citing_doi", "position", F.from_json("r", "DOI string, unstructured string").alias("r"))
    current = works.select(F.col("doi").alias("citing_doi"), F.posexplode("reference").alias("position", "r")).select(
        "citing_doi", "position", F.struct(F.col("r.doi").alias("DOI"), F.col("r.unstructured").alias("unstructured")).alias("r"))
    references = current.unionByName(raw).where(F.coalesce(F.col("r.DOI"), F.lit("")) == "").select(
        "citing_doi", "position", F.col("r.unstructured").alias("text"))
    targets = works.select("doi", F.get("title", F.lit(0)).alias("title"), date_parts_to_date(F.col("issued")).alias("issued"))
    return citations.link_references_by_title(references, targets)


RELATED_WORKS_SQL = f"""WITH {_q.CATALOG_LATEST_CTE},
refs AS (SELECT DISTINCT id, unnest(referenced_works) AS ref FROM latest),
e AS (SELECT * FROM refs WHERE ref IS NOT NULL AND ref <> id),
n AS (SELECT id, count(*) AS n FROM e GROUP BY 1),
p AS (SELECT a.id, b.id AS related_id, count(*) AS shared FROM e a JOIN e b ON a.ref = b.ref AND a.id <> b.id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY shared DESC, related_id) AS rank FROM p)
SELECT r.id, CAST(rank AS INT) AS rank, related_id, shared, shared / (a.n + b.n - shared) AS similarity
FROM r JOIN n a ON a.id = r.id JOIN n b ON b.id = related_id WHERE rank <= 10"""

_INSTITUTIONS_CTE = f"""
a AS (SELECT doi_key, unnest(author) AS x FROM winners),
f AS (SELECT doi_key, unnest(x.affiliation) AS y FROM a),
i AS (SELECT doi_key, unnest(y.id) AS z FROM f),
inst AS (SELECT DISTINCT doi_key, nullif({_q.fold_identifier_sql("z.id")}, '') AS id FROM i)"""

_ISSUE_YEAR = f"year({_q.date_sql('issued.date_parts')})"

INSTITUTION_COLLABORATIONS_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE}, {_INSTITUTIONS_CTE},
y AS (SELECT doi_key, {_ISSUE_YEAR} AS year FROM winners)
SELECT a.id, b.id, count(*), min(year), max(year)
FROM inst a JOIN inst b ON a.doi_key = b.doi_key AND a.id < b.id JOIN y ON y.doi_key = a.doi_key GROUP BY 1, 2"""

INSTITUTION_CITATION_PROFILE_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE}, {_INSTITUTIONS_CTE},
y AS (SELECT doi_key, type, {_ISSUE_YEAR} AS year, is_referenced_by_count AS cited FROM winners),
t AS (SELECT *, 10 * (rank() OVER (PARTITION BY type, year ORDER BY cited DESC) - 1) < count(*) OVER (PARTITION BY type, year) AS top FROM y),
r AS (SELECT id, cited, top, row_number() OVER (PARTITION BY id ORDER BY cited DESC) AS place
      FROM inst JOIN t USING (doi_key) WHERE id IS NOT NULL)
SELECT id, count(*), CAST(sum(cited) AS BIGINT), count(*) FILTER (WHERE cited >= place), count(*) FILTER (WHERE top),
       count(*) FILTER (WHERE top) / count(*)
FROM r GROUP BY 1"""

JOURNAL_IMPACT_FACTORS_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
y AS (SELECT doi_key, issn, reference, {_ISSUE_YEAR} AS year FROM winners WHERE {_ISSUE_YEAR} IS NOT NULL),
s AS (SELECT doi_key, year, unnest(issn) AS v FROM y),
j AS (SELECT DISTINCT doi_key, year, nullif(upper({_q.fold_identifier_sql("v")}), '') AS issn FROM s),
w AS (SELECT issn, doi_key, t.year FROM j JOIN (SELECT DISTINCT year FROM y) t ON t.year - j.year IN (1, 2) WHERE issn IS NOT NULL),
e AS (SELECT doi_key, year, unnest(reference) AS x FROM y),
c AS (SELECT DISTINCT doi_key AS citing, year, lower(x.doi) AS cited FROM e)
SELECT issn, CAST(w.year AS INT), count(DISTINCT doi_key), count(citing), count(citing) / count(DISTINCT doi_key)
FROM w LEFT JOIN c ON c.cited = w.doi_key AND c.year = w.year GROUP BY 1, 2"""

_COMPARED = sorted((
    "url title subtitle container_title issn isbn archive abstract type member publisher is_referenced_by_count reference_count "
    "references_count issued published_print published_online created deposited author license funder journal_issue reference "
    "update_to subject page volume issue language").split())

REGISTRY_CHANGES_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
before AS (SELECT * FROM (
  SELECT *, lower(doi) AS doi_key, row_number() OVER (PARTITION BY lower(doi) ORDER BY indexed.timestamp DESC NULLS LAST, source_file DESC) AS rn
  FROM registry_works WHERE coalesce(indexed.timestamp < epoch_ms(TIMESTAMPTZ '{CHANGED_SINCE}'), true)) WHERE rn = 1),
d AS (SELECT a.doi_key, b.doi_key IS NULL AS added,
      list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}], lambda x: x IS NOT NULL) AS fields
      FROM winners a LEFT JOIN before b USING (doi_key))
SELECT doi_key, CASE WHEN added THEN 'added' ELSE 'changed' END, CASE WHEN added THEN [] ELSE fields END
FROM d WHERE added OR len(fields) > 0"""
