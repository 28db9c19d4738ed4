"""Reports over the registry works table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.dates import date_parts_to_date as date_rule
from scriptorium.operators import registry as reg
from scriptorium.operators.versions import dedupe_registry_works as dedupe_rule
from scriptorium.plans import sql_parts as _q
from scriptorium.plans.inputs import read_table

DATE_COLUMNS = ("issued", "published_print", "published_online", "created", "deposited", "indexed")


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_works")


def date_parts_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six top-level partial dates of every registry row as dates."""
    r = _registry(spark, data_dir)
    return r.select("doi", *[date_rule(F.col(c)).alias(c) for c in DATE_COLUMNS])


def dedupe_registry_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per lower-cased DOI."""
    return dedupe_rule(_registry(spark, data_dir))


def explode_registry_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.explode_authors(_registry(spark, data_dir))


def explode_registry_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.explode_references(_registry(spark, data_dir))


def registry_update_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.update_links(_registry(spark, data_dir))


def retraction_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.retraction_notices(_registry(spark, data_dir))


def works_per_member_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.works_per_member_month(_registry(spark, data_dir))


def date_completeness_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.date_completeness_by_member(_registry(spark, data_dir))


def top_cited_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.top_cited_per_member(_registry(spark, data_dir))


def incoming_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.incoming_citation_counts(_registry(spark, data_dir))


def reference_doi_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.reference_doi_resolution(_registry(spark, data_dir))


def works_per_orcid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.works_per_orcid(_registry(spark, data_dir))


def works_per_affiliation_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.works_per_affiliation_id(_registry(spark, data_dir))


def works_per_issn(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.works_per_issn(_registry(spark, data_dir))


def funder_award_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.funder_award_counts(_registry(spark, data_dir))


def license_embargo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.license_embargo_summary(_registry(spark, data_dir))


def approx_distinct_orcids_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.approx_distinct_orcids_per_member(_registry(spark, data_dir))


# Expected results stated as SQL (DuckDB, input tables as views under their own names).
DATE_PARTS_TO_DATE_SQL = "SELECT doi, " + ", ".join(
    f"{_q.date_sql(c + '.date_parts')} AS {c}" for c in DATE_COLUMNS) + " FROM registry_works"

DEDUPE_REGISTRY_WORKS_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
counts AS (SELECT lower(doi) AS doi_key, count(*) AS versions FROM registry_works GROUP BY 1)
SELECT w.doi_key AS doi, c.versions, w.member, make_timestamp(w.indexed.timestamp * 1000) AS indexed,
       w.source_file, w.is_referenced_by_count
FROM winners w JOIN counts c USING (doi_key)"""

EXPLODE_REGISTRY_AUTHORS_SQL = """SELECT lower(doi) AS doi, CAST(i - 1 AS INTEGER) AS position, author[i].orcid AS orcid,
  author[i].authenticated_orcid AS authenticated_orcid, author[i].given AS given, author[i].family AS family,
  author[i].sequence AS sequence, CAST(coalesce(len(author[i].affiliation), 0) AS INTEGER) AS affiliations
FROM (SELECT *, generate_subscripts(author, 1) AS i FROM registry_works)"""

EXPLODE_REGISTRY_REFERENCES_SQL = """SELECT lower(doi) AS citing_doi, CAST(i - 1 AS INTEGER) AS position,
  reference[i].key AS key, lower(reference[i].doi) AS cited_doi, reference[i].year AS year,
  reference[i].unstructured AS unstructured
FROM (SELECT *, generate_subscripts(reference, 1) AS i FROM registry_works)"""

REGISTRY_UPDATE_LINKS_SQL = f"""WITH keys AS (SELECT DISTINCT lower(doi) AS k FROM registry_works),
u AS (SELECT lower(doi) AS doi, unnest(update_to) AS e FROM registry_works)
SELECT u.doi, lower(e.doi) AS target_doi, e.type AS type, e.label AS label, {_q.date_sql("e.updated.date_parts")} AS updated,
       lower(e.doi) IN (SELECT k FROM keys) AS target_found
FROM u"""

RETRACTION_NOTICES_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
keys AS (SELECT DISTINCT lower(doi) AS k FROM registry_works),
u AS (SELECT doi_key AS notice, unnest(update_to) AS e FROM winners),
r AS (SELECT notice, lower(e.doi) AS target_doi, {_q.date_sql("e.updated.date_parts")} AS d FROM u WHERE e.type = 'retraction')
SELECT target_doi, count(DISTINCT notice) AS notices, min(d) AS first_retracted,
       target_doi IN (SELECT k FROM keys) AS target_found
FROM r GROUP BY target_doi"""

WORKS_PER_MEMBER_MONTH_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE}
SELECT member, date_trunc('month', {_q.date_sql("issued.date_parts")})::DATE AS month, count(*) AS works
FROM winners GROUP BY 1, 2"""

DATE_COMPLETENESS_BY_MEMBER_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
c AS (SELECT member, CASE WHEN {_q.date_sql("issued.date_parts")} IS NULL THEN 'invalid'
                      WHEN len(issued.date_parts[1]) = 3 THEN 'day'
                      WHEN len(issued.date_parts[1]) = 2 THEN 'month' ELSE 'year' END AS level FROM winners)
SELECT member, count(*) AS works, count(*) FILTER (WHERE level = 'day') AS day,
       count(*) FILTER (WHERE level = 'month') AS month, count(*) FILTER (WHERE level = 'year') AS year,
       count(*) FILTER (WHERE level = 'invalid') AS invalid
FROM c GROUP BY member"""

TOP_CITED_PER_MEMBER_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE}
SELECT member, CAST(rank AS INTEGER) AS rank, doi, cited FROM (
  SELECT member, doi_key AS doi, is_referenced_by_count AS cited,
         row_number() OVER (PARTITION BY member ORDER BY is_referenced_by_count DESC, doi_key) AS rank
  FROM winners) WHERE rank <= 10"""

INCOMING_CITATION_COUNTS_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
refs AS (SELECT DISTINCT doi_key AS citing, lower(unnest(reference).doi) AS cited FROM winners)
SELECT w.doi_key AS doi, count(*) AS citing_works, w.is_referenced_by_count AS stated
FROM refs JOIN winners w ON w.doi_key = refs.cited WHERE refs.cited IS NOT NULL
GROUP BY w.doi_key, w.is_referenced_by_count"""

REFERENCE_DOI_RESOLUTION_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
keys AS (SELECT DISTINCT lower(doi) AS k FROM registry_works),
refs AS (SELECT member, lower(unnest(reference).doi) AS cited FROM winners),
agg AS (SELECT member, count(*) AS "references", count(cited) AS with_doi,
               count(*) FILTER (WHERE cited IN (SELECT k FROM keys)) AS resolved FROM refs GROUP BY member),
members AS (SELECT DISTINCT member FROM winners)
SELECT m.member, coalesce("references", 0) AS "references", coalesce(with_doi, 0) AS with_doi,
       coalesce(resolved, 0) AS resolved,
       CASE WHEN coalesce(with_doi, 0) > 0 THEN resolved / with_doi END AS share
FROM members m LEFT JOIN agg USING (member)"""

WORKS_PER_ORCID_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
a AS (SELECT doi_key, unnest(author) AS x FROM winners)
SELECT {_q.fold_identifier_sql("x.orcid")} AS orcid, count(DISTINCT doi_key) AS works,
       bool_or(coalesce(x.authenticated_orcid, false)) AS authenticated
FROM a WHERE x.orcid IS NOT NULL GROUP BY 1"""

WORKS_PER_AFFILIATION_ID_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
a AS (SELECT doi_key, unnest(author) AS x FROM winners),
f AS (SELECT doi_key, unnest(x.affiliation) AS y FROM a),
i AS (SELECT doi_key, y.name AS name, unnest(y.id) AS z FROM f),
k AS (SELECT doi_key, {_q.fold_spacing_sql("name")} AS name, {_q.fold_identifier_sql("z.id")} AS affiliation_id FROM i)
SELECT affiliation_id, count(DISTINCT doi_key) AS works, count(DISTINCT name) AS names
FROM k WHERE affiliation_id IS NOT NULL GROUP BY 1"""

WORKS_PER_ISSN_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
s AS (SELECT doi_key, member, unnest(issn) AS v FROM winners)
SELECT upper({_q.fold_identifier_sql("v")}) AS issn, count(DISTINCT doi_key) AS works, count(DISTINCT member) AS members
FROM s WHERE v IS NOT NULL GROUP BY 1"""

FUNDER_AWARD_COUNTS_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
f AS (SELECT doi_key, unnest(funder) AS x FROM winners),
k AS (SELECT doi_key, {_q.fold_spacing_sql("x.name")} AS funder, x.award AS award FROM f WHERE x.name IS NOT NULL),
aw AS (SELECT funder, trim(unnest(award)) AS a FROM k)
SELECT k.funder, count(DISTINCT doi_key) AS works,
       coalesce((SELECT count(DISTINCT a) FROM aw WHERE aw.funder = k.funder AND len(a) > 0), 0) AS awards
FROM k GROUP BY k.funder"""

LICENSE_EMBARGO_SUMMARY_SQL = f"""WITH {_q.REGISTRY_WINNERS_CTE},
l AS (SELECT doi_key, unnest(license) AS x FROM winners)
SELECT lower(x.url) AS url, count(*) AS licences, count(DISTINCT doi_key) AS works,
       min(x.delay_in_days) AS min_delay, max(x.delay_in_days) AS max_delay, avg(x.delay_in_days) AS mean_delay
FROM l WHERE x.url IS NOT NULL GROUP BY 1"""
