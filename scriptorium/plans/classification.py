"""Classification jobs over the catalogue works table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scriptorium.functions.doi import strip_doi_prefix
from scriptorium.functions.pages import page_count as page_count_rule
from scriptorium.functions.text import word_count
from scriptorium.operators import catalog as cat
from scriptorium.operators.classify import filter_journal_articles as eligible_works
from scriptorium.operators.classify import work_features
from scriptorium.plans import sql_parts as _q
from scriptorium.plans.inputs import linear_scorer, read_table


def _works(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_works")


def filter_journal_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible catalogue works: journal source, article or review, 2014 on."""
    return eligible_works(_works(spark, data_dir)).select("id", "type", "publication_year", "updated_date")


def extract_work_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten classifier features and the override inputs of eligible works."""
    return work_features(_works(spark, data_dir))


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page count of every catalogue work from its first and last page labels."""
    w = _works(spark, data_dir)
    first, last = F.col("biblio.first_page"), F.col("biblio.last_page")
    return w.select("id", first.alias("first_page"), last.alias("last_page"),
                    page_count_rule(first, last).alias("page_count"))


def strip_doi_prefix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue DOI before and after stripping the resolver prefix."""
    w = _works(spark, data_dir)
    return w.select("id", F.col("doi").alias("doi_raw"), strip_doi_prefix(F.col("doi")).alias("doi"))


def title_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count of every catalogue title."""
    return _works(spark, data_dir).select("id", word_count(F.col("title")).alias("title_word_length"))


def score_research_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw linear score and probability of every eligible work."""
    return cat.raw_scores(_works(spark, data_dir), linear_scorer(spark, data_dir))


def apply_overrides_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override flags, overridden probability and label of every eligible work."""
    return cat.overrides_and_threshold(_works(spark, data_dir), linear_scorer(spark, data_dir))


def classify_catalog_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(openalex_id, doi, is_research, proba)`` for every eligible catalogue row."""
    return cat.classify_works(_works(spark, data_dir), linear_scorer(spark, data_dir))


def page_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the page-count feature over eligible works."""
    return cat.page_count_distribution(_works(spark, data_dir))


def research_share_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research share per publication year and type, latest versions only."""
    return cat.research_share_by_year_type(_works(spark, data_dir), linear_scorer(spark, data_dir))


def label_changes_between_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Works whose research label changed between first and latest partition."""
    return cat.label_changes_between_snapshots(_works(spark, data_dir), linear_scorer(spark, data_dir))


def approx_proba_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the research probability per publication year."""
    return cat.approx_proba_quantiles(_works(spark, data_dir), linear_scorer(spark, data_dir))


def match_registry_catalog_by_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of each DOI in the registry and the catalogue."""
    return cat.match_registry_catalog_by_doi(read_table(spark, data_dir, "registry_works"), _works(spark, data_dir))


def research_share_by_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research share of classified catalogue works per registry member."""
    return cat.research_share_by_member(read_table(spark, data_dir, "registry_works"), _works(spark, data_dir),
                                        linear_scorer(spark, data_dir))


def stratified_label_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample per type of unlabelled eligible works."""
    return cat.stratified_label_sample(_works(spark, data_dir), read_table(spark, data_dir, "work_labels"),
                                       fraction=fraction, seed=seed)


# Expected results stated as SQL (DuckDB, input tables as views under their own names).
FILTER_JOURNAL_ARTICLES_SQL = f"SELECT id, type, publication_year, updated_date FROM catalog_works WHERE {_q.ELIGIBLE_SQL}"

EXTRACT_WORK_FEATURES_SQL = f"SELECT {_q.FEATURES_SELECT} FROM catalog_works WHERE {_q.ELIGIBLE_SQL}"

PAGE_COUNT_SQL = f"""SELECT id, biblio.first_page AS first_page, biblio.last_page AS last_page,
  {_q.page_count_sql("biblio.first_page", "biblio.last_page")} AS page_count FROM catalog_works"""

STRIP_DOI_PREFIX_SQL = "SELECT id, doi AS doi_raw, ltrim(doi, 'https://doi.org/') AS doi FROM catalog_works"

TITLE_WORD_COUNT_SQL = f"SELECT id, CAST({_q.word_count_sql('title')} AS BIGINT) AS title_word_length FROM catalog_works"

SCORE_RESEARCH_PROBABILITY_SQL = f"WITH {_q.classified_cte()} SELECT openalex_id, z, p FROM labelled"

APPLY_OVERRIDES_AND_THRESHOLD_SQL = f"""WITH {_q.classified_cte()}
SELECT openalex_id, coalesce(regexp_matches(lower(issue), 'sup|meet'), false) AS issue_override,
       is_paratext AS paratext_override, proba, is_research FROM labelled"""

CLASSIFY_CATALOG_WORKS_SQL = f"WITH {_q.classified_cte()} SELECT openalex_id, doi, is_research, proba FROM labelled"

PAGE_COUNT_DISTRIBUTION_SQL = f"""WITH {_q.classified_cte()}
SELECT page_count, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY page_count"""

RESEARCH_SHARE_BY_YEAR_TYPE_SQL = f"""WITH {_q.CATALOG_LATEST_CTE}, {_q.classified_cte("latest", "publication_year, type")}
SELECT publication_year, type, count(*) AS works, count(*) FILTER (WHERE is_research) AS research,
       count(*) FILTER (WHERE is_research) / count(*) AS share
FROM labelled GROUP BY publication_year, type"""

LABEL_CHANGES_BETWEEN_SNAPSHOTS_SQL = f"""WITH {_q.classified_cte("catalog_works", "updated_date, updated")},
per_partition AS (
  SELECT * FROM (SELECT openalex_id, updated_date, is_research, proba,
     row_number() OVER (PARTITION BY openalex_id, updated_date ORDER BY updated DESC) AS rn FROM labelled) WHERE rn = 1),
ends AS (
  SELECT openalex_id, count(*) AS partitions, min(updated_date) AS first_date, max(updated_date) AS last_date
  FROM per_partition GROUP BY openalex_id)
SELECT e.openalex_id, e.first_date, e.last_date, f.is_research AS first_is_research, l.is_research AS last_is_research,
       f.proba AS first_proba, l.proba AS last_proba
FROM ends e JOIN per_partition f ON f.openalex_id = e.openalex_id AND f.updated_date = e.first_date
JOIN per_partition l ON l.openalex_id = e.openalex_id AND l.updated_date = e.last_date
WHERE e.partitions >= 2 AND f.is_research <> l.is_research"""

MATCH_REGISTRY_CATALOG_BY_DOI_SQL = f"""WITH
reg AS (SELECT lower(doi) AS doi, count(*) AS registry_rows FROM registry_works GROUP BY 1),
cat AS (SELECT {_q.CATALOG_DOI_KEY_SQL.format(col="doi")} AS doi, count(*) AS catalog_rows,
               count(DISTINCT id) AS catalog_ids FROM catalog_works GROUP BY 1 HAVING doi IS NOT NULL)
SELECT coalesce(reg.doi, cat.doi) AS doi, coalesce(registry_rows, 0) AS registry_rows,
       coalesce(catalog_rows, 0) AS catalog_rows, coalesce(catalog_ids, 0) AS catalog_ids,
       coalesce(registry_rows, 0) > 0 AND coalesce(catalog_rows, 0) > 0 AS in_both
FROM reg FULL OUTER JOIN cat ON reg.doi = cat.doi"""

RESEARCH_SHARE_BY_MEMBER_SQL = f"""WITH {_q.CATALOG_LATEST_CTE}, {_q.REGISTRY_WINNERS_CTE},
{_q.classified_cte("latest", _q.CATALOG_DOI_KEY_SQL.format(col="doi") + " AS doi_match")}
SELECT w.member, count(DISTINCT l.openalex_id) AS classified,
       count(DISTINCT l.openalex_id) FILTER (WHERE l.is_research) AS research,
       count(DISTINCT l.openalex_id) FILTER (WHERE l.is_research) / count(DISTINCT l.openalex_id) AS share
FROM labelled l JOIN winners w ON w.doi_key = l.doi_match GROUP BY w.member"""
