"""Jobs over the human labels of catalogue works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scriptorium.operators import labels as lab
from scriptorium.operators.versions import dedupe_catalog_versions as dedupe_rule
from scriptorium.plans import sql_parts as _q
from scriptorium.plans.inputs import linear_scorer, read_table


def dedupe_catalog_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, partitions and latest version per catalogue id."""
    return dedupe_rule(read_table(spark, data_dir, "catalog_works"))


def resolve_work_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.resolve_work_labels(read_table(spark, data_dir, "work_labels"))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.label_agreement(read_table(spark, data_dir, "work_labels"))


def evaluate_scorer_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.evaluate_scorer(read_table(spark, data_dir, "catalog_works"), read_table(spark, data_dir, "work_labels"),
                               linear_scorer(spark, data_dir))


def calibrate_threshold_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.calibrate_threshold(read_table(spark, data_dir, "catalog_works"),
                                   read_table(spark, data_dir, "work_labels"), linear_scorer(spark, data_dir))


# Expected results stated as SQL (DuckDB, input tables as views under their own names).
DEDUPE_CATALOG_VERSIONS_SQL = f"""WITH {_q.CATALOG_LATEST_CTE},
c AS (SELECT id, count(*) AS versions, count(DISTINCT updated_date) AS partitions FROM catalog_works GROUP BY id)
SELECT id, versions, partitions, updated_date AS latest_updated_date, updated AS latest_updated,
       epoch_us(updated) < (CAST(updated_date - DATE '1970-01-01' AS BIGINT) - 7) * 86400000000 AS late
FROM latest JOIN c USING (id)"""

RESOLVE_WORK_LABELS_SQL = f"WITH {_q.RESOLVED_LABELS_CTE} SELECT work_id, labels, research_votes, is_research FROM resolved"

LABEL_AGREEMENT_SQL = """WITH votes AS (SELECT DISTINCT * FROM work_labels WHERE is_research IS NOT NULL),
last AS (SELECT work_id, annotator, arg_max(is_research, (labeled_at, is_research)) AS label
         FROM votes GROUP BY work_id, annotator)
SELECT a.annotator AS annotator_a, b.annotator AS annotator_b, count(*) AS works,
       count(*) FILTER (WHERE a.label = b.label) AS agreements,
       count(*) FILTER (WHERE a.label = b.label) / count(*) AS share
FROM last a JOIN last b ON a.work_id = b.work_id AND a.annotator < b.annotator GROUP BY 1, 2"""

EVALUATE_SCORER_ON_LABELS_SQL = f"""WITH {_q.RESOLVED_LABELS_CTE}, {_q.CATALOG_LATEST_CTE},
{_q.classified_cte("latest")},
p AS (SELECT l.is_research AS pred, r.is_research AS act FROM labelled l JOIN resolved r ON r.work_id = l.openalex_id
      WHERE r.is_research IS NOT NULL),
c AS (SELECT count(*) AS labelled, count(*) FILTER (WHERE pred AND act) AS tp,
             count(*) FILTER (WHERE pred AND NOT act) AS fp, count(*) FILTER (WHERE NOT pred AND NOT act) AS tn,
             count(*) FILTER (WHERE NOT pred AND act) AS fn FROM p)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
          CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c"""

CALIBRATE_THRESHOLD_ON_LABELS_SQL = f"""WITH {_q.RESOLVED_LABELS_CTE}, {_q.CATALOG_LATEST_CTE},
{_q.classified_cte("latest")},
p AS (SELECT l.proba, r.is_research AS act FROM labelled l JOIN resolved r ON r.work_id = l.openalex_id
      WHERE r.is_research IS NOT NULL AND NOT isnan(l.proba)),
t AS (SELECT DISTINCT proba AS threshold FROM p),
m AS (SELECT threshold, count(*) FILTER (WHERE proba >= threshold AND act) AS tp,
             count(*) FILTER (WHERE proba >= threshold AND NOT act) AS fp,
             count(*) FILTER (WHERE proba < threshold AND act) AS fn FROM t, p GROUP BY threshold),
s AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1 FROM m)
SELECT threshold, f1, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM s ORDER BY f1 DESC, threshold ASC LIMIT 1"""
