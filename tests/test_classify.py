"""Eligibility, overrides, threshold and the three scorers."""

from __future__ import annotations

import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from scriptorium.operators.catalog import classify_works
from scriptorium.operators.classify import (FEATURE_NAMES, filter_journal_articles, issue_override,
                                            research_label)
from scriptorium.operators.scoring import ExternalScorer, LinearScorer, LogisticModel, MLlibScorer
from scriptorium.schemas import CATALOG_WORKS_DDL

STAND_IN = LinearScorer(-2.0, (1 / 4, 1 / 4, 1 / 64, 1 / 16, 1 / 2, 1 / 8, 1, 1 / 16, 1 / 8, 1 / 4))


def _work(i, year=2020, typ="article", source="journal", issue=None, paratext=False, first="1", last="10"):
    return {
        "id": f"W{i}", "doi": f"https://doi.org/10.1/{i}", "title": "a b c d", "type": typ, "publication_year": year,
        "primary_location": None if source is None else {"source": {"id": "S", "display_name": "J", "type": source},
                                                          "is_oa": True},
        "authorships": ["{}", "{}"], "license": "cc-by", "cited_by_count": 3, "referenced_works": ["W1"],
        "grants": [], "biblio": {"volume": "1", "issue": issue, "first_page": first, "last_page": last},
        "is_paratext": paratext, "abstract_inverted_index": {"a": [0]}, "institutions_distinct_count": 2,
        "open_access": {"is_oa": True, "oa_status": "gold"}, "updated": None, "updated_date": None,
    }


def _frame(spark, rows):
    return spark.createDataFrame(rows, CATALOG_WORKS_DDL)


def test_eligibility_is_case_sensitive_and_null_safe(spark):
    rows = [_work(1), _work(2, year=2013), _work(3, typ="Article"), _work(4, source="repository"),
            _work(5, source=None), _work(6, year=2014, typ="review"), _work(7, year=None)]
    kept = sorted(r["id"] for r in filter_journal_articles(_frame(spark, rows)).collect())
    assert kept == ["W1", "W6"]


def test_issue_override_and_threshold(spark):
    df = spark.createDataFrame([("Suppl 1",), ("Meeting Abstracts",), ("S1",), (None,)], "issue string")
    assert [r[0] for r in df.select(issue_override(F.col("issue"))).collect()] == [True, True, False, False]
    p = spark.createDataFrame([(0.93,), (0.34,), (0.5,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in p.select(research_label(F.col("p"))).collect()] == [True, False, True, False, False]


@pytest.mark.parametrize("features,proba,label", [
    ([3, 1, 16, 8, 1, 10, 1, 4, 2, 1], 0.962673, True),
    ([0, 0, 0, 0, 0, 1, 0, 0, 0, 0], 0.132964, False),
    ([0, 0, 0, 0, 0, 16, 0, 0, 0, 0], 0.5, True),
])
def test_stand_in_scorer_values(spark, features, proba, label):
    df = spark.createDataFrame([tuple(features)], ", ".join(f"{n} bigint" for n in FEATURE_NAMES))
    p = df.select(STAND_IN.probability().alias("p")).first()["p"]
    assert round(p, 6) == proba
    assert (p >= 0.5) == label


def test_overrides_zero_paratext_and_supplements(spark):
    rows = [_work(1), _work(2, issue="Suppl 2"), _work(3, paratext=True), _work(4, paratext=None)]
    out = {r["openalex_id"]: r for r in classify_works(_frame(spark, rows), STAND_IN).collect()}
    assert out["W2"]["proba"] == 0.0 and not out["W2"]["is_research"]
    assert out["W3"]["proba"] == 0.0 and not out["W3"]["is_research"]
    assert out["W1"]["proba"] == out["W4"]["proba"] > 0


def test_three_scorers_agree(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = [_work(i, first=str(i), last=str(i + i % 7), year=2014 + i % 9) for i in range(1, 60)]
    works = _frame(spark, rows)
    from scriptorium.operators.classify import work_features

    feats = work_features(works).withColumn("label", (F.col("page_count") % 3 == 0).cast("double"))
    assembled = VectorAssembler(inputCols=list(FEATURE_NAMES), outputCol="features").transform(feats)
    model = LogisticRegression(regParam=0.1, maxIter=50).fit(assembled)
    linear = LinearScorer(float(model.intercept), tuple(float(w) for w in model.coefficients))
    external = ExternalScorer(partial(LogisticModel, linear.intercept, linear.weights))
    results = [{r["openalex_id"]: r["proba"] for r in classify_works(works, scorer).collect()}
               for scorer in (linear, external, MLlibScorer(model))]
    assert results[0].keys() == results[1].keys() == results[2].keys()
    for k in results[0]:
        assert math.isclose(results[0][k], results[1][k], rel_tol=1e-9)
        assert math.isclose(results[0][k], results[2][k], rel_tol=1e-9)


def test_classification_plan_has_no_shuffle_or_python(spark, sf001):
    from scriptorium.plans.classification import classify_catalog_works

    plan = classify_catalog_works(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan
