"""Labels, training, near-duplicates, sampling and approximate aggregates."""

from __future__ import annotations

import math
import random
import unicodedata
import re

import numpy as np
from pyspark.sql import functions as F
from scriptorium.operators.labels import label_agreement, resolve_work_labels
from scriptorium.operators.scoring import LinearScorer
from scriptorium.operators.training import fit_linear_scorer, mean_log_loss
from scriptorium.operators.classify import FEATURE_NAMES


def test_resolve_and_agreement(spark):
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    rows = [("W1", True, "a", t), ("W1", True, "a", t), ("W1", False, "b", t), ("W2", True, "a", t),
            ("W2", False, "b", t), ("W3", None, "a", t), ("W4", True, "a", t), ("W4", False, "a", t + dt.timedelta(1)),
            ("W4", False, "b", t)]
    df = spark.createDataFrame(rows, "work_id string, is_research boolean, annotator string, labeled_at timestamp")
    got = {r.work_id: (r.labels, r.research_votes, r.is_research) for r in resolve_work_labels(df).collect()}
    assert got == {"W1": (2, 1, None), "W2": (2, 1, None), "W4": (3, 1, False)}
    agree = [tuple(r) for r in label_agreement(df).collect()]
    assert agree == [("a", "b", 3, 1, 1 / 3)]


def _newton_logistic(x, y, iters=100):
    xb = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(xb.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        g = xb.T @ (p - y)
        h = xb.T @ (xb * (p * (1 - p))[:, None]) + 1e-9 * np.eye(len(w))
        w -= np.linalg.solve(h, g)
    p = np.clip(1 / (1 + np.exp(-xb @ w)), 1e-15, 1 - 1e-15)
    return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))


def test_training_reaches_the_lowest_log_loss(spark):
    rnd = np.random.default_rng(3)
    x = rnd.integers(0, 6, size=(400, 10)).astype(float)
    z = -1.0 + x @ np.linspace(-0.4, 0.5, 10)
    y = (rnd.random(400) < 1 / (1 + np.exp(-z))).astype(float)
    rows = [tuple(int(v) for v in xi) + (float(yi),) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} bigint" for n in FEATURE_NAMES) + ", label double")
    scorer = fit_linear_scorer(df)
    assert isinstance(scorer, LinearScorer)
    assert mean_log_loss(df, scorer) <= _newton_logistic(x, y) * 1.01


def _brute_pairs(docs, threshold=0.8):
    def sh(t):
        t = re.sub(r"\s+", " ", unicodedata.normalize("NFKC", t).lower()).strip()
        w = [x for x in t.split(" ") if x]
        if not w:
            return frozenset()
        return frozenset([" ".join(w)]) if len(w) < 3 else frozenset(" ".join(w[i:i + 3]) for i in range(len(w) - 2))

    s = [(i, sh(t)) for i, t in docs if t is not None]
    out = {}
    for (a, x), (b, y) in [(p, q) for k, p in enumerate(s) for q in s[k + 1:]]:
        if a != b and x and y:
            j = len(x & y) / len(x | y)
            if j >= threshold:
                out[(min(a, b), max(a, b))] = j
    return out


def test_approx_quantiles_and_distinct_within_bounds(spark, sf001):
    from scriptorium.plans.classification import approx_proba_quantiles
    from scriptorium.plans.registry_reports import approx_distinct_orcids_per_member
    from tests.compare import duckdb_for
    from scriptorium.plans import sql_parts as q

    from scriptorium.operators.catalog import classify_works
    from scriptorium.plans.inputs import linear_scorer, read_table

    con = duckdb_for(sf001)
    labelled = classify_works(read_table(spark, sf001, "catalog_works"), linear_scorer(spark, sf001),
                              keep=("publication_year",)).where(~F.isnan("proba"))
    by_year = {}
    for r in labelled.collect():
        by_year.setdefault(r.publication_year, []).append(r.proba)
    for r in approx_proba_quantiles(spark, sf001).collect():
        vals = by_year[r.publication_year]
        n = len(vals)
        smaller = sum(v < r.proba for v in vals)
        at_most = sum(v <= r.proba for v in vals)
        assert smaller <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n
    exact = dict(con.sql(f"WITH {q.REGISTRY_WINNERS_CTE}, a AS (SELECT member, unnest(author) AS x FROM winners) "
                         f"SELECT member, count(DISTINCT {q.fold_identifier_sql('x.orcid')}) FROM a "
                         "WHERE x.orcid IS NOT NULL GROUP BY member").fetchall())
    got = {r.member: r.orcids for r in approx_distinct_orcids_per_member(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, c in exact.items():
        assert got[m] == c if c <= 100 else abs(got[m] - c) <= 0.05 * c


def test_stratified_sample_is_within_bounds_and_repeatable(spark, sf001):
    from scriptorium.plans.classification import stratified_label_sample
    from tests.compare import duckdb_for
    from scriptorium.plans import sql_parts as q

    a = stratified_label_sample(spark, sf001, fraction=0.2, seed=7).collect()
    b = stratified_label_sample(spark, sf001, fraction=0.2, seed=7).collect()
    assert sorted(a) == sorted(b)
    assert len({r.id for r in a}) == len(a)
    con = duckdb_for(sf001)
    population = dict(con.sql(f"WITH {q.CATALOG_LATEST_CTE} SELECT id, type FROM latest WHERE {q.ELIGIBLE_SQL} "
                              "AND id NOT IN (SELECT work_id FROM work_labels)").fetchall())
    assert all(population.get(r.id) == r.type for r in a)
    for t in set(population.values()):
        n = sum(1 for v in population.values() if v == t)
        k = sum(1 for r in a if r.type == t)
        assert abs(k - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)
