"""Citation reports against their SQL, and against plain Python where one value joins most works."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter

import pytest

from scriptorium.operators import citations
from scriptorium.plans import citation_reports as c
from tests.compare import diff, duckdb_for

CASES = {
    "related_works": (c.related_works_by_shared_references, c.RELATED_WORKS_SQL),
    "collaborations": (c.institution_collaborations, c.INSTITUTION_COLLABORATIONS_SQL),
    "profile": (c.institution_citation_profile, c.INSTITUTION_CITATION_PROFILE_SQL),
    "impact": (c.journal_impact_factors, c.JOURNAL_IMPACT_FACTORS_SQL),
    "changes": (c.registry_changes_since, c.REGISTRY_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, sf001, name):
    job, sql = CASES[name]
    only_spark, only_sql = diff(job(spark, sf001).collect(), duckdb_for(sf001).sql(sql).fetchall())
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])


@pytest.mark.parametrize("common", [1, 3, 8, 1000])
def test_related_works_with_references_that_most_works_cite(spark, common):
    rng = random.Random(common)
    refs = {f"w{i:02d}": {"all", *rng.sample([f"r{k}" for k in range(25)], rng.randint(0, 6))} for i in range(60)}
    refs["w07"], refs["w08"] = set(), {"alone", "w08"}
    day, moment = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)
    rows = [(w, [*r, None, *list(r)[:1], w], day, moment) for w, r in refs.items()] + [("w07", None, dt.date(2023, 1, 1), moment)]
    table = spark.createDataFrame(rows, "id string, referenced_works array<string>, updated_date date, updated timestamp")
    expected = []
    for w, own in refs.items():
        shared = sorted((-len(own & other), v) for v, other in refs.items() if v != w and own & other)
        expected += [(w, i + 1, v, -n, -n / len((own | refs[v]) - ({w} & own) - ({v} & refs[v]))) for i, (n, v) in enumerate(shared[:10])]
    only_spark, only_expected = diff(citations.related_works(table, common=common).collect(), expected)
    assert not only_spark and not only_expected


def test_a_work_with_very_many_institutions(spark):
    work = lambda doi, ids, year: (doi, 1, "f", [([([(i,)],)],) for i in ids], ([[year]],) if year else None)
    ids = [f" I{k:03d}" for k in range(95)]
    rows = [work("10/A", ids, "2020"), work("10/b", ids[:3] + ["", None], "2018"), work("10/c", ids[1:2], None), work("10/d", ids[1:3], None)]
    table = spark.createDataFrame(
        [(d, (t,), f, a, i) for d, t, f, a, i in rows], "doi string, indexed struct<timestamp: long>, source_file string, author array<struct<affiliation: "
        "array<struct<id: array<struct<id: string>>>>>>, issued struct<date_parts: array<array<string>>>")
    got = {r[:2]: r[2:] for r in map(tuple, citations.institution_collaborations(table, block=10).collect())}
    pairs = list(itertools.combinations([f"i{k:03d}" for k in range(95)], 2))
    assert sorted(got) == pairs
    assert Counter(v[0] for v in got.values()) == {1: len(pairs) - 3, 2: 2, 3: 1}
    assert got["i001", "i002"] == (3, 2018, 2020) and got["i003", "i004"] == (1, 2020, 2020)


def _dealt_over(df, key: str) -> set[int]:
    """Numbers of tasks that the plan deals rows over by ``key``."""
    return {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (?:\w+#\d+L?, )?(\d+)\)", df._jdf.queryExecution().toString())}


@pytest.mark.parametrize("common", [10, 1000])
def test_more_pairs_of_related_works_take_more_tasks(spark, common):
    # One reference that 40 works cite, and four that eight works cite each.
    rows = [(f"w{g}{i:02d}", [f"r{g}"], dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)) for g in range(5) for i in range(8 if g else 40)]
    table = spark.createDataFrame(rows, "id string, referenced_works array<string>, updated_date date, updated timestamp")
    pairs = 4 * 8 * 8 + (40 * 40 if common > 40 else 0)
    got = citations.related_works(table, common=common, each=10)
    assert -(-pairs // 10) in _dealt_over(got, "id")
    assert got.count() == 40 * 10 + 4 * 8 * 7


def test_more_pairs_of_institutions_take_more_tasks(spark):
    rows = [(f"10/{k}", (k,), "f", [([([(f"i{k % 7}{i}",)],)],) for i in range(9)], ([["2020"]],)) for k in range(21)]
    table = spark.createDataFrame(rows, "doi string, indexed struct<timestamp: long>, source_file string, author array<struct<affiliation: "
                                  "array<struct<id: array<struct<id: string>>>>>>, issued struct<date_parts: array<array<string>>>")
    got = citations.institution_collaborations(table, block=4, each=10)
    assert _dealt_over(got, "share") == _dealt_over(got, "institution_a") == {-(-21 * 36 // 10)}
    assert Counter(r.works for r in got.collect()) == {3: 7 * 36}


def test_titles_in_references_match_a_plain_search(spark):
    rng = random.Random(5)
    words = "on the study of rare birds in high été 2019 lands".split()
    works = [(f"10/{i:03d}", " ".join(rng.choices(words, k=rng.randint(2, 7))).title(), rng.choice([dt.date(2019, 5, 1), dt.date(2020, 1, 1), None]))
             for i in range(150)]
    works += [("10/x1", "Same title for all", dt.date(2019, 1, 1)), ("10/x0", "Same: title, for ALL!", dt.date(2019, 3, 1)), ("10/n", None, dt.date(2019, 1, 1))]
    texts = [f"{rng.choice('AB')}. {' '.join(rng.choices(words, k=6))}; {w[1]} ({rng.choice([2019, 2020, 20190])})" for w in works]
    texts += [None, "", "2019", "the same title for all, 2019", "same title for allies 2019"]
    refs = [(f"c{i % 50}", i % 3, t) for i, t in enumerate(texts + texts[:4])]
    split = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    expected = []
    for doi, position, text in refs:
        held, found = split(text), []
        for cited, title, issued in works:
            own = split(title)
            if len(own) >= 4 and issued and str(issued.year) in held and any(held[i:i + len(own)] == own for i in range(len(held))):
                found.append((-len(own), cited))
        if found:
            expected.append((doi, position, min(found)[1], -min(found)[0]))
    got = citations.link_references_by_title(spark.createDataFrame(refs, "citing_doi string, position int, text string"),
                                             spark.createDataFrame(works, "doi string, title string, issued date"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert len(expected) > 40


def test_runs_of_words_are_looked_up_as_short_hashes(spark):
    rows = spark.createDataFrame([("a study of rare birds in a study of rare birds",), ("study of rare birds",), ("rare birds",)], "text string")
    found = rows.select(citations._runs("text", 4).alias("runs"))
    assert found.schema["runs"].dataType.elementType.simpleString() == "bigint"
    long, short, none = (r.runs for r in found.collect())
    assert len(long) == 6 and long[1] == short[0] and len(short) == 1 and none == []
