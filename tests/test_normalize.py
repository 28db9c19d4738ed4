"""Nested normalisation of registry work records."""

from __future__ import annotations

import datetime as dt

import pytest
from scriptorium.operators.normalize import KeyCollisionError, normalize_records

RAW_DDL = (
    "DOI string, URL string, ISBN array<string>, ISSN array<string>, archive array<string>, title array<string>, "
    "`container-title` array<string>, abstract string, member string, `is-referenced-by-count` bigint, "
    "issued struct<`date-parts`: array<array<string>>>, "
    "author array<struct<ORCID: string, `authenticated-orcid`: boolean, given: string, "
    "affiliation: array<struct<name: string, id: array<struct<id: string, `id-type`: string>>>>>>, "
    "license array<struct<URL: string, `delay-in-days`: bigint, start: struct<`date-parts`: array<array<string>>>>>, "
    "`journal-issue` struct<issue: string, `published-online`: struct<`date-parts`: array<array<string>>>>"
)


def test_rules_at_every_depth(spark):
    row = ("10.1/X", "u", ["i"], ["b", "a", "b"], [], ["A", "B"], [], "text", "78", 5,
           {"date-parts": [["2020", "5", "17"]]},
           [{"ORCID": "o", "authenticated-orcid": True, "given": "g",
             "affiliation": [{"name": "n", "id": [{"id": "r", "id-type": "ror"}]}]}],
           [{"URL": "l", "delay-in-days": 0, "start": {"date-parts": [["2019"], ["2020"]]}}],
           None)
    out = normalize_records(spark.createDataFrame([row], RAW_DDL)).first().asDict(recursive=True)
    assert out["doi"] == "10.1/X" and out["url"] == "u" and out["isbn"] == ["i"]
    assert out["issn"] == "a,b" and out["archive"] == "" and out["title"] == "A"
    assert out["container_title"] is None and out["abstract"] is True
    assert out["is_referenced_by_count"] == 5 and out["issued"] == dt.date(2020, 5, 17)
    a = out["author"][0]
    assert a["orcid"] == "o" and a["authenticated_orcid"] is True
    assert a["affiliation"][0]["id"][0] == {"id": "r", "id_type": "ror"}
    assert out["license"][0] == {"url": "l", "delay_in_days": 0, "start": dt.date(2019, 1, 1)}
    assert out["journal_issue"] is None


def test_abstract_flag_and_empty_lists(spark):
    rows = [(None, [], ""), ("x", None, None)]
    df = spark.createDataFrame(rows, "abstract string, author array<struct<ORCID:string>>, title string")
    out = [r.asDict() for r in normalize_records(df).collect()]
    assert out[0]["abstract"] is False and out[0]["title"] == ""
    assert out[0]["author"] == [] and out[1]["author"] is None and out[1]["abstract"] is True


def test_colliding_keys_are_rejected(spark):
    df = spark.createDataFrame([("a", "b")], "`DOI` string, doi string")
    with pytest.raises(KeyCollisionError):
        normalize_records(df)
