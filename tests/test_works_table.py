"""Envelope files loaded into the works table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from scriptorium.plans.works_table import normalized_works
from scriptorium.schemas import WORKS_TABLE_DDL, struct_of

DATE = {"date-parts": [[2020, 2, 3]]}
AFFILIATION = {"acronym": ["A"], "name": "n", "place": ["p"], "department": ["d"],
               "id": [{"id": "i", "id-type": "ror", "asserted-by": "publisher"}]}
# Made up for the test: one work that uses the wider set of fields.
WORK = {
    "DOI": "10.1/a", "accepted": DATE, "approved": DATE, "posted": DATE, "published": DATE, "edition-number": "2",
    "isbn-type": [{"type": "print", "value": "9"}], "issn-type": [{"type": "print", "value": "1"}],
    "original-title": ["o"], "publisher-location": "here", "subtype": "preprint", "institution": [AFFILIATION],
    "author": [{"name": "N", "suffix": "Jr", "family": "f", "affiliation": [AFFILIATION]}],
    "reference": [{"key": "k", "article-title": "t", "first-page": "1"}], "member": 78, "ISSN": ["b", "a"],
}


def _envelopes(spark, *contents):
    return spark.createDataFrame([(f"f{i}", c) for i, c in enumerate(contents)], "file_name string, content string")


def test_wider_fields_reach_the_table(spark):
    rows = normalized_works(_envelopes(spark, json.dumps({"items": [WORK]})))
    assert rows.schema == struct_of(WORKS_TABLE_DDL)
    r = rows.first()
    assert r.accepted == r.approved == r.posted == r.published == dt.date(2020, 2, 3)
    assert (r.edition_number, r.publisher_location, r.subtype, r.member, r.issn) == ("2", "here", "preprint", 78, "a,b")
    assert r.isbn_type[0].value == "9" and r.issn_type[0].type == "print"
    assert r.institution[0].id[0].id_type == "ror" and r.author[0].affiliation[0].place == ["p"]
    assert r.author[0].name == "N" and r.author[0].suffix == "Jr"
    assert r.reference[0].article_title == "t" and r.reference[0].first_page == "1"


def test_quoted_numbers_and_odd_list_elements_keep_their_neighbours(spark):
    # Deliberately malformed for the test: numbers as text, and values that are no objects among objects.
    work = WORK | {"member": "78", "reference-count": "12", "is-referenced-by-count": "x",
                   "reference": [{"key": "a"}, 7, "text", None, {"key": "b", "year": 1999}],
                   "author": [{"family": "f", "affiliation": ["none", AFFILIATION]}, []],
                   "accepted": {"date-parts": [["2020", "2", 3]]}}
    rows = normalized_works(_envelopes(spark, json.dumps({"items": [work, "text", 5, None, [work]]}))).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.member, r.reference_count, r.is_referenced_by_count, r.accepted) == (78, 12, None, dt.date(2020, 2, 3))
    assert [(x.key, x.year) for x in r.reference] == [("a", None), ("b", "1999")]
    assert len(r.author) == 1 and [a.name for a in r.author[0].affiliation] == ["n"]
