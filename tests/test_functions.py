"""Column rules against hand-derived cases and plain-Python models of the rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scriptorium.functions.dates import parts_to_date
from scriptorium.functions.doi import catalog_doi_key, strip_doi_prefix
from scriptorium.functions.pages import page_count
from scriptorium.functions.text import word_count


def _eval(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def python_page_count(first, last):
    """Plain-Python statement of the page rule, independent of the Spark version."""
    if not first:
        return 1
    s = f"{first}-{last}" if first and last else first
    if "-" not in s:
        return 1
    for pattern in (r"\.e\d*", r"\.\d*", r"(?<=\d)e\d*", r"[^\d-]"):
        s = re.sub(pattern, "", s)
    if not re.fullmatch(r"-*(0+|[1-9][0-9]*)(-+(0+|[1-9][0-9]*))*", s, flags=re.ASCII):
        return 1
    total = 0
    for run, num in re.findall(r"(-*)([0-9]+)", s):
        total += -int(num) if len(run) % 2 else int(num)
    value = abs(total) + 1
    return value if value < 2**63 else 1


PAGE_CASES = [
    ("e1010.e87", "e1019.e87", 10), ("101", "102", 2), ("101", None, 1), (None, None, 1), ("5", "5", 1),
    ("iv", "x", 1), ("12", "iv", 1), ("001", "010", 1), ("10–15", None, 1), ("S12", "S15", 4),
    ("12e3", "15e9", 4), ("1.5", "3.7", 3), ("10 ", " 15", 6), ("00", "5", 6), ("123", "9", 115),
    ("iv", "12", 13), ("10", "-12", 23), ("1-2-3", None, 5), ("", "12", 1), ("1-", None, 1),
    ("99999999999999999999", "1", 1), ("١٢", "١٥", 1),
]


def test_page_count_cases(spark):
    rows = [(a, b) for a, b, _ in PAGE_CASES]
    got = _eval(spark, rows, "a string, b string", page_count(F.col("a"), F.col("b")))
    assert got == [c for _, _, c in PAGE_CASES]
    assert got == [python_page_count(a, b) for a, b, _ in PAGE_CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet="0123456789-e.SivX ١", max_size=8),
                          st.one_of(st.none(), st.text(alphabet="0123456789-e.", max_size=6))),
                min_size=1, max_size=25))
def test_page_count_matches_python_model(spark, pairs):
    got = _eval(spark, pairs, "a string, b string", page_count(F.col("a"), F.col("b")))
    assert got == [python_page_count(a, b) for a, b in pairs]


def test_strip_doi_prefix_is_set_based(spark):
    rows = [("https://doi.org/10.1/x",), ("doi:10.1/x",), ("http://dx.doi.org/10.1/x",), ("",), (None,)]
    got = _eval(spark, rows, "d string", strip_doi_prefix(F.col("d")))
    assert got == ["10.1/x", "10.1/x", "x.doi.org/10.1/x", "", None]


def test_catalog_doi_key_removes_one_prefix(spark):
    rows = [("https://doi.org/10.1/X",), ("DOI:10.1/x",), ("http://dx.doi.org/10.1/x",), ("",), (None,), ("doi:",)]
    got = _eval(spark, rows, "d string", catalog_doi_key(F.col("d")))
    assert got == ["10.1/x", "10.1/x", "10.1/x", None, None, None]


def test_word_count_unicode_white_space(spark):
    rows = [("  a  b\tc ",), ("a b",), (" ",), (None,), ("a b c\u001fd",), ("",)]
    assert _eval(spark, rows, "t string", word_count(F.col("t"))) == [3, 2, 0, 0, 4, 0]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n  \u001cabé​", max_size=12)),
                min_size=1, max_size=20))
def test_word_count_matches_str_split(spark, titles):
    got = _eval(spark, [(t,) for t in titles], "t string", word_count(F.col("t")))
    assert got == [len(t.split()) if t else 0 for t in titles]


DATE_CASES = [
    (["2020", "5", "17"], "2020-05-17"), (["2020", "5"], "2020-05-01"), (["2020"], "2020-01-01"),
    (["2020", "2", "29"], "2020-02-29"), (["2020", "05"], "2020-05-01"), (["2021", "2", "29"], None),
    (["2020", "13"], None), (["2020", "0"], None), (["999", "1", "1"], None), (["20201"], None),
    ([None], None), (["2020", None], None), ([], None), (["2020", "1", "2", "3"], None), (None, None),
    (["0000", "1", "1"], None), (["2020", "007", "09"], "2020-07-09"), (["20x0"], None),
]


def test_date_parts_cases(spark):
    rows = [(p,) for p, _ in DATE_CASES]
    got = _eval(spark, rows, "p array<string>", parts_to_date(F.col("p")).cast("string"))
    assert got == [d for _, d in DATE_CASES]


def test_dates_with_a_trailing_line_break_are_invalid(spark):
    from scriptorium.functions.dates import parts_to_date

    df = spark.createDataFrame([(["2020", "5\n"],), (["2020\n"],), (["2020", "5"],)], "p array<string>")
    assert [r[0] is None for r in df.select(parts_to_date(F.col("p"))).collect()] == [True, True, False]
