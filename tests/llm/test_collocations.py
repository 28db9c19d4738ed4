"""Phrase mining against a plain count of all phrases, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from scriptorium.llm import collocations

SCHEMA = "phrase string, text string, lang string, n int"


def _expected(rows, least, top=2000):
    count, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                count[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = lambda p: (p[i:i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1))
        covered = {q for p, a in found.items() for q in inside(p) if 100 * a >= 80 * f[q]}
        scored = []
        for p, a in found.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def _rows(seed, n):
    rng = random.Random(seed)
    words = ["The", "the", "cat", "sat", "on", "mat", "été", "x\x1cy", "New", "york", "city", "漢字", "a", "b"]
    signs = [" ", " ", " ", " ", " ", " ", " ", "  ", "\t", ", ", "\n", "!", ". ", "\x0b"]
    text = lambda: "".join(rng.choice(words) + rng.choice(signs) for _ in range(rng.randint(0, 40)))
    rows = [(None, text(), rng.choice(["en", "de", None, "und", ""]), i) for i in range(n)]
    return rows + rows[:30] + [(None, None, "en", 1), (None, "", None, 2), (None, " .,. ", "fr", 3), (None, "lonely", "it", 4)]


@pytest.mark.parametrize("least", [2, 5, 12])
def test_phrases_equal_a_plain_count(spark, least):
    rows = _rows(least, 250)
    # The extra columns are called like those of the result.
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=least).collect()
    expected = _expected(rows, least)
    assert sorted(map(tuple, got)) == expected and expected
    assert all(isinstance(v, int) for r in got for v in (r["rank"], r.score, r.n))


def test_only_the_first_ranks_are_returned_and_ties_follow_the_phrase(spark):
    rows = [(None, " ".join(f"{c}{c} {c}z." for c in "dbca"), "en", 0)] * 3
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=3, top=3).orderBy("rank").collect()
    assert [(r["rank"], r.phrase, r.score) for r in got] == [(1, "aa az", 10**6), (2, "bb bz", 10**6), (3, "cc cz", 10**6)]


def test_long_texts_are_counted_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 50)
    words = [w for _, t, _, _ in _rows(1, 200) for w in (t or "").split()]
    rows = [(None, " ".join(words) + ". " + ", ".join(words), "en", 0), (None, "same words " * 4000, "en", 0)]
    assert sorted(map(tuple, collocations.collocations(spark.createDataFrame(rows, SCHEMA), least=4).collect())) == _expected(rows, 4)


def test_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counters_grow_with_the_text_up_to_their_bound():
    assert collocations.counter_bits(0) == collocations.FEWEST
    assert collocations.counter_bits(1 << 28) == 24
    assert collocations.counter_bits(1 << 50) == collocations.MOST
