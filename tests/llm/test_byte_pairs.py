"""Token ids and decoded texts against the tokenizer itself, on texts made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from scriptorium.llm import byte_pairs

PARTS = ["a", "b", "the", "ing", "q", " ", "  ", "\n", "\t", "'s", "'", "'re", "'ll", "!", "1", "23", "é", "漢字", "\x1c", "\xa0", "😀",
         "<|endoftext|>", "<|endof", "aaaa", "-", "=", "\r\n", " ", ",", "."]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain(path):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _texts(seed, n, most):
    rng = random.Random(seed)
    return ["".join(rng.choices(rng.sample(PARTS, rng.randint(1, len(PARTS))), k=rng.randint(1, most))) for _ in range(n)]


def test_joined_halves_equal_the_whole_text(path, plain):
    coder = byte_pairs.Coder(path)
    for i, text in enumerate(_texts(1, 400, 900)):
        expected = plain.encode(text, add_special_tokens=False).ids
        found = coder.encode(byte_pairs.halves(text, (5, 40, 300)[i % 3]))
        while len(found) > 1:
            found = [coder.join(*found[k:k + 2]) for k in range(0, len(found), 2)]
        assert found[0].tolist() == expected and coder.encode([text])[0].tolist() == expected
        assert coder.decode(found[0]) == text


def test_joins_encode_only_a_window_of_text_without_spaces(path, plain, monkeypatch):
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40_000))
    coder, seen = byte_pairs.Coder(path), []
    left, right = coder.encode([text[:20_000], text[20_000:]])
    encode = coder.encode
    monkeypatch.setattr(coder, "encode", lambda texts: seen.extend(map(len, texts)) or encode(texts))
    assert coder.join(left, right).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(seen) < 2_000


def test_any_ids_decode_as_the_tokenizer_does(path, plain):
    coder, rng = byte_pairs.Coder(path), random.Random(3)
    for _ in range(200):
        ids = [rng.randrange(50_257) for _ in range(30)]
        assert coder.decode(np.array(ids)) == plain.decode(ids, skip_special_tokens=False)


def test_tables_with_odd_rows(spark, path, plain):
    texts = [None, "", " ", *_texts(4, 60, 300)]
    texts += texts[-3:]
    rows = [(None if i % 7 == 0 else i // 2, t, b"x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary, row int")
    got = byte_pairs.encode(docs, path, decode=True, longest=64).collect()
    expected = [(k, bytes(np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes()), t or "") for k, t, *_ in rows]
    order = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert sorted([(r.key, bytes(r.ids), r.decoded) for r in got], key=order) == sorted(expected, key=order)
    assert byte_pairs.encode(docs.limit(0), path).columns == ["key", "ids"]
    assert byte_pairs.encode(docs.limit(0), path).count() == 0
