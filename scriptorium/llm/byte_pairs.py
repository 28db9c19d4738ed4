"""Encodes texts with a byte-level BPE tokenizer, long ones in parallel halves, and decodes them.

A long text is halved again and again, and its pieces are encoded wherever Spark puts
them. They are then concatenated as a tree. The tokens around a join are wrong where a
merge would have crossed it, so a window around the join is encoded anew and grows
until it holds a token of the left side and one of the right side at their own places.
From such a token on both sides agree: whether a sequence of tokens is what the tokenizer
returns depends only on each token and its neighbour. The result equals that of the whole text, even
where it has no space to be cut at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import stored

# Longest piece in characters, and the most words whose tokens a Python worker keeps.
PIECE, KNOWN = 1 << 15, 500_000
# A word with the space before it; other white space in runs. No merge crosses these borders.
_WORDS = re.compile(r" ?\S+|\s+(?!\S)|\s+")
# Python takes these control characters for white space, the tokenizer doesn't.
_SIGNS = re.compile(r"[\x1c-\x1f]")
_SIGN_WORDS = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and that byte."""
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class Coder:
    """Token ids of texts as arrays, their concatenation, and their bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        signs, vocabulary = _byte_signs(), self.tokenizer.get_vocab()
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = added[i] if i in added else bytes(signs[c] for c in token)
        self.sizes = np.array([len(b) for b in self.bytes])
        # How far a cut can change what the tokenizer sees as one word or as an added token, in bytes.
        self.margin = 16 + max(map(len, added.values()), default=0)
        self.added = re.compile("|".join(re.escape(b.decode()) for b in added.values()) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """Parts of a text that are encoded on their own; one with added tokens is left whole."""
        return [text] if self.added.search(text) else (_SIGN_WORDS if _SIGNS.search(text) else _WORDS).findall(text)

    def _learn(self, words: set[str]) -> None:
        """Keeps the ids of new words. No merge crosses the border between an ASCII letter and a closing comma or full stop."""
        ended = [w for w in words if w[-1] in ".," and w[-2:-1].isalpha() and w[-2].isascii()]
        words = words.difference(ended).union((w[:-1] for w in ended), ".,").difference(self.known)
        # Words that start with a space and end without one are encoded many at a time.
        plain = [w for w in words if w[0] == " " and w[-1].isprintable() and not w[-1].isspace() and not self.added.search(w)]
        for i in range(0, len(plain), 50_000):
            part = plain[i:i + 50_000]
            self._keep(part, ["".join(part[k:k + 200]) for k in range(0, len(part), 200)])
        others = list(words.difference(plain))
        for i in range(0, len(others), 10_000):
            self._keep(others[i:i + 10_000], others[i:i + 10_000])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in ended)

    def _keep(self, words: list[str], lines: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), "<u4")
        # A word ends where its last byte does.
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        flat = ids.tobytes()
        self.known.update((w, flat[a * 4:b * 4]) for w, (a, b) in zip(words, pairwise([0, *ends.tolist()])))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text. Words repeat, so each is encoded once and kept."""
        words = list(map(self._words, texts))
        if len(self.known) > KNOWN:
            self.known = {}
        self._learn({w for w in set(chain.from_iterable(words)) if w not in self.known})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), "<u4") for row in words]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")

    def _starts_character(self, token: int) -> bool:
        return self.bytes[token][0] & 0xC0 != 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of two neighbouring texts' concatenation, from the ids of each."""
        reach = 4 * self.margin
        while len(left) and len(right):
            # The window: whole characters on both sides, at least `reach` bytes of each if there are so many.
            a = max(0, len(left) - int(np.searchsorted(np.cumsum(self.sizes[left[:-reach - 1:-1]]), reach)) - 1)
            while a and not self._starts_character(left[a]):
                a -= 1
            b = min(len(right), int(np.searchsorted(np.cumsum(self.sizes[right[:reach]]), reach)) + 1)
            while b < len(right) and not self._starts_character(right[b]):
                b += 1
            ids = self.encode([self.decode(np.concatenate([left[a:], right[:b]]))])[0]
            ends = np.cumsum(self.sizes[ids])
            before, after = np.cumsum(self.sizes[left[a:]]), np.cumsum(self.sizes[right[:b]])
            middle, last = int(before[-1]), int(ends[-1])
            # Tokens are kept as (place in the side, place in the window) of one that both have.
            first = (0, 0) if not a else self._shared(left[a:], before, ids, ends, self.margin, middle - self.margin)
            final = (b, len(ids)) if b == len(right) else self._shared(
                right[:b], after + middle, ids, ends, middle + self.margin, last - self.margin)
            if first and final:
                return np.concatenate([left[:a + first[0]], ids[first[1]:final[1]], right[final[0]:]])
            reach *= 2
        return np.concatenate([left, right])

    def _shared(self, side: np.ndarray, side_ends: np.ndarray, ids: np.ndarray, ends: np.ndarray, low: int, high: int):
        """Places of a token that both sequences hold at the same bytes from ``low`` to ``high``."""
        _, x, y = np.intersect1d(side_ends, ends, assume_unique=True, return_indices=True)
        same = (side[x] == ids[y]) & (side_ends[x] - self.sizes[side[x]] >= low) & (side_ends[x] <= high)
        at = np.flatnonzero(same)
        return (int(x[at[0]]), int(y[at[0]])) if len(at) else None


@cache
def coder(path: str) -> Coder:
    """One coder per Python worker, which keeps what it has learned from one task to the next."""
    return Coder(path)


def halves(text: str, longest: int) -> list[str]:
    """``text`` cut in two until no piece is longer than ``longest`` characters; a power of two pieces."""
    pieces = 1
    while len(text) > pieces * longest:
        pieces *= 2
    return [text[len(text) * i // pieces:len(text) * (i + 1) // pieces] for i in range(pieces)]


def encode(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", decode: bool = False,
           longest: int = PIECE) -> DataFrame:
    """``(key, ids[, decoded])``, one row per document: its token ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file. No special tokens are
    added; added tokens that stand in a text are recognised. With ``decode``, ``decoded``
    is the text that the ids stand for. Null and empty texts have no ids. Repeated rows and
    null keys stay as they are.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind, columns = rows.schema["key"].dataType.simpleString(), "ids binary" + ", decoded string" * decode

    def results(found: list[np.ndarray]) -> list[pa.Array]:
        ids = pa.array([ids.astype("<u4").tobytes() for ids in found], pa.binary())
        return [ids, pa.array(map(coder(tokenizer).decode, found), pa.string())] if decode else [ids]

    names = ["ids", "decoded"][:1 + decode]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            found = coder(tokenizer).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("key"), *results(found)], names=["key", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, body in zip(batch.column("row").to_pylist(), batch.column("text")):
                pieces = halves(body.as_py(), longest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(pieces), pa.int64()), pa.array(np.arange(len(pieces), dtype=np.int32)), pa.array(pieces, pa.string())],
                    names=["row", "piece", "text"])

    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([ids.tobytes() for ids in coder(tokenizer).encode(texts.to_pylist())], pa.binary())

    def joined(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("piece")
        found = [np.frombuffer(ids.as_py(), "<u4") for ids in pieces.column("ids")]
        while len(found) > 1:
            found = [coder(tokenizer).join(*found[i:i + 2]) for i in range(0, len(found), 2)]
        return pa.table([pieces.column("row").slice(0, 1), *results(found)], names=["row", *names])

    short = rows.where(F.length("text") <= longest).mapInArrow(whole, f"key {kind}, {columns}")
    # Numbers of rows are written down, so that a task that runs again finds the same ones.
    long = stored(rows.where(F.length("text") > longest).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    pieces = long.select("row", "text").mapInArrow(cut, "row bigint, piece int, text string").repartition("row", "piece")
    trees = pieces.select("row", "piece", F.arrow_udf(encoded, "binary")("text").alias("ids")).groupBy("row").applyInArrow(
        joined, f"row bigint, {columns}")
    return short.unionByName(long.select("row", "key").join(trees, "row").select("key", *names))
