"""Finds phrases whose words occur together far more often than apart, from one count of four-word windows.

Every word opens one window: itself and the words after it in the same piece of text,
padded where the piece ends. Only these longest windows are counted. A phrase's
frequency is the sum over the windows that begin with it, which SQL's ROLLUP yields for
all lengths at once.

Most windows of natural text occur once. Two passes therefore first add up words and
pairs, then triples, in shared counters, and a window is padded where the counter of its next
words stays below the least frequency. Nothing that reaches it is lost or counted short,
since a phrase is never more frequent than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scriptorium.llm.common import stored

LONGEST = 4
# Most rows and characters in a block of work.
ROWS, BLOCK = 2000, 1 << 21
# Counters as a power of two: one for each 32 bytes of text, up to 64 MB of bits.
FEWEST, MOST = 16, 29
_WORDS = [f"w{i}" for i in range(LONGEST)]
# A-Z lower-cased, tabs to spaces, and every sign that ends a piece to a full stop.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """``(lang, vocabulary, words)`` for a few million characters at a time; ``words`` are places in the vocabulary.

    Place 0 stands between pieces, before the first one and several times after the last.
    """
    for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
        texts, langs = batch.column("text").cast(pa.binary()).to_pylist(), batch.column("lang").to_pylist()
        for lang in dict.fromkeys(langs):
            body = b".".join(t for t, own in zip(texts, langs) if own == lang).translate(_BYTES)
            start = 0
            while start < len(body):
                end = body.find(b".", start + BLOCK)
                end = len(body) if end < 0 else end
                known = {b".": 0}
                words = [known.setdefault(w, len(known)) for w in body[start:end].replace(b".", b" . ").split()]
                yield lang, list(known), np.array([0, *words] + [0] * LONGEST, np.int64)
                start = end


class _Phrases:
    """Counters of the phrases of a block, by length and place, and which of them may be frequent."""

    def __init__(self, lang: str, vocabulary: list[bytes], words: np.ndarray, bits: int):
        hashed = np.fromiter(map(crc32, vocabulary), np.uint64, len(vocabulary))
        hashed = (hashed + np.uint64(crc32(lang.encode()) << 16)) * _A
        self.rest, self.first = np.uint64(64 - bits), (hashed ^ hashed >> np.uint64(29))[words]
        self.hashed, self.open = self.first, words > 0

    def slots(self) -> np.ndarray:
        return (self.hashed * _C >> self.rest).astype(np.int64)

    def keep(self, frequent: np.ndarray) -> None:
        """Closes the places where no phrase can reach the least frequency."""
        slots = self.slots()
        self.open = self.open & (frequent[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)

    def longer(self) -> None:
        """Goes on to phrases of one more word; both of their parts must be open."""
        size = len(self.hashed) - 1
        mixed = (self.hashed[:-1] * _B) ^ (self.first[-size:] + _C)
        self.hashed, self.open = mixed ^ mixed >> np.uint64(31), self.open[:-1] & self.open[1:]


def counter_bits(size: int) -> int:
    """Bits of a counter's number for ``size`` bytes of text."""
    return min(MOST, max(FEWEST, (size // 32).bit_length()))


def _frequent(texts: DataFrame, least: int, bits: int, known: list[np.ndarray]) -> np.ndarray:
    """One bit per counter: whether the phrases that share it occur ``least`` times together.

    ``known`` holds such bits for shorter phrases. The first call takes words and pairs.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)
    wanted = [len(known) + 2] if known else [1, 2]

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        slots, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(n.astype(np.int32))], names=["slot", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)]
        for lang, vocabulary, words in _blocks(batches):
            phrases = _Phrases(lang, vocabulary, words, bits)
            for length in range(1, wanted[-1] + 1):
                if length > 1:
                    phrases.longer()
                if length in wanted:
                    held.append(phrases.slots()[phrases.open])
                else:
                    phrases.keep(shared.value[max(0, length - 2)])
            if sum(map(len, held)) > BLOCK:
                yield summed(held)
                held = held[:1]
        yield summed(held)

    sums = texts.mapInArrow(counted, "slot int, n int").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.col("slot").cast("bigint") + 1
    maps = sums.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    found = np.zeros(max(1, (1 << bits) >> 15) << 12, np.uint8)
    for bucket, part in zip(*(c.to_pylist() for c in maps.toArrow().columns)):
        found[bucket - 1 << 12:bucket << 12] = np.frombuffer(part, np.uint8)
    return found


def _windows(texts: DataFrame, known: list[np.ndarray], bits: int) -> DataFrame:
    """``(lang, window, n)``: windows and how often a block of text holds them.

    The four words are joined by spaces, which keeps the shuffled rows short; padding is empty.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, vocabulary, words in _blocks(batches):
            phrases, at, columns = _Phrases(lang, vocabulary, words, bits), np.flatnonzero(words > 0), []
            for length in range(1, LONGEST + 1):
                if length > 1:
                    phrases.longer()
                if length < LONGEST:
                    phrases.keep(shared.value[max(0, length - 2)])
                columns.append(np.where(phrases.open[at], words[at + length - 1], 0))
            found = pa.table(columns, names=_WORDS).group_by(_WORDS, use_threads=False).aggregate([([], "count_all")])
            names = pa.array([b"", *vocabulary[1:]], pa.binary()).cast(pa.string())
            for part in found.combine_chunks().to_batches(max_chunksize=100_000):
                joined = pc.binary_join_element_wise(*[names.take(part.column(w)) for w in _WORDS], " ")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part)), joined, part.column("count_all")], names=["lang", "window", "n"])

    return texts.mapInArrow(counted, "lang string, window string, n bigint")


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """``(lang, phrase, words, f)``: phrases of one to four words that occur ``least`` times or more in a language.

    ``phrase`` is an array. An empty one stands for all words of the language, however few.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text")).where(F.length("text") > 0)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = counter_bits(size)
    known: list[np.ndarray] = []
    for _ in range(LONGEST - 2):
        known.append(_frequent(texts, least, bits, known))
    windows = _windows(texts, known, bits)
    # Windows are summed before ROLLUP repeats every row once for each length.
    whole = windows.groupBy("lang", "window").agg(F.sum("n").alias("n")).select(
        "lang", *[F.split_part("window", F.lit(" "), F.lit(i + 1)).alias(w) for i, w in enumerate(_WORDS)], "n")
    sums = whole.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out"))
    length = F.greatest(LONGEST - F.bit_count("left_out"), F.lit(0))
    phrase = F.slice(F.array(*_WORDS), 1, length)
    found = sums.where(F.col("lang").isNotNull() & ((length == 0) | (F.col("f") >= least))).select("lang", phrase.alias("phrase"), length.alias("words"), "f")
    return found.where(~F.array_contains("phrase", ""))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int | None = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that hold together best.

    A phrase of two to four words that occurs ``a`` times, ``least`` or more, is cut in
    two; its parts occur ``l`` and ``r`` times, and ``score`` is ``2,000,000 a / (l + r)``
    rounded down, at the cut where that is lowest (the first one of equals). Phrases are
    left out that lie in a longer one at least four fifths as frequent. ``n`` counts all
    words of the language.

    Letters A-Z count as lower case; ``.,;:!?`` and line ends part phrases, spaces and
    tabs part words. Null and empty texts hold no words, a null language is ``und``, and
    repeated rows count again. Rank follows score, then ``a``, then the phrase in byte
    order; ``top`` is the number of ranks returned, None for all.
    """
    counts = stored(phrase_counts(docs, text, lang, least), "phrases")
    phrases = counts.where("words > 0").select("lang", F.array_join("phrase", " ").alias("phrase"), "words", "f", F.col("phrase").alias("_words"))
    part = lambda first, size: F.array_join(F.slice("_words", first, size), " ")
    known = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))

    longer = phrases.where("words > 1")
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("f").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    cuts = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    inner = longer.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1))).withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    covered = inner.groupBy("lang", part(F.col("first"), F.col("size")).alias("phrase")).agg(F.max("f").alias("around"))
    kept = scored.join(covered, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * 80))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("bigint"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "best.l", "best.r", "n", "best.score")
