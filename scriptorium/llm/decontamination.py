"""Finds benchmark passages in documents with one Aho-Corasick scan per text.

Benchmark items are cut into windows of consecutive words. Every distinct
benchmark word becomes one symbol, so a window is a string of 13 symbols and a
document is scanned once, one symbol per word. Hits are mapped back to character
offsets of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import words_of
from scriptorium.session import checkpoint_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
HITS = "struct<n_words:bigint,ranges:array<struct<first:int,last:int>>,items:array<string>>"
_HITS_ARROW = pa.struct([("n_words", pa.int64()),
                         ("ranges", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                         ("items", pa.list_(pa.string()))])
SPANS = "array<struct<start:int,end:int>>"
_OTHER = "\0"
MOST_WORDS = 1_000_000  # distinct words of one automaton, which has 1,112,063 symbols for them


def _symbol(i: int) -> str:
    """The i-th usable character: neither the filler nor a surrogate."""
    return chr(i + 1 if i + 1 < 0xD800 else i + 0x801)


class WindowScanner:
    """An automaton over the word windows of ``(item_id, text)`` rows."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        self.symbols: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            coded = "".join(self.symbols.setdefault(w, _symbol(len(self.symbols))) for w in words_of(text))
            for i in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[i:i + window], set()).update([] if item_id is None else [item_id])
        self.automaton = ahocorasick.Automaton()
        for coded, ids in owners.items():
            self.automaton.add_word(coded, (len(coded), ids))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged ranges of hit words (end exclusive) and the items found."""
        words = words_of(text)
        ranges: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.empty and words:
            get = self.symbols.get
            for end, (length, ids) in self.automaton.iter("".join([get(w, _OTHER) for w in words])):
                ranges.append((end - length + 1, end + 1))
                found |= ids
        return len(words), merged(ranges), found


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scan_column(spark, items: list[tuple[str | None, str]], window: int):
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(HITS)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = WindowScanner(shared.value, window)
        for texts, before in batches:
            rows = []
            for text, old in zip(texts, before):
                n, ranges, found = scanner.scan(text.as_py())
                if old.is_valid:
                    had = old.as_py()
                    ranges = merged(ranges + [(r["first"], r["last"]) for r in had["ranges"]])
                    found = found | set(had["items"])
                rows.append({"n_words": n, "ranges": [{"first": a, "last": b} for a, b in ranges],
                             "items": sorted(found)})
            yield pa.array(rows, _HITS_ARROW)

    return scan.asNondeterministic()  # one evaluation per row, also when a filter follows


def _sections(text: str, window: int) -> Iterator[str]:
    """The text, or if it may hold too many distinct words, sections that share ``window - 1`` words."""
    if len(text) < 2 * MOST_WORDS:
        yield text
        return
    words, step = words_of(text), max(1, MOST_WORDS - window + 1)
    for i in range(0, max(1, len(words) - window + 1), step):
        yield b" ".join(words[i:i + step + window - 1]).decode("utf-8", "surrogatepass")


def character_spans(text: Column, hits: Column) -> Column:
    """Character offsets (end exclusive) in the original text of each range of hit words."""

    def offsets(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for one, hit in zip(texts, found):
            ranges = hit.as_py()["ranges"]
            at = [m.span() for m in WORD.finditer(one.as_py())] if ranges else []
            rows.append([{"start": at[r["first"]][0], "end": at[r["last"] - 1][1]} for r in ranges])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(offsets, SPANS)(text, hits)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, out: str = "hits", text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", window: int = 13,
                            block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with a struct column ``out``: word count, ranges of hit words, and the items found.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window; an item without words has none. The benchmark is read in blocks of at
    most ``block_chars`` characters (a longer item is a block of its own) and a million
    distinct words, each with its own automaton, and the documents are checkpointed between blocks, so
    memory stays bounded whatever the benchmark's size. Null texts have no words;
    an item whose id is null marks words but is not listed; a column named ``out``
    is replaced; other columns pass through.
    """
    spark = docs.sparkSession
    result = docs.withColumn(out, F.lit(None).cast(HITS))
    block: list[tuple[str | None, str]] = []
    size, done, known = 0, 0, set()

    def scanned(df: DataFrame) -> DataFrame:
        if done:
            checkpoint_root(spark)
            df = df.checkpoint()
        return df.withColumn(out, _scan_column(spark, block, window)(F.col(text), F.col(out)))

    items = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("string"), item_text)
    for key, body in items.toLocalIterator():
        for section in _sections(body, window):
            words = set(words_of(section))
            if block and (size + len(section) > block_chars or len(known) + len(words - known) > MOST_WORDS):
                result, done, block, size, known = scanned(result), done + 1, [], 0, set()
            block.append((key, section))
            size += len(section)
            known |= words
    return scanned(result)


def contamination(hits: str = "hits") -> dict[str, Column]:
    """Counts and the verdict from a hits column: contaminated when at least a twentieth of the words are hit."""
    n_hit = F.aggregate(F.col(f"{hits}.ranges"), F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"])
    n_words = F.col(f"{hits}.n_words")
    return {"n_words": n_words, "n_hit": n_hit, "contaminated": (n_hit > 0) & (20 * n_hit >= n_words)}
