"""Token files: one concatenated array of token ids per block, with Elias-Fano document boundaries.

Documents are range-partitioned and sorted by id, tokenised where they land, and
written as blocks. A block holds the ids of whole documents as little-endian
integers and their boundaries as an Elias-Fano sequence: the low bits of every
boundary packed side by side, the high bits in unary, and sampled positions of
the unary part, so that a document's offsets are found without a table of
64-bit numbers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE = 64
BLOCKS = ("block bigint, keys array<bigint>, n_ids bigint, width int, ids binary, "
          "low_bits int, low binary, high binary, samples binary")
_BLOCKS_ARROW = pa.schema([
    ("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("n_ids", pa.int64()),
    ("width", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()), ("low", pa.binary()),
    ("high", pa.binary()), ("samples", pa.binary())])
_SPACED = re.compile(r"[^ \t\n\r]+")
# Python splits words at these control characters, tokenizers don't.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


@dataclass
class EliasFano:
    """A non-decreasing sequence of whole numbers in about ``2 + log2(largest / count)`` bits each."""

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        bits = max(0, (top // max(n, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits)) & 1
        at = (values >> bits) + np.arange(n)
        high = np.zeros(int(at[-1]) + 1 if n else 0, np.uint8)
        high[at] = 1
        return cls(bits, np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes(), at[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The i-th value: the i-th one of the unary part, found from the sample before it, and the low bits."""
        start = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        left, byte = i % SAMPLE, start // 8
        word = self.high[byte] >> (start % 8) << (start % 8)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = self.high[byte]
        for _ in range(left):
            word &= word - 1
        at = byte * 8 + (word & -word).bit_length() - 1
        first = i * self.low_bits
        chunk = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
        return (at - i) << self.low_bits | (chunk >> first % 8) & ((1 << self.low_bits) - 1)


@cache
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of whole texts from the ids of their space-separated pieces.

    For tokenizers that never merge across white space, which drop it, a text's ids
    are those of its pieces in order, and a full stop or comma after a letter stands
    alone. Pieces repeat, so each is encoded once and kept; the memory is emptied when
    it holds ``most`` pieces.
    """

    def __init__(self, path: str, dtype: str, most: int = 1_200_000):
        self.tokenizer, self.dtype, self.most, self.known = _tokenizer(path), dtype, most, {}
        # Vocabularies that mark word ends tell where each of many words encoded together ends.
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.word_ends = None
        if suffix:
            self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.word_ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _learn(self, pieces: set[str]) -> None:
        ended = {p: p[:-1] for p in pieces if p[-1] in ".," and p[-2:-1].isalpha() and p[-2].isascii()}
        known = self.known
        todo = {p for p in (".", ",", *ended.values()) if p not in known}
        todo.update(p for p in pieces if p not in ended)
        words = [p for p in todo if self.word_ends is not None and p.isalpha() and p.lower().isalpha()]
        for i in range(0, len(words), 20_000):
            part = words[i:i + 20_000]
            lines = [" ".join(part[k:k + 100]) for k in range(0, len(part), 100)]
            flat = self._ids(lines)
            ends = np.flatnonzero(self.word_ends[flat]) + 1
            self._keep(part, flat, [0, *ends.tolist()])
        other = list(todo.difference(words))
        for i in range(0, len(other), 20_000):
            part = other[i:i + 20_000]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._keep(part, np.fromiter(chain.from_iterable(found), self.dtype), np.cumsum([0, *map(len, found)]).tolist())
        self.known.update((p, self.known[base] + self.known[p[-1]]) for p, base in ended.items())

    def _ids(self, texts: list[str]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(chain.from_iterable(e.ids for e in found), self.dtype)

    def _keep(self, pieces: list[str], flat: np.ndarray, at: list[int]) -> None:
        if len(at) != len(pieces) + 1:
            raise ValueError("the tokenizer's word ends don't match its words")
        width, ids = flat.itemsize, flat.tobytes()
        self.known.update((p, ids[a * width:b * width]) for p, (a, b) in zip(pieces, pairwise(at)))

    def encode(self, texts: list[str]) -> list[bytes]:
        pieces = [_SPACED.findall(t) if _SEPARATORS.search(t) else t.split() for t in texts]
        if len(self.known) > self.most:
            self.known = {}
        known = self.known
        self._learn({p for p in set(chain.from_iterable(pieces)) if p not in known})
        return [b"".join(map(self.known.__getitem__, row)) for row in pieces]


@cache
def _encoder(path: str, dtype: str) -> WordEncoder:
    """One encoder per Python worker, which keeps what it has learned from one task to the next."""
    return WordEncoder(path, dtype)


def _block(block: int, rows: list[tuple[int | None, bytes]], width: int) -> pa.RecordBatch:
    ends = np.cumsum([0, *(len(ids) // width for _, ids in rows)])
    ef = EliasFano.encode(ends)
    return pa.RecordBatch.from_pylist([{
        "block": block, "keys": [k for k, _ in rows], "n_ids": int(ends[-1]),
        "width": width, "ids": b"".join(ids for _, ids in rows), "low_bits": ef.low_bits, "low": ef.low,
        "high": ef.high, "samples": ef.samples}], _BLOCKS_ARROW)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id",
                      text: str = "text", block_bytes: int = 8_000_000) -> None:
    """Writes the token ids of ``docs`` to a new folder ``path``, in ascending ``key`` order.

    A null text is empty; every document ends with ``end_id``, so an empty one has
    that id alone. Null keys come first; rows with equal keys are ordered by a hash
    of their text, which also splits a key that many rows share over tasks. A block
    is closed once it holds ``block_bytes``; documents are never cut.
    """
    ordered = docs.select(F.col(key).cast("bigint").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = ordered.withColumn("hash", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = 2 if max(end_id, _tokenizer(tokenizer).get_vocab_size()) < 1 << 16 else 4
        encoder = _encoder(tokenizer, f"<u{width}")
        end = end_id.to_bytes(width, "little")
        # Partitions are in key order, so partition and sequence number order the blocks.
        block, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = encoder.encode(part.column("text").to_pylist())
                for k, own in zip(part.column("key").to_pylist(), ids):
                    rows.append((k, own + end))
                    size += len(own) + width
                    if size >= block_bytes:
                        yield _block(block, rows, width)
                        block, rows, size = block + 1, [], 0
        if rows:
            yield _block(block, rows, width)

    ordered.mapInArrow(tokenise, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``(key, start, n_tokens, ids_crc32[, ids])`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum
    of the ids as little-endian unsigned 32-bit integers, and ``ids`` those bytes. Block
    starts come from a running sum over one narrow row per block.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = blocks.select("block", "n_ids").withColumn("block_start", F.coalesce(F.sum("n_ids").over(
        Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("n_ids")
    columns = "block bigint, key bigint, first bigint, n_tokens bigint, ids_crc32 bigint" + ", ids binary" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ends = EliasFano(row["low_bits"], row["low"], row["high"], row["samples"])
                ids = np.frombuffer(row["ids"], f"<u{row['width']}")
                at = [ends.select(i) for i in range(len(row["keys"]) + 1)]
                own = [ids[a:b].astype("<u4").tobytes() for a, b in pairwise(at)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]] * len(own), pa.int64()), pa.array(row["keys"], pa.int64()),
                    pa.array(at[:-1], pa.int64()), pa.array([len(x) // 4 for x in own], pa.int64()),
                    pa.array([zlib.crc32(x) for x in own], pa.int64()), *[pa.array(own, pa.binary())] * with_ids,
                ], names=["block", "key", "first", "n_tokens", "ids_crc32", *["ids"] * with_ids])

    return blocks.drop("n_ids").mapInArrow(decode, columns).join(before, "block").select(
        "key", (F.col("block_start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
