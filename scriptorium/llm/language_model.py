"""A hidden Markov language model, trained and applied over a whole corpus.

Latent states emit word classes, and a class emits its words by their smoothed
frequency. Words with the same last letters share a class, so the model's
matrices stay small whatever the vocabulary; word counts never leave Spark.

The corpus is tokenised once into blocks: token numbers, and for each block its
distinct words by hash. Counts are summed by hash over all blocks and sent back to
the blocks that hold the word. Baum-Welch rounds read the blocks, add up expected
counts over all partitions, and re-estimate the matrices.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import stored

CLASSES, SEGMENT = 4096, 256
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_END = b" "  # no word holds a space, so this names the end of a document
_BLOCK = ("block bigint, keys array<bigint>, train array<boolean>, ends array<bigint>, tokens binary, hashes binary, "
          "classes binary, counts binary")
_BLOCK_ARROW = pa.schema([
    ("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("train", pa.list_(pa.bool_())),
    ("ends", pa.list_(pa.int64())), *[(n, pa.binary()) for n in ("tokens", "hashes", "classes", "counts")]])


def encode_corpus(docs: DataFrame, train: Column, key: str, text: str, block_tokens: int = 1_000_000) -> DataFrame:
    """Blocks of whole documents: their tokens as numbers, and hash, class and training count of each distinct word."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32

        def closed() -> pa.RecordBatch:
            tokens, lengths = np.concatenate(parts), np.array([len(p) for p in parts])
            counts = np.bincount(tokens[np.repeat(np.array(used, bool), lengths)], minlength=len(numbers))
            row = {"block": block, "keys": keys, "train": used, "ends": lengths.cumsum().tolist(),
                   "tokens": tokens.tobytes(),
                   "hashes": np.array([xxhash.xxh64_intdigest(w) for w in numbers], np.uint64).tobytes(),
                   "classes": np.array([CLASSES if w == _END else zlib.crc32(w[-4:]) % CLASSES for w in numbers],
                                       np.uint16).tobytes(),
                   "counts": counts.astype(np.int64).tobytes()}
            return pa.RecordBatch.from_pylist([row], _BLOCK_ARROW)

        numbers, keys, used, parts, size = defaultdict(count().__next__), [], [], [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                body = batch.column("text")[i].as_py() or ""
                words = body.encode("utf-8", "surrogatepass").translate(_LOWER).split()
                words.append(_END)
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                keys.append(batch.column("key")[i].as_py())
                used.append(bool(batch.column("train")[i].as_py()))
                size += len(words)
                if size >= block_tokens:
                    yield closed()
                    block += 1
                    numbers, keys, used, parts, size = defaultdict(count().__next__), [], [], [], 0
        if parts:
            yield closed()

    rows = docs.select(F.col(key).cast("bigint").alias("key"), train.alias("train"), F.col(text).alias("text"))
    return stored(rows.mapInArrow(encoded, _BLOCK), "corpus-blocks")


def count_words(blocks: DataFrame) -> DataFrame:
    """``(block, bucket, counts, classes)``: corpus-wide training counts of a block's words, by hash bucket.

    Words are summed within a block first, so a frequent word adds one number per
    block. ``classes`` holds the tokens and types of each class, once per bucket.
    """
    buckets = 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                hashes = np.frombuffer(row["hashes"], np.uint64)
                order, bounds = _by_bucket(hashes, buckets)
                columns = [hashes[order], np.frombuffer(row["classes"], np.uint16)[order],
                           np.frombuffer(row["counts"], np.int64)[order].astype(np.int32)]
                cut = [[c[a:b].tobytes() for a, b in zip(bounds, bounds[1:])] for c in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(buckets), pa.int32()), pa.array([row["block"]] * buckets, pa.int64()),
                     *[pa.array(c, pa.binary()) for c in cut]], names=["bucket", "block", "hashes", "classes", "counts"])

    def summed(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        parts = [np.frombuffer(h, np.uint64) for h in group["hashes"].to_pylist()]
        own = np.concatenate([np.frombuffer(c, np.int32) for c in group["counts"].to_pylist()])
        classes = np.concatenate([np.frombuffer(c, np.uint16) for c in group["classes"].to_pylist()])
        _, first, where = np.unique(np.concatenate(parts), return_index=True, return_inverse=True)
        totals = np.bincount(where, own, len(first)).astype(np.int64)
        back = np.split(totals[where], np.cumsum([len(p) for p in parts])[:-1])
        known = totals > 0
        tokens = np.bincount(classes[first], totals, CLASSES + 1).astype(np.int64)
        types = np.bincount(classes[first][known], minlength=CLASSES + 1)
        stats = [{"class": int(c), "tokens": int(tokens[c]), "types": int(types[c])} for c in np.flatnonzero(types)]
        return pa.table({
            "block": group["block"], "bucket": group["bucket"], "counts": pa.array([b.tobytes() for b in back], pa.binary()),
            "classes": pa.array([stats] + [[]] * (len(back) - 1), pa.list_(pa.struct(
                [("class", pa.int32()), ("tokens", pa.int64()), ("types", pa.int64())])))})

    rows = blocks.select("block", "hashes", "classes", "counts").mapInArrow(
        split, "bucket int, block bigint, hashes binary, classes binary, counts binary")
    return stored(rows.groupBy("bucket").applyInArrow(
        summed, "block bigint, bucket int, counts binary, classes array<struct<class:int,tokens:bigint,types:bigint>>"),
        "corpus-counts")


def _by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts words by bucket, and where each bucket begins and ends in it."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.concatenate([[0], np.bincount(bucket, minlength=buckets).cumsum()])


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; the last class is the end of a document."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, states: int) -> HiddenMarkov:
        """States that tend to stay, and emit the corpus frequencies with random deviations."""
        noise = np.random.default_rng(7).gamma(1.0, 1.0, (states, len(frequencies))) + 0.2
        emit = frequencies * noise
        move = np.full((states, states), 0.04 / max(1, states - 1)) + np.eye(states) * 0.96
        return cls(np.full(states, 1 / states), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def expected(self, stream: np.ndarray) -> np.ndarray:
        """Expected emissions, moves and starts over a stream of documents, cut into segments of equal length."""
        states, classes = self.emit.shape
        emitted, moved, started = np.zeros((states, classes)), np.zeros((states, states)), np.zeros(states)
        table, move = np.ascontiguousarray(self.emit.T, np.float32), self.move.astype(np.float32)
        whole = len(stream) // SEGMENT * SEGMENT
        pieces = [stream[i:i + SEGMENT * 1024].reshape(-1, SEGMENT) for i in range(0, whole, SEGMENT * 1024)
                  if i + SEGMENT * 1024 <= whole]
        done = len(pieces) * SEGMENT * 1024
        pieces += [stream[done:whole].reshape(-1, SEGMENT), stream[whole:].reshape(1, -1)]
        for x in (p.T for p in pieces if p.size):
            length, n = x.shape
            seen = table[x]
            forward = np.empty((length, n, states), np.float32)
            now = self.start.astype(np.float32) * seen[0]
            scale = np.empty((length, n, 1), np.float32)
            for t in range(length):
                if t:
                    now = (now @ move) * seen[t]
                scale[t] = now.sum(1, keepdims=True)
                now = now / scale[t]
                forward[t] = now
            back = np.ones((n, states), np.float32)
            for t in range(length - 1, -1, -1):
                if t < length - 1:
                    ahead = seen[t + 1] * back / scale[t + 1]
                    moved += forward[t].T @ ahead
                    back = ahead @ move.T
                forward[t] *= back
            begins = np.vstack([np.zeros((1, n), bool), x[:-1] == classes - 1])
            started += forward[begins].sum(0)
            flat = x.ravel()
            for s in range(states):
                emitted[s] += np.bincount(flat, forward[:, :, s].ravel(), classes)
        return np.concatenate([emitted.ravel(), (moved * self.move).ravel(), started])

    def updated(self, totals: np.ndarray, frequencies: np.ndarray) -> HiddenMarkov:
        """Probabilities from summed expected counts; one pseudo-token per state keeps every class possible."""
        states, classes = self.emit.shape
        emit = totals[:states * classes].reshape(states, classes) + frequencies
        move = totals[states * classes:-states].reshape(states, states) + 0.1
        start = totals[-states:] + 0.1
        return HiddenMarkov(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))

    def log10_likelihoods(self, tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each class sequence by the scaled forward recursion."""
        starts = np.concatenate([[0], ends[:-1]])
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        table, total = np.ascontiguousarray(self.emit.T), np.zeros(len(ends))
        now = np.repeat(self.start[None], len(ends), 0)
        live = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for t, n in enumerate(live):
            now = (now[:n] @ self.move if t else now[:n]) * table[tokens[starts[:n] + t]]
            scale = now.sum(1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(ends))
        out[order] = total
        return out


def baum_welch(blocks: DataFrame, frequencies: np.ndarray, states: int, rounds: int) -> HiddenMarkov:
    """Fits the model on the training documents of all blocks; only the summed matrices reach the driver."""
    model = HiddenMarkov.initial(frequencies, states)
    for _ in range(rounds):

        def expected(batches: Iterator[pa.RecordBatch], model: HiddenMarkov = model) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    classes = np.frombuffer(row["classes"], np.uint16)[np.frombuffer(row["tokens"], np.int32)]
                    stream = classes[np.repeat(np.array(row["train"]), np.diff([0, *row["ends"]]))]
                    if len(stream):
                        own = model.expected(stream)
                        total = own if total is None else total + own
            if total is not None:
                cells = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells], pa.float64())],
                                                 names=["cell", "value"])

        sums = blocks.select("train", "ends", "tokens", "classes").mapInArrow(
            expected, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
        totals = np.zeros(states * (len(frequencies) + states + 1))
        totals[sums["cell"]] = sums["value"]
        model = model.updated(totals, frequencies)
    return model


def score_documents(docs: DataFrame, train: Column, key: str = "doc_id", text: str = "text", states: int = 8,
                    rounds: int = 6) -> DataFrame:
    """``(key, train, n_tokens, n_known, train_tokens, base_score, score)`` of every document.

    Tokens are runs without ASCII white space, with A-Z lower-cased, and one end per
    document; a null text has the end alone. The model learns from the rows where
    ``train`` is true (null counts as false). ``base_score`` is the log10 probability
    under smoothed word frequencies, ``score`` that under the hidden Markov model.
    Without training rows both models know no word.
    """
    blocks = encode_corpus(docs, train, key, text)
    counts = count_words(blocks)
    stats = counts.select(F.explode("classes").alias("c")).groupBy("c.class").agg(
        F.sum("c.tokens").alias("tokens"), F.sum("c.types").alias("types")).toPandas()
    tokens, types = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    tokens[stats["class"]], types[stats["class"]] = stats["tokens"], stats["types"]
    total, distinct = int(tokens.sum()), int(types.sum())
    frequencies = (tokens + 0.5) / (tokens + 0.5).sum()
    model = baum_welch(blocks, frequencies, states, rounds if total else 0)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                order, _ = _by_bucket(np.frombuffer(row["hashes"], np.uint64), buckets)
                known = np.empty(len(order), np.int64)
                known[order] = np.frombuffer(b"".join(c["counts"] for c in sorted(row["found"], key=lambda c: c["bucket"])), np.int64)
                words, classes = np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["classes"], np.uint16)
                ends = np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                base = np.log10((known + 1) / (total + distinct + 1))
                within = np.log10((known + 1) / (tokens + types + 1)[classes])
                summed = lambda values: np.add.reduceat(values[words], starts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], pa.int64()), pa.array(row["train"], pa.bool_()), pa.array(ends - starts, pa.int64()),
                    pa.array(summed((known > 0).astype(np.int64)), pa.int64()), pa.array([total] * len(ends), pa.int64()),
                    pa.array(summed(base), pa.float64()),
                    pa.array(summed(within) + model.log10_likelihoods(classes[words], ends), pa.float64()),
                ], names=["key", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    found = counts.groupBy("block").agg(F.collect_list(F.struct("bucket", "counts")).alias("found"))
    return blocks.drop("counts").join(found, "block").mapInArrow(
        scored, "key bigint, train boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
