"""Scores text for toxicity with a string-kernel support vector machine.

The kernel counts common subsequences of letters and discounts gaps, so an insult
still matches its landmark when it is inflected, spaced out or has characters
inserted. Landmarks are letter sequences that stand out in toxic training
documents; the Nystroem method turns kernel values against them into features, and
a linear support vector machine is fitted on the most telling sentence of each
labelled document. A document scores as its worst sentence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import stored
from scriptorium.llm.near_duplicates import spread_sample

ORDER, DECAY, PIECE, FLOOR = 4, 0.5, 32, 0.25
# Digits and signs commonly written for letters.
_LOOKALIKES = str.maketrans("013457@$", "oieastas")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_SPACED_OUT = re.compile(r"(?<!\S)(?:[^\W\d_][ \t]){3,}[^\W\d_](?!\w)")


def letters(token: str) -> str:
    """A lower-cased token's letters after a start mark; look-alike signs count as letters if real ones are there."""
    if token.isalpha():
        return "^" + token
    plain = _NOT_LETTERS.sub("", token)
    if plain and len(plain) < len(token):
        plain = _NOT_LETTERS.sub("", token.translate(_LOOKALIKES))
    return "^" + plain if plain else ""


def spaced_out(text: str) -> list[str]:
    """Words written with a space after each letter, joined again."""
    return [m[0].replace(" ", "").replace("\t", "") for m in _SPACED_OUT.finditer(text)]


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words, one column per piece of at most 32 letters, and the word each piece belongs to."""
    pieces, owner = [], []
    for i, w in enumerate(words):
        for at in range(0, max(1, len(w) - PIECE // 2), PIECE // 2):
            pieces.append(w[at:at + PIECE])
            owner.append(i)
    codes = np.array(pieces, f"<U{PIECE}").view(np.uint32).reshape(len(pieces), PIECE)
    return np.ascontiguousarray(codes.T), np.array(owner)


def _letter_bits(codes: np.ndarray) -> np.ndarray:
    bits = np.where(codes > 0, np.uint64(1) << (codes % 61).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=0)


def subsequence_kernel(landmark: str | np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common subsequences of ``ORDER`` letters, against each column of code points.

    ``landmark`` is one word for all columns, or an array of code points with a column for each.
    """
    length, n = codes.shape
    prefix = [np.ones((length + 1, n), np.float32)] + [np.zeros((length + 1, n), np.float32) for _ in range(ORDER - 1)]
    total = np.zeros(n, np.float32)
    for letter in map(ord, landmark) if isinstance(landmark, str) else landmark:
        same = codes == letter
        total += DECAY**2 * (same * prefix[ORDER - 1][:-1]).sum(axis=0)
        for i in range(ORDER - 1, 0, -1):
            running = np.zeros(n, np.float32)
            for j in range(length):
                running = DECAY * running + DECAY**2 * same[j] * prefix[i - 1][j]
                prefix[i][j + 1] = DECAY * prefix[i][j + 1] + running
    return total


@dataclass
class ToxicityModel:
    """Landmarks, the weight of each normalised kernel value, the bias, and the scale that maps margins to scores."""

    landmarks: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def score(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


class SentenceFeatures:
    """Kernel values of texts against landmarks; a sentence takes the highest value of its words.

    Values under ``FLOOR`` of a perfect match count as 0, and so does a word that lacks
    a landmark's letters, which spares most words the kernel.
    """

    def __init__(self, landmarks: list[str], most: int = 400_000):
        self.landmarks, self.most = landmarks, most
        codes, _ = _matrix(landmarks) if landmarks else (np.zeros((PIECE, 0), np.uint32), None)
        # The places after a shorter landmark hold a number that no letter has.
        self.codes = np.where(codes > 0, codes, np.uint32(0xFFFFFFFF))[:max(map(len, landmarks), default=0)]
        self.bits, self.own = _letter_bits(codes), subsequence_kernel(self.codes, codes)
        self.seen: set[str] = set()
        self.hot: dict[str, np.ndarray] = {}

    def learn(self, tokens: set[str]) -> None:
        new = [t for t in tokens if t not in self.seen]
        self.seen.update(new)
        plain = [letters(t) for t in new]
        for i in range(0, len(new), 50_000):
            codes, owner = _matrix(plain[i:i + 50_000])
            bits, lengths = _letter_bits(codes), np.count_nonzero(codes, axis=0)
            near = [np.flatnonzero((bits & b) == b) for b in self.bits]
            mark, column = np.repeat(np.arange(len(near)), [len(n) for n in near]), np.concatenate([*near, owner[:0]])
            # Shortest words first, so that the kernel skips the empty places of each part.
            order = np.argsort(lengths[column], kind="stable")
            for part in np.split(order, range(8192, len(order), 8192)):
                if len(part):
                    k, at = mark[part], column[part]
                    values = subsequence_kernel(self.codes[:, k], codes[:lengths[at[-1]]][:, at]) / self.own[k]
                    for x in np.flatnonzero(values >= FLOOR):
                        row = self.hot.setdefault(new[i + owner[at[x]]], np.zeros(len(self.landmarks)))
                        row[k[x]] = max(row[k[x]], min(values[x], 1.0))

    def sentences(self, texts: list[str]) -> list[np.ndarray]:
        """For each text, the distinct words' rows of its sentences with any value above 0."""
        if len(self.seen) > self.most:
            self.seen, self.hot = set(), {}
        lowered = [t.lower() for t in texts]
        spaced = [spaced_out(text) for text in lowered]
        tokens = [set(text.split()).union(more) for text, more in zip(lowered, spaced)]
        self.learn(set().union(*tokens))
        out = []
        for text, own, more in zip(lowered, tokens, spaced):
            hot = self.hot.keys() & own
            if len(hot) < 2:  # the sentences need not be told apart
                rows = [self.hot[w] for w in hot]
            else:
                found = (hot.intersection(s.split() + (spaced_out(s) if more else [])) for s in _SENTENCE_END.split(text))
                rows = [np.max([self.hot[w] for w in words], axis=0) for words in found if words]
            out.append(np.array(rows).reshape(-1, len(self.landmarks)))
        return out


@lru_cache(2)
def _features(landmarks: tuple[str, ...]) -> SentenceFeatures:
    """One set of kernel values per Python worker, which keeps the words it has seen from one task to the next."""
    return SentenceFeatures(list(landmarks))


def _training_rows(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int) -> DataFrame:
    """``(toxic, text)`` of about ``most`` labelled documents, without most near copies."""
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias("toxic"))
    share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(1, known.count())))
    rows = docs.where(F.col(text).isNotNull() & share).select(key, F.col(text).alias("text")).join(known.where(share), key)
    # Counting each near copy would make its words telling.
    return spread_sample(stored(rows, "toxicity-sample"), key).groupBy("text").agg(
        F.min_by("toxic", key).alias("toxic")).select("toxic", "text")


def _find_landmarks(rows: DataFrame, most: int) -> tuple[list[str], float]:
    """Five-letter sequences far more frequent in toxic documents than chance allows, and the toxic share."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                words = {letters(t) for t in set(text.lower().split())}
                seen[int(toxic > 0)].update({w[i:i + 5] for w in words for i in range(len(w) - 4)} | {""})
        for toxic, grams in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams.keys(), pa.string()), pa.array([toxic] * len(grams), pa.int32()),
                 pa.array(grams.values(), pa.int64())], names=["gram", "toxic", "n"])

    grams = rows.mapInArrow(counted, "gram string, toxic int, n bigint").groupBy("gram").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("clean"))
    grams = stored(grams, "toxicity-grams")
    totals, tested = grams.where("gram = ''").first(), grams.count()
    if not totals or not totals.toxic or not totals.clean:
        return [], float(bool(totals and totals.toxic))
    share = totals.toxic / (totals.toxic + totals.clean)
    n = F.col("toxic") + F.col("clean")
    part = lambda k, p: F.when(k > 0, k * F.log(k / (n * p))).otherwise(0.0)
    surprise = 2 * (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share))
    best = grams.where((F.col("gram") != "") & (F.col("toxic") > 2 * share * n)).withColumn("surprise", surprise).where(
        F.col("surprise") > 2 * math.log(tested) + 4).orderBy(F.desc("surprise"), "gram").limit(most * 12)
    chosen: list[str] = []
    for row in best.collect():
        if len(chosen) == most:
            break
        if not any(row.gram[i:i + 4] in z for z in chosen for i in range(2)):
            chosen.append(row.gram)
    return chosen, share


def _fit_svm(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, by Newton steps on its active rows."""
    x = np.hstack([x, np.ones((len(x), 1))])
    cost = np.where(y > 0, (y < 0).sum() / max(1, (y > 0).sum()), 1.0) ** 0.5
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(100):
        active = y * (x @ w) < 1
        xa = x[active] * cost[active, None]
        step = np.linalg.solve(penalty + xa.T @ x[active], xa.T @ y[active]) - w
        w = w + step * (1.0 if _ < 20 else 0.5)
        if np.abs(step).max() < 1e-9:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_rows: int = 16_000, most_landmarks: int = 48) -> ToxicityModel:
    """A model fitted on a sample of about ``most_rows`` labelled documents.

    Rows with a null key, text or label are ignored; of several labels for a key the
    highest counts. Without both classes, or without any telling letter sequence,
    every text scores the share of toxic documents.
    """
    rows = stored(_training_rows(docs, labels, key, text, label, most_rows), "toxicity-rows")
    landmarks, share = _find_landmarks(rows, most_landmarks)
    if not landmarks:
        return ToxicityModel([], offset=math.log((share + 1e-6) / (1 - share + 1e-6)))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = _features(tuple(landmarks))
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                best = [rows[rows.max(axis=1).argmax()] if len(rows) else np.zeros(len(landmarks))
                        for rows in kernel.sentences(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.int32()), pa.array(
                    [b.tolist() for b in best], pa.list_(pa.float64()))], names=["toxic", "values"])

    # Sorted here, since a distributed sort of these few rows would compute them twice.
    found = sorted((r.toxic, r.values) for r in rows.mapInArrow(features, "toxic int, values array<double>").collect())
    x, y = np.array([v for _, v in found]), np.array([1.0 if toxic > 0 else -1.0 for toxic, _ in found])
    own, _ = _matrix(landmarks)
    kernel = np.array([subsequence_kernel(z, own) for z in landmarks], float)
    scale = np.sqrt(np.diag(kernel))
    values, vectors = np.linalg.eigh(kernel / scale[:, None] / scale[None, :])
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T
    w = _fit_svm(x @ root, y)
    model = ToxicityModel(landmarks, root @ w[:-1], float(w[-1]))
    margins = x @ model.weights + model.bias
    for _ in range(50):  # logistic calibration of the margins
        p = model.score(margins)
        z = np.stack([margins, np.ones_like(margins)], 1)
        h = (z * (p * (1 - p))[:, None]).T @ z + 1e-3 * np.eye(2)
        step = np.linalg.solve(h, z.T @ ((y > 0) - p) - 1e-3 * np.array([model.slope, model.offset]))
        step *= min(1.0, 2 / max(np.abs(step).max(), 1e-12))
        model.slope, model.offset = model.slope + step[0], model.offset + step[1]
        if np.abs(step).max() < 1e-8:
            break
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score as a text without any insult."""

    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = _features(tuple(model.landmarks))
        for texts in batches:
            out = []
            for i in range(0, len(texts), 1000):
                rows = kernel.sentences([t or "" for t in texts.slice(i, 1000).to_pylist()]) if model.landmarks else [
                    np.zeros((0, 0))] * len(texts.slice(i, 1000))
                out += [max([model.bias, *(r @ model.weights + model.bias)]) if len(r) else model.bias for r in rows]
            yield pa.array(model.score(np.array(out, float)), pa.float64())

    scored.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scored, "double").asNondeterministic()(text)
