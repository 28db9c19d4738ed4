"""Groups documents that are copies or near copies, by order-sensitive MinHash.

A document is its sequence of five-word shingles. A sketch function picks the four
shingles with the smallest hashes, each labelled with its occurrence number, keeps
them in text order and hashes the four; so documents agree on it when they share
text in the same order. Documents that agree on any of sixteen functions are
candidates, and a banded alignment of their shingles decides: similarity is the
number of aligned shingles over the number in either document.

Groups of any size stay cheap. Equal texts count once. Documents are sorted by
sketch value and first compared with their neighbours in that order, and later
functions only compare documents that earlier ones left apart. Where a sketch value
has more documents than neighbours reach, and they are still in different groups,
an exact search finds the remaining pairs: documents alike enough must share one of
their rarest shingles, near the start of each document's shingles by rarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import stored, words_of
from scriptorium.operators.graph import connected_components

WORDS, SMALLEST, FUNCTIONS, NEIGHBOURS, FIRST = 5, 4, 16, 4, 2
_MIX = np.random.default_rng(5).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Counters of shingle frequency, and texts compared with each other in one part of a frequent shingle.
SLOTS, PART = 1 << 18, 2048
# Longest list of texts that is sent to every task.
MOST_SENT = 4_000_000


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words; a shorter text is one shingle, one without words has none."""
    words = np.array(list(map(crc32, words_of(text))), np.uint64)
    out = np.zeros(max(1, len(words) - WORDS + 1) if len(words) else 0, np.uint64)
    for i in range(min(WORDS, len(words))):
        out = (out ^ (words[i:i + len(out)] + np.uint64(i + 1))) * _STEP
        out ^= out >> np.uint64(29)
    return out


def occurrences(found: np.ndarray) -> np.ndarray:
    """Shingles labelled with their occurrence number, so that repeated ones differ."""
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    times = np.empty(len(found), np.uint64)
    times[order] = np.arange(len(found)) - np.repeat(first, np.diff([*first, len(found)]))
    return found + times * np.uint64(0xD6E8FEB86659FD93)


def sketch(found: np.ndarray) -> np.ndarray:
    """Sixteen hashes, each of the four smallest occurrence-labelled shingles in text order."""
    labelled = occurrences(found)
    hashed = labelled[None, :] * _MIX[:, None]
    hashed ^= hashed >> np.uint64(31)
    hashed *= _STEP
    if len(found) > SMALLEST:
        at = np.sort(np.argpartition(hashed, SMALLEST, axis=1)[:, :SMALLEST], axis=1)
    else:
        at = np.repeat(np.arange(len(found))[None], FUNCTIONS, 0)
    out = np.arange(1, FUNCTIONS + 1, dtype=np.uint64)
    for i in range(at.shape[1]):
        out = (out ^ labelled[at[:, i]]) * _STEP
        out ^= out >> np.uint64(32)
    return out


def alike(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether aligned shingles make up at least ``least`` of both texts together.

    The alignment is the longest common subsequence, computed with one bit per
    position. Alignments good enough never leave a band around the diagonal as wide
    as the number of shingles that may stay unaligned.
    """
    n, m = len(a), len(b)
    needed = int(np.ceil(least * (n + m) / (1 + least) - 1e-9))
    if not n or not m or min(n, m) < needed:
        return False
    k = min(n, m)
    differ = np.flatnonzero(a[:k] != b[:k])
    head = int(differ[0]) if len(differ) else k
    a, b = a[head:], b[head:]
    k = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - k:][::-1] != b[len(b) - k:][::-1])
    tail = int(differ[0]) if len(differ) else k
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    needed -= head + tail
    if needed <= 0:
        return True
    if np.isin(a, b).sum() < needed or np.isin(b, a).sum() < needed:
        return False
    places: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        places[x] = places.get(x, 0) | 1 << i
    width = max(n, m) - (needed + head + tail)
    band, ones = (1 << 2 * width + 1) - 1, (1 << len(a)) - 1
    free = ones
    for j, x in enumerate(b.tolist()):
        here = places.get(x, 0)
        if here:
            here &= band << j - width if j >= width else band >> width - j
            used = free & here
            free = (free + used | free - used) & ones
    return len(a) - free.bit_count() >= needed


def text_node(text: Column) -> Column:
    """One number for all rows with the same text."""
    return F.xxhash64(text)


def _sketches(docs: DataFrame, text: str) -> DataFrame:
    """``(node, size, bands)`` of every distinct text that has words."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, bands = [], [], []
            for node, body in zip(batch.column("node").to_pylist(), batch.column("text")):
                found = shingles(body.as_py())
                if len(found):
                    nodes.append(node)
                    sizes.append(len(found))
                    bands.append(sketch(found).view(np.int64))
            flat = pa.array(np.concatenate(bands) if bands else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(nodes, pa.int64()), pa.array(sizes, pa.int32()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * FUNCTIONS, pa.int32()), flat),
            ], names=["node", "size", "bands"])

    rows = docs.where(F.length(text) > 0).select(text_node(F.col(text)).alias("node"), F.col(text).alias("text"))
    found = rows.mapInArrow(sketched, "node bigint, size int, bands array<bigint>")
    return stored(found.groupBy("node").agg(F.first("size").alias("size"), F.first("bands").alias("bands")), "sketches")


_PAIR = "a bigint, b bigint, early boolean, band bigint, turn bigint, node bigint, size int, number int"


def _neighbours(rows: DataFrame, least: float) -> DataFrame:
    """Pairs of texts up to four places apart with the same band, from rows sorted by band.

    Each partition also returns its first and last rows, since neighbours may lie on
    both sides of its border.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["band", "turn", "node", "size", "number"]
        types = [np.int64, np.int64, np.int64, np.int32, np.int32]
        held, opened = [np.zeros(0, t) for t in types], False

        def output(pairs: list[np.ndarray], edge: list[np.ndarray]) -> pa.RecordBatch:
            n, e = len(pairs[0]), len(edge[0])
            pad = lambda values, before, after, kind: pa.array(
                np.concatenate([np.zeros(before, values.dtype), values, np.zeros(after, values.dtype)]), kind,
                mask=np.concatenate([np.ones(before, bool), np.zeros(len(values), bool), np.ones(after, bool)]))
            return pa.RecordBatch.from_arrays(
                [pad(pairs[0], 0, e, pa.int64()), pad(pairs[1], 0, e, pa.int64()), pad(pairs[2], 0, e, pa.bool_()),
                 *[pad(c, n, 0, pa.from_numpy_dtype(c.dtype)) for c in edge]],
                names=["a", "b", "early", "band", "turn", "node", "size", "number"])

        none = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            new = [batch.column(n).to_numpy(zero_copy_only=False).astype(t) for n, t in zip(names, types)]
            if not opened and len(new[0]):
                opened = True
                yield output(none, [c[:NEIGHBOURS] for c in new])
            band, _, node, size, number = both = [np.concatenate(x) for x in zip(held, new)]
            out = []
            for k in range(1, NEIGHBOURS + 1):
                at = np.flatnonzero(band[k:] == band[:-k]) if len(band) > k else np.zeros(0, np.int64)
                at = at[at + k >= len(held[0])]
                at = at[np.minimum(size[at], size[at + k]) >= least * np.maximum(size[at], size[at + k])]
                at = at[node[at] != node[at + k]]
                out.append([np.minimum(node[at], node[at + k]), np.maximum(node[at], node[at + k]),
                            (number[at] < FIRST) & (k == 1)])
            yield output([np.concatenate(x) for x in zip(*out)], [c[:0] for c in both])
            held = [c[-NEIGHBOURS:] for c in both]
        yield output(none, held)

    return rows.select("band", "turn", "node", "size", "number").mapInArrow(paired, _PAIR)


def _candidates(sketches: DataFrame, least: float) -> DataFrame:
    """Distinct pairs ``(a, b, early)`` of texts that agree on a sketch function."""
    rows = sketches.select("node", "size", F.posexplode("bands").alias("number", "band")).withColumn(
        "turn", F.xxhash64("node", "number"))
    found = stored(_neighbours(rows.repartitionByRange("band", "turn").sortWithinPartitions("band", "turn"), least), "neighbours")
    # At most eight rows per partition.
    borders = found.where(F.col("band").isNotNull()).select("band", "turn", "node", "size", "number").distinct()
    across = _neighbours(borders.coalesce(1).sortWithinPartitions("band", "turn"), least)
    return stored(found.unionByName(across).where(F.col("a").isNotNull()).groupBy("a", "b").agg(
        F.max("early").alias("early")), "candidates")


def _shingle_table(docs: DataFrame, text: str, nodes: DataFrame) -> DataFrame:
    """``(node, shingles)`` of the texts in ``nodes``, once for all copies of a text."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([(shingles(t.as_py()) >> np.uint64(32)).astype(np.uint32).tobytes() for t in texts], pa.binary())

    once = lambda rows: rows.select("node", F.arrow_udf(hashed, "binary")("text").alias("shingles")).groupBy("node").agg(
        F.first("shingles").alias("shingles"))
    rows = docs.where(F.length(text) > 0).select(text_node(F.col(text)).alias("node"), F.col(text).alias("text"))
    # A list of up to 64 MB goes to all tasks, so that other texts are never hashed or moved.
    if nodes.count() <= MOST_SENT:
        return stored(once(rows.join(F.broadcast(nodes), "node", "left_semi")), "shingles")
    return stored(once(rows).join(nodes, "node", "left_semi"), "shingles")


def _verified(pairs: DataFrame, table: DataFrame, least: float) -> DataFrame:
    """The pairs whose texts align well enough, as ``(src, dst)``."""

    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([alike(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32), least)
                         for a, b in zip(left, right)], pa.bool_())

    joined = pairs.select("a", "b").join(table.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a").join(
        table.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
    checked = joined.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.arrow_udf(similar, "boolean")("left", "right").alias("same"))
    return stored(checked.where("same").select("src", "dst"), "links")


def _crowded(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """``(node, component)`` of texts with a sketch value whose texts are too many for neighbours and in several groups."""
    rows = sketches.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.explode("bands").alias("band"))
    values = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    split = values.where((F.col("n") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))).select("band")
    return stored(rows.join(split, "band", "left_semi").select("node", "component").distinct(), "crowded")


_ODD = ("odd0", "odd1", "odd2", "odd3")


def _rarest(texts: DataFrame, least: float) -> DataFrame:
    """``(gram, node, component, size, place, odd0 to odd3)``: each text's rarest shingles, of which near copies share one.

    All texts rank shingles alike: by a counter that a shingle may share with others,
    then by hash. Two texts with enough common shingles have one among the first that
    either may lack, whatever the order; rare ones first keep the matches few. The
    ``odd`` columns hold 256 bits, each the parity of a share of the text's shingles:
    two texts differ in at least as many shingles as bits.
    """
    labelled = lambda value: occurrences(np.frombuffer(value, np.uint32).astype(np.uint64) * _STEP)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for value in batch.column("shingles").to_pylist():
                counts += np.bincount((labelled(value) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    sums = texts.select("shingles").mapInArrow(counted, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[sums["slot"].to_numpy()] = sums["n"].to_numpy()

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, sizes, odd = [np.zeros(0, np.uint64)], [], [np.zeros((0, 4), np.int64)]
            for value in batch.column("shingles").to_pylist():
                found = labelled(value)
                first = len(found) - int(np.ceil(least * len(found) - 1e-9)) + 1
                grams.append(found[np.lexsort((found, frequency[(found % np.uint64(SLOTS)).astype(np.int64)]))[:first]])
                sizes.append(len(found))
                parity = np.bincount((found >> np.uint64(24) & np.uint64(255)).astype(np.int64), minlength=256) & 1
                odd.append(np.packbits(parity.astype(bool)).view(np.int64)[None])
            lengths = [len(g) for g in grams[1:]]
            at = np.repeat(np.arange(len(sizes)), lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams).view(np.int64)), batch.column("node").take(pa.array(at)),
                 batch.column("component").take(pa.array(at)), pa.array(np.array(sizes, np.int32)[at]),
                 pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(n, dtype=np.int32) for n in lengths]])),
                 *map(pa.array, np.concatenate(odd)[at].T.copy())],
                names=["gram", "node", "component", "size", "place", *_ODD])

    return stored(texts.select("node", "component", "shingles").mapInArrow(
        ranked, "gram bigint, node bigint, component bigint, size int, place int, " + ", ".join(f"{c} bigint" for c in _ODD)), "rarest")


def _sharing(rows: DataFrame, least: float) -> DataFrame:
    """Distinct pairs ``(a, b)`` of texts of different groups that a shared shingle's places and the parities allow to be alike.

    A frequent shingle's texts are dealt into parts, and each pair of parts is a
    comparison of its own, so no task has to take them all.
    """
    values = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    split = values.where(F.col("low") < F.col("high")).select("gram", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), "parts").cast("int")
    dealt = rows.join(split, "gram").withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("gram", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"),
        F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("side"), "node", "component", "size", "place", *_ODD)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            # The last meeting may go on in the next batch.
            ends = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            yield from compared([c[:ends] for c in rows])
            held = [c[ends:] for c in rows]
        if held is not None:
            yield from compared(held)

    def compared(rows: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        meeting, side, node, component, size, place, *odd = rows
        at, k = np.arange(len(meeting)), 0
        while len(at):
            k += 1
            at = at[at + k < len(meeting)]
            at = at[meeting[at] == meeting[at + k]]
            x = at[(component[at] != component[at + k]) & ((side[at] < 0) | (side[at] != side[at + k]))]
            y = x + k
            needed = np.ceil(least * (size[x] + size[y]) / (1 + least) - 1e-9)
            # The first shared shingle by rarity leaves room for the needed number in both texts.
            fits = (size[x] - place[x] >= needed) & (size[y] - place[y] >= needed)
            x, y, needed = x[fits], y[fits], needed[fits]
            fits = sum(np.bitwise_count((c[x] ^ c[y]).view(np.uint64)).astype(int) for c in odd) <= size[x] + size[y] - 2 * needed
            if fits.any():
                a, b = node[x[fits]], node[y[fits]]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    met = dealt.repartition("meeting").sortWithinPartitions("meeting")
    return stored(met.mapInArrow(paired, "a bigint, b bigint").distinct(), "sharing")


def group_texts(docs: DataFrame, text: str = "text", least: float = 0.8) -> DataFrame:
    """``(node, component)`` of every text that has a near copy; ``node`` is ``text_node`` of the text."""
    sketches = _sketches(docs, text)
    pairs = _candidates(sketches, least)
    # Every later step compares texts that share a sketch value.
    shared = sketches.select("node", F.explode("bands").alias("band"))
    several = shared.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    table = _shingle_table(docs, text, stored(shared.join(several, "band", "left_semi").select("node").distinct(), "sharing-texts"))
    links = _verified(pairs.where("early"), table, least)
    ends = lambda edges: edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    joined = lambda edges: stored(connected_components(ends(edges), edges), "groups")
    groups = joined(links)
    of = lambda c: groups.select(F.col("id").alias(c), F.col("component").alias(f"{c}_group"))
    rest = pairs.where(~F.col("early")).join(of("a"), "a", "left").join(of("b"), "b", "left").select(
        "a", "b", F.coalesce("a_group", "a").alias("src"), F.coalesce("b_group", "b").alias("dst")).where("src <> dst")
    more = _verified(rest, table, least)
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = joined(links)
    crowded = _crowded(sketches, groups)
    if not crowded.isEmpty():
        more = _verified(_sharing(_rarest(table.join(crowded, "node"), least), least), table, least)
        if not more.isEmpty():
            groups = joined(links.unionByName(more))
    return groups.withColumnRenamed("id", "node")


def spread_sample(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` without most near copies, by one aggregation; for samples, since it leaves a few of them.

    A text goes if others with smaller keys hold more than half of its sketch values. Near
    copies agree on most of these, other texts on hardly any.
    """
    rows = docs.withColumn("_node", text_node(F.col(text)))
    places = rows.groupBy(F.col("_node").alias("node")).agg(F.min(key).alias("key")).select("node", F.struct("key", "node").alias("place"))
    values = _sketches(docs, text).join(places, "node").select("node", "place", F.posexplode("bands").alias("number", "band"))
    first = values.groupBy("number", "band").agg(F.min("place").alias("first"))
    copies = values.join(first, ["number", "band"]).groupBy("node").agg(
        F.sum((F.col("first") < F.col("place")).cast("int")).alias("behind")).where(F.col("behind") > FUNCTIONS // 2).select("node")
    return rows.join(copies, rows["_node"] == copies["node"], "left_anti").drop("_node")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``(key, node, group, group_size, kept)``, one row per document.

    ``group`` is the smallest key among the copies and near copies of a document,
    itself included. Documents whose similarity is ``least`` or more are linked, and
    links chain. Null and empty texts are never copies; texts without words are
    copies only of equal texts. ``kept`` marks the document whose key is the group's;
    rows that repeat a key and its text are all marked. A group whose keys are all null
    has a null ``group``.
    """
    groups = group_texts(docs, text, least)
    rows = docs.select(F.col(key).alias("key"), F.when(F.length(text) > 0, text_node(F.col(text))).alias("node"))
    texts = rows.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min(F.struct(F.col("key").isNull().alias("none"), "key", "node")).alias("first"), F.count(F.lit(1)).alias("n"))
    texts = texts.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sums = texts.groupBy("component").agg(F.min("first").alias("first"), F.sum("n").alias("group_size"))
    texts = stored(texts.select("node", "component").join(sums, "component").select("node", "first", "group_size"), "classes")
    found = rows.join(texts, "node", "left")
    alone = F.col("node").isNull()
    return found.select(
        "key", "node", F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("group"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("key").eqNullSafe(F.col("first.key")) & (F.col("node") == F.col("first.node")))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of copies and near copies; columns are unchanged."""
    found = near_duplicates(docs, key, text, least).where(F.col("kept") & F.col("node").isNotNull())
    kept = stored(found.groupBy(F.col("key").alias("_key"), F.col("node").alias("_node")).agg(F.count(F.lit(1)).alias("_rows")), "kept")
    rows = docs.withColumn("_text", F.when(F.length(text) > 0, text_node(F.col(text))))
    match = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_text") == F.col("_node"))
    once = rows.join(kept.where("_rows = 1"), match, "left_semi")
    repeated = rows.join(kept.where("_rows > 1"), match, "left_semi").dropDuplicates(["_text"])
    return rows.where(F.col("_text").isNull()).unionByName(once).unionByName(repeated).drop("_text")
