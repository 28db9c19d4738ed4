"""Links near-identical embeddings with a robust-pruned proximity graph.

Vectors with the same label are dealt to shards around centroids. Inside a shard,
overlapping clusters each get a pruned neighbour graph, and their adjacency lists
are united into one flat graph. Every vector then queries its own shard and all
others whose border is near enough for a link to cross it: a greedy search from the
cluster medoids finds its surroundings, and the search keeps expanding while
neighbours lie within range. Found pairs are
verified in double precision. Tasks return counts and spanning links, never all
pairs of a group, and shards above a size are split into parts that are searched
separately.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scriptorium.llm.common import stored
from scriptorium.operators.graph import connected_components

SHARD_ROWS, PART_ROWS, MOST_SHARDS, SAMPLE_PER_SHARD = 2000, 4000, 4096, 24
CLUSTER, DEGREE, CANDIDATES, ALPHA, BEAM, MARGIN, LONG = 400, 16, 40, 1.44, 24, 0.02, 4
AUDITED = 1024  # vectors compared with all others to measure the search


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: not null, not zero, every component a finite number."""
    ok = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(ok & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def pruned_graph(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adjacency lists of unit vectors, padded with -1, and the medoids that searches start from.

    Each vector joins its two nearest clusters. In a cluster a vector keeps the nearest
    candidate and drops those that are closer to it, by a factor, than to the vector.
    A few random members of the cluster are added, which connects groups of near-equal vectors.
    """
    n = len(x)
    pivots = x[np.random.default_rng(3).choice(n, max(1, -(-n // CLUSTER)), replace=False)]
    near = np.argsort(-(x @ pivots.T), axis=1)[:, :2]
    united = np.full((n, 2 * DEGREE), -1, np.int32)
    far_links, random, medoids = np.full((n, 2 * LONG), -1, np.int32), np.random.default_rng(4), []
    for c in range(len(pivots)):
        own = np.flatnonzero((near == c).any(axis=1))
        for part in np.array_split(own, max(1, -(-len(own) // (4 * CLUSTER)))):
            if not len(part):
                continue
            y = x[part]
            medoids.append(part[np.argmax(y @ y.mean(axis=0))])
            like = y @ y.T
            np.fill_diagonal(like, -2)
            k = min(CANDIDATES, len(part) - 1)
            if k < 1:
                continue
            some = np.argpartition(-like, k - 1, axis=1)[:, :k]
            some = np.take_along_axis(some, np.argsort(-np.take_along_axis(like, some, 1), axis=1), 1)
            far = 1 - np.take_along_axis(like, some, 1)
            open_, rows = np.ones(some.shape, bool), np.arange(len(part))
            second = near[part, 0] != c
            far_links[part[:, None], second[:, None] * LONG + np.arange(LONG)] = part[random.integers(0, len(part), (len(part), LONG))]
            at = second * DEGREE
            for turn in range(min(DEGREE, k)):
                first = open_.argmax(axis=1)
                live = open_[rows, first]
                if not live.any():
                    break
                chosen = some[rows, first]
                united[part[live], at[live] + turn] = part[chosen[live]]
                between = 1 - like[chosen[:, None], some]
                open_ &= ALPHA * between > far
                open_[rows, first] = False
    return np.hstack([united, far_links, _adopted(united)]), np.unique(medoids)


def _adopted(graph: np.ndarray, times: int = 8) -> np.ndarray:
    """Reverse edges: each vector is listed by up to eight of its own neighbours that have room, so none is unreachable."""
    n = len(graph)
    back, filled, left = np.full((n, 2 * DEGREE), -1, np.int32), np.zeros(n, np.int64), np.full(n, times)
    for column in graph.T:
        child = np.flatnonzero((column >= 0) & (left > 0))
        child = child[np.argsort(column[child], kind="stable")]
        parent = column[child]
        slot = filled[parent] + np.arange(len(parent)) - np.searchsorted(parent, parent)
        fits = slot < 2 * DEGREE
        back[parent[fits], slot[fits]] = child[fits]
        filled += np.bincount(parent[fits], minlength=n)
        left[child[fits]] -= 1
    return back


def in_range(queries: np.ndarray, x: np.ndarray, graph: np.ndarray, medoids: np.ndarray, least: float,
             width: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of ``least`` or more that a range-expanding greedy search finds.

    The search follows the ``width`` best vectors at a time. It expands vectors down to a slightly lower cosine, since two vectors in range may only be joined through one beyond it.
    """
    wide = least - MARGIN
    n, every = len(queries), np.arange(len(queries))
    seen = np.zeros((n, len(x) + 1), bool)
    seen[:, -1] = True  # the padding
    seen[:, medoids] = True
    start = queries @ x[medoids].T
    order = np.argsort(-start, axis=1)[:, :width]
    beam, score = medoids[order], np.take_along_axis(start, order, 1)
    pad = width - beam.shape[1]
    beam = np.pad(beam, ((0, 0), (0, pad)), constant_values=-1)
    score = np.pad(score, ((0, 0), (0, pad)), constant_values=-9)
    done = beam < 0
    hits = [np.argwhere(start >= wide)]
    found_q, found_v = [hits[0][:, 0]], [medoids[hits[0][:, 1]]]
    while not done.all():
        at = np.where(done, -9, score).argmax(axis=1)
        live = ~done[every, at]
        q = every[live]
        done[q, at[live]] = True
        new = graph[beam[q, at[live]]]
        fresh = ~seen[q[:, None], new]
        like = np.where(fresh, np.einsum("qd,qkd->qk", queries[q], x[new]), -9)
        seen[q[:, None], new] = True
        near = np.argwhere(like >= wide)
        found_q.append(q[near[:, 0]])
        found_v.append(new[near[:, 0], near[:, 1]])
        ids, scores = np.hstack([beam[q], new]), np.hstack([score[q], like])
        flags = np.hstack([done[q], ~fresh])
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        beam[q], score[q], done[q] = (np.take_along_axis(v, top, 1) for v in (ids, scores, flags))
    q, v = np.concatenate(found_q), np.concatenate(found_v).astype(np.int64)
    keep = np.unique(q * len(x) + v)
    all_found, front = [keep], keep
    while len(front):  # neighbours of vectors in range, until none is new
        grown = []
        for part in np.array_split(front, -(-len(front) // 20_000)):
            q, v = part // len(x), part % len(x)
            new = graph[v]
            pick = np.argwhere(~seen[q[:, None], new])
            pq, pv = q[pick[:, 0]], new[pick[:, 0], pick[:, 1]].astype(np.int64)
            code = np.unique(pq * len(x) + pv)
            pq, pv = code // len(x), code % len(x)
            seen[pq, pv] = True
            grown.append(code[np.einsum("kd,kd->k", queries[pq], x[pv]) >= wide])
        front = np.unique(np.concatenate(grown))
        all_found.append(front)
    found = np.unique(np.concatenate(all_found))
    q, v = found // len(x), found % len(x)
    near = np.concatenate([np.einsum("kd,kd->k", queries[a], x[b]) >= least for a, b in zip(
        np.array_split(q, len(q) // 50_000 + 1), np.array_split(v, len(q) // 50_000 + 1))])
    return q[near], v[near]


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes as ``(a, b)``: each node to the smallest one it is connected with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b, low = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        np.minimum.at(new, low[a], least)
        np.minimum.at(new, low[b], least)
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == low).all():
            break
        low = new
    moved = low != np.arange(len(nodes))
    return nodes[moved], nodes[low[moved]]


def _centroids(vectors: DataFrame) -> dict[tuple, tuple[int, np.ndarray]]:
    """For each label and dimension the number of its first shard and its centroids.

    Fitted on at most 24 vectors for each of at most 4,096 shards, or one per label if
    there are more labels.
    """
    sizes = vectors.groupBy("label", "dim").count().orderBy("label", "dim").collect()
    total = sum(r["count"] for r in sizes)
    rows = max(SHARD_ROWS, -(-total // MOST_SHARDS))
    share = min(1.0, SAMPLE_PER_SHARD / rows)
    sample = vectors.where(F.pmod(F.xxhash64("row"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select(
        "label", "dim", "unit").orderBy("row").toPandas()
    groups = {k: np.stack(g["unit"]) for k, g in sample.groupby(["label", "dim"])} if len(sample) else {}
    out, first = {}, 0
    for r in sizes:
        x = groups.get((r.label, r.dim), np.eye(1, r.dim))
        k = min(-(-r["count"] // rows), len(x))
        centres = x[np.random.default_rng(1).choice(len(x), k, replace=False)]
        for _ in range(8):
            near = (x @ centres.T).argmax(axis=1)
            centres = np.stack([x[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
            centres = centres / np.maximum(np.sqrt((centres**2).sum(axis=1, keepdims=True)), 1e-12)
        out[r.label, r.dim] = first, centres
        first += k
    return out


def shards_in_reach(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit vector, and a matrix of the shards that it has to search.

    The border between two shards is a plane. Two vectors on different sides of it with a
    cosine of ``least`` are an angle apart that the plane divides, so one of them is
    within half of that angle from it. That one searches the other's shard, and no link is lost.
    """
    near = units @ centres.T
    home = near.argmax(axis=1)
    own, at = np.unique(home, return_inverse=True)
    square = (centres**2).sum(axis=1)
    apart = np.sqrt(np.maximum(square[own][:, None] + square - 2 * centres[own] @ centres.T, 0))
    half = np.sqrt((1 - max(least, -1.0)) / 2)  # sine of half the angle
    return home, near[np.arange(len(near)), home][:, None] - near <= half * apart[at] + 1e-7


def link_vectors(vectors: DataFrame, centroids: dict[tuple, tuple[int, np.ndarray]],
                 least: float, width: int = BEAM) -> tuple[DataFrame, DataFrame]:
    """``(row, n_links)`` and spanning ``(src, dst)`` links of ``(row, label, dim, unit)`` vectors."""

    def near(rows: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        home, reached = np.zeros(rows.num_rows, np.int64), [np.zeros(0, np.int64)] * rows.num_rows
        labels = list(zip(rows["label"].to_pylist(), rows["dim"].to_pylist()))
        for key in set(labels):
            at = np.array([i for i, k in enumerate(labels) if k == key])
            first, centres = centroids[key]
            for some in np.array_split(at, len(at) // 1000 + 1):
                if len(some):
                    own, within = shards_in_reach(_matrix(rows["unit"].take(pa.array(some))), centres, least)
                    home[some] = first + own
                    for i, shards in zip(some, within):
                        reached[i] = first + np.flatnonzero(shards)
        return home, reached

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, reached = near(batch)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(home), pa.array([r.tolist() for r in reached], pa.list_(pa.int64())), batch["unit"]],
                names=["row", "home", "reached", "unit"])

    placed = stored(vectors.mapInArrow(assigned, "row bigint, home bigint, reached array<bigint>, unit array<double>"), "placed")
    # One row per shard, of which there are at most 4,096 or one per label.
    parts = placed.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"))
    deal = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "row"), "parts").cast("int")
    every = lambda: F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    stored_side = placed.join(parts, "home").withColumn("part", deal(1)).select(
        F.col("home").alias("shard"), "part", every().alias("turn"), F.lit(True).alias("indexed"), "row", "home", "reached", "unit")
    asking = placed.withColumn("shard", F.explode("reached")).join(parts.withColumnRenamed("home", "shard"), "shard").withColumn(
        "turn", deal(2)).select("shard", every().alias("part"), "turn", F.lit(False).alias("indexed"), "row", "home", "reached", "unit")

    def searched(group: pa.Table) -> pa.Table:
        group = group.sort_by([("indexed", "ascending"), ("row", "ascending")]).combine_chunks()
        split = len(group) - int(np.count_nonzero(group["indexed"].to_numpy()))
        x = _matrix(group["unit"].combine_chunks())
        row, home = group["row"].to_numpy(), group["home"].to_numpy()
        asks, held, held_row = x[:split], x[split:], row[split:]
        pairs_a, pairs_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(held) and split:
            reached = [set(r) for r in group["reached"].slice(split).to_pylist()]
            small = held.astype(np.float32)
            graph, medoids = pruned_graph(small)
            for i in range(0, split, 512):
                q, v = in_range(asks[i:i + 512].astype(np.float32), small, graph, medoids, least - 1e-5, width)
                q = q + i
                exact = np.einsum("kd,kd->k", asks[q], held[v]) >= least
                q, v = q[exact], v[exact]
                # A pair that both vectors search for is reported by the one with the larger row number.
                mutual = np.array([home[a] in reached[b] for a, b in zip(q, v)], bool)
                report = np.where(mutual, row[q] > held_row[v], True)
                pairs_a.append(row[q][report])
                pairs_b.append(held_row[v][report])
        a, b = np.concatenate(pairs_a), np.concatenate(pairs_b)
        nodes, counts = np.unique(np.concatenate([a, b]), return_counts=True)
        src, dst = spanning(a, b)
        low = dict(zip(src.tolist(), dst.tolist()))
        return pa.table({"row": pa.array(nodes, pa.int64()), "n_links": pa.array(counts, pa.int64()),
                         "joined": pa.array([low.get(n, n) for n in nodes.tolist()], pa.int64())})

    found = stored(stored_side.unionByName(asking).groupBy("shard", "part", "turn").applyInArrow(
        searched, "row bigint, n_links bigint, joined bigint"), "vector-links")
    return (found.groupBy("row").agg(F.sum("n_links").alias("n_links")),
            found.where("row <> joined").select(F.col("row").alias("src"), F.col("joined").alias("dst")))


def audit_recall(vectors: DataFrame, counts: DataFrame, least: float, sample: int = AUDITED) -> float:
    """Average share of a vector's links that the search found, over those of ``sample`` vectors that have any.

    Every sampled vector is compared with all others of its label. All found links are
    verified, so their number alone tells how many are missing. Without any links it is 1.
    """
    chosen = vectors.orderBy(F.xxhash64("row"), "row").limit(sample).collect()
    found = {r["row"]: r.n_links for r in counts.where(F.col("row").isin([r["row"] for r in chosen])).collect()}
    groups: dict[tuple, list] = {}
    for r in chosen:
        groups.setdefault((r.label, r.dim), []).append(r)
    rows = {k: np.array([r["row"] for r in g]) for k, g in groups.items()}
    units = {k: np.array([r.unit for r in g]).T for k, g in groups.items()}

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {k: np.zeros(len(r), np.int64) for k, r in rows.items()}
        for batch in batches:
            places: dict[tuple, list[int]] = {}
            for i, k in enumerate(zip(batch["label"].to_pylist(), batch["dim"].to_pylist())):
                places.setdefault(k, []).append(i)
            for k in places.keys() & totals.keys():
                totals[k] += (_matrix(batch["unit"].take(pa.array(places[k]))) @ units[k] >= least).sum(axis=0)
        for k, n in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array(rows[k]), pa.array(n)], names=["row", "n"])

    true = vectors.select("label", "dim", "unit").mapInArrow(compared, "row bigint, n bigint").groupBy("row").agg(F.sum("n").alias("n"))
    shares = [min(1.0, found.get(r["row"], 0) / (r.n - 1)) for r in true.collect() if r.n > 1]  # each finds itself too
    return float(np.mean(shares)) if shares else 1.0


def near_duplicate_vectors(table: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", recall: float = 0.98) -> DataFrame:
    """``(key, n_links, component, kept)``, one row per input row.

    Vectors are compared only with others of the same label and length, and linked at
    a cosine of ``least`` or more. Rows with a null label, or a vector that is null, zero
    or holds null or non-finite components, have no links. ``component`` is the smallest
    key reachable by links. Repeated rows link with each other. Each vector searches
    every shard that a link of its own may lead to, which without any clusters in the
    data is a large part of them. The recall of the search is measured on a sample of
    vectors, and the search is repeated four times as wide while it is under ``recall``.
    """
    typed = F.col(vector).cast("array<double>")
    rows = stored(table.select(F.col(key).alias("key"), F.col(label).alias("label"), typed.alias("vector")).withColumn(
        "row", F.monotonically_increasing_id()), "vectors")

    def normalised(vectors: pa.Array) -> pa.Array:
        return pa.array([_unit(np.array([v.as_py()], float))[0].tolist() for v in vectors], pa.list_(pa.float64()))

    good = rows.where(F.col("label").isNotNull() & usable(F.col("vector")))
    vectors = stored(good.select("row", "label", F.size("vector").alias("dim"), F.arrow_udf(normalised, "array<double>")("vector").alias("unit")), "units")
    centroids, width = _centroids(vectors), BEAM
    counts, links = link_vectors(vectors, centroids, least, width)
    while width < PART_ROWS and audit_recall(vectors, counts, least) < recall:
        width *= 4
        counts, links = link_vectors(vectors, centroids, least, width)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(nodes, links).select(F.col("id").alias("row"), F.col("component").alias("group"))
    found = rows.select("row", "key").join(groups, "row", "left").join(counts, "row", "left").withColumn(
        "group", F.coalesce("group", "row"))
    found = stored(found, "vector-groups")
    smallest = found.groupBy("group").agg(F.min("key").alias("component"))
    return found.join(smallest, "group").select(
        "key", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component", F.col("key").eqNullSafe(F.col("component")).alias("kept"))
