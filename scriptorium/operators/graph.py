"""Graph algorithms over citation and update links, as iterated DataFrame joins.

Each round is a join and an aggregation; rounds are cut from their lineage
with ``checkpoint()`` into the session's checkpoint folder, so plans stay
small, lost executors recompute one round at most, and no state passes
through the driver except one convergence number per round.

- ``connected_components``: alternating large-star and small-star rounds
  (Kiveris et al., 2014), which converge in O(log^2 n) rounds and never
  grow the edge set.
- ``pagerank``: power iteration with dangling mass spread evenly, until the
  total change of the ranks falls below a tolerance.
- ``reachability``: semi-naive transitive closure; each round extends only
  the pairs found in the round before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptorium.operators.common import attach_totals
from scriptorium.session import checkpoint_root

# Most edges that connected components handle in one task instead of shuffling them.
ONE_TASK = 200_000


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without loops or repeats."""
    return edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    """Number of edges and the sum of their hashes, equal for equal sets of edges."""
    both = edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)")), F.lit(0))).first()
    return both[0], int(both[1])


def _large_star(edges: DataFrame, n_edges: int) -> DataFrame:
    """Links every larger neighbour of a node to the smallest one, from canonical edges.

    The smallest node of a giant component gathers most edges. Nodes on more than one
    in 500 edges, of which there are fewer than 1,000, are joined by broadcast, so
    their edges stay spread over the tasks.
    """
    m = _both_ways(edges).groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("degree")).select(
        "src", F.least("src", "m").alias("m"), "degree")
    up = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    if n_edges <= ONE_TASK:
        linked = up.join(m, "src")
    else:
        many = F.col("degree") > n_edges // 500
        hubs = F.broadcast(m.where(many))
        linked = up.join(hubs, "src").unionByName(up.join(hubs, "src", "left_anti").join(m.where(~many), "src"))
    return _canonical(linked.select(F.col("dst").alias("src"), F.col("m").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_ways(edges)
    lower = d.where(F.col("dst") < F.col("src"))
    m = lower.groupBy("src").agg(F.min("dst").alias("m"))
    to_min = lower.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    self_to_min = m.select("src", F.col("m").alias("dst"))
    return _canonical(to_min.unionByName(self_to_min))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(id, component)``: the smallest id connected to each node, direction ignored."""
    e = _cut(_canonical(edges))
    now = _fingerprint(e)
    for _ in range(max_rounds):
        # Edges in one partition need no shuffle, which would cost more than the round's work on few of them.
        e = e.coalesce(1) if now[0] <= ONE_TASK else e
        e, before = _cut(_small_star(_large_star(e, now[0]))), now
        now = _fingerprint(e)
        if now == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # Converged: every component is a star around its smallest node.
    low = _both_ways(e).groupBy("src").agg(F.min("dst").alias("m"))
    out = nodes.select("id").join(low.withColumnRenamed("src", "id"), "id", "left")
    return out.select("id", F.least(F.col("id"), F.coalesce(F.col("m"), F.col("id"))).alias("component"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 500, partitions: int | None = None) -> DataFrame:
    """``(id, rank)``, ranks summing to 1; dangling nodes spread their rank over all nodes.

    Nodes are numbered first, so that only numbers are shuffled. Edges to or from other ids are left out.
    Edges are cached, hash-partitioned by source. Unlike a checkpoint, the cache tells
    Spark how they are partitioned, so an iteration never moves them: it shuffles
    the ranks and the contributions, which are combined map-side by target. Each
    iteration ends with one aggregate giving the total change and the next
    dangling mass, the only values that reach the driver.
    """
    spark = nodes.sparkSession
    nodes = _cut(nodes.select("id", F.monotonically_increasing_id().alias("node")))
    n_nodes = nodes.count()
    if n_nodes == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = lambda end: nodes.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node"))
    e = edges.select("src", "dst").distinct().join(number("src"), "src").join(number("dst"), "dst").select(
        F.col("src_node").alias("src"), F.col("dst_node").alias("dst"))
    e = _cut(e).repartition(parts, "src").persist()
    try:
        out_deg = e.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("out"))
        ranks = _cut(nodes.join(out_deg, "node", "left").select(
            "node", F.coalesce(F.col("out"), F.lit(0)).alias("out"), F.lit(1.0 / n_nodes).alias("rank")))
        dangling = ranks.where(F.col("out") == 0).count() / n_nodes
        teleport = (1.0 - damping) / n_nodes
        for _ in range(max_iter):
            sending = ranks.where(F.col("out") > 0).select(F.col("node").alias("src"), (F.col("rank") / F.col("out")).alias("c"))
            incoming = e.join(sending, "src").groupBy(F.col("dst").alias("node")).agg(F.sum("c").alias("inflow"))
            rank = F.lit(teleport) + F.lit(damping) * (F.coalesce(F.col("inflow"), F.lit(0.0)) + F.lit(dangling / n_nodes))
            ranks = _cut(ranks.join(incoming, "node", "left").select(
                "node", "out", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")))
            stats = ranks.agg(
                F.sum("change").alias("delta"),
                F.coalesce(F.sum(F.when(F.col("out") == 0, F.col("rank"))), F.lit(0.0)).alias("dangling"),
            ).first()
            dangling = stats["dangling"]
            if stats["delta"] < tol:
                return nodes.join(ranks, "node").select("id", "rank")
    finally:
        e.unpersist()
    raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")


def reachability(edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a path of one or more edges."""
    e = _cut(edges.select("src", "dst").distinct())
    reach = e
    frontier = e
    for _ in range(max_rounds):
        ahead = frontier.select(F.col("src").alias("mid"), F.col("dst").alias("far"))
        step = e.join(ahead, e["dst"] == ahead["mid"]).select(
            e["src"].alias("src"), ahead["far"].alias("dst")).distinct()
        new = _cut(step.join(reach, ["src", "dst"], "left_anti"))
        if new.isEmpty():
            return reach
        reach = _cut(reach.unionByName(new))
        frontier = new
    raise RuntimeError("transitive closure did not converge")
