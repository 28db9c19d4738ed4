"""Graph jobs against brute-force versions on small graphs with cycles and isolated nodes."""

from __future__ import annotations

import itertools
import random

import numpy as np

from scriptorium.operators.graph import connected_components, pagerank, reachability


def _graph(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "id string")
    e = spark.createDataFrame(edges or [("", "")], "src string, dst string")
    if not edges:
        e = e.limit(0)
    return n, e


def _random_graph(seed, n=40, m=45):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(n)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(m)]
    return nodes, edges


def test_components_match_union_find(spark):
    nodes, edges = _random_graph(1)
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    expected = {x: min(g) for g in groups.values() for x in g}
    got = {r.id: r.component for r in connected_components(*_graph(spark, nodes, edges)).collect()}
    assert got == expected


def test_components_with_a_dominant_hub(spark):
    leaves = [f"n{i:04d}" for i in range(1, 1500)]
    edges = [(x, "n0000") for x in leaves] + [("p1", "p2"), ("p2", "p3"), ("p3", leaves[7]), ("q2", "q1")]
    nodes = ["n0000", *leaves, "p1", "p2", "p3", "q1", "q2", "z"]
    got = {r.id: r.component for r in connected_components(*_graph(spark, nodes, edges)).collect()}
    assert got == {x: x if x == "z" else "q1" if x[0] == "q" else "n0000" for x in nodes}


def test_pagerank_matches_power_iteration(spark):
    nodes, edges = _random_graph(2, n=25, m=40)
    edges = sorted({(a, b) for a, b in edges if a != b})
    idx = {x: i for i, x in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.zeros(n)
        for a, b in edges:
            nxt[idx[b]] += r[idx[a]] / out[idx[a]]
        dangling = r[out == 0].sum()
        r = (1 - d) / n + d * (nxt + dangling / n)
    got = {row.id: row.rank for row in pagerank(*_graph(spark, nodes, edges)).collect()}
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in nodes:
        assert abs(got[x] - r[idx[x]]) < 1e-9


def test_reachability_with_cycles(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "d"), ("d", "d")]
    closure = set(edges)
    while True:
        more = {(a, d) for (a, b), (c, d) in itertools.product(closure, closure) if b == c} - closure
        if not more:
            break
        closure |= more
    _, e = _graph(spark, [], edges)
    assert {(r.src, r.dst) for r in reachability(e).collect()} == closure


def test_pagerank_leaves_out_edges_to_other_ids(spark):
    nodes, edges = ["a", "b", "c"], [("a", "b"), ("a", "c"), ("b", "a")]
    ranks = lambda more: {r.id: r.rank for r in pagerank(*_graph(spark, nodes, edges + more), damping=0.5, tol=1e-9).collect()}
    got, expected = ranks([("b", "elsewhere"), ("elsewhere", "c")]), ranks([])
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[x] - expected[x]) < 1e-8 for x in nodes)
