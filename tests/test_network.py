"""Graph jobs against brute-force answers computed in plain Python on the same credits."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators.graph import _Layouts, connected_components, hops_from
from marquee.plans.network import collaboration_components, person_rank, separation_from
from marquee.sources.tables import read_table


@pytest.fixture(scope="module")
def credits(spark, data_root):
    import os
    return read_table(spark, os.path.join(data_root, "sf0.001"), "title_principals")


@pytest.fixture(scope="module")
def graph(credits):
    people_by_title = defaultdict(set)
    for r in credits.select("tconst", "nconst").collect():
        people_by_title[r["tconst"]].add(r["nconst"])
    neighbours = defaultdict(set)
    for people in people_by_title.values():
        for p in people:
            neighbours[p] |= people - {p}
    return people_by_title, neighbours


def test_components_match_union_find(credits, graph):
    _, neighbours = graph
    parent = {p: p for p in neighbours}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, ns in neighbours.items():
        for q in ns:
            a, b = find(p), find(q)
            if a != b:
                parent[max(a, b)] = min(a, b)
    smallest = defaultdict(lambda: None)
    for p in neighbours:
        root = find(p)
        smallest[root] = p if smallest[root] is None else min(smallest[root], p)
    want = {p: smallest[find(p)] for p in neighbours}
    got = {r["nconst"]: r["component"] for r in collaboration_components(credits).collect()}
    assert got == want


def test_separation_matches_breadth_first_search(credits, graph):
    _, neighbours = graph
    source = "nm00000007"
    want = {source: 0} if source in neighbours else {}
    queue = deque(want)
    while queue:
        p = queue.popleft()
        for q in neighbours[p]:
            if q not in want:
                want[q] = want[p] + 1
                queue.append(q)
    got = {r["nconst"]: r["hops"] for r in separation_from(credits, source).collect()}
    assert got == want
    assert separation_from(credits, "nm99999999").count() == 0


def test_rank_matches_dense_solution(credits, graph):
    people_by_title, neighbours = graph
    nodes = sorted(neighbours)
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for people in people_by_title.values():
        ids = [index[p] for p in people]
        for a in ids:
            for b in ids:
                if a != b:
                    w[a, b] += 1
    out_weight = w.sum(axis=0)
    transition = np.where(out_weight > 0, w / np.where(out_weight > 0, out_weight, 1), 1.0 / n)
    # rank = 0.15/N + 0.85 * transition @ rank, solved exactly
    rank = np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n))
    got = {r["nconst"]: r["rank"] for r in person_rank(credits).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[p] - rank[index[p]]) / rank[index[p]] for p in nodes)
    assert worst < 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_long_chain_is_one_component_and_fully_reached(spark, monkeypatch):
    """Forty people, each sharing one title with the next."""
    monkeypatch.setattr("marquee.operators.graph.HOPS_PER_PIECE", 3)
    edges = spark.createDataFrame([(f"t{i:02}", f"n{i + end:02}") for i in range(39) for end in (0, 1)], "tconst string, nconst string")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(f"n{i:02}", "n00") for i in range(40)}
    assert {tuple(r) for r in hops_from(edges.where("tconst < 't08'"), "n00").collect()} == {(f"n{i:02}", i) for i in range(9)}


@pytest.mark.parametrize("most_broadcast", [100_000, 0])
def test_edges_of_one_hot_person_are_spread_evenly(spark, monkeypatch, most_broadcast):
    """A host on each of 4,000 titles, every title with one guest of its own."""
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    monkeypatch.setattr("marquee.operators.graph.MOST_BROADCAST_KEYS", most_broadcast)
    edges = spark.range(4000).selectExpr("concat('t', id) AS tconst", "explode(array('host', concat('n', id))) AS nconst")
    layouts = _Layouts(edges, "tconst", "nconst", edges_per_partition=250)
    try:
        sizes = [r["count"] for r in layouts.by_node.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 8000 and max(sizes) < 4 * 250
        hosts = spark.createDataFrame([("host", 1)], "nconst string, x int")
        assert layouts.from_nodes(hosts).select("tconst").distinct().count() == layouts.from_nodes(hosts).count() == 4000
    finally:
        layouts.release()
    hops = hops_from(edges, "n7").groupBy("hops").count().collect()
    assert {tuple(r) for r in hops} == {(0, 1), (1, 1), (2, 3999)}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
