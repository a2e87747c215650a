"""Citation graph jobs against brute-force computations in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from tessera.plans import citations
from tests.tables import make_tables

# A small graph with a self-citation, a repeated row, a null cited value, a cycle and an isolated pair.
EDGES = [(10, 1), (10, 2), (11, 1), (11, 10), (12, 11), (12, 11), (13, 13), (14, None), (2, 11),
         (20, 21), (30, 10), (31, 30), (32, 31), (33, 32), (34, 33)]


@pytest.fixture(scope="module")
def graph_dir(spark):
    return make_tables(spark, {"citations": EDGES})


def test_rounds_do_not_move_the_edges(spark):
    from tessera.operators.graph import _Rounds
    rounds = _Rounds(spark)
    edges = rounds.bucketed(spark.range(1000).selectExpr("id % 50 AS src", "id AS dst"), "src")
    ranks = rounds.keep(spark.range(50).selectExpr("id AS src", "1.0 AS x"))
    plan = edges.hint("merge").join(ranks, "src")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" in plan
    rounds.forget()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("tessera_rounds")]


def _simple(edges):
    return sorted({(a, b) for a, b in edges if b is not None and a != b})


def _nodes(edges):
    return sorted({a for a, _ in edges} | {b for _, b in edges if b is not None})


def test_pagerank_matches_power_iteration(spark, graph_dir):
    nodes, edges = _nodes(EDGES), _simple(EDGES)
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in edges:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nr = np.full(n, (1 - 0.85) / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            nr[idx[b]] += 0.85 * r[idx[a]] / out[idx[a]]
        r = nr
    got = {row["patent"]: row["rank"] for row in citations.citation_pagerank(spark, graph_dir).collect()}
    assert sorted(got) == nodes
    for v in nodes:
        assert got[v] == pytest.approx(r[idx[v]], rel=1e-5)
    assert sum(got.values()) == pytest.approx(1.0)


def test_components_match_union_find(spark, graph_dir):
    parent = {v: v for v in _nodes(EDGES)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in _simple(EDGES):
        parent[find(a)] = find(b)
    groups = defaultdict(list)
    for v in parent:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["patent"]: (r["component"], r["n_patents"]) for r in citations.citation_components(spark, graph_dir).collect()}
    assert got == expected


def test_hop_distance_is_breadth_first(spark):
    folder = make_tables(spark, {"citations": [(2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (3, 1), (7, 7), (8, None)]})
    got = {r["patent"]: r["depth"] for r in citations.citation_hop_distance(spark, folder, target=1, max_depth=4).collect()}
    assert got == {2: 1, 3: 1, 4: 2, 5: 3, 6: 4}


def test_inversion_lists_are_sorted_and_explode_back(spark):
    folder = make_tables(spark, {"citations": [(2, 9), (1, 9), (2, 9), (3, None), (5, 5)]})
    got = {r["cited"]: list(r["citing_patents"]) for r in citations.citation_inversion(spark, folder).collect()}
    assert got == {9: [1, 2, 2], 5: [5]}
    hist = {r["n_citations"]: r["n_patents"] for r in citations.citation_histogram(spark, folder).collect()}
    assert hist == {3: 1, 1: 1}
    assert sum(k * v for k, v in hist.items()) == 4


def test_bfs_brute_force_on_sf001(spark, sf01, duck01):
    rows = duck01.execute("SELECT DISTINCT citing, cited FROM citations WHERE cited IS NOT NULL AND citing <> cited").fetchall()
    rev = defaultdict(list)
    for a, b in rows:
        rev[b].append(a)
    depth, queue = {3000100: 0}, deque([3000100])
    while queue:
        v = queue.popleft()
        if depth[v] == 4:
            continue
        for u in rev[v]:
            if u not in depth:
                depth[u] = depth[v] + 1
                queue.append(u)
    del depth[3000100]
    got = {r["patent"]: r["depth"] for r in citations.citation_hop_distance(spark, sf01).collect()}
    assert got == depth


def test_pagerank_ignores_patent_numbering(spark, graph_dir):
    relabel = {v: 1_000_003 * (i + 1) % 9_999_991 for i, v in enumerate(_nodes(EDGES))}
    moved = [(relabel[a], relabel[b] if b is not None else None) for a, b in EDGES]
    folder = make_tables(spark, {"citations": moved})
    base = {r["patent"]: r["rank"] for r in citations.citation_pagerank(spark, graph_dir).collect()}
    other = {r["patent"]: r["rank"] for r in citations.citation_pagerank(spark, folder).collect()}
    for v, r in base.items():
        assert other[relabel[v]] == pytest.approx(r, rel=1e-6)


def test_histogram_law_on_odd_rows(spark, odd, duck_odd):
    hist = citations.citation_histogram(spark, odd).collect()
    assert sum(r["n_citations"] * r["n_patents"] for r in hist) == \
        duck_odd.execute("SELECT count(*) FROM citations WHERE cited IS NOT NULL").fetchone()[0]


def test_components_on_odd_rows_match_union_find(spark, odd, duck_odd):
    rows = duck_odd.execute("SELECT citing, cited FROM citations").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        find(a)
        if b is not None:
            find(b)
            if a != b:
                parent[find(a)] = find(b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r["patent"]: (r["component"], r["n_patents"]) for r in citations.citation_components(spark, odd).collect()}
    assert got == expected
