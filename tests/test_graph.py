"""Edge betweenness against brute-force path enumeration on small graphs."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

EDGE_DDL = "region_id int, u struct<lon:double,lat:double>, v struct<lon:double,lat:double>, km double"


def brute_force(edges, weighted):
    """Sum over unordered pairs of 1/(number of shortest paths) for each edge on each shortest path."""
    adj = defaultdict(list)
    for (a, b, w) in edges:
        adj[a].append((b, w))
        adj[b].append((a, w))
    nodes = sorted(adj)
    score = defaultdict(float)

    def all_paths(s, t):
        # every simple path from s to t, with its length
        out = []

        def dfs(n, seen, path_edges, length):
            if n == t:
                out.append((length, list(path_edges)))
                return
            for m, w in adj[n]:
                if m not in seen:
                    seen.add(m)
                    path_edges.append(tuple(sorted((n, m))))
                    dfs(m, seen, path_edges, length + (w if weighted else 1))
                    path_edges.pop()
                    seen.remove(m)

        dfs(s, {s}, [], 0)
        return out

    for s, t in itertools.combinations(nodes, 2):
        paths = all_paths(s, t)
        if not paths:
            continue
        best = min(p[0] for p in paths)
        shortest = [p for p in paths if p[0] == best]
        for _, pe in shortest:
            for e in pe:
                score[e] += 1.0 / len(shortest)
    return score


def random_graph(seed, n, m):
    rnd = random.Random(seed)
    pts = [(float(i), float(rnd.randint(0, 3))) for i in range(n)]
    edges = {}
    while len(edges) < m:
        a, b = rnd.sample(range(n), 2)
        key = tuple(sorted((pts[a], pts[b])))
        edges[key] = rnd.choice([1, 2, 2, 3]) * 1e-6  # km, so that millimetre weights are 1..3
    return [(a, b, w) for (a, b), w in edges.items()]


def test_critical_shares_of_a_line(spark, monkeypatch):
    """Five nodes in a row: edge scores by length are 4, 6, 6, 4, so the 90th percentile is 6."""
    from fragility.plans import roads

    km = [1.0, 2.0, 3.0, 4.0]
    line = [(1, {"lon": float(i), "lat": 0.0}, {"lon": i + 1.0, "lat": 0.0}, k) for i, k in enumerate(km)]
    monkeypatch.setattr(roads, "_edges", lambda *_: spark.createDataFrame(line, EDGE_DDL))
    by_count = roads.critical_edge_share(spark, "").first()
    assert (by_count.edges, by_count.p90, by_count.share_pct) == (4, 6.0, 50.0)
    for job in (roads.critical_length_share, roads.critical_length_share_sampled):  # a small graph is sampled in whole
        by_length = job(spark, "").first()
        assert (by_length.edges, by_length.p90) == (4, 6.0)
        assert by_length.value_raw == pytest.approx(50.0) and by_length.value_norm == pytest.approx(0.5)
