"""Airport hub rank against a dense power iteration of the same random walk."""

from __future__ import annotations

from collections import Counter

import numpy as np

from skyledger.operators import network


def _brute_force(pairs, damping=0.85, iterations=500):
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None]
    nodes = sorted({a for a, _ in pairs} | {b for _, b in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    weights = Counter((a, b) for a, b in pairs if a != b)
    out = Counter()
    for (a, _), w in weights.items():
        out[a] += w
    matrix = np.zeros((n, n))
    for (a, b), w in weights.items():
        matrix[index[b], index[a]] = w / out[a]
    dangling = np.array([out[node] == 0 for node in nodes])
    score = np.full(n, 1.0 / n)
    for _ in range(iterations):
        score = (1 - damping) / n + damping * (matrix @ score + score[dangling].sum() / n)
    return dict(zip(nodes, score))


def test_hub_rank_matches_power_iteration(spark):
    pairs = [("ATL", "ORD")] * 5 + [("ORD", "ATL")] * 3 + [("ATL", "DEN")] * 2 + [("DEN", "SFO")]
    pairs += [("ORD", "SFO"), ("SFO", "SFO"), ("LAX", "ATL"), (None, "ATL"), ("ATL", None), ("JFK", "BOS")]
    df = spark.createDataFrame(pairs, "Origin string, Dest string")
    got = network.hub_rank(df).collect()
    expected = _brute_force(pairs)
    assert {r.airport for r in got} == set(expected)
    assert abs(sum(r.score for r in got) - 1.0) < 1e-9
    for r in got:
        assert abs(r.score - expected[r.airport]) < 1e-8
    by_rank = [r.airport for r in sorted(got, key=lambda r: r.rank)]
    assert by_rank == sorted(expected, key=lambda a: (-round(expected[a], 12), a))
