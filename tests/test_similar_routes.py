"""Routes with alike delay profiles against a comparison of all pairs, on made-up flights."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from skyledger.operators.similar_routes import alike_routes, delay_profiles


@pytest.mark.parametrize("block_routes", [4, 2048])
def test_most_alike_routes(spark, block_routes):
    rng = random.Random(12)
    flights = []
    for k in range(14):
        peak = rng.randrange(24)
        flights += [(1, f"r{k:02d}", hour, float(rng.random() < (0.6 if abs(hour - peak) < 4 else 0.1))) for hour in range(24) for _ in range(rng.randrange(5))]
    flights += [(month, f"copy{name[1:]}", hour, late) for month, name, hour, late in flights if name in ("r01", "r02")]
    flights += [(1, "even", hour, 1.0) for hour in range(24)] + [(1, "rare", 3, 1.0), (None, "r01", 3, 1.0), (1, "Unknown", 3, 1.0), (1, "r01", 24, 1.0), (1, "r01", None, 1.0)]
    table = spark.createDataFrame(flights, "Month long, Route string, ScheduledDepHour long, ArrDel15 double")
    got = defaultdict(list)
    for r in alike_routes(delay_profiles(table, min_route_volume=20), block_routes=block_routes).orderBy("Route", "rank").collect():
        got[r["Route"]].append((r["rank"], r["alike_route"], pytest.approx(r["similarity"])))

    profiles = {}
    for route in {f[1] for f in flights} - {"even", "rare", "Unknown"}:
        own = [f for f in flights if f[1] == route and f[0] and f[2] is not None and f[2] < 24]
        rate = sum(f[3] for f in own) / len(own)
        profiles[route] = [sum(f[3] - rate for f in own if f[2] == hour) for hour in range(24)]
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    want = {}
    for route, own in profiles.items():
        alike = sorted((-round(cosine(own, p), 10), name) for name, p in profiles.items() if name != route)[:5]
        want[route] = [(k + 1, name, -value) for k, (value, name) in enumerate(alike)]
    assert {k: v for k, v in want.items()} == dict(got)


def test_no_routes_at_all(spark):
    table = spark.createDataFrame([], "Month long, Route string, ScheduledDepHour long, ArrDel15 double")
    assert alike_routes(delay_profiles(table)).collect() == []
