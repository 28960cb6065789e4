"""Approximate summaries against exact answers on small built rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from skyledger.operators import sketches

ANALYSIS = "Reporting_Airline string, Month double, ArrDelay double"


def _analysis_rows():
    rows = []
    for i in range(300):
        rows.append(("AA", 1.0, float((i * 37) % 211 - 30)))
        rows.append(("BB", 2.0, float((i * 11) % 97)))
    rows += [
        (None, 1.0, 5.0),      # unknown airline is its own group
        (None, 1.0, -3.0),
        ("AA", None, 100.0),   # no month: left out
        ("AA", 1.0, None),     # no delay: left out
        ("CC", 3.0, 7.0),      # a group of one
    ]
    return rows


def _exact_quantile(values, p):
    ordered = sorted(values)
    return ordered[max(0, math.ceil(p * len(ordered)) - 1)]


def test_delay_quantiles_match_exact_ranks_on_small_groups(spark):
    rows = _analysis_rows()
    got = sketches.delay_quantiles(spark.createDataFrame(rows, ANALYSIS)).collect()
    groups = defaultdict(list)
    for airline, month, delay in rows:
        if month is not None and delay is not None:
            groups[(airline or "Unknown", int(month))].append(delay)
    assert {(r.Reporting_Airline, r.Month) for r in got} == set(groups)
    for r in got:
        values = groups[(r.Reporting_Airline, r.Month)]
        assert r.flights == len(values)
        assert r.p50 == _exact_quantile(values, 0.5)
        assert r.p90 == _exact_quantile(values, 0.9)
        assert r.p99 == _exact_quantile(values, 0.99)


def test_distinct_tails_close_to_exact(spark):
    rows = [("AA", 1.0, f"N{i % 250}") for i in range(2000)]
    rows += [("AA", 2.0, f"N{i}") for i in range(40)]
    rows += [(None, 1.0, "N1"), ("AA", 1.0, None), ("BB", None, "N2"), ("BB", 1.0, "N2"), ("BB", 1.0, "N2")]
    df = spark.createDataFrame(rows, "Reporting_Airline string, Month double, Tail_Number string")
    got = {(r.Reporting_Airline, r.Month): r for r in sketches.distinct_tails_approx(df).collect()}
    exact = defaultdict(set)
    flights = Counter()
    for airline, month, tail in rows:
        if month is not None and tail is not None:
            exact[(airline or "Unknown", int(month))].add(tail)
            flights[(airline or "Unknown", int(month))] += 1
    assert set(got) == set(exact)
    for key, tails in exact.items():
        assert got[key].flights == flights[key]
        assert abs(got[key].tails - len(tails)) <= max(1, 0.05 * len(tails))


def test_heavy_routes_are_exactly_the_routes_over_the_share(spark):
    routes = ["A-B"] * 500 + ["B-C"] * 30 + ["C-D"] * 9 + [f"X-{i}" for i in range(461)] + [None] * 10
    df = spark.createDataFrame([(r,) for r in routes], "Route string")
    got = {r.Route: (r.flights_est, r.share) for r in sketches.heavy_routes(df).collect()}
    counts = Counter(routes)
    total = len(routes)
    expected = {k: v for k, v in counts.items() if v >= 0.01 * total}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k][0] == v
        assert math.isclose(got[k][1], v / total)
