"""Delay origins, disruptions, level shifts, trips and filter sets against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from skyledger.operators import disruptions, journeys, usage
from skyledger.operators.ordered import deal_ranges, latest, numbered

DAY = dt.date(2024, 1, 1)
later = lambda days: DAY + dt.timedelta(days)


@pytest.fixture
def many_ranges(spark):
    """Small test tables stay in several ranges instead of being put together."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_delays_lead_back_to_their_first_flight(spark, many_ranges):
    rng = random.Random(6)
    value = lambda *values: rng.choice(values)
    # One placeholder tail number holds most legs.
    legs = [
        (k, value("N1", "N2", "UNKNOW", "UNKNOW", "UNKNOW", None), later(rng.randrange(40)), value(None, 800.0, 900.0, 1000.0), f"r{k}",
         value(None, -3.0, 0.0, 20.0, 30.0, 50.0), value(None, 0.0, 5.0, 9.0, 9.0))
        for k in range(900)
    ]
    schema = "row_id long, Tail_Number string, FlightDate date, CRSDepTime double, Route string, ArrDelay double, LateAircraftDelay double"
    got = {tuple(r) for r in disruptions.delay_origins(spark.createDataFrame(legs, schema).repartition(6)).collect()}
    want = set()
    for tail in {leg[1] for leg in legs} - {None}:
        own = sorted((leg for leg in legs if leg[1] == tail), key=lambda x: (x[2], x[3] is not None, x[3] or 0, x[0]))
        inherits = [k > 0 and (leg[6] or 0) > 0 and (own[k - 1][5] or 0) > 0 for k, leg in enumerate(own)]
        for k, leg in enumerate(own):
            if (leg[6] or 0) > 0:
                origin = next(j for j in range(k, -1, -1) if not inherits[j])
                want.add((leg[0], own[origin][0], own[origin][4], k - origin, leg[6]))
    assert got == want and max(w[3] for w in want) > 2


def test_looking_back_across_ranges(spark, many_ranges):
    rows = [(g, k, k if k % 7 == 0 else None) for g in ("a", None) for k in range(200)]
    dealt = deal_ranges(spark.createDataFrame(rows, "g string, k long, v long").repartition(3), ["g"], ["k"])
    assert dealt.select("_range").distinct().count() > 2
    found = latest(numbered(dealt, ["k"], "n"), ["k"], dealt["v"], "last")
    found = latest(found, ["k"], dealt["v"], "before", before=True)
    assert {(r.g, r.k): (r.n, r.last, r.before) for r in found.collect()} == {
        (g, k): (k + 1, k // 7 * 7, (k - 1) // 7 * 7 if k else None) for g, k, _ in rows
    }


def test_episodes_and_recovery(spark):
    flight = lambda day, hour, status="analysis", delay=0.0, origin="A": (origin, later(day), hour, status, delay)
    bad = lambda day, hour, origin="A": [flight(day, hour, "cancelled", None, origin), flight(day, hour, delay=15.0, origin=origin)]
    rows = [*bad(0, 10), *bad(0, 13), flight(0, 11), *bad(0, 17), *bad(0, 23), *bad(1, 2), *bad(1, 6), flight(1, 8), flight(0, 25), flight(0, 24)]
    rows += [*bad(0, 5, "B"), flight(0, 5, origin="B"), flight(0, 5, origin="B"), flight(0, 5, origin="B"), *bad(3, 24, "B"), flight(3, 1, origin="B"), flight(0, None)]
    table = spark.createDataFrame(rows, "Origin string, FlightDate date, ScheduledDepHour long, status string, DepDelay double")
    hours = disruptions.departure_hours(table)
    assert sorted(map(tuple, disruptions.disruption_episodes(hours).collect())) == [
        ("A", later(0), 10, later(0), 13, 4, 2, 4, 2), ("A", later(0), 17, later(0), 17, 1, 1, 2, 1),
        ("A", later(0), 23, later(1), 2, 4, 2, 4, 2), ("A", later(1), 6, later(1), 6, 1, 1, 2, 1), ("B", later(3), 0, later(3), 0, 1, 1, 2, 1),
    ]
    # Lengths of A: 1 (10 to 11) and 6 (2 to 8) recovered; 13 to 23 is open after 10 hours.
    assert sorted(map(tuple, disruptions.recovery_times(hours).collect())) == [("A", 1, 3, 1, pytest.approx(2 / 3)), ("A", 6, 2, 1, pytest.approx(1 / 3)), ("B", 1, 1, 1, 0.0)]


def division_cost(days, cuts, penalty):
    every = [x for day in days for x in day]
    squares = lambda xs: sum((x - sum(xs) / len(xs)) ** 2 for x in xs)
    bounds = [0, *cuts, len(days)]
    parts = sum(squares([x for day in days[a:b] for x in day]) for a, b in zip(bounds, bounds[1:]))
    return parts + len(cuts) * penalty * squares(every) / len(every) * math.log(len(every))


def test_cheapest_division_of_all(spark):
    rng = random.Random(9)
    for _ in range(60):
        level, days = 0.1, []
        for _ in range(rng.randint(1, 8)):
            level = rng.choice([level, level, 0.1, 0.9])
            days.append([float(rng.random() < level) for _ in range(rng.randint(1, 6))])
        penalty = rng.choice([0.5, 1.0, 3.0])
        every = [c for k in range(len(days)) for c in itertools.combinations(range(1, len(days)), k)]
        best = min(division_cost(days, c, penalty) for c in every)
        want = min((c for c in every if division_cost(days, c, penalty) <= best + 1e-9), key=lambda c: (len(c), c))
        sums = [np.array([float(f(day)) for day in days]) for f in (len, sum, lambda d: sum(x * x for x in d))]
        assert tuple(disruptions.cheapest_cuts(*sums, penalty)) == want


def test_level_shift_of_a_route(spark):
    flights = [("A-B", later(d), None if d < 30 else 1.0) for d in range(60) for _ in range(2)] + [("C-D", later(1), 1.0), (None, DAY, 1.0)]
    table = spark.createDataFrame(flights, "Route string, FlightDate date, ArrDel15 double")
    assert list(map(tuple, disruptions.delay_level_shifts(table).collect())) == [("A-B", later(30), 0.0, 1.0, 60, 60)]
    assert disruptions.delay_level_shifts(table.where("false")).collect() == []


def test_earliest_trips(spark):
    rng = random.Random(3)
    clock = lambda minutes: float(minutes // 60 * 100 + minutes % 60)
    flights = []
    for _ in range(400):
        dep = rng.randrange(300, 1300)
        flights.append((later(rng.randrange(3)), rng.choice("ABCDEFG"), rng.choice("ABCDEFG"), dep, dep + rng.randrange(20, 130)))
    rows = [(d, o, t, clock(dep), clock(arr)) for d, o, t, dep, arr in flights] + [(DAY, "A", "Z", 2300.0, 100.0), (DAY, "A", "Y", 860.0, 1000.0), (None, "A", "Y", 800.0, 900.0)]
    table = journeys.timetable(spark.createDataFrame(rows, "FlightDate date, Origin string, Dest string, CRSDepTime double, CRSArrTime double"))
    best = {}
    trips = [(d, t, arr, 0) for d, o, t, dep, arr in flights if o == "A"]
    for _ in range(3):
        for d, at, arr, changes in trips:
            if at != "A":
                best[d, at] = min(best.get((d, at), (9999, 9)), (arr, changes))
        trips = {(d, t, arr, c + 1) for day, at, landed, c in trips for d, o, t, dep, arr in flights if (d, o) == (day, at) and dep >= landed + 45}
    got = {(r.FlightDate, r.airport): (r.arrival, r.changes) for r in journeys.earliest_arrivals(table, "A").collect()}
    assert got == {k: (clock(arr), changes) for k, (arr, changes) in best.items()}
    most = Counter(o for _, o, *_ in flights)
    assert journeys.busiest_origin(table) == min(most, key=lambda o: (-most[o], o))


def test_filter_sets(spark):
    rng = random.Random(5)
    some = lambda values: rng.choice([None, [], ["ALL"] if isinstance(values[0], str) else [None], rng.sample(values, rng.randint(1, 3))])
    rows = [(k, some(["X", "Y", "ZZ"]), some([1, 2, 13]), some(["TX", "NY", "CA"]), some(["TX", "ny", "CA"]), 500) for k in range(120)]
    table = spark.createDataFrame(rows, "request_id long, airlines array<string>, months array<long>, origin_states array<string>, dest_states array<string>, min_route_volume long")
    names, sets = ["airlines", "months", "origin_states", "dest_states"], Counter()
    for r in rows:
        values = sorted(f"{name}={v}" for name, vs in zip(names, r[1:5]) for v in vs or [] if v not in (None, "ALL"))
        sets.update(c for n in range(1, len(values) + 1) for c in itertools.combinations(values, n))
    want = {
        c: (n, pytest.approx(n / 120), pytest.approx(n / 120 / math.prod(sets[v,] / 120 for v in c))) for c, n in sets.items() if n >= 6 and len(c) > 1
    }
    got = usage.filters_used_together(table, min_share=0.05).collect()
    assert {tuple(r.filters): (r.requests, r.share, r.lift) for r in got} == want and len(got) == len(want)
    assert usage.filters_used_together(table.where("false")).collect() == []
