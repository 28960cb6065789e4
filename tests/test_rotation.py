"""Aircraft rotation per (tail, day) equals a plain walk over the legs, also for a crowded tail."""

from __future__ import annotations

import datetime as dt
import random

from skyledger.operators import analytics


def _walk(legs):
    """Expected row per (tail, day): legs in (time, row id) order, runs of delayed legs."""
    out = {}
    by_key = {}
    for leg in legs:
        by_key.setdefault((leg[0], leg[1]), []).append(leg)
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r[2], r[3]))
        run = longest = delayed = 0
        for r in rows:
            if r[6] == 1.0:
                run += 1
                delayed += 1
                longest = max(longest, run)
            else:
                run = 0
        late = sum(r[7] for r in rows if r[7] is not None)
        out[key] = (len(rows), delayed, rows[0][4], rows[-1][5], longest, float(late))
    return out


def test_rotation_matches_walk_with_crowded_tail(spark):
    rng = random.Random(7)
    day = dt.date(2024, 3, 1)
    legs = []
    row_id = 0
    # Made-up legs: one placeholder tail shared by many flights on one day (with
    # repeated scheduled times), and a few ordinary aircraft.
    for tail, count in [("N-PLACEHOLDER", 400), ("N101AA", 6), ("N202DL", 9)]:
        for _ in range(count):
            row_id += 1
            time = float(rng.choice(range(500, 2300, 25)))
            delay = rng.choice([0.0, 1.0, 1.0, None])
            late = rng.choice([None, 0.0, 12.0])
            legs.append((tail, day, time, row_id, f"A{rng.randint(0, 9)}", f"B{rng.randint(0, 9)}", delay, late))
    df = spark.createDataFrame(
        legs, "Tail_Number string, FlightDate date, CRSDepTime double, row_id long, Origin string, "
              "Dest string, ArrDel15 double, LateAircraftDelay double",
    )
    got = {
        (r.Tail_Number, r.FlightDate): (r.legs, r.delayed_legs, r.first_origin, r.last_dest,
                                       r.longest_delay_run, r.late_aircraft_minutes)
        for r in analytics.aircraft_daily_rotation(df).collect()
    }
    assert got == _walk(legs)
