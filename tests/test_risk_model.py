"""The delay-risk model beats the overall late rate on held-out flights it never saw."""

from __future__ import annotations

import datetime as dt
import math
import random

from skyledger.plans import jobs

ANALYSIS = (
    "row_id long, FlightDate date, Reporting_Airline string, Route string, Month double, "
    "DayOfWeek double, ScheduledDepHour int, ArrDel15 double"
)


def _rows(n=6000, seed=7):
    """Made-up flights: airline and hour drive the chance of arriving late."""
    rng = random.Random(seed)
    rate = {"AA": 0.6, "BB": 0.1, "CC": 0.3, None: 0.5}
    rows = []
    for i in range(n):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(366))
        airline = rng.choice(["AA", "BB", "CC", None])
        hour = rng.randrange(5, 24)
        p = min(0.95, rate[airline] + (0.2 if hour >= 18 else 0.0))
        route = rng.choice(["JFK-LAX", "ATL-ORD", "SFO-SEA", None])
        if day >= dt.date(2024, 12, 20) and i % 10 == 0:
            route = "NEW-ONE"  # a route never seen in training
        label = 1.0 if rng.random() < p else 0.0
        rows.append((i, day, airline, route, float(day.month), float(day.isoweekday()), hour, label))
    rows.append((n, None, "AA", "JFK-LAX", None, None, None, 1.0))
    rows.append((n + 1, dt.date(2024, 12, 1), "AA", "JFK-LAX", 12.0, 7.0, 9, None))
    return rows


def test_held_out_log_loss_beats_the_base_rate(spark, tmp_path):
    rows = _rows()
    analysis = spark.createDataFrame(rows, ANALYSIS)
    out = str(tmp_path / "model")
    predictions = jobs.run_risk_model(spark, analysis, out=out)
    metrics = spark.read.parquet(f"{out}/metrics").first()

    test = [r for r in rows if r[1] is not None and r[1] >= dt.date(2024, 11, 1) and r[7] is not None]
    train = [r for r in rows if not (r[1] is not None and r[1] >= dt.date(2024, 11, 1)) and r[7] is not None]
    base = sum(r[7] for r in train) / len(train)
    base_loss = -sum(r[7] * math.log(base) + (1 - r[7]) * math.log(1 - base) for r in test) / len(test)

    assert predictions.count() == len(test) == metrics.test_rows
    assert metrics.log_loss < base_loss - 0.03
    assert metrics.log_loss <= metrics.baseline_log_loss + 0.01
