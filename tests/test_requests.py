"""Stored requests answered together, and from sketches, against one selection at a time."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger.operators import reports, sketches
from skyledger.operators.selection import Selection

STATES = [f"S{k}" for k in range(40)]
REQUESTS = "request_id long, airlines array<string>, months array<long>, origin_states array<string>, dest_states array<string>, min_route_volume long"


@pytest.fixture(scope="module")
def flights(spark):
    """Made-up rollup input rows of two loads, with unreported delays and aircraft."""
    rng = random.Random(7)
    rows = [
        (rng.choice([1, 2, 3, None]), rng.choice("XYZ"), rng.choice(STATES), rng.choice(STATES), f"r{rng.randrange(9)}", float(rng.random() < 0.3),
         rng.choice([None, float(rng.randrange(-20, 200))]), 0.0, rng.randrange(24), rng.choice([None, f"N{rng.randrange(300)}"]), rng.choice("ab"))
        for _ in range(6000)
    ]
    schema = ("Month long, Reporting_Airline string, OriginState string, DestState string, Route string, ArrDel15 double, known_delay double, "
              "DepDelay double, ScheduledDepHour long, Tail_Number string, load string")
    return spark.createDataFrame(rows, schema).withColumn("ArrDelay", F.coalesce("known_delay", F.lit(0.0))).cache()


@pytest.fixture(scope="module")
def requests(spark):
    """Selections with every state ticked on both sides, with one list, with none, and with nothing to find."""
    lists = [
        (None, None, STATES, STATES), (["X"], [1, 3], STATES, STATES[:30]), (["Y", "Z", "ALL"], None, None, ["S1", "S2", None]), (None, [2], None, None),
        (None, None, None, None), ([], None, None, None), (["nobody"], None, None, None), (["X", "Y"], [1, 2, 3], STATES[5:], ["S7"]),
    ]
    return spark.createDataFrame([(k, *x, 5) for k, x in enumerate(lists)], REQUESTS)


def test_answers_from_stored_sketches(flights, requests, tmp_path):
    sketches.segment_sketches(flights, by=("load",)).write.partitionBy("load").parquet(str(tmp_path / "sketches"))
    stored = flights.sparkSession.read.parquet(str(tmp_path / "sketches"))
    got = {r["request_id"]: r for r in sketches.sketch_answers(stored, requests).collect()}
    assert len(got) == requests.count()
    for r in requests.collect():
        rows = flights.where("Month IS NOT NULL").where(Selection.of(*r[1:5]).predicate()).collect()
        delays, answer = [x["known_delay"] for x in rows if x["known_delay"] is not None], got[r["request_id"]]
        assert (answer["flights"], answer["known_delays"]) == (len(rows), len(delays))
        assert abs(answer["tails"] - (exact := len({x["Tail_Number"] for x in rows} - {None}))) <= 0.05 * exact
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = answer[name]
            assert v is None and not delays or sum(d < v for d in delays) <= (q + 0.02) * len(delays) and sum(d <= v for d in delays) >= (q - 0.02) * len(delays)
