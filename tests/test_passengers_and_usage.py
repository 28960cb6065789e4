"""Passenger, correction and usage reports, and the refreshed store, on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from skyledger.operators import analytics, journeys, rollups, usage
from skyledger.plans import jobs, rollup_store
from skyledger.schema import REQUIRED_FOR_CLEAN, REQUIRED_FOR_ROLLUP

DAY = dt.date(2024, 1, 1)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_connections_within_the_layover(spark):
    flights = spark.createDataFrame(
        [("X", DAY, "A", "H", 800.0, 1000.0, None, 40.0), ("X", DAY, "H", "B", 1045.0, 1200.0, 0.0, 0.0), ("X", DAY, "H", "C", 1300.0, 1400.0, None, None),
         ("X", DAY, "H", "A", 1100.0, 1200.0, 0.0, 0.0), ("X", DAY, "H", "D", 1301.0, 1400.0, 0.0, 0.0), ("Y", DAY, "H", "B", 1100.0, 1260.0, 0.0, 0.0)],
        "Reporting_Airline string, FlightDate date, Origin string, Dest string, CRSDepTime double, CRSArrTime double, DepDelay double, ArrDelay double",
    )
    assert rows(journeys.missed_connections(flights)) == [("X", "H", 2, 1, 0.5)]


def test_seats_of_the_cabin_in_use(spark):
    flights = spark.createDataFrame(
        [("R", "T", DAY, 1.0, 20.0), ("R", "T", dt.date(2024, 2, 1), 0.0, -5.0), ("R", None, DAY, 1.0, 9.0)],
        "Route string, Tail_Number string, FlightDate date, ArrDel15 double, ArrDelay double",
    )
    cabins = spark.createDataFrame(
        [(1, "T", 100, DAY), (2, "T", 50, DAY), (3, "T", 150, dt.date(2024, 2, 1))], "record_id long, tail_number string, seats long, valid_from date"
    )
    assert rows(journeys.seat_weighted_delays(flights, cabins)) == [("R", 3, 2, 200, 50.0, 0.25, 1.25)]


def test_airlines_against_what_all_together_do(spark):
    hours = spark.createDataFrame(
        [("X", 1, "NY", 8, 10, 4.0), ("Y", 1, "NY", 8, 10, 0.0), ("Y", 2, "NY", 8, 5, 0.0)],
        "Reporting_Airline string, Month long, OriginState string, ScheduledDepHour long, flights long, delayed_flights double",
    )
    assert rows(analytics.airline_adjusted_delays(hours)) == [("X", 10, 4.0, 2.0, 2.0), ("Y", 15, 0.0, 2.0, 0.0)]


def test_waits_and_repeats_of_answers(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    requests = spark.createDataFrame([(1, at(0)), (2, at(5)), (3, at(0))], "request_id long, requested_at timestamp")
    answers = spark.createDataFrame(
        [(1, 1, 7, at(2)), (2, 1, 7, at(3)), (3, 1, 8, at(9)), (4, 2, 8, at(4)), (5, 99, 9, at(1))],
        "answer_id long, request_id long, batch_id long, answered_at timestamp",
    )
    got = {r[0]: tuple(r)[1:] for r in usage.request_answer_latency(requests, answers).collect()}
    assert got == {7: (1, 1, 2.0, 2.0), 8: (1, 1, -1.0, -1.0), None: (1, 0, None, None)}


def test_store_is_rebuilt_only_when_needed(spark, tmp_path):
    source, store = str(tmp_path / "flights"), str(tmp_path / "store")
    flight = "1.0D AS Month, 'AA' AS Reporting_Airline, 'NY' AS OriginState, 'TX' AS DestState, 'A-B' AS Route, 1.0D AS ArrDel15, 20.0D AS ArrDelay, 5.0D AS DepDelay, 8L AS ScheduledDepHour"
    spark.sql(f"SELECT {flight}").write.parquet(source)
    assert [rollup_store.refresh_rollups(spark, source, store)[0] for _ in range(2)] == ["rebuild", "reuse"]
    spark.sql(f"SELECT {flight}").write.mode("append").parquet(source)
    action, stacked = rollup_store.refresh_rollups(spark, source, store)
    assert action == "rebuild" and {r["flights"] for r in stacked.collect()} == {2}
    # A build that stopped before its manifest is not read.
    build = rollup_store.latest_build(spark, store)[0]
    (tmp_path / "store" / build.rsplit("/", 1)[1] / "manifest").rename(tmp_path / "unfinished")
    assert rollup_store.refresh_rollups(spark, source, store)[0] == "rebuild"
    # Fewer files, and one with an old date, are changes too.
    first = sorted((tmp_path / "flights").glob("part-*"))[0]
    (tmp_path / "kept").write_bytes(first.read_bytes())
    first.rename(tmp_path / "gone")
    assert rollup_store.refresh_rollups(spark, source, store)[0] == "rebuild"
    old = tmp_path / "flights" / "part-old.parquet"
    (tmp_path / "kept").rename(old)
    os.utime(old, (1, 1))
    assert [rollup_store.refresh_rollups(spark, source, store)[0] for _ in range(2)] == ["rebuild", "reuse"]


FIELDS = [*REQUIRED_FOR_CLEAN, *REQUIRED_FOR_ROLLUP]


def extract(name, flights, drop=()):
    """Lines of a made-up extract file; ``flights`` hold the fields that are not the same for all."""
    usual = {"FlightDate": "2025-01-05", "Reporting_Airline": "AA", "Origin": "JFK", "Dest": "LAX", "OriginState": "NY", "DestState": "CA", "Month": "1",
             "DayOfWeek": "7", "CRSDepTime": "0800", "CRSArrTime": "1100", "ArrDel15": "0", "ArrDelay": "0", "DepDelay": "0", "Cancelled": "0", "Diverted": "0"}
    fields = [f for f in FIELDS if f not in drop]
    return [(name, k + 1, ",".join(line)) for k, line in enumerate([fields, *[[{**usual, **flight}.get(f, "") for f in fields] for flight in flights]])]


def test_a_delivery_becomes_a_report(spark, tmp_path):
    flight = lambda number, **fields: {"Flight_Number_Reporting_Airline": str(number), **fields}
    late = {"ArrDel15": "1", "ArrDelay": "30"}
    lines = [
        *extract("d/a.csv", [flight(1), flight(2, **late), flight(3, Cancelled="1"), flight(1, **late)]),
        *extract("d/b.csv", [flight(4, Origin="LAX", Dest="JFK", CRSDepTime="2400")]),
        *extract("d/c.csv", [flight(5)], drop=("DayOfWeek",)), *extract("d/Merged.csv", [flight(6)]),
    ]
    report = jobs.report_delivery(spark, spark.createDataFrame(lines, "file_name string, line_no long, line string"), str(tmp_path), min_route_volume=1)
    got = {(r["result"], r["Route"], r["ScheduledDepHour"], r["Month"], r["OriginState"]): r["flights"] for r in report.collect()}
    assert got == {
        ("route", "JFK-LAX", None, None, None): 2, ("route", "LAX-JFK", None, None, None): 1, ("hour", None, 8, None, None): 2,
        ("hour", None, 0, None, None): 1, ("month", None, None, 1, None): 3, ("state", None, None, None, "NY"): 3,
    }
    refused = {r["file_name"]: r["decision"] for r in spark.read.parquet(f"{tmp_path}/refused").collect()}
    assert refused == {"d/c.csv": "reject", "d/Merged.csv": "skip"}


def test_only_touched_months_are_rebuilt(spark, tmp_path):
    flights, store = str(tmp_path / "flights"), str(tmp_path / "rollups")
    flight = lambda month, load: (float(month), "AA", "NY", "TX", "A-B", 1.0, 20.0, 5.0, 8, "analysis", load)
    schema = ("Month double, Reporting_Airline string, OriginState string, DestState string, Route string, ArrDel15 double, ArrDelay double, "
              "DepDelay double, ScheduledDepHour long, status string, load string")
    table = spark.createDataFrame([flight(1, "base"), flight(2, "base"), flight(2, "new"), flight(3, "new")], schema)
    table.write.partitionBy("load").parquet(flights)
    rollup_store.write_months(rollups.build_rollups(rollups.rollup_input(table.where("load = 'base'"))), store)
    assert rows(rollup_store.refresh_months(spark, flights, "new", store)) == [(2,), (3,)]
    key = lambda df: sorted(map(repr, df.select(*rollups.STACKED_COLUMNS).collect()))
    assert key(rollup_store.read_months(spark, store)) == key(rollups.build_rollups(rollups.rollup_input(table)))
