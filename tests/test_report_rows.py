"""Rows and columns of small reports, worked out by hand from a few flights."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyledger.functions import month_label
from skyledger.operators import analytics, clean, network, reports, store
from skyledger.operators.selection import Selection


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_taxi_times_has_a_row_per_airport_and_side(spark):
    flights = spark.createDataFrame(
        [("A", "B", 10.0, None), ("A", "B", 20.0, None), (None, "A", 5.0, 7.0)], "Origin string, Dest string, TaxiOut double, TaxiIn double"
    )
    got = analytics.taxi_times(flights)
    assert got.columns == ["airport", "side", "flights", "timed", "avg_minutes", "max_minutes"]
    assert sorted(rows(got)) == [("A", "in", 1, 1, 7.0, 7.0), ("A", "out", 2, 2, 15.0, 20.0), ("B", "in", 2, 0, None, None)]


def test_weekend_and_weekly_delay_rates(spark):
    day = dt.date
    flights = spark.createDataFrame(
        [("X", 1, 1.0, 30.0, day(2023, 12, 31)), ("X", 0, None, None, day(2024, 1, 1)), ("X", 0, 1.0, 20.0, day(2024, 1, 7)), (None, 0, 0.0, -4.0, None)],
        "Reporting_Airline string, IsWeekend long, ArrDel15 double, ArrDelay double, FlightDate date",
    )
    weekend = analytics.weekend_delay_rate(flights)
    assert weekend.columns == ["Reporting_Airline", "IsWeekend", "flights", "delayed_flights", "delay_rate"]
    assert sorted(rows(weekend)) == [("Unknown", 0, 1, 0.0, 0.0), ("X", 0, 2, 1.0, 0.5), ("X", 1, 1, 1.0, 1.0)]
    weekly = analytics.weekly_delay_trend(flights)
    assert weekly.columns == ["Reporting_Airline", "week_start", "flights", "delay_rate", "avg_arr_delay"]
    assert sorted(rows(weekly)) == [("X", day(2023, 12, 25), 1, 1.0, 30.0), ("X", day(2024, 1, 1), 2, 0.5, 10.0)]


def test_store_audit_names_each_problem_once(spark):
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    listing = spark.createDataFrame(
        [(1, "d", "s", "source", 9, late), (2, "d", "s", "source", 9, late), (3, "d", "r", "route", 1, early), (4, "d", "h", "hour", 1, late),
         (5, "d", "m", "month", 1, late), (6, "d", "x", "notes", 1, early), (7, "e", "t", "state", 1, early)],
        "file_id long, dataset string, path string, role string, size_bytes long, modified_at timestamp",
    )
    got = store.store_listing_audit(listing)
    assert got.columns == ["dataset", "issue", "role", "file_id", "path"]
    assert set(rows(got)) == {
        ("d", "duplicate", "source", 2, "s"), ("d", "stale_rollup", "route", 3, "r"), ("d", "unknown_role", "notes", 6, "x"),
        ("d", "missing_rollup", "state", None, None), ("e", "no_source", None, None, None),
        *(("e", "missing_rollup", role, None, None) for role in ("route", "hour", "month")),
    }
    assert got.count() == 8


def test_display_order_and_state_months(spark):
    top = spark.createDataFrame([(1, "A-B", 10, 0.9), (2, "C-D", 30, 0.5), (3, "E-F", 20, 0.5)], "rank long, Route string, flights long, delay_rate double")
    assert rows(reports.with_display_order(top)) == [(1, 2, "C-D", 30, 0.5), (2, 3, "E-F", 20, 0.5), (3, 1, "A-B", 10, 0.9)]
    states = spark.createDataFrame([(1, "NY", 2, 10.0), (1, "NY", 3, 5.0)], "Month long, OriginState string, flights long, dep_delay_total double")
    got = reports.state_profile_per_month(states)
    assert got.columns == ["Month", "OriginState", "flights", "dep_delay_total", "avg_dep_delay"]
    assert rows(got) == [(1, "NY", 5, 15.0, 3.0)]


def test_month_label_is_null_outside_the_year(spark):
    months = spark.createDataFrame([(1,), (12,), (0,), (13,), (3_000_000_000,), (None,)], "m long")
    assert rows(months.select(month_label("m"))) == [("Jan",), ("Dec",), (None,), (None,), (None,), (None,)]


def test_selection_takes_one_bare_value():
    assert Selection(airlines="AA").airlines == ("AA",)
    assert Selection(airlines="ALL", months=3) == Selection.of(months=[3])


def test_unsettled_rank_is_an_error(spark):
    flights = spark.createDataFrame([("A", "B"), ("B", "A"), ("B", "C")], "Origin string, Dest string")
    with pytest.raises(RuntimeError, match="did not settle"):
        network.hub_rank(flights, max_iterations=1)


def test_cleaning_shuffles_once(spark, data_root):
    cleaned = clean.clean_flights(spark.read.parquet(f"{data_root}/sf0.001/ontime_raw.parquet"))
    plan = cleaned._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange") == 1
