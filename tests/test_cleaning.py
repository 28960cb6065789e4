"""Typing of raw fields, and what the shuffle of the cleaning job carries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import to_flight_date, to_number
from skyledger.operators import clean
from skyledger.schema import NUMERIC_COLUMNS


def _typed(spark, texts, typing):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in rows.select("i", typing("t")).orderBy("i").collect()]


def test_numbers_are_plain_decimals(spark):
    texts = ["0830", " 1.50 ", "-2e3", ".5", "7\n", "", None, "1d", "0x1p3", "Infinity", "NaN", "1_000", "--", "\x005", "08:30", "5 "]
    assert _typed(spark, texts, to_number) == [830, 1.5, -2000, 0.5, 7] + [None] * 11


def test_dates_of_both_spellings(spark):
    day = dt.date(2024, 2, 9)
    texts = ["2024-02-09", "2/9/2024", "02/09/2024 12:00:00 AM", "2024-2-9", "2024-02-30", "2/30/2024", "2024-02-09\n", " 2024-02-09", "0000-01-01", "13/1/2024", None]
    assert _typed(spark, texts, to_flight_date) == [day] * 3 + [None] * 8


def test_repeats_are_dropped_among_typed_rows(spark):
    """Numbers go through the shuffle as numbers, not as their longer text."""
    columns = [c for c in NUMERIC_COLUMNS if c not in clean.ALL_DROPPED]
    texts = ["FlightDate", "Reporting_Airline", "Origin", "Dest", *clean.REQUIRED_FOR_CLEAN]
    names = list(dict.fromkeys([*columns, *texts]))
    raw = spark.range(2).select(F.col("id").alias("row_id"), *[F.lit("1").alias(c) for c in names])
    cleaned = clean.clean_flights(raw)
    window = cleaned._jdf.queryExecution().optimizedPlan().toString().split("Window [", 1)
    assert "try_cast" not in window[0].lower() and " as double" not in window[0].lower()
    assert [r["row_id"] for r in cleaned.collect()] == [0]


def test_whole_rows_are_not_sorted_before_the_shuffle(spark):
    """A flight with very many copies is cut to its first row before the shuffle, and the result is that of the plain way."""
    key = "FlightDate string, Reporting_Airline string, Flight_Number_Reporting_Airline double, Origin string, Dest string, CRSDepTime double"
    flights = [("2024-01-01", "AA", 1.0, "JFK", "LAX", 900.0), (None,) * 6, ("2024-01-01", None, 1.0, "JFK", "LAX", None)]
    rows = [(i, "analysis" if i % 5 else "cancelled", *flights[i % 3 if i < 30 else 1]) for i in range(200)]
    df = spark.createDataFrame(rows, f"row_id long, status string, {key}").repartition(4)
    expected = sorted(map(tuple, clean.keep_first(df).collect()), key=str)
    for crowded in (0, 10, 1000):
        found = clean.keep_first_whole(df, crowded=crowded)
        assert sorted(map(tuple, found.collect()), key=str) == expected
        assert "WindowGroupLimit" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, clean.keep_first_whole(df, ("Origin", "row_id")).collect()), key=str) == expected


def test_flights_of_earlier_loads_are_left_out_in_the_same_shuffle(spark):
    key = "status string, FlightDate string, Reporting_Airline string, Flight_Number_Reporting_Airline double, Origin string, Dest string, CRSDepTime double"
    flight, blank = ("2024-01-01", "AA", 1.0, "JFK", "LAX", 900.0), (None,) * 6
    rows = [(1, "analysis", *flight), (2, "cancelled", *flight), (3, "analysis", *blank), (4, "cancelled", *flight), (5, "diverted", *blank)]
    df = spark.createDataFrame(rows, f"row_id long, {key}")
    taken = spark.createDataFrame([("analysis", *flight), ("analysis", *blank), ("analysis", *blank)], key)
    fresh = clean.keep_first_whole(df, taken=taken)
    assert fresh.columns == df.columns
    assert sorted(r["row_id"] for r in fresh.collect()) == [2, 5]
    assert "SortMergeJoin" not in fresh._jdf.queryExecution().executedPlan().toString()
