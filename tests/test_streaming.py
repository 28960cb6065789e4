"""The streaming jobs give the batch jobs' results, also when a micro-batch is replayed.

Micro-batches are fed to the batch writers directly (so a replay of the same
batch id can be forced), and once through a real file stream that is stopped
and restarted over the same checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyledger.operators import clean, rollups
from skyledger.plans import jobs
from skyledger.schema import FLIGHT_KEY
from skyledger.sources import tables
from skyledger.streaming.flights import FlightStream, airport_hour_totals

ROLLUP_COLUMNS = ["rollup", "Reporting_Airline", "Month", "OriginState", "DestState", "Route",
                  "ScheduledDepHour", "flights", "delayed_flights", "arr_delay_total", "dep_delay_total"]


def _rows(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def _batches(raw, cuts):
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("row_id") >= lo)
        if hi is not None:
            cond = cond & (F.col("row_id") < hi)
        out.append(raw.where(cond))
    return out


def _cuts(raw, parts):
    lo, hi = raw.agg(F.min("row_id"), F.max("row_id")).first()
    return [lo + (hi - lo) * i // parts for i in range(1, parts)]


def test_flight_stream_matches_batch_with_replay(spark, data_root, tmp_path):
    raw = tables.ontime_raw(spark, os.path.join(data_root, "odd"))
    job = FlightStream(str(tmp_path / "out"), str(tmp_path / "ckpt"))
    batches = _batches(raw, _cuts(raw, 3))
    job.process_batch(batches[0], 0)
    job.process_batch(batches[1], 1)
    # Replay of batch 1, as after a stop before its commit: nothing may count twice.
    job.process_batch(batches[1], 1)
    job.process_batch(batches[2], 2)

    cleaned = clean.clean_flights(raw)
    key = ["status", *FLIGHT_KEY, "row_id"]
    assert _rows(job.class_rows(spark), key) == _rows(cleaned, key)

    analysis = clean.class_rows(cleaned, "analysis")
    want = rollups.build_rollups(rollups.rollup_input(analysis))
    got = job.stored_rollups(spark)
    assert _rows(got, ROLLUP_COLUMNS) == _rows(want.select(*[F.col(c) for c in ROLLUP_COLUMNS]), ROLLUP_COLUMNS)

    hours = ["Origin", "FlightDate", "ScheduledDepHour", "flights", "delayed_flights", "dep_delay_total"]
    assert _rows(job.airport_hours(spark), hours) == _rows(airport_hour_totals(analysis), hours)


def test_late_copy_in_later_batch_is_dropped(spark, data_root, tmp_path):
    schema = tables.ontime_raw(spark, os.path.join(data_root, "sf0.001")).schema
    # Made-up flights: the second batch repeats the first flight with a different delay
    # and adds a late flight of an earlier month.
    flight = {"src_file": "a.csv", "FlightDate": "2024-03-01", "Reporting_Airline": "AA",
              "Flight_Number_Reporting_Airline": "10", "Origin": "JFK", "OriginState": "NY",
              "Dest": "LAX", "DestState": "CA", "CRSDepTime": "0900", "CRSArrTime": "1200", "Month": "3",
              "DayOfWeek": "5", "DepDelay": "5", "ArrDelay": "20", "ArrDel15": "1", "Cancelled": "0",
              "Diverted": "0"}
    repeat = {**flight, "src_file": "b.csv", "DepDelay": "0", "ArrDelay": "-3", "ArrDel15": "0"}
    late = {**flight, "src_file": "b.csv", "FlightDate": "2024-01-15", "Month": "1", "DayOfWeek": "1",
            "Flight_Number_Reporting_Airline": "11", "Dest": "SFO", "ArrDelay": "45"}

    def rows(*flights):
        out = []
        for i, f in flights:
            values = {**f, "row_id": i, "src_line": i}
            out.append(tuple(values.get(c.name) for c in schema.fields))
        return spark.createDataFrame(out, schema)

    job = FlightStream(str(tmp_path / "out"), str(tmp_path / "ckpt"), totals=["rollups"])
    job.process_batch(rows((1, flight)), 0)
    job.process_batch(rows((2, repeat), (3, late)), 1)

    kept = {r.row_id: r.ArrDelay for r in job.class_rows(spark).collect()}
    assert kept == {1: 20.0, 3: 45.0}
    months = {(r.Month, r.flights, r.delayed_flights)
              for r in job.stored_rollups(spark).where(F.col("rollup") == "month").collect()}
    assert months == {(3, 1, 1.0), (1, 1, 1.0)}


def test_flight_stream_restarts_from_checkpoint(spark, data_root, tmp_path):
    raw = tables.ontime_raw(spark, os.path.join(data_root, "sf0.001"))
    source = str(tmp_path / "source")
    job = FlightStream(str(tmp_path / "out"), str(tmp_path / "ckpt"), totals=["airport_hours"])
    batches = _batches(raw, _cuts(raw, 4))

    def stream():
        return spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(source)

    for b in batches[:2]:
        b.repartition(1).write.mode("append").parquet(source)
    job.run_available(stream())
    for b in batches[2:]:
        b.repartition(1).write.mode("append").parquet(source)
    job.run_available(stream())

    analysis = clean.class_rows(clean.clean_flights(raw), "analysis")
    hours = ["Origin", "FlightDate", "ScheduledDepHour", "flights", "delayed_flights", "dep_delay_total"]
    assert _rows(job.airport_hours(spark), hours) == _rows(airport_hour_totals(analysis), hours)
