"""Overdue aircraft over made-up rows that arrive late, twice and after a replay."""

from __future__ import annotations

import datetime as dt

from skyledger.streaming.overdue import OverdueAircraftStream


def test_reports_follow_what_arrives(spark, tmp_path):
    day = lambda d: dt.date(2024, 3, d)
    batch = lambda *flights: spark.createDataFrame(
        [(tail, f"2024-03-{d:02d}" if d else None, cancelled, "0") for tail, d, cancelled in flights],
        "Tail_Number string, FlightDate string, Cancelled string, Diverted string",
    )
    job = OverdueAircraftStream(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    reports = lambda: sorted(map(tuple, OverdueAircraftStream(job.out, job.checkpoint).reports(spark).collect()), key=str)
    assert reports() == []
    job.process_batch(batch(("A", 1, "0"), ("B", 2, "0"), ("B", 9, "0"), ("NA", 20, "0"), (None, 1, "0"), ("B", None, "0")), 0)
    # A has been away for 8 days; B's own 7 days are not too long.
    assert reports() == [("A", day(1), None, 8)]
    second = batch(("B", 12, "1"), ("B", 20, "1.00"), ("C", 20, None))
    job.process_batch(second, 1)
    job.process_batch(second, 1)
    assert reports() == [("A", day(1), None, 19), ("B", day(9), None, 11)]
    # A returns, and a row delivered late shows that B flew in between.
    job.process_batch(batch(("A", 18, "0"), ("B", 15, "2"), ("A", 1, "0")), 2)
    assert reports() == [("A", day(1), day(18), 17)]
