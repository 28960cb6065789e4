"""Upserting a batch into written class tables equals cleaning both loads at once.

The base load takes precedence: a batch flight whose (class, key) the base
already holds is dropped, even when its delays differ.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from skyledger.operators import clean
from skyledger.plans import jobs
from skyledger.schema import FLIGHT_KEY
from skyledger.sources import tables


def _key(r):
    return (r.status, *[r[k] for k in FLIGHT_KEY])


def test_upsert_keeps_first_copy_per_class(spark, data_root, tmp_path):
    raw = tables.ontime_raw(spark, os.path.join(data_root, "sf0.001"))
    base = raw.where(F.col("row_id") % 2 == 0)
    # The batch: the other rows, plus copies of base rows whose delay was changed.
    changed = base.limit(40).withColumn("ArrDelay", F.lit("999")).withColumn("src_file", F.lit("zz_late.csv"))
    batch = raw.where(F.col("row_id") % 2 == 1).unionByName(changed)
    folder = str(tmp_path / "flights")

    jobs.write_class_load(clean.clean_flights(base), folder, "base")
    jobs.upsert_clean_batch(spark, batch, folder, "landing")
    # Running the same load again after a stop replaces it instead of duplicating it.
    jobs.upsert_clean_batch(spark, batch, folder, "landing")
    got = jobs.read_loads(spark, folder).collect()

    base_kept = {_key(r): r.row_id for r in clean.clean_flights(base).collect()}
    both = clean.type_flights(base.unionByName(batch)).collect()
    keys = [_key(r) for r in got]
    assert len(keys) == len(set(keys))
    assert set(keys) == {_key(r) for r in both}
    for r in got:
        if _key(r) in base_kept:
            assert r.load == "base" and r.row_id == base_kept[_key(r)]
        else:
            assert r.load == "landing"
    assert all(r.src_file != "zz_late.csv" for r in got)


def test_export_round_trip(spark, tmp_path):
    # Made-up flights with text that needs quoting in CSV.
    rows = [
        ("analysis", 1, "2024-01-01", "AA", "New York, NY", 5.0, "JFK-LAX"),
        ("analysis", 2, "2024-01-02", "AA", 'The "Big" Apple', None, "JFK-SFO"),
        ("cancelled", 3, None, None, " spaced ", -4.5, None),
        ("diverted", 4, "2024-01-03", "DL", "line\nbreak", 12.0, "ATL-BOS"),
    ]
    df = spark.createDataFrame(
        rows, "status string, row_id long, FlightDate string, Reporting_Airline string, "
              "OriginCityName string, ArrDelay double, Route string",
    ).withColumn("FlightDate", F.to_date("FlightDate"))
    folder = jobs.export_clean_csv(spark, df, str(tmp_path / "export"))
    back = jobs.read_exported_csv(spark, folder).collect()

    def as_text(v):
        return None if v is None else str(v)

    expected = sorted((tuple(as_text(v) for v in r[1:]) + (r[0],) for r in rows), key=repr)
    got = sorted((tuple(r) for r in back), key=repr)
    assert got == expected
