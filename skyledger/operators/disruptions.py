"""Where delays start, how long disruptions last, and when a route's punctuality changed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordered import deal_ranges, latest, numbered

MIN_LATE, MIN_SHARE, GAP_HOURS = 2, 0.5, 3
CUT_PENALTY = 3.0
SHIFT_COLUMNS = ["Route", "changed_on", "rate_before", "rate_after", "flights_before", "flights_after"]


def delay_origins(analysis: DataFrame) -> DataFrame:
    """For every delay blamed on a late aircraft, the flight of that aircraft with which the delay began.

    A leg inherits its delay if it has late-aircraft minutes and the aircraft's leg just before it arrived
    late. Going back leg by leg ends at the last leg that does not inherit. A placeholder tail number may
    be shared by many flights, so its legs are dealt over many tasks.
    """
    order = ["FlightDate", "CRSDepTime", "row_id"]
    legs = analysis.dropna(subset=["Tail_Number", "FlightDate"]).select("Tail_Number", *order, "Route", "ArrDelay", "LateAircraftDelay")
    legs = numbered(deal_ranges(legs, ["Tail_Number"], order), order, "leg")
    legs = latest(legs, order, F.struct(F.col("ArrDelay").alias("delay")), "before", before=True)
    blamed = F.coalesce(F.col("LateAircraftDelay") > 0, F.lit(False))
    inherits = blamed & F.coalesce(F.col("before.delay") > 0, F.lit(False))
    legs = latest(legs, order, F.when(~inherits, F.struct("row_id", "Route", "leg")), "origin")
    return legs.where(blamed).select(
        "row_id", F.col("origin.row_id").alias("origin_row_id"), F.col("origin.Route").alias("origin_route"),
        (F.col("leg") - F.col("origin.leg")).alias("legs_back"), F.col("LateAircraftDelay").alias("late_aircraft_minutes"),
    )


def departure_hours(cleaned: DataFrame, min_late: int = MIN_LATE, min_share: float = MIN_SHARE) -> DataFrame:
    """Per airport, day and scheduled hour the departures, the late and the cancelled ones, and whether the hour was disturbed.

    Cancelled departures count as late. An hour is disturbed with at least ``min_late`` late departures
    that make up ``min_share`` of all.
    """
    hour = F.when(F.col("ScheduledDepHour") == 24, 0).otherwise(F.col("ScheduledDepHour"))
    rows = cleaned.select("Origin", "FlightDate", hour.alias("hour"), "status", "DepDelay").dropna(subset=["Origin", "FlightDate", "hour"])
    cancelled = F.col("status") == "cancelled"
    hours = rows.where(F.col("hour").between(0, 23)).groupBy("Origin", "FlightDate", "hour").agg(
        F.count(F.lit(1)).alias("departures"),
        F.count_if(cancelled | (F.col("DepDelay") >= 15)).alias("late"),
        F.count_if(cancelled).alias("cancelled"),
    )
    late = F.col("late")
    return hours.withColumn("disturbed", (late >= min_late) & (late >= min_share * F.col("departures")))


def disruption_episodes(hours: DataFrame, gap: int = GAP_HOURS) -> DataFrame:
    """Runs of disturbed ``hours`` (see :func:`departure_hours`) that start at most ``gap`` hours apart, also across midnight."""
    number = F.unix_date("FlightDate").cast("long") * 24 + F.col("hour")
    disturbed = hours.where("disturbed").withColumn("number", number)
    # Half an hour more than the gap, since a session ends before its gap is over.
    session = F.session_window(F.timestamp_seconds(F.col("number") * 3600), f"{60 * gap + 30} minutes")
    episodes = disturbed.groupBy("Origin", session).agg(
        F.min("number").alias("first"), F.max("number").alias("last"), F.count(F.lit(1)).alias("disturbed_hours"),
        F.sum("late").alias("late_departures"), F.sum("cancelled").alias("cancelled"),
    )
    day = lambda c: F.date_from_unix_date(F.floor(F.col(c) / 24).cast("int"))
    return episodes.select(
        "Origin", day("first").alias("first_date"), (F.col("first") % 24).alias("first_hour"), day("last").alias("last_date"),
        (F.col("last") % 24).alias("last_hour"), (F.col("last") - F.col("first") + 1).alias("hours"), "disturbed_hours", "late_departures", "cancelled",
    )


def recovery_times(hours: DataFrame) -> DataFrame:
    """Per airport, the share of disruptions that outlast each length, estimated from ``hours``.

    A disruption is a run of disturbed hours within a day and ends with the next calm hour. When the day
    ends first, its true length is unknown, but it did last until its last hour; the estimate counts it
    as still at risk up to there (Kaplan-Meier). Windows hold the hours of one day, or one row per length.
    """
    day = Window.partitionBy("Origin", "FlightDate").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    runs = hours.withColumn("calm", F.min(F.when(~F.col("disturbed"), F.col("hour"))).over(day)).where("disturbed")
    runs = runs.groupBy("Origin", "FlightDate", "calm").agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    lengths = runs.groupBy("Origin", (F.coalesce("calm", "last") - F.col("first")).alias("hours")).agg(
        F.count(F.lit(1)).alias("all"), F.count("calm").alias("recovered")
    )
    longer = Window.partitionBy("Origin").orderBy(F.desc("hours"))
    lengths = lengths.withColumn("at_risk", F.sum("all").over(longer)).where("recovered > 0")
    upto = Window.partitionBy("Origin").orderBy("hours")
    stay = F.product(1 - F.col("recovered") / F.col("at_risk")).over(upto)
    return lengths.select("Origin", "hours", "at_risk", "recovered", stay.alias("still_disturbed"))


def cheapest_cuts(flights: np.ndarray, late: np.ndarray, squares: np.ndarray, penalty: float = CUT_PENALTY) -> list[int]:
    """The first days of all periods but the first, for the cheapest division of days into periods.

    Days are given by their number of flights, the sum of the values and that of their squares. Works from the
    last day back: the cheapest division from each day on follows from those of later days. If costs are equal up
    to rounding, fewer cuts win, then the earlier cut.
    """
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (flights, late, squares))
    days, spread = len(flights), q[-1] - s[-1] ** 2 / n[-1]
    per_cut, rounding = penalty * spread / n[-1] * np.log(n[-1]), 1e-9 * max(1.0, spread)
    cost, cuts, following = np.zeros(days + 1), np.zeros(days + 1, int), np.full(days + 1, days)
    cost[days], cuts[days] = -per_cut, -1
    for first in range(days - 1, -1, -1):
        ends = np.arange(first + 1, days + 1)
        total = q[ends] - q[first] - (s[ends] - s[first]) ** 2 / (n[ends] - n[first]) + per_cut + cost[ends]
        equal = ends[total <= total.min() + rounding]
        end = equal[np.argmin(cuts[equal])]
        cost[first], cuts[first], following[first] = total.min(), cuts[end] + 1, end
    found, day = [], following[0]
    while day < days:
        found.append(int(day))
        day = following[day]
    return found


def delay_level_shifts(analysis: DataFrame, penalty: float = CUT_PENALTY) -> DataFrame:
    """Days on which the share of late flights of a route changed for good, with the levels before and after.

    Flights are first summed per route and day, so a route becomes one row that holds at most one entry a day,
    however busy it is.
    """
    x = F.coalesce("ArrDel15", F.lit(0.0))
    days = analysis.dropna(subset=["Route", "FlightDate"]).groupBy("Route", "FlightDate").agg(
        F.count(F.lit(1)).cast("double").alias("flights"), F.sum(x).alias("late"), F.sum(x * x).alias("squares")
    )
    routes = days.groupBy("Route").agg(F.sort_array(F.collect_list(F.struct("FlightDate", "flights", "late", "squares"))).alias("days"))

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch.column("days").flatten()
            dates, (flights, late, squares) = entries.field(0), (entries.field(k).to_numpy() for k in (1, 2, 3))
            bounds = np.concatenate(([0], np.cumsum(batch.column("days").value_lengths().to_numpy())))
            found = []
            for route, first, last in zip(batch.column("Route").to_pylist(), bounds, bounds[1:]):
                cuts = cheapest_cuts(flights[first:last], late[first:last], squares[first:last], penalty)
                counts, sums = (np.add.reduceat(v[first:last], [0, *cuts]) for v in (flights, late))
                rates = sums / counts
                found += [(route, dates[first + cut], *rates[k : k + 2], *counts[k : k + 2].astype(int)) for k, cut in enumerate(cuts)]
            columns = list(zip(*found)) or [()] * 6
            kinds = [pa.string(), pa.date32(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], SHIFT_COLUMNS)

    types = ("string", "date", "double", "double", "long", "long")
    return routes.mapInArrow(shifts, ", ".join(f"{c} {t}" for c, t in zip(SHIFT_COLUMNS, types)))
