"""What delays mean for passengers: broken connections and delayed seats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio
from ..workspace import checkpoint_root

MIN_LAYOVER, MAX_LAYOVER, TRANSFER = 45, 180, 30


def _minute_of_day(clock: str) -> Column:
    """Minutes since midnight of a whole hhmm time from 0 to 2359; null for anything else."""
    c = F.col(clock)
    valid = (c == F.floor(c)) & c.between(0, 2359) & (c % 100 < 60)
    return F.when(valid, F.floor(c / 100) * 60 + c % 100).cast("long")


def missed_connections(
    analysis: DataFrame, min_layover: int = MIN_LAYOVER, max_layover: int = MAX_LAYOVER, transfer: int = TRANSFER
) -> DataFrame:
    """Per airline and hub, the connections its schedule offers in a day and those that delays broke.

    A connection is an arrival and a later departure of one airline at one airport, with a layover
    within the limits and not back to where the first flight came from. It is missed when less than
    ``transfer`` minutes were left.

    Flights that agree in times, delay and far airport are counted once with their number. Arrivals
    and departures meet only within a slice of the day as long as the layover range, so a busy hub
    spreads over many keys and the join never compares a whole day with itself.
    """
    slice_ = max_layover - min_layover + 1
    place = ["Reporting_Airline", "FlightDate", "hub"]
    dep, arr = _minute_of_day("CRSDepTime"), _minute_of_day("CRSArrTime")
    flights = analysis.select(
        "Reporting_Airline", "FlightDate", "Origin", "Dest", dep.alias("dep"), arr.alias("arr"),
        (dep + F.coalesce("DepDelay", F.lit(0.0))).alias("left_at"), (arr + F.coalesce("ArrDelay", F.lit(0.0))).alias("landed_at"),
    ).dropna(subset=["Reporting_Airline", "FlightDate", "Origin", "Dest", "dep", "arr"])
    inbound = flights.where("arr >= dep").groupBy(
        "Reporting_Airline", "FlightDate", F.col("Dest").alias("hub"), F.col("Origin").alias("came_from"), "arr", "landed_at"
    ).agg(F.count(F.lit(1)).alias("n_in"))
    slices = F.sequence(F.floor((F.col("arr") + min_layover) / slice_), F.floor((F.col("arr") + max_layover) / slice_))
    inbound = inbound.withColumn("slice", F.explode(slices))
    outbound = flights.groupBy(
        "Reporting_Airline", "FlightDate", F.col("Origin").alias("hub"), F.col("Dest").alias("goes_to"), "dep", "left_at"
    ).agg(F.count(F.lit(1)).alias("n_out")).withColumn("slice", F.floor(F.col("dep") / slice_))
    pairs = inbound.join(outbound, [*place, "slice"]).where(
        (F.col("dep") - F.col("arr")).between(min_layover, max_layover) & (F.col("came_from") != F.col("goes_to"))
    )
    number = F.col("n_in") * F.col("n_out")
    broken = F.col("left_at") - F.col("landed_at") < transfer
    return pairs.groupBy("Reporting_Airline", "hub").agg(
        F.sum(number).alias("connections"), F.sum(F.when(broken, number).otherwise(0)).alias("missed")
    ).withColumn("missed_rate", F.col("missed") / F.col("connections"))


def seat_weighted_delays(flights: DataFrame, cabins: DataFrame) -> DataFrame:
    """Delay rate and average arrival delay of every route, each flight weighing as many seats as it flew.

    ``flights`` are rollup input rows with ``FlightDate`` and ``Tail_Number``. The cabin in use is
    the aircraft's latest one valid on the day of the flight; of several with the same first day,
    the one recorded last. Flights without known seats count in ``flights`` only.

    Flights are summed per route, aircraft and day before the join, so a placeholder tail number
    shared by many flights stays small.
    """
    daily = flights.groupBy("Route", "Tail_Number", "FlightDate").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ArrDel15").alias("late"), F.sum("ArrDelay").alias("delay")
    )
    latest = cabins.groupBy("tail_number", "valid_from").agg(F.max_by("seats", "record_id").alias("seats"))
    until = F.lead("valid_from").over(Window.partitionBy("tail_number").orderBy("valid_from"))
    periods = latest.select(F.col("tail_number").alias("_tail"), "valid_from", until.alias("until"), "seats")
    day = F.col("FlightDate")
    in_use = (F.col("Tail_Number") == F.col("_tail")) & (day >= F.col("valid_from")) & (F.col("until").isNull() | (day < F.col("until")))
    known = F.col("seats").isNotNull()
    weighed = lambda c, zero: F.coalesce(F.sum(F.col("seats") * F.col(c)), F.lit(zero))
    per_route = daily.join(periods, in_use, "left").groupBy("Route").agg(
        F.sum("n").alias("flights"),
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).cast("long").alias("known_flights"),
        weighed("n", 0).cast("long").alias("seats"), weighed("late", 0.0).alias("delayed_seats"), weighed("delay", 0.0).alias("_delay"),
    )
    return per_route.withColumns({
        "seat_delay_rate": ratio("delayed_seats", "seats"), "avg_seat_delay": ratio("_delay", "seats"),
    }).drop("_delay")


def timetable(cleaned: DataFrame) -> DataFrame:
    """Per day and pair of airports, each scheduled departure with its earliest arrival that day, in minutes after midnight."""
    flights = cleaned.select("FlightDate", "Origin", "Dest", _minute_of_day("CRSDepTime").alias("dep"), _minute_of_day("CRSArrTime").alias("arr"))
    return flights.dropna().where("arr >= dep").groupBy("FlightDate", "Origin", "Dest", "dep").agg(
        F.min("arr").alias("arr"), F.count(F.lit(1)).alias("flights")
    )


def busiest_origin(timetable: DataFrame) -> str | None:
    """The airport with the most scheduled flights, the first in text order if several have as many."""
    top = timetable.groupBy("Origin").agg(F.sum("flights").alias("flights")).orderBy(F.desc("flights"), "Origin").first()
    return None if top is None else top["Origin"]


def earliest_arrivals(timetable: DataFrame, start: str | None, min_layover: int = MIN_LAYOVER, max_changes: int = 2) -> DataFrame:
    """For every day, how early each airport can be reached from ``start``, and with how few changes then.

    Each step continues only from airports that the step before reached earlier than any trip until then:
    a later arrival opens no flight that an earlier one would miss. There is one such row per day and airport.
    """
    checkpoint_root(timetable.sparkSession)
    reached = timetable.where(F.col("Origin") == start).groupBy("FlightDate", F.col("Dest").alias("airport")).agg(
        F.struct(F.min("arr").alias("arr"), F.lit(0).cast("long").alias("changes")).alias("best")
    ).where(F.col("airport") != start).checkpoint()
    for changes in range(1, max_changes + 1):
        newest = reached.where(F.col("best.changes") == changes - 1).select("FlightDate", F.col("airport").alias("Origin"), F.col("best.arr").alias("landed"))
        onward = timetable.join(newest, ["FlightDate", "Origin"]).where(F.col("dep") >= F.col("landed") + min_layover)
        onward = onward.where(F.col("Dest") != start).groupBy("FlightDate", F.col("Dest").alias("airport")).agg(
            F.struct(F.min("arr").alias("arr"), F.lit(changes).cast("long").alias("changes")).alias("best")
        )
        reached = reached.unionByName(onward).groupBy("FlightDate", "airport").agg(F.min("best").alias("best")).checkpoint()
    clock = F.floor(F.col("best.arr") / 60) * 100 + F.col("best.arr") % 60
    return reached.select("FlightDate", "airport", clock.alias("arrival"), F.col("best.changes").alias("changes"))
