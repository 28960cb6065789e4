"""Further flight analyses over the cleaned tables.

Each analysis is one or two aggregations with map-side partial aggregation.
Where a result needs a total per group (shares, baselines, ranks), the window runs
over the already aggregated rows, whose per-partition size is bounded by a small
domain (bins, days, airports), never over the flights themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio, to_number, to_flight_date, whole_number
from ..schema import UNKNOWN
from .clean import CAUSES


def _airline() -> Column:
    return F.coalesce(F.col("Reporting_Airline"), F.lit(UNKNOWN)).alias("Reporting_Airline")


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def cause_totals_by_airline(analysis: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause per airline, carrier-controlled versus external."""
    totals = {
        "carrier_total": "CarrierDelay",
        "weather_total": "WeatherDelay",
        "nas_total": "NASDelay",
        "security_total": "SecurityDelay",
        "late_aircraft_total": "LateAircraftDelay",
        "carrier_controlled_total": "CarrierControlledDelay",
        "external_total": "ExternalDelay",
        "cause_total": "DelayCauseTotal",
    }
    return analysis.select(_airline(), "ArrDel15", *totals.values()).groupBy("Reporting_Airline").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("ArrDel15") == 1).alias("delayed_flights"),
        *[F.sum(src).alias(name) for name, src in totals.items()],
    )


# Delay causes and the short names used for their minute and share columns.
CAUSE_NAMES = {
    "CarrierDelay": "carrier",
    "WeatherDelay": "weather",
    "NASDelay": "nas",
    "SecurityDelay": "security",
    "LateAircraftDelay": "late_aircraft",
}


def route_delay_cause_mix(analysis: DataFrame) -> DataFrame:
    """Per route, the minutes of each delay cause over its late flights and each cause's share.

    Late flights are analysis flights with ``ArrDel15 = 1``. A missing cause
    counts as 0 minutes. ``main_cause`` is the cause with the most minutes (ties
    go to the earlier cause in the order carrier, weather, nas, security,
    late_aircraft) and is null when a route's late flights carry no cause
    minutes, as are the shares. One partially aggregated shuffle on the route.
    """
    late = analysis.where(F.col("Route").isNotNull() & (F.col("ArrDel15") == 1))
    per_route = late.groupBy("Route").agg(
        F.count(F.lit(1)).alias("delayed_flights"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"{n}_minutes") for c, n in CAUSE_NAMES.items()],
    )
    minutes = [F.col(f"{n}_minutes") for n in CAUSE_NAMES.values()]
    total = minutes[0]
    for m in minutes[1:]:
        total = total + m
    with_total = per_route.withColumn("cause_minutes", total)
    top = F.greatest(*minutes)
    main = None
    for n, m in zip(CAUSE_NAMES.values(), minutes):
        main = F.when(m == top, F.lit(n)) if main is None else main.when(m == top, F.lit(n))
    return with_total.select(
        "Route", "delayed_flights", *[f"{n}_minutes" for n in CAUSE_NAMES.values()], "cause_minutes",
        *[ratio(f"{n}_minutes", "cause_minutes").alias(f"{n}_share") for n in CAUSE_NAMES.values()],
        F.when(F.col("cause_minutes") > 0, main).alias("main_cause"),
    )


def cancellation_rates(cleaned: DataFrame) -> DataFrame:
    """Cancellation and diversion rates per airline and month, cancellations by reason code."""
    status = F.col("status")
    codes = {f"code_{c.lower()}": c for c in ["A", "B", "C", "D"]}
    rows = cleaned.select(_airline(), whole_number("Month").alias("Month"), "status", "CancellationCode")
    return (
        rows.where(F.col("Month").isNotNull())
        .groupBy("Reporting_Airline", "Month")
        .agg(
            F.count(F.lit(1)).alias("scheduled"),
            F.count_if(status == "cancelled").alias("cancelled"),
            F.count_if(status == "diverted").alias("diverted"),
            *[F.count_if((status == "cancelled") & (F.col("CancellationCode") == code)).alias(name)
              for name, code in codes.items()],
        )
        .withColumns({
            "cancel_rate": ratio("cancelled", "scheduled"),
            "divert_rate": ratio("diverted", "scheduled"),
        })
        .select("Reporting_Airline", "Month", "scheduled", "cancelled", "diverted",
                "cancel_rate", "divert_rate", *codes.keys())
    )


def weekend_delay_rate(analysis: DataFrame) -> DataFrame:
    """Delay rate of each airline on weekends (``IsWeekend`` 1) and on weekdays (0)."""
    return (
        analysis.select(_airline(), F.col("IsWeekend").cast("long").alias("IsWeekend"), "ArrDel15")
        .groupBy("Reporting_Airline", "IsWeekend")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(_zero("ArrDel15")).alias("delayed_flights"))
        .withColumn("delay_rate", ratio("delayed_flights", "flights"))
    )


def arrival_hour_profile(analysis: DataFrame) -> DataFrame:
    """Delay rate by scheduled arrival hour; hours are not wrapped or range-checked."""
    return (
        analysis.where(F.col("ScheduledArrHour").isNotNull())
        .groupBy("ScheduledArrHour")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(_zero("ArrDel15")).alias("delayed_flights"))
        .withColumn("delay_rate", ratio("delayed_flights", "flights"))
    )


def late_deliveries(raw: DataFrame) -> DataFrame:
    """Raw rows by delivery month (extract folder) and flight month."""
    folder = F.regexp_extract(F.col("src_file"), r"^extracts/([^/]+)/", 1)
    rows = raw.select(
        F.when(folder != "", folder).alias("delivery_month"),
        F.date_format(to_flight_date("FlightDate"), "yyyy-MM").alias("flight_month"),
    )
    return rows.groupBy("delivery_month", "flight_month").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "is_late", F.col("delivery_month") > F.col("flight_month")
    )


def airline_scorecard(cleaned: DataFrame) -> DataFrame:
    """Volume, punctuality, cancellations, diversions and carrier-controlled share per airline."""
    status = F.col("status")
    on_analysis = status == "analysis"

    def over_analysis(c: Column) -> Column:
        return F.when(on_analysis, c)

    agg = cleaned.select(
        _airline(), "status", "ArrDel15", "ArrDelay", "CarrierControlledDelay", "ExternalDelay"
    ).groupBy("Reporting_Airline").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(status == "cancelled").alias("_cancelled"),
        F.count_if(status == "diverted").alias("_diverted"),
        F.count_if(on_analysis).alias("flights"),
        F.sum(over_analysis(_zero("ArrDel15"))).alias("_delayed"),
        F.sum(over_analysis(_zero("ArrDelay"))).alias("_arr"),
        F.sum(over_analysis(F.col("CarrierControlledDelay"))).alias("_carrier"),
        F.sum(over_analysis(F.col("ExternalDelay"))).alias("_external"),
    )
    carrier, external = F.col("_carrier"), F.col("_external")
    share_den = F.coalesce(carrier, F.lit(0.0)) + F.coalesce(external, F.lit(0.0))
    return agg.select(
        "Reporting_Airline",
        "scheduled",
        ratio("_cancelled", "scheduled").alias("cancel_rate"),
        ratio("_diverted", "scheduled").alias("divert_rate"),
        "flights",
        ratio("_delayed", "flights").alias("delay_rate"),
        ratio("_arr", "flights").alias("avg_arr_delay"),
        F.when(carrier.isNotNull() | external.isNotNull(),
               ratio(F.coalesce(carrier, F.lit(0.0)), share_den)).alias("carrier_share"),
    )


def airport_departure_delays(analysis: DataFrame) -> DataFrame:
    """Average departure delay and delay rate per origin airport, ranked within its state."""
    per_airport = (
        analysis.where(F.col("Origin").isNotNull())
        .select(F.coalesce(F.col("OriginState"), F.lit(UNKNOWN)).alias("OriginState"),
                "Origin", "DepDelay", "ArrDel15")
        .groupBy("OriginState", "Origin")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.sum(_zero("DepDelay")).alias("_dep"),
             F.sum(_zero("ArrDel15")).alias("_late"))
        .select("OriginState", "Origin", "flights",
                ratio("_dep", "flights").alias("avg_dep_delay"),
                ratio("_late", "flights").alias("delay_rate"))
    )
    w = Window.partitionBy("OriginState").orderBy(
        F.col("avg_dep_delay").desc_nulls_last(), F.col("flights").desc(), F.col("Origin").asc()
    )
    return per_airport.withColumn("state_rank", F.row_number().over(w).cast("long"))


def rotation_legs(analysis: DataFrame) -> DataFrame:
    """The legs the rotation reads: flights with a tail number, a date and a scheduled time."""
    return analysis.where(
        F.col("Tail_Number").isNotNull() & F.col("FlightDate").isNotNull() & F.col("CRSDepTime").isNotNull()
    ).select("Tail_Number", "FlightDate", "CRSDepTime", "row_id", "Origin", "Dest", "ArrDel15",
             "LateAircraftDelay")


def aircraft_daily_rotation(analysis: DataFrame) -> DataFrame:
    """Per aircraft and day: legs, delayed legs, first origin, last destination, longest delay run.

    Legs are ordered by scheduled departure, then row id. Runs of consecutive
    delayed legs are numbered by a running count of on-time legs (gaps and
    islands). The running count is a two-level prefix sum, so no (tail, day)
    group is ever sorted whole in one task, even when a placeholder tail number
    is shared by a large part of all flights: rows are counted within their
    (tail, day, scheduled time) and offset by the on-time legs of earlier times,
    taken from a small table of at most one row per scheduled time of a day.
    Both levels read the legs, so pass stored legs (``rotation_legs`` written
    once) when the input is an expensive plan.
    """
    legs = rotation_legs(analysis)
    delayed = F.col("ArrDel15") == 1
    on_time = F.when(delayed, 0).otherwise(1)
    slot = ["Tail_Number", "FlightDate", "CRSDepTime"]
    within_slot = Window.partitionBy(*slot).orderBy("row_id")
    local = legs.withColumn("_local", F.sum(on_time).over(within_slot))
    per_slot = legs.groupBy(*slot).agg(F.sum(on_time).alias("_slot_on_time"))
    earlier = Window.partitionBy("Tail_Number", "FlightDate").orderBy("CRSDepTime")
    offsets = per_slot.select(
        *slot, (F.sum("_slot_on_time").over(earlier) - F.col("_slot_on_time")).alias("_offset")
    )
    marked = local.join(offsets, slot).withColumn(
        "_island", F.col("_offset") + F.col("_local")
    ).withColumn("_pos", F.struct("CRSDepTime", "row_id"))
    islands = marked.groupBy("Tail_Number", "FlightDate", "_island").agg(
        F.count(F.lit(1)).alias("_legs"),
        F.count_if(delayed).alias("_run"),
        F.min_by("Origin", "_pos").alias("_first_origin"),
        F.min("_pos").alias("_first_pos"),
        F.max_by("Dest", "_pos").alias("_last_dest"),
        F.max("_pos").alias("_last_pos"),
        F.sum("LateAircraftDelay").alias("_late_aircraft"),
    )
    return islands.groupBy("Tail_Number", "FlightDate").agg(
        F.sum("_legs").cast("long").alias("legs"),
        F.sum("_run").cast("long").alias("delayed_legs"),
        F.min_by("_first_origin", "_first_pos").alias("first_origin"),
        F.max_by("_last_dest", "_last_pos").alias("last_dest"),
        F.max("_run").cast("long").alias("longest_delay_run"),
        F.coalesce(F.sum("_late_aircraft"), F.lit(0.0)).alias("late_aircraft_minutes"),
    )


def delay_histogram(analysis: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Arrival delay in fixed-width bins per airline, with each bin's share of the airline."""
    bins = (
        analysis.where(F.col("ArrDelay").isNotNull())
        .select(_airline(), (F.floor(F.col("ArrDelay") / bin_minutes) * bin_minutes).cast("long").alias("bin_start"))
        .groupBy("Reporting_Airline", "bin_start")
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    per_airline = Window.partitionBy("Reporting_Airline")
    return bins.withColumn("share", ratio(F.col("flights"), F.sum("flights").over(per_airline)))


def cancellation_spikes(
    cleaned: DataFrame, min_scheduled: int = 20, min_cancelled: int = 5, factor: float = 3.0
) -> DataFrame:
    """Days on which an airport cancelled an unusual share of its departures."""
    daily = (
        cleaned.where(F.col("Origin").isNotNull() & F.col("FlightDate").isNotNull())
        .groupBy("Origin", "FlightDate")
        .agg(F.count(F.lit(1)).alias("scheduled"),
             F.count_if(F.col("status") == "cancelled").alias("cancelled"))
    )
    per_origin = Window.partitionBy("Origin")
    with_base = daily.withColumns({
        "day_rate": ratio("cancelled", "scheduled"),
        "baseline_rate": ratio(F.sum("cancelled").over(per_origin), F.sum("scheduled").over(per_origin)),
    })
    return with_base.where(
        (F.col("scheduled") >= min_scheduled)
        & (F.col("cancelled") >= min_cancelled)
        & (F.col("day_rate") >= F.lit(factor) * F.col("baseline_rate"))
    ).select("Origin", "FlightDate", "scheduled", "cancelled", "day_rate", "baseline_rate")


def route_hour_risk(inputs: DataFrame, min_flights: int = 100) -> DataFrame:
    """Delay rate of each route by scheduled departure hour, for busy enough pairs."""
    return (
        inputs.where(F.col("Month").isNotNull() & F.col("ScheduledDepHour").isNotNull())
        .groupBy("Route", "ScheduledDepHour")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("ArrDel15").alias("delayed_flights"),
             F.sum("ArrDelay").alias("_arr"))
        .where(F.col("flights") >= min_flights)
        .select("Route", "ScheduledDepHour", "flights", "delayed_flights",
                ratio("delayed_flights", "flights").alias("delay_rate"),
                ratio("_arr", "flights").alias("avg_arr_delay"))
    )


def taxi_times(analysis: DataFrame) -> DataFrame:
    """Taxi-out time of each origin airport (side ``out``) and taxi-in time of each destination (``in``).

    Each flight contributes one departure and one arrival; both are emitted by
    one narrow explode and grouped in a single aggregation. Flights without a
    time count as flights only.
    """
    sides = analysis.select(F.explode(F.array(
        F.struct(F.col("Origin").alias("airport"), F.lit("out").alias("side"), F.col("TaxiOut").alias("minutes")),
        F.struct(F.col("Dest").alias("airport"), F.lit("in").alias("side"), F.col("TaxiIn").alias("minutes")),
    )).alias("s")).select("s.*").where(F.col("airport").isNotNull())
    return sides.groupBy("airport", "side").agg(
        F.count(F.lit(1)).alias("flights"), F.count("minutes").alias("timed"),
        F.avg("minutes").alias("avg_minutes"), F.max("minutes").alias("max_minutes"),
    )


def schedule_padding(analysis: DataFrame) -> DataFrame:
    """Scheduled minus actual elapsed time per route, and how often flights arrive early."""
    return (
        analysis.where(F.col("Route").isNotNull() & F.col("CRSElapsedTime").isNotNull()
                       & F.col("ActualElapsedTime").isNotNull())
        .groupBy("Route")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.avg("CRSElapsedTime").alias("avg_scheduled"),
             F.avg("ActualElapsedTime").alias("avg_actual"),
             F.count_if(F.col("ArrDelay") < 0).alias("_early"))
        .withColumn("avg_padding", F.col("avg_scheduled") - F.col("avg_actual"))
        .withColumn("early_share", ratio("_early", "flights"))
        .select("Route", "flights", "avg_scheduled", "avg_actual", "avg_padding", "early_share")
    )


def distance_group_delays(inputs: DataFrame) -> DataFrame:
    """Delay rate and average arrival delay by distance group, null forming its own group."""
    return (
        inputs.groupBy("DistanceGroup")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum("ArrDel15").alias("_late"),
             F.sum("ArrDelay").alias("_arr"))
        .select("DistanceGroup", "flights",
                ratio("_late", "flights").alias("delay_rate"),
                ratio("_arr", "flights").alias("avg_arr_delay"))
    )


def cause_by_hour(analysis: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause for each scheduled departure hour."""
    names = ["carrier", "weather", "nas", "security", "late_aircraft"]
    agg = (
        analysis.where(F.col("ScheduledDepHour").isNotNull())
        .groupBy("ScheduledDepHour")
        .agg(F.count(F.lit(1)).alias("flights"),
             F.count_if(F.col("ArrDel15") == 1).alias("delayed_flights"),
             *[F.coalesce(F.sum(c), F.lit(0.0)).alias(n) for n, c in zip(names, CAUSES)])
    )
    total = sum((F.col(n) for n in names[1:]), F.col(names[0]))
    return agg.withColumn("late_aircraft_share", ratio("late_aircraft", total))


def weekly_delay_trend(analysis: DataFrame) -> DataFrame:
    """Weekly delay rate and average arrival delay per airline; weeks start on Monday."""
    week = F.to_date(F.date_trunc("week", F.col("FlightDate"))).alias("week_start")
    return (
        analysis.where(F.col("FlightDate").isNotNull())
        .select(_airline(), week, "ArrDel15", "ArrDelay")
        .groupBy("Reporting_Airline", "week_start")
        .agg(F.count(F.lit(1)).alias("flights"), F.sum(_zero("ArrDel15")).alias("_late"), F.sum(_zero("ArrDelay")).alias("_arr"))
        .select("Reporting_Airline", "week_start", "flights",
                ratio("_late", "flights").alias("delay_rate"), ratio("_arr", "flights").alias("avg_arr_delay"))
    )


def diversion_airports(diverted: DataFrame) -> DataFrame:
    """Diverted flights per scheduled destination and first diversion airport."""
    return diverted.select(
        "Dest", "Div1Airport",
        to_number("DivReachedDest").alias("_reached"),
        to_number("DivArrDelay").alias("_div_arr"),
    ).groupBy("Dest", "Div1Airport").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("_reached") == 1).alias("reached_dest"),
        F.avg("_div_arr").alias("avg_arr_delay"),
    )


def airline_adjusted_delays(hour_rollup: DataFrame) -> DataFrame:
    """Late flights per airline against the number expected from when and where it flies.

    Each flight is expected to be late as often as all airlines together in its month, origin state
    and departure hour. A ratio above 1 means later than the others under the same conditions.
    """
    cell = ["Month", "OriginState", "ScheduledDepHour"]
    flown = hour_rollup.groupBy("Reporting_Airline", *cell).agg(F.sum("flights").alias("flights"), F.sum("delayed_flights").alias("late"))
    together = Window.partitionBy(*cell)
    expected = F.col("flights") * F.sum("late").over(together) / F.sum("flights").over(together)
    return flown.withColumn("expected", expected).groupBy("Reporting_Airline").agg(
        F.sum("flights").cast("long").alias("flights"), F.sum("late").alias("delayed_flights"), F.sum("expected").alias("expected_delayed")
    ).withColumn("ratio", ratio("delayed_flights", "expected_delayed"))
