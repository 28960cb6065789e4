"""Named flight queries over a folder of stored tables.

Every function here takes a session and the folder holding the input tables
(``ontime_raw``, ``landing_lines``, ``report_requests``, ``store_listing``) and
returns a DataFrame with a fixed set of columns. Jobs that store results write
them under a fresh run folder of the session's checkpoint directory and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    analytics,
    batch_reports,
    clean,
    disruptions,
    journeys,
    network,
    reports,
    rollups,
    selection,
    similar_routes,
    sketches,
    store,
    usage,
)
from ..operators.selection import Selection
from ..schema import DEFAULT_MIN_ROUTE_VOLUME, NUMERIC_COLUMNS, TOP_ROUTES
from ..sources import landing, tables
from . import jobs, rollup_store

CLEAN_COLUMNS = [
    "row_id", "status", "FlightDate", "Month", "DayOfWeek", "Reporting_Airline",
    "Flight_Number_Reporting_Airline", "Origin", "OriginState", "Dest", "DestState", "CRSDepTime",
    "CRSArrTime", "DepDelay", "ArrDelay", "ArrDel15", "Cancelled", "CancellationCode", "Diverted",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "ScheduledDepHour", "ScheduledArrHour", "IsWeekend", "Route", "CarrierControlledDelay",
    "ExternalDelay", "DelayCauseTotal",
]


# ---------------------------------------------------------------- shared plans

def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """All cleaned flight rows (three classes, repeats dropped)."""
    return clean.clean_flights(tables.ontime_raw(spark, data_dir))


def analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_flights(tables.ontime_raw(spark, data_dir), statuses=["analysis"])


def rollup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.rollup_input(analysis(spark, data_dir))


def stacked_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.build_rollups(rollup_rows(spark, data_dir))


def rollup_of(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return rollups.rollup_kind(rollups.build_rollups(rollup_rows(spark, data_dir), kinds=[kind]), kind)


# ---------------------------------------------------------------- cleaning

DROP_COLUMNS_SAMPLE = [
    "row_id", "src_file", "src_line", "Year", "FlightDate", "Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "Origin", "OriginCityName", "OriginState", "OriginStateName",
    "Dest", "DestCityName", "DestState", "DestStateName", "CRSDepTime", "DepTimeBlk", "ArrTimeBlk",
    "ArrDelay", "Cancelled", "Diverted", "DistanceGroup", "LateAircraftDelay",
]
COERCED_SAMPLE = [
    "row_id", "Month", "DayOfWeek", "Flight_Number_Reporting_Airline", "CRSDepTime", "CRSArrTime",
    "DepDelay", "ArrDelay", "ArrDel15", "Cancelled", "Diverted", "Distance", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]
MERGED_SAMPLE = [
    "src_file", "src_line", "FlightDate", "Month", "DayOfWeek", "Reporting_Airline",
    "Flight_Number_Reporting_Airline", "Tail_Number", "Origin", "OriginCityName", "OriginState",
    "Dest", "DestCityName", "DestState", "CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay",
    "ArrDel15", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay",
]


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows without the dropped columns; the named report columns, values unchanged."""
    return clean.drop_columns(tables.ontime_raw(spark, data_dir)).select(*DROP_COLUMNS_SAMPLE)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.ontime_raw(spark, data_dir)
    typed = clean.coerce_numeric(raw.select("row_id", *[c for c in NUMERIC_COLUMNS if c in raw.columns]))
    return typed.select(*COERCED_SAMPLE)


def parse_flight_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_flight_date(tables.ontime_raw(spark, data_dir).select("row_id", "FlightDate"))


def flight_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = clean.type_flights(tables.ontime_raw(spark, data_dir))
    return typed.select(
        "row_id", "status", "ScheduledDepHour", "ScheduledArrHour", "IsWeekend", "Route",
        "CarrierControlledDelay", "ExternalDelay", "DelayCauseTotal",
    )


def fill_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.ontime_raw(spark, data_dir).select("row_id", "Cancelled", "Diverted", "ArrDel15", *clean.CAUSES)
    return clean.cause_fill_report(clean.add_status(clean.coerce_numeric(raw)))


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job (class tables and audit) and return the written rows."""
    out = jobs.run_clean_job(spark, tables.ontime_raw(spark, data_dir))
    return jobs.read_class_tables(spark, out).select(*CLEAN_COLUMNS)


def _written_class(spark: SparkSession, data_dir: str, status: str, columns: list[str]) -> DataFrame:
    out = jobs.run_clean_job(spark, tables.ontime_raw(spark, data_dir), statuses=[status], audit=False)
    return jobs.read_class_tables(spark, out, status).select(*columns)


def flights_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_class(spark, data_dir, "analysis", [
        "row_id", "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin",
        "Dest", "CRSDepTime", "ArrDelay", "ArrDel15", "CarrierDelay", "WeatherDelay", "NASDelay",
        "SecurityDelay", "LateAircraftDelay", "ScheduledDepHour", "Route", "DelayCauseTotal",
    ])


def flights_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_class(spark, data_dir, "cancelled", [
        "row_id", "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin",
        "Dest", "CRSDepTime", "CancellationCode", "Diverted", "CarrierDelay", "Route", "DelayCauseTotal",
    ])


def flights_diverted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written_class(spark, data_dir, "diverted", [
        "row_id", "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin",
        "Dest", "CRSDepTime", "ArrDelay", "Route", "DelayCauseTotal",
    ])


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_audit(tables.ontime_raw(spark, data_dir))


def duplicate_flight_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.duplicate_flight_keys(tables.ontime_raw(spark, data_dir))


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine report beside a run's outputs and return it."""
    report = clean.coercion_failures(tables.ontime_raw(spark, data_dir))
    return jobs.write_and_read(spark, report, "coercion_failures")


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = jobs.export_clean_csv(spark, clean.clean_flights(tables.ontime_raw(spark, data_dir), whole_rows=True))
    back = jobs.read_exported_csv(spark, folder)
    return back.select(
        "status", "row_id", "FlightDate", "Reporting_Airline", "Origin", "Dest",
        "OriginCityName", "ArrDelay", "Route", "DelayCauseTotal",
    )


# ---------------------------------------------------------------- rollups

def rollup_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup_rows(spark, data_dir).select(
        "row_id", "Month", "Reporting_Airline", "OriginState", "DestState", "Route",
        "ArrDel15", "ArrDelay", "DepDelay", "ScheduledDepHour",
    )


def build_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four rollups in one job, store them together and return them."""
    folder = jobs.store_rollups(spark, stacked_rollups(spark, data_dir))
    return jobs.read_stored_rollups(spark, folder).select(*rollups.STACKED_COLUMNS)


def _stored_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    stacked = rollups.build_rollups(rollup_rows(spark, data_dir), kinds=[kind])
    folder = jobs.store_rollups(spark, stacked)
    return rollups.rollup_kind(jobs.read_stored_rollups(spark, folder), kind)


def route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_kind(spark, data_dir, "route")


def hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_kind(spark, data_dir, "hour")


def month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_kind(spark, data_dir, "month")


def state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored_kind(spark, data_dir, "state")


def merge_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollups built per delivery month, then combined into the rollups of all loads."""
    inputs = rollups.rollup_input(
        analysis(spark, data_dir).withColumn(
            "load", F.regexp_extract(F.col("src_file"), r"extracts/([^/]+)/", 1)
        ),
        keep=["load"],
    )
    per_load = rollups.build_rollups(inputs, by=["load"])
    return rollups.combine_loads(per_load.drop("load"))


def rollup_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    # The rollup input is stored once, so the cleaning is not planned again for
    # each of the check's reads of it.
    inputs = jobs.write_and_read(spark, rollup_rows(spark, data_dir), "rollup_input")
    return rollups.rollup_consistency(rollups.build_rollups(inputs), inputs)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.facet_values(rollup_of(spark, data_dir, "route"))


# ---------------------------------------------------------------- dashboard answers

def segment_filter(spark: SparkSession, data_dir: str, selection_: Selection = Selection()) -> DataFrame:
    return selection.segment_filter(rollup_of(spark, data_dir, "route"), selection_)


def route_summary(spark: SparkSession, data_dir: str, selection_: Selection = Selection()) -> DataFrame:
    return reports.route_summary(rollup_of(spark, data_dir, "route"), selection_)


def routes_over_volume(
    spark: SparkSession, data_dir: str, selection_: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
) -> DataFrame:
    return reports.routes_over_volume(route_summary(spark, data_dir, selection_), min_route_volume)


def top_routes(
    spark: SparkSession, data_dir: str, selection_: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME, k: int = TOP_ROUTES,
) -> DataFrame:
    return reports.top_routes(rollup_of(spark, data_dir, "route"), selection_, min_route_volume, k)


def top_routes_display(
    spark: SparkSession, data_dir: str, selection_: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
) -> DataFrame:
    return reports.with_display_order(top_routes(spark, data_dir, selection_, min_route_volume))


def hour_profile(spark: SparkSession, data_dir: str, selection_: Selection = Selection()) -> DataFrame:
    return reports.hour_profile(rollup_of(spark, data_dir, "hour"), selection_).orderBy("ScheduledDepHour")


def month_profile(spark: SparkSession, data_dir: str, selection_: Selection = Selection()) -> DataFrame:
    return reports.month_profile(rollup_of(spark, data_dir, "month"), selection_).orderBy("Month")


def state_profile(spark: SparkSession, data_dir: str, selection_: Selection = Selection()) -> DataFrame:
    return reports.state_profile(rollup_of(spark, data_dir, "state"), selection_).orderBy("OriginState")


def delay_report(
    spark: SparkSession, data_dir: str, selection_: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
) -> DataFrame:
    return reports.delay_report(stacked_rollups(spark, data_dir), selection_, min_route_volume)


def top_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.per_group_top_routes(rollup_of(spark, data_dir, "route"), "Reporting_Airline")


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.per_group_top_routes(rollup_of(spark, data_dir, "route"), "Month")


def hour_profile_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hour_profile_per_airline(rollup_of(spark, data_dir, "hour"))


def month_profile_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.month_profile_per_airline(rollup_of(spark, data_dir, "month"))


def state_profile_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.state_profile_per_month(rollup_of(spark, data_dir, "state"))


def route_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_month_trend(rollup_of(spark, data_dir, "route"))


# ---------------------------------------------------------------- stored requests

def normalized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.normalized_requests(tables.report_requests(spark, data_dir)).drop("requested_at")


def request_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.request_popularity(tables.report_requests(spark, data_dir))


def request_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_reports.request_reports(stacked_rollups(spark, data_dir), tables.report_requests(spark, data_dir))


def request_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_reports.request_top_routes(
        stacked_rollups(spark, data_dir), tables.report_requests(spark, data_dir)
    )


# ---------------------------------------------------------------- further analyses

def cleaned_with(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Cleaned rows that also carry some of the columns the cleaning drops."""
    from ..schema import ALL_DROPPED

    drop = [c for c in ALL_DROPPED if c not in keep]
    return clean.keep_first(clean.type_flights(tables.ontime_raw(spark, data_dir), drop=drop))


def cause_totals_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cause_totals_by_airline(analysis(spark, data_dir))


def route_delay_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_delay_cause_mix(analysis(spark, data_dir))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cancellation_rates(cleaned(spark, data_dir))


def weekend_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekend_delay_rate(analysis(spark, data_dir))


def arrival_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.arrival_hour_profile(analysis(spark, data_dir))


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_deliveries(tables.ontime_raw(spark, data_dir))


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airline_scorecard(cleaned(spark, data_dir))


def airport_departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airport_departure_delays(analysis(spark, data_dir))


def aircraft_daily_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    # The legs are stored once, so the two levels of the running count do not
    # each clean the raw rows.
    legs = jobs.write_and_read(spark, analytics.rotation_legs(analysis(spark, data_dir)), "rotation_legs")
    return analytics.aircraft_daily_rotation(legs)


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delay_histogram(analysis(spark, data_dir))


def cancellation_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cancellation_spikes(cleaned(spark, data_dir))


def route_hour_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.route_hour_risk(rollup_rows(spark, data_dir))


def taxi_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.taxi_times(analysis(spark, data_dir))


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.schedule_padding(analysis(spark, data_dir))


def distance_group_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = rollups.rollup_input(analysis(spark, data_dir), keep=["row_id", "DistanceGroup"])
    return analytics.distance_group_delays(inputs)


def cause_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cause_by_hour(analysis(spark, data_dir))


def weekly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_delay_trend(analysis(spark, data_dir))


def diversion_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cleaned_with(spark, data_dir, ["Div1Airport", "DivReachedDest", "DivArrDelay"])
    return analytics.diversion_airports(clean.class_rows(rows, "diverted"))


def delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.delay_quantiles(analysis(spark, data_dir))


def stored_delay_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rollups and segment sketches of every load side by side; answer all requests from the sketches."""
    flights = analysis(spark, data_dir).withColumns({
        "known_delay": F.col("ArrDelay"), "load": F.regexp_extract("src_file", r"extracts/([^/]+)/", 1),
    })
    inputs = jobs.write_and_read(spark, rollups.rollup_input(flights, keep=["known_delay", "Tail_Number", "load"]), "sketch_input")
    folder = jobs.store_rollups(spark, rollups.build_rollups(inputs))
    stored = jobs.store_sketches(spark, sketches.segment_sketches(inputs, by=("load",)), folder)
    return sketches.sketch_answers(stored, tables.report_requests(spark, data_dir))


def distinct_tails_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_tails_approx(cleaned(spark, data_dir))


def heavy_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_routes(rollup_rows(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.hub_rank(analysis(spark, data_dir))


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store the model, write test predictions with their log loss; return predictions."""
    return jobs.run_risk_model(spark, analysis(spark, data_dir))


# ---------------------------------------------------------------- disruptions

def delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruptions.delay_origins(analysis(spark, data_dir))


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruptions.disruption_episodes(disruptions.departure_hours(cleaned(spark, data_dir)))


def recovery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruptions.recovery_times(disruptions.departure_hours(cleaned(spark, data_dir)))


def delay_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruptions.delay_level_shifts(analysis(spark, data_dir))


def alike_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_routes.alike_routes(similar_routes.delay_profiles(rollup_rows(spark, data_dir)))


# ---------------------------------------------------------------- store and landing

def rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.rollup_refresh(tables.store_listing(spark, data_dir))


def store_listing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.store_listing_audit(tables.store_listing(spark, data_dir))


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing files, write the merged table and return it."""
    merged = landing.merge_extracts(tables.landing_lines(spark, data_dir))
    return jobs.write_and_read(spark, merged, "merged").select(*MERGED_SAMPLE)


def landing_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.landing_file_check(tables.landing_lines(spark, data_dir))


def missing_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.missing_required_columns(tables.landing_lines(spark, data_dir))


def incremental_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ontime_raw into class tables, then upsert the landing batch into them."""
    return jobs.incremental_clean(
        spark, tables.ontime_raw(spark, data_dir), tables.landing_lines(spark, data_dir)
    )


def delivery_to_report(
    spark: SparkSession, data_dir: str, selection_: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
) -> DataFrame:
    """Check, merge, clean and roll up one delivered folder, then answer the dashboard's questions."""
    lines = tables.read_table(spark, data_dir, "delivery_lines")
    return jobs.report_delivery(spark, lines, selection=selection_, min_route_volume=min_route_volume)


def rollup_month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rollups of the raw flights, add a delivery, and rebuild only the months it touches."""
    lines = tables.read_table(spark, data_dir, "delivery_lines")
    accepted = landing.join_files(lines, landing.loadable_files(landing.landing_file_check(lines)))
    flights = jobs.clean_two_loads(spark, tables.ontime_raw(spark, data_dir), accepted)
    folder = f"{flights}_rollups"
    first = jobs.read_loads(spark, flights).where("load = 'base' AND status = 'analysis'")
    rollup_store.write_months(rollups.build_rollups(rollups.rollup_input(first)), folder)
    touched = rollup_store.refresh_months(spark, flights, "landing", folder).withColumn("refreshed", F.lit(True))
    return rollup_store.read_months(spark, folder).join(touched, "Month", "left").select(
        *rollups.STACKED_COLUMNS, F.coalesce("refreshed", F.lit(False)).alias("refreshed")
    )


# ---------------------------------------------------------------- passengers, corrections, usage

def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.missed_connections(analysis(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Earliest arrivals from ``start``, or from the busiest airport, over the stored timetable."""
    flights = jobs.write_and_read(spark, journeys.timetable(cleaned(spark, data_dir)), "timetable")
    return journeys.earliest_arrivals(flights, start or journeys.busiest_origin(flights))


def seat_weighted_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = rollups.rollup_input(analysis(spark, data_dir), keep=["FlightDate", "Tail_Number"])
    return journeys.seat_weighted_delays(flights, tables.read_table(spark, data_dir, "fleet_cabins"))


def airline_adjusted_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.airline_adjusted_delays(rollup_of(spark, data_dir, "hour"))


def delivery_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.delivery_corrections(tables.ontime_raw(spark, data_dir))


def filter_changes_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = tables.read_table(spark, data_dir, "request_sessions")
    return usage.filter_changes_per_session(tables.report_requests(spark, data_dir), sessions)


def filters_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.filters_used_together(tables.report_requests(spark, data_dir))


def request_answer_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = tables.read_table(spark, data_dir, "request_answers")
    return usage.request_answer_latency(tables.report_requests(spark, data_dir), answers)
