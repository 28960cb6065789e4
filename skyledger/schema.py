"""Column lists and constants of the on-time flight extracts.

Every list here names columns of the monthly on-time performance extracts, as
they arrive in CSV form. Operators take column names as arguments; this module
supplies the flight-specific lists they are called with.
"""

from __future__ import annotations

# Text that the extracts use for a missing value, besides the empty field.
# A field equal to one of these (exactly, case and spaces included) is null.
NULL_TOKENS = [
    "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Columns removed by the cleaning job: airline and airport identifiers,
# diversion totals, extra ground time and a blank trailing header field.
DROP_COLUMNS = [
    "Unnamed: 109",
    "DOT_ID_Reporting_Airline",
    "IATA_CODE_Reporting_Airline",
    "OriginAirportID",
    "OriginAirportSeqID",
    "OriginCityMarketID",
    "OriginStateFips",
    "OriginWac",
    "DestAirportID",
    "DestAirportSeqID",
    "DestCityMarketID",
    "DestStateFips",
    "DestWac",
    "DivAirportLandings",
    "DivReachedDest",
    "DivActualElapsedTime",
    "DivArrDelay",
    "DivDistance",
    "FirstDepTime",
    "TotalAddGTime",
    "LongestAddGTime",
]

# Per-leg diversion fields, repeated for diversions 1 to 5.
DIVERSION_FIELDS = [
    "Airport", "AirportID", "AirportSeqID", "WheelsOn",
    "TotalGTime", "LongestGTime", "WheelsOff", "TailNum",
]


def diversion_columns(legs: int = 5) -> list[str]:
    """Names ``Div{i}{field}`` for every diversion leg, in extract order."""
    return [f"Div{i}{field}" for i in range(1, legs + 1) for field in DIVERSION_FIELDS]


ALL_DROPPED = DROP_COLUMNS + diversion_columns()

# The five delay-cause columns, minutes of arrival delay by cause.
CAUSES = [
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
]

# Fields typed as numbers by the cleaning job.
NUMERIC_COLUMNS = [
    "Year",
    "Quarter",
    "Month",
    "DayofMonth",
    "DayOfWeek",
    "Flight_Number_Reporting_Airline",
    "CRSDepTime",
    "DepTime",
    "DepDelay",
    "DepDelayMinutes",
    "DepDel15",
    "DepartureDelayGroups",
    "TaxiOut",
    "WheelsOff",
    "WheelsOn",
    "TaxiIn",
    "CRSArrTime",
    "ArrTime",
    "ArrDelay",
    "ArrDelayMinutes",
    "ArrDel15",
    "ArrivalDelayGroups",
    "Cancelled",
    "Diverted",
    "CRSElapsedTime",
    "ActualElapsedTime",
    "AirTime",
    "Flights",
    "Distance",
    "DistanceGroup",
] + CAUSES

# A flight's identity: two rows with equal typed values here are the same flight.
FLIGHT_KEY = [
    "FlightDate",
    "Reporting_Airline",
    "Flight_Number_Reporting_Airline",
    "Origin",
    "Dest",
    "CRSDepTime",
]

# The dashboard segment: every rollup is keyed by these four columns.
SEGMENT = ["Reporting_Airline", "Month", "OriginState", "DestState"]

# Columns the cleaning needs in a file's header, and those the rollups add.
REQUIRED_FOR_CLEAN = [
    "FlightDate", "Reporting_Airline", "Origin", "Dest", "CancellationCode",
    "Cancelled", "Diverted",
] + CAUSES + [
    "DayOfWeek", "CRSDepTime", "CRSArrTime", "ArrDel15", "Flight_Number_Reporting_Airline",
]
REQUIRED_FOR_ROLLUP = ["Month", "OriginState", "DestState", "ArrDelay", "DepDelay"]

STATUSES = ["analysis", "cancelled", "diverted"]
ROLLUP_KINDS = ["route", "hour", "month", "state"]

# Month numbers and the labels the dashboard shows for them.
MONTH_LABELS = {
    1: "Jan", 2: "Feb", 3: "Mar", 4: "Apr", 5: "May", 6: "Jun",
    7: "Jul", 8: "Aug", 9: "Sep", 10: "Oct", 11: "Nov", 12: "Dec",
}

UNKNOWN = "Unknown"
DEFAULT_MIN_ROUTE_VOLUME = 500
TOP_ROUTES = 15
