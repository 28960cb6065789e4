"""DuckDB SQL that states the result of each flight query, for use as a test oracle.

The statements run over views named after the input tables (``ontime_raw``,
``report_requests``, ``store_listing``). They are written independently of the
Spark code, directly from the rules the queries follow, so agreement between the
two is evidence that both follow them.
"""

from __future__ import annotations

from ..schema import CAUSES, NULL_TOKENS, NUMERIC_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
_ISO = r"\d{4}-\d{2}-\d{2}"
_US = r"(\d{1,2})/(\d{1,2})/(\d{4})( +\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?( *[AaPp][Mm])?)?"
_TEXT = [
    "Reporting_Airline", "Origin", "Dest", "OriginState", "DestState", "CancellationCode",
    "Tail_Number", "OriginCityName", "Div1Airport", "DivReachedDest", "DivArrDelay",
]


def _text(c: str) -> str:
    return f"CASE WHEN \"{c}\" = '' OR \"{c}\" IN ({_TOKENS}) THEN NULL ELSE \"{c}\" END"


def _number(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(\"{c}\", '{_NUMBER}', 1), '') AS DOUBLE)"


def _date(c: str) -> str:
    d = (
        f"CASE WHEN regexp_full_match(\"{c}\", '{_ISO}') THEN TRY_CAST(\"{c}\" AS DATE) "
        f"WHEN regexp_full_match(\"{c}\", '{_US}') THEN TRY_CAST("
        f"regexp_extract(\"{c}\", '^{_US}$', 3) || '-' || lpad(regexp_extract(\"{c}\", '^{_US}$', 1), 2, '0')"
        f" || '-' || lpad(regexp_extract(\"{c}\", '^{_US}$', 2), 2, '0') AS DATE) END"
    )
    return f"CASE WHEN year({d}) >= 1 THEN {d} END"


_fill = ",\n    ".join(
    f"CASE WHEN status = 'analysis' AND coalesce(ArrDel15, 0) = 0 THEN coalesce({c}, 0) ELSE {c} END AS {c}"
    for c in CAUSES
)
_typed_cols = ",\n    ".join(
    [f"{_date('FlightDate')} AS FlightDate"]
    + [f"{_number(c)} AS {c}" for c in NUMERIC_COLUMNS]
    + [f"{_text(c)} AS {c}" for c in _TEXT]
)
_hour = "CASE WHEN isfinite({c}) THEN CAST(floor({c} / 100) AS BIGINT) END"

# Typed raw rows with status, cause fill and derived columns, before dropping repeats.
TYPED_FLIGHTS_CTE = f"""
typed AS (
  SELECT row_id, src_file, src_line,
    {_typed_cols}
  FROM ontime_raw
),
classed AS (
  SELECT *, CASE WHEN Cancelled = 1 THEN 'cancelled' WHEN Diverted = 1 THEN 'diverted'
                 ELSE 'analysis' END AS status
  FROM typed
),
filled AS (
  SELECT * REPLACE (
    {_fill})
  FROM classed
),
derived AS (
  SELECT *,
    {_hour.format(c='CRSDepTime')} AS ScheduledDepHour,
    {_hour.format(c='CRSArrTime')} AS ScheduledArrHour,
    CAST(CASE WHEN DayOfWeek IN (6, 7) THEN 1 ELSE 0 END AS BIGINT) AS IsWeekend,
    Origin || '-' || Dest AS Route,
    CarrierDelay + LateAircraftDelay AS CarrierControlledDelay,
    WeatherDelay + NASDelay + SecurityDelay AS ExternalDelay,
    {' + '.join(f'coalesce({c}, 0)' for c in CAUSES)} AS DelayCauseTotal
  FROM filled
)"""

# Cleaned rows: the first row (lowest row_id) per status and flight key.
CLEANED_CTE = TYPED_FLIGHTS_CTE + """,
cleaned AS (
  SELECT * FROM derived
  QUALIFY row_number() OVER (
    PARTITION BY status, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline,
                 Origin, Dest, CRSDepTime
    ORDER BY row_id) = 1
),
analysis AS (SELECT * FROM cleaned WHERE status = 'analysis')"""

# The rollup input and the four rollups.
ROLLUPS_CTE = CLEANED_CTE + """,
ri AS (
  SELECT row_id, DistanceGroup,
    CASE WHEN Month = floor(Month) THEN CAST(Month AS BIGINT) END AS Month,
    coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline,
    coalesce(OriginState, 'Unknown') AS OriginState,
    coalesce(DestState, 'Unknown') AS DestState,
    coalesce(Route, 'Unknown') AS Route,
    coalesce(ArrDel15, 0) AS ArrDel15, coalesce(ArrDelay, 0) AS ArrDelay,
    coalesce(DepDelay, 0) AS DepDelay,
    CASE WHEN ScheduledDepHour = 24 THEN 0 ELSE ScheduledDepHour END AS ScheduledDepHour
  FROM analysis
),
route_r AS (
  SELECT Reporting_Airline, Month, OriginState, DestState, Route, count(*) AS flights,
         sum(ArrDel15) AS delayed_flights, sum(ArrDelay) AS arr_delay_total
  FROM ri WHERE Month IS NOT NULL GROUP BY ALL
),
hour_r AS (
  SELECT Reporting_Airline, Month, OriginState, DestState, ScheduledDepHour, count(*) AS flights,
         sum(ArrDel15) AS delayed_flights
  FROM ri WHERE Month IS NOT NULL AND ScheduledDepHour IS NOT NULL GROUP BY ALL
),
month_r AS (
  SELECT Reporting_Airline, Month, OriginState, DestState, count(*) AS flights,
         sum(ArrDel15) AS delayed_flights, sum(ArrDelay) AS arr_delay_total
  FROM ri WHERE Month IS NOT NULL GROUP BY ALL
),
state_r AS (
  SELECT Reporting_Airline, Month, OriginState, DestState, count(*) AS flights,
         sum(DepDelay) AS dep_delay_total
  FROM ri WHERE Month IS NOT NULL GROUP BY ALL
),
stacked AS (
  SELECT 'route' AS rollup, Reporting_Airline, Month, OriginState, DestState, Route,
         CAST(NULL AS BIGINT) AS ScheduledDepHour, flights, delayed_flights, arr_delay_total,
         CAST(NULL AS DOUBLE) AS dep_delay_total FROM route_r
  UNION ALL
  SELECT 'hour', Reporting_Airline, Month, OriginState, DestState, NULL, ScheduledDepHour, flights,
         delayed_flights, NULL, NULL FROM hour_r
  UNION ALL
  SELECT 'month', Reporting_Airline, Month, OriginState, DestState, NULL, NULL, flights,
         delayed_flights, arr_delay_total, NULL FROM month_r
  UNION ALL
  SELECT 'state', Reporting_Airline, Month, OriginState, DestState, NULL, NULL, flights,
         NULL, NULL, dep_delay_total FROM state_r
)"""

_HOUR_LABEL = """CASE WHEN {h} = 0 THEN '12 AM' WHEN {h} = 12 THEN '12 PM'
  WHEN {h} < 12 THEN CAST({h} AS VARCHAR) || ' AM' ELSE CAST({h} - 12 AS VARCHAR) || ' PM' END"""
_MONTH_LABEL = "CASE {m} " + " ".join(
    f"WHEN {i} THEN '{name}'" for i, name in enumerate(
        ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"], start=1)
) + " END"


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


DROP_COLUMNS_SQL = """
SELECT row_id, src_file, src_line, "Year", FlightDate, Reporting_Airline, Tail_Number,
  Flight_Number_Reporting_Airline, Origin, OriginCityName, OriginState, OriginStateName, Dest,
  DestCityName, DestState, DestStateName, CRSDepTime, DepTimeBlk, ArrTimeBlk, ArrDelay, Cancelled,
  Diverted, DistanceGroup, LateAircraftDelay
FROM ontime_raw
"""

COERCE_NUMERIC_SQL = "SELECT row_id, " + ", ".join(
    f"{_number(c)} AS {c}" for c in [
        "Month", "DayOfWeek", "Flight_Number_Reporting_Airline", "CRSDepTime", "CRSArrTime",
        "DepDelay", "ArrDelay", "ArrDel15", "Cancelled", "Diverted", "Distance", *CAUSES]
) + " FROM ontime_raw"

PARSE_FLIGHT_DATE_SQL = f"SELECT row_id, {_date('FlightDate')} AS FlightDate FROM ontime_raw"

FLIGHT_DERIVED_COLUMNS_SQL = _with(TYPED_FLIGHTS_CTE, """
SELECT row_id, status, ScheduledDepHour, ScheduledArrHour, IsWeekend, Route,
       CarrierControlledDelay, ExternalDelay, DelayCauseTotal
FROM derived
""")

FILL_CAUSES_SQL = _with(TYPED_FLIGHTS_CTE, f"""
SELECT f.row_id, {', '.join('f.' + c for c in CAUSES)},
  CAST({' + '.join(f"(CASE WHEN c.{c} IS NULL AND f.{c} IS NOT NULL THEN 1 ELSE 0 END)" for c in CAUSES)}
       AS BIGINT) AS filled
FROM filled f JOIN classed c USING (row_id)
WHERE f.status = 'analysis'
""")

_CLEAN_COLS = """row_id, status, FlightDate, Month, DayOfWeek, Reporting_Airline,
  Flight_Number_Reporting_Airline, Origin, OriginState, Dest, DestState, CRSDepTime, CRSArrTime,
  DepDelay, ArrDelay, ArrDel15, Cancelled, CancellationCode, Diverted, CarrierDelay, WeatherDelay,
  NASDelay, SecurityDelay, LateAircraftDelay, ScheduledDepHour, ScheduledArrHour, IsWeekend, Route,
  CarrierControlledDelay, ExternalDelay, DelayCauseTotal"""

CLEAN_FLIGHTS_SQL = _with(CLEANED_CTE, f"SELECT {_CLEAN_COLS} FROM cleaned")

FLIGHTS_ANALYSIS_SQL = _with(CLEANED_CTE, """
SELECT row_id, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  CRSDepTime, ArrDelay, ArrDel15, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay,
  LateAircraftDelay, ScheduledDepHour, Route, DelayCauseTotal
FROM cleaned WHERE status = 'analysis'
""")

FLIGHTS_CANCELLED_SQL = _with(CLEANED_CTE, """
SELECT row_id, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  CRSDepTime, CancellationCode, Diverted, CarrierDelay, Route, DelayCauseTotal
FROM cleaned WHERE status = 'cancelled'
""")

FLIGHTS_DIVERTED_SQL = _with(CLEANED_CTE, """
SELECT row_id, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  CRSDepTime, ArrDelay, Route, DelayCauseTotal
FROM cleaned WHERE status = 'diverted'
""")

CLEAN_AUDIT_SQL = _with(CLEANED_CTE, """
SELECT (SELECT count(*) FROM ontime_raw) AS processed_rows,
  count(*) FILTER (WHERE status = 'analysis') AS analysis_rows,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled_rows,
  count(*) FILTER (WHERE status = 'diverted') AS diverted_rows
FROM cleaned
""")

DUPLICATE_FLIGHT_KEYS_SQL = _with(TYPED_FLIGHTS_CTE, """
SELECT status, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest,
  CRSDepTime, count(*) AS copies, min(row_id) AS kept_row_id, max(row_id) AS last_row_id,
  (count(DISTINCT ArrDelay) > 1 OR (count(ArrDelay) > 0 AND count(ArrDelay) < count(*))) AS delays_differ
FROM derived
GROUP BY ALL
HAVING count(*) >= 2
""")

_CHECKED = ["FlightDate", *NUMERIC_COLUMNS]
COERCION_FAILURES_SQL = "WITH cells AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, \"{c}\" AS raw_value, row_id, "
    f"{_date(c) if c == 'FlightDate' else _number(c)} IS NULL AS failed FROM ontime_raw"
    for c in _CHECKED
) + f"""
)
SELECT column_name, raw_value, count(*) AS rows, min(row_id) AS first_row_id
FROM cells
WHERE raw_value IS NOT NULL AND raw_value <> '' AND raw_value NOT IN ({_TOKENS}) AND failed
GROUP BY ALL
"""

ROLLUP_INPUT_SQL = _with(ROLLUPS_CTE, """
SELECT row_id, Month, Reporting_Airline, OriginState, DestState, Route, ArrDel15, ArrDelay,
  DepDelay, ScheduledDepHour FROM ri
""")

ROUTE_ROLLUP_SQL = _with(ROLLUPS_CTE, "SELECT * FROM route_r")
HOUR_ROLLUP_SQL = _with(ROLLUPS_CTE, "SELECT * FROM hour_r")
MONTH_ROLLUP_SQL = _with(ROLLUPS_CTE, "SELECT * FROM month_r")
STATE_ROLLUP_SQL = _with(ROLLUPS_CTE, "SELECT * FROM state_r")
BUILD_ROLLUPS_SQL = _with(ROLLUPS_CTE, "SELECT * FROM stacked")

ROLLUP_CONSISTENCY_SQL = _with(ROLLUPS_CTE, """,
per_kind AS (
  SELECT rollup, count(*) AS rows, CAST(sum(flights) AS BIGINT) AS flights,
    sum(delayed_flights) AS delayed_flights, sum(arr_delay_total) AS arr_delay_total,
    sum(dep_delay_total) AS dep_delay_total
  FROM stacked GROUP BY rollup
),
expected AS (
  SELECT count(*) AS dated, count(*) FILTER (WHERE ScheduledDepHour IS NULL) AS no_hour
  FROM ri WHERE Month IS NOT NULL
)
SELECT p.*,
  (CASE WHEN rollup = 'hour' THEN flights = (SELECT dated - no_hour FROM expected)
        ELSE flights = (SELECT dated FROM expected) END)
  AND (SELECT max(flights) = min(flights) FROM per_kind WHERE rollup IN ('route', 'month', 'state'))
  AND (SELECT max(flights) FILTER (WHERE rollup = 'hour') <= max(flights) FILTER (WHERE rollup = 'route')
       FROM per_kind) AS ok
FROM per_kind p
""")

FACET_VALUES_SQL = _with(ROLLUPS_CTE, """,
vals AS (
  SELECT DISTINCT 'Reporting_Airline' AS dimension, Reporting_Airline AS value FROM route_r
  UNION SELECT 'Month', CAST(Month AS VARCHAR) FROM route_r
  UNION SELECT 'OriginState', OriginState FROM route_r
  UNION SELECT 'DestState', DestState FROM route_r
)
SELECT dimension, value, row_number() OVER (
  PARTITION BY dimension
  ORDER BY CASE WHEN dimension = 'Month' THEN CAST(value AS BIGINT) END NULLS LAST, value) AS position
FROM vals WHERE value IS NOT NULL
""")

SEGMENT_FILTER_SQL = _with(ROLLUPS_CTE, "SELECT * FROM route_r")

_ROUTE_SUMMARY = """,
summary AS (
  SELECT Route, CAST(sum(flights) AS BIGINT) AS flights, sum(delayed_flights) AS delayed_flights,
    sum(arr_delay_total) AS arr_delay_total
  FROM route_r GROUP BY Route
),
summary_r AS (
  SELECT *, delayed_flights / flights AS delay_rate, arr_delay_total / flights AS avg_arr_delay
  FROM summary
)"""

ROUTE_SUMMARY_SQL = _with(ROLLUPS_CTE + _ROUTE_SUMMARY, "SELECT * FROM summary_r")
ROUTES_OVER_VOLUME_SQL = _with(ROLLUPS_CTE + _ROUTE_SUMMARY, "SELECT * FROM summary_r WHERE flights >= 500")

_TOP = _ROUTE_SUMMARY + """,
top AS (
  SELECT row_number() OVER (ORDER BY delay_rate DESC, flights DESC, Route) AS rank, *
  FROM summary_r WHERE flights >= 500
  QUALIFY rank <= 15
)"""
TOP_ROUTES_SQL = _with(ROLLUPS_CTE + _TOP, "SELECT * FROM top")
TOP_ROUTES_DISPLAY_SQL = _with(ROLLUPS_CTE + _TOP, """
SELECT row_number() OVER (ORDER BY delay_rate, flights DESC, Route) AS display_order, * FROM top""")

_HOUR_PROFILE = """,
hour_p AS (
  SELECT ScheduledDepHour, CAST(sum(flights) AS BIGINT) AS flights, sum(delayed_flights) AS delayed_flights
  FROM hour_r GROUP BY ScheduledDepHour
)"""
HOUR_PROFILE_SQL = _with(ROLLUPS_CTE + _HOUR_PROFILE, f"""
SELECT *, delayed_flights / flights AS delay_rate, {_HOUR_LABEL.format(h='ScheduledDepHour')} AS hour_label
FROM hour_p
""")

_MONTH_PROFILE = """,
month_p AS (
  SELECT Month, CAST(sum(flights) AS BIGINT) AS flights, sum(delayed_flights) AS delayed_flights,
    sum(arr_delay_total) AS arr_delay_total
  FROM month_r GROUP BY Month
)"""
MONTH_PROFILE_SQL = _with(ROLLUPS_CTE + _MONTH_PROFILE, f"""
SELECT *, delayed_flights / flights AS delay_rate, arr_delay_total / flights AS avg_arr_delay,
  {_MONTH_LABEL.format(m='Month')} AS month_label
FROM month_p
""")

_STATE_PROFILE = """,
state_p AS (
  SELECT OriginState, CAST(sum(flights) AS BIGINT) AS flights, sum(dep_delay_total) AS dep_delay_total
  FROM state_r GROUP BY OriginState
)"""
STATE_PROFILE_SQL = _with(ROLLUPS_CTE + _STATE_PROFILE, """
SELECT *, dep_delay_total / flights AS avg_dep_delay FROM state_p
""")

DELAY_REPORT_SQL = _with(ROLLUPS_CTE + _TOP + _HOUR_PROFILE + _MONTH_PROFILE + _STATE_PROFILE, f"""
SELECT 'route' AS result, rank, Route, CAST(NULL AS BIGINT) AS ScheduledDepHour,
  CAST(NULL AS BIGINT) AS Month, CAST(NULL AS VARCHAR) AS OriginState, flights, delayed_flights,
  arr_delay_total, CAST(NULL AS DOUBLE) AS dep_delay_total, delay_rate, avg_arr_delay,
  CAST(NULL AS DOUBLE) AS avg_dep_delay, CAST(NULL AS VARCHAR) AS label
FROM top
UNION ALL
SELECT 'hour', NULL, NULL, ScheduledDepHour, NULL, NULL, flights, delayed_flights, NULL, NULL,
  delayed_flights / flights, NULL, NULL, {_HOUR_LABEL.format(h='ScheduledDepHour')}
FROM hour_p
UNION ALL
SELECT 'month', NULL, NULL, NULL, Month, NULL, flights, delayed_flights, arr_delay_total, NULL,
  delayed_flights / flights, arr_delay_total / flights, NULL, {_MONTH_LABEL.format(m='Month')}
FROM month_p
UNION ALL
SELECT 'state', NULL, NULL, NULL, NULL, OriginState, flights, NULL, NULL, dep_delay_total,
  NULL, NULL, dep_delay_total / flights, NULL
FROM state_p
""")

_PER_GROUP_TOP = """,
g AS (
  SELECT {g}, Route, CAST(sum(flights) AS BIGINT) AS flights, sum(delayed_flights) AS delayed_flights,
    sum(arr_delay_total) AS arr_delay_total
  FROM route_r GROUP BY {g}, Route
)
SELECT {g}, row_number() OVER (PARTITION BY {g} ORDER BY delayed_flights / flights DESC, flights DESC, Route)
    AS rank,
  Route, flights, delayed_flights, arr_delay_total, delayed_flights / flights AS delay_rate,
  arr_delay_total / flights AS avg_arr_delay
FROM g WHERE flights >= 500
QUALIFY rank <= 15
"""
TOP_ROUTES_PER_AIRLINE_SQL = _with(ROLLUPS_CTE, _PER_GROUP_TOP.format(g="Reporting_Airline"))
TOP_ROUTES_PER_MONTH_SQL = _with(ROLLUPS_CTE, _PER_GROUP_TOP.format(g="Month"))

HOUR_PROFILE_PER_AIRLINE_SQL = _with(ROLLUPS_CTE, f"""
SELECT Reporting_Airline, ScheduledDepHour, CAST(sum(flights) AS BIGINT) AS flights,
  sum(delayed_flights) AS delayed_flights, sum(delayed_flights) / sum(flights) AS delay_rate,
  {_HOUR_LABEL.format(h='ScheduledDepHour')} AS hour_label
FROM hour_r GROUP BY Reporting_Airline, ScheduledDepHour
""")

MONTH_PROFILE_PER_AIRLINE_SQL = _with(ROLLUPS_CTE, f"""
SELECT Reporting_Airline, Month, CAST(sum(flights) AS BIGINT) AS flights,
  sum(delayed_flights) AS delayed_flights, sum(arr_delay_total) AS arr_delay_total,
  sum(delayed_flights) / sum(flights) AS delay_rate, sum(arr_delay_total) / sum(flights) AS avg_arr_delay,
  {_MONTH_LABEL.format(m='Month')} AS month_label
FROM month_r GROUP BY Reporting_Airline, Month
""")

STATE_PROFILE_PER_MONTH_SQL = _with(ROLLUPS_CTE, """
SELECT Month, OriginState, CAST(sum(flights) AS BIGINT) AS flights, sum(dep_delay_total) AS dep_delay_total,
  sum(dep_delay_total) / sum(flights) AS avg_dep_delay
FROM state_r GROUP BY Month, OriginState""")

ROUTE_MONTH_TREND_SQL = _with(ROLLUPS_CTE, """,
rm AS (
  SELECT Route, Month, CAST(sum(flights) AS BIGINT) AS flights,
    sum(delayed_flights) / sum(flights) AS delay_rate
  FROM route_r WHERE Month BETWEEN 1 AND 12 GROUP BY Route, Month
)
SELECT a.Route, a.Month, a.flights, a.delay_rate, b.delay_rate AS prev_delay_rate,
  a.delay_rate - b.delay_rate AS change
FROM rm a LEFT JOIN rm b ON a.Route = b.Route AND b.Month = a.Month - 1
""")

_NORMALIZED = """
norm AS (
  SELECT request_id, requested_at, min_route_volume,
    CASE WHEN len(list_filter(airlines, lambda x: x IS NOT NULL AND x <> 'ALL')) > 0
      THEN list_sort(list_distinct(list_filter(airlines, lambda x: x IS NOT NULL AND x <> 'ALL'))) END AS airlines,
    CASE WHEN len(list_filter(months, lambda x: x IS NOT NULL)) > 0
      THEN list_sort(list_distinct(list_filter(months, lambda x: x IS NOT NULL))) END AS months,
    CASE WHEN len(list_filter(origin_states, lambda x: x IS NOT NULL AND x <> 'ALL')) > 0
      THEN list_sort(list_distinct(list_filter(origin_states, lambda x: x IS NOT NULL AND x <> 'ALL'))) END
      AS origin_states,
    CASE WHEN len(list_filter(dest_states, lambda x: x IS NOT NULL AND x <> 'ALL')) > 0
      THEN list_sort(list_distinct(list_filter(dest_states, lambda x: x IS NOT NULL AND x <> 'ALL'))) END
      AS dest_states
  FROM report_requests
)"""

NORMALIZED_REQUESTS_SQL = _with(_NORMALIZED, """
SELECT request_id, airlines, months, origin_states, dest_states,
  CAST((airlines IS NOT NULL)::INT + (months IS NOT NULL)::INT + (origin_states IS NOT NULL)::INT
       + (dest_states IS NOT NULL)::INT AS BIGINT) AS active_filters,
  min_route_volume
FROM norm
""")

REQUEST_POPULARITY_SQL = _with(_NORMALIZED, """
SELECT min(request_id) AS first_request_id, airlines, months, origin_states, dest_states,
  min_route_volume, count(*) AS requests, min(requested_at) AS first_at, max(requested_at) AS last_at
FROM norm
GROUP BY airlines, months, origin_states, dest_states, min_route_volume
""")

_MATCHED = """,
""" + _NORMALIZED.strip() + """,
matched AS (
  SELECT n.request_id, n.min_route_volume, s.*
  FROM norm n JOIN stacked s
    ON (n.airlines IS NULL OR list_contains(n.airlines, s.Reporting_Airline))
   AND (n.months IS NULL OR list_contains(n.months, s.Month))
   AND (n.origin_states IS NULL OR list_contains(n.origin_states, s.OriginState))
   AND (n.dest_states IS NULL OR list_contains(n.dest_states, s.DestState))
),
req_routes AS (
  SELECT request_id, Route, CAST(sum(flights) AS BIGINT) AS flights, sum(delayed_flights) AS delayed_flights,
    sum(arr_delay_total) AS arr_delay_total, any_value(min_route_volume) AS min_route_volume
  FROM matched WHERE rollup = 'route' GROUP BY request_id, Route
),
req_top AS (
  SELECT request_id, row_number() OVER (
      PARTITION BY request_id ORDER BY delayed_flights / flights DESC, flights DESC, Route) AS rank,
    Route, flights, delayed_flights, arr_delay_total, delayed_flights / flights AS delay_rate,
    arr_delay_total / flights AS avg_arr_delay
  FROM req_routes WHERE flights >= min_route_volume
  QUALIFY rank <= 15
)"""

REQUEST_TOP_ROUTES_SQL = _with(ROLLUPS_CTE + _MATCHED, "SELECT * FROM req_top")

REQUEST_REPORTS_SQL = _with(ROLLUPS_CTE + _MATCHED, f"""
SELECT request_id, 'route' AS result, rank, Route, CAST(NULL AS BIGINT) AS ScheduledDepHour,
  CAST(NULL AS BIGINT) AS Month, CAST(NULL AS VARCHAR) AS OriginState, flights, delayed_flights,
  arr_delay_total, CAST(NULL AS DOUBLE) AS dep_delay_total, delay_rate, avg_arr_delay,
  CAST(NULL AS DOUBLE) AS avg_dep_delay, CAST(NULL AS VARCHAR) AS label
FROM req_top
UNION ALL
SELECT request_id, 'hour', NULL, NULL, ScheduledDepHour, NULL, NULL, CAST(sum(flights) AS BIGINT),
  sum(delayed_flights), NULL, NULL, sum(delayed_flights) / sum(flights), NULL, NULL,
  {_HOUR_LABEL.format(h='ScheduledDepHour')}
FROM matched WHERE rollup = 'hour' GROUP BY request_id, ScheduledDepHour
UNION ALL
SELECT request_id, 'month', NULL, NULL, NULL, Month, NULL, CAST(sum(flights) AS BIGINT),
  sum(delayed_flights), sum(arr_delay_total), NULL, sum(delayed_flights) / sum(flights),
  sum(arr_delay_total) / sum(flights), NULL, {_MONTH_LABEL.format(m='Month')}
FROM matched WHERE rollup = 'month' GROUP BY request_id, Month
UNION ALL
SELECT request_id, 'state', NULL, NULL, NULL, NULL, OriginState, CAST(sum(flights) AS BIGINT), NULL,
  NULL, sum(dep_delay_total), NULL, NULL, sum(dep_delay_total) / sum(flights), NULL
FROM matched WHERE rollup = 'state' GROUP BY request_id, OriginState
""")

_CONTROLS = ["airlines", "months", "origin_states", "dest_states", "min_route_volume"]
FILTER_CHANGES_PER_SESSION_SQL = _with(_NORMALIZED, f""",
asked AS (
  SELECT s.session_id, s.user_id, r.requested_at, n.* FROM norm n
  JOIN report_requests r USING (request_id) JOIN request_sessions s USING (request_id) WHERE s.session_id IS NOT NULL
),
steps AS ({" UNION ALL ".join(f"""
  SELECT '{c}' AS control, session_id, user_id, {c} IS NULL AS empty, row_number() OVER w > 1 AS follows,
    {c} IS DISTINCT FROM lag({c}) OVER w AS changed
  FROM asked WINDOW w AS (PARTITION BY session_id ORDER BY requested_at, request_id)""" for c in _CONTROLS)}
)
SELECT c.control, count(*) FILTER (follows AND changed) AS changes, count(*) FILTER (follows AND changed AND empty) AS cleared,
  count(DISTINCT session_id) FILTER (follows AND changed) AS sessions, count(DISTINCT user_id) FILTER (follows AND changed) AS users,
  count(*) FILTER (follows AND changed) / nullif(count(*) FILTER (follows), 0) AS change_share
FROM (SELECT unnest({_CONTROLS}) AS control) c LEFT JOIN steps USING (control) GROUP BY c.control
""")

_CORRECTABLE = ["DepDelay", "ArrDelay", "ArrDel15", "Cancelled", "Diverted", *CAUSES]
DELIVERY_CORRECTIONS_SQL = _with(TYPED_FLIGHTS_CTE, ",\nchanges AS (" + " UNION ALL ".join(f"""
  SELECT row_id, '{c}' AS column_name, lag(row_id) OVER w AS previous_row_id, src_file, lag({c}) OVER w AS old_value, {c} AS new_value
  FROM typed WINDOW w AS (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, Origin, Dest, CRSDepTime ORDER BY row_id)"""
    for c in _CORRECTABLE) + """
)
SELECT * FROM changes WHERE previous_row_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
""")

CAUSE_TOTALS_BY_AIRLINE_SQL = _with(CLEANED_CTE, """
SELECT coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline, count(*) AS flights,
  count(*) FILTER (WHERE ArrDel15 = 1) AS delayed_flights,
  sum(CarrierDelay) AS carrier_total, sum(WeatherDelay) AS weather_total, sum(NASDelay) AS nas_total,
  sum(SecurityDelay) AS security_total, sum(LateAircraftDelay) AS late_aircraft_total,
  sum(CarrierControlledDelay) AS carrier_controlled_total, sum(ExternalDelay) AS external_total,
  sum(DelayCauseTotal) AS cause_total
FROM analysis GROUP BY 1
""")

ROUTE_DELAY_CAUSE_MIX_SQL = _with(CLEANED_CTE, """,
r AS (
  SELECT Route, count(*) AS delayed_flights,
    coalesce(sum(CarrierDelay), 0) AS carrier_minutes, coalesce(sum(WeatherDelay), 0) AS weather_minutes,
    coalesce(sum(NASDelay), 0) AS nas_minutes, coalesce(sum(SecurityDelay), 0) AS security_minutes,
    coalesce(sum(LateAircraftDelay), 0) AS late_aircraft_minutes
  FROM analysis WHERE Route IS NOT NULL AND ArrDel15 = 1 GROUP BY Route
),
t AS (
  SELECT *, carrier_minutes + weather_minutes + nas_minutes + security_minutes + late_aircraft_minutes
    AS cause_minutes,
    greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) AS top
  FROM r
)
SELECT Route, delayed_flights, carrier_minutes, weather_minutes, nas_minutes, security_minutes,
  late_aircraft_minutes, cause_minutes,
  CASE WHEN cause_minutes <> 0 THEN carrier_minutes / cause_minutes END AS carrier_share,
  CASE WHEN cause_minutes <> 0 THEN weather_minutes / cause_minutes END AS weather_share,
  CASE WHEN cause_minutes <> 0 THEN nas_minutes / cause_minutes END AS nas_share,
  CASE WHEN cause_minutes <> 0 THEN security_minutes / cause_minutes END AS security_share,
  CASE WHEN cause_minutes <> 0 THEN late_aircraft_minutes / cause_minutes END AS late_aircraft_share,
  CASE WHEN cause_minutes > 0 THEN
    CASE WHEN carrier_minutes = top THEN 'carrier' WHEN weather_minutes = top THEN 'weather'
         WHEN nas_minutes = top THEN 'nas' WHEN security_minutes = top THEN 'security'
         ELSE 'late_aircraft' END
  END AS main_cause
FROM t
""")

CANCELLATION_RATES_SQL = _with(CLEANED_CTE, """,
c AS (
  SELECT coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline,
    CASE WHEN Month = floor(Month) THEN CAST(Month AS BIGINT) END AS Month, status, CancellationCode
  FROM cleaned
)
SELECT Reporting_Airline, Month, count(*) AS scheduled,
  count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
  count(*) FILTER (WHERE status = 'diverted') AS diverted,
  count(*) FILTER (WHERE status = 'cancelled') / count(*) AS cancel_rate,
  count(*) FILTER (WHERE status = 'diverted') / count(*) AS divert_rate,
  count(*) FILTER (WHERE status = 'cancelled' AND CancellationCode = 'A') AS code_a,
  count(*) FILTER (WHERE status = 'cancelled' AND CancellationCode = 'B') AS code_b,
  count(*) FILTER (WHERE status = 'cancelled' AND CancellationCode = 'C') AS code_c,
  count(*) FILTER (WHERE status = 'cancelled' AND CancellationCode = 'D') AS code_d
FROM c WHERE Month IS NOT NULL GROUP BY Reporting_Airline, Month
""")

WEEKEND_DELAY_RATE_SQL = _with(CLEANED_CTE, """
SELECT coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline, IsWeekend, count(*) AS flights,
  sum(coalesce(ArrDel15, 0)) AS delayed_flights, sum(coalesce(ArrDel15, 0)) / count(*) AS delay_rate
FROM analysis GROUP BY 1, 2""")

ARRIVAL_HOUR_PROFILE_SQL = _with(CLEANED_CTE, """
SELECT ScheduledArrHour, count(*) AS flights, sum(coalesce(ArrDel15, 0)) AS delayed_flights,
  sum(coalesce(ArrDel15, 0)) / count(*) AS delay_rate
FROM analysis WHERE ScheduledArrHour IS NOT NULL GROUP BY ScheduledArrHour
""")

LATE_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT NULLIF(regexp_extract(src_file, '^extracts/([^/]+)/', 1), '') AS delivery_month,
    strftime({_date('FlightDate')}, '%Y-%m') AS flight_month
  FROM ontime_raw
)
SELECT delivery_month, flight_month, count(*) AS rows, delivery_month > flight_month AS is_late
FROM d GROUP BY delivery_month, flight_month
"""

AIRLINE_SCORECARD_SQL = _with(CLEANED_CTE, """,
a AS (
  SELECT coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline, count(*) AS scheduled,
    count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
    count(*) FILTER (WHERE status = 'diverted') AS diverted,
    count(*) FILTER (WHERE status = 'analysis') AS flights,
    sum(coalesce(ArrDel15, 0)) FILTER (WHERE status = 'analysis') AS delayed,
    sum(coalesce(ArrDelay, 0)) FILTER (WHERE status = 'analysis') AS arr,
    sum(CarrierControlledDelay) FILTER (WHERE status = 'analysis') AS carrier,
    sum(ExternalDelay) FILTER (WHERE status = 'analysis') AS external
  FROM cleaned GROUP BY 1
)
SELECT Reporting_Airline, scheduled, cancelled / scheduled AS cancel_rate, diverted / scheduled AS divert_rate,
  flights, CASE WHEN flights > 0 THEN delayed / flights END AS delay_rate,
  CASE WHEN flights > 0 THEN arr / flights END AS avg_arr_delay,
  CASE WHEN (carrier IS NOT NULL OR external IS NOT NULL)
        AND coalesce(carrier, 0) + coalesce(external, 0) <> 0
    THEN coalesce(carrier, 0) / (coalesce(carrier, 0) + coalesce(external, 0)) END AS carrier_share
FROM a
""")

AIRPORT_DEPARTURE_DELAYS_SQL = _with(CLEANED_CTE, """,
a AS (
  SELECT coalesce(OriginState, 'Unknown') AS OriginState, Origin, count(*) AS flights,
    sum(coalesce(DepDelay, 0)) / count(*) AS avg_dep_delay,
    sum(coalesce(ArrDel15, 0)) / count(*) AS delay_rate
  FROM analysis WHERE Origin IS NOT NULL GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY OriginState ORDER BY avg_dep_delay DESC, flights DESC, Origin)
  AS state_rank
FROM a
""")

AIRCRAFT_DAILY_ROTATION_SQL = _with(CLEANED_CTE, """,
legs AS (
  SELECT Tail_Number, FlightDate, CRSDepTime, row_id, Origin, Dest, ArrDel15, LateAircraftDelay,
    sum(CASE WHEN ArrDel15 = 1 THEN 0 ELSE 1 END) OVER (
      PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, row_id ROWS UNBOUNDED PRECEDING) AS isl,
    row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime, row_id) AS first_rn,
    row_number() OVER (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime DESC, row_id DESC) AS last_rn
  FROM analysis
  WHERE Tail_Number IS NOT NULL AND FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL
),
runs AS (
  SELECT Tail_Number, FlightDate, max(run) AS longest
  FROM (SELECT Tail_Number, FlightDate, isl, count(*) FILTER (WHERE ArrDel15 = 1) AS run
        FROM legs GROUP BY ALL) GROUP BY ALL
)
SELECT l.Tail_Number, l.FlightDate, count(*) AS legs, count(*) FILTER (WHERE ArrDel15 = 1) AS delayed_legs,
  max(Origin) FILTER (WHERE first_rn = 1) AS first_origin, max(Dest) FILTER (WHERE last_rn = 1) AS last_dest,
  any_value(r.longest) AS longest_delay_run, coalesce(sum(LateAircraftDelay), 0) AS late_aircraft_minutes
FROM legs l JOIN runs r USING (Tail_Number, FlightDate)
GROUP BY l.Tail_Number, l.FlightDate
""")

DELAY_HISTOGRAM_SQL = _with(CLEANED_CTE, """,
b AS (
  SELECT coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline,
    CAST(floor(ArrDelay / 15) * 15 AS BIGINT) AS bin_start, count(*) AS flights
  FROM analysis WHERE ArrDelay IS NOT NULL GROUP BY 1, 2
)
SELECT *, flights / sum(flights) OVER (PARTITION BY Reporting_Airline) AS share FROM b
""")

CANCELLATION_SPIKES_SQL = _with(CLEANED_CTE, """,
d AS (
  SELECT Origin, FlightDate, count(*) AS scheduled, count(*) FILTER (WHERE status = 'cancelled') AS cancelled
  FROM cleaned WHERE Origin IS NOT NULL AND FlightDate IS NOT NULL GROUP BY 1, 2
),
b AS (
  SELECT *, cancelled / scheduled AS day_rate,
    sum(cancelled) OVER (PARTITION BY Origin) / sum(scheduled) OVER (PARTITION BY Origin) AS baseline_rate
  FROM d
)
SELECT Origin, FlightDate, scheduled, cancelled, day_rate, baseline_rate FROM b
WHERE scheduled >= 20 AND cancelled >= 5 AND day_rate >= 3 * baseline_rate
""")

ROUTE_HOUR_RISK_SQL = _with(ROLLUPS_CTE, """
SELECT Route, ScheduledDepHour, count(*) AS flights, sum(ArrDel15) AS delayed_flights,
  sum(ArrDel15) / count(*) AS delay_rate, sum(ArrDelay) / count(*) AS avg_arr_delay
FROM ri WHERE Month IS NOT NULL AND ScheduledDepHour IS NOT NULL
GROUP BY Route, ScheduledDepHour HAVING count(*) >= 100
""")

TAXI_TIMES_SQL = _with(CLEANED_CTE, """,
s AS (
  SELECT Origin AS airport, 'out' AS side, TaxiOut AS minutes FROM analysis
  UNION ALL SELECT Dest, 'in', TaxiIn FROM analysis
)
SELECT airport, side, count(*) AS flights, count(minutes) AS timed, avg(minutes) AS avg_minutes, max(minutes) AS max_minutes
FROM s WHERE airport IS NOT NULL GROUP BY airport, side""")

SCHEDULE_PADDING_SQL = _with(CLEANED_CTE, """
SELECT Route, count(*) AS flights, avg(CRSElapsedTime) AS avg_scheduled, avg(ActualElapsedTime) AS avg_actual,
  avg(CRSElapsedTime) - avg(ActualElapsedTime) AS avg_padding,
  count(*) FILTER (WHERE ArrDelay < 0) / count(*) AS early_share
FROM analysis
WHERE Route IS NOT NULL AND CRSElapsedTime IS NOT NULL AND ActualElapsedTime IS NOT NULL
GROUP BY Route
""")

DISTANCE_GROUP_DELAYS_SQL = _with(ROLLUPS_CTE, """
SELECT DistanceGroup, count(*) AS flights, sum(ArrDel15) / count(*) AS delay_rate,
  sum(ArrDelay) / count(*) AS avg_arr_delay
FROM ri GROUP BY DistanceGroup
""")

CAUSE_BY_HOUR_SQL = _with(CLEANED_CTE, """,
h AS (
  SELECT ScheduledDepHour, count(*) AS flights, count(*) FILTER (WHERE ArrDel15 = 1) AS delayed_flights,
    coalesce(sum(CarrierDelay), 0) AS carrier, coalesce(sum(WeatherDelay), 0) AS weather,
    coalesce(sum(NASDelay), 0) AS nas, coalesce(sum(SecurityDelay), 0) AS security,
    coalesce(sum(LateAircraftDelay), 0) AS late_aircraft
  FROM analysis WHERE ScheduledDepHour IS NOT NULL GROUP BY ScheduledDepHour
)
SELECT *, CASE WHEN carrier + weather + nas + security + late_aircraft <> 0
  THEN late_aircraft / (carrier + weather + nas + security + late_aircraft) END AS late_aircraft_share
FROM h
""")

WEEKLY_DELAY_TREND_SQL = _with(CLEANED_CTE, """
SELECT coalesce(Reporting_Airline, 'Unknown') AS Reporting_Airline,
  CAST(date_trunc('week', FlightDate) AS DATE) AS week_start, count(*) AS flights,
  sum(coalesce(ArrDel15, 0)) / count(*) AS delay_rate, sum(coalesce(ArrDelay, 0)) / count(*) AS avg_arr_delay
FROM analysis WHERE FlightDate IS NOT NULL GROUP BY 1, 2""")

DIVERSION_AIRPORTS_SQL = _with(CLEANED_CTE, f"""
SELECT Dest, Div1Airport, count(*) AS flights,
  count(*) FILTER (WHERE {_number('DivReachedDest')} = 1) AS reached_dest,
  avg({_number('DivArrDelay')}) AS avg_arr_delay
FROM cleaned WHERE status = 'diverted' GROUP BY Dest, Div1Airport
""")

DELAY_ORIGINS_SQL = _with(CLEANED_CTE, """,
legs AS (
  SELECT row_id, Tail_Number, Route, coalesce(LateAircraftDelay, 0) AS late,
    row_number() OVER w AS leg, coalesce(lag(ArrDelay) OVER w, 0) AS before
  FROM analysis WHERE Tail_Number IS NOT NULL AND FlightDate IS NOT NULL
  WINDOW w AS (PARTITION BY Tail_Number ORDER BY FlightDate, CRSDepTime NULLS FIRST, row_id)
),
starts AS (SELECT * FROM legs WHERE NOT (late > 0 AND before > 0))
SELECT l.row_id, s.row_id AS origin_row_id, s.Route AS origin_route, l.leg - s.leg AS legs_back,
  l.late AS late_aircraft_minutes
FROM legs l ASOF JOIN starts s ON l.Tail_Number = s.Tail_Number AND l.leg >= s.leg
WHERE l.late > 0
""")

# Departures per airport, day and hour, with the disturbed hours marked.
_DEPARTURE_HOURS = """,
hours AS (
  SELECT Origin, FlightDate, CASE WHEN ScheduledDepHour = 24 THEN 0 ELSE ScheduledDepHour END AS hour,
    count(*) FILTER (status = 'cancelled' OR DepDelay >= 15) AS late,
    count(*) FILTER (status = 'cancelled') AS cancelled, late >= 2 AND late >= 0.5 * count(*) AS disturbed
  FROM cleaned WHERE Origin IS NOT NULL AND FlightDate IS NOT NULL AND ScheduledDepHour BETWEEN 0 AND 24
  GROUP BY ALL
)"""

DISRUPTION_EPISODES_SQL = _with(CLEANED_CTE + _DEPARTURE_HOURS, """,
disturbed AS (
  SELECT *, datediff('day', DATE '1970-01-01', FlightDate) * 24 + hour AS n_hour FROM hours WHERE disturbed
),
breaks AS (
  SELECT *, CASE WHEN n_hour - lag(n_hour) OVER (PARTITION BY Origin ORDER BY n_hour) <= 3 THEN 0 ELSE 1 END AS starts
  FROM disturbed
),
episodes AS (SELECT *, sum(starts) OVER (PARTITION BY Origin ORDER BY n_hour) AS episode FROM breaks)
SELECT Origin, min(FlightDate) AS first_date, arg_min(hour, n_hour) AS first_hour, max(FlightDate) AS last_date,
  arg_max(hour, n_hour) AS last_hour, max(n_hour) - min(n_hour) + 1 AS hours, count(*) AS disturbed_hours,
  sum(late) AS late_departures, sum(cancelled) AS cancelled
FROM episodes GROUP BY Origin, episode
""")

RECOVERY_TIMES_SQL = _with(CLEANED_CTE + _DEPARTURE_HOURS, """,
runs AS (
  SELECT h.Origin, h.FlightDate, min(c.hour) AS calm, h.hour
  FROM hours h LEFT JOIN hours c
    ON c.Origin = h.Origin AND c.FlightDate = h.FlightDate AND c.hour > h.hour AND NOT c.disturbed
  WHERE h.disturbed GROUP BY h.Origin, h.FlightDate, h.hour
),
disruptions AS (
  SELECT Origin, calm IS NOT NULL AS ended, coalesce(calm, max(hour)) - min(hour) AS length
  FROM runs GROUP BY Origin, FlightDate, calm
),
steps AS (
  SELECT e.Origin, e.length AS hours,
    (SELECT count(*) FROM disruptions d WHERE d.Origin = e.Origin AND d.length >= e.length) AS at_risk,
    count(*) AS recovered
  FROM disruptions e WHERE e.ended GROUP BY e.Origin, e.length
)
SELECT *, product(1 - recovered / at_risk) OVER (PARTITION BY Origin ORDER BY hours) AS still_disturbed
FROM steps
""")

_MINUTES = "CASE WHEN {c} = floor({c}) AND {c} BETWEEN 0 AND 2359 AND {c} % 100 < 60 THEN floor({c} / 100) * 60 + {c} % 100 END"

EARLIEST_ARRIVALS_SQL = _with(CLEANED_CTE, f""",
timed AS (
  SELECT FlightDate, Origin, Dest, {_MINUTES.format(c='CRSDepTime')} AS dep, {_MINUTES.format(c='CRSArrTime')} AS arr
  FROM cleaned WHERE FlightDate IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND arr >= dep
),
home AS (SELECT Origin AS airport FROM timed GROUP BY Origin ORDER BY count(*) DESC, Origin LIMIT 1),
direct AS (SELECT DISTINCT FlightDate, Dest, arr, 0 AS changes FROM timed WHERE Origin = (FROM home)),
one AS (
  SELECT DISTINCT t.FlightDate, t.Dest, t.arr, 1 AS changes
  FROM direct d JOIN timed t ON t.FlightDate = d.FlightDate AND t.Origin = d.Dest AND t.dep >= d.arr + 45
),
two AS (
  SELECT DISTINCT t.FlightDate, t.Dest, t.arr, 2 AS changes
  FROM one d JOIN timed t ON t.FlightDate = d.FlightDate AND t.Origin = d.Dest AND t.dep >= d.arr + 45
),
trips AS (FROM direct UNION ALL FROM one UNION ALL FROM two)
SELECT FlightDate, Dest AS airport, CAST(floor(min(arr) / 60) * 100 + min(arr) % 60 AS BIGINT) AS arrival,
  arg_min(changes, arr * 10 + changes) AS changes
FROM trips WHERE Dest <> (FROM home) GROUP BY FlightDate, Dest
""")

HEAVY_ROUTES_APPROX_SQL = _with(ROLLUPS_CTE, """,
r AS (SELECT Route, count(*) AS flights_est FROM ri GROUP BY Route)
SELECT Route, flights_est, flights_est / (SELECT sum(flights_est) FROM r) AS share
FROM r WHERE flights_est >= 0.01 * (SELECT sum(flights_est) FROM r)
""")

ROLLUP_REFRESH_SQL = """
WITH f AS (SELECT DISTINCT dataset, path, role, size_bytes, modified_at FROM store_listing),
d AS (
  SELECT dataset, max(modified_at) FILTER (WHERE role = 'source') AS newest_source_at,
    min(modified_at) FILTER (WHERE role IN ('route', 'hour', 'month', 'state')) AS oldest_rollup_at,
    4 - count(DISTINCT role) FILTER (WHERE role IN ('route', 'hour', 'month', 'state')) AS missing_rollups
  FROM f GROUP BY dataset
)
SELECT dataset, newest_source_at, oldest_rollup_at, CAST(missing_rollups AS BIGINT) AS missing_rollups,
  CASE WHEN missing_rollups = 0 AND newest_source_at IS NOT NULL AND oldest_rollup_at >= newest_source_at
    THEN 'reuse' ELSE 'rebuild' END AS decision
FROM d
"""

STORE_LISTING_AUDIT_SQL = """
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, path, role, size_bytes, modified_at ORDER BY file_id) AS copy FROM store_listing
),
src AS (SELECT dataset, max(modified_at) FILTER (WHERE role = 'source') AS newest FROM f GROUP BY dataset),
kinds AS (SELECT unnest(['route', 'hour', 'month', 'state']) AS role)
SELECT dataset, 'duplicate' AS issue, role, file_id, path FROM f WHERE copy > 1
UNION ALL
SELECT dataset, 'unknown_role', role, file_id, path FROM f
WHERE copy = 1 AND role NOT IN ('source', 'route', 'hour', 'month', 'state')
UNION ALL
SELECT f.dataset, 'stale_rollup', f.role, file_id, path FROM f JOIN src USING (dataset)
WHERE copy = 1 AND f.role IN ('route', 'hour', 'month', 'state') AND f.modified_at < src.newest
UNION ALL
SELECT dataset, 'no_source', NULL, NULL, NULL FROM src WHERE newest IS NULL
UNION ALL
SELECT s.dataset, 'missing_rollup', k.role, NULL, NULL FROM src s CROSS JOIN kinds k
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.dataset = s.dataset AND f.role = k.role)
"""

REFERENCE_SQL: dict[str, str] = {
    "drop_columns": DROP_COLUMNS_SQL,
    "coerce_numeric": COERCE_NUMERIC_SQL,
    "parse_flight_date": PARSE_FLIGHT_DATE_SQL,
    "flight_derived_columns": FLIGHT_DERIVED_COLUMNS_SQL,
    "fill_causes": FILL_CAUSES_SQL,
    "clean_flights": CLEAN_FLIGHTS_SQL,
    "flights_analysis": FLIGHTS_ANALYSIS_SQL,
    "flights_cancelled": FLIGHTS_CANCELLED_SQL,
    "flights_diverted": FLIGHTS_DIVERTED_SQL,
    "clean_audit": CLEAN_AUDIT_SQL,
    "duplicate_flight_keys": DUPLICATE_FLIGHT_KEYS_SQL,
    "coercion_failures": COERCION_FAILURES_SQL,
    "rollup_input": ROLLUP_INPUT_SQL,
    "build_rollups": BUILD_ROLLUPS_SQL,
    "route_rollup": ROUTE_ROLLUP_SQL,
    "hour_rollup": HOUR_ROLLUP_SQL,
    "month_rollup": MONTH_ROLLUP_SQL,
    "state_rollup": STATE_ROLLUP_SQL,
    "merge_rollups": BUILD_ROLLUPS_SQL,
    "rollup_consistency": ROLLUP_CONSISTENCY_SQL,
    "facet_values": FACET_VALUES_SQL,
    "segment_filter": SEGMENT_FILTER_SQL,
    "route_summary": ROUTE_SUMMARY_SQL,
    "routes_over_volume": ROUTES_OVER_VOLUME_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "top_routes_display": TOP_ROUTES_DISPLAY_SQL,
    "hour_profile": HOUR_PROFILE_SQL,
    "month_profile": MONTH_PROFILE_SQL,
    "state_profile": STATE_PROFILE_SQL,
    "delay_report": DELAY_REPORT_SQL,
    "top_routes_per_airline": TOP_ROUTES_PER_AIRLINE_SQL,
    "top_routes_per_month": TOP_ROUTES_PER_MONTH_SQL,
    "hour_profile_per_airline": HOUR_PROFILE_PER_AIRLINE_SQL,
    "month_profile_per_airline": MONTH_PROFILE_PER_AIRLINE_SQL,
    "state_profile_per_month": STATE_PROFILE_PER_MONTH_SQL,
    "route_month_trend": ROUTE_MONTH_TREND_SQL,
    "normalized_requests": NORMALIZED_REQUESTS_SQL,
    "request_popularity": REQUEST_POPULARITY_SQL,
    "request_reports": REQUEST_REPORTS_SQL,
    "request_top_routes": REQUEST_TOP_ROUTES_SQL,
    "cause_totals_by_airline": CAUSE_TOTALS_BY_AIRLINE_SQL,
    "route_delay_cause_mix": ROUTE_DELAY_CAUSE_MIX_SQL,
    "cancellation_rates": CANCELLATION_RATES_SQL,
    "weekend_delay_rate": WEEKEND_DELAY_RATE_SQL,
    "arrival_hour_profile": ARRIVAL_HOUR_PROFILE_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
    "airline_scorecard": AIRLINE_SCORECARD_SQL,
    "airport_departure_delays": AIRPORT_DEPARTURE_DELAYS_SQL,
    "aircraft_daily_rotation": AIRCRAFT_DAILY_ROTATION_SQL,
    "delay_histogram": DELAY_HISTOGRAM_SQL,
    "cancellation_spikes": CANCELLATION_SPIKES_SQL,
    "route_hour_risk": ROUTE_HOUR_RISK_SQL,
    "taxi_times": TAXI_TIMES_SQL,
    "schedule_padding": SCHEDULE_PADDING_SQL,
    "distance_group_delays": DISTANCE_GROUP_DELAYS_SQL,
    "cause_by_hour": CAUSE_BY_HOUR_SQL,
    "weekly_delay_trend": WEEKLY_DELAY_TREND_SQL,
    "diversion_airports": DIVERSION_AIRPORTS_SQL,
    "heavy_routes_approx": HEAVY_ROUTES_APPROX_SQL,
    "delivery_corrections": DELIVERY_CORRECTIONS_SQL,
    "filter_changes_per_session": FILTER_CHANGES_PER_SESSION_SQL,
    "delay_origins": DELAY_ORIGINS_SQL,
    "disruption_episodes": DISRUPTION_EPISODES_SQL,
    "recovery_times": RECOVERY_TIMES_SQL,
    "earliest_arrivals": EARLIEST_ARRIVALS_SQL,
    "rollup_refresh": ROLLUP_REFRESH_SQL,
    "store_listing_audit": STORE_LISTING_AUDIT_SQL,
}
