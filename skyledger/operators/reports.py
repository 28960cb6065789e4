"""Dashboard answers computed from the rollups.

Rates are ratios of sums over all flights of the selection, never averages of
segment rates. The four answers of one selection come from the stacked rollups in
one aggregation; the route part is then ranked with a window whose partial
group limit runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import hour_label, month_label, ratio
from ..schema import DEFAULT_MIN_ROUTE_VOLUME, TOP_ROUTES
from .selection import Selection, segment_filter

REPORT_COLUMNS = [
    "result", "rank", "Route", "ScheduledDepHour", "Month", "OriginState", "flights",
    "delayed_flights", "arr_delay_total", "dep_delay_total", "delay_rate", "avg_arr_delay",
    "avg_dep_delay", "label",
]
ROUTE_COLUMNS = ["Route", "flights", "delayed_flights", "arr_delay_total", "delay_rate", "avg_arr_delay"]


def _sum_long(c: str) -> Column:
    return F.sum(c).cast("long").alias(c)


def route_summary(route_rollup: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Per route of the selection: flights, delayed flights, delay rate, average arrival delay."""
    return (
        segment_filter(route_rollup, selection)
        .groupBy("Route")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"),
             F.sum("arr_delay_total").alias("arr_delay_total"))
        .withColumns({
            "delay_rate": ratio("delayed_flights", "flights"),
            "avg_arr_delay": ratio("arr_delay_total", "flights"),
        })
        .select(*ROUTE_COLUMNS)
    )


def routes_over_volume(summary: DataFrame, min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME) -> DataFrame:
    """Routes whose total flights over the selection reach the minimum (inclusive)."""
    return summary.where(F.col("flights") >= F.lit(min_route_volume))


def risk_order() -> list[Column]:
    """Riskiest first; ties go to the busier route, then to the route name."""
    return [F.col("delay_rate").desc_nulls_last(), F.col("flights").desc(), F.col("Route").asc()]


def rank_routes(routes: DataFrame, by: Sequence[str] = (), k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` riskiest routes per ``by`` group, with their 1-based ``rank``."""
    w = Window.partitionBy(*by).orderBy(*risk_order())
    return routes.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)


def top_routes(
    route_rollup: DataFrame,
    selection: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
    k: int = TOP_ROUTES,
) -> DataFrame:
    """The ``k`` routes most often late among those reaching the minimum volume."""
    eligible = routes_over_volume(route_summary(route_rollup, selection), min_route_volume)
    return rank_routes(eligible, k=k).select("rank", *ROUTE_COLUMNS)


def with_display_order(top: DataFrame) -> DataFrame:
    """Top routes in bar-chart order: lowest delay rate first, busier route first on ties."""
    order = Window.orderBy(F.col("delay_rate").asc_nulls_first(), F.col("flights").desc(), F.col("Route").asc())
    placed = top.select(F.row_number().over(order).cast("long").alias("display_order"), *top.columns)
    return placed.orderBy("display_order")


def hour_profile(hour_rollup: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Delay rate by scheduled departure hour; hours without flights are absent."""
    return (
        segment_filter(hour_rollup, selection)
        .groupBy("ScheduledDepHour")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"))
        .withColumns({
            "delay_rate": ratio("delayed_flights", "flights"),
            "hour_label": hour_label("ScheduledDepHour"),
        })
    )


def month_profile(month_rollup: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Flights, delay rate and average arrival delay by month, with the month's label."""
    return (
        segment_filter(month_rollup, selection)
        .groupBy("Month")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"),
             F.sum("arr_delay_total").alias("arr_delay_total"))
        .withColumns({
            "delay_rate": ratio("delayed_flights", "flights"),
            "avg_arr_delay": ratio("arr_delay_total", "flights"),
            "month_label": month_label("Month"),
        })
    )


def state_profile(state_rollup: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Average departure delay by origin state; the ``Unknown`` state stays."""
    return (
        segment_filter(state_rollup, selection)
        .groupBy("OriginState")
        .agg(_sum_long("flights"), F.sum("dep_delay_total").alias("dep_delay_total"))
        .withColumn("avg_dep_delay", ratio("dep_delay_total", "flights"))
    )


def report_rows(stacked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Group filtered stacked rollup rows into the four answer parts, before ranking.

    One aggregation serves every part: the group key keeps only the column that
    part is about (route, hour, month or origin state). ``by`` adds leading keys,
    such as a selection id when many selections are answered together.
    """
    kind = F.col("rollup")
    result = F.when(kind == "route", "route").when(kind == "hour", "hour") \
        .when(kind == "month", "month").when(kind == "state", "state")
    keyed = stacked.select(
        *by,
        result.alias("result"),
        F.when(kind == "route", F.col("Route")).alias("Route"),
        F.when(kind == "hour", F.col("ScheduledDepHour")).alias("ScheduledDepHour"),
        F.when(kind == "month", F.col("Month")).alias("Month"),
        F.when(kind == "state", F.col("OriginState")).alias("OriginState"),
        "flights", "delayed_flights", "arr_delay_total", "dep_delay_total",
    )
    return sum_parts(keyed, by)


PART_KEY = ["result", "Route", "ScheduledDepHour", "Month", "OriginState"]


def sum_parts(parts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum answer-part rows that share ``by`` and the part key (sums of sums stay exact)."""
    return parts.groupBy(*by, *PART_KEY).agg(
        _sum_long("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        F.sum("arr_delay_total").alias("arr_delay_total"),
        F.sum("dep_delay_total").alias("dep_delay_total"),
    )


def finish_report(
    parts: DataFrame,
    by: Sequence[str] = (),
    volume: Column | int = DEFAULT_MIN_ROUTE_VOLUME,
    k: int = TOP_ROUTES,
) -> DataFrame:
    """Add ratios and labels, apply the route volume bound and keep the top ``k`` routes."""
    volume_col = volume if isinstance(volume, Column) else F.lit(volume)
    is_route = F.col("result") == "route"
    kept = parts.where(~is_route | (F.col("flights") >= volume_col))
    with_ratios = kept.withColumns({
        "delay_rate": F.when(F.col("result") != "state", ratio("delayed_flights", "flights")),
        "avg_arr_delay": F.when(F.col("result").isin("route", "month"), ratio("arr_delay_total", "flights")),
        "avg_dep_delay": F.when(F.col("result") == "state", ratio("dep_delay_total", "flights")),
        "label": F.when(F.col("result") == "hour", hour_label("ScheduledDepHour"))
        .when(F.col("result") == "month", month_label("Month")),
    })
    # One window over all parts: the keys of the other parts are null on route rows, so the routes
    # of a selection are ranked together and every other row is first in a group of its own. The
    # plain bound on the row number then lets Spark cut each group before the shuffle.
    w = Window.partitionBy(*by, "result", "ScheduledDepHour", "Month", "OriginState").orderBy(*risk_order())
    first = with_ratios.withColumn("_place", F.row_number().over(w)).where(F.col("_place") <= k)
    return first.withColumn("rank", F.when(is_route, F.col("_place").cast("long"))).select(*by, *REPORT_COLUMNS)


def delay_report(
    stacked: DataFrame,
    selection: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
    k: int = TOP_ROUTES,
) -> DataFrame:
    """The four dashboard answers of one selection, stacked, with ``result`` naming each."""
    return finish_report(report_rows(segment_filter(stacked, selection)), volume=min_route_volume, k=k)


def per_group_top_routes(
    route_rollup: DataFrame,
    group: str,
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
    k: int = TOP_ROUTES,
) -> DataFrame:
    """The top-routes answer computed separately for every value of one segment column."""
    summary = (
        route_rollup.groupBy(group, "Route")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"),
             F.sum("arr_delay_total").alias("arr_delay_total"))
        .withColumns({
            "delay_rate": ratio("delayed_flights", "flights"),
            "avg_arr_delay": ratio("arr_delay_total", "flights"),
        })
    )
    eligible = routes_over_volume(summary, min_route_volume)
    return rank_routes(eligible, by=[group], k=k).select(group, "rank", *ROUTE_COLUMNS)


def hour_profile_per_airline(hour_rollup: DataFrame) -> DataFrame:
    return (
        hour_rollup.groupBy("Reporting_Airline", "ScheduledDepHour")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"))
        .withColumns({
            "delay_rate": ratio("delayed_flights", "flights"),
            "hour_label": hour_label("ScheduledDepHour"),
        })
    )


def month_profile_per_airline(month_rollup: DataFrame) -> DataFrame:
    return (
        month_rollup.groupBy("Reporting_Airline", "Month")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"),
             F.sum("arr_delay_total").alias("arr_delay_total"))
        .withColumns({
            "delay_rate": ratio("delayed_flights", "flights"),
            "avg_arr_delay": ratio("arr_delay_total", "flights"),
            "month_label": month_label("Month"),
        })
    )


def state_profile_per_month(state_rollup: DataFrame) -> DataFrame:
    """Average departure delay by origin state, one map per month."""
    return (
        state_rollup.groupBy("Month", "OriginState")
        .agg(_sum_long("flights"), F.sum("dep_delay_total").alias("dep_delay_total"))
        .withColumn("avg_dep_delay", ratio("dep_delay_total", "flights"))
    )


def route_month_trend(route_rollup: DataFrame) -> DataFrame:
    """Month-over-month change of each route's delay rate (months 1..12, no wrap, no bridging)."""
    monthly = (
        route_rollup.where(F.col("Month").between(1, 12))
        .groupBy("Route", "Month")
        .agg(_sum_long("flights"), F.sum("delayed_flights").alias("delayed_flights"))
        .withColumn("delay_rate", ratio("delayed_flights", "flights"))
    )
    w = Window.partitionBy("Route").orderBy("Month")
    prev_month = F.lag("Month").over(w)
    prev_rate = F.lag("delay_rate").over(w)
    return monthly.select(
        "Route", "Month", "flights", "delay_rate",
        F.when(prev_month == F.col("Month") - 1, prev_rate).alias("prev_delay_rate"),
    ).withColumn("change", F.col("delay_rate") - F.col("prev_delay_rate"))
