"""Approximate summaries: quantiles, distinct counts and heavy routes, also as stored sketches.

All are single aggregations whose per-group state is a fixed-size sketch
merged across partitions (Greenwald-Khanna-style quantile summaries, HyperLogLog++)
or a plain count, so none of them needs a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ratio, whole_number
from ..schema import SEGMENT, UNKNOWN
from .batch_reports import MASK, copy_to_requests, distinct_selections, masked_rows, match_selections

# Rank accuracy of the quantile summaries: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Stored sketches: delay ranks are off by about half a percent, aircraft counts by about one.
DELAY_SKETCH_SIZE = 800
TAIL_SKETCH_BITS = 13


def _airline():
    return F.coalesce(F.col("Reporting_Airline"), F.lit(UNKNOWN)).alias("Reporting_Airline")


def delay_quantiles(analysis: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airline and month."""
    rows = analysis.where(F.col("ArrDelay").isNotNull()).select(
        _airline(), whole_number("Month").alias("Month"), "ArrDelay"
    ).where(F.col("Month").isNotNull())
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("Reporting_Airline", "Month").agg(
        F.count(F.lit(1)).alias("flights"), q.alias("_q")
    ).select(
        "Reporting_Airline", "Month", "flights",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def distinct_tails_approx(cleaned: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate number of distinct aircraft per airline and month (HyperLogLog++)."""
    rows = cleaned.where(F.col("Tail_Number").isNotNull()).select(
        _airline(), whole_number("Month").alias("Month"), "Tail_Number"
    ).where(F.col("Month").isNotNull())
    return rows.groupBy("Reporting_Airline", "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct("Tail_Number", rsd).alias("tails"),
    )


def heavy_routes(inputs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``min_share`` of all rows, with their counts and shares.

    Counting per route is one partially aggregated shuffle whose size is bounded
    by the number of distinct routes; the total is a window sum over that small
    aggregate (one task over one row per route), so the flights are read once.
    A scalar subquery for the total would plan the flights a second time. Counts
    are exact, which meets any approximate-count tolerance.
    """
    per_route = inputs.groupBy("Route").agg(F.count(F.lit(1)).alias("flights_est"))
    total = F.sum("flights_est").over(Window.partitionBy())
    with_total = per_route.withColumn("_total", total)
    return with_total.where(F.col("flights_est") >= F.lit(min_share) * F.col("_total")).select(
        "Route", "flights_est", ratio(F.col("flights_est"), F.col("_total")).alias("share")
    )


def segment_sketches(inputs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Small summaries of each dashboard segment: counts, a sketch of known arrival delays and one of aircraft.

    ``inputs`` are rollup input rows that also carry ``known_delay`` (null where no delay was reported) and
    ``Tail_Number``. Summaries of separate loads (``by``) can be combined later without their flights.
    """
    return inputs.where(F.col("Month").isNotNull()).groupBy(*by, *SEGMENT).agg(
        F.count(F.lit(1)).alias("flights"), F.count("known_delay").alias("known_delays"),
        F.expr(f"kll_sketch_agg_double(known_delay, {DELAY_SKETCH_SIZE})").alias("delays"),
        F.hll_sketch_agg("Tail_Number", TAIL_SKETCH_BITS).alias("aircraft"),
    )


def merge_sketches(sketches: DataFrame, by: list[str]) -> DataFrame:
    """Summaries that share ``by`` as one."""
    return sketches.groupBy(*by).agg(
        F.sum("flights").alias("flights"), F.sum("known_delays").alias("known_delays"),
        F.expr("kll_merge_agg_double(delays)").alias("delays"), F.hll_union_agg("aircraft").alias("aircraft"),
    )


def sketch_answers(sketches: DataFrame, requests: DataFrame) -> DataFrame:
    """Flights, delay quantiles and number of aircraft for every request's selection, from stored summaries alone."""
    keyed, selections = distinct_selections(requests)
    merged = merge_sketches(masked_rows(sketches, selections), MASK)
    found = merge_sketches(match_selections(merged, selections), ["sel_key"])
    points = F.expr("kll_sketch_get_quantile_double(delays, array(0.5D, 0.9D, 0.99D))")
    answers = found.select(
        "sel_key", "flights", "known_delays", F.when(F.col("known_delays") > 0, points).alias("points"),
        F.hll_sketch_estimate("aircraft").alias("tails"),
    )
    answers = copy_to_requests(keyed, answers, ["sel_key"], "left").fillna(0, ["flights", "known_delays", "tails"])
    quantiles = [F.col("points")[k].alias(name) for k, name in enumerate(("p50", "p90", "p99"))]
    return answers.select("request_id", "flights", "known_delays", *quantiles, "tails")
