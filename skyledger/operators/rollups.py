"""The four additive dashboard rollups and the operations on them.

All four rollups come from one scan of the analysis flights: a single
``groupingSets`` aggregation with three sets (segment + route, segment + hour,
segment), partially aggregated on the map side and shuffled once. The month and
state rollups share the segment key and therefore the third set.

The stacked form used for storage and for combining loads has one ``rollup``
column naming the kind and null in the columns a kind does not carry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import midnight_wrap, whole_number
from ..schema import ROLLUP_KINDS, SEGMENT, UNKNOWN

STACKED_COLUMNS = [
    "rollup", "Reporting_Airline", "Month", "OriginState", "DestState", "Route",
    "ScheduledDepHour", "flights", "delayed_flights", "arr_delay_total", "dep_delay_total",
]
STACKED_KEY = STACKED_COLUMNS[:7]
MEASURES = ["flights", "delayed_flights", "arr_delay_total", "dep_delay_total"]

# Columns each rollup kind carries, besides the segment.
KIND_COLUMNS = {
    "route": ["Route", "flights", "delayed_flights", "arr_delay_total"],
    "hour": ["ScheduledDepHour", "flights", "delayed_flights"],
    "month": ["flights", "delayed_flights", "arr_delay_total"],
    "state": ["flights", "dep_delay_total"],
}


def rollup_input(analysis: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """The nine typed columns the rollups read, with the dashboard's fills.

    Text keys: null becomes ``Unknown``. Measures: null becomes 0. ``Month`` is
    kept only when whole and is never filled. Departure hour 24 becomes 0.
    """
    extra = [c for c in keep if c in analysis.columns]
    return analysis.select(
        *extra,
        whole_number("Month").alias("Month"),
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c)
          for c in ["Reporting_Airline", "OriginState", "DestState", "Route"]],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ["ArrDel15", "ArrDelay", "DepDelay"]],
        midnight_wrap("ScheduledDepHour").alias("ScheduledDepHour"),
    )


def build_rollups(inputs: DataFrame, by: Sequence[str] = (), kinds: Sequence[str] = ROLLUP_KINDS) -> DataFrame:
    """The rollups of ``kinds`` (all four by default), stacked, from rollup input rows in one aggregation.

    ``by`` adds leading grouping columns to every set, which builds the rollups
    of several loads side by side (see :func:`merge_rollups`).
    """
    by = list(by)
    rows = inputs.where(F.col("Month").isNotNull())
    seg = by + SEGMENT
    sets = [seg + own for own, wanted in ((["Route"], {"route"}), (["ScheduledDepHour"], {"hour"}), ([], {"month", "state"})) if wanted & set(kinds)]
    grouped = rows.groupingSets(
        sets,
        *seg, "Route", "ScheduledDepHour",
    ).agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("flights"),
        F.sum("ArrDel15").alias("delayed_flights"),
        F.sum("ArrDelay").alias("arr_delay_total"),
        F.sum("DepDelay").alias("dep_delay_total"),
    )
    # _set 1: segment + route, 2: segment + hour, 3: segment alone (month and state).
    grouped = grouped.where(~((F.col("_set") == 2) & F.col("ScheduledDepHour").isNull()))
    owned = (
        F.when(F.col("_set") == 1, F.array(F.lit("route")))
        .when(F.col("_set") == 2, F.array(F.lit("hour")))
        .otherwise(F.array(*[F.lit(k) for k in ("month", "state") if k in kinds]))
    )
    stacked = grouped.withColumn("rollup", F.explode(owned))
    return stacked.select(*by, *[_stacked_column(c) for c in STACKED_COLUMNS])


def _stacked_column(name: str) -> Column:
    if name in ("rollup", *SEGMENT):
        return F.col(name)
    owners = [k for k, cols in KIND_COLUMNS.items() if name in cols]
    return F.when(F.col("rollup").isin(owners), F.col(name)).alias(name)


def merge_rollups(*parts: DataFrame) -> DataFrame:
    """Combine stacked rollups of separate loads by summing every measure per key.

    Order-free and associative: any grouping of loads gives the same rows.
    """
    if not parts:
        raise ValueError("merge_rollups needs at least one rollup table")
    union = parts[0].select(*STACKED_COLUMNS)
    for p in parts[1:]:
        union = union.unionByName(p.select(*STACKED_COLUMNS))
    return combine_loads(union)


def combine_loads(stacked: DataFrame) -> DataFrame:
    """Sum stacked rollup rows that share a key (loads side by side in one table)."""
    return stacked.groupBy(*STACKED_KEY).agg(
        F.sum("flights").cast("long").alias("flights"),
        *[F.sum(m).alias(m) for m in MEASURES[1:]],
    ).select(*STACKED_COLUMNS)


def rollup_kind(stacked: DataFrame, kind: str) -> DataFrame:
    """One rollup out of the stacked form, with only the columns it carries."""
    if kind not in ROLLUP_KINDS:
        raise ValueError(f"unknown rollup {kind!r}")
    return stacked.where(F.col("rollup") == kind).select(*SEGMENT, *KIND_COLUMNS[kind])


def facet_values(route_rollup: DataFrame) -> DataFrame:
    """Values offered by the four filters, as text, with their 1-based sorted position.

    Months sort by number, the rest by text. Each window partition holds one
    dimension's distinct values, which the filter domains bound.
    """
    values = route_rollup.select(
        *[F.col(c).cast("string").alias(c) for c in SEGMENT]
    ).unpivot([], SEGMENT, "dimension", "value").where(F.col("value").isNotNull()).distinct()
    as_number = F.when(F.col("dimension") == "Month", F.col("value").cast("long"))
    w = Window.partitionBy("dimension").orderBy(as_number.asc_nulls_last(), F.col("value"))
    return values.withColumn("position", F.row_number().over(w).cast("long"))


def rollup_consistency(stacked: DataFrame, inputs: DataFrame) -> DataFrame:
    """Per rollup kind: row count, summed measures and whether the totals agree.

    The expected totals come from the rollup input as scalar subqueries, so the
    check is two aggregations and no join of large tables.
    """
    expected = inputs.where(F.col("Month").isNotNull()).agg(
        F.count(F.lit(1)).alias("dated"),
        F.count_if(F.col("ScheduledDepHour").isNull()).alias("no_hour"),
    )
    dated = expected.select("dated").scalar()
    no_hour = expected.select("no_hour").scalar()
    per_kind = stacked.groupBy("rollup").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("flights"), F.lit(0)).cast("long").alias("flights"),
        *[F.sum(m).alias(m) for m in MEASURES[1:]],
    )
    kinds = stacked.sparkSession.createDataFrame([(k,) for k in ROLLUP_KINDS], "rollup string")
    per_kind = kinds.join(per_kind, "rollup", "left").select(
        "rollup",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("flights", F.lit(0)).cast("long").alias("flights"),
        *MEASURES[1:],
    )
    own = F.when(F.col("rollup") == "hour", F.col("flights") == dated - no_hour).otherwise(
        F.col("flights") == dated
    )
    everything = Window.partitionBy()
    full = F.max(F.when(F.col("rollup") == "route", F.col("flights"))).over(everything)
    agree = (
        (F.max(F.when(F.col("rollup").isin("route", "month", "state"), F.col("flights"))).over(everything)
         == F.min(F.when(F.col("rollup").isin("route", "month", "state"), F.col("flights"))).over(everything))
        & (F.max(F.when(F.col("rollup") == "hour", F.col("flights"))).over(everything) <= full)
    )
    return per_kind.withColumn("ok", own & agree).select(
        "rollup", "rows", "flights", "delayed_flights", "arr_delay_total", "dep_delay_total", "ok"
    )
