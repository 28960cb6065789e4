"""Routes whose delays are spread alike over the day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import UNKNOWN
from ..workspace import checkpoint_root

MIN_ROUTE_VOLUME = 100
ALIKE = 5
# Routes are compared in blocks of about this many.
BLOCK_ROUTES = 2048
FOUND = "Route string, alike_route string, similarity double"


def delay_profiles(inputs: DataFrame, min_route_volume: int = MIN_ROUTE_VOLUME) -> DataFrame:
    """``Route`` and its ``profile``: by how many late flights each hour is above or below the route's own delay rate.

    Profiles have length one. Routes with fewer flights, and those that are as often late at any hour, are left out.
    """
    rows = inputs.where(F.col("Month").isNotNull() & (F.col("Route") != UNKNOWN) & F.col("ScheduledDepHour").between(0, 23))
    hours = rows.groupBy("Route", "ScheduledDepHour").agg(F.count(F.lit(1)).alias("n"), F.sum("ArrDel15").alias("late"))
    routes = hours.groupBy("Route").agg(
        F.sum("n").alias("flights"), (F.sum("late") / F.sum("n")).alias("rate"),
        F.map_from_entries(F.collect_list(F.struct("ScheduledDepHour", F.struct("n", "late")))).alias("hours"),
    ).where(F.col("flights") >= min_route_volume)
    hour = lambda h: F.try_element_at("hours", h.cast("long"))
    above = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(hour(h)["late"] - hour(h)["n"] * F.col("rate"), F.lit(0.0)))
    routes = routes.select("Route", "flights", above.alias("above"))
    length = F.sqrt(F.aggregate("above", F.lit(0.0), lambda total, x: total + x * x))
    routes = routes.withColumn("length", length).where(F.col("length") > 1e-9 * F.col("flights"))
    return routes.select("Route", F.transform("above", lambda x: x / F.col("length")).alias("profile"))


def _nearest(k: int):
    """A function of two blocks of routes that finds for each of the first its ``k`` most alike of the second."""

    def search(own: pa.Table, other: pa.Table) -> pa.Table:
        # In order of name, so that a stable sort settles ties.
        other = other.sort_by("alike_route")
        names, theirs = np.array(own["Route"].to_pylist(), object), np.array(other["alike_route"].to_pylist(), object)
        first, second = (np.array(t.to_pylist(), float).reshape(-1, 24) for t in (own["profile"], other["its_profile"]))
        found = []
        for at in range(0, len(first), 256):
            alike = first[at : at + 256] @ second.T
            alike[names[at : at + 256, None] == theirs] = -2
            best = np.argsort(-alike.round(12), axis=1, kind="stable")[:, :k]
            for name, columns, values in zip(names[at : at + 256], best, alike):
                found += [(name, theirs[c], float(values[c])) for c in columns if values[c] > -2]
        columns = list(zip(*found)) or [()] * 3
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["Route", "alike_route", "similarity"])

    return search


def alike_routes(profiles: DataFrame, k: int = ALIKE, block_routes: int = BLOCK_ROUTES) -> DataFrame:
    """The ``k`` routes most alike to each, by the cosine between their profiles; ties go by name.

    The search is exact. Routes are dealt into blocks, and each pair of blocks is compared in a task of its own
    that returns only the best, so neither pairs of routes nor the whole table are ever in one place.
    """
    checkpoint_root(profiles.sparkSession)
    profiles = profiles.checkpoint()
    blocks = max(1, -(-profiles.count() // block_routes))
    dealt = profiles.withColumn("block", F.pmod(F.xxhash64("Route"), F.lit(blocks)))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    own = dealt.select("Route", "profile", F.col("block").alias("own"), every.alias("other"))
    other = dealt.select(F.col("Route").alias("alike_route"), F.col("profile").alias("its_profile"), every.alias("own"), F.col("block").alias("other"))
    found = own.groupBy("own", "other").cogroup(other.groupBy("own", "other")).applyInArrow(_nearest(k), FOUND)
    best = Window.partitionBy("Route").orderBy(F.desc(F.round("similarity", 12)), "alike_route")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
    return ranked.select("Route", "rank", "alike_route", "similarity")
