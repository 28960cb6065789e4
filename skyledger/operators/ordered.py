"""Look back over the ordered rows of a group, however large the group is.

A window sorts a whole group in one task. Here the rows are first dealt out by value range, so a group
that holds a large part of all rows spreads over many tasks. A window then looks back inside each range,
and one small row per group and range carries on what earlier ranges ended with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_root


def deal_ranges(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` stored with their ``_group`` and ``_range``; ``order`` must tell the rows of a group apart."""
    checkpoint_root(rows.sparkSession)
    dealt = rows.repartitionByRange(*group, *order)
    # Stored, since a range must keep its number and its rows when a task is repeated.
    return dealt.withColumns({"_group": F.struct(*group), "_range": F.spark_partition_id()}).checkpoint()


def latest(dealt: DataFrame, order: Sequence[str], value: Column, name: str, before: bool = False) -> DataFrame:
    """``dealt`` with the last non-null ``value`` of the group up to each row, or only ``before`` it, as ``name``."""
    rows = dealt.withColumn("_value", value)
    place = F.when(F.col("_value").isNotNull(), F.struct(*order))
    ends = rows.groupBy("_group", "_range").agg(F.max_by("_value", place).alias("_end"))
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_group", "_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy("_group", "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    own = rows.withColumn("_own", F.last("_value", ignorenulls=True).over(inside))
    return own.join(carried, ["_group", "_range"]).withColumn(name, F.coalesce("_own", "_carried")).drop("_value", "_own", "_carried")


def numbered(dealt: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``dealt`` with each row's place in its group, from 1, as ``name``."""
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_group", "_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select("_group", "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    own = dealt.withColumn(name, F.row_number().over(Window.partitionBy("_group", "_range").orderBy(*order)))
    return own.join(offsets, ["_group", "_range"]).withColumn(name, F.col(name) + F.col("_offset")).drop("_offset")
