"""The store of cleaned data sets and their rollups: freshness and listing audit.

A data set is fresh when all four rollups exist and the oldest of them is at or
after the newest source file. Freshness is all or nothing: one stale or missing
rollup rebuilds all four.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import ROLLUP_KINDS

ROLES = ["source", *ROLLUP_KINDS]


def unique_files(listing: DataFrame) -> DataFrame:
    """One row per listed file: a file listed twice with the same values counts once."""
    return listing.select("dataset", "path", "role", "size_bytes", "modified_at").distinct()


def rollup_refresh(listing: DataFrame) -> DataFrame:
    """Per data set: newest source time, oldest rollup time, missing rollups, decision."""
    files = unique_files(listing)
    role = F.col("role")
    is_rollup = role.isin(ROLLUP_KINDS)
    per_set = files.groupBy("dataset").agg(
        F.max(F.when(role == "source", F.col("modified_at"))).alias("newest_source_at"),
        F.min(F.when(is_rollup, F.col("modified_at"))).alias("oldest_rollup_at"),
        F.count_distinct(F.when(is_rollup, role)).alias("_present"),
    )
    missing = (F.lit(len(ROLLUP_KINDS)) - F.col("_present")).cast("long")
    fresh = (
        (missing == 0)
        & F.col("newest_source_at").isNotNull()
        & (F.col("oldest_rollup_at") >= F.col("newest_source_at"))
    )
    return per_set.select(
        "dataset", "newest_source_at", "oldest_rollup_at", missing.alias("missing_rollups"),
        F.when(fresh, "reuse").otherwise("rebuild").alias("decision"),
    )


def store_listing_audit(listing: DataFrame) -> DataFrame:
    """The problems of each stored data set, one row per problem.

    ``duplicate``: a file listed again with the same values under a higher ``file_id``. Among the
    other rows: ``unknown_role``, and ``stale_rollup`` for a rollup file older than the newest
    source of its data set. Per data set: ``no_source`` and ``missing_rollup``.
    """
    values = Window.partitionBy("dataset", "path", "role", "size_bytes", "modified_at").orderBy("file_id")
    numbered = listing.withColumn("_copy", F.row_number().over(values))
    per_set = rollup_refresh(listing).select("dataset", "newest_source_at")
    files = numbered.join(per_set, "dataset")
    is_rollup = F.col("role").isin(ROLLUP_KINDS)
    issue = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(~F.coalesce(F.col("role").isin(ROLES), F.lit(False)), "unknown_role")
        .when(is_rollup & (F.col("modified_at") < F.col("newest_source_at")), "stale_rollup")
    )
    found = files.select("dataset", issue.alias("issue"), "role", "file_id", "path").where("issue IS NOT NULL")
    whole_set = [F.lit(None).cast("long").alias("file_id"), F.lit(None).cast("string").alias("path")]
    no_source = per_set.where(F.col("newest_source_at").isNull()).select(
        "dataset", F.lit("no_source").alias("issue"), F.lit(None).cast("string").alias("role"), *whole_set
    )
    present = listing.where(is_rollup).select("dataset", "role").distinct()
    expected = per_set.select("dataset", F.explode(F.array(*[F.lit(k) for k in ROLLUP_KINDS])).alias("role"))
    missing = expected.join(present, ["dataset", "role"], "left_anti").select(
        "dataset", F.lit("missing_rollup").alias("issue"), "role", *whole_set
    )
    return found.unionByName(no_source).unionByName(missing)
