"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour. The links end up as stars around each component's
    smallest node after a number of steps that grows with the logarithm of the graph. Each step
    is a minimum per node and an equi-join, so a node with very many neighbours is aggregated
    before the shuffle and split by the adaptive skew join.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = _counted(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.where("u <> v").distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(lowest, "u")
        edges = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(lowest.withColumnRenamed("m", "v"))
        edges, now = _counted(edges.where("u <> v").distinct())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _counted(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """``edges`` stored, with their number and a digest of all of them."""
    seen = Observation(f"edges_{uuid4().hex}")
    kept = stored(edges.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("digest")))
    return kept, (seen.get["n"], seen.get["digest"])
