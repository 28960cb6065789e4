"""Airport network ranking: a flight-weighted random walk (PageRank) by power iteration.

The edge table (directed airport pairs with flight counts) is built once by one
aggregation. Each step joins the score table with the transition table, sums
contributions per destination and spreads the mass of airports without
departures evenly. Every step is one Spark job: its scores are checkpointed to
the session's checkpoint folder (so the lineage never grows), and the step's L1
change and the new dangling mass are observed while that checkpoint is written,
so no separate job checks convergence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..workspace import checkpoint_root

DAMPING = 0.85


def airport_pairs(analysis: DataFrame) -> DataFrame:
    """Flights ``w`` of every directed airport pair ``src``, ``dst``."""
    known = analysis.where(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    return known.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(F.count(F.lit(1)).alias("w"))


def transition_table(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes with a dangling flag, transitions ``src -> dst`` with probability ``p``)."""
    weights = pairs.where(F.col("src") != F.col("dst"))
    out_w = Window.partitionBy("src")
    transitions = weights.select("src", "dst", (F.col("w") / F.sum("w").over(out_w)).alias("p"))
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("node"), (F.col("src") != F.col("dst")).alias("leaves")),
        F.struct(F.col("dst").alias("node"), F.lit(False).alias("leaves")),
    )).alias("end")
    nodes = pairs.select(ends).groupBy("end.node").agg((~F.max("end.leaves")).alias("dangling"))
    return nodes, transitions


def hub_rank(
    analysis: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 200,
) -> DataFrame:
    """Score and rank of every airport; scores sum to 1.

    Iterates until the L1 change of one step falls below ``tolerance``, and
    fails if ``max_iterations`` steps do not get there.
    """
    spark = analysis.sparkSession
    checkpoint_root(spark)
    nodes, transitions = transition_table(airport_pairs(analysis).checkpoint())
    nodes = nodes.checkpoint()
    transitions = transitions.checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, score double, rank long")
    teleport = (1.0 - damping) / n
    scores = nodes.withColumn("score", F.lit(1.0 / n)).checkpoint()
    dangling_mass = nodes.where("dangling").count() / n
    for _ in range(max_iterations):
        contrib = scores.join(transitions, scores["node"] == transitions["src"]).groupBy("dst").agg(
            F.sum(F.col("score") * F.col("p")).alias("c")
        )
        new = scores.join(contrib, scores["node"] == contrib["dst"], "left").select(
            "node", "dangling",
            (F.lit(teleport) + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n)))
            .alias("score"),
            scores["score"].alias("prev"),
        )
        step = Observation(f"hub_rank_step_{uuid.uuid4().hex}")
        scores = new.observe(
            step,
            F.sum(F.abs(F.col("score") - F.col("prev"))).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("score"))).alias("dangling"),
        ).select("node", "dangling", "score").checkpoint()
        change = step.get
        dangling_mass = change["dangling"] or 0.0
        if change["delta"] is not None and change["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"the airport scores did not settle in {max_iterations} steps")
    # One row per airport: a global order over a table bounded by the airport count.
    order = Window.orderBy(F.col("score").desc(), F.col("node").asc())
    return scores.select(
        F.col("node").alias("airport"), "score", F.row_number().over(order).cast("long").alias("rank")
    )
