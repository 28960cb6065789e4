"""A manifest of hash trees that shows whether a stored row is still the one that was published.

Every row is a leaf. The leaves of a group, in order, are hashed by threes into parents, these again
by threes, and so on up to the group's subroot; the subroots form a tree of their own with one root.
With the hashes beside its way up (its proof), a single row can be checked against the root without
reading any other row.

A group's rows are cut into blocks of a few hundred consecutive rows. Inside a block, a node stands on
its first leaf's row, so the nodes beside it lie a fixed number of rows away: lag and lead columns
read them, and first children hash their parents. All levels of a block share one shuffle and sort. The blocks'
top nodes are the leaves of the next, much smaller step. No task so gets more than a block of any group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import stored

CHILDREN = 3
BLOCK_LEVELS = 6
BLOCK = CHILDREN**BLOCK_LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """The hash of a row's values; each enters with its length, so values can't run into each other, and null as ``-``."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their place ``_at`` among the rows of their ``_group``, and the group's ``_size``.

    Rows are dealt by value range, so a large group spreads over many tasks. Each task numbers its own
    part, and the parts' row counts shift the numbers.
    """
    order = [*order, "_row"]
    dealt = stored(rows.withColumn("_row", F.monotonically_increasing_id())).repartitionByRange("_group", *order)
    dealt = stored(dealt.withColumn("_part", F.spark_partition_id()))
    parts = Window.partitionBy("_group")
    earlier = parts.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    counts = counts.select(
        "_group", "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"), F.sum("_rows").over(parts).alias("_size")
    )
    place = F.row_number().over(Window.partitionBy("_group", "_part").orderBy(*order)) - 1
    return dealt.withColumn("_place", place).join(counts, ["_group", "_part"]).withColumn(
        "_at", F.col("_before") + F.col("_place")
    ).drop("_row", "_part", "_place", "_before")


def _fold_blocks(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``_block``, its top node ``_top`` (on the first row) and their siblings' hashes up to it."""
    nodes = nodes.withColumns({"_block": F.floor(F.col("_at") / BLOCK), "_hash0": F.col("_hash")})
    block = Window.partitionBy("_group", "_block").orderBy("_at")
    none, at, size = F.lit(""), F.col("_at"), F.col("_size")
    for level in range(BLOCK_LEVELS):
        step, node = CHILDREN**level, F.col(f"_hash{level}")
        beside = {f"_back{k}": F.lag(node, k * step).over(block) for k in (1, 2)} | {f"_next{k}": F.lead(node, k * step).over(block) for k in (1, 2)}
        nodes = nodes.withColumns(beside)
        # A run that the group's end cuts short has no rows there, hence the empty texts.
        back, later = ([F.coalesce(f"_{side}{k}", none) for k in (1, 2)] for side in ("back", "next"))
        slot = F.floor(at / step) % CHILDREN
        left = F.when(slot == 2, F.concat(back[1], back[0])).when(slot == 1, back[0]).otherwise(none)
        right = F.when(slot == 0, F.concat(*later)).when(slot == 1, later[0]).otherwise(none)
        grows = size > step
        nodes = nodes.withColumns({
            f"_side{level}": F.when(node.isNotNull() & grows, F.struct(left.alias("left"), right.alias("right"))),
            f"_hash{level + 1}": F.when(~grows, node).when(slot == 0, digest(node, *later)),
        }).drop(*beside)
    above = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.withColumns({f"_side{k}": F.last(f"_side{k}", ignorenulls=True).over(above) for k in range(BLOCK_LEVELS)})
    sides = F.filter(F.array(*[f"_side{k}" for k in range(BLOCK_LEVELS)]), lambda side: side.isNotNull())
    made = [f"_{kind}{k}" for k in range(BLOCK_LEVELS) for kind in ("side", "hash")]
    return nodes.withColumn("_path", sides).withColumnRenamed(f"_hash{BLOCK_LEVELS}", "_top").drop(*made)


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame], results: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``_path`` up to the last root and the ``results`` that ``finish`` adds to the groups' top nodes."""
    folded = _fold_blocks(nodes)
    tops = stored(folded.where(F.col("_at") % BLOCK == 0).select(
        "_group", F.col("_block").alias("_at"), F.ceil(F.col("_size") / BLOCK).alias("_size"), F.col("_top").alias("_hash")
    ))
    single = (tops.agg(F.max("_size")).first()[0] or 1) == 1
    above = finish(tops) if single else _climb(tops, finish, results)
    above = above.select("_group", F.col("_at").alias("_block"), F.col("_path").alias("_above"), *results)
    joined = folded.join(above, ["_group", "_block"])
    return joined.withColumn("_path", F.concat("_path", "_above")).drop("_above", "_block", "_top")


def _root_of_subroots(subroots: DataFrame) -> DataFrame:
    """The groups' top nodes with ``subroot``, ``root`` and the path between the two."""
    leaves = subroots.select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_hash")
    finish = lambda top: top.withColumns({"_path": F.array().cast("array<struct<left:string,right:string>>"), "root": F.col("_hash")})
    proved = _climb(_numbered(leaves, ["_name"]), finish, ["root"])
    return proved.select(F.col("_name").alias("_group"), F.lit(0).cast("long").alias("_at"), "_path", F.col("_hash").alias("subroot"), "root")


def add_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``; input columns of these names are replaced.

    ``leaf`` names the column of leaf hashes. The leaves of a group ascend by ``order``, null first and
    equal ones by their hash; groups ascend by the bytes of their name, null first. ``proof`` lists, from
    the leaf up, the hashes to the ``left`` and ``right`` of each node on the way to the root; both are
    empty for a node without siblings, and a lone leaf of a lone group has an empty list. An empty
    table gives an empty one. Other columns come along, so leave long texts out.
    """
    made, kept = ("subroot", "root", "proof"), [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*kept).alias("_own"), name.alias("_group"), F.col(order).alias("_order"), F.col(leaf).alias("_hash"))
    proved = _climb(_numbered(leaves, ["_order", "_hash"]), _root_of_subroots, made[:2])
    return proved.select("_own.*", "subroot", "root", F.col("_path").alias("proof"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf hash and its proof lead to; it differs from the manifest's if the row has changed."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def proof_digest(proof: Column) -> Column:
    """One hash for all hashes of a proof, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""))
