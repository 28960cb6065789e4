"""Mix sources to target weights by drawing fixed-length blocks of words.

1. Every source's documents, in an order fixed by a hash, form one stream of words, cut into
   blocks of ``block_words``.
2. Every output shard draws from a multinomial how many of its slots each source fills; the
   whole part of each expected count is certain, and the draw deals out the remainder.
3. A source numbers its slots over all shards and maps them through a pseudorandom permutation
   of its block numbers, a new one for each pass over the source.
4. Slots and blocks meet in a join on source and block number, whose keys are spread evenly.

No source is repeated more than ``MAX_PASSES`` times. A stream position needs the sizes of all
earlier documents; these are summed per bucket of documents first, so no source, however large,
is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import split_words, stored, text_bytes

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
BLOCK_WORDS = 64
SLOTS_PER_SHARD = 1 << 17
# Copies of one row are numbered this many at a time.
COPY_RUN = 10_000
BUCKET_DOCUMENTS = 20_000
SEED = 7


def source_targets(sizes: Sequence[int], weights: Sequence[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Words to take from each source: shares of the total by weight, at most ``max_passes`` times its size.

    What a full source cannot take goes to the others by weight, until none is above its limit.
    """
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    rest = float(sum(sizes))
    while open_:
        weight = sum(weights[k] for k in open_)
        full = {k for k in open_ if rest * weights[k] / weight >= max_passes * sizes[k]}
        for k in full or open_:
            targets[k] = float(max_passes * sizes[k]) if full else rest * weights[k] / weight
        if not full:
            break
        open_ -= full
        rest -= sum(targets[k] for k in full)
    return targets


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The images of ``numbers`` under a pseudorandom permutation of ``range(size)``.

    Four mixing rounds permute the next larger range of an even number of bits; an image outside
    ``size`` is mixed again until it falls inside.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 1 << 63, 4, np.uint64)
    out, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def _draw_slots(spark, sources: pd.DataFrame, seed: int) -> DataFrame:
    """``source_no``, ``block``, ``pass``, ``shard`` and ``slot`` of every filled slot of the mix."""
    blocks = sources["blocks"].to_numpy()
    wanted = sources["target"].to_numpy() * blocks / np.maximum(sources["source_size"].to_numpy(), 1)
    total = int(round(wanted.sum()))
    shards = max(1, -(-total // SLOTS_PER_SHARD))

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for shard in frame["id"]:
                slots = total * (shard + 1) // shards - total * shard // shards
                expected = slots * wanted / max(wanted.sum(), 1)
                sure = np.floor(expected).astype(np.int64)
                rest = max(0, slots - int(sure.sum()))
                part = (expected - sure) / max((expected - sure).sum(), 1e-12)
                drawn = sure + (np.random.default_rng([seed, shard]).multinomial(rest, part / part.sum()) if rest and part.sum() else 0)
                before = np.cumsum(drawn) - drawn
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(drawn)), "n": drawn, "before": before, "slots": drawn.sum()})

    drawn = spark.range(shards).mapInPandas(counts, "shard long, source_no int, n long, before long, slots long")
    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = drawn.withColumn("first", F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for row in frame[frame["n"] > 0].itertuples():
                number = np.arange(row.first, row.first + row.n)
                size = int(blocks[row.source_no])
                slot = permuted(np.arange(row.before, row.before + row.n), row.slots, seed + row.shard)
                for turn in range(int(number[0] // size), min(MAX_PASSES, int(number[-1] // size) + 1)):
                    own = number // size == turn
                    block = permuted(number[own] % size, size, seed + row.source_no * MAX_PASSES + turn)
                    yield pd.DataFrame({"source_no": row.source_no, "block": block, "pass": turn, "shard": row.shard, "slot": slot[own]})

    # A few short rows become very many slots, so their number of tasks is set, not left to their size.
    return drawn.repartition(shards, "shard", "source_no").mapInPandas(slots, "source_no int, block long, pass int, shard long, slot long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, block_words: int = BLOCK_WORDS, seed: int = SEED):
    """``(sizes, pieces)`` of the mix of all ``docs``.

    ``sizes`` has a row per input row: ``row_key``, ``copy``, ``doc_id``, ``size`` in words, and
    ``source_no``, ``source_size`` and ``target`` of its source. ``pieces`` has a row for each
    document in each filled slot: ``row_key``, ``copy``, ``shard``, ``slot``, ``pass``, ``first_word`` and
    ``n_words``. Sources are ordered by code point, null last, and weigh ``weights`` in turn.
    One small row per source goes through the driver: a mix is defined by naming its sources.
    Null and blank texts have size 0 and are never drawn. Rows that repeat id, source and text
    share a ``row_key``; each counts as a document of its own, told apart by ``copy``. Reruns on the same rows give the same mix.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", "source", "text")
    sizes = stored(docs.select(key.alias("row_key"), "doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size")))
    # Copies are counted before they are numbered, and numbered in runs, so no task holds a list of many.
    once = sizes.groupBy("row_key", "doc_id", "source", "size").agg(F.count(F.lit(1)).alias("copies"))
    once = once.withColumn("run", F.explode(F.expr(f"sequence(0, (copies - 1) div {COPY_RUN})"))).withColumn(
        "copy", F.explode(F.expr(f"sequence(run * {COPY_RUN}, least(copies, (run + 1) * {COPY_RUN}) - 1)"))
    ).drop("copies", "run")
    sources = once.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    rows = sorted(sources.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    table = pd.DataFrame({"source": [r["source"] for r in rows], "source_size": [r["source_size"] for r in rows]}, dtype=object)
    share = [weights[k % len(weights)] for k in range(len(rows))]
    table["target"] = source_targets(list(table["source_size"]), share)
    table["blocks"] = [-(-n // block_words) for n in table["source_size"]]
    named = spark.createDataFrame(
        [(r.source, k, r.source_size, r.target) for k, r in enumerate(table.itertuples())],
        "source string, source_no int, source_size long, target double",
    )
    by_source = lambda df: df.join(named.withColumnRenamed("source", "_name"), F.col("source").eqNullSafe(F.col("_name"))).drop("_name", "source")

    buckets = max(1, -(-sum(r["documents"] for r in rows) // BUCKET_DOCUMENTS))
    dealt = F.when(F.col("copy") == 0, F.col("row_key")).otherwise(F.xxhash64("row_key", "copy"))
    placed = by_source(once).withColumn("bucket", F.pmod(dealt, F.lit(buckets)))
    totals = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("n"))
    before = lambda *parts: Window.partitionBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("source_no", "bucket", F.coalesce(F.sum("n").over(before("source_no").orderBy("bucket")), F.lit(0)).alias("base"))
    order = before("source_no", "bucket").orderBy("row_key", "doc_id", "copy")
    placed = placed.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0))).join(totals, ["source_no", "bucket"])
    start = F.col("base") + F.col("start")
    cut = placed.where("size > 0").select("source_no", "row_key", "copy", "size", start.alias("start"))
    cut = cut.withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    first = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    after = F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
    cut = cut.select("source_no", "block", "row_key", "copy", first.alias("first_word"), (after - first).alias("n_words"))
    if not rows:
        drawn = spark.createDataFrame([], "source_no int, block long, pass int, shard long, slot long")
    else:
        drawn = _draw_slots(spark, table[["source_size", "target", "blocks"]].astype(float), seed)
    # The drawn slots come from a few rows but are as many as the blocks: never broadcast them.
    pieces = cut.join(drawn.hint("merge"), ["source_no", "block"]).drop("source_no", "block")
    return by_source(once), pieces


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words in the mix) of every row."""
    sizes, pieces = mix_sources(docs, **options)
    taken = pieces.groupBy("row_key", "copy").agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, ["row_key", "copy"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, in the columns of ``docs``: one row per document and pass that takes words of it.

    A pass that takes every word keeps the text as it is; otherwise the taken runs of words are
    joined by line breaks. ``n_chars``, if present, follows the text. Among rows that repeat id, source and text,
    the other columns come from one of them.
    """
    sizes, pieces = mix_sources(docs, **options)
    runs = pieces.groupBy("row_key", "copy").agg(F.collect_list(F.struct("pass", "first_word", "n_words")).alias("_pieces"))
    runs = runs.select(F.col("row_key").alias("_row_key"), "_pieces")
    keyed = docs.withColumn("_row_key", F.xxhash64("doc_id", "source", "text"))
    if not sizes.where("copy > 0").isEmpty():
        keyed = keyed.dropDuplicates(["_row_key"])
    keyed = keyed.join(runs, "_row_key").drop("_row_key")
    at, schema = docs.columns.index("text"), docs.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = [], []
            for k, (text, taken) in enumerate(zip(text_bytes(batch.column(at)), batch.column(len(schema)).to_pylist())):
                for turn in sorted({p["pass"] for p in taken}):
                    rows.append(k)
                    texts.append(_taken_text(text, sorted((p["first_word"], p["n_words"]) for p in taken if p["pass"] == turn)))
            picked = batch.take(pa.array(rows, pa.int64()))
            columns = picked.columns[: len(schema)]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    mixed = keyed.mapInArrow(cut, schema)
    return mixed.withColumn("n_chars", F.length("text").cast(schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def _taken_text(text: bytes, runs: list[tuple[int, int]]) -> str:
    """The words of ``text`` in ``runs`` of (first word, number of words), adjacent runs merged."""
    inside = ~np.isin(np.frombuffer(text, np.uint8), (32, 9, 10, 11, 12, 13))
    turns = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0]))))
    merged: list[list[int]] = []
    for first, n in runs:
        if merged and merged[-1][1] == first:
            merged[-1][1] += n
        else:
            merged.append([first, first + n])
    if merged == [[0, len(turns) // 2]]:
        return text.decode()
    return "\n".join(text[turns[2 * a] : turns[2 * b - 1]].decode() for a, b in merged)
