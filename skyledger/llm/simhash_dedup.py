"""Near duplicates by SimHash: a binary trie of fingerprints joined with itself.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ in at most
``max_distance`` bits link their documents, and linked documents form one component.

The join walks pairs of trie nodes from the root, adds up the bits in which the two paths
differ and drops a pair as soon as the sum exceeds the distance. To spread that walk over a
cluster, the bits are cut into blocks. Two fingerprints within the distance agree on all but
``max_distance`` blocks, so for some choice of blocks the walk starts below a common prefix
made of these blocks. Each choice and prefix is one independent, small trie. A prefix shared by
very many fingerprints is cut into parts of bounded size, and every two parts meet in a task of
their own.

A task returns one link per fingerprint, to the smallest fingerprint it is connected with there,
never the pairs themselves. Exact copies share a fingerprint and enter the join once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import run_folder
from .components import connected_components
from .text import stored, text_bytes

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# One more agreeing block would need fewer comparisons and more copies of each fingerprint.
AGREEING_BLOCKS = 2
PART_SIZE = 8192
CHUNK = 1 << 16
FRONTIER = 1 << 19


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a UTF-8 text: a bit is set if it is set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashed = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for k in range(0, len(last), CHUNK):
        spans = zip(starts[k : k + CHUNK].tolist(), last[k : k + CHUNK])
        hashes = np.array([hashed(line[a:b], HASH_SEED) for a, b in spans], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(last)).tobytes(), "big")


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, key: str = "doc_id") -> DataFrame:
    """``key`` and ``simhash`` (signed 64-bit) of every document; a null text has fingerprint 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t, shingle_words) for t in text_bytes(batch.column(1))), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [key, "simhash"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(hashed, f"{key} {kind}, simhash long")


def _join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the positions ``a`` and ``b``; ``label`` points each position to its smallest known one."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(shorter := label[label], label):
            label[:] = shorter


def trie_components(group: np.ndarray, prints: np.ndarray, max_distance: int) -> np.ndarray:
    """For rows sorted by (group, fingerprint): the first row each is connected with in its group.

    A node of a group's trie is a range of rows. All tries are walked together, one bit at a
    time; a frontier that grows too long is cut and its parts are finished one after another.
    """
    label = np.arange(len(prints))
    edges = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1], [True])))
    low, high = edges[:-1], edges[1:]
    many = high - low > 1
    todo = [(63, low[many], high[many], low[many], high[many], np.zeros(many.sum(), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        bit, a, b, c, d, differing = todo.pop()
        alone = (b - a == 1) & (d - c == 1)
        if alone.any():
            x, y = a[alone], c[alone]
            near = np.bitwise_count(prints[x] ^ prints[y]) <= max_distance
            _join_labels(label, x[near], y[near])
            a, b, c, d, differing = (v[~alone] for v in (a, b, c, d, differing))
        if not len(a):
            continue
        if len(a) > FRONTIER:
            half = len(a) // 2
            todo += [(bit, *(v[:half] for v in (a, b, c, d, differing))), (bit, *(v[half:] for v in (a, b, c, d, differing)))]
            continue
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum(prints >> np.uint64(bit) & np.uint64(1), dtype=np.int64)))
        sums = ones[bit]
        mid, mid2 = b - (sums[b] - sums[a]), d - (sums[d] - sums[c])
        same, more = a == c, differing + 1
        sides = [(a, mid, c, mid2, differing, True), (mid, b, mid2, d, differing, True), (a, mid, mid2, d, more, True), (mid, b, c, mid2, more, ~same)]
        found = []
        for p, q, r, s, e, wanted in sides:
            keep = wanted & (p < q) & (r < s) & (e <= max_distance) & ~((p == r) & (q - p == 1))
            found.append([v[keep] for v in (p, q, r, s, e)])
        todo.append((bit - 1, *(np.concatenate(v) for v in zip(*found))))
    return label


def _block_masks(blocks: int, agreeing: int) -> list[int]:
    """A mask of bits for every choice of ``agreeing`` out of ``blocks`` near-equal blocks."""
    bounds = [round(64 * k / blocks) for k in range(blocks + 1)]
    part = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    return [sum(chosen) for chosen in combinations(part, agreeing)]


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, part_size: int = PART_SIZE) -> DataFrame:
    """Links ``a``-``b`` that connect all fingerprints (distinct ``simhash``) within the distance."""
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = _block_masks(max_distance + AGREEING_BLOCKS, AGREEING_BLOCKS)
    keys = prints.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(signed(m))) for m in masks])).alias("choice", "prefix"))
    crowded = keys.groupBy("choice", "prefix").count().where(F.col("count") > part_size).select(
        "choice", "prefix", F.ceil(F.col("count") / part_size).alias("parts")
    )
    part = F.pmod(F.xxhash64("simhash"), F.col("parts"))
    keys = (
        keys.join(crowded, ["choice", "prefix"], "left")
        .withColumn("part", F.coalesce(part, F.lit(0)))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("parts"), F.lit(1)) - 1)))
        .select("choice", "prefix", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "simhash")
    )
    group = ["choice", "prefix", "p", "q"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 5), np.int64)
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        for batch in _with_end(batches):
            if batch is not None:
                rows = np.column_stack([np.asarray(c).astype(np.int64) for c in batch.columns])
                kept = np.concatenate((kept, rows))
                cut = np.flatnonzero((kept[:, :4] != kept[-1, :4]).any(axis=1))
                done = cut[-1] + 1 if len(cut) else 0
            else:
                done = len(kept)
            ready, kept = kept[:done], kept[done:]
            if not len(ready):
                continue
            number = np.cumsum(np.concatenate(([0], (ready[1:, :4] != ready[:-1, :4]).any(axis=1))))
            values = ready[:, 4].copy().view(np.uint64)
            order = np.lexsort((values, number))
            values = values[order]
            label = trie_components(number[order], values, max_distance)
            linked = np.flatnonzero(label != np.arange(len(label)))
            if len(linked):
                signed_values = values.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signed_values[linked]), pa.array(signed_values[label[linked]])], schema=schema)

    return keys.repartition(*group).sortWithinPartitions(*group).mapInArrow(linked, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The non-empty batches, then one None."""
    yield from (b for b in batches if len(b))
    yield None


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    Null and blank texts share fingerprint zero and so are copies of each other. A null ``doc_id``
    keeps its row and never names a component unless all ids of the component are null.
    """
    prints = stored(with_fingerprints(docs, shingle_words))
    first = stored(prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(fingerprint_links(first.select("simhash"), max_distance))
    linked = first.join(roots.withColumnRenamed("node", "simhash"), "simhash")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("linked_id"))
    linked = linked.join(smallest, "component").select("simhash", "linked_id")
    named = first.join(linked, "simhash", "left").select("simhash", F.coalesce("linked_id", "first_id").alias("component_id"))
    return prints.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_component(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each component one row stays, of those with the smallest ``doc_id``.

    Rows are told apart by a number of their own, so ids may be null or repeated. The numbered rows
    are stored first, because a second reading of ``docs`` could number them differently.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "simhash_dedup")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("_key")
    prints = with_fingerprints(rows.select(key, "text"), shingle_words, "_key")
    first = stored(prints.groupBy("simhash").agg(F.min("_key").alias("_key")))
    roots = connected_components(fingerprint_links(first.select("simhash"), max_distance))
    component = F.coalesce("component", "simhash")
    chosen = first.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").groupBy(component).agg(F.min("_key").alias("_key"))
    return rows.join(chosen.select("_key._row"), "_row", "left_semi").drop("_row")
