"""Drop lines that many documents share, through a sharded minimal perfect hash.

A line's key is the line without surrounding white space, A-Z in lower case. One aggregation
counts the documents that hold each key. The keys that enough documents hold are dealt into
shards, and every shard gets a minimal perfect hash: a function that maps its keys onto
0..n-1 without collision in about three bits a key. It indexes plain arrays with a fingerprint,
the document count and the largest document id of each key. Documents then look their lines up in
the arrays, so no line is joined or shuffled again; the fingerprint tells foreign lines apart.

The arrays are broadcast in groups of at most ``max_index_bytes``; if there is more than one group,
the documents pass them one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import add_columns, stored, text_bytes

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
SHARD_LINES = 500_000
MAX_INDEX_BYTES = 64_000_000
BYTES_PER_LINE = 24
NO_ID = -(1 << 63)
INDEX = "shard int, lines long, levels array<binary>, fingerprints binary, counts binary, keepers binary"


def line_hash(line: bytes, min_characters: int = MIN_CHARACTERS) -> bytes | None:
    """16-byte hash of a line's key, or None for a key that is too short to be dropped."""
    key = line.strip().lower()
    if len(key) < min_characters or not key.isascii() and len(key.decode()) < min_characters:
        return None
    return xxhash.xxh3_128_digest(key)


def _positions(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    mixed = (first ^ salt) * np.uint64(0xD6E8FEB86659FD93) + second
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def build_levels(first: np.ndarray, second: np.ndarray) -> list[bytes]:
    """Bit arrays of a minimal perfect hash over distinct keys given as two 64-bit halves.

    A key's bit is set in the first level in which no other remaining key falls on the same bit.
    """
    levels = []
    while len(first):
        size = 2 * len(first) + 64 & ~63
        at = _positions(first, second, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        first, second = first[~alone[at]], second[~alone[at]]
    return levels


class PerfectHash:
    """Looks keys up in the bit arrays that ``build_levels`` made."""

    def __init__(self, levels: list[bytes]):
        self.bits = [np.frombuffer(x, np.uint8) for x in levels]
        self.before, total = [], 0
        for bits in self.bits:
            ones = np.cumsum(np.bitwise_count(bits), dtype=np.int64)
            self.before.append(total + np.concatenate(([0], ones[:-1])))
            total += int(ones[-1])

    def index(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The number of each key; some number or -1 for a key that was not in the set."""
        out, left = np.full(len(first), -1), np.arange(len(first))
        for level, (bits, before) in enumerate(zip(self.bits, self.before)):
            at = _positions(first[left], second[left], level, 8 * len(bits))
            byte, shift = bits[at >> 3], (7 - (at & 7)).astype(np.uint8)
            found = (byte >> shift & 1).astype(bool)
            rank = before[at >> 3] + np.bitwise_count(byte >> shift) - 1
            out[left[found]] = rank[found]
            left = left[~found]
        return out


def frequent_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``first``, ``second`` (hash halves), ``n_docs`` and ``keeper`` (largest doc_id) of every shared line."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, hashes = [], []
            for doc, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                own = {line_hash(line, min_characters) for line in text.split(b"\n")} - {None}
                hashes += own
                ids += [doc] * len(own)
            halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64())], ["first", "second", "doc_id"]
            )

    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text")
    held = ids.mapInArrow(lines, "first long, second long, doc_id long").groupBy("first", "second")
    return held.agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_documents)


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard with its perfect hash and arrays; a shard holds a bounded number of lines."""

    def build(table: pa.Table) -> pa.Table:
        first, second = (table[c].to_numpy().view(np.uint64) for c in ("first", "second"))
        levels = build_levels(first, second)
        order = np.argsort(PerfectHash(levels).index(first, second))
        arrays = [second[order], table["n_docs"].to_numpy()[order], table["keeper"].to_numpy()[order]]
        row = [table["shard"][0].as_py(), len(first), levels, *(a.tobytes() for a in arrays)]
        names = ["shard", "lines", "levels", "fingerprints", "counts", "keepers"]
        types = [pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([v], t) for v, t in zip(row, types)], names)

    return lines.withColumn("shard", F.pmod("first", F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(build, INDEX)


def _dropper(shards: int, index: list, min_characters: int):
    """A function of a batch that removes the lines found in ``index`` from documents other than their keeper."""
    tables = {
        row["shard"]: (PerfectHash(row["levels"]), *(np.frombuffer(row[c], np.int64) for c in ("fingerprints", "keepers")))
        for row in index
    }

    def drop(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = [NO_ID if i is None else i for i in batch.column("doc_id").to_pylist()]
        split, owner, number, hashes = [], [], [], []
        for k, text in enumerate(text_bytes(batch.column("text"))):
            split.append(text.split(b"\n"))
            for n, line in enumerate(split[-1]):
                if digest := line_hash(line, min_characters):
                    owner.append(ids[k])
                    number.append((k, n))
                    hashes.append(digest)
        halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
        shard, gone = halves[:, 0] % shards, np.zeros(len(halves), bool)
        for s, (perfect, fingerprints, keepers) in tables.items():
            own = np.flatnonzero(shard == s)
            first, second = halves[own, 0].copy().view(np.uint64), halves[own, 1].copy()
            at = perfect.index(first, second.view(np.uint64))
            gone[own] = (at >= 0) & (fingerprints[at] == second) & (keepers[at] != np.array(owner, np.int64)[own])
        dropped = [set() for _ in split]
        for i in np.flatnonzero(gone):
            dropped[number[i][0]].add(number[i][1])
        texts = [b"\n".join(x for n, x in enumerate(lines) if n not in out).decode() for lines, out in zip(split, dropped)]
        return [
            pa.array(texts, pa.string()), pa.array(map(len, split), pa.int64()), pa.array(map(len, dropped), pa.int64()),
        ]

    return drop


def drop_shared_lines(
    docs: DataFrame, min_characters: int = MIN_CHARACTERS, min_documents: int = MIN_DOCUMENTS,
    shard_lines: int = SHARD_LINES, max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more documents share.

    The document with the largest ``doc_id`` keeps every copy of a shared line. ``text`` holds the
    remaining lines; ``n_lines`` (before) and ``n_dropped`` are added and replace input columns of
    these names. A null text counts as one empty line and comes back empty. A null ``doc_id``
    ranks below all others, and rows that share the largest id all keep the line.
    """
    lines = stored(frequent_lines(docs, min_characters, min_documents))
    total = lines.count()
    shards = max(1, -(-total // shard_lines))
    groups = min(shards, max(1, -(-total * BYTES_PER_LINE // max_index_bytes)))
    index = stored(line_index(lines, shards)) if groups > 1 else line_index(lines, shards)
    found = docs
    for k in range(groups):
        part = index.where(F.col("shard") % groups == k).drop("counts", "lines").collect()
        sent = docs.sparkSession.sparkContext.broadcast([row.asDict() for row in part])
        before = found if k == 0 else stored(found.withColumnsRenamed({"n_lines": "_lines", "n_dropped": "_dropped"}))
        found = add_columns(
            before, lambda sent=sent: _dropper(shards, sent.value, min_characters), "text string, n_lines long, n_dropped long"
        )
        if k:
            found = found.withColumns({"n_lines": F.col("_lines"), "n_dropped": F.col("n_dropped") + F.col("_dropped")}).drop("_lines", "_dropped")
    return found.select(*docs.drop("n_lines", "n_dropped").columns, "n_lines", "n_dropped")
