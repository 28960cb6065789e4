"""Find benchmark passages in documents with one Aho-Corasick automaton.

Benchmark texts and documents are normalised alike: A-Z in lower case, words of letters, digits
and non-ASCII characters. Every window of consecutive benchmark words is a pattern; an item
shorter than a window is one pattern. Each document is scanned once, and every hit is mapped
back to its place in the original text.

The patterns are sent to all tasks, so their total size is checked: up to ``max_characters``
they form one automaton, beyond it they are dealt into several, which scan one after another.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import PLAIN_WORDS, add_columns, stored, text_bytes

WINDOW_WORDS = 10
MAX_CHARACTERS = 4_000_000
RUNS = "array<struct<first:int,after:int>>"


def benchmark_patterns(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``pattern`` (words between single spaces, one more at each end) and the ``items`` that hold it."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                words = text.translate(PLAIN_WORDS).split()
                last = max(1, len(words) - window_words + 1) if words else 0
                found = {b" " + b" ".join(words[k : k + window_words]) + b" " for k in range(last)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found), pa.string()), pa.array(list(found), pa.binary())], ["item", "pattern"]
                )

    rows = items.select(F.col("item_id").cast("string"), "text").mapInArrow(windows, "item string, pattern binary")
    return rows.groupBy("pattern").agg(F.collect_set("item").alias("items"))


def _scanner(patterns: list[tuple[bytes, list[str]]]):
    """A function of a batch that adds the hits of ``patterns`` to the runs and items found before."""
    automaton = ahocorasick.Automaton()
    for pattern, items in patterns:
        automaton.add_word(bytes(pattern).decode("latin-1"), (len(pattern), items))
    if patterns:
        automaton.make_automaton()

    def hit_runs(plain: bytes, hits: list, before: list[dict]) -> list[dict]:
        gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
        ends = np.array([end for end, _ in hits])
        edges = np.zeros(len(gaps) + 1, np.int64)
        np.add.at(edges, np.searchsorted(gaps, ends - np.array([n for _, (n, _) in hits]) + 1), 1)
        np.add.at(edges, np.searchsorted(gaps, ends), -1)
        for run in before:
            edges[run["first"]] += 1
            edges[run["after"]] -= 1
        turns = np.flatnonzero(np.diff(np.concatenate(([0], (np.cumsum(edges) > 0).astype(np.int8), [0]))))
        return [{"first": int(a), "after": int(b)} for a, b in zip(turns[::2], turns[1::2])]

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        counts, runs, items = [], [], []
        old = zip(batch.column("_runs").to_pylist(), batch.column("_items").to_pylist())
        for text, (run, found) in zip(text_bytes(batch.column("text")), old):
            words = text.translate(PLAIN_WORDS).split()
            counts.append(len(words))
            plain = b" " + b" ".join(words) + b" "
            hits = list(automaton.iter(plain.decode("latin-1"))) if patterns and words else []
            runs.append(hit_runs(plain, hits, run) if hits else run)
            items.append(sorted({*found, *(x for _, (_, ids) in hits for x in ids)}) if hits else found)
        run_type = pa.list_(pa.struct([("first", pa.int32()), ("after", pa.int32())]))
        return [pa.array(counts, pa.int64()), pa.array(runs, run_type), pa.array(items, pa.list_(pa.string()))]

    return scan


def _original_spans(batch: pa.RecordBatch) -> list[pa.Array]:
    """Character ranges in the original text of the word runs that were hit."""
    spans = []
    for text, runs in zip(text_bytes(batch.column("text")), batch.column("_runs").to_pylist()):
        if not runs:
            spans.append([])
            continue
        inside = np.frombuffer(text.translate(PLAIN_WORDS), np.uint8) != 32
        turns = np.flatnonzero(np.diff(np.concatenate(([0], inside.astype(np.int8), [0]))))
        characters = np.concatenate(([0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)))
        spans.append([
            {"start": int(characters[turns[2 * r["first"]]]), "end": int(characters[turns[2 * r["after"] - 1]])} for r in runs
        ])
    return [pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, max_characters: int = MAX_CHARACTERS,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Added (an input column of the same name is replaced): ``n_words``, ``n_hit`` (words inside a
    found window), ``benchmark_items`` (sorted ids), ``benchmark_spans`` (character ranges in the
    original text; only with ``keep_text``) and ``contaminated``. Null and blank texts have no
    words and hold nothing. An item without an id marks words but is not listed; repeated ids
    count once. Without benchmark rows nothing is contaminated.
    """
    patterns = stored(benchmark_patterns(benchmark, window_words))
    size = patterns.agg(F.sum(F.length("pattern"))).first()[0] or 0
    automata = max(1, -(-size // max_characters))
    found = docs.withColumns({
        "_runs": F.array().cast(RUNS), "_items": F.array().cast("array<string>"),
    })
    for k in range(automata):
        part = patterns.where(F.pmod(F.xxhash64("pattern"), F.lit(automata)) == k)
        sent = docs.sparkSession.sparkContext.broadcast([(bytes(r.pattern), r["items"]) for r in part.collect()])
        last = k == automata - 1
        found = add_columns(
            found, lambda sent=sent: _scanner(sent.value), f"n_words long, _runs {RUNS}, _items array<string>",
            drop=() if keep_text or not last else ("text",),
        )
        found = found if last else stored(found)
    if keep_text:
        found = add_columns(found, lambda: _original_spans, "benchmark_spans array<struct<start:long,end:long>>")
    hit = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, r: n + r["after"] - r["first"])
    found = found.withColumns({"n_hit": hit, "benchmark_items": F.col("_items")})
    return found.withColumn("contaminated", F.col("n_hit") > 0).drop("_runs", "_items")
