"""Language-model scores by logistic mixing of context predictors, bit by bit.

A text is read as its words, A-Z in lower case, each followed by a separator, and coded byte by
byte with a binary prefix code, so frequent characters cost few binary decisions. Three predictors
know how each decision went after the last two, four and six bytes. Their log odds are added with
weights, and which set of weights applies depends on the contexts seen before. A last table
corrects the mixed chance by how such chances turned out. While a text is scored, block after
block, it shifts trust between this mix and its shortest context, whichever foretells the text better.

All that the predictors need to know of a byte is its window: the byte and the six before it. One pass
over the texts counts the distinct windows and deals them by their last contexts into buckets, stored
as a table that grows with the corpus; every context keeps counts of its own. Weights, corrections and
costs are worked out from that table, once a window, and the texts then look their windows up. The
most frequent windows are sent to all tasks; the others meet their costs in a join.

The training texts are dealt into halves by a checksum. Weights and then corrections are learned from
how the counts of one half predict the other, so no text, nor a copy of it, vouches for itself. All that is
summed are whole numbers, so a score depends neither on the order of documents nor on their partitions.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import run_folder
from .text import add_columns, stored, text_bytes

ORDERS = (2, 4, 6)
PRIOR = 0.3
START_WEIGHT = 0.4
ODDS_STEPS = 65
STEPS = 32
# Text is worked on in runs of this many bytes, and costs are summed over blocks.
PIECE = 1 << 20
BLOCK = 256
HELD_WINDOWS = 3_000_000
BUCKET_BYTES = 4_000_000
FREQUENT_WINDOWS = 2_000_000
FREQUENT_TOKENS = 300_000
LOOKUP_BITS = 20
START_TRUST, MOST_TRUST = 2.0, 8.0
END = b"\n"
HELD_OUT = 2
BYTE, EARLIER = np.uint64(48), np.uint64((1 << 48) - 1)
KIND, WINDOW = np.uint64(56), np.uint64((1 << 56) - 1)


def token_stream(text: bytes) -> bytes:
    """The words of a text in lower case between single spaces, then an end mark."""
    return b" ".join(text.lower().split()) + END


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code length, and for each step of the code the inner node and the bit, of all 256 bytes."""
    heap = [(int(n) + 1, k, k) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    children, node = {}, 256
    while len(heap) > 1:
        (n, _, a), (m, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        children[node] = (a, b)
        heapq.heappush(heap, (n + m, node, node))
        node += 1
    paths, todo = {}, [(node - 1, ())]
    while todo:
        at, path = todo.pop()
        if at < 256:
            paths[at] = path
        else:
            todo += [(child, (*path, (at - 256, bit))) for bit, child in enumerate(children[at])]
    length = np.array([len(paths[b]) for b in range(256)])
    nodes, bits = np.zeros((256, length.max()), np.uint32), np.zeros((256, length.max()), np.uint8)
    for b, path in paths.items():
        nodes[b, : len(path)], bits[b, : len(path)] = zip(*path)
    return length, nodes, bits


def byte_windows(texts: list[bytes]) -> np.ndarray:
    """Every byte of the texts in one number with the six before it, the last byte highest; zeros stand before a text."""
    joined = b"".join(bytes(7) + text for text in texts)
    windows = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,)) >> np.uint64(8)
    ends = np.cumsum([len(text) + 7 for text in texts[:-1]], dtype=np.int64)
    return np.delete(windows, (ends[:, None] - np.arange(1, 8)).ravel())


def decisions(last: np.ndarray, code) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Node and bit of every binary decision that codes the bytes ``last``, and each byte's number of decisions."""
    length, nodes, bits = code
    steps = length[last]
    cell = np.repeat(last * nodes.shape[1] - np.cumsum(steps) + steps, steps)
    cell += np.arange(len(cell))
    return nodes.ravel()[cell], bits.ravel()[cell], steps


def context(windows: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` bytes before the last one of each window."""
    return (windows & EARLIER) >> np.uint64(48 - 8 * order)


def mixed(odds: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the weighted tables, and the set of weights used: by which longer contexts are known."""
    gate = (odds[1] != 0) + 2 * (odds[2] != 0).astype(np.int64)
    total = weights[gate, 0] * odds[0]
    for k in (1, 2):
        total += weights[gate, k] * odds[k]
    return np.clip(total, -7.9, 7.9), gate


def correction_cell(node: np.ndarray, total: np.ndarray) -> np.ndarray:
    return node.astype(np.int32) * STEPS + ((total + 8) * (STEPS / 16)).astype(np.int32)


def odds_cell(node: np.ndarray, bit: np.ndarray, odds: list[np.ndarray]) -> np.ndarray:
    """One number for the bit, the set of weights and the log odds of the three tables, rounded to halves."""
    cell = 2 * ((odds[1] != 0) + 2 * (odds[2] != 0).astype(np.int64)) + bit
    for values in odds:
        cell = cell * ODDS_STEPS + np.clip(np.rint(2 * values).astype(np.int64) + ODDS_STEPS // 2, 0, ODDS_STEPS - 1)
    return cell


def fitted_weights(numbers: np.ndarray) -> np.ndarray:
    """The most likely weights of each set, given the number of decisions in each ``odds_cell``."""
    weights = np.full((4, 3), START_WEIGHT)
    for gate, own in enumerate(numbers.reshape(4, -1)):
        cell = np.flatnonzero(own)
        bit, *steps = np.unravel_index(cell, (2, *[ODDS_STEPS] * 3))
        odds, n = (np.column_stack(steps) - ODDS_STEPS // 2) / 2, own[cell]

        def loss(w: np.ndarray) -> float:
            return n @ np.logaddexp(0, (1 - 2 * bit) * (odds @ w)) + ((w - START_WEIGHT) ** 2).sum() / 2

        for _ in range(30):
            w = weights[gate]
            chance = 1 / (1 + np.exp(-np.clip(odds @ w, -30, 30)))
            slope = odds.T @ (n * (bit - chance)) - (w - START_WEIGHT)
            step = np.linalg.solve((odds.T * (n * chance * (1 - chance))) @ odds + np.eye(3), slope)
            while loss(w + step) > loss(w) and np.abs(step).max() > 1e-6:
                step = step / 2
            if np.abs(step).max() <= 1e-6:
                break
            weights[gate] = w + step
    return weights.astype(np.float32)


def _runs(texts: Iterable[bytes]) -> Iterator[tuple[list[bytes], list[int]]]:
    """Token streams, about ``PIECE`` bytes at a time, and the number of each run's text.

    A long text is cut into runs of ``PIECE`` bytes, so the arrays made from a piece stay small.
    """
    held, owners, size = [], [], 0
    for number, text in enumerate(texts):
        stream = token_stream(text)
        for k in range(0, len(stream), PIECE):
            held.append(stream[k : k + PIECE])
            owners.append(number)
            size += len(held[-1])
            if size >= PIECE:
                yield held, owners
                held, owners, size = [], [], 0
    if held:
        yield held, owners


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of their numbers."""
    keys, numbers = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, numbers = keys[order], numbers[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(numbers, first) if len(first) else numbers


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second, and so on: alike ones side by side take little room."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def window_table(docs: DataFrame) -> DataFrame:
    """The distinct windows of all texts, one row per bucket: ``windows`` and their numbers in each half and held out.

    ``docs`` has the columns ``text`` and ``held_out``. A bucket holds all windows that share their last four
    bytes of context; the number of buckets follows the size of the texts.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(16, -(-size // BUCKET_BYTES))

    def dealt(keys: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
        bucket = (context(keys, 4) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        bucket, keys, numbers = bucket[order], keys[order], numbers[order].astype(np.uint32)
        first = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1])))
        cut = lambda values: [_planes(x) for x in np.split(values, first[1:])]
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[first].astype(np.int64)), pa.array(cut(keys), pa.binary()), pa.array(cut(numbers), pa.binary())], ["bucket", "keys", "numbers"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            out = batch.column(1).to_pylist()
            for runs, owners in _runs(text_bytes(batch.column(0))):
                kinds = np.array([HELD_OUT if out[k] else zlib.crc32(run) & 1 for run, k in zip(runs, owners)], np.uint64)
                windows = byte_windows(runs) | np.repeat(kinds << KIND, [len(run) for run in runs])
                held.append(np.unique(windows, return_counts=True))
                if sum(len(keys) for keys, _ in held) > HELD_WINDOWS:
                    held = [_summed(held)]
                    if len(held[0][0]) > HELD_WINDOWS // 2:
                        yield dealt(*held.pop())
        if held:
            yield dealt(*_summed(held))

    def merge(table: pa.Table) -> pa.Table:
        parts = [(_from_planes(k, np.uint64), _from_planes(n, np.uint32).astype(np.int64)) for k, n in zip(table["keys"].to_pylist(), table["numbers"].to_pylist())]
        keys, numbers = _summed(parts)
        windows, own = np.unique(keys & WINDOW, return_inverse=True)
        totals = np.zeros((3, len(windows)), np.int64)
        totals[(keys >> KIND).astype(np.int64), own] = numbers
        totals = totals.astype(np.min_scalar_type(totals.max()))
        return pa.table({"bucket": table["bucket"][:1], "windows": pa.array([windows.tobytes()], pa.binary()), "totals": pa.array([totals.tobytes()], pa.binary())})

    counted = docs.select("text", "held_out").mapInArrow(count, "bucket long, keys binary, numbers binary")
    return stored(counted.groupBy("bucket").applyInArrow(merge, "bucket long, windows binary, totals binary"))


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of each bucket and their numbers in the first half, the second and held out."""
    for batch in batches:
        for windows, totals in zip(batch.column("windows"), batch.column("totals")):
            windows, totals = np.frombuffer(windows.as_py(), np.uint64), totals.as_py()
            # The numbers are as wide as the bucket's largest needs.
            width = len(totals) // (3 * len(windows))
            yield windows, np.frombuffer(totals, f"u{width}").reshape(3, -1).astype(np.int64)


def _log_odds(place: np.ndarray, bit: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """Log odds at each place after the first half, the second and both; zero where nothing was seen."""
    odds = []
    for numbers in (halves[0], halves[1], halves[0] + halves[1]):
        one, all_ = np.bincount(place, numbers * bit), np.bincount(place, numbers)
        odds.append(np.log((one + PRIOR) / (all_ - one + PRIOR)).astype(np.float32))
    return np.stack(odds)


class Predictors:
    """Log odds of all decisions in a bucket; the shortest contexts, which buckets share, are given."""

    def __init__(self, code, keys: np.ndarray, odds: np.ndarray):
        self.code, self.keys, self.odds = code, keys, odds

    @classmethod
    def learn(cls, table: DataFrame) -> Predictors:
        """Collects how often each byte follows two others: at most 2^24 numbers, some thousands in most languages."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for windows, totals in _buckets(batches):
                three, own = np.unique(windows >> np.uint64(32), return_inverse=True)
                halves = [pa.array(np.bincount(own, n).astype(np.int64)) for n in totals[:2]]
                yield pa.RecordBatch.from_arrays([pa.array(three.astype(np.int64)), *halves], ["three", "a", "b"])

        found = table.mapInArrow(count, "three long, a long, b long").groupBy("three").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).orderBy("three").toArrow()
        three, halves = found["three"].to_numpy(), np.stack([found[c].to_numpy() for c in "ab"])
        last = three >> 16
        code = prefix_code(np.bincount(last, halves.sum(axis=0), 256).astype(np.int64))
        node, bit, steps = decisions(last, code)
        keys, place = np.unique(np.repeat(three & 0xFFFF, steps) << 8 | node, return_inverse=True)
        return cls(code, keys.astype(np.uint64), _log_odds(place, bit, np.repeat(halves, steps, axis=1)))

    def __call__(self, windows: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Node and bit of every decision, decisions per window, and for each order the odds by the first half, the second and both."""
        node, bit, steps = decisions((windows >> BYTE).astype(np.int64), self.code)
        halves, key = np.repeat(totals[:2], steps, axis=1), node.astype(np.uint64)
        odds = [self.odds[:, np.searchsorted(self.keys, np.repeat(context(windows, ORDERS[0]) << np.uint64(8), steps) | key)]]
        for order in ORDERS[1:]:
            _, place = np.unique(np.repeat(context(windows, order) << np.uint64(8), steps) | key, return_inverse=True)
            odds.append(_log_odds(place, bit, halves)[:, place])
        return node, bit, steps, odds


def window_costs(table: DataFrame) -> DataFrame:
    """``window``, its number ``n`` in all texts, and the log10 chance of its last byte by the ``mix`` and by the ``short`` context alone."""
    context_ = table.sparkSession.sparkContext
    predictors = context_.broadcast(Predictors.learn(table))

    def tally(cells: Callable[..., np.ndarray], size: int) -> np.ndarray:
        """Number of decisions in each of ``size`` cells, every half predicted by the other."""

        def tallied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for windows, totals in _buckets(batches):
                node, bit, steps, odds = predictors.value(windows, totals)
                for half in (0, 1):
                    sums += np.bincount(cells(node, bit, [o[1 - half] for o in odds]), np.repeat(totals[half], steps), size)
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(sums[at].astype(np.int64))], ["cell", "n"])

        found = table.mapInArrow(tallied, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        numbers = np.zeros(size)
        numbers[found["cell"].to_numpy()] = found["n"].to_numpy()
        return numbers

    weights = fitted_weights(tally(odds_cell, 8 * ODDS_STEPS**3))
    corrections = tally(lambda node, bit, known: 2 * correction_cell(node, mixed(known, weights)[0]) + bit, 2 * 256 * STEPS)
    centre = np.tile(1 / (1 + np.exp(-(np.arange(STEPS) + 0.5) * 16 / STEPS + 8)), 256)
    zero, one = corrections.reshape(-1, 2).T
    corrected = (one + 20 * centre) / (zero + one + 20)

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows, totals in _buckets(batches):
            node, bit, steps, odds = predictors.value(windows, totals)
            known = [o[2] for o in odds]
            total, _ = mixed(known, weights)
            chances = 0.5 / (1 + np.exp(-total)) + 0.5 * corrected[correction_cell(node, total)], 1 / (1 + np.exp(-known[0]))
            first = np.cumsum(steps) - steps
            logs = [np.add.reduceat(np.log10(np.where(bit, p, 1 - p)), first).astype(np.float32) for p in chances]
            yield pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), pa.array(totals.sum(axis=0)), *map(pa.array, logs)], ["window", "n", "mix", "short"])

    spark, folder = table.sparkSession, run_folder(table.sparkSession, "window_costs")
    table.mapInArrow(cost, "window long, n long, mix float, short float").write.parquet(folder)
    return spark.read.parquet(folder)


def _place(windows: np.ndarray) -> np.ndarray:
    return (windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - LOOKUP_BITS)).astype(np.int32)


def frequent_windows(costs: DataFrame, most: int = FREQUENT_WINDOWS) -> tuple[int, np.ndarray, np.ndarray]:
    """At most ``most`` windows with their two costs: all that occur at least some number of times.

    First come those found by their hashed place, then the others, ascending; the number of the first is
    returned too. One more window, which no text holds, comes last and stands for all that are not here.
    """
    size = F.floor(4 * F.log2("n"))
    sizes = costs.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("windows")).orderBy(F.desc("size")).collect()
    least, left = math.inf, most
    for row in sizes:
        left -= row["windows"]
        if left < 0:
            break
        least = row["size"]
    found = costs.where(size >= F.lit(float(least))).select("window", size.cast("short").alias("size"), "mix", "short").toArrow()
    windows, n = found["window"].to_numpy().view(np.uint64), found["size"].to_numpy()
    # Of the windows that share a place, one of the most frequent has it.
    places, upwards = np.full(1 << LOOKUP_BITS, -1, np.int32), np.argsort(n, kind="stable").astype(np.int32)
    places[_place(windows[upwards])] = upwards
    placed = places[places >= 0]
    placed = placed[np.argsort(-n[placed], kind="stable")]
    others = np.setdiff1d(np.arange(len(windows)), placed)
    order = np.concatenate((placed, others[np.argsort(windows[others])]))
    both = np.stack([found[c].to_numpy()[order] for c in ("mix", "short")])
    return len(placed), np.append(windows[order], np.uint64(-1 % (1 << 64))), np.append(both, np.zeros((2, 1), np.float32), axis=1)


class Lookup:
    """Costs of the frequent windows: most are found at their hashed place, which stays in the processor's cache, the rest by a search."""

    def __init__(self, placed: int, windows: np.ndarray, costs: np.ndarray):
        self.windows, self.costs, self.placed = windows, costs, placed
        self.places = np.full(1 << LOOKUP_BITS, len(windows) - 1, np.int32)
        self.places[_place(windows[:placed])] = np.arange(placed, dtype=np.int32)

    def find(self, windows: np.ndarray) -> np.ndarray:
        at = self.places[_place(windows)]
        other = np.flatnonzero(self.windows[at] != windows)
        if len(other):
            wanted, own = np.unique(windows[other], return_inverse=True)
            near = np.searchsorted(self.windows[self.placed :], wanted) + self.placed
            at[other] = np.where(self.windows[near] == wanted, near, len(self.windows) - 1)[own]
        return at

    def blocks(self, texts: Iterable[bytes]) -> tuple[list[np.ndarray], list[list[dict]]]:
        """For each text the two costs of its blocks, one after the other, and the windows that are not here."""
        sums, missing = [], []
        for runs, owners in _runs(texts):
            windows, ends = byte_windows(runs), np.cumsum([len(run) for run in runs])
            at = self.find(windows)
            starts = ends - [len(run) for run in runs]
            edges = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(starts, ends)])
            costs = np.stack([np.add.reduceat(own[at], edges, dtype=np.float64) for own in self.costs])
            cuts = np.searchsorted(edges, [*starts, ends[-1]])
            absent = np.flatnonzero(at == len(self.windows) - 1)
            split = np.searchsorted(absent, [*starts, ends[-1]])
            for k, owner in enumerate(owners):
                if owner == len(sums):
                    sums.append(np.zeros((2, 0)))
                    missing.append([])
                before = sums[owner].shape[1]
                own = absent[split[k] : split[k + 1]]
                blocks = (own - starts[k]) // BLOCK + before
                missing[owner] += [{"block": b, "window": w} for b, w in zip(blocks.tolist(), windows[own].view(np.int64).tolist())]
                sums[owner] = np.hstack((sums[owner], costs[:, cuts[k] : cuts[k + 1]]))
        return sums, missing


def trusted_scores(blocks: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each text from the two costs of its blocks.

    The log odds of trusting the first cost start alike for every text and move by how much better it
    foretold each block. All texts take a step together.
    """
    sizes = np.array([b.shape[1] for b in blocks], np.int64)
    order = np.argsort(-sizes, kind="stable")
    costs = np.concatenate(blocks, axis=1) * math.log(10) if blocks else np.zeros((2, 0))
    starts, active = (np.cumsum(sizes) - sizes)[order], np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    trust, scores = np.full(len(blocks), START_TRUST), np.zeros(len(blocks))
    for step, n in enumerate(active.tolist()):
        mix, short = costs[:, starts[:n] + step]
        own = trust[:n]
        scores[:n] += np.logaddexp(mix - np.logaddexp(0, -own), short - np.logaddexp(0, own))
        trust[:n] = np.clip(own + mix - short, -MOST_TRUST, MOST_TRUST)
    found = np.empty(len(blocks))
    found[order] = scores / math.log(10)
    return found


def token_counts(texts: DataFrame) -> DataFrame:
    """``token`` and ``c``, its number of occurrences in all rows of ``texts``, end marks included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in text_bytes(batch.column(0)):
                seen.update(text.lower().split())
            seen[END] += len(batch)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["token", "n"])

    return texts.mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("c"))


def score_documents(docs: DataFrame, held_out: Column, frequent: int = FREQUENT_TOKENS, frequent_bytes: int = FREQUENT_WINDOWS) -> DataFrame:
    """Scores of every document under models learned from the rows that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (log10 probability by smoothed token
    counts), ``score`` (log10 probability by the context model) and ``bits_per_byte``. A null text
    is an empty one. Without training rows all chances are even.

    The ``frequent`` most common tokens and ``frequent_bytes`` byte windows are sent to all tasks; the
    others meet their counts and costs in a join.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    costs = window_costs(window_table(docs))
    windows = frequent_windows(costs, frequent_bytes)
    counts = stored(token_counts(docs.where("not held_out").select("text")))
    all_tokens, distinct = counts.agg(F.sum("c"), F.count(F.lit(1))).first()
    top = {bytes(r["token"]): r["c"] for r in counts.orderBy(F.desc("c"), "token").limit(frequent).toLocalIterator()}
    sent = docs.sparkSession.sparkContext.broadcast((windows, top))

    def make():
        windows, known = sent.value
        lookup = Lookup(*windows)
        logs = {token: np.log10(c + 1) for token, c in known.items()}

        def score(batch: pa.RecordBatch) -> list[pa.Array]:
            tokens, found, base, sizes, rare = [], [], [], [], []
            for text in text_bytes(batch.column("text")):
                words = text.lower().split()
                seen = Counter(words)
                seen[END] = 1
                other = [(t, n) for t, n in seen.items() if t not in logs]
                tokens.append(len(words) + 1)
                found.append(tokens[-1] - sum(n for _, n in other))
                base.append(float(sum(n * logs[t] for t, n in seen.items() if t in logs)))
                sizes.append(sum(map(len, words)) + len(words) + (not words))
                rare.append([{"token": t, "n": n} for t, n in other])
            blocks, missing = lookup.blocks(text_bytes(batch.column("text")))
            flat = pa.array([b.ravel() for b in blocks], pa.list_(pa.float64()))
            kind = pa.list_(pa.struct([("token", pa.binary()), ("n", pa.int64())]))
            places = pa.list_(pa.struct([("block", pa.int64()), ("window", pa.int64())]))
            return [
                pa.array(tokens), pa.array(found, pa.int64()), pa.array(base, pa.float64()), pa.array(sizes), pa.array(rare, kind), flat, pa.array(missing, places),
            ]

        return score

    fields = ("n_tokens long, _known long, _base double, _bytes long, _rare array<struct<token:binary,n:long>>, "
              "_blocks array<double>, _missing array<struct<block:long,window:long>>")
    scored = stored(add_columns(docs, make, fields, drop=("text",)).withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.inline("_rare")).join(counts.hint("merge"), "token")
    rare = rare.groupBy("_row").agg(F.sum("n").alias("_more"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("_logs"))
    absent = scored.select("_row", F.inline("_missing")).join(costs.hint("merge"), "window")
    absent = absent.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("block", "mix", "short"))).alias("_absent"))

    def total(batch: pa.RecordBatch) -> list[pa.Array]:
        blocks = [np.array(b).reshape(2, -1) for b in batch.column("_blocks").to_pylist()]
        for own, more in zip(blocks, batch.column("_absent").to_pylist()):
            for place in more or ():
                own[:, place["block"]] += place["mix"], place["short"]
        return [pa.array(trusted_scores(blocks))]

    joined = scored.drop("_rare", "_missing").join(rare, "_row", "left").join(absent, "_row", "left")
    none = F.lit(0)
    return add_columns(joined, lambda: total, "score double", drop=("_blocks", "_absent")).select(
        "doc_id", "held_out", "n_tokens", (F.col("_known") + F.coalesce("_more", none)).alias("n_known"),
        F.lit(all_tokens or 0).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_logs", none) - F.col("n_tokens") * F.log10(F.lit(float((all_tokens or 0) + distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") / F.log10(F.lit(2.0)) / F.col("_bytes")).alias("bits_per_byte"),
    )
