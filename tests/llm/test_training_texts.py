"""Moved middles, hash trees and chat formatting against plain versions on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import chat_formatting, fill_in_middle, merkle_manifest, queries

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    piece = lambda: rng.choice([" ", "\n", "\t ", "é", "word", "😀", "a<b", "<P", "S>", " ", "x."])
    made = ["".join(piece() for _ in range(rng.randrange(60))) for _ in range(300)]
    return made + [None, "", " ", "\n\n", "one", "has <S> inside", "<P>", "é" * 40, "long words " * 150_000, "same", "same"]


def moved_plainly(doc_id, text):
    """Form, output and the lengths of prefix and middle, worked out token by token."""
    tokens = TOKEN.findall(text or "")
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", text or "", None, None
    if h[3] % 100 < 80:
        return len(tokens), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(tokens), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_middles_move_and_return(texts, window, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "WINDOW", window)
    import pyarrow as pa

    if window == 7:
        texts = [t for t in texts if len(t or "") < 1000]
    ids = [None, *range(1, len(texts))]
    # A slice, since batches may start inside a larger buffer.
    batch = pa.RecordBatch.from_pydict({"doc_id": [9, *ids], "text": pa.array(["left out", *texts], pa.string())}).slice(1)
    output, form, n, prefix, middle = (a.to_pylist() for a in fill_in_middle._mover(42, 50, 80)(batch))
    assert list(zip(n, form, output, prefix, middle)) == [moved_plainly(i, t) for i, t in zip(ids, texts)]
    assert {"plain", "spm", "psm"} == set(form)
    moved = pa.RecordBatch.from_pydict({"moved_text": pa.array(output, pa.string()), "form": form})
    assert fill_in_middle._restore(moved)[0].to_pylist() == [t or "" for t in texts]


def test_middles_on_spark(spark, texts):
    rows = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, form string").repartition(4)
    got = fill_in_middle.restore_texts(fill_in_middle.move_middles(rows))
    assert got.where("restored_text != coalesce(text, '')").count() == 0 and got.count() == len(texts)
    assert {r["doc_id"]: r["form"] for r in got.collect()} == {k: moved_plainly(k, t)[1] for k, t in enumerate(texts)}
    assert fill_in_middle.restore_texts(fill_in_middle.move_middles(rows.where("false"))).collect() == []


def test_texts_no_longer_needed_are_left_out(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    moved = fill_in_middle.move_middles(rows, drop=("text",))
    assert "text" not in moved.columns
    restored = fill_in_middle.restore_texts(moved, drop=("moved_text",))
    assert "moved_text" not in restored.columns
    assert {r["doc_id"]: r["restored_text"] for r in restored.collect()} == {k: t or "" for k, t in enumerate(texts)}


def plain_tree(leaves):
    """Root and, for each leaf, the (left, right) hashes beside its way up."""
    nodes, below, proofs = list(leaves), [[k] for k in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < k), "".join(nodes[j] for j in run if j > k)))
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [[x for k in run for x in below[k]] for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_hash_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3**levels)
    sizes = {None: 4, "": 1, "a": 30, "é": 2, "Z": 27, "big": 100, "a ": 3}
    rows = [(None if k == 1 else k // 2 * 2, source, f"{source}{k // 3}", k) for source, n in sizes.items() for k in range(n)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, root long").repartition(5)
    leaves = table.withColumn("leaf", merkle_manifest.leaf_digest([F.col(c) for c in ("doc_id", "source", "text")]))
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    subroots, want = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = sorted(((i is not None, i or 0), sha(field(i), field(s), field(t))) for i, s, t, _ in rows if s == source)
        subroots[source] = (*plain_tree([leaf for _, leaf in own]), [leaf for _, leaf in own])
    root, above = plain_tree([s[0] for s in subroots.values()])
    for (subroot, proofs, own), upper in zip(subroots.values(), above):
        want += [(leaf, subroot, root, tuple(proof + upper)) for leaf, proof in zip(own, proofs)]
    got = merkle_manifest.add_proofs(leaves).withColumn("folded", merkle_manifest.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert Counter((r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["proof"]))) for r in got) == Counter(want)
    assert all(r["folded"] == root for r in got)


def test_hash_trees_of_few_rows(spark):
    table = spark.createDataFrame([(1, None, "ab"), (2, "s", "cd")], "doc_id long, source string, leaf string")
    assert merkle_manifest.add_proofs(table.where("false")).collect() == []
    alone = merkle_manifest.add_proofs(table.where("doc_id = 1")).first()
    assert (alone["subroot"], alone["root"], alone["proof"]) == ("ab", "ab", [])
    other = merkle_manifest.add_proofs(table).withColumn("folded", merkle_manifest.folded_root(F.lit("changed"), F.col("proof")))
    assert all(r["folded"] != r["root"] == sha("ab", "cd") for r in other.collect())


@pytest.fixture(scope="module")
def chats():
    """Invented turns: control strings, their escaped forms, empty and very long texts, repeated turns."""
    rng = random.Random(4)
    pieces = ["hi", " there", "\n", "<|turn|>", "<|end|>", "<\\|end|>", "<\\\\|text|>", "</s>", "[INST]", "[\\/INST]", "é😀", "<", "|end|>", "\\", "<<s>"]
    said = lambda: "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))
    rows = [(c, t, rng.choice(["system", "user", "assistant", "assistant"]), said()) for c in range(80) for t in range(rng.randint(1, 9))]
    rows += [(90, None, None, None), (90, 1, "assistant", None), (90, 1, "assistant", "twice"), (90, 1, "assistant", "twice")]
    return rows + [(None, 0, "<|text|>", "x"), (91, 0, "assistant", " " * 1_500_000 + "end"), (91, 1, "user", "a" * 300_000)]


def test_chats_read_back(spark, chats):
    table = spark.createDataFrame(chats, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1)).repartition(4)
    got = chat_formatting.read_conversations(chat_formatting.format_conversations(table)).collect()
    assert len(got) == len({c for c, *_ in chats})
    for r in got:
        order = lambda row: [(v is not None, v if v is not None else 0) for v in row[1:]]
        own = [(role or "", text or "") for _, _, role, text in sorted((x for x in chats if x[0] == r["conv_id"]), key=order)]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["learnt_texts"] == [text for role, text in own if role == "assistant" and text]
        assert r["formatted"].count("<|turn|>") == len(own) and len(r["token_ids"]) == len(r["loss_mask"])
        assert "</s>" not in r["formatted"] and "[INST]" not in r["formatted"]
    assert chat_formatting.format_conversations(table.where("false")).collect() == []


def test_tokens_under_spans():
    ends = np.array([3, 5, 9, 10])
    assert chat_formatting.overlapping_tokens(ends, np.array([4, 9]), np.array([6, 9])).tolist() == [False, True, True, False]


def test_control_strings_must_not_overlap():
    with pytest.raises(ValueError):
        chat_formatting.ChatTemplate(others=("<<x>>",)).escaper()


def test_moved_middle_digests(spark, texts, tmp_path):
    rows = [(k, t) for k, t in enumerate(texts[:150] + texts[300:308])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.moved_middles(spark, str(tmp_path)).collect()}
    want = {k: (*moved_plainly(k, t), sha(t or "")) for k, t in rows}
    assert got == {k: (n, form, prefix, middle, sha(output), text) for k, (n, form, output, prefix, middle, text) in want.items()}
