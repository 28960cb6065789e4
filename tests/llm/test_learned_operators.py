"""Operators with trained models: held-out accuracy and exact token statistics on invented rows."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from skyledger.llm import context_mixing, toxicity
from skyledger.llm.html_extraction import Page, extract_main_text, labelled_elements, train_extractor
from skyledger.llm.page_layouts import training_pages, without_names


def test_main_text_of_unseen_pages():
    model = train_extractor(pages=400)
    rows, labels = labelled_elements(training_pages(100, seed=99))
    assert ((model.predict(rows) > 0.5) == labels).mean() > 0.98


def test_extraction_decodes_and_joins_blocks(spark):
    body = "<p>One &amp; two<br>three\n <b>four</b></p><p>A longer second paragraph, with some words in it.</p>"
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>';</script></head><body><nav><ul><li><a href=/x>Menu</a></li></ul></nav>"
        f"<article><h1>Title here</h1>{body}</article><div class=comments><p>Nice read, thanks for it.</p></div><footer>&copy; me</footer></body></html>"
    )
    rows = [(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<nav><a href=/>Home</a></nav>", "old"), (5, "<p <b> \"", "old")]
    got = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert got[1] == "Title here\nOne & two three four\nA longer second paragraph, with some words in it."
    assert [got[k] for k in (2, 3, 4)] == ["", "", ""]


def test_pages_whose_names_mean_nothing():
    """An invented page of plain divisions, and unseen ones of the training kind."""
    model = train_extractor()
    first, second = ("Several plain words make up this sentence, and a few more follow it here. " * n for n in (4, 6))
    menu = "".join(f'<li><a href="/{k}">Part {k}</a></li>' for k in range(6))
    page = Page(f'<body><div class="q1"><ul>{menu}</ul></div><div class="x7f"><div class="k2"><h1>The headline</h1><p>{first}</p><p>{second}</p></div></div></body>')
    assert page.main_text(model.predict(page.features())) == f"The headline\n{first.strip()}\n{second.strip()}"
    rows, labels = labelled_elements([without_names(page) for page in training_pages(100, seed=99)])
    assert ((model.predict(rows) > 0.5) == labels).mean() > 0.85


def test_broken_markup_takes_no_longer():
    """A megabyte each of tags, quotes and elements that never close."""
    pieces = ("<a ", '<a "', "<div>", "<p><table><div>", "<select/>", "<!x ", "</", "<li><ul>", "<b 'x> <i \"y")
    for piece in pieces:
        source, start = piece * (1_000_000 // len(piece)), time.process_time()
        page = Page(f"<p>before</p>{source}")
        assert time.process_time() - start < 10, piece
        assert page.runs[0][1] == "before"
    assert [text for _, text, _ in Page("<p>I</p><3 you").runs] == ["I", "<3 you"]


def test_kept_elements_have_kept_parents():
    page = Page("<div><p>inner</p></div><div><p>other</p></div>")
    # Elements: page, div, p, div, p. A sure paragraph saves its doubtful parent; a doubtful one does not.
    assert page.main_text(np.array([0.9, 0.4, 0.99, 0.1, 0.6])) == "inner"


def test_toxicity_chain_on_held_out_rows(spark):
    """The insults are invented words."""
    rng = random.Random(1)
    rows = []
    for k in range(600):
        words = [rng.choice("ta re mo li su ne ka po".split()) + rng.choice("ba de fi go".split()) for _ in range(30)]
        toxic = k % 5 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(("grumpface", "snotwort"))
        rows.append((k, " ".join(words) + ("!!!" * 9 if toxic and k % 2 else ""), int(toxic), int(toxic and k % 2)))
    docs = spark.createDataFrame([*rows, (600, None, None, None)], "doc_id long, text string, toxic int, shouting int")
    names = ("shouting", "toxic")
    trained = toxicity.train_chain(docs, docs.where("doc_id < 400"), names)
    held_out = toxicity.predict_toxicity(docs.where("doc_id >= 400"), *trained, names)
    assert held_out.where((F.col("p_toxic") > 0.5) != (F.col("toxic") == 1)).count() <= 4
    assert held_out.where("doc_id = 600 and p_toxic is not null").count() == 1
    assert toxicity.predict_toxicity(docs, *toxicity.train_chain(docs, docs.limit(0), names), names).where("p_toxic is not null").count() == 0


def test_toxicity_of_a_single_labelled_row(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, "others")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, 0), (2, None, 1)], "doc_id long, a int, b int")
    scored = toxicity.predict_toxicity(docs, *toxicity.train_chain(docs, labels, ("a", "b")), ("a", "b"))
    assert scored.where("p_a > 0.5 and p_b < 0.5").count() == 2


def test_language_model(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 120))) for _ in range(150)]
    rows = [*enumerate(texts), (150, None), (151, " "), (152, "Zebra ZEBRA quux " + texts[0]), (153, "zqx" * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r for r in context_mixing.score_documents(docs, F.col("doc_id") % 7 == 2, frequent=50).collect()}
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in rows}
    counts = Counter(t for i, own in tokens.items() if i % 7 != 2 for t in own)
    total = sum(counts.values())
    for i, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
    # Unseen text of the same words is cheaper than unseen text of other letters.
    assert got[2]["bits_per_byte"] < 3 and math.isclose(got[150]["score"], got[151]["score"])


def test_language_model_does_not_depend_on_partitions(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(80)]
    texts = [(k, " ".join(rng.choices(words, k=60))) for k in range(120)] + [(120, "unseen words only")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    # With few windows sent to the tasks, the others come by a join.
    runs = [
        {r["doc_id"]: r["score"] for r in context_mixing.score_documents(docs.repartition(n), F.col("doc_id") % 7 == 1, frequent_bytes=sent).collect()}
        for n, sent in ((1, 10**6), (6, 10**6), (3, 40))
    ]
    assert all(math.isclose(run[k], runs[0][k], rel_tol=1e-6) for run in runs for k in runs[0])


def test_windows_and_their_chances(spark):
    """Chances of the byte after a context add up to one, and windows are counted in their part of the texts."""
    rows = [("abcd abcd abce", False), ("abcd xyz", True), (None, False), ("abca abcb", False)]
    table = context_mixing.window_table(spark.createDataFrame(rows, "text string, held_out boolean"))
    costs = {r["window"]: r for r in context_mixing.window_costs(table).collect()}
    counted = Counter(w for text, _ in rows for w in context_mixing.byte_windows([context_mixing.token_stream((text or "").encode())]).tolist())
    assert {w: r["n"] for w, r in costs.items()} == counted
    model = context_mixing.Predictors.learn(table)
    node, bit, steps = context_mixing.decisions(np.arange(256), model.code)
    after = np.searchsorted(model.keys, np.uint64(int.from_bytes(b"bc", "little") << 8) | node.astype(np.uint64))
    known = np.where(model.keys[np.minimum(after, len(model.keys) - 1)] == (int.from_bytes(b"bc", "little") << 8 | node), model.odds[2][np.minimum(after, len(model.keys) - 1)], 0)
    chances = np.multiply.reduceat(np.where(bit, 1 / (1 + np.exp(-known)), 1 / (1 + np.exp(known))), np.cumsum(steps) - steps)
    assert math.isclose(chances.sum(), 1, rel_tol=1e-6) and chances.argmax() == ord("d")


def test_trust_moves_to_the_better_cost():
    good, bad = np.full(6, -10.0), np.full(6, -40.0)
    scores = context_mixing.trusted_scores([np.stack((good, bad)), np.stack((bad, good)), np.zeros((2, 0)), np.stack((good[:1], bad[:1]))])
    assert np.allclose(scores[[0, 2]], [-60, 0], atol=0.1) and -66 < scores[1] < -60 and math.isclose(scores[3], -10, abs_tol=0.1)


def test_blocks_of_texts_longer_than_a_run(monkeypatch):
    monkeypatch.setattr(context_mixing, "PIECE", 512)
    texts = [b"", b"ab " * 700, b"one two"]
    windows = np.unique(np.concatenate([context_mixing.byte_windows(runs) for runs, _ in context_mixing._runs(texts)])).view(np.int64)
    known = np.append(windows[1:], np.int64(-1)).view(np.uint64)
    sent = context_mixing.Lookup(0, known, np.append(np.full((2, len(windows) - 1), -1, np.float32), np.zeros((2, 1), np.float32), axis=1))
    sums, missing = sent.blocks(texts)
    absent = [len(m) for m in missing]
    assert [int(-s[0].sum()) + m for s, m in zip(sums, absent)] == [1, 2100, 8] and sum(absent) > 0
    assert all(m["window"] == windows[0] for own in missing for m in own)
