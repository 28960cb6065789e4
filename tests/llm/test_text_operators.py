"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from skyledger.llm import decontamination, license_scan, line_dedup, mixing, quality_rules, sharding, simhash_dedup
from skyledger.llm.text import beside_own_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACE = " \t\n\x0b\f\r"
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, shared lines, a very long text and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    shared = prose(12)
    texts = [prose(rng.randint(1, 200)) for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[1] + " end", texts[2].upper(), None, "", " \t\n", "\n\n", "x", prose(30_000)]
    texts += [f"{prose(20)}\n  {shared.upper() if k % 2 else shared}\t\n{shared}\n{prose(9)}" for k in range(7)]
    texts += ["HOME | NEWS | ABOUT\n" + prose(80) + "\nRead more\n" + "a b c " * 40, "   KK İ " + prose(55)]
    rows = [(k, t, "en", None if k % 9 == 0 else f"s{k % 4}", None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_measures(docs):
    got = by_id(quality_rules.apply_quality_rules(docs))
    for r in docs.collect():
        text, row = r["text"] or "", got[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        count = Counter(zip(words, words[1:], words[2:]))
        inside = {k + d for k in range(len(words) - 2) if count[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(inside))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_symbols"] == sum(c in "#*$%&|<>" for c in text)
        assert row["base_failed"] == (len(words) < 50 or 2 * len(inside) > len(words)) and not (row["base_failed"] and row["kept"])


def test_lines_that_fail_are_removed_and_filters_work(spark):
    good = "This is a plain line of prose that says something worth keeping. " * 6
    text = f"Home | News | About | Contact\n{good}\nSubscribe to our newsletter\n\nBUY!! NOW!! CHEAP!!"
    rows = spark.createDataFrame([(1, text, "x"), (2, "A!! B!! C!!\n" * 60, "y")], "doc_id long, text string, kept string")
    got = quality_rules.apply_quality_rules(rows.withColumn("text", F.regexp_replace("text", "prose", F.col("doc_id").cast("string"))), max_loss=0.4)
    first = by_id(got)[1]
    assert first["lines_removed"] == 3 and first["clean_text"] == good.replace("prose", "1") + "\n"
    assert [r["doc_id"] for r in got.where("n_words >= 0 and not kept").collect()][-1] == 2


def test_near_duplicate_components(docs):
    got = by_id(simhash_dedup.near_duplicates(docs))
    prints = {}
    for r in docs.collect():
        words = (r["text"] or "").encode().lower().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[r["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            root[a] = min(root[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {k: (int(r["fingerprint"], 16), r["component_id"]) for k, r in got.items()} == {k: (prints[k], root[k]) for k in prints}


def test_one_row_of_each_component_stays_whatever_its_id(spark):
    texts = [" ".join(f"{topic}{k}" for k in range(40)) for topic in ("river", "stone", "cloud", "lamp")]
    # Unique text without an id, copies without ids, copies that repeat an id, and that id on another text.
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (9, texts[2]), (None, texts[2]), (7, texts[3])]
    kept = simhash_dedup.keep_one_per_component(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])])


def test_crowded_prefixes_are_split_without_losing_links(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64)}
    while len(values) < 300:
        values.add(rng.choice(sorted(values)) ^ sum(1 << rng.randrange(64) for _ in range(3)))
    values = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in values], "simhash long"), part_size=20).collect()
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for a, b in links:
        root[find(a)] = find(b)
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
    assert all(near(a, b) <= (find(a) == find(b)) for a in values for b in values)


def test_benchmark_passages(spark, docs):
    texts = by_id(docs)
    item = " ".join(texts[5]["text"].split()[2:40]) if len(texts[5]["text"].split()) > 40 else texts[5]["text"]
    rows = [(1, item), (2, item.upper()), (10, "a, b"), (3, None), (None, texts[7]["text"]), (4, "")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    windows = defaultdict(set)
    for i, text in rows:
        words = PLAIN.findall(low(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k : k + 10])].add(i)
    one = by_id(decontamination.find_benchmark_passages(docs, benchmark))
    several = by_id(decontamination.find_benchmark_passages(docs, benchmark, max_characters=300))
    for i, row in texts.items():
        words, hit, items = PLAIN.findall(low(row["text"])), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    items |= ids
        want = (len(words), len(hit), sorted(str(x) for x in items if x is not None), bool(hit))
        for got in (one[i], several[i]):
            assert (got["n_words"], got["n_hit"], got["benchmark_items"], got["contaminated"]) == want
            spans = [row["text"][s["start"] : s["end"]] for s in got["benchmark_spans"]]
            assert sum(len(PLAIN.findall(low(s))) for s in spans) == len(hit)


@pytest.mark.parametrize("shard_lines, max_bytes", [(500_000, 64_000_000), (1, 1)])
def test_shared_lines(docs, shard_lines, max_bytes):
    key = lambda line: low(line.strip(SPACE))
    held, texts = defaultdict(set), by_id(docs)
    for i, r in texts.items():
        for line in (r["text"] or "").split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(i)
    got = by_id(line_dedup.drop_shared_lines(docs, 20, 3, shard_lines, max_bytes))
    for i, r in texts.items():
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if len(held.get(key(x), ())) < 3 or max(held[key(x)]) == i]
        assert (got[i]["text"], got[i]["n_lines"], got[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_perfect_hash_is_minimal():
    first, second = np.random.default_rng(1).integers(0, 1 << 63, (2, 5000), np.uint64)
    found = line_dedup.PerfectHash(line_dedup.build_levels(first, second)).index(first, second)
    assert sorted(found) == list(range(5000))


def test_license_places_and_labels(spark):
    rows = [
        (1, "Released under the MIT License. Apache License, Version 2.0; CC-BY-NC 4.0 cc by nc"), (2, "Mit der Licence"), (3, None), (4, ""),
        (5, "This work is licensed under the GNU General Public License, version 3."), (6, "SPDX-License-Identifier: BSD license"),
    ]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(p["at"], p["label"]) for p in got[1]["phrase_places"]] == [(1, "mit"), (5, "apache-2"), (10, "cc-by-nc"), (15, "cc-by-nc")]
    assert got[1]["detections"] == ["apache-2", "cc-by-nc", "cc-by-nc-4.0", "mit"] and got[5]["detections"] == ["gpl-3"]
    assert [got[k]["detections"] for k in (2, 3, 4)] == [[]] * 3 and got[3]["n_words"] == 0 and got[2]["score"] == 0
    assert len(license_scan.signature_rules()) > 200


def test_every_license_name_passes_the_keyword_gate(spark):
    names = [text for _, name in license_scan.license_names() for text in license_scan.spellings(name)]
    assert [n for n in names if not any(k in f" {n}" for k in license_scan.KEYWORDS)] == []
    rows = [(1, "Released under the MPL 2.0"), (2, "EPL-1.0"), (3, "EUPL 1.2"), (4, "(CDDL 1.1)"), (5, "the GFDL"), (6, "a simple example")]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [got[k]["detections"] for k in range(1, 7)] == [["mpl-2"], ["epl-1"], ["eupl-1.2"], ["cddl-1.1"], ["gfdl"], []]


def test_license_versions_without_a_space(spark):
    texts = {
        "GPLv3": "gpl-3", "the GNU GPLv3+": "gpl-3", "licensed under GPLv2.": "gpl-2", "LGPLv2.1": "lgpl-2.1", "LGPLv3": "lgpl-3", "AGPLv3": "agpl-3",
        "MPLv2.0": "mpl-2", "GPL3": "gpl-3", "GPL version 2": "gpl-2", "Beerware License": "beerware", "Beer-ware licence": "beerware",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["text"]: r["detections"] for r in license_scan.scan_licenses(rows).collect()} == {t: [label] for t, label in texts.items()}


def test_usual_license_statements(spark):
    """Identifiers, short names and the openings of licence texts; short names alone say nothing."""
    texts = {
        "SPDX-License-Identifier: MIT": ["mit"], "SPDX-License-Identifier: Apache-2.0": ["apache-2"], "// SPDX-License-Identifier: BSD-3-Clause\n": ["bsd-3"],
        "SPDX-License-Identifier: ISC": ["isc"], "SPDX-License-Identifier: GPL-3.0-only": ["gpl-3"], "An MIT-licensed tool": ["mit"],
        "Licensed under Apache 2.0": ["apache-2"], "released under the BSD": ["bsd"], "licensed under the MIT license": ["mit"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": ["mit"],
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that": ["bsd"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "She studied at MIT and likes Apache helicopters; a licensed ruby dealer": [], "Permission is hereby granted to leave.": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["text"]: r["detections"] for r in license_scan.scan_licenses(rows).collect()} == texts


def test_detections_agree_with_trying_every_rule_everywhere(spark):
    """Invented mixtures of licence words, scanned rule by rule without any gate."""
    rng = random.Random(11)
    words = "licensed under the mit license apache 2 0 version bsd 3 clause gpl v3 cc by nc sa spdx identifier terms of public domain gnu general or".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    rules = [(re.compile(rule.pattern), rule) for rule in license_scan.signature_rules()]
    want = {}
    for k, text in enumerate(texts):
        split, found, reach, labels = text.split(), [], 0, set()
        for at in range(len(split)):
            near = " ".join(split[at:]) + " "
            found += [(at, -at - m[0].count(" "), rule.priority, rule.label) for pattern, rule in rules if (m := pattern.match(near))]
        for at, minus_end, _, label in sorted(found):
            if -minus_end > reach:
                reach = -minus_end
                labels.add(label)
        want[k] = sorted(labels)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r["doc_id"]: r["detections"] for r in license_scan.scan_licenses(rows).collect()} == want


def test_longest_license_statement_has_one_label(spark):
    text = "Licensed under the terms of the Creative Commons Attribution-Non Commercial-Share Alike License, version 4.0"
    found = license_scan.scan_licenses(spark.createDataFrame([(1, f"{text} or later")], "doc_id long, text string")).first()
    assert found["detections"] == ["cc-by-nc-sa-4.0"]


def test_mix_meets_targets(docs):
    got = mixing.words_taken(docs, block_words=4).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target, size = Counter(), {}, {}
    for r in got:
        assert r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 16 for s in target)
    texts, mixed = by_id(docs), mixing.mixed_documents(docs, block_words=4).collect()
    assert sum(len((r["text"] or "").encode().split()) for r in mixed) == sum(taken.values())
    assert all(set(r["text"].encode().split()) <= set(texts[r["doc_id"]]["text"].encode().split()) for r in mixed)


def test_every_copy_of_a_row_counts_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPY_RUN", 2)
    words = lambda n, name: " ".join(f"{name}{k}" for k in range(n))
    rows = [(1, words(500, "a"), "en", "x", None)] * 3 + [(2, words(500, "b"), "en", "y", None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mixing.words_taken(table, block_words=10).collect()
    assert [(r["source_size"], r["size"]) for r in got if r["doc_id"] == 1] == [(1500, 500)] * 3
    for doc, target in ((1, 2000 * 5 / 7), (2, 2000 * 2 / 7)):
        assert [r["target"] for r in got if r["doc_id"] == doc] == pytest.approx([target] * (3 if doc == 1 else 1))
        assert abs(sum(r["taken"] for r in got if r["doc_id"] == doc) - target) <= 20
    mixed = mixing.mixed_documents(table, block_words=10).collect()
    assert sum(len(r["text"].split()) for r in mixed) == sum(r["taken"] for r in got)


def test_steps_leave_other_columns_alone(spark):
    """Columns named like the operators' own helpers come through, whatever the step."""
    text = " ".join(f"word{k}" for k in range(60)) + "."
    rows = spark.createDataFrame([(1, text, "a", 7, ["x"], "mine", 5.5, "k")], "doc_id long, text string, source string, n_words int, _words array<string>, row_key string, _row double, `a.b` string")
    steps = [
        lambda d: quality_rules.apply_quality_rules(d), simhash_dedup.keep_one_per_component, mixing.mixed_documents,
        lambda d: decontamination.find_benchmark_passages(d, spark.createDataFrame([], "item_id long, text string")),
    ]
    for step in steps:
        got = beside_own_columns(rows, step, ("doc_id", "text", "source"))
        assert got.columns == rows.columns and got.collect() == rows.collect()


def test_targets_and_permutation():
    assert mixing.source_targets([10, 100, 0], [5, 2, 1]) == [30.0, 80.0, 0.0]
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 3)) == list(range(size))


def test_shards_are_even_and_stable(docs):
    names = [f"n{k}" for k in range(7)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 0.25 * 1009
    placed = sharding.assign_shards(docs, names, size=1009)
    assert placed.count() == docs.count() and placed.columns == [*docs.columns, "slot", "shard"]
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        quality_rules.apply_quality_rules(none), simhash_dedup.near_duplicates(none), decontamination.find_benchmark_passages(none, items),
        line_dedup.drop_shared_lines(none), license_scan.scan_licenses(none), mixing.words_taken(none), sharding.assign_shards(none),
    ):
        assert result.collect() == []
