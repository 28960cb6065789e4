"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the text's features and the
chances the earlier models gave. While training, a chance for a labelled document comes from a
model that did not see that document, so later models learn how far earlier ones can be trusted
on new text.

Features are the presence of telling words and a few measures of style. The words are chosen by
how unevenly they spread over the labels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import PLAIN_WORDS, add_columns, stored, text_bytes

MAX_LABELLED = 20_000
WORDS_PER_CATEGORY = 128
MIN_DOCUMENTS = 5
FOLDS = 3
STYLE_FEATURES = 5


def _telling_words(labelled: DataFrame, categories: Sequence[str], per_category: int) -> list[bytes]:
    """The words whose presence depends most on a category, by the chi-squared statistic."""
    plain = F.lower(F.regexp_replace("text", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    words = labelled.select(*categories, F.explode(F.array_distinct(F.split(F.trim(plain), " "))).alias("word")).where("word <> ''")
    total = labelled.agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories])
    counts = stored(counts.where(F.col("n") >= MIN_DOCUMENTS))
    chosen: dict[bytes, None] = {}
    for c in categories:
        share = (total[c] or 0) / max(total["n"], 1)
        expected = F.col("n") * share
        spread = (F.col(c) - expected) ** 2 / (expected * (1 - share) * (1 - F.col("n") / (total["n"] + 1)) + 1e-9)
        for row in counts.orderBy(spread.desc(), "word").limit(per_category).collect():
            chosen[row["word"].encode()] = None
    return list(chosen)


def _features(words: list[bytes]):
    """A function that turns a text into the numbers of its telling words and its style measures."""
    place = {w: k for k, w in enumerate(words)}

    def measure(text: bytes) -> tuple[list[int], list[float]]:
        plain = text.translate(PLAIN_WORDS).split()
        seen = set(plain)
        size = max(len(text), 1)
        capitals = size - len(text.translate(None, bytes(range(65, 91))))
        signs = size - len(text.translate(None, b"!#$%&*<>?@^_|~"))
        style = [np.log1p(len(plain)), capitals / size, 10 * signs / size, len(seen) / max(len(plain), 1), 10 * text.count(b"!") / size]
        return [place[w] for w in place.keys() & seen], style

    return measure


def _training_features(words: list[bytes]):
    measure = _features(words)

    def rows(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.zeros((len(batch), len(words) + STYLE_FEATURES))
        for row, text in zip(found, text_bytes(batch.column("text"))):
            present, row[len(words) :] = measure(text)
            row[present] = 1
        return [pa.array(list(found), pa.list_(pa.float64()))]

    return rows


def train_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = MAX_LABELLED,
    words_per_category: int = WORDS_PER_CATEGORY, folds: int = FOLDS,
) -> tuple[list[bytes], list[np.ndarray]]:
    """Telling words, and for each category the weights of features, earlier chances and intercept.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null are left out, and of
    several for one id the highest counts, first category first. At most
    ``max_labelled`` rows train the chain, chosen by a hash of the id.
    """
    complete = labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(F.max(F.struct(*categories)).alias("_labels")).select("doc_id", "_labels.*")
    sample = stored(complete.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # The sample is bounded by ``max_labelled`` rows of a few numbers.
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    if labelled.isEmpty():
        return [], []
    words = _telling_words(labelled, categories, words_per_category)
    rows = add_columns(labelled, lambda: _training_features(words), "_features array<double>", drop=("text",))
    rows = stored(rows.withColumn("_fold", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(folds))))
    several = rows.select("_fold").distinct().count() > 1
    chain = []
    for k, category in enumerate(categories):
        ready = rows.withColumn("_vector", array_to_vector("_features"))
        learner = LogisticRegression(featuresCol="_vector", labelCol=category, probabilityCol="_chance", regParam=1e-3, maxIter=20)
        model = learner.fit(ready)
        chain.append(np.append(model.coefficients.toArray(), model.intercept))
        if k + 1 < len(categories) and not several:
            # No rows are left to foretell these few: an even chance tells the next category nothing.
            rows = rows.withColumn("_features", F.concat("_features", F.array(F.lit(0.5))))
        elif k + 1 < len(categories):
            parts = [learner.fit(ready.where(F.col("_fold") != f)).transform(ready.where(F.col("_fold") == f)) for f in range(folds)]
            unseen = parts[0]
            for part in parts[1:]:
                unseen = unseen.unionByName(part)
            chance = F.array(vector_to_array("_chance")[1])
            rows = stored(unseen.withColumn("_features", F.concat("_features", chance)).select(rows.columns))
    return words, chain


def predict_toxicity(docs: DataFrame, words: list[bytes], chain: list[np.ndarray], categories: Sequence[str]) -> DataFrame:
    """``docs`` with ``p_<category>`` for every category, by the chain that ``train_chain`` returned.

    A null text is scored as an empty one. An untrained chain (no labelled rows) gives nulls.
    """
    if not chain:
        return docs.withColumns({f"p_{c}": F.lit(None).cast("double") for c in categories})

    def make():
        measure, n = _features(words), len(words)

        def chances(batch: pa.RecordBatch) -> list[pa.Array]:
            found = np.zeros((len(batch), len(chain)))
            for row, text in zip(found, text_bytes(batch.column("text"))):
                present, style = measure(text)
                for k, weights in enumerate(chain):
                    score = weights[present].sum() + weights[n : n + STYLE_FEATURES] @ style + weights[n + STYLE_FEATURES : -1] @ row[:k] + weights[-1]
                    row[k] = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
            return [pa.array(c) for c in found.T.copy()]

        return chances

    return add_columns(docs, make, ", ".join(f"p_{c} double" for c in categories))
