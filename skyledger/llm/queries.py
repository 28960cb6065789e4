"""The corpus operators applied to stored tables: one function of a session and a data folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import quality_rules as rules
from . import context_mixing, decontamination, fill_in_middle, html_extraction, license_scan, line_dedup, mixing, sharding, simhash_dedup, toxicity


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    judged = rules.apply_quality_rules(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lines_removed", "kept_share",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside benchmark windows, and a digest of the items found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"), keep_text=False)
    items = F.col("benchmark_items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the weighted mix takes from every document, beside its source's size and target."""
    return mixing.words_taken(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the shard it belongs to."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents keep instead, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.drop_shared_lines(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of fixed licence phrases and all licence labels of every document."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    places = F.col("phrase_places")
    labels = F.transform(places, lambda p: p["label"])
    joined = lambda names: F.array_join(F.array_sort(F.array_distinct(names)), ",")
    return found.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["at"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["at"])).alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.concat(labels, F.col("detections"))).alias("labels"), "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_extraction.extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chances of low quality and of toxic language for every document, and the verdict on the latter."""
    docs, labels = read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    categories = ("low_quality", "toxic")
    scored = toxicity.predict_toxicity(docs, *toxicity.train_chain(docs, labels, categories), categories)
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh of the documents, by a hash of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return context_mixing.score_documents(read_table(spark, data_dir, "documents"), held_out)


def moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and part lengths of every document's fill-in-the-middle text, with digests of it and of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # Each text is digested as soon as it is made, so that a row never carries more than one of its three texts on.
    moved = fill_in_middle.move_middles(docs, drop=("text",)).withColumn("output_sha256", F.sha2(F.col("moved_text").cast("binary"), 256))
    return fill_in_middle.restore_texts(moved, drop=("moved_text",)).select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(F.col("restored_text").cast("binary"), 256).alias("restored_sha256"),
    )
