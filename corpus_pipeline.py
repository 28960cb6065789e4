"""Prepare a training corpus: clean, remove near duplicates and benchmark text, mix, shard.

Each stage takes the session, the documents the stage before it kept and the folder of input
tables. ``run`` writes every stage's documents as Parquet and reads them again for the next, so a
lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import decontamination, mixing, quality_rules, sharding, simhash_dedup
from skyledger.llm.text import beside_own_columns
from skyledger.sources.tables import read_table
from skyledger.workspace import run_folder


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""

    def clean(texts: DataFrame) -> DataFrame:
        kept = quality_rules.apply_quality_rules(texts).where("kept")
        return kept.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")})

    return beside_own_columns(docs, clean, ("text", "n_chars"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return beside_own_columns(docs, simhash_dedup.keep_one_per_component, ("doc_id", "text"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    clean = lambda texts: decontamination.find_benchmark_passages(texts, benchmark).where("not contaminated")
    return beside_own_columns(docs, clean, ("doc_id", "text"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' words in the proportions of the source weights."""
    return beside_own_columns(docs, mixing.mixed_documents, ("doc_id", "text", "source", "n_chars"))


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mixed documents with the shard each belongs to."""
    return sharding.assign_shards(docs, keys=("doc_id", "text"))


STAGES = [
    ("quality_rules", clean_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``; returns the sharded documents."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
