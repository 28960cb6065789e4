"""The stored rollups of a data set: rebuilt when the cleaned flights changed, else reused.

Every build goes into a folder of its own: first the four rollups in one write, then a manifest of
the source files behind them. A build that stopped midway has no manifest and is never read. The
store keeps its earlier builds; nothing in it is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import whole_number
from ..operators import rollups, store
from ..streaming.storage import read_or_empty, write_batch_partition
from . import jobs

MANIFEST = "build string, source string, path string, size_bytes long, modified_at timestamp, built_at timestamp"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and time of every file under ``folder``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def latest_build(spark: SparkSession, folder: str) -> tuple[str, str] | None:
    """Folder of the last finished build in the store and the source it was made from."""
    manifests = read_or_empty(spark, f"{folder}/*/manifest", MANIFEST)
    last = manifests.orderBy(F.desc("built_at"), "build").select("build", "source").first()
    return None if last is None else (f"{folder}/{last['build']}", last["source"])


def is_fresh(spark: SparkSession, build: str, source: str) -> bool:
    """True if the build has all four rollups, none older than the newest source file, and was made from the very files there now."""
    built = read_or_empty_listing(spark, f"{build}/rollups").withColumn("role", F.regexp_extract("path", "rollup=([^/]+)/", 1))
    current, used = list_files(spark, source), spark.read.parquet(f"{build}/manifest").select("path", "size_bytes", "modified_at")
    if not current.exceptAll(used).isEmpty() or not used.exceptAll(current).isEmpty():
        return False
    listing = current.withColumn("role", F.lit("source")).unionByName(built)
    decided = store.rollup_refresh(listing.withColumn("dataset", F.lit(source))).first()
    return decided is not None and decided["decision"] == "reuse"


def read_or_empty_listing(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`list_files`, without rows when the folder has gone."""
    try:
        return list_files(spark, folder)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, size_bytes long, modified_at timestamp")


def refresh_rollups(spark: SparkSession, source: str, folder: str) -> tuple[str, DataFrame]:
    """``reuse`` or ``rebuild``, and the stored rollups of the analysis flights at ``source``.

    A fresh store is read as it is, without reading a flight.
    """
    last = latest_build(spark, folder)
    if last is not None and last[1] == source and is_fresh(spark, last[0], source):
        return "reuse", jobs.read_stored_rollups(spark, f"{last[0]}/rollups")
    name = uuid.uuid4().hex
    build = f"{folder}/{name}"
    # The sources are listed before they are read: a file that changes meanwhile is newer than its entry.
    used = list_files(spark, source).select(F.lit(name).alias("build"), F.lit(source).alias("source"), "path", "size_bytes", "modified_at")
    used.write.parquet(f"{build}/sources")
    flights = spark.read.parquet(source)
    jobs.store_rollups(spark, rollups.build_rollups(rollups.rollup_input(flights)), f"{build}/rollups")
    spark.read.parquet(f"{build}/sources").withColumn("built_at", F.current_timestamp()).write.parquet(f"{build}/manifest")
    return "rebuild", jobs.read_stored_rollups(spark, f"{build}/rollups")


# ---------------------------------------------------------------- refresh by month

def write_months(stacked: DataFrame, folder: str) -> None:
    """Write whole months of all four rollups; months without a row here stay as they are."""
    write_batch_partition(stacked.sortWithinPartitions("Month", *rollups.STACKED_KEY), folder, ["Month", "rollup"])


def read_months(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).withColumn("Month", F.col("Month").cast("long")).select(*rollups.STACKED_COLUMNS)


def refresh_months(spark: SparkSession, tables_dir: str, load: str, folder: str) -> DataFrame:
    """Rebuild the stored rollups of the months in which ``load`` added analysis flights; returns these months.

    The months are rebuilt from the cleaned flights of all loads, so running it again changes nothing.
    """
    flights = jobs.read_loads(spark, tables_dir).where("status = 'analysis'")
    month = whole_number("Month")
    touched = flights.where(F.col("load") == load).select(month.alias("_month")).dropna().distinct()
    rows = flights.join(touched, month == F.col("_month"), "left_semi")
    write_months(rollups.build_rollups(rollups.rollup_input(rows)), folder)
    return touched.withColumnRenamed("_month", "Month")
