"""Reading the stored input tables by name from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables this library reads: raw flight rows, landing-folder lines, dashboard
# requests and the listing of the stored data sets.
FLIGHT_TABLES = ["ontime_raw", "landing_lines", "report_requests", "store_listing"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def ontime_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_raw")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")


def store_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_listing")
