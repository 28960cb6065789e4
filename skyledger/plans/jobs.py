"""Batch jobs that store their results: cleaning, rollups, exports.

Every writer produces one Spark write job, so the job's commit makes all of its
output visible at once or none of it. Outputs go under a run folder of the
session's checkpoint directory unless the caller passes a destination.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import clean, reports, risk_model, rollups
from ..operators.selection import Selection
from ..schema import DEFAULT_MIN_ROUTE_VOLUME, FLIGHT_KEY, STATUSES
from ..sources import landing
from ..sources.cleaned_csv import CSV_READ_OPTIONS
from ..streaming.storage import CLASS_PARTITIONS, flight_months, touching, with_flight_month, write_batch_partition
from ..workspace import checkpoint_root, run_folder

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

def run_clean_job(
    spark: SparkSession,
    raw: DataFrame,
    out: str | None = None,
    statuses: Sequence[str] = STATUSES,
    audit: bool = True,
    order: Sequence[str] = ("row_id",),
) -> str:
    """Clean ``raw`` and write the class tables (one folder, partitioned by status); returns the output folder.

    With ``audit`` the job also writes the counts of rows read and kept, observed while the class
    tables are written, so they cost no extra pass.
    """
    out = out or run_folder(spark, "clean")
    read, kept = Observation("raw_rows"), Observation("kept_rows")
    flights = clean.clean_flights(raw.observe(read, F.count(F.lit(1)).alias("processed_rows")), order, statuses, whole_rows=True)
    flights = flights.observe(kept, *[F.count_if(F.col("status") == s).alias(f"{s}_rows") for s in STATUSES])
    # The partitioned write sorts each task's rows by status anyway; the date as a
    # second key gives row groups tight date ranges for later date filters.
    flights.sortWithinPartitions("status", "FlightDate").write.mode("overwrite").partitionBy("status").parquet(
        f"{out}/flights"
    )
    if audit:
        counts = {**read.get, **kept.get}
        names = ["processed_rows", *[f"{s}_rows" for s in STATUSES]]
        row = spark.createDataFrame([tuple(int(counts[c]) for c in names)], ", ".join(f"{c} long" for c in names))
        row.write.mode("overwrite").parquet(f"{out}/audit")
    return out


def read_class_tables(spark: SparkSession, out: str, status: str | None = None) -> DataFrame:
    """The written class tables; one class when ``status`` is given (partition pruning)."""
    df = spark.read.parquet(f"{out}/flights")
    return df if status is None else df.where(F.col("status") == status)


def write_and_read(spark: SparkSession, df: DataFrame, job: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, job)
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def store_rollups(spark: SparkSession, stacked: DataFrame, out: str | None = None) -> str:
    """Store stacked rollups partitioned by kind in one write, all four or none; each file is sorted by key."""
    out = out or run_folder(spark, "rollups")
    stacked.sortWithinPartitions(*rollups.STACKED_KEY).write.mode("overwrite").partitionBy("rollup").parquet(out)
    return out


def store_sketches(spark: SparkSession, sketches: DataFrame, rollups_folder: str) -> DataFrame:
    """Store segment sketches beside the rollups, one partition per load, and return them as stored."""
    folder = f"{rollups_folder.rstrip('/')}_sketches"
    sketches.write.partitionBy("load").parquet(folder)
    return spark.read.parquet(folder)


def read_stored_rollups(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def export_clean_csv(
    spark: SparkSession,
    cleaned: DataFrame,
    out: str | None = None,
    mode: str = "overwrite",
) -> str:
    """Write the class tables as CSV with a header, one folder per status.

    Nulls are empty fields, text is written exactly (spaces kept), and fields
    holding commas, quotes or line breaks are quoted with inner quotes doubled.
    """
    out = out or run_folder(spark, "export")
    columns = [c for c in cleaned.columns if c != "status"]
    cleaned.select(*columns, "status").write.mode(mode).partitionBy("status").options(
        **CSV_WRITE_OPTIONS
    ).csv(out)
    return out


def read_exported_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Exported CSV read back as text, every value exactly as written."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(folder)


# ---------------------------------------------------------------- incremental cleaning

def write_class_load(typed_kept: DataFrame, tables_dir: str, load: str) -> None:
    """Write one load's kept rows into the class tables, replacing only that load.

    Partitions are (status, flight month, load) and overwritten dynamically, so running the
    same load again after a stop replaces its partial output instead of duplicating it.
    """
    write_batch_partition(with_flight_month(typed_kept).withColumn("load", F.lit(load)), tables_dir, CLASS_PARTITIONS)


def read_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(tables_dir)


def upsert_clean_batch(
    spark: SparkSession,
    batch: DataFrame,
    tables_dir: str,
    load: str,
    order: Sequence[str] = ("src_file", "src_line"),
) -> None:
    """Merge a batch of raw rows into written class tables, keeping the first copy per class.

    A batch flight whose (status, key) is already kept by an earlier load is
    dropped, even when its delays differ; existing rows never change.
    """
    # Only the batch's own months of the written tables are opened.
    existing = read_loads(spark, tables_dir).where((F.col("load") != load) & touching("flight_month", flight_months(batch)))
    fresh = clean.clean_flights(batch, order, whole_rows=True, taken=existing.select("status", *FLIGHT_KEY))
    write_class_load(fresh, tables_dir, load)


def clean_two_loads(spark: SparkSession, raw: DataFrame, lines: DataFrame) -> str:
    """Clean ``raw`` as the load ``base``, upsert the merged landing ``lines`` as ``landing``; returns the tables' folder."""
    tables_dir = f"{run_folder(spark, 'incremental')}/flights"
    write_class_load(clean.clean_flights(raw, whole_rows=True), tables_dir, "base")
    upsert_clean_batch(spark, landing.merge_extracts(lines), tables_dir, "landing")
    return tables_dir


def incremental_clean(spark: SparkSession, raw: DataFrame, lines: DataFrame) -> DataFrame:
    """All rows kept after ``raw`` and the merged landing batch were cleaned one after the other."""
    tables_dir = clean_two_loads(spark, raw, lines)
    return read_loads(spark, tables_dir).select(
        "src_file", "src_line", "status", "FlightDate", "Reporting_Airline",
        "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime", "ArrDelay", "ArrDel15",
        "Route", "ScheduledDepHour", "DelayCauseTotal",
    )


# ---------------------------------------------------------------- delay-risk model

def run_risk_model(spark: SparkSession, analysis: DataFrame, out: str | None = None,
                   reg_param: float = 1e-3) -> DataFrame:
    """Train on the earlier flights, store the model, write test predictions and log loss."""
    out = out or run_folder(spark, "risk_model")
    checkpoint_root(spark)
    rows = risk_model.model_rows(analysis).checkpoint()
    model = risk_model.train(rows, reg_param)
    model.model.write().overwrite().save(f"{out}/model")
    # Score with the stored model: it is what later scoring jobs load, and unlike
    # the freshly fitted one it holds no training summary tied to this session.
    stored = risk_model.RiskModel(PipelineModel.load(f"{out}/model"), model.columns)
    test = rows.where(F.col("is_test"))
    stored.predict(test).write.mode("overwrite").parquet(f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    achieved = risk_model.log_loss(predictions, test)
    baseline = risk_model.log_loss(risk_model.baseline_predictions(rows), test)
    spark.createDataFrame(
        [(achieved, baseline, predictions.count())],
        "log_loss double, baseline_log_loss double, test_rows long",
    ).write.mode("overwrite").parquet(f"{out}/metrics")
    return predictions


# ---------------------------------------------------------------- a whole delivery

def report_delivery(
    spark: SparkSession, lines: DataFrame, out: str | None = None, selection: Selection = Selection(),
    min_route_volume: int = DEFAULT_MIN_ROUTE_VOLUME,
) -> DataFrame:
    """From a delivered folder's lines to the dashboard's answers, every step stored under ``out``.

    Files that fail their check are listed under ``refused`` with the reason and go no further. The
    rest is merged into one CSV, cleaned from it into the three class tables and rolled up. Raises
    FileNotFoundError when no file is left to load.
    """
    out = out or run_folder(spark, "delivery")
    landing.landing_file_check(lines).write.parquet(f"{out}/files")
    checks = spark.read.parquet(f"{out}/files")
    landing.refused_files(checks).write.parquet(f"{out}/refused")
    merged = landing.merge_extracts(landing.join_files(lines, landing.loadable_files(checks)))
    merged.write.options(**CSV_WRITE_OPTIONS).csv(f"{out}/merged")
    # Merged rows hold no line breaks, so large files can be split between tasks.
    raw = spark.read.options(**{**CSV_READ_OPTIONS, "multiLine": "false"}).csv(f"{out}/merged")
    raw = raw.withColumn("src_line", F.col("src_line").cast("long"))
    run_clean_job(spark, raw, f"{out}/clean", audit=False, order=("src_file", "src_line"))
    flights = read_class_tables(spark, f"{out}/clean", "analysis")
    store_rollups(spark, rollups.build_rollups(rollups.rollup_input(flights)), f"{out}/rollups")
    return reports.delay_report(read_stored_rollups(spark, f"{out}/rollups"), selection, min_route_volume)
