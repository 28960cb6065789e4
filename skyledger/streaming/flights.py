"""The flight stream: clean raw extract rows as they arrive and keep totals current.

One streaming query reads raw flight rows (in ``row_id`` order, any number of
micro-batches) and, per micro-batch:

1. types the rows, keeps the first copy of each (class, flight key) within the
   batch, drops those whose key an earlier batch already stored, and appends the
   rest to the class tables under the batch's own ``load`` partition;
2. folds the batch's new analysis flights into each requested running total:
   the four dashboard rollups and the departures per airport, day and hour.

Late flights (delivered months after they flew) update the totals of their own
month; copies the cleaning drops never reach a total. The class tables are
partitioned by flight month, so a batch opens only the months it holds flights of.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..operators import clean, rollups
from ..schema import FLIGHT_KEY
from .storage import CLASS_PARTITIONS, KeyedTotals, batch_name, flight_months, read_or_empty, touching, with_flight_month, write_batch_partition

TOTALS = ("rollups", "airport_hours")

AIRPORT_HOUR_KEY = ["Origin", "FlightDate", "ScheduledDepHour"]
AIRPORT_HOUR_COLUMNS = [*AIRPORT_HOUR_KEY, "flights", "delayed_flights", "dep_delay_total", "flight_month"]


def airport_hour_totals(analysis: DataFrame) -> DataFrame:
    """Departures, delayed arrivals and departure delay per origin airport, day and scheduled hour."""
    rows = analysis.where(
        F.col("Origin").isNotNull() & F.col("FlightDate").isNotNull() & F.col("ScheduledDepHour").isNotNull()
    )
    return _sum_airport_hours(rows.select(
        *AIRPORT_HOUR_KEY,
        F.lit(1).cast("long").alias("flights"),
        F.coalesce(F.col("ArrDel15"), F.lit(0.0)).alias("delayed_flights"),
        F.coalesce(F.col("DepDelay"), F.lit(0.0)).alias("dep_delay_total"),
    ))


def _sum_airport_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*AIRPORT_HOUR_KEY).agg(
        F.sum("flights").cast("long").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        F.sum("dep_delay_total").alias("dep_delay_total"),
    ).withColumn("flight_month", F.date_format("FlightDate", "yyyy-MM"))


def _stored_rollup_columns(stacked: DataFrame) -> DataFrame:
    return rollups.combine_loads(stacked)


class FlightStream:
    """Cleaning plus running totals over one output folder; see the module docstring."""

    def __init__(self, out: str, checkpoint: str, totals: Sequence[str] = TOTALS,
                 order: Sequence[str] = ("row_id",)):
        unknown = set(totals) - set(TOTALS)
        if unknown:
            raise ValueError(f"unknown totals {sorted(unknown)}")
        self.out = out.rstrip("/")
        self.checkpoint = checkpoint
        self.totals = list(totals)
        self.order = list(order)
        self.rollup_store = KeyedTotals(f"{self.out}/rollups", "Month", _stored_rollup_columns,
                                        rollups.STACKED_COLUMNS)
        self.airport_store = KeyedTotals(f"{self.out}/airport_hours", "flight_month",
                                         lambda df: _sum_airport_hours(df.drop("flight_month")),
                                         AIRPORT_HOUR_COLUMNS)

    @property
    def class_folder(self) -> str:
        return f"{self.out}/flights"

    # ------------------------------------------------------------------ per batch

    def _stored_keys(self, batch: DataFrame, load: str) -> DataFrame:
        """Class and key of the flights that other batches stored, in the months of this one."""
        types = {f.name: f.dataType for f in clean.type_fields(batch).schema.fields}
        schema = StructType([StructField(c, types[c]) for c in ["status", *FLIGHT_KEY]] + [StructField(c, StringType()) for c in ("flight_month", "load")])
        stored = read_or_empty(batch.sparkSession, self.class_folder, schema)
        return stored.where((F.col("load") != load) & touching("flight_month", flight_months(batch))).select("status", *FLIGHT_KEY)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        load = batch_name(batch_id)
        # Stored flights take part in dropping the batch's repeats, so its rows are shuffled once.
        fresh = with_flight_month(clean.clean_flights(batch, self.order, whole_rows=True, taken=self._stored_keys(batch, load)))
        fresh = fresh.withColumn("load", F.lit(load))
        write_batch_partition(fresh.sortWithinPartitions("FlightDate"), self.class_folder, CLASS_PARTITIONS)
        if not self.totals:
            return
        written = spark.read.parquet(self.class_folder).where(
            (F.col("load") == load) & (F.col("status") == "analysis")
        )
        if "rollups" in self.totals:
            delta = rollups.build_rollups(rollups.rollup_input(written))
            self.rollup_store.apply(delta, batch_id)
        if "airport_hours" in self.totals:
            self.airport_store.apply(airport_hour_totals(written), batch_id)

    # ------------------------------------------------------------------ running

    def start(self, raw_stream: DataFrame, available_now: bool = False,
              processing_time: str | None = None) -> StreamingQuery:
        writer = raw_stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def run_available(self, raw_stream: DataFrame) -> None:
        """Process everything the source holds now, then stop (resumes from the checkpoint)."""
        query = self.start(raw_stream, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    # ------------------------------------------------------------------ outputs

    def class_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.class_folder)

    def stored_rollups(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rollup_store.live).select(
            "rollup", "Reporting_Airline", F.col("Month").cast("long").alias("Month"), "OriginState",
            "DestState", "Route", F.col("ScheduledDepHour").cast("long"), F.col("flights").cast("long"),
            "delayed_flights", "arr_delay_total", "dep_delay_total",
        )

    def airport_hours(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.airport_store.live).select(
            "Origin", F.col("FlightDate").cast("date"), F.col("ScheduledDepHour").cast("long"),
            F.col("flights").cast("long"), "delayed_flights", "dep_delay_total",
        )
