"""Report aircraft whose next flight does not show up, while extract rows stream in.

Each micro-batch adds the days on which its aircraft flew to a small table, at most one row per aircraft, day
and batch. The reports then follow from all days known so far: an aircraft is overdue as soon as others
have flown too long without it, and a row delivered months late corrects or withdraws what was reported.
Days and reports are stored under the batch's name, so a batch replayed after a stop replaces its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import null_if_token, to_flight_date, to_number
from ..operators.clean import status_expr
from ..workspace import last_committed
from .storage import batch_name, write_batch_partition

MAX_DAYS = 7
REPORT = "Tail_Number string, last_seen date, returned_on date, days_missing long"


def days_flown(raw: DataFrame) -> DataFrame:
    """``Tail_Number`` and ``day`` of every aircraft and day with a flight that was not cancelled."""
    flown = status_expr(to_number("Cancelled"), to_number("Diverted")) != "cancelled"
    return raw.where(flown).select(null_if_token("Tail_Number").alias("Tail_Number"), to_flight_date("FlightDate").alias("day")).dropna().distinct()


def overdue_aircraft(days: DataFrame, max_days: int = MAX_DAYS) -> DataFrame:
    """Every aircraft and day after which it did not fly for more than ``max_days`` days.

    ``returned_on`` is null while it is missing; the days then count up to the latest day any aircraft flew.
    A window holds the days of one aircraft, at most one row each.
    """
    days = days.distinct()
    latest = days.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("Tail_Number").orderBy("day"))
    seen = days.select("Tail_Number", F.col("day").alias("last_seen"), following.alias("returned_on"))
    missing = F.datediff(F.coalesce("returned_on", F.lit(latest).cast("date")), "last_seen").cast("long")
    return seen.withColumn("days_missing", missing).where(F.col("days_missing") > max_days)


class OverdueAircraftStream:
    def __init__(self, out: str, checkpoint: str, max_days: int = MAX_DAYS):
        self.out, self.checkpoint, self.max_days = out.rstrip("/"), checkpoint, max_days

    def process_batch(self, raw: DataFrame, batch_id: int) -> None:
        spark = raw.sparkSession
        write_batch_partition(days_flown(raw).withColumn("batch", F.lit(batch_name(batch_id))), f"{self.out}/days", ["batch"])
        days = spark.read.schema("Tail_Number string, day date, batch string").parquet(f"{self.out}/days").drop("batch")
        overdue_aircraft(days, self.max_days).write.mode("overwrite").parquet(f"{self.out}/reports/{batch_name(batch_id)}")

    def start(self, raw_stream: DataFrame, available_now: bool = False) -> StreamingQuery:
        writer = raw_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", self.checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def run_available(self, raw_stream: DataFrame) -> None:
        query = self.start(raw_stream, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def reports(self, spark: SparkSession) -> DataFrame:
        """The reports as of the last finished batch."""
        last = last_committed(spark, f"{self.out}/reports")
        return spark.createDataFrame([], REPORT) if last is None else spark.read.schema(REPORT).parquet(last)
