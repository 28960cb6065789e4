"""Pick up landing CSV files as they arrive and append their rows to the merged table.

The stream carries physical lines ``(file_name, line_no, line)``; every file
arrives whole within one micro-batch. Per batch the job drops files already
ingested by an earlier batch (a file seen again is skipped), merges the rest by
column name and appends the rows under the batch's own partition, together with
a log of the files it took. The merged table is read with schema merging, so a
column first seen in a later file is null for earlier rows. Earlier merge
outputs (``merged.csv`` in any letter case) are never ingested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources import landing
from .storage import batch_name, read_or_empty, write_batch_partition


class LandingIngest:
    def __init__(self, out: str, checkpoint: str):
        self.out = out.rstrip("/")
        self.checkpoint = checkpoint

    @property
    def merged_folder(self) -> str:
        return f"{self.out}/merged"

    @property
    def files_folder(self) -> str:
        return f"{self.out}/files"

    def process_batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        name = batch_name(batch_id)
        lines = lines.dropDuplicates(["file_name", "line_no"])
        done = read_or_empty(spark, self.files_folder, "file_name string, batch string")
        done = done.where(F.col("batch") != name).select("file_name")
        new_lines = lines.join(done, "file_name", "left_anti")
        merged = landing.merge_extracts(new_lines, require_files=False)
        write_batch_partition(merged.withColumn("batch", F.lit(name)), self.merged_folder, ["batch"])
        taken = landing.loadable_lines(new_lines).where(F.col("line_no") == 1).select("file_name")
        write_batch_partition(taken.withColumn("batch", F.lit(name)), self.files_folder, ["batch"])

    def start(self, line_stream: DataFrame, available_now: bool = False) -> StreamingQuery:
        writer = line_stream.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self, line_stream: DataFrame) -> None:
        query = self.start(line_stream, available_now=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()

    def merged_rows(self, spark: SparkSession) -> DataFrame:
        return spark.read.option("mergeSchema", "true").parquet(self.merged_folder).drop("batch")
