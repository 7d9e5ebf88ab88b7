"""Streaming jobs over record lines as they arrive.

* ``placement_totals_stream``: running totals of lines and placed lines per
  course and cleaned branch.  Repeated lines are dropped with streaming
  deduplication (its state lives in the checkpoint), so a line counts
  once across batches and restarts.
* ``start_master_upsert``: every micro-batch is cleaned by its course's
  job and merged into the student master table.  The merge keeps the
  greatest (event_time, upload_id, line_no) per (course, PRN), which is
  idempotent and order-free: a replayed or late batch never overwrites a
  newer row.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubline.functions.categories import classify_with_fallback, placement_flag
from scrubline.operators.columns import with_header_names
from scrubline.operators.pipelines import PROFILES, clean
from scrubline.operators.students import with_course
from scrubline.sources.tables import read_if_any


def record_stream(stream: DataFrame, course: str) -> DataFrame:
    """A course's streamed record lines, columns spelt as in its CSV header."""
    return with_header_names(stream, PROFILES[course].header)


def placement_lines(stream: DataFrame, course: str) -> DataFrame:
    """Per line of a record stream: course, line key, cleaned branch and placement flag."""
    return with_course(
        stream.select(
            "upload_id", "line_no",
            classify_with_fallback(F.col("branch"), F.col("grad_degree")).alias("branch_cleaned"),
            placement_flag(F.col("Company_Name")).alias("Is_Placed"),
        ),
        course,
    )


def placement_totals_stream(lines: DataFrame) -> DataFrame:
    """Running (course, branch_cleaned) totals over distinct lines of a line stream."""
    distinct = lines.dropDuplicates(["course", "upload_id", "line_no"])
    return distinct.groupBy("course", "branch_cleaned").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("Is_Placed") == "Yes", 1).otherwise(0)).cast("bigint").alias("placed"),
    )


class SnapshotWriter:
    """``foreachBatch`` sink that publishes a complete-mode result as the latest snapshot."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(self.path)


def start_placement_totals(
    sources: dict[str, DataFrame], totals_path: str, checkpoint: str, available_now: bool = True
):
    """Start the running-totals query over streams of course record lines, keyed by course."""
    parts = [placement_lines(record_stream(s, c), c) for c, s in sources.items()]
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    writer = (
        placement_totals_stream(lines).writeStream.outputMode("complete")
        .foreachBatch(SnapshotWriter(totals_path)).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class MasterUpsert:
    """``foreachBatch`` sink merging a batch of master lines into the master table.

    The upload log is read anew for every batch.  Lines whose upload it does
    not have yet wait in ``waiting_path``, one folder per batch with all that
    still wait after it, and are tried again with the next batch.
    """

    def __init__(self, master_path: str, waiting_path: str, uploads: Callable[[], DataFrame]):
        self.master_path = master_path
        self.waiting_path = waiting_path
        self.uploads = uploads

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from scrubline.plans.jobs import master_rows, merge_into_master

        spark = batch.sparkSession
        earlier = read_if_any(spark, os.path.join(self.waiting_path, f"batch={batch_id - 1}"))
        lines = batch if earlier is None else batch.unionByName(earlier)
        uploads = self.uploads()
        lines.join(uploads, "upload_id", "left_anti").select(batch.columns).write.mode("overwrite").parquet(
            os.path.join(self.waiting_path, f"batch={batch_id}")
        )
        merge_into_master(spark, self.master_path, master_rows(lines, uploads))


def start_master_upsert(
    sources: dict[str, DataFrame],
    uploads: Callable[[], DataFrame],
    master_path: str,
    checkpoint: str,
    as_of=None,
    available_now: bool = True,
):
    """Start the query that keeps the student master current from record streams.

    ``uploads`` reads the upload log as it is now, one row per upload; each
    line takes its upload's event time from it.
    """
    from scrubline.plans.jobs import master_lines

    parts = [master_lines(clean(record_stream(s, c), PROFILES[c], as_of), c) for c, s in sources.items()]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    sink = MasterUpsert(master_path, f"{master_path}-waiting", uploads)
    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
