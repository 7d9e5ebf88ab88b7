"""The streaming jobs run to completion over the stored tables.

Each function streams a stored table through its Structured Streaming
query with an ``availableNow`` trigger, waits for it to drain and returns
the published result.  Checkpoints and outputs live in a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.plans.jobs import read_master
from scrubline.sources.tables import COURSES, read_table_stream, read_uploads
from scrubline.sources.workspace import new_run_folder
from scrubline.streaming.arrivals import UPLOADS_SCHEMA, read_events, start_arrival_stream
from scrubline.streaming.records import start_master_upsert, start_placement_totals

AS_OF = DEFAULT_AS_OF


def watch_csv_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """One event per CSV object key at its first creation, from the notification stream."""
    folder = new_run_folder(spark, "csv_arrivals")
    events = os.path.join(folder, "events")
    notifications = read_table_stream(spark, base, "uploads", UPLOADS_SCHEMA)
    q = start_arrival_stream(spark, notifications, events, os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return read_events(spark, events)


def stream_placement_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running placement totals per course and branch after streaming both record tables."""
    folder = new_run_folder(spark, "placement_totals")
    totals = os.path.join(folder, "totals")
    sources = {c: read_table_stream(spark, base, f"{c}_records") for c in COURSES}
    q = start_placement_totals(sources, totals, os.path.join(folder, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(totals).drop("batch")


def stream_master_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The student master after streaming both record tables through per-batch upserts."""
    folder = new_run_folder(spark, "master_stream")
    master = os.path.join(folder, "master")
    sources = {c: read_table_stream(spark, base, f"{c}_records") for c in COURSES}
    q = start_master_upsert(
        sources, lambda: read_uploads(spark, base), master, os.path.join(folder, "checkpoint"), AS_OF
    )
    q.awaitTermination()
    return read_master(spark, master)
