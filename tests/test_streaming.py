"""Streaming jobs: exactly-once results across restarts and any batching."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from helpers import spark_rows
from scrubline.plans import jobs, streams
from scrubline.sources.tables import read_stream, read_table, read_table_stream, read_uploads
from scrubline.streaming.records import start_master_upsert, start_placement_totals


def _fresh(spark, name):
    return os.path.join(spark.sparkContext.getCheckpointDir(), f"{name}-{random.random()}")


def test_placement_totals_survive_restart(spark, sf001):
    root = _fresh(spark, "totals")
    totals, ck = os.path.join(root, "totals"), os.path.join(root, "ck")
    runs = []
    for _ in range(2):
        sources = {c: read_table_stream(spark, sf001, f"{c}_records") for c in ("dac", "dbda")}
        start_placement_totals(sources, totals, ck).awaitTermination()
        runs.append(spark_rows(spark.read.parquet(totals).drop("batch")))
    assert runs[0] == runs[1]
    lines = sum(r[2] for r in runs[0])
    distinct = sum(
        read_table(spark, sf001, f"{c}_records").select("upload_id", "line_no").distinct().count()
        for c in ("dac", "dbda")
    )
    assert lines == distinct


def test_streamed_master_equals_batch_master_in_any_batching(spark, sf0001):
    # Split each record table into several files so the stream sees several batches.
    root = _fresh(spark, "master")
    parts = {}
    for c in ("dac", "dbda"):
        folder = os.path.join(root, "input", c)
        df = read_table(spark, sf0001, f"{c}_records")
        for i in (2, 0, 1):
            df.where(F.pmod(F.col("line_no"), F.lit(3)) == i).coalesce(1).write.mode("append").parquet(folder)
        parts[c] = folder
    master = os.path.join(root, "master")
    for _ in range(2):
        sources = {
            c: read_stream(spark, p, read_table(spark, sf0001, f"{c}_records").schema, 1) for c, p in parts.items()
        }
        start_master_upsert(sources, lambda: read_uploads(spark, sf0001), master, os.path.join(root, "ck"),
                            "2025-01-15").awaitTermination()
    streamed = jobs.read_master(spark, master)
    batch = jobs.upsert_student_master(spark, sf0001)
    assert spark_rows(streamed) == spark_rows(batch)


def _upload(upload_id, key, hour):
    """A made-up notification."""
    at = dt.datetime(2024, 5, 1, hour)
    return (upload_id, key, at, at, 10, "tag", "PRN")


def test_tables_stored_as_folders_stream_like_files(spark, sf0001):
    root = _fresh(spark, "folders")
    for name in ("uploads", "dac_records", "dbda_records"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    for job in (streams.watch_csv_arrivals, streams.stream_placement_totals):
        assert spark_rows(job(spark, root)) == spark_rows(job(spark, sf0001))


def _master_line(spark, prn, upload_id, name):
    """A made-up line as the master keeps it."""
    empty = {c: None for c in jobs.MASTER_COLUMNS}
    row = {"course": "dac", "PRN": prn, "upload_id": upload_id, "line_no": 2, **empty, "Name": name}
    return spark.createDataFrame([tuple(row.values())], ", ".join(
        f"{c} {'bigint' if c == 'upload_id' else 'int' if c == 'line_no' else 'string'}" for c in row
    ))
