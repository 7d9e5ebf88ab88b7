"""What was known of every student at any past date.

The history table keeps a row for each time an upload told something of a
student, with the fields as they were then.  Rows that change a field start a
period, which lasts until the next such row.  As the rows in between are kept
too, a late upload can split a period or put off its end.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.operators.pipelines import PROFILES, clean
from scrubline.operators.students import latest_per_key
from scrubline.plans.jobs import MASTER_COLUMNS, MASTER_KEYS, master_lines, master_rows, overwrite_partitions, partition_of
from scrubline.sources.tables import COURSES, read_if_any, read_records, read_uploads
from scrubline.sources.workspace import new_run_folder


def with_periods(rows: DataFrame) -> DataFrame:
    """Mark the rows that start a period with ``starts`` and give them ``valid_to``, NULL for a student's last one.

    ``rows`` has one row for each (course, PRN, event_time).  A period goes on
    while all fields stay equal; NULL equals NULL.
    """
    student = Window.partitionBy("part", *MASTER_KEYS)
    fields = F.struct(*MASTER_COLUMNS)
    marked = rows.withColumn("starts", ~fields.eqNullSafe(F.lag(fields).over(student.orderBy("event_time"))))
    later = student.orderBy(F.desc("event_time")).rowsBetween(Window.unboundedPreceding, -1)
    next_start = F.last(F.when(F.col("starts"), F.col("event_time")), ignorenulls=True).over(later)
    return marked.withColumn("valid_to", F.when(F.col("starts"), next_start))


def merge_into_history(spark: SparkSession, path: str, updates: DataFrame) -> None:
    """Add cleaned lines (see ``jobs.master_rows``) to the history table at ``path``.

    Of a student's lines with equal ``event_time`` the one with the greatest
    ``upload_id``, then ``line_no``, counts.  Lines may come in any order and
    again.  Only the partitions that hold their students are rewritten.
    """
    moment, order = [*MASTER_KEYS, "event_time", "part"], ("upload_id", "line_no")
    updates = latest_per_key(updates.withColumn("part", partition_of(F.col("PRN"))), moment, order)
    current = read_if_any(spark, path)
    if current is not None:
        touched = updates.select("course", "part").distinct()
        current = current.join(touched, ["course", "part"], "left_semi").drop("starts", "valid_to")
        updates = latest_per_key(current.unionByName(updates), moment, order)
    overwrite_partitions(with_periods(updates), path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The periods of every student: ``course``, ``PRN``, ``valid_from``, ``valid_to`` and the fields."""
    return spark.read.parquet(path).where("starts").select(
        *MASTER_KEYS, F.col("event_time").alias("valid_from"), "valid_to", *MASTER_COLUMNS
    )


def student_history(spark: SparkSession, base: str) -> DataFrame:
    """Every student's cleaned record with the period it was valid, from all uploads of both courses."""
    path = os.path.join(new_run_folder(spark, "student_history"), "history")
    uploads = read_uploads(spark, base)
    for course in COURSES:
        cleaned = clean(read_records(spark, base, course), PROFILES[course], DEFAULT_AS_OF)
        merge_into_history(spark, path, master_rows(master_lines(cleaned, course), uploads))
    return read_history(spark, path)
