"""Student-level building blocks: course tagging, current records, cleaned views.

A student appears in many uploads; the current record of a student is the
line from the most recently created upload.  It is found with a grouped
``max`` over a struct whose leading fields are the ordering keys, which
Spark aggregates map-side before the shuffle, so a registration number
that appears in a huge number of lines still costs one partial row per
task rather than one giant group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.text import is_valid_prn
from scrubline.operators.pipelines import PROFILES, clean
from scrubline.sources.tables import COURSES, read_records, read_uploads

ORDER_KEYS = ("event_time", "upload_id", "line_no")


def with_course(df: DataFrame, course: str) -> DataFrame:
    """Prefix a literal ``course`` column."""
    return df.select(F.lit(course).alias("course"), *[F.col(f"`{c}`") for c in df.columns])


def valid_prn_lines(records: DataFrame) -> DataFrame:
    """Lines whose trimmed registration number is 12 ASCII digits, with ``PRN`` trimmed."""
    return records.where(is_valid_prn(F.col("PRN"))).withColumn("PRN", F.trim(F.col("PRN")))


def latest_per_key(df: DataFrame, keys: list[str], order: tuple[str, ...] = ORDER_KEYS) -> DataFrame:
    """Keep, per ``keys``, the row that is greatest by ``order`` (all columns kept).

    Implemented as ``max(struct(order..., rest...))`` so that it combines
    map-side and never gathers a key's rows into one task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(f"`{c}`") for c in (*order, *rest)])
    return df.groupBy(*keys).agg(F.max(packed).alias("__w")).select(*keys, "__w.*")


def current_records(spark: SparkSession, base: str, course: str, columns: list[str] | None = None) -> DataFrame:
    """The current raw record of each (course, PRN), with its upload's ``event_time``.

    Lines of uploads missing from the upload log are left out.  Column order:
    ``course, PRN, event_time, upload_id, line_no`` then the other raw
    columns, or only ``columns`` of them when given.  Each column is picked
    on its own, so those that a caller never uses are neither read nor
    shuffled.
    """
    records = valid_prn_lines(read_records(spark, base, course))
    if columns is not None:
        keep = {"PRN", "upload_id", "line_no", *columns}
        records = records.select(*[F.col(f"`{c}`") for c in records.columns if c in keep])
    uploads = read_uploads(spark, base).select("upload_id", "event_time")
    joined = with_course(records.join(uploads, "upload_id"), course)
    newest = F.struct(*ORDER_KEYS)
    picked = [c for c in joined.columns if c not in ("course", "PRN", *ORDER_KEYS)]
    found = joined.groupBy("course", "PRN").agg(
        F.max(newest).alias("__newest"), *[F.max_by(F.col(f"`{c}`"), newest).alias(c) for c in picked]
    )
    return found.select("course", "PRN", "__newest.*", *[F.col(f"`{c}`") for c in picked])


def current_cleaned(
    spark: SparkSession, base: str, course: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Current records cleaned by their course's job; picks first, then cleans fewer rows."""
    return clean(current_records(spark, base, course), PROFILES[course], as_of)


def current_students(
    spark: SparkSession, base: str, columns: list[str], as_of: _dt.date | str | None = None
) -> DataFrame:
    """Cleaned current records of both courses, restricted to shared ``columns``."""
    parts = [current_cleaned(spark, base, c, as_of).select("course", "PRN", *columns) for c in COURSES]
    return parts[0].unionByName(parts[1])


def cleaned_lines(
    spark: SparkSession, base: str, course: str, as_of: _dt.date | str | None = None
) -> DataFrame:
    """Every record line of a course (repeats included) cleaned by its job, with ``course``."""
    return with_course(clean(read_records(spark, base, course), PROFILES[course], as_of), course)
