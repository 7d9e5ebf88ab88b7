"""Readers for the stored input tables.

Tables are Parquet; reading them through ``spark.read.parquet`` lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from scrubline.operators.columns import with_header_names
from scrubline.operators.pipelines import PROFILES

COURSES = ("dac", "dbda")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there; an unreadable table is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_records(spark: SparkSession, base_dir: str, course: str) -> DataFrame:
    """A course's record lines with columns spelt as in the course's CSV header."""
    return with_header_names(read_table(spark, base_dir, f"{course}_records"), PROFILES[course].header)


def read_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upload notifications, one row per upload (repeated notifications collapsed).

    Repeats of an ``upload_id`` are identical rows, so an aggregation that
    keeps any one of them is exact; it combines map-side before shuffling.
    """
    up = read_table(spark, base_dir, "uploads")
    cols = [c for c in up.columns if c != "upload_id"]
    return up.groupBy("upload_id").agg(*[F.first(c).alias(c) for c in cols])


def course_of_key(key):
    """Course named by an object key's folder: ``incoming/<course>/...``."""
    return F.when(key.startswith("incoming/dac/"), F.lit("dac")).when(
        key.startswith("incoming/dbda/"), F.lit("dbda")
    )


def read_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of the folder or pattern ``path`` as a stream.

    The schema is fixed up front, as streams need.  A micro-batch takes all
    files that have arrived unless ``files_per_batch`` limits them.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, schema=None, files_per_batch: int | None = None
) -> DataFrame:
    """Stored table ``name`` of ``base_dir``, a single file or a folder of part files, read as a stream."""
    schema = schema or read_table(spark, base_dir, name).schema
    # File streams take folders and patterns; this one matches a file and a folder alike.
    return read_stream(spark, os.path.join(base_dir, f"{name}.parquet*"), schema, files_per_batch)
