"""Shared folders for tables that jobs write and for lineage checkpoints.

Jobs that persist tables (cleaned outputs, quarantine tables, fitted
models, stream checkpoints) write under the session's checkpoint folder,
which on a cluster is shared storage every executor can reach.  The
folder is read from the session.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session on one machine that names none gets a temporary folder; on a
    cluster that would not be shared, so there it is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
        root = tempfile.mkdtemp(prefix="scrubline-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "scrubline", job, uuid.uuid4().hex)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read from there.

    Like a checkpoint this cuts the lineage and survives lost executors, but
    the rows are computed once only, and Spark knows the size of the result
    when it plans joins with it.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
