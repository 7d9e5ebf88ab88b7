"""Student data without names or registration numbers, for analysis outside."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.functions.text import batch_year
from scrubline.operators.students import current_students
from scrubline.sources.workspace import new_run_folder, stored

#: What others could know of a student; students with equal values form a group.
KNOWN = ("course", "batch_year", "birth_year", "branch_cleaned")
RELEASED = ("Percentage", "tenth_percentage", "grad_percentage", "Higher_Edu_Percent", "pre_ccat", "Is_Placed")


def pseudonymise(students: DataFrame, secret: str, least_group: int) -> DataFrame:
    """Cleaned student rows without anything that names a student.

    ``student_key`` is the SHA-256 of ``secret`` and the PRN: the same student
    has the same key in every release with that secret, and without it nobody
    can compute a key from a PRN.  Groups of fewer than ``least_group`` students
    who agree in all of ``KNOWN`` are left out (NULL equals NULL).
    """
    rows = students.select(
        F.sha2(F.concat(F.lit(secret), "PRN"), 256).alias("student_key"), "course", batch_year(F.col("year")).alias("batch_year"),
        F.year("dob").alias("birth_year"), "branch_cleaned", *RELEASED,
    )
    # Students are cleaned once; the groups are counted from what is kept of them.
    rows = stored(rows, "release_rows")
    large = rows.groupBy(*KNOWN).count().where(F.col("count") >= least_group).select(*[F.col(c).alias(f"{c}_") for c in KNOWN])
    same = [rows[c].eqNullSafe(large[f"{c}_"]) for c in KNOWN]
    return rows.join(large, same, "left_semi")


def publish_release(spark: SparkSession, base: str, path: str, secret: str, least_group: int) -> None:
    """Write the pseudonymised current students of both courses as a new table at ``path``."""
    students = current_students(spark, base, ["year", "dob", "branch_cleaned", *RELEASED], DEFAULT_AS_OF)
    pseudonymise(students, secret, least_group).write.parquet(path)


def pseudonymised_students(spark: SparkSession, base: str, secret: str = "release-1", least_group: int = 5) -> DataFrame:
    """A release of all current students, written as a table and read back."""
    path = os.path.join(new_run_folder(spark, "release"), "students")
    publish_release(spark, base, path, secret, least_group)
    return spark.read.parquet(path)
