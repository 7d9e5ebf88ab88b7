"""One best record per person, put together from all their uploads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.categories import placement_flag
from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.operators.pipelines import PROFILES, clean
from scrubline.operators.students import with_course
from scrubline.plans.clusters import repaired_prn, student_identity_clusters
from scrubline.sources.tables import COURSES, read_records, read_uploads
from scrubline.sources.workspace import new_run_folder

PERSON = ("cluster_course", "cluster_upload_id", "cluster_line_no")
LINE = ("course", "upload_id", "line_no")
FIELDS = (
    "Name", "dob", "CCATrank", "tenth_percentage", "grad_percentage", "Higher_Edu_Percent", "Company_Name",
)
#: The branch label of students whose branch is missing or matches no rule.
UNKNOWN_BRANCH = "BE"


def best_records(lines: DataFrame) -> DataFrame:
    """Each person's newest known value of every field, from lines that carry ``PERSON``.

    Lines also have ``LINE``, ``event_time`` (NULL where the upload is unknown,
    which makes a line older than all others), ``id``, ``branch_cleaned`` and
    ``FIELDS``.  Values are picked by aggregation, so a person with very many
    lines costs one partial row per task.
    """
    age = F.struct("event_time", "upload_id", "line_no", "course")

    def newest(value: Column, known: Column) -> Column:
        return F.max_by(value, F.when(known, age))

    branch = F.col("branch_cleaned")
    found = lines.groupBy(*PERSON).agg(
        F.array_sort(F.collect_set("id")).alias("ids"), F.count(F.lit(1)).alias("record_lines"),
        *[newest(F.col(c), F.col(c).isNotNull()).alias(c) for c in FIELDS],
        F.coalesce(newest(branch, branch != UNKNOWN_BRANCH), F.lit(UNKNOWN_BRANCH)).alias("branch_cleaned"),
    )
    return found.select(
        *PERSON, "ids", "record_lines", *FIELDS, placement_flag(F.col("Company_Name")).alias("Is_Placed"), "branch_cleaned"
    )


def publish_best_records(spark: SparkSession, base: str, path: str) -> None:
    """Write one best record per person of both courses as a new table at ``path``."""
    parts = []
    for course in COURSES:
        records = read_records(spark, base, course).dropDuplicates(["upload_id", "line_no"])
        cleaned = with_course(clean(records, PROFILES[course], DEFAULT_AS_OF), course)
        parts.append(cleaned.select(*LINE, repaired_prn(F.col("PRN")).alias("id"), *FIELDS, "branch_cleaned"))
    uploads = read_uploads(spark, base).select("upload_id", "event_time")
    people = student_identity_clusters(spark, base).select(*LINE, *PERSON)
    lines = parts[0].unionByName(parts[1]).join(uploads, "upload_id", "left").join(people, list(LINE))
    best_records(lines).write.parquet(path)


def golden_student_records(spark: SparkSession, base: str) -> DataFrame:
    """One best record per person, so that a newer line with empty fields loses nothing that older ones knew."""
    path = os.path.join(new_run_folder(spark, "people"), "records")
    publish_best_records(spark, base, path)
    return spark.read.parquet(path)
