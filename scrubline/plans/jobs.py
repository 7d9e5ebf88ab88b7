"""The cleaning jobs over whole tables: per course, in batch, and the student master.

``clean_dac`` and ``clean_dbda`` are the two course pipelines applied to a
course's record table.  ``batch_clean_all_uploads`` re-cleans every
accepted upload and publishes one table per course partitioned by upload,
and ``upsert_student_master`` merges cleaned lines into a master table
keyed by (course, PRN) in which the newest record wins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.functions.text import is_valid_prn
from scrubline.operators import pipelines
from scrubline.operators.students import ORDER_KEYS, latest_per_key, with_course
from scrubline.plans.students import UNION_COLUMNS
from scrubline.plans.uploads import accepted_uploads
from scrubline.sources.csv import csv_overwrite, csv_scan
from scrubline.sources.csv import schema_report as _schema_report
from scrubline.sources.tables import COURSES, read_if_any, read_records, read_uploads
from scrubline.sources.workspace import new_run_folder, stored

AS_OF = DEFAULT_AS_OF


def clean_dac(spark: SparkSession, base: str) -> DataFrame:
    """The dac record table cleaned by the dac pipeline, one row per line."""
    return pipelines.clean_dac(read_records(spark, base, "dac"), AS_OF)


def clean_dbda(spark: SparkSession, base: str) -> DataFrame:
    """The dbda record table cleaned by the dbda pipeline, one row per line."""
    return pipelines.clean_dbda(read_records(spark, base, "dbda"))


def schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Column names and types of the dac table before and after cleaning."""
    raw = read_records(spark, base, "dac")
    return _schema_report(spark, raw, pipelines.clean_dac(raw, AS_OF))


def run_clean_job(spark: SparkSession, course: str, input_path: str, output_dir: str, as_of=None) -> DataFrame:
    """Clean one course's headered CSV file(s) and overwrite ``output_dir`` with CSV.

    A missing required column raises before anything is written, so the
    old output stays.  Returns the schema report of the run.
    """
    raw = csv_scan(spark, input_path)
    cleaned = pipelines.clean(raw, pipelines.PROFILES[course], as_of)
    csv_overwrite(cleaned, output_dir)
    return _schema_report(spark, raw, cleaned)


# --------------------------------------------------------------------------
# batch re-cleaning of accepted uploads
# --------------------------------------------------------------------------

def shared_view(df: DataFrame, course: str) -> DataFrame:
    """A course's cleaned lines restricted to the columns both courses share."""
    return with_course(df, course).select(
        "course", *UNION_COLUMNS, F.col("Age").cast("double").alias("Age")
    )


def publish_cleaned_uploads(spark: SparkSession, base: str, out_root: str) -> dict[str, str]:
    """Clean every accepted upload and publish it into ``out_root``.

    Per course, ``<out_root>/<course>`` holds the full cleaned lines
    partitioned by ``upload_id``; a rerun replaces exactly the partitions of
    the uploads it cleans (dynamic partition overwrite), so lines are never
    duplicated.  ``<out_root>/_uploads`` records the fate of every upload
    (accepted, or skipped with the reason ``not csv``, ``invalid header`` or
    ``superseded``) and is the table's manifest: readers take only
    partitions of accepted uploads, so a superseded upload disappears from
    the published table on the run that supersedes it.
    """
    fates = accepted_uploads(spark, base)
    manifest = os.path.join(out_root, "_uploads")
    fates.write.mode("overwrite").parquet(manifest)
    fates = spark.read.parquet(manifest)
    paths = {"_uploads": manifest}
    for course in COURSES:
        accepted = fates.where(F.col("accepted") & (F.col("course") == course)).select("upload_id")
        lines = read_records(spark, base, course).dropDuplicates(["upload_id", "line_no"])
        lines = lines.join(accepted, "upload_id", "left_semi")
        cleaned = pipelines.clean(lines, pipelines.PROFILES[course], AS_OF)
        path = os.path.join(out_root, course)
        (
            cleaned.repartition("upload_id").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("upload_id").parquet(path)
        )
        paths[course] = path
    return paths


def read_published(spark: SparkSession, out_root: str, course: str, schema=None) -> DataFrame:
    """A course's published cleaned lines, only from uploads the manifest accepts.

    A course with no accepted upload has no files; ``schema`` (the cleaned
    schema) then gives an empty table.
    """
    manifest = spark.read.parquet(os.path.join(out_root, "_uploads"))
    accepted = manifest.where(F.col("accepted") & (F.col("course") == course)).select("upload_id")
    table = read_if_any(spark, os.path.join(out_root, course))
    if table is None:
        if schema is None:
            raise FileNotFoundError(f"no published lines of {course} in {out_root}")
        table = spark.createDataFrame([], schema)
    return table.join(accepted, "upload_id", "left_semi")


def batch_clean_all_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Both courses' published cleaned lines, in the shared schema."""
    root = new_run_folder(spark, "batch_clean")
    publish_cleaned_uploads(spark, base, root)
    parts = []
    for c in COURSES:
        schema = pipelines.clean(read_records(spark, base, c), pipelines.PROFILES[c], AS_OF).schema
        parts.append(shared_view(read_published(spark, root, c, schema), c))
    return parts[0].unionByName(parts[1])


# --------------------------------------------------------------------------
# student master
# --------------------------------------------------------------------------

MASTER_COLUMNS = (
    "Name", "dob", "CCATrank", "grad_percentage", "Higher_Edu_Percent", "Company_Name", "Is_Placed",
    "branch_cleaned",
)
MASTER_KEYS = ["course", "PRN"]


def master_lines(cleaned: DataFrame, course: str) -> DataFrame:
    """What the master keeps of cleaned lines with a valid PRN."""
    valid = cleaned.where(is_valid_prn(F.col("PRN"))).withColumn("PRN", F.trim(F.col("PRN")))
    return with_course(valid, course).select(*MASTER_KEYS, "upload_id", "line_no", *MASTER_COLUMNS)


def master_rows(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Candidate master rows: lines of known uploads, with the upload's ``event_time``."""
    joined = lines.join(uploads.select("upload_id", "event_time"), "upload_id")
    return joined.select(*MASTER_KEYS, *ORDER_KEYS, *MASTER_COLUMNS)


#: Slices of a batch year in the master table; each is rewritten by one task.
MASTER_SLICES = 8


def partition_of(prn) -> F.Column:
    # The first two PRN digits are the batch year: an upload's lines mostly
    # share one, so a merge rewrites few partitions.  The letters keep Spark
    # from reading the folder names back as numbers.
    return F.concat(
        F.lit("year"), F.substring(prn, 1, 2), F.lit("slice"), F.pmod(F.xxhash64(prn), F.lit(MASTER_SLICES)).cast("string")
    )


def overwrite_partitions(rows: DataFrame, path: str) -> None:
    """Replace the partitions (``course``, ``part``) of the table at ``path`` that ``rows`` has; it may be read from there."""
    staged = stored(rows, "partition_stage").repartition("course", "part")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("course", "part").parquet(path)


def merge_into_master(spark: SparkSession, master_path: str, updates: DataFrame) -> None:
    """Upsert ``updates`` into the master table at ``master_path``.

    Per (course, PRN) the row greatest by (event_time, upload_id, line_no)
    wins, so an older row never replaces a newer one and merging the same
    rows again, in any order, changes nothing.  Only the partitions
    (course, batch year and a slice of its PRNs) that the updates touch are
    read and rewritten.  The
    merged partitions are staged in a fresh folder first, because Spark
    cannot overwrite a table it is reading in the same job.
    """
    updates = latest_per_key(updates, MASTER_KEYS).withColumn("part", partition_of(F.col("PRN")))
    current = read_if_any(spark, master_path)
    if current is None:
        merged = updates
    else:
        touched = updates.select("course", "part").distinct()
        merged = latest_per_key(
            current.join(touched, ["course", "part"], "left_semi").unionByName(updates),
            MASTER_KEYS + ["part"],
        )
    overwrite_partitions(merged, master_path)


def read_master(spark: SparkSession, master_path: str) -> DataFrame:
    """The master table in its published column order."""
    return spark.read.parquet(master_path).select(
        *MASTER_KEYS, "upload_id", "line_no", "event_time", *MASTER_COLUMNS
    )


def upsert_student_master(spark: SparkSession, base: str) -> DataFrame:
    """Merge both courses' cleaned lines into a fresh master table and read it back."""
    path = os.path.join(new_run_folder(spark, "student_master"), "master")
    uploads = read_uploads(spark, base)
    for course in COURSES:
        cleaned = pipelines.clean(read_records(spark, base, course), pipelines.PROFILES[course], AS_OF)
        merge_into_master(spark, path, master_rows(master_lines(cleaned, course), uploads))
    return read_master(spark, path)
