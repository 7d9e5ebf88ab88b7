"""Module marks: typing errors in totals, and how batches compare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.numbers import to_int_lenient
from scrubline.functions.text import batch_year
from scrubline.operators.students import current_records
from scrubline.sources.tables import COURSES, read_records, read_table

#: Per course, each module with its theory, lab and total column; None where a module has no lab.
MODULES = {
    "dac": (
        ("OOP", "OOP_Theory", "OOP_Lab", "OOP_Total"), ("DBMS", "DBMS_Theory", "DBMS_Lab", "DBMS_Total"),
        ("WebTech", "WebTech_Theory", "WebTech_Lab", "WebTech_Total"), ("OS", "OS_Theory", None, "OS_Total"),
        ("DSA", "DSA_Theory", "DSA_Lab", "DSA_Total"),
    ),
    "dbda": (
        ("Stats", "Stats_Theory", "StatsLab", "Stats_Total"), ("Python", "Python_Theory", "PythonLab", "Python_Total"),
        ("BigData", "BigData_Theory", "BigDataLab", "BigData_Total"), ("ML", "ML_Theory", None, "ML_Total"),
    ),
}
WITHOUT_LAB = tuple(m for modules in MODULES.values() for m, _, lab, _ in modules if lab is None)
KINDS = ("theory", "lab", "total")


def module_marks(records: DataFrame, course: str, keep: list[str | Column]) -> DataFrame:
    """One row per record line and module: ``keep``, ``module`` and its typed ``theory``, ``lab`` and ``total``."""
    def mark(column: str | None) -> Column:
        return F.lit(None).cast("int") if column is None else to_int_lenient(F.col(column))

    modules = F.array(*[
        F.struct(F.lit(m).alias("module"), *[mark(c).alias(kind) for kind, c in zip(KINDS, columns)])
        for m, *columns in MODULES[course]
    ])
    return records.select(*keep, F.inline(modules))


def wrong_totals(marks: DataFrame) -> DataFrame:
    """Rows of typed marks whose total isn't theory plus lab, with the ``difference``.

    A module without a lab needs a total equal to its theory.  Rows that lack
    a mark they need can't be checked and are left out.
    """
    lab = F.when(F.col("module").isin(*WITHOUT_LAB), 0).otherwise(F.col("lab"))
    difference = F.col("total").cast("bigint") - F.col("theory") - lab
    return marks.withColumn("difference", difference).where("difference != 0")


def total_mark_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Lines of records and of draft results whose module total differs from theory plus lab.

    Repeated lines count once; they are dropped after the check, when few rows
    are left to shuffle.
    """
    parts = [
        module_marks(read_records(spark, base, c), c, [
            F.lit(False).alias("draft"), F.lit(c).alias("course"), F.col("upload_id").alias("file_id"), "line_no", "PRN",
        ]) for c in COURSES
    ]
    lab = F.when(~F.col("module").isin(*WITHOUT_LAB), to_int_lenient(F.col("lab")))
    drafts = read_table(spark, base, "draft_marks").select(
        F.lit(True).alias("draft"), "course", F.col("draft_id").alias("file_id"), "line_no", F.col("PRN").alias("PRN"), "module",
        to_int_lenient(F.col("theory")).alias("theory"), lab.alias("lab"), to_int_lenient(F.col("total")).alias("total"),
    )
    return wrong_totals(parts[0].unionByName(parts[1]).unionByName(drafts)).distinct().select(
        "draft", "course", "file_id", "line_no", "module", "PRN", *KINDS, "difference"
    )


def mark_stats(marks: DataFrame) -> DataFrame:
    """Mean and median of every kind of mark per course, batch year and module.

    Marks are small integers, so the exact median comes from a count per
    distinct mark, which Spark merges before it shuffles.
    """
    return marks.groupBy("course", "batch_year", "module").agg(F.count(F.lit(1)).alias("students"), *[
        how(kind).alias(f"{kind}_{name}") for kind in KINDS for name, how in (("mean", F.mean), ("median", F.median))
    ])


def module_mark_stats(spark: SparkSession, base: str) -> DataFrame:
    """How current students' module marks compare between batches, to spot grading drift."""
    parts = []
    for course in COURSES:
        columns = [c for _, *names in MODULES[course] for c in names if c]
        students = current_records(spark, base, course, ["year", *columns])
        parts.append(module_marks(students, course, ["course", batch_year(F.col("year")).alias("batch_year")]))
    return mark_stats(parts[0].unionByName(parts[1]))
