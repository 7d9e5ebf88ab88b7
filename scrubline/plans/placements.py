"""Students' records against the placement sheets, and placement over time.

Placement sheets are typed by hand: registration numbers are missing, mistyped
or another student's, and recruiters have many spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.categories import placement_flag
from scrubline.functions.numbers import package_lakh
from scrubline.functions.text import batch_year, company_key, name_key
from scrubline.operators.students import current_records, valid_prn_lines, with_course
from scrubline.plans.clusters import company_name_clusters
from scrubline.plans.uploads import utc_month
from scrubline.sources.tables import COURSES, read_records, read_table, read_uploads


def _both(parts: list[DataFrame]) -> DataFrame:
    return parts[0].unionByName(parts[1])


def _placed(company: Column) -> Column:
    return placement_flag(company) == "Yes"


def _filled(key: Column) -> Column:
    return F.when(F.length(key) > 0, key)


# --------------------------------------------------------------------------
# offers without a reliable registration number
# --------------------------------------------------------------------------

def match_offers(offers: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct row of ``offers`` with the student it belongs to.

    ``lines`` are record lines (``PRN``, ``Name``, ``Company_Name``).  All names
    and companies on the lines of a PRN of 12 digits are that student's.  An
    offer is matched by the first of these that finds any student: its PRN and
    name, name and company, name alone, PRN alone.  ``matched_by`` tells which,
    ``students`` how many it finds, and ``student_prn`` the student if it is one.

    Each way is a table with one row for each key, so a name that very many
    students share costs an offer one row as well.
    """
    known = valid_prn_lines(lines).select(
        F.col("PRN").alias("prn"), _filled(name_key(F.col("Name"))).alias("name"),
        _filled(company_key(F.col("Company_Name"))).alias("company"),
    )
    names = known.select("prn", "name").where("name is not null").distinct()
    companies = known.select("prn", "company").where("company is not null").distinct()
    rows = offers.select("PRN", "Name", "Company_Name", "Package").distinct().select(
        "*", F.regexp_replace(F.trim("PRN"), r"\.0\z", "").alias("prn_key"), _filled(name_key(F.col("Name"))).alias("name_key"),
        _filled(company_key(F.col("Company_Name"))).alias("company_key"),
    )
    ways = {
        "prn_name": (names, {"prn_key": "prn", "name_key": "name"}),
        "name_company": (names.join(companies, "prn"), {"name_key": "name", "company_key": "company"}),
        "name": (names, {"name_key": "name"}),
        "prn": (known.select("prn").distinct(), {"prn_key": "prn"}),
    }
    for way, (students, keys) in ways.items():
        match = F.struct(F.lit(way).alias("matched_by"), F.count("*").alias("students"), F.min("prn").alias("student_prn"))
        keyed = students.select("prn", *[F.col(theirs).alias(ours) for ours, theirs in keys.items()])
        rows = rows.join(keyed.groupBy(*keys).agg(match.alias(f"by_{way}")), list(keys), "left")
    found = F.coalesce(*[f"by_{way}" for way in ways])
    return rows.select(
        "PRN", "Name", "Company_Name", "Package", F.coalesce(found["matched_by"], F.lit("none")).alias("matched_by"),
        F.coalesce(found["students"], F.lit(0)).cast("bigint").alias("students"),
        F.when(found["students"] == 1, found["student_prn"]).alias("student_prn"),
    )


def match_offers_to_students(spark: SparkSession, base: str) -> DataFrame:
    """The student behind every row of the placement sheets."""
    lines = _both([read_records(spark, base, c).select("PRN", "Name", "Company_Name") for c in COURSES])
    return match_offers(read_table(spark, base, "package_offers"), lines)


# --------------------------------------------------------------------------
# records and sheets that disagree
# --------------------------------------------------------------------------

def find_conflicts(students: DataFrame, offers: DataFrame, clusters: DataFrame) -> DataFrame:
    """Students (``course``, ``PRN``, ``Company_Name``) whose placement or recruiter differs from their ``offers``.

    Two recruiters are the same if ``clusters`` puts their keys in one cluster.
    """
    cluster = clusters.select(F.col("company_key").alias("key"), "cluster")

    def with_recruiter(rows: DataFrame) -> DataFrame:
        keyed = rows.withColumn("key", company_key(F.col("Company_Name")))
        # The text tells the clusters from keys that are in none.
        known = F.concat(F.lit("in "), "cluster")
        return keyed.join(cluster, "key", "left").withColumn("recruiter", F.coalesce(known, F.concat(F.lit("is "), "key")))

    sheet = with_recruiter(offers.select(F.trim("PRN").alias("PRN"), "Company_Name").distinct())
    sheet = sheet.groupBy("PRN").agg(
        F.array_sort(F.collect_set("Company_Name")).alias("sheet_companies"),
        F.collect_set(F.when(_placed(F.col("Company_Name")), F.col("recruiter"))).alias("recruiters"),
        F.bool_or(_placed(F.col("Company_Name"))).alias("sheet_placed"),
    )
    placed = _placed(F.col("Company_Name"))
    conflict = (
        F.when(~placed & F.col("sheet_placed"), "record_not_placed").when(placed & ~F.col("sheet_placed"), "sheet_not_placed")
        .when(placed & ~F.array_contains("recruiters", F.col("recruiter")), "other_recruiter")
    )
    found = with_recruiter(students).join(sheet, "PRN").withColumn("conflict", conflict)
    return found.where("conflict is not null").select("course", "PRN", "conflict", "Company_Name", "sheet_companies")


def placement_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Students whose current record and placement sheets disagree on placement or recruiter."""
    students = _both([current_records(spark, base, c, ["Company_Name"]) for c in COURSES])
    return find_conflicts(
        students.select("course", "PRN", "Company_Name"), read_table(spark, base, "package_offers"), company_name_clusters(spark, base)
    )


def offers_per_student(spark: SparkSession, base: str) -> DataFrame:
    """Every placed student with the number of recruiters that made an offer, and the best package in lakh."""
    offers = read_table(spark, base, "package_offers").where(_placed(F.col("Company_Name")))
    package = package_lakh(F.col("Package"))
    offers = offers.groupBy(F.trim("PRN").alias("PRN")).agg(
        F.count_distinct(company_key(F.col("Company_Name"))).alias("recruiters"),
        F.max(F.when(package > 0, package)).alias("best_package"),
    )
    students = _both([current_records(spark, base, c, ["Company_Name"]) for c in COURSES]).where(_placed(F.col("Company_Name")))
    return students.select("course", "PRN").join(offers, "PRN", "left").select(
        "course", "PRN", F.coalesce("recruiters", F.lit(0)).cast("bigint").alias("recruiters"), "best_package"
    )


# --------------------------------------------------------------------------
# placement over time
# --------------------------------------------------------------------------

def placement_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Students placed in and up to each month, per course and batch year, and their share of all students.

    A student counts from the first upload that says placed, whatever later ones say.
    """
    uploads = read_uploads(spark, base).select("upload_id", "event_time")
    parts = []
    for course in COURSES:
        lines = valid_prn_lines(read_records(spark, base, course)).select("PRN", "upload_id", "line_no", "year", "Company_Name")
        students = lines.join(uploads, "upload_id").groupBy("PRN").agg(
            F.max_by("year", F.struct("event_time", "upload_id", "line_no")).alias("year"),
            F.min(F.when(_placed(F.col("Company_Name")), F.col("event_time"))).alias("placed_at"),
        )
        parts.append(with_course(students, course))
    cohort = ["course", "batch_year"]
    months = _both(parts).groupBy("course", batch_year(F.col("year")).alias("batch_year"), utc_month(F.col("placed_at")).alias("month")).agg(
        F.count("*").alias("students")
    )
    # From here on there is a row for each month only.
    so_far = Window.partitionBy(*cohort).orderBy(F.asc_nulls_last("month")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = months.select(
        *cohort, "month", F.col("students").alias("newly_placed"), F.sum("students").over(so_far).alias("placed_so_far"),
        F.sum("students").over(Window.partitionBy(*cohort)).alias("all_students"),
    )
    return shares.where("month is not null").select(
        *cohort, "month", "newly_placed", "placed_so_far", (F.col("placed_so_far") / F.col("all_students")).alias("share_so_far")
    )
