"""Reports over students' current records and over all cleaned lines.

Placement, grades, ages and ranks are reported per student, where a
student is the current record of a (course, registration number).
Ranking reports avoid sorting a whole group in one task: they build a
histogram of ranks per group (an aggregation that combines map-side),
rank the much smaller histogram, and join the positions back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions import categories as cat
from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.functions.text import batch_year, company_key
from scrubline.operators.students import (
    cleaned_lines,
    current_records,
    current_students,
    with_course,
)
from scrubline.operators.pipelines import PROFILES, clean, with_dob
from scrubline.sources.tables import COURSES, read_records

AS_OF = DEFAULT_AS_OF


def _both(spark: SparkSession, base: str, build) -> DataFrame:
    parts = [build(spark, base, c) for c in COURSES]
    return parts[0].unionByName(parts[1])


def latest_record_per_student(spark: SparkSession, base: str) -> DataFrame:
    """Each student's current line: from the most recently created upload."""
    return _both(
        spark, base,
        lambda s, b, c: current_records(s, b, c, []).select("course", "PRN", "upload_id", "line_no", "event_time"),
    )


def _placed(col: str = "Is_Placed"):
    return F.sum(F.when(F.col(col) == "Yes", 1).otherwise(0)).cast("bigint")


def _rate(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("students"), _placed().alias("placed"))
    return g.withColumn("placed_share", F.col("placed") / F.col("students"))


def placement_rate_by_branch(spark: SparkSession, base: str) -> DataFrame:
    """Placed students and placed share per course and cleaned branch."""
    s = current_students(spark, base, ["branch_cleaned", "Is_Placed"], AS_OF)
    return _rate(s, ["course", "branch_cleaned"])


def placement_rate_by_batch_year(spark: SparkSession, base: str) -> DataFrame:
    """Placed students and placed share per course and batch year."""
    s = current_students(spark, base, ["year", "Is_Placed"], AS_OF).withColumn("batch_year", batch_year(F.col("year")))
    return _rate(s, ["course", "batch_year"])


def placement_by_pre_ccat(spark: SparkSession, base: str) -> DataFrame:
    """Placement of students with and without the preparatory course, per course."""
    s = current_students(spark, base, ["pre_ccat", "Is_Placed"], AS_OF)
    return _rate(s, ["course", "pre_ccat"])


def score_band(score: Column, width: int = 5) -> Column:
    """The greatest multiple of ``width`` not above a score.  Remainders of doubles are exact, so no score slips a band."""
    rest = score % width
    return score - rest - F.when(rest < 0, width).otherwise(0)


def placement_by_score_band(spark: SparkSession, base: str) -> DataFrame:
    """Placement per course and band of five points of the course percentage; students without one are a group."""
    s = current_students(spark, base, ["Percentage", "Is_Placed"], AS_OF)
    return _rate(s.withColumn("band_from", score_band(F.col("Percentage"))), ["course", "band_from"])


def top_recruiters(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The recruiters that placed the most current students, by normalised name."""
    s = current_students(spark, base, ["Company_Name", "Is_Placed"], AS_OF).where(F.col("Is_Placed") == "Yes")
    g = s.groupBy(company_key(F.col("Company_Name")).alias("company_key")).agg(
        F.count(F.lit(1)).alias("students"),
        F.sum(F.when(F.col("course") == "dac", 1).otherwise(0)).cast("bigint").alias("dac_students"),
        F.sum(F.when(F.col("course") == "dbda", 1).otherwise(0)).cast("bigint").alias("dbda_students"),
    )
    ranked = g.orderBy(F.col("students").desc(), F.col("company_key").asc()).limit(top)
    # Only `top` rows remain, so a global window over them is cheap.
    w = Window.orderBy(F.col("students").desc(), F.col("company_key").asc())
    return ranked.select(
        F.row_number().over(w).alias("rank"), "company_key", "students", "dac_students", "dbda_students"
    )


def grade_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned project grades per course, with each grade's share of the course."""
    parts = []
    for c in COURSES:
        grade_col = "Project_Grade" if c == "dac" else "project_grade"
        cur = current_records(spark, base, c, [grade_col])
        parts.append(cur.select("course", F.upper(F.trim(cat.clean_grade(F.col(grade_col)))).alias("grade")))
    s = parts[0].unionByName(parts[1])
    g = s.groupBy("course", "grade").agg(F.count(F.lit(1)).alias("students"))
    return g.withColumn("share", F.col("students") / F.sum("students").over(Window.partitionBy("course")))


def age_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Students per course and whole age at course year, by each course's age rule."""
    s = current_students(spark, base, [F.col("Age").cast("double").alias("Age")], AS_OF)
    s = s.withColumn("age", F.col("Age").try_cast("bigint"))
    return s.groupBy("course", "age").agg(F.count(F.lit(1)).alias("students"))


def _rank_positions(df: DataFrame, group: list[str], rank: str) -> DataFrame:
    """Per group: for each distinct rank, how many rows rank strictly better, and the group size."""
    hist = df.groupBy(*group, rank).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(rank).rowsBetween(Window.unboundedPreceding, -1)
    return hist.select(
        *group, rank,
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("below"),
        F.sum("__n").over(Window.partitionBy(*group)).alias("group_size"),
    )


def rank_percentile_within_year(spark: SparkSession, base: str) -> DataFrame:
    """Each student's entrance-test rank as a percentile within course and batch year."""
    s = current_students(spark, base, ["CCATrank", "year"], AS_OF).select(
        "course", "PRN", batch_year(F.col("year")).alias("batch_year"), "CCATrank"
    )
    s = s.where(F.col("CCATrank").isNotNull() & F.col("batch_year").isNotNull())
    pos = _rank_positions(s, ["course", "batch_year"], "CCATrank")
    j = s.join(pos, ["course", "batch_year", "CCATrank"])
    pct = F.when(F.col("group_size") == 1, F.lit(0.0)).otherwise(F.col("below") / (F.col("group_size") - 1))
    return j.select("course", "PRN", "batch_year", "CCATrank", pct.alias("percentile"))


def top_ranked_per_branch(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The best entrance-test ranks per course and cleaned branch, ties kept."""
    s = current_students(spark, base, ["branch_cleaned", "CCATrank"], AS_OF).where(F.col("CCATrank").isNotNull())
    pos = _rank_positions(s, ["course", "branch_cleaned"], "CCATrank").where(F.col("below") < top)
    j = s.join(pos, ["course", "branch_cleaned", "CCATrank"])
    return j.select(
        "course", "branch_cleaned", "PRN", "CCATrank", (F.col("below") + 1).cast("int").alias("position")
    )


UNION_COLUMNS = (
    "upload_id", "line_no", "PRN", "Name", "dob", "year", "CCATrank", "Percentage", "tenth_percentage",
    "grad_percentage", "Higher_Edu_Percent", "pre_ccat", "Company_Name", "Is_Placed", "branch_cleaned",
)


def union_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Both courses' cleaned lines in one table with a shared schema."""
    def build(s, b, c):
        return cleaned_lines(s, b, c, AS_OF).select(
            "course", *UNION_COLUMNS, F.col("Age").cast("double").alias("Age")
        )
    return _both(spark, base, build)


def exact_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines delivered more than once, and whether all copies agree."""
    def build(s, b, c):
        df = read_records(s, b, c)
        rest = F.struct(*[F.col(f"`{x}`") for x in df.columns if x not in ("upload_id", "line_no")])
        g = df.groupBy("upload_id", "line_no").agg(
            F.count(F.lit(1)).alias("copies"), F.min(rest).alias("lo"), F.max(rest).alias("hi")
        )
        return with_course(
            g.where(F.col("copies") > 1).select(
                "upload_id", "line_no", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")
            ),
            c,
        )
    return _both(spark, base, build)


def unmatched_branch_values(spark: SparkSession, base: str) -> DataFrame:
    """Branch or degree texts that fall to the default branch label, with counts."""
    def build(s, b, c):
        df = read_records(s, b, c)
        text = cat.fallback_text(F.col("branch"), F.col("grad_degree"))
        labelled = df.select(text.alias("text"), cat.classify_text(text).alias("label"))
        return with_course(
            labelled.where(F.col("label") == cat.BRANCH_DEFAULT).groupBy("text").agg(F.count(F.lit(1)).alias("rows")),
            c,
        )
    return _both(spark, base, build)


def _with_raw_copies(df: DataFrame, names: list[str]) -> tuple[DataFrame, dict[str, str]]:
    """Add copies of raw columns under neutral names that no cleaning rule touches."""
    alias = {n: f"__raw{i}" for i, n in enumerate(names)}
    return df.withColumns({alias[n]: F.col(f"`{n}`") for n in names}), alias


CHECKED_PERCENTAGES = ("Percentage", "pg_percentage", "tenth_percentage", "grad_percentage", "Higher_Edu_Percent")


def out_of_range_percentages(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned percentages below 0 or above 100, with the raw text."""
    def build(s, b, c):
        raw_names = [n for n in CHECKED_PERCENTAGES if n != "Higher_Edu_Percent"]
        df, alias = _with_raw_copies(read_records(s, b, c), raw_names)
        cleaned = clean(df, PROFILES[c], AS_OF)
        items = F.array(*[
            F.struct(
                F.lit(n).alias("column_name"),
                F.col(n).alias("value"),
                (F.col(alias[n]) if n in alias else F.lit(None).cast("string")).alias("raw"),
            )
            for n in CHECKED_PERCENTAGES
        ])
        flagged = (
            cleaned.select("upload_id", "line_no", F.explode(items).alias("i"))
            .select("upload_id", "line_no", "i.*")
            .where((F.col("value") < 0) | (F.col("value") > 100))
            .dropDuplicates(["upload_id", "line_no", "column_name"])
        )
        return with_course(flagged, c)
    return _both(spark, base, build)


def column_null_profile(spark: SparkSession, base: str) -> DataFrame:
    """NULLs per output column before and after cleaning, per course, in one pass."""
    def build(s, b, c):
        raw = read_records(s, b, c)
        df, alias = _with_raw_copies(raw, raw.columns)
        cleaned = clean(df, PROFILES[c], AS_OF)
        outputs = [n for n in cleaned.columns if not n.startswith("__raw")]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, n in enumerate(outputs):
            aggs.append(F.count_if(F.col(f"`{n}`").isNull()).alias(f"a{i}"))
            if n in alias:
                aggs.append(F.count_if(F.col(alias[n]).isNull()).alias(f"b{i}"))
        one = cleaned.agg(*aggs)
        items = F.array(*[
            F.struct(
                F.lit(n).alias("column_name"),
                (F.col(f"b{i}") if n in alias else F.lit(None).cast("bigint")).alias("null_before"),
                F.col(f"a{i}").alias("null_after"),
            )
            for i, n in enumerate(outputs)
        ])
        return one.select(F.lit(c).alias("course"), "rows", F.explode(items).alias("i")).select(
            "course", "i.column_name", "rows", "i.null_before", "i.null_after"
        )
    return _both(spark, base, build)


def _parsed_texts(counts: DataFrame, outs: dict[str, str]) -> DataFrame:
    """Distinct birth-date texts (``raw``, ``rows``) with each course's parse as a column.

    ``outs`` maps a course to the name of its parse column.  The parses are
    read back through a grouping on the texts: they are already distinct and
    partitioned by ``raw``, so this adds no shuffle, and it keeps the
    optimizer from moving a test of the parsed value below the parse, which
    would inline the whole parse into the test once per use of the text.
    """
    parsed = counts
    for course, out in outs.items():
        parsed = with_dob(parsed, course, "raw", out, AS_OF)
    return parsed.groupBy("raw", "rows").agg(*[F.max(out).alias(out) for out in outs.values()])


def dob_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Birth-date texts the course's date rules cannot parse, with line counts.

    Each distinct text is parsed once, after counting, so repeated texts
    cost one parse however often they occur.
    """
    def build(s, b, c):
        counts = (
            read_records(s, b, c).where(F.col("dob").isNotNull())
            .groupBy(F.col("dob").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        )
        parsed = _parsed_texts(counts, {c: "parsed"})
        return with_course(parsed.where(F.col("parsed").isNull()).select("raw", "rows"), c)
    return _both(spark, base, build)


def profile_date_disagreement(spark: SparkSession, base: str) -> DataFrame:
    """Birth-date texts that the dac and dbda rules read differently."""
    texts = [read_records(spark, base, c).select(F.col("dob").alias("raw")) for c in COURSES]
    counts = (
        texts[0].unionByName(texts[1]).where(F.col("raw").isNotNull())
        .groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    )
    both = _parsed_texts(counts, {"dac": "dac_date", "dbda": "dbda_date"})
    both = both.select("raw", "dac_date", "dbda_date", "rows")
    return both.where(~F.col("dac_date").eqNullSafe(F.col("dbda_date")))

