"""Per-field cleaning reports over whole record tables.

Each function takes a session and the folder of the input tables and
returns, for every record line (repeats included), the key columns, the
raw text where useful and the cleaned value.  All are narrow projections
over the Parquet scan: Spark reads only the columns used and runs one
stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import categories as cat
from scrubline.functions import dates
from scrubline.functions import numbers as num
from scrubline.operators import columns as ops
from scrubline.operators.pipelines import DAC, DBDA, with_dob
from scrubline.sources.tables import read_records

AS_OF = dates.DEFAULT_AS_OF
KEYS = ("upload_id", "line_no")


def _dac(spark: SparkSession, base: str) -> DataFrame:
    return read_records(spark, base, "dac")


def _dbda(spark: SparkSession, base: str) -> DataFrame:
    return read_records(spark, base, "dbda")


def _with_raw(df: DataFrame, source: str, out: str, expr, raw: str = "raw") -> DataFrame:
    return df.select(*KEYS, F.col(source).alias(raw), expr.alias(out))


def yes_no_flag(spark: SparkSession, base: str) -> DataFrame:
    """Preparatory-course answer reduced to yes or no."""
    return _with_raw(_dac(spark, base), "pre_ccat", "pre_ccat", cat.yes_no_flag(F.col("pre_ccat")))


def placement_flag(spark: SparkSession, base: str) -> DataFrame:
    """Whether a student is placed, from the company or status field."""
    return _dac(spark, base).select(
        *KEYS, "Company_Name", cat.placement_flag(F.col("Company_Name")).alias("Is_Placed")
    )


def classify_branch(spark: SparkSession, base: str) -> DataFrame:
    """Branch text labelled by the ordered branch rules."""
    return _dac(spark, base).select(*KEYS, "branch", cat.classify_text(F.col("branch")).alias("label"))


def classify_with_fallback(spark: SparkSession, base: str) -> DataFrame:
    """Branch label, falling back to the degree when the branch is missing or other."""
    return _dac(spark, base).select(
        *KEYS, "branch", "grad_degree",
        cat.classify_with_fallback(F.col("branch"), F.col("grad_degree")).alias("branch_cleaned"),
    )


def clean_grade(spark: SparkSession, base: str) -> DataFrame:
    """Project grade with absences as NULL and failures as F."""
    return _with_raw(_dac(spark, base), "Project_Grade", "grade", cat.clean_grade(F.col("Project_Grade")))


def aptitude_grade(spark: SparkSession, base: str) -> DataFrame:
    """Aptitude grade set from the cleaned project grade, as the cleaning job does."""
    df = _dac(spark, base).select(*KEYS, "Project_Grade", F.col("apti_grade").alias("aptigrade_raw"))
    return ops.aptitude_grade(df, "Project_Grade")


def extract_rank(spark: SparkSession, base: str) -> DataFrame:
    """Entrance-test rank as the first run of digits."""
    return _with_raw(_dac(spark, base), "CCATrank", "CCATrank", num.extract_rank(F.col("CCATrank")), "CCATrank_raw")


def extract_number(spark: SparkSession, base: str) -> DataFrame:
    """First unsigned decimal of the graduation score."""
    return _with_raw(_dac(spark, base), "grad_percentage", "x", num.extract_number(F.col("grad_percentage")))


def percent_exclusive(spark: SparkSession, base: str) -> DataFrame:
    """Graduation score normalised the dac way."""
    return _with_raw(_dac(spark, base), "grad_percentage", "pct", num.percent_exclusive(F.col("grad_percentage")))


def percent_inclusive(spark: SparkSession, base: str) -> DataFrame:
    """Graduation score normalised the dbda way."""
    return _with_raw(_dbda(spark, base), "grad_percentage", "pct", num.percent_inclusive(F.col("grad_percentage")))


def percent_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """Graduation score normalised by the unit written in its text."""
    return _with_raw(_dbda(spark, base), "grad_percentage", "pct", num.percent_by_unit(F.col("grad_percentage")))


def _merge(df: DataFrame, rescale) -> DataFrame:
    return df.select(
        *KEYS,
        num.merge_scores(F.col("twelfth_percentage"), F.col("diploma_percentage"), rescale).alias("Higher_Edu_Percent"),
    )


def merge_scores_dac(spark: SparkSession, base: str) -> DataFrame:
    """12th and diploma scores merged into one higher-education percentage (dac rule)."""
    return _merge(_dac(spark, base), num.percent_exclusive)


def merge_scores_dbda(spark: SparkSession, base: str) -> DataFrame:
    """12th and diploma scores merged into one higher-education percentage (dbda rule)."""
    return _merge(_dbda(spark, base), num.percent_inclusive)


def cast_double(spark: SparkSession, base: str) -> DataFrame:
    """Course percentages typed as doubles without text extraction."""
    df = _dac(spark, base).select(*KEYS, "Percentage", "pg_percentage")
    return ops.cast_double(df, ["Percentage", "pg_percentage"])


def _cast_ints(df: DataFrame, contains, equals=()) -> DataFrame:
    names = ops.matching_columns(df, contains, equals)
    return ops.cast_int_by_name(df.select(*KEYS, *names), contains, equals)


def cast_int_by_name_dac(spark: SparkSession, base: str) -> DataFrame:
    """dac mark columns, chosen by name pattern, typed as integers."""
    return _cast_ints(_dac(spark, base), DAC.int_contains, DAC.int_equals)


def cast_int_by_name_dbda(spark: SparkSession, base: str) -> DataFrame:
    """dbda mark columns, chosen by the wider name pattern, typed as integers."""
    return _cast_ints(_dbda(spark, base), DBDA.int_contains, DBDA.int_equals)


def drop_merged_columns(spark: SparkSession, base: str) -> DataFrame:
    """The dac table without the merged and classified inputs."""
    return ops.drop_columns(
        _dac(spark, base), ["twelfth_percentage", "diploma_percentage", "branch", "grad_degree", "gpa_scale"]
    )


def _dob(df: DataFrame, out: str, expr) -> DataFrame:
    return df.select(*KEYS, F.col("dob").alias("raw"), expr.alias(out))


def _parsed_dob(df: DataFrame, course: str, out: str = "dob", free_text: bool = True) -> DataFrame:
    staged = df.select(*KEYS, F.col("dob").alias("raw"))
    return with_dob(staged, course, "raw", out, AS_OF, free_text)


def patch_dob_values(spark: SparkSession, base: str) -> DataFrame:
    """Two known misspelt birth dates fixed by whole-value replacement."""
    return _dob(_dac(spark, base), "dob", dates.patch_values(F.col("dob")))


def parse_date_flexible(spark: SparkSession, base: str) -> DataFrame:
    """dac birth dates parsed month first when ambiguous."""
    return _parsed_dob(_dac(spark, base), "dac", free_text=False)


def parse_date_free_text(spark: SparkSession, base: str) -> DataFrame:
    """dac birth dates, with free-text shapes parsed where the flexible parse fails."""
    return _parsed_dob(_dac(spark, base), "dac")


def fix_month_typos(spark: SparkSession, base: str) -> DataFrame:
    """dbda birth-date text, trimmed, lower-cased, month misspellings corrected."""
    return _dob(_dbda(spark, base), "text", dates.fix_month_typos(F.col("dob")))


def strip_ordinals(spark: SparkSession, base: str) -> DataFrame:
    """dbda birth-date text after removing ordinal suffixes."""
    return _dob(_dbda(spark, base), "text", dates.strip_ordinals(dates.fix_month_typos(F.col("dob"))))


def unify_delimiters(spark: SparkSession, base: str) -> DataFrame:
    """dbda birth-date text with slashes and dots turned into dashes."""
    t = dates.unify_delimiters(dates.strip_ordinals(dates.fix_month_typos(F.col("dob"))))
    return _dob(_dbda(spark, base), "text", t)


def abbreviate_months(spark: SparkSession, base: str) -> DataFrame:
    """dbda birth-date text with month names abbreviated."""
    return _dob(_dbda(spark, base), "text", dates.normalise_dob_text(F.col("dob")))


def parse_date_formats(spark: SparkSession, base: str) -> DataFrame:
    """dbda birth-date text parsed with the ordered day-first formats."""
    staged = _dob(_dbda(spark, base), "parsed", dates.normalise_dob_text(F.col("dob")))
    return staged.withColumn("parsed", dates.parse_date_formats(F.col("parsed")))


def fix_century(spark: SparkSession, base: str) -> DataFrame:
    """dbda birth dates before 1930 moved forward a century."""
    return _parsed_dob(_dbda(spark, base), "dbda")


def clean_date(spark: SparkSession, base: str) -> DataFrame:
    """The whole dbda birth-date repair."""
    return _parsed_dob(_dbda(spark, base), "dbda")


def iso_to_date(spark: SparkSession, base: str) -> DataFrame:
    """ISO date text typed as a date."""
    return _dob(_dac(spark, base), "dob", dates.iso_to_date(F.col("dob")))


def age_from_number(spark: SparkSession, base: str) -> DataFrame:
    """dac age: the year field as a number minus the birth year."""
    df = with_dob(_dac(spark, base).select(*KEYS, "year", "dob"), "dac", "dob", "dob", AS_OF)
    return df.withColumn("Age", dates.age_from_number(F.col("year"), F.col("dob")))


def age_from_date(spark: SparkSession, base: str) -> DataFrame:
    """dbda age: the year field as a date, its year minus the birth year."""
    df = with_dob(_dbda(spark, base).select(*KEYS, "year", "dob"), "dbda", "dob", "dob")
    return df.withColumn("Age", dates.age_from_date(F.col("year"), F.col("dob")))
