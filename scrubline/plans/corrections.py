"""What correcting the cleaning rules would change, before anyone adopts it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions.categories import BRANCH_RULES, NOT_PLACED, classify_with_fallback, clean_grade, placement_flag
from scrubline.operators.pipelines import PROFILES, Profile
from scrubline.operators.students import current_records
from scrubline.sources.tables import COURSES

#: Further statuses that mean "not placed".
MORE_NOT_PLACED = ("opted out of campus", "not placed", "awaiting result", "-")
#: The first branch rule with "it" and "i.t" as words of their own, so that "architecture" is no computer branch.
COMPUTER_RULE = (r"computer|information technology|(?<![\p{L}\p{N}])(?:it|i\.t)(?![\p{L}\p{N}])", "Computer")


def corrected(profile: Profile) -> Profile:
    """A course's rules without their known mistakes; ``pipelines.clean`` takes it like any other profile."""
    return replace(
        profile, not_placed=NOT_PLACED + MORE_NOT_PLACED, branch_rules=(COMPUTER_RULE, *BRANCH_RULES[1:]), aptitude_source="apti_grade",
    )


def _labels(profile: Profile) -> dict[str, Column]:
    return {
        "Is_Placed": placement_flag(F.col("Company_Name"), profile.not_placed),
        "branch_cleaned": classify_with_fallback(F.col("branch"), F.col("grad_degree"), profile.branch_rules),
        "apti_grade": clean_grade(F.col(profile.aptitude_source or profile.grade_column)),
    }


def changed_values(students: DataFrame, old: Profile, new: Profile) -> DataFrame:
    """How many raw student records get which value under the old and the new rules, per derived column."""
    before, after = _labels(old), _labels(new)
    values = F.array(*[
        F.struct(F.lit(c).alias("column_name"), before[c].alias("old_value"), after[c].alias("new_value")) for c in before
    ])
    return students.select("course", F.inline(values)).groupBy("course", "column_name", "old_value", "new_value").agg(
        F.count(F.lit(1)).alias("students")
    )


def rule_correction_impact(spark: SparkSession, base: str) -> DataFrame:
    """Current students of both courses by their placement, branch and aptitude grade before and after correction."""
    parts = []
    for course in COURSES:
        profile = PROFILES[course]
        columns = ["Company_Name", "branch", "grad_degree", "apti_grade", profile.grade_column]
        parts.append(changed_values(current_records(spark, base, course, columns), profile, corrected(profile)))
    return parts[0].unionByName(parts[1])
