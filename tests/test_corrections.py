"""Corrected rules: expected values for made-up records, and agreement with the whole cleaning job."""

from __future__ import annotations

import pytest

from helpers import spark_rows
from pyspark.sql import functions as F

from scrubline.operators.pipelines import DAC, PROFILES, clean
from scrubline.operators.students import current_records
from scrubline.plans import corrections


def test_changed_values(spark):
    rows = [
        ("dac", " Not Placed ", "Architecture", "BE", "A", "B"), ("dac", "-", "IT", None, "A", None), ("dac", "Acme", "B.E.(I.T)", "x", "fail", "Absent"),
        ("dac", None, "other", "Digital Electronics", "A", "B"), ("dac", "opted out of campus", "i-t", None, None, "failed"),
    ]
    table = spark.createDataFrame(rows, "course string, Company_Name string, branch string, grad_degree string, Project_Grade string, apti_grade string")
    found = {tuple(r)[1:] for r in corrections.changed_values(table, DAC, corrections.corrected(DAC)).collect()}
    assert found == {
        ("Is_Placed", "Yes", "No", 3), ("Is_Placed", "Yes", "Yes", 1), ("Is_Placed", "No", "No", 1),
        ("branch_cleaned", "Computer", "BE", 2), ("branch_cleaned", "Computer", "Computer", 2),
        ("branch_cleaned", "Computer", "Electronics and Telecommunication", 1),
        ("apti_grade", "A", "B", 2), ("apti_grade", "A", None, 1), ("apti_grade", "F", None, 1), ("apti_grade", None, "F", 1),
    }


@pytest.mark.parametrize("course", ["dac", "dbda"])
def test_values_are_those_of_the_cleaning_job(spark, sf0001, course):
    students = current_records(spark, sf0001, course)
    found = corrections.rule_correction_impact(spark, sf0001).where(F.col("course") == course)
    for profile, side in ((PROFILES[course], "old_value"), (corrections.corrected(PROFILES[course]), "new_value")):
        cleaned = clean(students, profile)
        for column in ("Is_Placed", "branch_cleaned", "apti_grade"):
            want = cleaned.groupBy(column).count()
            got = found.where(F.col("column_name") == column).groupBy(side).agg(F.sum("students"))
            assert spark_rows(got) == spark_rows(want)
