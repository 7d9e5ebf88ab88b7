"""The cleaning pipelines on one made-up line each, every column in order; the operators they share; the schema report."""

from __future__ import annotations

import datetime as dt

from scrubline.operators import columns
from scrubline.operators.pipelines import clean_dac, clean_dbda


def _line(spark, fields):
    return spark.createDataFrame([tuple(fields.values())], ", ".join(f"`{c}` string" for c in fields))


DAC_LINE = {
    "PRN": " 210000000001", "Name": "Ann Lee ", "Lab_Batch": "B7", "OOP_Theory": "33.7", "OOP_Lab": " 25 ", "OOP_Total": "AB",
    "DBMS_Theory": "-3.9", "DBMS_Lab": None, "DBMS_Total": "007", "WebTech_Theory": "1e2", "WebTech_Lab": ".5", "WebTech_Total": "99999999999",
    "OS_Theory": "40", "OS_Total": "41", "DSA_Theory": "1", "DSA_Lab": "2", "DSA_Total": "3", "Total": "400", "Percentage": "61.5",
    "pg_percentage": "0.7", "CCATrank": "A-120, B-3010", "dob": "03/05/1997", "tenth_percentage": "8.5", "twelfth_percentage": "80",
    "diploma_percentage": "70", "grad_percentage": "6.6 CGPA", "grad_degree": "B.E. Mechanical", "branch": "other", "pre_ccat": " YES ",
    "Company_Name": " Fail", "year": "2021.0", "Project_Grade": "FAILED", "apti_grade": "A",
}
DAC_CLEANED = {
    "PRN": " 210000000001", "Name": "Ann Lee ", "Lab_Batch": "B7", "OOP_Theory": 33, "OOP_Lab": 25, "OOP_Total": None,
    "DBMS_Theory": -3, "DBMS_Lab": None, "DBMS_Total": 7, "WebTech_Theory": None, "WebTech_Lab": 0, "WebTech_Total": None,
    "OS_Theory": 40, "OS_Total": 41, "DSA_Theory": 1, "DSA_Lab": 2, "DSA_Total": 3, "Total": 400, "Percentage": 61.5,
    "pg_percentage": 70.0, "CCATrank": 120, "dob": dt.date(1997, 3, 5), "tenth_percentage": 80.75, "grad_percentage": 62.7,
    "pre_ccat": "yes", "Company_Name": " Fail", "year": "2021.0", "Project_Grade": "F", "apti_grade": "F",
    "Higher_Edu_Percent": 75.0, "Is_Placed": "No", "Age": 24.0, "branch_cleaned": "Mechanical",
}
DBDA_LINE = {
    "PRN": "210000000001", "Name": "Bo", "Lab_Batch": "7", "Stats_Theory": "1", "StatsLab": "2", "Stats_Total": "3", "Python_Theory": "4",
    "PythonLab": "5", "Python_Total": "6", "BigData_Theory": "7", "BigDataLab": "8", "BigData_Total": "9", "ML_Theory": "10", "ML_Total": "x",
    "Total": "12", "Percentage": "72%", "pg_percentage": "0.7", "CCATrank": "Rank 455", "dob": "2nd  June 1998", "tenth_percentage": "1",
    "twelfth_percentage": "20", "diploma_percentage": "0", "grad_percentage": "10", "grad_degree": "BE", "branch": "Civil", "pre_ccat": "y",
    "Company_Name": "Acme", "year": "2021-09", "projectgrade": "Lab fail", "aptigrade": "A",
}
DBDA_CLEANED = {
    "PRN": "210000000001", "Name": "Bo", "Lab_Batch": 7, "Stats_Theory": 1, "StatsLab": 2, "Stats_Total": 3, "Python_Theory": 4,
    "PythonLab": 5, "Python_Total": 6, "BigData_Theory": 7, "BigDataLab": 8, "BigData_Total": 9, "ML_Theory": 10, "ML_Total": None,
    "Total": 12, "Percentage": None, "pg_percentage": 0.7, "CCATrank": 455, "dob": dt.date(1998, 6, 2), "tenth_percentage": 100.0,
    "grad_percentage": 95.0, "grad_degree": "BE", "branch": "Civil", "pre_ccat": "no", "Company_Name": "Acme", "year": "2021-09",
    "project_grade": None, "apti_grade": None, "Higher_Edu_Percent": 95.0, "Is_Placed": "Yes", "branch_cleaned": "Civil", "Age": 23,
}


def test_clean_dac_gives_every_column_in_order(spark):
    assert list(clean_dac(_line(spark, DAC_LINE), "2025-01-15").first().asDict().items()) == list(DAC_CLEANED.items())


def test_clean_dbda_gives_every_column_in_order(spark):
    assert list(clean_dbda(_line(spark, DBDA_LINE)).first().asDict().items()) == list(DBDA_CLEANED.items())


def test_clean_accepts_the_older_names_of_two_columns(spark):
    older = {"tenth_percentage": "10th_percentage", "twelfth_percentage": "12th_percentage"}
    line = _line(spark, {older.get(c, c): v for c, v in DAC_LINE.items()})
    assert clean_dac(line, "2025-01-15").first().asDict() == DAC_CLEANED


def test_integers_are_chosen_by_name(spark):
    df = _line(spark, {"x_Lab": "1.5", "Lab_x": "2", "StatsLab": "3", "Total": "5"})
    assert columns.cast_int_by_name(df, ["_Lab"], ["Total"]).first().asDict() == {"x_Lab": 1, "Lab_x": "2", "StatsLab": "3", "Total": 5}
    assert columns.cast_int_by_name(df, ["Lab"]).first().asDict() == {"x_Lab": 1, "Lab_x": 2, "StatsLab": 3, "Total": "5"}


def test_dropped_columns_match_exactly_and_may_be_absent(spark):
    df = _line(spark, {"branch": "1", "branch_2": "2", "year": "3"})
    assert columns.drop_columns(df, ["branch", "Year", "gpa_scale"]).first().asDict() == {"branch_2": "2", "year": "3"}


def test_aptitude_grade_is_the_project_grade(spark):
    df = _line(spark, {"apti_grade": "A", "grade": "Failed", "other": "x"})
    assert columns.aptitude_grade(df, "grade").first().asDict() == {"apti_grade": "F", "grade": "Failed", "other": "x"}
    assert list(columns.aptitude_grade(df.drop("apti_grade"), "grade").first()) == ["Failed", "x", "F"]


def test_many_marks_add_little_to_the_generated_method(spark):
    code = clean_dac(_line(spark, DAC_LINE))._jdf.queryExecution().debug().codegenToSeq()
    assert max(code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())) < 16_000
