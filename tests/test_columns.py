"""Cleaning functions on small made-up values, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scrubline.functions import categories as cat
from scrubline.functions import dates
from scrubline.functions import numbers as num
from scrubline.functions import text

D = dt.date


def apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_yes_no_flag(spark):
    got = apply(spark, ["yes", " YES ", "Yes", None, "y", "Y", "true", "\tyes"], cat.yes_no_flag)
    assert got == ["yes", "yes", "yes", "no", "no", "no", "no", "no"]


def test_placement_flag(spark):
    vals = [None, "Fail", " failed ", "30 CALLS DONE", "opted out for placement", "out of placements",
            "opted out of campus", "Not placed", "-", " ", "Kestrelon Softech"]
    got = apply(spark, vals, cat.placement_flag)
    assert got == ["No"] * 6 + ["Yes"] * 5


@pytest.mark.parametrize("text,label", [
    ("Computer Engg", "Computer"), ("Chemistry", "Computer"), ("Statistics", "Computer"),
    ("Architecture", "Computer"), ("Digital Electronics", "Computer"), ("CSE", "BE"), ("B.Sc", "BE"),
    ("Mechanical", "Mechanical"), ("E&TC", "Electronics and Telecommunication"), ("Civil", "Civil"),
    ("Maths", "Mathematics"), ("Physics", "Physics"), ("Chem Engg", "Chemical"),
    ("Instrumentation", "Instrumentation"), ("Electrical", "Electrical"), ("BSc", "BSc"), (None, "BE"),
])
def test_classify_branch(spark, text, label):
    assert apply(spark, [text], cat.classify_text) == [label]


def test_classify_with_fallback(spark):
    df = spark.createDataFrame(
        [(None, "B.E. Mechanical"), ("other", "Civil"), ("Other ", "Civil"), ("OTHER", None), ("Civil", "Mech")],
        "b string, g string",
    )
    got = [r[0] for r in df.select(cat.classify_with_fallback(F.col("b"), F.col("g"))).collect()]
    assert got == ["Mechanical", "Civil", "BE", "BE", "Civil"]


def test_clean_grade(spark):
    got = apply(spark, ["Absent", "AB", "Lab fail", "Fail", "FAILED", "A+", "b", " a", None], cat.clean_grade)
    assert got == [None, None, None, "F", "F", "A+", "b", " a", None]


def test_to_int_lenient(spark):
    got = apply(spark, ["33.7", "-3.9", "007", ".5", " 12 ", "AB", "1e2", "1,234", "", None, "99999999999"],
                num.to_int_lenient)
    assert got == [33, -3, 7, 0, 12, None, None, None, None, None, None]


def test_to_double_plain(spark):
    got = apply(spark, ["71.25", " 7.5 ", "0.8", "-5", "1e2", "72%", "NA", "72,5", "withheld", " ", None],
                num.to_double_plain)
    assert got == [71.25, 7.5, 0.8, -5.0, 100.0, None, None, None, None, None, None]


def test_extract_rank(spark):
    got = apply(spark, ["A-120, B-300", "Rank 455", "-3.9", "1e2", "007", "not appeared", None, "99999999999"],
                num.extract_rank)
    assert got == [120, 455, 3, 1, 7, None, None, None]


def test_extract_number(spark):
    got = apply(spark, [".95", "72,5", "450/600", "-5", "6.6 CGPA", "68% (7.40 CGPA)", "NA", None],
                num.extract_number)
    assert got == [0.95, 72.0, 450.0, 5.0, 6.6, 68.0, None, None]


def test_percent_exclusive(spark):
    got = apply(spark, ["1", "8.5", "8%", "0.05", "0", "10", "450", "64.085", None], num.percent_exclusive)
    assert got == [9.5, 80.75, 76.0, 5.0, 0.0, 10.0, 450.0, 64.09, None]


def test_percent_inclusive(spark):
    got = apply(spark, ["1", "10", "8%", "6.6 CGPA", "0", "64.085", "450"], num.percent_inclusive)
    assert got == [100.0, 95.0, 76.0, 62.7, 0.0, 64.09, 450.0]


def test_percent_by_unit(spark):
    got = apply(spark, ["68% (7.40 CGPA)", "8%", "6.6cgpa", "8.5", "6.6 CGPA"], num.percent_by_unit)
    assert got == [70.3, 8.0, 62.7, 80.75, 62.7]


@pytest.mark.parametrize("rescale,a,b,want", [
    (num.percent_exclusive, "16", "0", 76.0), (num.percent_exclusive, "20", "0", 10.0),
    (num.percent_exclusive, "1", None, 90.25), (num.percent_exclusive, "80", "70", 75.0),
    (num.percent_inclusive, "16", "0", 76.0), (num.percent_inclusive, "20", "0", 95.0),
    (num.percent_inclusive, "1", None, 100.0), (num.percent_inclusive, "80", "70", 75.0),
    (num.percent_exclusive, None, None, None),
])
def test_merge_scores(spark, rescale, a, b, want):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(num.merge_scores(F.col("a"), F.col("b"), rescale)).first()[0] == want


def test_patch_values(spark):
    got = apply(spark, ["14 januray 1997", "6 jully 1997", "14 Januray 1997", " 6 jully 1997", None],
                dates.patch_values)
    assert got == ["14 January 1997", "6 July 1997", "14 Januray 1997", " 6 jully 1997", None]


@pytest.mark.parametrize("text,want", [
    ("05/03/1997", D(1997, 5, 3)), ("5-Mar-70", D(2070, 3, 5)), ("March 5, 1997", D(1997, 3, 5)),
    ("25/03/1997", D(1997, 3, 25)), ("1997-03-05", D(1997, 3, 5)), ("1997-03-05 10:30:00", D(1997, 3, 5)),
    ("2nd  June 1998", D(1998, 6, 2)), ("5 Sept 1997", D(1997, 9, 5)), ("31-02-1997", None),
    ("unknown", None), ("?", None), (None, None), ("14 januray 1997", D(1997, 1, 14)),
])
def test_parse_date_flexible(spark, text, want):
    got = apply(spark, [text], lambda c: dates.parse_date_flexible(dates.patch_values(c), "2025-01-15"))
    assert got == [want]


@pytest.mark.parametrize("text,want", [
    ("19970305", D(1997, 3, 5)), ("Wednesday, 5th of March 1997", D(1997, 3, 5)),
    ("March 1997", D(1997, 3, 15)), ("1997", D(1997, 1, 15)), ("05/03/1997", D(1997, 5, 3)),
    ("19970231", None), ("junk", None),
])
def test_parse_date_free_text(spark, text, want):
    assert apply(spark, [text], lambda c: dates.parse_dac_dob(c, "2025-01-15")) == [want]


def test_dbda_text_steps(spark):
    assert apply(spark, [" 21ST/Agust/1996 ", "julyy", "21stagust"], dates.fix_month_typos) == [
        "21st/august/1996", "julyy", "21stagust"]
    assert apply(spark, ["21st august 1996", "2nd  june", "first"], dates.strip_ordinals) == [
        "21 august 1996", "2  june", "first"]
    assert apply(spark, ["21/august/1996", "25.03.1997"], dates.unify_delimiters) == [
        "21-august-1996", "25-03-1997"]
    assert apply(spark, ["21-august-1996", "5 julyy 1997"], dates.abbreviate_months) == [
        "21-Aug-1996", "5 July 1997"]


@pytest.mark.parametrize("text,want", [
    ("05/03/1997", D(1997, 3, 5)), ("5 3 1997", D(1997, 3, 5)), ("03/25/1997", None),
    ("5-Mar-70", D(1970, 3, 5)), ("01-01-1925", D(2025, 1, 1)), (" 21ST/Agust/1996 ", D(1996, 8, 21)),
    ("5 julyy 1997", D(1997, 7, 5)), ("5 Sept 1997", None), ("March 5, 1997", None),
    ("1997-03-05 00:00:00", None), ("29-02-1996", D(1996, 2, 29)), ("29-02-1900", None), (None, None),
])
def test_clean_date(spark, text, want):
    assert apply(spark, [text], dates.clean_date) == [want]


def test_iso_to_date(spark):
    got = apply(spark, ["1997-03-05", " 1997-03-05", "1997-3-5", "1997/03/05", "1997-02-30", "1997-03-05 00:00"],
                dates.iso_to_date)
    assert got == [D(1997, 3, 5), None, None, None, None, None]


def test_age_rules(spark):
    df = spark.createDataFrame([("2021",), ("2021.0",), ("2021-09",), ("21",), ("2021-22",), (None,)], "y string")
    born = F.lit(D(1997, 6, 1))
    got = [tuple(r) for r in df.select(dates.age_from_number(F.col("y"), born),
                                        dates.age_from_date(F.col("y"), born)).collect()]
    assert got == [(24.0, 24), (24.0, None), (None, 24), (-1976.0, None), (None, None), (None, None)]


def test_exact_patterns_refuse_a_final_newline(spark):
    df = spark.createDataFrame([("123456789012", "1997-03-05"), ("123456789012\n", "1997-03-05\n")], "prn string, dob string")
    rows = df.select(text.is_valid_prn(F.col("prn")).alias("ok"), dates.iso_to_date(F.col("dob")).isNotNull().alias("date")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]
