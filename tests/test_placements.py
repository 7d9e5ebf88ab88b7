"""Offers matched to students, conflicts, history, correlations and releases, on made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from scrubline.plans import correlations, history, jobs, placements, releases

A, B, C = "210000000001", "210000000002", "210000000003"


def test_offers_find_students_by_the_most_certain_way(spark):
    lines = spark.createDataFrame([
        (A, "Ann  Lee", "Acme"), (f" {A}", "Ann Roy", None), (B, "ann lee ", "Bolt"), (C, "Cy", ""), ("awaited", "Di", "Acme"), (C, None, None),
    ], "PRN string, Name string, Company_Name string")
    offers = spark.createDataFrame([
        (f" {A}.0", "ANN LEE", "Bolt", "6"), (f" {A}.0", "ANN LEE", "Bolt", "6"), ("awaited", "Ann Lee", "ACME", "6"), ("?", "Ann Roy", "acme", "6"),
        ("?", "Ann Lee", "Other", "6"), (C, "Nobody", "", "6"), ("awaited", "Di", "Acme", None), (C, None, None, None), ("1", " ", "", None),
    ], "PRN string, Name string, Company_Name string, Package string")
    found = {(r.PRN.strip(), r.Name, r.matched_by, r.students, r.student_prn) for r in placements.match_offers(offers, lines).collect()}
    assert found == {
        (f"{A}.0", "ANN LEE", "prn_name", 1, A), ("awaited", "Ann Lee", "name_company", 1, A), ("?", "Ann Roy", "name_company", 1, A),
        ("?", "Ann Lee", "name", 2, None), (C, "Nobody", "prn", 1, C), ("awaited", "Di", "none", 0, None), (C, None, "prn", 1, C),
        ("1", " ", "none", 0, None),
    }
    assert placements.match_offers(offers, lines).count() == 8


def test_conflicts_between_records_and_sheets(spark):
    students = spark.createDataFrame([
        ("dac", "1", "Acme Ltd"), ("dac", "2", "Fail"), ("dac", "3", "Acme"), ("dac", "4", "Acme"), ("dbda", "4", None), ("dac", "5", "Acme"),
        ("dac", "6", "--"), ("dac", "7", "in a"),
    ], "course string, PRN string, Company_Name string")
    offers = spark.createDataFrame([
        ("1", "ACME"), ("1", "Bolt"), (" 2", "Bolt "), ("2", "Acme"), ("2", "Acme"), ("3", "failed"), ("3", None), ("4", "Bolt"), ("6", "--"), ("7", "A"),
    ], "PRN string, Company_Name string")
    clusters = spark.createDataFrame([("acme", "acme"), ("acme ltd", "acme"), ("bolt", "bolt"), ("a", "a"), ("in a", "in a")], "company_key string, cluster string")
    found = placements.find_conflicts(students, offers, clusters).collect()
    assert sorted(tuple(r) for r in found if r.course == "dac") == [
        ("dac", "2", "record_not_placed", "Fail", ["Acme", "Bolt "]), ("dac", "3", "sheet_not_placed", "Acme", ["failed"]),
        ("dac", "4", "other_recruiter", "Acme", ["Bolt"]), ("dac", "7", "other_recruiter", "in a", ["A"]),
    ]
    assert [tuple(r) for r in found if r.course == "dbda"] == [("dbda", "4", "record_not_placed", None, ["Bolt"])]


# --------------------------------------------------------------------------
# history
# --------------------------------------------------------------------------

def _lines(spark, rows):
    """Made-up lines as the history takes them: PRN, hour, upload, line and name."""
    empty = dict.fromkeys(jobs.MASTER_COLUMNS)
    data = [("dac", p, dt.datetime(2024, 1, 1, h), u, n, *{**empty, "Name": name}.values()) for p, h, u, n, name in rows]
    fields = ", ".join(f"{c} string" for c in jobs.MASTER_COLUMNS)
    return spark.createDataFrame(data, f"course string, PRN string, event_time timestamp, upload_id bigint, line_no int, {fields}")


def _periods(rows):
    newest = {}
    for p, h, u, n, name in rows:
        newest[p, h] = max(newest.get((p, h), (0, 0, None)), (u, n, name), key=lambda x: x[:2])
    found = []
    for (p, h), (_, _, name) in sorted(newest.items()):
        if found and found[-1][0] == p and found[-1][3] == name:
            continue
        if found and found[-1][0] == p:
            found[-1][2] = h
        found.append([p, h, None, name])
    return [tuple(f) for f in found]


@pytest.mark.parametrize("seed", [1, 2])
def test_history_is_the_same_in_whatever_order_uploads_come(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([A, B]), rng.randrange(12), u, n, rng.choice(["Ann", "Bo", None])) for u in range(1, 13) for n in (2, 3)]
    path = os.path.join(spark.sparkContext.getCheckpointDir(), f"history-{random.random()}")
    rng.shuffle(rows)
    for part in (rows[:10], rows[10:20], rows[15:]):
        history.merge_into_history(spark, path, _lines(spark, part))
    found = history.read_history(spark, path).orderBy("PRN", "valid_from").collect()
    hour = lambda t: t and t.hour
    assert [(r.PRN, hour(r.valid_from), hour(r.valid_to), r.Name) for r in found] == _periods(rows)


def test_last_periods_equal_the_student_master(spark, sf0001):
    periods = history.student_history(spark, sf0001)
    keys = ["course", "PRN", *jobs.MASTER_COLUMNS]
    assert spark_rows(periods.where("valid_to is null").select(*keys)) == spark_rows(jobs.upsert_student_master(spark, sf0001).select(*keys))


# --------------------------------------------------------------------------
# correlations and releases
# --------------------------------------------------------------------------

def test_rank_correlations_against_pandas(spark):
    rng = random.Random(4)
    some = lambda *values: rng.choice([None, *values])
    rows = [(rng.choice("xy"), some(1, 2, 2, 9), some(*range(40)), rng.randrange(2), 7) for _ in range(400)] + [("z", 1, None, 1, 7), ("z", 2, None, None, 7)]
    table = spark.createDataFrame(rows, "course string, a int, b int, c int, d int")
    found = {(r.course, r.measure_a, r.measure_b): (r.students, r.correlation) for r in correlations.rank_correlations(table, "course", tuple("abcd")).collect()}
    assert len(found) == 18
    data = pd.DataFrame(rows, columns=["course", *"abcd"])
    for (course, a, b), (students, correlation) in found.items():
        both = data[data.course == course][[a, b]].dropna().astype(float)
        expected = both[a].rank().corr(both[b].rank()) if both[a].nunique() > 1 and both[b].nunique() > 1 else None
        assert students == len(both)
        assert correlation == (None if expected is None else pytest.approx(expected, abs=1e-12))


def test_a_release_names_nobody_and_leaves_out_small_groups(spark):
    person = ("dac", "2021-22", dt.date(1999, 5, 1), None, 61.5, 70.0, 66.0, 71.0, "yes", "No")
    rows = [(str(i), "Ann", *person) for i in range(3)] + [(str(i), "Bo", "dbda", *person[1:]) for i in range(2)]
    students = spark.createDataFrame(rows, "PRN string, Name string, course string, year string, dob date, branch_cleaned string, "
                                     "Percentage double, tenth_percentage double, grad_percentage double, Higher_Edu_Percent double, pre_ccat string, Is_Placed string")
    found = releases.pseudonymise(students, "s", 3)
    key = lambda i: hashlib.sha256(f"s{i}".encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == sorted((key(i), "dac", 2021, 1999, None, 61.5, 70.0, 66.0, 71.0, "yes", "No") for i in range(3))
    assert releases.pseudonymise(students, "s", 2).select(F.count_distinct("student_key")).first()[0] == 3
