"""Placement per band of scores, on made-up scores and against plain Python on stored tables."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from scrubline.operators.students import current_students
from scrubline.plans.students import placement_by_score_band, score_band


def test_score_band(spark):
    want = {65.0: 65, 69.99: 65, 70.0: 70, 64.99999999999999: 60, 0.0: 0, -1.0: -5, -5.0: -5, -1e-20: -5, 450.5: 450, None: None}
    rows = spark.createDataFrame([(v,) for v in want], "score double")
    assert {r[0]: r[1] for r in rows.select("score", score_band(F.col("score"))).collect()} == want


def test_placement_by_score_band(spark, sf0001):
    students, placed = Counter(), Counter()
    for r in current_students(spark, sf0001, ["Percentage", "Is_Placed"]).collect():
        key = r["course"], None if r["Percentage"] is None else math.floor(r["Percentage"] / 5) * 5
        students[key] += 1
        placed[key] += r["Is_Placed"] == "Yes"
    found = {(r[0], r[1]): tuple(r)[2:] for r in placement_by_score_band(spark, sf0001).collect()}
    assert found == {k: (n, placed[k], placed[k] / n) for k, n in students.items()}
