"""Best records per person, on made-up lines and on stored tables."""

from __future__ import annotations

import datetime as dt

from scrubline.plans import people
from scrubline.sources.tables import COURSES, read_records

SCHEMA = (
    "cluster_course string, cluster_upload_id bigint, cluster_line_no int, course string, upload_id bigint, line_no int, "
    "event_time timestamp, id string, Name string, dob date, CCATrank int, tenth_percentage double, grad_percentage double, "
    "Higher_Edu_Percent double, Company_Name string, branch_cleaned string"
)


def test_newest_known_values_win(spark):
    """Made-up lines of two people: a newer line lacks fields, one upload is unknown."""
    born, day = dt.date(1999, 1, 2), lambda n: dt.datetime(2024, 1, n)
    rows = [
        ("dac", 1, 2, "dac", 1, 2, day(1), "181005000001", "Asha", born, 40, 80.0, None, 60.0, "Acme", "Computer"),
        ("dac", 1, 2, "dac", 2, 9, day(5), "181005000001", "Asha K", None, None, 81.0, None, None, None, "BE"),
        ("dac", 1, 2, "dbda", 9, 3, None, "181005000000", "older", None, 7, 1.0, 55.0, 1.0, "NA", "Civil"),
        ("dbda", 5, 2, "dbda", 5, 2, None, None, None, None, None, None, None, None, None, None),
    ]
    first, second = sorted(people.best_records(spark.createDataFrame(rows, SCHEMA)).collect())
    assert tuple(first) == (
        "dac", 1, 2, ["181005000000", "181005000001"], 3, "Asha K", born, 40, 81.0, 55.0, 60.0, "Acme", "Yes", "Computer",
    )
    assert tuple(second) == ("dbda", 5, 2, [], 1, *[None] * 7, "No", "BE")


def test_every_line_belongs_to_one_person(spark, sf0001):
    found = people.golden_student_records(spark, sf0001).collect()
    lines = sum(read_records(spark, sf0001, c).select("upload_id", "line_no").distinct().count() for c in COURSES)
    assert sum(r["record_lines"] for r in found) == lines
    assert len({tuple(r)[:3] for r in found}) == len(found)
