"""Module marks, on small made-up rows and against plain Python on stored tables."""

from __future__ import annotations

import re
import statistics
from collections import defaultdict

from scrubline.operators.students import current_records
from scrubline.plans import marks
from scrubline.sources.tables import read_records, read_table

TYPED = "draft boolean, course string, file_id bigint, line_no int, module string, theory int, lab int, total int"


def _typed(text):
    """A plain decimal cut to its integer part, or None."""
    if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*", text or "", re.ASCII):
        return None
    value = int(re.match(r"\s*([+-]?[0-9]*)", text)[1] or 0)
    return value if -2**31 <= value < 2**31 else None


def test_wrong_totals(spark):
    most = 2**31 - 1
    rows = [
        (1, "OOP", 40, 30, 70), (2, "OOP", 40, 30, 71), (3, "OOP", 40, None, 40), (4, "OS", 40, None, 40), (5, "OS", 40, None, 45),
        (6, "OOP", None, 30, 30), (7, "OOP", 40, 30, None), (8, "DSA", most, most, -most - 1),
    ]
    table = spark.createDataFrame([(False, "dac", 1, *r) for r in rows], TYPED)
    found = {r["line_no"]: r["difference"] for r in marks.wrong_totals(table).collect()}
    assert found == {2: 1, 5: 5, 8: -most - 1 - 2 * most}


def test_total_mark_mismatch_equals_plain_python(spark, sf0001):
    want = set()

    def check(draft, course, file_id, line, module, prn, theory, lab, total, has_lab):
        theory, total, lab = _typed(theory), _typed(total), _typed(lab) if has_lab else None
        if None not in (theory, total, lab if has_lab else 0) and total != theory + (lab or 0):
            want.add((draft, course, file_id, line, module, prn, theory, lab, total, total - theory - (lab or 0)))

    for course, modules in marks.MODULES.items():
        for r in read_records(spark, sf0001, course).collect():
            for module, theory, lab, total in modules:
                check(False, course, r["upload_id"], r["line_no"], module, r["PRN"], r[theory], lab and r[lab], r[total], lab is not None)
    for r in read_table(spark, sf0001, "draft_marks").collect():
        check(True, r["course"], r["draft_id"], r["line_no"], r["module"], r["prn"], r["theory"], r["lab"], r["total"], r["module"] not in ("OS", "ML"))
    found = [tuple(r) for r in marks.total_mark_mismatch(spark, sf0001).collect()]
    assert want and len(found) == len(set(found)) and set(found) == want


def test_module_mark_stats_equal_plain_python(spark, sf0001):
    groups = defaultdict(list)
    for course, modules in marks.MODULES.items():
        for r in current_records(spark, sf0001, course).collect():
            year = re.search(r"[0-9]{4}", r["year"] or "")
            for module, *columns in modules:
                groups[course, year and int(year[0]), module].append([_typed(c and r[c]) for c in columns])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in marks.module_mark_stats(spark, sf0001).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        want = [len(rows)]
        for kind in zip(*rows):
            given = [v for v in kind if v is not None]
            want += [statistics.fmean(given), statistics.median(given)] if given else [None, None]
        assert [v if v is None else round(v, 6) for v in found[key]] == [v if v is None else round(v, 6) for v in want]
