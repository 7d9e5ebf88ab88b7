"""Jobs checked against brute force, exact round trips and rerun behaviour, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from scrubline.operators.components import connected_components
from scrubline.plans import clusters, jobs
from scrubline.plans.clusters import audit_sample, company_stem, kmeans_fixed_start


def _union_find(n_members, groups):
    parent = list(range(n_members))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups.values():
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    comp = {}
    for m in range(n_members):
        comp.setdefault(find(m), []).append(m)
    return {m: min(c) for c in comp.values() for m in c}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    n = 300
    links = [(rng.randrange(n), f"g{rng.randrange(120)}") for _ in range(260)]
    # One oversized group, as a hot key would be.
    links += [(m, "hot") for m in range(0, n, 7)]
    groups = {}
    for m, g in links:
        groups.setdefault(g, []).append(m)
    want = _union_find(n, groups)
    memberships = spark.createDataFrame(links, "member int, grp string")
    ranks = spark.createDataFrame([(m, m) for m in range(n)], "member int, rank int")
    got = {r["member"]: r["label"] for r in connected_components(spark, memberships, ranks).collect()}
    assert got == want


@pytest.mark.parametrize("key,stem", [
    ("kestrelon softech pvt. ltd.", "kestrelon softech"),
    ("acme, inc.", "acme"),
    ("acme & co", "acme"),
    ("telco", "telco"),
    ("acme-ltd", "acme-ltd"),
    ("acme .ltd", "acme"),
    ("orvane technologies -", "orvane technologies"),
    ("ltd", ""),
    ("p.v.t limited", ""),
])
def test_company_stem(spark, key, stem):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(company_stem(F.col("k"))).first()[0] == stem


def _lloyd(points, k, rounds=100):
    n = len(points)
    centres = points[[i * n // k for i in range(k)]].copy()
    assign = None
    for _ in range(rounds):
        d = np.sqrt(((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
        new_assign = d.argmin(axis=1)
        for i in range(k):
            if (new_assign == i).any():
                centres[i] = points[new_assign == i].mean(axis=0)
        if assign is not None and (assign == new_assign).all():
            break
        assign = new_assign
    d = np.sqrt(((points - centres[assign]) ** 2).sum(axis=1))
    return assign, d


def test_kmeans_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    blobs = np.vstack([rng.normal(c, 4.0, size=(40, 4)) for c in (20, 45, 70, 90)])
    rows = [("dac" if i % 2 else "dbda", f"{i:012d}", *map(float, p)) for i, p in enumerate(blobs)]
    df = spark.createDataFrame(rows, ["course", "PRN", *clusters.SCORE_FEATURES])
    ordered = sorted(rows, key=lambda r: (r[0], r[1]))
    pts = np.array([r[2:] for r in ordered])
    want_assign, want_dist = _lloyd(pts, 4)
    assigned, centres, sizes = kmeans_fixed_start(df, 4)
    got = {(r["course"], r["PRN"]): (r["cluster"], r["distance"]) for r in assigned.collect()}
    for (course, prn, *_), a, d in zip(ordered, want_assign, want_dist):
        assert got[(course, prn)][0] == a
        assert math.isclose(got[(course, prn)][1], d, rel_tol=1e-9, abs_tol=1e-9)
    assert sum(sizes) == len(rows)
    nobody, *rest = kmeans_fixed_start(df.limit(0), 4)
    assert (nobody.count(), rest) == (0, [[], []])


def test_audit_sample_sizes_and_reproducibility(spark):
    rows = [("dac", f"{i:012d}", "Computer" if i % 3 else "Civil") for i in range(200)]
    rows += [("dbda", f"{i:012d}", "BSc") for i in range(5)]
    df = spark.createDataFrame(rows, "course string, PRN string, branch string")
    a = audit_sample(df, ["course", "branch"], 20, seed=11)
    b = audit_sample(df, ["course", "branch"], 20, seed=11)
    c = audit_sample(df, ["course", "branch"], 20, seed=12)
    counts = {(r[0], r[1]): r[2] for r in a.groupBy("course", "branch").count().collect()}
    assert counts == {("dac", "Computer"): 20, ("dac", "Civil"): 20, ("dbda", "BSc"): 5}
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    assert a.select("PRN", "course").distinct().count() == a.count()


def test_approx_percentiles_within_rank_error(spark, sf001):
    from scrubline.operators.students import current_students

    got = clusters.approx_score_percentiles(spark, sf001).collect()
    values = {}
    for r in current_students(spark, sf001, ["branch_cleaned", "Percentage"], "2025-01-15").where(
        F.col("Percentage").isNotNull()
    ).collect():
        values.setdefault((r["course"], r["branch_cleaned"]), []).append(r["Percentage"])
    assert {(r["course"], r["branch_cleaned"]) for r in got} == set(values)
    for r in got:
        vals = sorted(values[(r["course"], r["branch_cleaned"])])
        n = len(vals)
        assert r["students"] == n
        for q, col in zip(clusters.PERCENTILES, ("p25", "p50", "p75", "p90")):
            v = r[col]
            t = math.ceil(q * n)
            assert v in vals
            assert sum(x < v for x in vals) <= t + 0.01 * n
            assert sum(x <= v for x in vals) >= t - 0.01 * n


def test_approx_distinct_companies_within_five_percent(spark, sf001):
    from scrubline.functions.text import batch_year, company_key
    from scrubline.operators.students import current_students

    got = {(r["course"], r["batch_year"]): r for r in clusters.approx_distinct_companies(spark, sf001).collect()}
    exact = (
        current_students(spark, sf001, ["year", "Company_Name", "Is_Placed"], "2025-01-15")
        .where((F.col("Is_Placed") == "Yes") & F.col("Company_Name").isNotNull())
        .groupBy("course", batch_year(F.col("year")).alias("batch_year"))
        .agg(F.count(F.lit(1)).alias("placed"), F.countDistinct(company_key(F.col("Company_Name"))).alias("d"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r["course"], r["batch_year"])]
        assert g["placed"] == r["placed"]
        assert abs(g["companies"] - r["d"]) <= math.ceil(0.05 * r["d"])


MASTER_SCHEMA = (
    "course string, PRN string, event_time timestamp, upload_id bigint, line_no int, Name string, dob date, "
    "CCATrank int, grad_percentage double, Higher_Edu_Percent double, Company_Name string, Is_Placed string, "
    "branch_cleaned string"
)


def _master_row(prn, day, upload, line, name):
    ts = dt.datetime(2024, 1, day)
    return ("dac", prn, ts, upload, line, name, None, 1, 60.0, 70.0, None, "No", "BE")


def test_master_merge_is_order_free_and_keeps_newest(spark):
    # Made-up versions of two students' records across three uploads.
    batches = [
        [_master_row("181005000001", 1, 1, 2, "old"), _master_row("191005000002", 3, 1, 3, "b-new")],
        [_master_row("181005000001", 5, 2, 2, "newest"), _master_row("191005000002", 2, 2, 9, "b-old")],
        [_master_row("181005000001", 5, 2, 1, "same day lower line")],
    ]
    results = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2, 1]):
        root = os.path.join(spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(), f"m{random.random()}")
        for i in order:
            jobs.merge_into_master(spark, root, spark.createDataFrame(batches[i], MASTER_SCHEMA))
        results.append(sorted((r["PRN"], r["Name"]) for r in jobs.read_master(spark, root).collect()))
    assert results[0] == results[1] == results[2] == [("181005000001", "newest"), ("191005000002", "b-new")]


def test_batch_publish_rerun_never_duplicates(spark, sf0001):
    root = os.path.join(spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(), f"b{random.random()}")
    jobs.publish_cleaned_uploads(spark, sf0001, root)
    first = jobs.read_published(spark, root, "dac").count()
    jobs.publish_cleaned_uploads(spark, sf0001, root)
    again = jobs.read_published(spark, root, "dac")
    assert again.count() == first
    assert again.select("upload_id", "line_no").distinct().count() == first


def _line_by_line_failures(spark, base, course):
    """Birth-date texts that fail to parse, parsing every line with the plain column rule."""
    from scrubline.functions.dates import DEFAULT_AS_OF, clean_date, parse_dac_dob
    from scrubline.sources.tables import read_records

    rule = parse_dac_dob(F.col("dob"), DEFAULT_AS_OF) if course == "dac" else clean_date(F.col("dob"))
    lines = read_records(spark, base, course).where(F.col("dob").isNotNull())
    parsed = lines.select(F.col("dob").alias("raw"), rule.alias("d")).collect()
    counts = {}
    for r in parsed:
        if r["d"] is None:
            counts[r["raw"]] = counts.get(r["raw"], 0) + 1
    return counts


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_dob_parse_failures_match_line_by_line_parse(spark, data_root, folder):
    from scrubline.plans.students import dob_parse_failures

    base = os.path.join(data_root, folder)
    got = {}
    for r in dob_parse_failures(spark, base).collect():
        got[(r["course"], r["raw"])] = r["rows"]
    want = {}
    for course in ("dac", "dbda"):
        for raw, n in _line_by_line_failures(spark, base, course).items():
            want[(course, raw)] = n
    assert got == want


def test_profile_date_disagreement_matches_line_by_line_parse(spark, data_root):
    from scrubline.functions.dates import DEFAULT_AS_OF, clean_date, parse_dac_dob
    from scrubline.plans.students import profile_date_disagreement
    from scrubline.sources.tables import read_records

    base = os.path.join(data_root, "odd")
    texts = {}
    for course in ("dac", "dbda"):
        for r in read_records(spark, base, course).where(F.col("dob").isNotNull()).select("dob").collect():
            texts[r["dob"]] = texts.get(r["dob"], 0) + 1
    both = spark.createDataFrame([(t,) for t in texts], "raw string").select(
        "raw",
        parse_dac_dob(F.col("raw"), DEFAULT_AS_OF).alias("dac_date"),
        clean_date(F.col("raw")).alias("dbda_date"),
    ).collect()
    want = {r["raw"]: (r["dac_date"], r["dbda_date"], texts[r["raw"]]) for r in both if r["dac_date"] != r["dbda_date"]}
    got = {r["raw"]: (r["dac_date"], r["dbda_date"], r["rows"]) for r in profile_date_disagreement(spark, base).collect()}
    assert got == want
