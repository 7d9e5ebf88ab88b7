"""Entity resolution, sketches, sampling and segmentation over students.

* ``company_name_clusters`` groups recruiter spellings whose stems are
  equal or extend one another by whole words.
* ``student_identity_clusters`` links record lines of one student across
  uploads and courses.
* ``approx_score_percentiles`` and ``approx_distinct_companies`` answer
  dashboard questions with mergeable sketches instead of exact sorts.
* ``audit_sample_per_branch`` draws a reproducible per-group sample.
* ``score_kmeans`` segments students by their cleaned scores.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.functions.text import batch_year, company_key, name_key, strip_ws
from scrubline.operators.components import connected_components
from scrubline.operators.pipelines import with_dob
from scrubline.operators.students import current_students, with_course
from scrubline.sources.tables import COURSES, read_records, read_table
from scrubline.sources.workspace import new_run_folder, shared_root, stored

AS_OF = DEFAULT_AS_OF

# Trailing words that only mark a company's legal form.
LEGAL_SUFFIXES = ("pvt", "private", "ltd", "limited", "inc", "llp", "co")


def _suffix_word(word: str) -> str:
    # The word with any dots or commas around and between its letters.
    return "[.,]*" + "[.,]*".join(word) + "[.,]*"


# Repeatedly strip a trailing run of non-alphanumerics or a trailing legal
# suffix word; as one regex, the longest tail made only of such pieces.
STEM_TAIL = (
    r"(?:[^\p{L}\p{N}]+|(?:(?<=\s)|^)(?:" + "|".join(_suffix_word(w) for w in LEGAL_SUFFIXES) + r"))+$"
)


def company_stem(key: Column) -> Column:
    """A normalised company key without trailing punctuation and legal-form words."""
    return F.regexp_replace(key, STEM_TAIL, "")


def word_prefixes(stem: Column) -> Column:
    """Every proper prefix of ``stem`` that ends just before a space."""
    words = F.split(stem, " ")
    return F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda j: F.when(F.size(words) > 1, F.array_join(F.slice(words, 1, j), " ")),
    )


def company_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct normalised company keys of both record tables and the placement sheets."""
    names = [read_records(spark, base, c).select("Company_Name") for c in COURSES]
    names.append(read_table(spark, base, "package_offers").select("Company_Name"))
    allnames = names[0].unionByName(names[1]).unionByName(names[2])
    return (
        allnames.where(F.col("Company_Name").isNotNull())
        .select(company_key(F.col("Company_Name")).alias("company_key"))
        .distinct()
    )


def company_name_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster company keys whose stems are equal or extend each other by whole words."""
    keys = company_keys(spark, base).withColumn("stem", company_stem(F.col("company_key")))
    keys = keys.where(F.length("stem") > 0)
    stems = keys.select("stem").distinct()
    prefixes = stems.select(
        F.col("stem").alias("member"), F.explode(word_prefixes(F.col("stem"))).alias("grp")
    ).where(F.col("grp").isNotNull())
    # Only prefixes that are stems themselves link anything.
    prefix_links = prefixes.join(stems.select(F.col("stem").alias("grp")), "grp", "left_semi")
    self_links = stems.select(F.col("stem").alias("member"), F.col("stem").alias("grp"))
    ranks = stems.select(F.col("stem").alias("member"), F.struct(F.length("stem"), F.col("stem")).alias("rank"))
    labels = connected_components(spark, self_links.unionByName(prefix_links), ranks)
    labelled = keys.join(labels.select(F.col("member").alias("stem"), F.col("label.stem").alias("cluster")), "stem")
    return labelled.select(
        "company_key", "stem", "cluster",
        F.count(F.lit(1)).over(Window.partitionBy("cluster")).alias("cluster_keys"),
    )


# --------------------------------------------------------------------------
# student identities
# --------------------------------------------------------------------------

def repaired_prn(prn: Column) -> Column:
    """PRN without outer white space and one trailing ``.0``; NULL unless 12 ASCII digits."""
    t = F.regexp_replace(strip_ws(prn), r"\.0$", "")
    return F.when(t.rlike(r"^[0-9]{12}$"), t)


def identity_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct record lines of both courses with their usable id, name key and birth date."""
    parts = []
    for c in COURSES:
        df = read_records(spark, base, c).dropDuplicates(["upload_id", "line_no"]).select(
            "upload_id", "line_no",
            repaired_prn(F.col("PRN")).alias("pid"),
            name_key(F.col("Name")).alias("nk"),
            "dob",
        )
        df = with_dob(df, c, "dob", "birth", AS_OF).drop("dob")
        parts.append(with_course(df, c))
    return parts[0].unionByName(parts[1])


def student_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Each record line with the least line of its student cluster and the cluster's sizes.

    The line-to-cluster table is written to the shared folder so later
    merges can reuse it; the result is read back from there.
    """
    born = F.concat_ws("|", F.col("birth").cast("string"), "nk")
    lines = stored(identity_lines(spark, base).select(
        "course", "upload_id", "line_no", F.coalesce("pid", F.lit("")).alias("pid"),
        F.when(F.col("nk").isNotNull() & F.col("birth").isNotNull(), born).otherwise("").alias("born"),
    ), "identity_lines")
    # Lines with the same id, name and birth date are one member.
    first = F.min(F.struct("course", "upload_id", "line_no")).alias("rank")
    members = stored(
        lines.where("pid != '' or born != ''").groupBy("pid", "born").agg(first, F.count(F.lit(1)).alias("n"))
        .withColumn("member", F.monotonically_increasing_id()),
        "identity_members",
    )
    by_id = members.where("pid != ''").select("member", F.col("pid").cast("bigint").alias("grp"))
    # Names are numbered by their least member, below zero, where no id is.
    names = members.where("born != ''").groupBy("born").agg((-1 - F.min("member")).alias("grp"))
    by_name = members.join(names, "born").select("member", "grp")
    labels = connected_components(spark, by_id.unionByName(by_name), members.select("member", "rank"))
    found = stored(members.join(labels, "member").select("pid", "born", "n", "label"), "identity_members")
    # Cluster sizes by aggregation (combined map-side), then joined back:
    # a huge cluster is never gathered into one task.
    sizes = found.groupBy("label").agg(
        F.sum("n").alias("cluster_lines"), F.countDistinct(F.nullif("pid", F.lit(""))).alias("cluster_ids")
    )
    clusters = found.join(sizes, "label").select("pid", "born", "label", "cluster_lines", "cluster_ids")
    # A line without id, name or birth date has no member and is a cluster of its own.
    table = lines.join(clusters, ["pid", "born"], "left").select(
        "course", "upload_id", "line_no",
        F.coalesce("label.course", "course").alias("cluster_course"),
        F.when(F.col("label").isNull(), F.col("upload_id")).otherwise(F.col("label.upload_id")).alias("cluster_upload_id"),
        F.when(F.col("label").isNull(), F.col("line_no")).otherwise(F.col("label.line_no")).alias("cluster_line_no"),
        F.coalesce("cluster_lines", F.lit(1)).alias("cluster_lines"),
        F.coalesce("cluster_ids", F.lit(0)).alias("cluster_ids"),
    )
    path = os.path.join(new_run_folder(spark, "identity_clusters"), "line_clusters")
    table.write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------------------
# sketches and samples
# --------------------------------------------------------------------------

PERCENTILES = (0.25, 0.5, 0.75, 0.9)


def approx_score_percentiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate course-percentage quartiles and 90th percentile per course and branch.

    ``percentile_approx`` keeps a mergeable sketch per group, so large
    groups never sort; with ``accuracy`` 10000 the rank error is at most
    n / 10000, and every answer is one of the group's values.
    """
    s = current_students(spark, base, ["branch_cleaned", "Percentage"], AS_OF).where(
        F.col("Percentage").isNotNull()
    )
    g = s.groupBy("course", "branch_cleaned").agg(
        F.count(F.lit(1)).alias("students"),
        F.percentile_approx("Percentage", list(PERCENTILES), accuracy).alias("q"),
    )
    return g.select(
        "course", "branch_cleaned", "students",
        *[F.col("q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(PERCENTILES)],
    )


def approx_distinct_companies(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recruiters of placed students per course and batch year.

    HyperLogLog++ with relative standard deviation ``rsd`` (1% keeps the
    estimate well inside 5% of the true count); never below 1.
    """
    s = current_students(spark, base, ["year", "Company_Name", "Is_Placed"], AS_OF).where(
        (F.col("Is_Placed") == "Yes") & F.col("Company_Name").isNotNull()
    )
    g = s.groupBy("course", batch_year(F.col("year")).alias("batch_year")).agg(
        F.count(F.lit(1)).alias("placed"),
        F.approx_count_distinct(company_key(F.col("Company_Name")), rsd).alias("companies"),
    )
    return g.withColumn("companies", F.greatest(F.col("companies"), F.lit(1)).cast("bigint"))


SAMPLE_SEED = 20250115


def audit_sample(students: DataFrame, group: list[str], size: int, seed: int, salts: int = 64) -> DataFrame:
    """Exactly ``min(size, n)`` rows per group, uniformly without replacement.

    Each row gets a pseudo-random priority from a hash of the seed and its
    key; a group's sample is its ``size`` smallest priorities.  To keep a
    huge group out of one task, the smallest ``size`` are first taken per
    (group, salt) slice and then among the at most ``size * salts``
    survivors of the group.
    """
    prio = F.xxhash64(F.lit(seed), *[F.col(c) for c in students.columns])
    s = students.withColumn("__p", prio).withColumn("__salt", F.pmod(F.col("__p"), F.lit(salts)))
    first = Window.partitionBy(*group, "__salt").orderBy("__p")
    cand = s.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= size)
    second = Window.partitionBy(*group).orderBy("__p")
    return cand.withColumn("__r", F.row_number().over(second)).where(F.col("__r") <= size).drop(
        "__p", "__salt", "__r"
    )


def audit_sample_per_branch(spark: SparkSession, base: str, size: int = 20, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``size`` current students per course and branch, reproducible from ``seed``.

    The sample is written with its seed to the shared folder and read back.
    """
    from scrubline.operators.students import current_cleaned

    parts = [
        current_cleaned(spark, base, c, AS_OF).select("course", "PRN", "branch_cleaned", "upload_id", "line_no")
        for c in COURSES
    ]
    s = parts[0].unionByName(parts[1])
    sizes = s.groupBy("course", "branch_cleaned").agg(F.count(F.lit(1)).alias("group_students"))
    sample = audit_sample(s, ["course", "branch_cleaned"], size, seed)
    out = sample.join(sizes, ["course", "branch_cleaned"]).select(
        "course", "PRN", "branch_cleaned", "upload_id", "line_no", "group_students", F.lit(seed).alias("seed")
    )
    path = os.path.join(new_run_folder(spark, "audit_sample"), "sample")
    out.write.parquet(path)
    return spark.read.parquet(path).drop("seed")


# --------------------------------------------------------------------------
# k-means segmentation
# --------------------------------------------------------------------------

SCORE_FEATURES = ("Percentage", "tenth_percentage", "grad_percentage", "Higher_Edu_Percent")


def _nth_rows(df: DataFrame, order: list[str], positions: list[int]) -> list:
    """Rows at 0-based ``positions`` of ``df`` sorted by ``order``.

    A range-partitioned sort numbers rows within each partition; small
    per-partition counts turn wanted positions into (partition, offset)
    pairs, so no task ever holds the whole sorted table.
    """
    ranked = (
        df.orderBy(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted((r["__pid"], r["count"]) for r in ranked.groupBy("__pid").count().collect())
    ids, start = {}, 0
    for pid, cnt in counts:
        for p in positions:
            if start <= p < start + cnt:
                ids[(pid << 33) + (p - start)] = p
        start += cnt
    rows = ranked.where(F.col("__mid").isin(list(ids))).collect()
    by_pos = {ids[r["__mid"]]: r for r in rows}
    return [by_pos[p] for p in positions]


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre (ties to the lower index) and the distance to it."""
    dists = [
        F.sqrt(sum((F.col(f) - F.lit(c[j])) ** 2 for j, f in enumerate(SCORE_FEATURES)))
        for c in centres
    ]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    cluster = None
    for i in reversed(range(len(dists))):
        cluster = F.lit(i) if cluster is None else F.when(dists[i] == best, F.lit(i)).otherwise(cluster)
    return points.withColumn("distance", best).withColumn("cluster", cluster.cast("int"))


def kmeans_fixed_start(points: DataFrame, k: int, max_rounds: int = 100) -> tuple[DataFrame, list, list[int]]:
    """Lloyd's k-means from evenly spaced starting points in (course, PRN) order.

    Only the ``k`` centres travel to the driver; assignment and means are
    distributed.  Stops when the centres stop moving (no assignment can
    change after that) or after ``max_rounds`` rounds.  Without points there
    are no clusters.
    """
    n = points.count()
    if n == 0:
        return points.withColumn("distance", F.lit(None).cast("double")).withColumn("cluster", F.lit(None).cast("int")), [], []
    k = min(k, n)
    starts = _nth_rows(points, ["course", "PRN"], [i * n // k for i in range(k)])
    centres = [[float(r[f]) for f in SCORE_FEATURES] for r in starts]
    sizes = [0] * k
    for _ in range(max_rounds):
        assigned = _assign(points, centres)
        stats = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in SCORE_FEATURES]
        ).collect()
        new = [list(c) for c in centres]
        sizes = [0] * k
        for r in stats:
            new[r["cluster"]] = [float(r[f]) for f in SCORE_FEATURES]
            sizes[r["cluster"]] = r["n"]
        moved = any(
            abs(a - b) > 1e-9 * max(1.0, abs(b)) for old, cur in zip(centres, new) for a, b in zip(old, cur)
        )
        centres = new
        if not moved:
            break
    return _assign(points, centres), centres, sizes


def score_kmeans(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Four score segments of current students; the centres and sizes are written alongside."""
    s = current_students(spark, base, list(SCORE_FEATURES), AS_OF)
    ok = None
    for f in SCORE_FEATURES:
        cond = F.col(f).isNotNull() & F.col(f).between(0, 100)
        ok = cond if ok is None else ok & cond
    shared_root(spark)
    points = s.where(ok).checkpoint()
    assigned, centres, sizes = kmeans_fixed_start(points, k)
    folder = new_run_folder(spark, "score_kmeans")
    rows = [(i, sizes[i], *centres[i]) for i in range(len(centres))]
    schema = ", ".join(["cluster int", "size bigint", *[f"{f} double" for f in SCORE_FEATURES]])
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "centres"))
    return assigned.select("course", "PRN", "cluster", "distance")
