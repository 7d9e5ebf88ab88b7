"""Rank correlations between the measures of students.

Ranks need an order over all students.  Here no task sorts them all: equal
pairs of values are counted first, the counts of each value are sorted over
many tasks, and each task's ranks go on from what those before it hold.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.functions.dates import DEFAULT_AS_OF
from scrubline.operators.students import current_students
from scrubline.sources.workspace import stored

MEASURES = ("CCATrank", "Percentage", "tenth_percentage", "grad_percentage", "Higher_Edu_Percent", "Age", "placed")


def mean_ranks(counts: DataFrame, group: list[str], value: str) -> DataFrame:
    """``rank`` of each value within its group, from 1; equal ones share the mean of their ranks.

    ``counts`` has a row for each group and value, and how often it occurs in ``n``.
    """
    ordered = stored(counts.repartitionByRange(*group, value).withColumn("task", F.spark_partition_id()), "mean_ranks")
    before = Window.partitionBy(*group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = ordered.groupBy(*group, "task").agg(F.sum("n").alias("held"))
    held = held.select(*group, "task", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*group, "task").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ordered.withColumn("up_to", F.sum("n").over(within)).join(held, [*group, "task"])
    return ranked.select(*group, value, (F.col("before") + F.col("up_to") - (F.col("n") - 1) / 2).alias("rank"))


def rank_correlations(rows: DataFrame, group: str, measures: tuple[str, ...]) -> DataFrame:
    """Spearman's rank correlation of each two ``measures`` in every ``group``, over the rows that have both.

    ``students`` is the number of these rows.  ``correlation`` is NULL with
    fewer than two of them, or if one measure is the same for all.  Each pair
    has a row for every group, also without any students.
    """
    key = [group, "measure_a", "measure_b"]
    pairs = [
        F.struct(F.lit(a).alias("measure_a"), F.lit(b).alias("measure_b"), F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b"))
        for a, b in combinations(measures, 2)
    ]
    # Equal pairs of values are one row from here on, so a common value is no large group.
    counted = stored(rows.select(group, F.inline(F.array(*pairs))).groupBy(*key, "a", "b").agg(F.count("*").alias("n")), "rank_pairs")
    both = counted.where("a is not null and b is not null")
    ranked = both
    for value in ("a", "b"):
        ranks = mean_ranks(both.groupBy(*key, value).agg(F.sum("n").alias("n")), key, value)
        ranked = ranked.join(ranks.withColumnRenamed("rank", f"rank_{value}"), [*key, value])
    # The mean rank of n rows is (n + 1) / 2; ranks less that keep the sums small.
    totals = both.groupBy(*key).agg(F.sum("n").alias("students"))
    middle = (F.col("students") + 1) / 2
    x, y = F.col("rank_a") - middle, F.col("rank_b") - middle
    sums = ranked.join(totals, key).groupBy(*key, "students").agg(
        F.sum(x * y * F.col("n")).alias("xy"), F.sum(x * x * F.col("n")).alias("xx"), F.sum(y * y * F.col("n")).alias("yy")
    )
    found = F.when((F.col("xx") > 0) & (F.col("yy") > 0), F.col("xy") / F.sqrt("xx") / F.sqrt("yy"))
    correlation = F.when(found.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))
    return counted.select(*key).distinct().join(sums, key, "left").select(
        *key, F.coalesce("students", F.lit(0)).cast("bigint").alias("students"), correlation.alias("correlation")
    )


def score_correlations(spark: SparkSession, base: str) -> DataFrame:
    """How entrance rank, school, degree and course scores, age and placement of current students go together."""
    students = current_students(spark, base, [*MEASURES[:-1], "Is_Placed"], DEFAULT_AS_OF)
    placed = F.when(F.col("Is_Placed") == "Yes", 1).otherwise(0)
    return rank_correlations(students.withColumn("placed", placed), "course", MEASURES)
