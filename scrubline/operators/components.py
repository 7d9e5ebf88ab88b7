"""Connected components over memberships, by minimum labels with pointer jumping.

Records that share a value (a registration number, a company stem) belong
together, taken transitively.  Instead of linking every pair of records
in a group, which is quadratic in the group's size, each record is a
*member* linked to the *groups* it belongs to.  Every round

1. spreads the smallest label from members to their groups and back, with
   aggregations that Spark combines map-side,
2. passes a smaller label found by a member on to the member its old label
   names, so that whole trees move at once, and
3. replaces each label by the label of the member it names.

The third step doubles the distance a label travels, so a chain of n
members settles in about log n rounds.  Rounds repeat until no label
changes.  Each round's labels are checkpointed to the session's shared
checkpoint folder, which cuts the lineage so a lost executor recomputes one
round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.workspace import shared_root


def _next_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: ``member``, its new ``label`` and the ``old`` one."""
    group_min = links.join(labels, "member").groupBy("grp").agg(F.min("label").alias("label"))
    offered = links.join(group_min, "grp").select("member", "label", F.lit(None).alias("old"))
    own = labels.select("member", "label", F.col("label").alias("old"))
    spread = own.unionByName(offered).groupBy("member").agg(
        F.min("label").alias("label"), F.max("old").alias("old")
    ).checkpoint()
    moved = spread.where(F.col("label") < F.col("old")).select(
        F.col("old").alias("member"), "label", F.lit(None).alias("old")
    )
    hooked = spread.unionByName(moved).groupBy("member").agg(
        F.min("label").alias("label"), F.max("old").alias("old")
    )
    named = hooked.select(F.col("member").alias("named"), F.col("label").alias("further"))
    return hooked.join(named, F.col("label") == F.col("named"), "left").select(
        "member", F.least("label", "further").alias("label"), "old"
    )


def connected_components(spark: SparkSession, memberships: DataFrame, ranks: DataFrame) -> DataFrame:
    """Label every member with the least rank of its component.

    ``memberships`` has columns ``member`` and ``grp`` (one row per link;
    repeats are harmless).  ``ranks`` has ``member`` and ``rank``, one row
    per member, where ``rank`` is any orderable value (a struct orders
    field by field).  Members absent from ``memberships`` keep their own
    rank.  Returns ``member`` and ``label``.

    Rounds compare members, not ranks, so plain numbers as members and
    groups make them much cheaper than texts or structs do.
    """
    shared_root(spark)
    links = memberships.select("member", "grp").distinct().checkpoint()
    linked = ranks.join(links.select("member").distinct(), "member", "left_semi")
    labels = linked.select("member", F.col("member").alias("label")).checkpoint()
    changed = True
    while changed:
        new = _next_labels(links, labels).checkpoint()
        labels = new.select("member", "label")
        changed = not new.where(F.col("label") < F.col("old")).isEmpty()
    least = labels.join(ranks, "member").groupBy("label").agg(F.min("rank").alias("found"))
    found = labels.join(least, "label").select("member", "found")
    return ranks.join(found, "member", "left").select("member", F.coalesce("found", "rank").alias("label"))
