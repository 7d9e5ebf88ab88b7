"""Connected components: chains, shared groups and members without links."""

from __future__ import annotations

import random

from scrubline.operators import components


def _label(spark, links, members):
    memberships = spark.createDataFrame(links, "member bigint, grp string")
    ranks = spark.createDataFrame([(m, m) for m in members], "member bigint, rank bigint")
    return {r["member"]: r["label"] for r in components.connected_components(spark, memberships, ranks).collect()}


def test_long_chain_is_one_component_in_few_rounds(spark, monkeypatch):
    rounds = []
    one_round = components._next_labels
    monkeypatch.setattr(components, "_next_labels", lambda *a: rounds.append(1) or one_round(*a))
    n = 1500
    order = list(range(n))
    random.Random(5).shuffle(order)
    links = [(m, f"g{i + d}") for i, m in enumerate(order) for d in (0, 1)]
    assert set(_label(spark, links, range(n)).values()) == {0}
    assert len(rounds) <= 16


def test_groups_join_members_and_others_stay_alone(spark):
    links = [(1, "a"), (2, "a"), (3, "b"), (2, "b"), (5, "c"), (6, "c"), (6, "c")]
    assert _label(spark, links, [1, 2, 3, 4, 5, 6]) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5}


def test_no_links(spark):
    assert _label(spark, [], [7]) == {7: 7}


def test_rounds_compare_members_and_components_take_the_least_rank(spark, monkeypatch):
    kinds = set()
    one_round = components._next_labels
    monkeypatch.setattr(
        components, "_next_labels", lambda links, labels: kinds.add(dict(labels.dtypes)["label"]) or one_round(links, labels)
    )
    memberships = spark.createDataFrame([(1, 7), (2, 7), (2, 8), (3, 8), (5, 9)], "member bigint, grp bigint")
    ranks = spark.createDataFrame([(1, "c"), (2, "b"), (3, "a"), (4, "d"), (5, "e")], "member bigint, rank string")
    found = {r["member"]: r["label"] for r in components.connected_components(spark, memberships, ranks).collect()}
    assert found == {1: "a", 2: "a", 3: "a", 4: "d", 5: "e"}
    assert kinds == {"bigint"}
