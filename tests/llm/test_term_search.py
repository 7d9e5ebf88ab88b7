"""Ranked documents, compared with a plain calculation over all pairs of documents and items."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

from scrubline.llm import term_search
from scrubline.llm.term_search import benchmark_matches, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, top=10):
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counted if c)
    n_terms = sum(sum(c.values()) for _, c in counted)
    n_with = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        found = []
        for doc_id, counts in counted:
            length = 25 + 75 * sum(counts.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_with[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in _terms(text)
            )
            if score > 0:
                found.append((-score, math.inf if doc_id is None else doc_id))
        rows += [(item, rank, None if d == math.inf else d, -s) for rank, (s, d) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows, key=str)


def _made_up(seed, n):
    rng = random.Random(seed)
    words = ["River", "stone", "don't", "x-1", "ÉTÉ", "中文", "i̇", "a", "the", "the", "42"] + [f"w{i}" for i in range(40)]
    return [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("part_bytes", [1 << 22, 300])
def test_against_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(term_search, "PART_BYTES", part_bytes)
    docs = list(enumerate(_made_up(1, 150))) + [(200, None), (201, ""), (202, " .,\n"), (203, "the stone"), (204, "the stone"), (204, "the stone"),
                                                (None, "River river"), (None, "River river")]
    items = list(enumerate(_made_up(2, 12))) + [(50, None), (51, ""), (52, "river the the river"), (53, "unknown")]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 rank", "'x' item_id").repartition(7)
    found = search_documents(rows, spark.createDataFrame(items + items[:2], "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == _ranked(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "two")], "item_id bigint, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0


def test_stored_tables(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    items = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).select("item_id", "text").collect()
    assert sorted(map(tuple, benchmark_matches(spark, sf0001).collect()), key=str) == _ranked(docs, items)
