"""Rank documents for many queries at once by scanning their texts, without an index of documents.

The terms of all queries form one Aho-Corasick automaton.  Each term has a
blank on both sides there, and signs between terms are blanks in the texts, so
only whole terms match.  One scan counts in how many documents each term
occurs; a second one counts terms in each document, adds their weights to the
queries that hold them, and keeps the best documents of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table

#: Bytes of query texts whose terms one automaton holds.  More queries are searched part by part.
PART_BYTES = 4 << 20
#: Pairs of a document and a query whose scores are computed together.
BLOCK_SCORES = 1 << 21
#: Text bytes that are scanned before their scores are computed.
BLOCK_BYTES = 4 << 20
#: Share of a document's weight that depends on its length, in percent, and how fast repeats of a term stop to count.
BY_LENGTH, SATURATION = 75, 8
TOP = 10

#: Letters and digits stay, A to Z in lower case, as do all bytes of other alphabets; everything else parts terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Stands for a missing doc_id, so that such documents come last among equal ones.
_NO_ID = 2**63 - 1


def term_text(text: str | None) -> bytes:
    """The terms of a text in UTF-8, with blanks around and between them."""
    return b" " + (text or "").encode().translate(_TERM_BYTES) + b" "


@dataclass
class Queries:
    """The terms of some queries, and for each term the queries that hold it and how often."""

    ids: list
    terms: list[str]
    ends: np.ndarray
    holders: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        """From rows of a query's id and text."""
        held: dict[str, list[tuple[int, int]]] = {}
        for query, (_, text) in enumerate(rows):
            for term, times in Counter(term_text(text).decode().split(" ")).items():
                if term:
                    held.setdefault(term, []).append((query, times))
        pairs = np.array([p for ps in held.values() for p in ps], np.int64).reshape(-1, 2)
        ends = np.cumsum([len(ps) for ps in held.values()], dtype=np.int64)
        return cls([i for i, _ in rows], list(held), ends, pairs[:, 0], pairs[:, 1])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term} ", i)
        found.make_automaton()
        return found

    def add_to(self, scores: np.ndarray, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray) -> None:
        """Add what each term gains in its document to ``scores`` (documents by queries)."""
        starts = np.append(0, self.ends)[terms]
        sizes = self.ends[terms] - starts
        at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        np.add.at(scores.ravel(), np.repeat(docs, sizes) * len(self.ids) + self.holders[at], np.repeat(gains, sizes) * self.times[at])


@dataclass
class Scan:
    """Documents of a block: ids, number of terms, and how often each term of a query occurs."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _scans(batches: Iterator[pa.RecordBatch], queries: Queries, most_docs: int) -> Iterator[Scan]:
    """Run the automaton over all texts, block by block."""
    if not queries.terms:
        return
    automaton = queries.automaton()
    ids: list[int] = []
    lengths: list[int] = []
    owners: list[int] = []
    found: list[int] = []
    size = 0

    def scan() -> Scan:
        hits = np.repeat(np.arange(len(ids)), owners) * len(queries.terms) + np.array(found, np.int64)
        pairs, counts = np.unique(hits, return_counts=True)
        return Scan(np.array(ids, np.int64), np.array(lengths, np.int64), *np.divmod(pairs, len(queries.terms)), counts)

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            plain = term_text(text.as_py())
            before = len(found)
            found += [term for _, term in automaton.iter(plain.decode())]
            owners.append(len(found) - before)
            ids.append(doc_id.as_py() if doc_id.is_valid else _NO_ID)
            lengths.append(len(plain.split()))
            size += len(plain)
            if size >= BLOCK_BYTES or len(ids) == most_docs:
                yield scan()
                ids, lengths, owners, found, size = [], [], [], [], 0
    if ids:
        yield scan()


def _count(docs: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each term of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places hold the documents and the terms.
        counts = np.zeros(len(queries.terms) + 2, np.int64)
        for scan in _scans(batches, queries, BLOCK_SCORES):
            counts[:-2] += np.bincount(scan.terms, minlength=len(queries.terms))
            counts[-2:] += np.count_nonzero(scan.lengths), scan.lengths.sum()
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(counts[places])], ["place", "n"])

    rows = docs.mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect()
    counts = np.zeros(len(queries.terms) + 2, np.int64)
    for place, n in rows:
        counts[place] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


class Best:
    """The best documents of each query so far."""

    def __init__(self, n_queries: int, top: int):
        self._top = top
        self._least = np.ones(n_queries, np.int64)
        self._rows = np.zeros((0, 3), np.int64)

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        docs, queries = np.nonzero(scores >= self._least)
        rows = np.concatenate([self._rows, np.stack([queries, doc_ids[docs], scores[docs, queries]], axis=1)])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        ranks = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self._rows = rows[ranks < self._top]
        last = rows[ranks == self._top - 1]
        self._least[last[:, 0]] = last[:, 2]

    def take(self) -> np.ndarray:
        """Rows of a query's place, a document's id and its score."""
        return self._rows


def _search(docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    """The best documents of each task's part of ``docs`` for each query."""
    n_docs, n_terms, n_with = _count(docs, queries)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in n_with.tolist()], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), top)
        for scan in _scans(batches, queries, max(BLOCK_SCORES // max(len(queries.ids), 1), 1)):
            length = 100 - BY_LENGTH + BY_LENGTH * scan.lengths * n_docs // max(n_terms, 1)
            gains = weights[scan.terms] * (10**9 * scan.counts // (1000 * scan.counts + SATURATION * length[scan.docs]))
            scores = np.zeros((len(scan.doc_ids), len(queries.ids)), np.int64)
            queries.add_to(scores, scan.docs, scan.terms, gains)
            best.add(scan.doc_ids, scores)
        place, doc_id, score = best.take().T
        task = np.full(len(place), TaskContext.get().partitionId())
        items = pa.array([queries.ids[i] for i in place.tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [items, *map(pa.array, (place, doc_id, score, task))], ["item_id", "place", "doc_id", "score", "task"]
        )

    return docs.mapInArrow(search, "item_id bigint, place bigint, doc_id bigint, score bigint, task bigint")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` that match each of ``items`` best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Terms are runs of letters, digits and
    signs beyond ASCII.  The score is BM25 in whole numbers; only documents
    with a score above 0 are ranked, equal ones by ``doc_id``.  Texts that are
    null or have no terms match nothing.  Repeated documents are ranked each
    for themselves, those without an id after equal ones; repeated items are one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = -(-size // PART_BYTES) or 1
    found = []
    for part in range(n_parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()
        found.append(_search(docs, Queries.of(sorted(map(tuple, rows), key=str)), top).withColumn("part", F.lit(part)))
    best = reduce(DataFrame.unionByName, found)
    # Every task hands over its best; first the tasks of a group are compared, then the groups.
    order = [F.desc("score"), "doc_id"]
    in_group = Window.partitionBy("part", "place", F.pmod("task", F.lit(256))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(in_group)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("part", "place").orderBy(*order)))
    return best.where(F.col("rank") <= top).select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The stored documents that match each stored benchmark item best."""
    return search_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
