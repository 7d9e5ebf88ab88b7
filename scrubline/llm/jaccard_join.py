"""Near-duplicate documents by an exact Jaccard join of word n-grams.

A document is the set of its distinct word n-grams ("shingles").  Two
documents link when 100 * |intersection| >= percent * |union|.  The join
finds all links between different texts without comparing all pairs:

* Shingles are ordered rarest first, so a document's first few (its prefix)
  are the most telling.  Linked documents share a shingle of their prefixes.
* Of the pairs that share one, the length, positional and suffix filters
  drop those whose sizes, places in the prefix or spread of remaining
  shingles already rule a link out.
* What is left is verified once per pair on the whole sets.

Equal sets are joined as one *class*.  Where many classes share a shingle,
pairing all of them would be quadratic; components need only enough links to
connect them.  So a few pivots of each shingle are compared with the rest
first, and later passes compare only classes that are not yet in one
component.  The last pass takes every such pair, so no component is split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.wordhash import mix, shingle_hashes, word_hashes
from scrubline.operators.components import connected_components
from scrubline.sources.tables import read_table
from scrubline.sources.workspace import shared_root, stored

JOB = "near_duplicates"

#: Frequent shingles kept for the rarest-first order: at most this many, whatever the input's size.
FREQUENT_LIMIT = 1 << 18
#: Passes that compare pivots with the rest before all that is still apart is compared.
PIVOT_PASSES = 1
_COUNT_BLOCK = 1 << 21
#: Documents whose sets a task holds at once.
_FEW = 500


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Spark hands texts to Python in batches of few rows meanwhile, which bounds what both hold."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(_FEW))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _FEW):
            yield batch.slice(at, _FEW)


def shingle_sets(texts: pa.ChunkedArray | pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted hashes of its distinct shingles."""
    for words in word_hashes(texts):
        yield np.unique(shingle_hashes(words, width))


def _frequent_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of shingles common enough to crowd a prefix.

    Counts only decide the order of shingles, and any order gives right
    results, so tasks report only shingles that they saw repeatedly.  Of
    those, the most frequent are kept, no more than ``FREQUENT_LIMIT``, which
    bounds what reaches the driver and the tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(found[often].view(np.int64)), pa.array(counts[often], pa.int64())], ["shingle", "times"]
            )

        for batch in batches:
            for one in shingle_sets(batch.column("text"), width):
                held.append(one)
                size += len(one)
                if size >= _COUNT_BLOCK:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    counts = docs.select("text").mapInArrow(count, "shingle bigint, times bigint")
    sums = counts.groupBy("shingle").agg(F.sum("times").alias("times")).checkpoint()
    # How many shingles are seen how often; rare counts that are too many to keep go first.
    seen = sums.groupBy(F.least("times", F.lit(1 << 16)).alias("times")).count().orderBy(F.desc("times")).collect()
    least, kept = 1 << 16, 0
    for row in seen:
        kept += row["count"]
        if kept > FREQUENT_LIMIT:
            break
        least = row["times"]
    frequent = sums.where(F.col("times") >= least).toArrow()
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], frequent["times"].to_numpy()[order]


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares at least with any set it links to."""
    return -(-n * percent // 100)


def _prefixes(docs: DataFrame, width: int, percent: int, frequent: Broadcast) -> DataFrame:
    """Per document: set size, class (a hash of the set), prefix shingles and a summary of the whole set."""

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, times = frequent.value
        for batch in _few_rows(batches):
            sizes, classes, heads, parts = [], [], [], []
            for one in shingle_sets(batch.column("text"), width):
                n = len(one)
                sizes.append(n)
                classes.append(_class_of(one))
                parts.append(_summary(one))
                often = np.zeros(n, np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, one), len(common) - 1)
                    often = np.where(common[at] == one, times[at], 0)
                keep = n - _least_overlap(n, percent) + 1 if n else 0
                heads.append(one[np.argsort(often, kind="stable")[:keep]].view(np.int64))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                pa.array(heads, pa.list_(pa.int64())), pa.array(parts, pa.binary()),
            ], ["doc_id", "n", "cls", "prefix", "summary"])

    return docs.mapInArrow(prefix, "doc_id bigint, n bigint, cls bigint, prefix array<bigint>, summary binary")


def _class_of(one: np.ndarray) -> int:
    """A 64-bit hash of a whole set of shingles."""
    both = np.array([one.sum(dtype=np.uint64), mix(one).sum(dtype=np.uint64)])
    return int(shingle_hashes(both, 2).view(np.int64)[0])


def _summary(one: np.ndarray) -> bytes:
    """How many shingles of a set lie in each of equal parts of the range of hashes, up to 255.

    There is a part for every two to four shingles, in a number that is a power of two.
    """
    bits = max(1, len(one).bit_length() - 2)
    found = np.bincount((one >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(found, 255).astype(np.uint8).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """Shingles in which two sets differ at least, by their summaries."""
    parts = min(len(a), len(b))
    x, y = (np.minimum(np.frombuffer(s, np.uint8).reshape(parts, -1).sum(1, dtype=np.int64), 255) for s in (a, b))
    return int(np.abs(x - y).sum())


def _may_link(percent: int) -> Column:
    """Length and positional filters on two postings ``a`` and ``b`` of one shingle.

    A link needs 100 * shared >= percent * (n_a + n_b - shared).
    """
    both = F.col("a.n") + F.col("b.n")
    # The first shingle that two sets share is enough to find them, and all that they share lies from there on.
    shared = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    length = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    return length & ((100 + percent) * shared >= percent * both)


def _joined(pairs: DataFrame, found: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both classes from ``found``, as ``x`` and ``y``."""
    x = found.select(F.col("cls").alias("a"), F.col(column).alias("x"))
    y = found.select(F.col("cls").alias("b"), F.col(column).alias("y"))
    return pairs.join(x, "a").join(y, "b")


def _close(pairs: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Suffix filter: the pairs (a, b) whose summaries leave room for a link."""

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, both, x, y = (batch.column(c).to_pylist() for c in ("a", "b", "both", "x", "y"))
            # The shared shingles are half of what is left of both sets without the differences.
            keep = [
                (100 + percent) * (n - _least_difference(s, t)) >= 2 * percent * n for n, s, t in zip(both, x, y, strict=True)
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    members = pairs.select(F.explode(F.array("a", "b")).alias("cls")).distinct()
    summaries = prefixes.select("cls", "summary").join(members, "cls", "left_semi").dropDuplicates(["cls"])
    return _joined(pairs, summaries, "summary").mapInArrow(close, "a bigint, b bigint")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Class and whole shingle set of the documents ``ids``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            found = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays([
                pa.array([_class_of(one) for one in found], pa.int64()),
                pa.array([one.view(np.int64) for one in found], pa.list_(pa.int64())),
            ], ["cls", "set"])

    return docs.join(ids, "doc_id", "left_semi").select("text").mapInArrow(pack, "cls bigint, set array<bigint>")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets link; only their documents are read again."""

    members = pairs.select(F.explode(F.array("a", "b")).alias("cls")).distinct()
    # Stored, so that Spark knows their size and moves no texts if the ids are few.
    ids = stored(classes.join(members, "cls", "left_semi").select("doc_id"), JOB)
    both = _joined(pairs, _sets(docs, ids, width).dropDuplicates(["cls"]), "set")
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def _open_postings(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Postings, with component, of the shingles whose classes lie in more than one."""
    labelled = postings.join(labels, "cls")
    split = labelled.groupBy("shingle").agg(F.min("comp").alias("low"), F.max("comp").alias("high"))
    return labelled.join(split.where("low < high").select("shingle"), "shingle")


def _pivots(postings: DataFrame, step: int) -> DataFrame:
    """Two postings of every shingle: one picked by hash, one with the fewest rare shingles before it.

    Most shingles pick the same classes, and the second is near the middle of a group of varied copies.
    """
    order = F.xxhash64("cls", F.lit(step))
    picks = [
        F.min(F.struct(first.alias("first"), order.alias("order"), "cls", "comp", "n", "pos"))
        for first in (F.lit(0), F.col("pos"))
    ]
    found = postings.groupBy("shingle").agg(F.array_distinct(F.array(*[F.struct(
        *[p[c].alias(c) for c in ("cls", "comp", "n", "pos")]
    ) for p in picks])).alias("picked"))
    return found.select("shingle", F.inline("picked"))


def _outside_main(postings: DataFrame) -> DataFrame:
    """Postings outside one component of their shingle, which a hash picks and large components mostly win."""
    main = postings.groupBy("shingle").agg(F.min_by("comp", F.xxhash64("cls")).alias("main"))
    return postings.join(main, "shingle").where("comp <> main").drop("main")


def _pairs(some: DataFrame, postings: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of classes from different components that share a shingle and pass the filters."""
    a, b = some.alias("a"), postings.alias("b")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.comp") != F.col("b.comp")) & _may_link(percent))
    pair = F.least("a.cls", "b.cls").alias("a"), F.greatest("a.cls", "b.cls").alias("b")
    return met.select(*pair, (F.col("a.n") + F.col("b.n")).alias("both")).distinct()


def _components(postings: DataFrame, linked: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``cls`` and ``comp`` of every class with a posting; ``linked`` gives the pairs that link."""
    members = postings.select("cls").distinct().checkpoint()
    labels = members.select("cls", F.col("cls").alias("comp"))
    ranks = members.select(F.col("cls").alias("member"), F.col("cls").alias("rank"))
    memberships = tested = None
    for step in range(PIVOT_PASSES + 1):
        still = _open_postings(postings, labels).checkpoint()
        if still.isEmpty():
            break
        some = _pivots(still, step) if step < PIVOT_PASSES else _outside_main(still)
        pairs = _pairs(some, still, percent)
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), JOB)
        tested = pairs.select("a", "b") if tested is None else tested.unionByName(pairs.select("a", "b"))
        links = linked(pairs).checkpoint()
        found = links.select(F.explode(F.array("a", "b")).alias("member"), F.col("a").alias("grp"))
        memberships = found if memberships is None else memberships.unionByName(found)
        labels = connected_components(postings.sparkSession, memberships, ranks).select(
            F.col("member").alias("cls"), F.col("label").alias("comp")
        ).checkpoint()
    return labels


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  A-Z count as a-z and words end at ASCII white space.  The
    result has one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    A text of fewer than ``width`` words is one shingle.  A null, empty or
    blank text has none and links with nothing: its component is its own id.
    Repeated rows are copies like any other.  A row without ``doc_id`` gets
    the component of its copies that have one, else null.  Shingles and sets
    are compared by 64-bit hashes.
    """
    shared_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with _small_batches(docs.sparkSession):  # all that reads texts runs here
        return _grouped(docs, width, percent)


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_shingles(docs, width))
    prefixes = stored(_prefixes(docs, width, percent, frequent), JOB)

    classes = stored(prefixes.where("n > 0 and doc_id is not null").groupBy("cls").agg(
        F.min("doc_id").alias("doc_id"), F.first(F.struct("n", "prefix")).alias("one"),
    ).select("cls", "doc_id", "one.*"), JOB)
    postings = classes.select("cls", "n", F.posexplode("prefix").alias("pos", "shingle"))
    common = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    postings = postings.join(common.select("shingle"), "shingle").checkpoint()

    def linked(pairs: DataFrame) -> DataFrame:
        close = stored(_close(pairs, prefixes, percent), JOB)
        return _verified(close, classes, docs, width, percent)

    found = classes.select("cls", "doc_id").join(_components(postings, linked, percent), "cls", "left")
    found = found.withColumn("comp", F.coalesce("comp", "cls"))
    least = found.groupBy("comp").agg(F.min("doc_id").alias("component_id"))
    named = found.join(least, "comp").select("cls", "component_id")
    blank = F.when(F.col("n") == 0, F.col("doc_id"))
    return prefixes.select("doc_id", "n", "cls").join(named, "cls", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce(blank, F.col("component_id")).alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles and a similarity of 0.9."""
    return near_duplicates(read_table(spark, base, "documents"), width=3, percent=90)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates, that with the smallest id; same columns.

    Documents are near-duplicates by five-word shingles and a similarity of
    0.8.  Of repeated rows one stays.  Texts that share an id are judged apart,
    and a row without an id stays only if no copy has one.
    """
    key = F.xxhash64("doc_id", "text")
    groups = stored(near_duplicates(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id"), JOB)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    kept = docs.select(key.alias("key"), "doc_id").join(groups.distinct(), "key").groupBy("component_id").agg(first.alias("first"))
    copies = groups.select("key").distinct().join(kept.select("first.key"), "key", "left_anti")
    copies = stored(copies, JOB)
    # Only rows that come again are compared with each other; the texts of all others stay where they are.
    again = groups.groupBy("key").count().where("count > 1").select("key").join(copies, "key", "left_anti")
    again = stored(again, JOB)
    gone = copies.unionByName(again)
    once = docs.join(gone, key == gone["key"], "left_anti")
    repeated = docs.join(again, key == again["key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)
