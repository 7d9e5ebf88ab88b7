"""Pack documents into training sequences next to lexically similar ones.

Documents are sorted by their most telling tokens, so that similar ones meet
wherever they are stored, and cut into shards.  Each shard has an inverted
index that ranks by BM25, with token frequencies and the mean length of all
documents.  A sequence starts with a document that is not used yet; the
index returns its nearest unused neighbours, which fill the rest.  The last
one is cut where the sequence ends, and what is left of it starts the next
sequence, so only the last sequence of a task is not full.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.word_tokens import word_tokenizer
from scrubline.sources.tables import read_table
from scrubline.sources.workspace import stored

WINDOW = 4096
#: Token that ends every document.
END_ID = 2
#: Tokens of documents, and documents, that one index holds at most.
SHARD_TOKENS, SHARD_DOCS = 2 << 20, 1 << 16
#: Documents sampled for each part of the sorted documents, to find where the parts begin.
SAMPLED = 50
#: Bytes of texts or ids that are worked on together.
PART_BYTES = 8 << 20
#: Telling tokens of a document that decide where it is sorted; the later ones part the many that share the first.
KEY_TOKENS = 4
#: Tokens that at least one in so many documents of an index hold are kept as a row for all its documents.
COMMON = 8
K1, B = 1.2, 0.75

_PIECE = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass
class Collection:
    """What BM25 has to know of all documents: how telling each token is, and the mean length."""

    rarity: np.ndarray
    mean_length: float
    n_docs: int = 0

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weight of tokens that documents of ``lengths`` hold ``counts`` times."""
        norm = K1 * (1 - B + B * lengths / self.mean_length)
        return (self.rarity[terms] * counts * (K1 + 1) / (counts + norm)).astype(np.float32)

    def sort_keys(self, docs: list[np.ndarray]) -> list[bytes]:
        """The tokens of each document that weigh most, heaviest first."""
        lengths = np.array([len(d) for d in docs])
        pairs = np.repeat(np.arange(len(docs)) * len(self.rarity), lengths) + np.concatenate(docs)
        pairs, counts = np.unique(pairs, return_counts=True)
        owners, terms = np.divmod(pairs, len(self.rarity))
        weights = self.weights(terms, counts, lengths[owners])
        telling = np.flatnonzero(weights > 0)
        order = telling[np.lexsort((-weights[telling], owners[telling]))]
        owners, tokens = owners[order], terms[order].astype(">u4")
        starts, ends = np.searchsorted(owners, [np.arange(len(docs)), np.arange(1, len(docs) + 1)])
        return [tokens[a:min(b, a + KEY_TOKENS)].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


class LexicalIndex:
    """An inverted index over token ids that ranks documents by BM25."""

    def __init__(self, docs: list[np.ndarray], collection: Collection):
        found = [np.unique(d, return_counts=True) for d in docs]
        owners = np.repeat(np.arange(len(docs), dtype=np.int32), [len(t) for t, _ in found])
        terms = np.concatenate([t for t, _ in found])
        lengths = np.array([len(d) for d in docs], np.float32)
        weights = collection.weights(terms, np.concatenate([c for _, c in found]), lengths[owners])
        telling = weights > 0
        owners, terms, weights = owners[telling], terms[telling], weights[telling]
        self._n = len(docs)
        self._terms = terms
        self._own = np.append(0, np.cumsum(np.bincount(owners, minlength=len(docs))))
        n_with = np.bincount(terms, minlength=1)
        common = np.flatnonzero(n_with * COMMON >= max(len(docs), COMMON))
        self._row = np.full(len(n_with), -1, np.int32)
        self._row[common] = np.arange(len(common))
        self._common = np.zeros((len(common), len(docs)), np.float32)
        rows = self._row[terms]
        self._common[rows[rows >= 0], owners[rows >= 0]] = weights[rows >= 0]
        rare = np.flatnonzero(rows < 0)
        order = rare[np.argsort(terms[rare], kind="stable")]
        self._owners, self._weights = owners[order], weights[order]
        n_with[common] = 0
        self._ends = np.cumsum(n_with)
        self._starts = self._ends - n_with

    def neighbours(self, doc: int, used: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` best unused documents that share a telling token with ``doc``, best first."""
        query = self._terms[self._own[doc]:self._own[doc + 1]]
        if not len(query):
            return query
        rows = self._row[query]
        query = query[rows < 0]
        sizes = self._ends[query] - self._starts[query]
        at = np.repeat(self._ends[query] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        scores = np.bincount(self._owners[at], self._weights[at], self._n) + self._common[rows[rows >= 0]].sum(axis=0)
        scores[used] = 0
        near = np.flatnonzero(scores)
        if len(near) > most:
            near = near[np.argpartition(-scores[near], most - 1)[:most]]
        return near[np.argsort(-scores[near], kind="stable")]


@dataclass
class Packer:
    """Fills sequences one after the other; ``take`` gives the finished pieces."""

    first_sequence: int
    with_ids: bool
    collection: Collection
    filled: int = 0
    rows: list[tuple] = field(default_factory=list)

    def put(self, doc_id: int | None, ids: np.ndarray, start: int, most: int) -> int:
        """Add a document's tokens from ``start``, at most ``most`` and no more than fit; returns the new start."""
        piece = ids[start:start + min(most, WINDOW - self.filled)]
        self.rows.append((
            doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids), self.first_sequence, self.filled,
            *([piece] if self.with_ids else []),
        ))
        self.filled += len(piece)
        if self.filled == WINDOW:
            self.first_sequence += 1
            self.filled = 0
        return start + len(piece)

    def pack(self, doc_ids: list[int | None], docs: list[np.ndarray]) -> None:
        """Place every token of a shard's documents."""
        index = LexicalIndex(docs, self.collection)
        used = np.zeros(len(docs), bool)
        for seed in range(len(docs)):
            current: int | None = None if used[seed] else seed
            while current is not None:
                used[current] = True
                start = 0
                # A document longer than what is left runs on over as many sequences as it needs.
                while start < len(docs[current]):
                    start = self.put(doc_ids[current], docs[current], start, WINDOW)
                # Every document has a token at least, so no more of them are needed than tokens fit.
                near = iter(index.neighbours(current, used, WINDOW - self.filled)) if self.filled else iter(())
                current = None
                for other in near:
                    if len(docs[other]) > WINDOW - self.filled:
                        current = int(other)
                        break
                    used[other] = True
                    self.put(doc_ids[other], docs[other], 0, WINDOW)
                    if not self.filled:
                        break

    def take(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.list_(pa.uint32())] * self.with_ids
        values = list(zip(*self.rows, strict=True)) if self.rows else [()] * len(kinds)
        self.rows = []
        names = [c.split()[0] for c in _PIECE.split(", ")] + ["ids"] * self.with_ids
        columns = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
        if self.with_ids:
            columns[-1] = columns[-1].cast(pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays(columns, names)


def _to_bytes(ids: np.ndarray) -> bytes:
    """Ids as bytes, all lower halves first: the upper ones are mostly zero and compress to nothing."""
    return ids.astype("<u4").view("<u2").reshape(-1, 2).T.tobytes()


def _from_bytes(column: pa.Array) -> list[np.ndarray]:
    halves = (np.frombuffer(value.as_buffer(), "<u2").reshape(2, -1) for value in column)
    return [low | high.astype(np.uint32) << 16 for low, high in halves]


def _parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows, with about ``PART_BYTES`` of ``column`` at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(sizes, dtype=np.int64) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(batch)]
        for begin, end in pairwise(cuts):
            if end > begin:
                yield batch.slice(begin, end - begin)


def _encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``doc_tokens`` and ``ids`` of every document, stored; ``row`` tells repeated rows apart."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokenizer(tokenizer)
        for part in _parts(batches, "text"):
            ids = [np.append(x, np.uint32(END_ID)) for x in tokens.encode(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(len, ids), pa.int64()), pa.array(map(_to_bytes, ids), pa.binary())],
                ["doc_id", "doc_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    coded = rows.mapInArrow(encode, "doc_id bigint, doc_tokens bigint, ids binary")
    return stored(coded.withColumn("row", F.monotonically_increasing_id()), "packing")


def _collection(coded: DataFrame) -> Collection:
    """Count over all documents; the driver gets one row for each token of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_with = np.zeros(1, np.int64)
        for part in _parts(batches, "ids"):
            found = np.bincount(np.concatenate([np.unique(x) for x in _from_bytes(part.column("ids"))]), minlength=len(n_with))
            found[:len(n_with)] += n_with
            n_with = found
        terms = np.flatnonzero(n_with)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n_with[terms])], ["term", "n_with"])

    counted = coded.select("ids").mapInArrow(count, "term bigint, n_with bigint").groupBy("term").agg(F.sum("n_with")).collect()
    n_docs, mean_length = coded.agg(F.count("*"), F.avg("doc_tokens")).first()
    terms, n_with = np.array(counted, np.int64).reshape(-1, 2).T
    rarity = np.zeros(terms.max(initial=0) + 1, np.float32)
    # Tokens that more than half of the documents hold tell nothing: their weight would not be positive.
    rarity[terms] = np.log(np.maximum((n_docs - n_with + 0.5) / (n_with + 0.5), 1))
    return Collection(rarity, mean_length or 1.0, n_docs)


def _starts(coded: DataFrame, collection: Collection) -> list[tuple[bytes, int]]:
    """Key and row where each part of the sorted documents after the first begins.

    Parts hold about the tokens of one index.  A sample is enough to find them; Spark's own
    partitioning by range would work out the keys of all documents once more.
    """
    parts = int(collection.n_docs * collection.mean_length // SHARD_TOKENS) + 1
    if parts == 1:
        return []

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "ids"):
            found = pa.array(collection.sort_keys(_from_bytes(part.column("ids"))), pa.binary())
            yield pa.RecordBatch.from_arrays([found, part.column("row"), part.column("doc_tokens")], ["key", "row", "doc_tokens"])

    some = coded.sample(min(1.0, SAMPLED * parts / collection.n_docs), seed=7).select("row", "doc_tokens", "ids")
    rows = some.mapInArrow(keys, "key binary, row bigint, doc_tokens bigint").collect()
    found = sorted((bytes(key), row, size) for key, row, size in rows)
    if not found:
        return []
    ends = np.cumsum([size for _, _, size in found])
    cuts = np.searchsorted(ends, ends[-1] * np.arange(1, parts) / parts)
    return [found[at][:2] for at in np.unique(cuts).tolist()]


def pack_documents(docs: DataFrame, tokenizer: str, with_ids: bool = True) -> DataFrame:
    """Cut ``docs`` into pieces that fill sequences of ``WINDOW`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the path of a tokenizer file on every executor.  A
    document is its tokens and ``END_ID``; a null or empty text is that id
    alone.  Each row is a piece: ``doc_id``, ``start`` and ``length`` in its
    document, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and, if wanted,
    the ``ids``.  Repeated rows are documents of their own.

    Neighbours are searched with all telling tokens of a document, in its own
    shard: ``SHARD_TOKENS`` tokens of documents that follow each other when all
    are sorted by their most telling tokens.
    """
    coded = _encoded(docs, tokenizer)
    collection = _collection(coded)

    starts = _starts(coded, collection)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "ids"):
            keys = collection.sort_keys(_from_bytes(part.column("ids")))
            parts = [bisect_right(starts, at) for at in zip(keys, part.column("row").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(keys, pa.binary()), pa.array(parts, pa.int32())], [*part.schema.names, "key", "part"]
            )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(TaskContext.get().partitionId() << 33, with_ids, collection)
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        size = 0
        for part in _parts(batches, "ids"):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), _from_bytes(part.column("ids")), strict=True):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
                if size >= SHARD_TOKENS or len(held) == SHARD_DOCS:
                    packer.pack(doc_ids, held)
                    yield packer.take()
                    doc_ids, held, size = [], [], 0
        if held:
            packer.pack(doc_ids, held)
            yield packer.take()

    placed = coded.select("doc_id", "row", "ids").mapInArrow(place, "doc_id bigint, row bigint, ids binary, key binary, part int")
    # Among documents with equal keys the row decides, so that a large group of them is spread as well.
    ordered = placed.repartitionById(len(starts) + 1, "part").sortWithinPartitions("key", "row")
    return ordered.select("doc_id", "ids").mapInArrow(pack, _PIECE + ", ids array<int>" * with_ids)


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pack every stored document; the pieces without their ids."""
    return pack_documents(read_table(spark, base, "documents"), tokenizer_path(), with_ids=False)


def pack_corpus(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack ``docs`` into sequences, ids included."""
    return pack_documents(docs, tokenizer_path())
