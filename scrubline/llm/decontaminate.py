"""Find benchmark texts inside documents by greedy string tiling.

Runs of words that a document shares with a test item are laid over the item
like tiles: the longest first, none overlapping another in the document or the
item.  What share of the item's words the tiles cover tells whether the item
leaked, even if its sentences were put in another order.  Shared runs start
from equal hashes of a few neighbouring words (Karp-Rabin).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.wordhash import PUNCTUATION, shingle_hashes, word_hashes
from scrubline.sources.tables import read_table

#: Words of the shortest tile.
TILE_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.6
#: Bytes of test items that tasks hold at once; a larger benchmark is searched in blocks.
BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class ItemIndex:
    """Every run of ``TILE_WORDS`` words of some test items, sorted by hash."""

    item_ids: np.ndarray
    n_words: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, item_ids: np.ndarray, texts: pa.Array) -> ItemIndex:
        words = list(word_hashes(texts, PUNCTUATION))
        runs = [shingle_hashes(w, TILE_WORDS) if len(w) >= TILE_WORDS else w[:0] for w in words]
        hashes = np.concatenate([np.zeros(0, np.uint64), *runs])
        sizes = np.array([len(r) for r in runs], int)
        order = np.argsort(hashes, kind="stable")
        places = np.concatenate([np.zeros(0, int), *[np.arange(n) for n in sizes]])
        return cls(item_ids, np.array([len(w) for w in words], int), hashes[order],
                   np.repeat(np.arange(len(runs)), sizes)[order], places[order])

    def leaks(self, words: np.ndarray) -> list[tuple[int, float, int]]:
        """Items that leaked into a text: number here, covered share and number of tiles."""
        if len(words) < TILE_WORDS or not len(self.hashes):
            return []
        runs = shingle_hashes(words, TILE_WORDS)
        first = np.searchsorted(self.hashes, runs)
        shared = np.flatnonzero(self.hashes[np.minimum(first, len(self.hashes) - 1)] == runs)
        if not len(shared):
            return []
        first = first[shared]
        times = np.searchsorted(self.hashes, runs[shared], side="right") - first
        at = np.repeat(shared, times)
        entry = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        items, places = self.items[entry], self.places[entry]
        found = []
        for item in np.unique(items):
            own = items == item
            # No tiling covers more than the runs do together.
            reach = len(np.unique(places[own][:, None] + np.arange(TILE_WORDS)))
            if reach >= COVERAGE * self.n_words[item]:
                covered, tiles = greedy_tiles(at[own], places[own], len(words), self.n_words[item])
                if covered >= COVERAGE * self.n_words[item]:
                    found.append((int(item), covered / self.n_words[item], tiles))
        return found


def greedy_tiles(at: np.ndarray, places: np.ndarray, n_text: int, n_item: int) -> tuple[int, int]:
    """Words of an item covered by tiles, and their number.

    A shared run of ``TILE_WORDS`` words starts at word ``at`` of the text and
    ``places`` of the item.
    """
    order = np.lexsort((at, at - places))
    at, places = at[order], places[order]
    new = np.flatnonzero(np.diff(at - places, prepend=np.nan) != 0)
    new = np.union1d(new, np.flatnonzero(np.diff(at, prepend=-2) != 1))
    lengths = np.diff(np.append(new, len(at))) + TILE_WORDS - 1
    open_runs = [(-int(n), int(a), int(p)) for n, a, p in zip(lengths, at[new], places[new], strict=True)]
    heapq.heapify(open_runs)
    in_text, in_item = np.zeros(n_text, bool), np.zeros(n_item, bool)
    tiles = 0
    while open_runs and not in_item.all():
        n, a, p = heapq.heappop(open_runs)
        taken = in_text[a:a - n] | in_item[p:p - n]
        if not taken.any():
            in_text[a:a - n] = in_item[p:p - n] = True
            tiles += 1
            continue
        # What longer tiles left of this run competes again if it is long enough.
        edges = np.flatnonzero(np.diff(~taken, prepend=False, append=False))
        for start, end in zip(edges[::2], edges[1::2], strict=True):
            if end - start >= TILE_WORDS:
                heapq.heappush(open_runs, (int(start - end), a + int(start), p + int(start)))
    return int(in_item.sum()), tiles


def _item_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The test items in blocks of about ``BLOCK_BYTES`` of text; equal texts count as the one with the least id."""
    spark = benchmark.sparkSession
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        index = ItemIndex.of(part["item_id"].to_numpy(), pa.array(part["text"], pa.string()))
        yield spark.sparkContext.broadcast(index)


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and test items that leaked into them.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``item_id``,
    ``coverage`` (share of the item's words under tiles) and ``n_tiles``.  A-Z
    count as a-z and punctuation as space.  Items of fewer than ``TILE_WORDS``
    words are too short to tell and never leak; null and empty texts hold
    nothing.  Repeated rows are reported once each.
    """
    found = None
    for items in _item_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            index = items.value
            for batch in batches:
                rows = [
                    (row, *leak) for row, words in enumerate(word_hashes(batch.column("text"), PUNCTUATION))
                    for leak in index.leaks(words)
                ]
                at, item, coverage, tiles = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(at, pa.int64())),
                    pa.array(index.item_ids[list(item)].astype("int64"), pa.int64()),
                    pa.array(coverage, pa.float64()), pa.array(tiles, pa.int64()),
                ], ["doc_id", "item_id", "coverage", "n_tiles"])

        part = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
            search, "doc_id bigint, item_id bigint, coverage double, n_tiles bigint"
        )
        found = part if found is None else found.unionByName(part)
    return found


def document_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that leaked into a stored document."""
    return leaked_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def drop_leaking_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents into which no benchmark item leaked; same columns."""
    for items in _item_blocks(read_table(spark, base, "benchmark")):

        def clean(batches: Iterator[pa.RecordBatch], items: Broadcast = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [not items.value.leaks(w) for w in word_hashes(batch.column("text"), PUNCTUATION)]
                yield batch.filter(pa.array(kept, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
