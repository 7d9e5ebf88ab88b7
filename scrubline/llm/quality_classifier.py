"""Text quality by compression: which of two dictionaries makes a text smaller?

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad.  A text like the good ones compresses better with the first.
The difference of both compressed sizes, taken per byte of text and per
compressed byte, goes through a logistic curve that is fitted on further
labelled texts, which makes it the chance that the text is good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table

#: Score from which a text counts as good.
GOOD_SCORE = 0.7
#: Score below which a corpus filter drops a text: one that is more likely bad than good.
BAD_SCORE = 0.5
DICTIONARY_BYTES = 112_640
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two dictionaries and the logistic curve over their compressed sizes; pickles to about 250 kB."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    share_good: float

    def scorer(self) -> Callable[[Iterable[str | None]], np.ndarray]:
        """A function that scores texts; it holds compressors, so build it where it is used."""
        sizes = _measure(self.good, self.bad)

        def score(texts: Iterable[str | None]) -> np.ndarray:
            found = sizes(texts)
            chance = 1 / (1 + np.exp(-np.clip(_features(found) @ np.array(self.weights), -30, 30)))
            return np.where(found[:, 0] > 0, chance, self.share_good)

        return score


def _measure(good: bytes, bad: bytes) -> Callable[[Iterable[str | None]], np.ndarray]:
    """Per text: its bytes, then its compressed bytes with the good and the bad dictionary."""
    tools = [
        zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False
        )
        for d in (good, bad)
    ]

    def sizes(texts: Iterable[str | None]) -> np.ndarray:
        rows = []
        for text in texts:
            data = (text or "").encode()
            rows.append((len(data), *(len(t.compress(data)) for t in tools)))
        return np.array(rows, float).reshape(-1, 3)

    return sizes


def _features(sizes: np.ndarray) -> np.ndarray:
    length, good, bad = np.maximum(sizes, 1).T
    return np.column_stack([
        np.ones(len(length)), 10 * (bad - good) / length, 10 * (bad - good) / (bad + good), good / length, bad / length
    ])


def _dictionary(texts: list[str]) -> bytes:
    samples = [t.encode() for t in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: their plain text serves
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge, which keeps separable classes finite."""
    w = np.zeros(x.shape[1])
    ridge = 1e-3 * np.eye(len(w))
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, sample_bytes: int = 32_768) -> CompressionModel:
    """Build the dictionaries and the curve from labelled texts.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other
    values are ignored.  At most ``sample_rows`` texts of each label are used,
    picked by a hash of their id, and only texts of at most ``sample_bytes``
    bytes, so what reaches the driver is bounded.  Half of them build the
    dictionaries, half fit the curve.  Without texts of both labels every
    score is the share of good labels, or 0.5 without any labels.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    picked = [
        known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for q in (0, 1)
    ]
    # At most twice sample_rows ids: a bounded broadcast, so texts stay where they are.
    sample = docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").where(
        F.octet_length("text").between(1, sample_bytes)
    )
    rows = sample.select("quality", "text", F.xxhash64("doc_id").alias("order")).toPandas()
    rows = rows.sort_values(["order", "text"])
    texts = {q: rows.loc[rows["quality"] == q, "text"].tolist()[:sample_rows] for q in (0, 1)}
    if min(map(len, texts.values())) < 2:
        return _constant(share)
    good, bad = _dictionary(texts[1][::2]), _dictionary(texts[0][::2])
    rest = [texts[0][1::2], texts[1][1::2]]
    x = _features(_measure(good, bad)(rest[0] + rest[1]))
    y = np.repeat([0.0, 1.0], list(map(len, rest)))
    weight = np.where(y == 1, share / len(rest[1]), (1 - share) / len(rest[0])) * len(y)
    return CompressionModel(good, bad, tuple(_fit_logistic(x, y, weight)), share)


def _constant(share: float) -> CompressionModel:
    edge = np.clip(share, 1e-9, 1 - 1e-9)
    return CompressionModel(b"good", b"bad", (float(np.log(edge / (1 - edge))), 0.0, 0.0, 0.0, 0.0), share)


def quality_score(model: CompressionModel, text: Column) -> Column:
    """Chance from 0 to 1 that a text is good; a null or empty text gets the share of good labels."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scorer()(texts))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Documents kept from training, a quarter of all by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; labels of the held-out quarter are not learnt from."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id")))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(fit_quality(docs, labels), F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, does not reject; same columns."""
    model = fit_quality(docs.select("doc_id", "text"), read_table(spark, base, "labels"))
    return docs.where(quality_score(model, F.col("text")) >= BAD_SCORE)
