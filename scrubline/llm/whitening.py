"""Whiten embeddings with covariances that are exact.

Entries become whole numbers.  The rows of a block lay each bit of each
dimension side by side in a row of bits.  The sum of the products of two
dimensions is then the number of bits that each pair of their bit rows has in
common, weighted by powers of two.  Counts and their sums are exact, and the
covariance is centred in whole numbers, so nothing is lost before the
eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table

#: Entries are multiplied by SCALE and rounded down; those beyond MOST after that count as MOST.
SCALE, MOST = 64, 1 << 40
COMPONENTS = 16
#: Rows whose bits are packed together.
BLOCK_ROWS = 1 << 14
#: Eigenvalues below this share of the largest are zero but for rounding.
LEAST_SHARE = 1e-12


def product_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the products of each two columns of ``values``, whole numbers of which none is negative."""
    width = int(values.max(initial=0)).bit_length()
    # Beyond 63 bits only Python's integers are exact.
    kind = np.int64 if 2 * width + len(values).bit_length() < 63 else object
    columns = np.ascontiguousarray(values.T)
    planes = []
    for bit in range(width):
        ones = np.packbits((columns >> bit & 1).astype(bool), axis=1)
        planes.append(np.pad(ones, ((0, 0), (0, -ones.shape[1] % 8))).view(np.uint64))
    sums = np.zeros((values.shape[1],) * 2, kind)
    for a, left in enumerate(planes):
        for b, right in enumerate(planes[a:], a):
            common = np.stack([np.bitwise_count(right & row).sum(axis=1, dtype=np.int64) for row in left]).astype(kind)
            sums += common * (1 << a + b) if a == b else (common + common.T) * (1 << a + b)
    return sums


@dataclass
class Moments:
    """Number of vectors, sums of their entries, and sums of the products of each two dimensions."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def add(self, values: np.ndarray) -> None:
        """Add vectors of whole numbers, the rows of ``values``."""
        # Bits need numbers from 0 on, so each dimension is shifted by its least entry and back.
        least = values.min(axis=0)
        shifted = values - least
        sums, least = shifted.sum(axis=0).astype(object), least.astype(object)
        self.products = self.products + (
            product_sums(shifted) + np.outer(least, sums) + np.outer(sums, least) + len(values) * np.outer(least, least)
        )
        self.sums = self.sums + sums + len(values) * least
        self.n += len(values)

    def covariance(self) -> np.ndarray:
        return ((self.n * self.products - np.outer(self.sums, self.sums)) / self.n**2).astype(float)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moments(vectors: DataFrame, dimensions: int) -> Moments:
    """Moments of ``vectors.x``; the driver gets one row for each two dimensions."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Moments(0, np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object))
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                found.add(_matrix(batch.column("x").slice(at, BLOCK_ROWS)))
        # The sums are the row after the products, and the number of vectors comes last.
        whole = np.concatenate([found.products.ravel(), found.sums, [found.n]])
        places = np.flatnonzero(whole)
        numbers = pa.array(map(Decimal, whole[places].tolist()), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(places), numbers], ["place", "number"])

    summed = vectors.mapInArrow(add_up, "place bigint, number decimal(38, 0)").groupBy("place").agg(F.sum("number"))
    whole = np.zeros(dimensions * (dimensions + 1) + 1, object)
    for place, number in summed.collect():
        whole[place] = int(number)
    return Moments(whole[-1], whole[-1 - dimensions:-1], whole[:-1 - dimensions].reshape(dimensions, dimensions))


def _numbers(vector: Column) -> Column:
    most = F.lit(float(MOST))
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * SCALE, most), -most)))


def _usable(vector: Column) -> Column:
    """Vectors with entries, all of them finite numbers."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False)
    )


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the main components of all distinct ones, each scaled to variance 1.

    ``embeddings`` has ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null or empty, hold null or non-finite entries, or have
    another length than most are left out.  Entries count as ``floor(64 * c)``.
    For each other row and component (numbered from 1 by falling variance, at
    most ``components``, none without variance) the result has ``n``, the
    number of distinct vectors; ``deviation``, n * n times the squared distance
    from their mean, exact, or null if that exceeds a bigint; ``whitened``, the
    projection; ``explained``, the component's share of the variance; and
    ``identity_error``, how far the covariance of ``whitened`` is from the
    identity at most.  Repeated rows are returned each for themselves.
    """
    rows = embeddings.where(_usable(F.col("embedding"))).select("vec_id", _numbers(F.col("embedding")).alias("x"))
    sizes = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    dimensions = sizes["size"] if sizes else 1
    rows = rows.where(F.size("x") == dimensions)
    fit = _moments(rows.select("x").distinct(), dimensions)
    covariance = fit.covariance() if fit.n else np.zeros((dimensions, dimensions))
    variances, vectors = np.linalg.eigh(covariance)
    main = [i for i in np.argsort(-variances)[:components] if variances[i] > LEAST_SHARE * variances[-1]]
    scaled = vectors[:, main] / np.sqrt(variances[main])
    explained = variances[main] / max(np.trace(covariance), np.finfo(float).tiny)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(main))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            # From the mean, times n.
            away = _matrix(batch.column("x")).astype(object) * fit.n - fit.sums
            squares = (away * away).sum(axis=1)
            whitened = (away / fit.n).astype(float) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([s if s < 1 << 63 else None for s in squares], pa.int64()),
                 pa.array(list(whitened), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    projected = rows.mapInArrow(project, f"vec_id {kind}, deviation bigint, whitened array<double>")
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every stored embedding, whitened."""
    return whiten(read_table(spark, base, "embeddings"))
