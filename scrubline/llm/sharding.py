"""Cut a corpus into shards of limited size by extendible hashing.

Every document has a 64-bit address.  A shard is named by the first bits of
its documents' addresses; while a shard is larger than the limit, it alone is
split on a further bit.  Addresses start with a hash of the document's id, so
the same ids stay together unless they alone overflow a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.sources.tables import read_table
from scrubline.sources.workspace import stored

SHARD_BYTES = 32 << 20
_ROW = "row number of the corpus"


def _address() -> Column:
    """32 bits of the id's hash, then 32 bits that tell rows of one id apart."""
    row = F.xxhash64("doc_id", _ROW)
    return F.shiftleft(F.xxhash64("doc_id"), 32).bitwiseOR(row.bitwiseAND(F.lit(0xFFFFFFFF)))


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The shard of every row of ``docs``, which has ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8; null counts as
    empty), ``shard`` (the bits that name it; empty if one shard holds all)
    and ``shard_bytes``, its size.  Only a shard of one document can be larger
    than the limit.  Repeated ids, and rows without one, share a hash and are
    spread over as many shards as they need.
    """
    return _assigned(docs.withColumn(_ROW, F.monotonically_increasing_id()), shard_bytes).drop(_ROW)


def _directory_bits(rows: DataFrame, shard_bytes: int) -> int:
    """A few bits more than shards of average size need.  What is too large even so is split further afterwards."""
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    return min(64, (total // shard_bytes).bit_length() + 2)


def _directory(rows: DataFrame, bits: int, shard_bytes: int) -> DataFrame:
    """The ``shard`` of each ``bucket`` of ``bits`` bits: the fewest of them that name a small enough shard, or else all."""
    buckets = rows.groupBy(_first_bits(F.lit(bits)).alias("bucket")).agg(F.sum("n_bytes").alias("n_bytes"))
    named = buckets.select("bucket", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).select(
        "*", F.substring("bucket", F.lit(1), F.col("depth")).alias("shard")
    )
    small = named.groupBy("shard").agg(F.sum("n_bytes").alias("all_bytes")).where(F.col("all_bytes") <= shard_bytes)
    first = named.join(small, "shard").groupBy("bucket").agg(F.min("depth").alias("depth"))
    return buckets.join(first, "bucket", "left").select(
        "bucket", F.substring("bucket", F.lit(1), F.coalesce("depth", F.lit(bits))).alias("shard")
    )


def _assigned(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """``assign_shards`` for documents whose rows are numbered in ``_ROW``."""
    rows = stored(docs.select(
        "doc_id", _ROW, F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), _address().alias("address")
    ), "sharding")
    bits = _directory_bits(rows, shard_bytes)
    directory = stored(_directory(rows, bits, shard_bytes), "sharding")
    large = rows.withColumn("bucket", _first_bits(F.lit(bits))).join(directory, "bucket").drop("bucket")
    placed = None
    while placed is None or not large.isEmpty():
        sizes = large.groupBy("shard").agg(
            F.sum("n_bytes").alias("shard_bytes"), F.min("address").bitwiseXOR(F.max("address")).alias("differ")
        )
        # Bits on which all of a shard agree split nothing and are passed over.
        common = F.when(F.col("differ") == 0, 64).otherwise(64 - F.length(F.bin("differ")))
        sized = large.join(sizes.select("shard", "shard_bytes", common.alias("common")), "shard").checkpoint()
        fits = (F.col("shard_bytes") <= shard_bytes) | (F.col("common") == 64)
        done = sized.where(fits).select("doc_id", _ROW, "n_bytes", "shard", "shard_bytes")
        placed = done if placed is None else placed.unionByName(done)
        large = sized.where(~fits).select("doc_id", _ROW, "n_bytes", "address", _first_bits(F.col("common") + 1).alias("shard"))
    return placed


def _first_bits(n: Column) -> Column:
    return F.substring(F.lpad(F.bin("address"), 64, "0"), F.lit(1), n)


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write every row of ``docs`` as Parquet to ``path``, one folder per shard (see ``assign_shards``).

    A folder's name is an ``s`` and the bits of its shard.  ``path`` must not exist yet.
    """
    rows = stored(docs.withColumn(_ROW, F.monotonically_increasing_id()), "sharding")
    shards = _assigned(rows, shard_bytes).select(_ROW, F.concat(F.lit("s"), "shard").alias("shard"))
    rows.join(shards, _ROW).drop(_ROW).repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """The shard of every stored document."""
    return assign_shards(read_table(spark, base, "documents"))
