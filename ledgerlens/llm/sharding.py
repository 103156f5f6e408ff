"""Placing records in shards by rendezvous hashing.

Every shard draws a number from the record's key; the highest number, scaled by
the shard's weight, wins.  The place depends on the key and the shards alone, so
a new shard takes its share from all others and no record moves between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

SHARDS = 40
#: Hash parts that each shard is numbered in.
PARTS = 1024


def share_of(number: Column) -> Column:
    """A hash as a number between 0 and 1, both excluded, so that its logarithm is finite and not 0."""
    return F.least(F.greatest(number / F.lit(2.0**64) + 0.5, F.lit(1e-300)), F.lit(1 - 2.0**-53))


def _bid(key: Column, shard: int, weight: float) -> Column:
    share = share_of(F.xxhash64(key, F.lit(shard)))
    return F.struct((-F.lit(float(weight)) / F.ln(share)).alias("bid"), F.lit(shard).alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0 on, that wins the record; a shard's share is its weight's. NULL is a key like others."""
    return F.array_max(F.array(*[_bid(key, k, w) for k, w in enumerate(weights)]))["shard"]


def into_shards(docs: DataFrame, key: str = "doc_id", weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """``docs`` with the column ``shard``, which replaces any column of that name. No row moves."""
    return docs.withColumn("shard", shard_of(F.col(f"`{key}`"), weights))


def numbered_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and gapless slot of every document, and its shard if there were one more.

    Returns one row per row of ``docs``: doc_id, size (UTF-8 bytes of the text
    and 16), text_crc32, shard, slot and grown_shard.  A NULL text has no bytes.
    Documents without an id share a shard.  Repeated rows are numbered one after
    another.  Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = materialize(
        rows.groupBy("doc_id", "size", "text_crc32").agg(F.count("*").alias("copies"))
        .withColumn("shard", shard_of(F.col("doc_id"), [1.0] * shards))
        .withColumn("grown_shard", shard_of(F.col("doc_id"), [1.0] * (shards + 1)))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(PARTS)).cast("int"))
    )
    before = lambda order, *keys: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("shard", "part").agg(F.sum("copies").alias("n"))
    starts = sums.select("shard", "part", F.coalesce(F.sum("n").over(before(["part"], "shard")), F.lit(0)).alias("start"))
    # shards * PARTS rows at most
    found = placed.join(F.broadcast(starts), ["shard", "part"])
    within = F.coalesce(F.sum("copies").over(before(["doc_id", "size", "text_crc32"], "shard", "part")), F.lit(0))
    return found.withColumn("first", F.col("start") + within).select(
        "doc_id", "size", "text_crc32", "shard", F.explode(F.sequence("first", F.col("first") + F.col("copies") - 1)).alias("slot"), "grown_shard"
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place all documents in ``SHARDS`` shards by their id."""
    placed = numbered_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
