"""Mixing the sources of a corpus to target weights.

Each source gets a share of all words by its weight, but never more than
``MOST_EPOCHS`` times its own words; what a small source can't take goes to the
others.  Within a source, documents are in the order of a hash.  A distributed
prefix sum of their sizes tells where the source's budget ends: documents before
the cut are taken once more than those after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 3
WEIGHTS = (1, 2, 3)
#: Ranges of the hash order that a source's prefix sum is split into.
RANGE_BITS = 10


def _records(docs: DataFrame) -> DataFrame:
    """One row per different document: id, source, size in words, place in the hash order, and how often it occurs."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        "doc_id",
        F.col("source").isNull().alias("unnamed"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        _order().alias("place"),
    ).groupBy("doc_id", "unnamed", "name", "size", "place").agg(F.count("*").alias("copies"))


def _order():
    return F.xxhash64(F.lit(7), F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``target`` words for each source, from rows of unnamed, name and source_size.

    Sources by name, the unnamed last, weigh ``WEIGHTS``, repeating.  The level
    of words per weight is the one at which all targets add up to all words.
    """
    every = Window.orderBy("unnamed", "name")  # a row for each source
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (F.pmod(F.row_number().over(every) - 1, F.lit(len(WEIGHTS))) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_EPOCHS)
    # sources that reach their limit first come first
    filled = Window.orderBy(F.col("most") / F.col("weight"), "unnamed", "name")
    upto, rest = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    both = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(both) - F.coalesce(F.sum("most").over(upto), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(rest))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.first(fits, ignorenulls=True).over(both)
    return rows.withColumn("target", F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))).select(
        "unnamed", "name", "source_size", "target"
    )


def _with_prefix_sums(records: DataFrame) -> DataFrame:
    """``before``: words of the source's documents that come earlier in the hash order."""
    ranged = records.withColumn("range", F.shiftrightunsigned("place", 64 - RANGE_BITS))
    keys = ["unnamed", "name"]
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*keys, "range").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    starts = sums.select(*keys, "range", F.coalesce(F.sum("words").over(earlier("range").partitionBy(*keys)), F.lit(0)).alias("start"))
    within = F.sum(F.col("size") * F.col("copies")).over(earlier("place", "doc_id", "size").partitionBy(*keys, "range"))
    return ranged.withColumn("within", F.coalesce(within, F.lit(0))).join(starts, [*keys, "range"]).withColumn(
        "before", F.col("start") + F.col("within")
    )


def _planned(docs: DataFrame) -> DataFrame:
    """Documents with their prefix sums, and their source's target, full epochs and words left for a last, partial one."""
    records = materialize(_records(docs))
    sizes = records.groupBy("unnamed", "name").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    budget = F.round("target").cast("long")
    targets = source_targets(sizes).withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0))
    targets = targets.withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    return _with_prefix_sums(records).join(targets, ["unnamed", "name"])


def words_taken(docs: DataFrame) -> DataFrame:
    """How many words of each document the mix takes; the document at a source's cut is taken in part.

    Returns one row per row of ``docs``: doc_id, size (words), source_size,
    target and taken.  A NULL text has no words; documents without source are a
    source of their own; equal rows stand next to each other in the order.
    Other columns of ``docs`` are ignored.
    """
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy")
    rows = _planned(docs).select("doc_id", "size", "source_size", "target", "epochs", "rest", "before", copy)
    last = F.least(F.greatest(F.col("rest") - F.col("before") - F.col("copy") * F.col("size"), F.lit(0)), F.col("size"))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs``, with all their columns, each as often as the mix takes it.

    Documents stay whole: the one at a source's cut is taken once more if more
    than half of it lies before the cut.  Equal rows are taken equally often.
    """
    inside = F.col("before") + F.col("size") * F.col("copies") / 2 < F.col("rest")
    # the hash order is unsigned: compare with the sign bit turned
    turned = F.col("place").bitwiseXOR(F.lit(-(2**63)))
    cuts = _planned(docs).groupBy("unnamed", "name").agg(F.first("epochs").alias("epochs"), F.max(F.when(inside, turned)).alias("last"))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"),
        F.col("source").isNull().alias("unnamed"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("name"), _order().alias("place"),
    )
    times = F.col("epochs") + F.when(turned <= F.col("last"), 1).otherwise(0)
    return (
        rows.join(cuts, ["unnamed", "name"]).withColumn("times", times.cast("int")).where("times > 0")
        .select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to the weights of their sources."""
    return words_taken(spark.read.parquet(f"{base_dir}/documents.parquet"))
