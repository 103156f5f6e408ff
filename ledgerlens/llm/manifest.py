"""A tree of digests over a corpus, and the proof that a received copy of a document belongs to it.

Every document is a leaf.  Within a language, leaves lie in the order of their
ids, and every ``FAN`` consecutive nodes have a parent whose digest covers
theirs, until one node remains; the languages' last nodes are joined to one root
in the same way.  The levels are written as rows that name their parent.  A
recursive query then climbs from each run of leaves to the root: at each step it
appends the siblings' digests to the proof and folds them with the digest that
came up from the received copy.  Only the copy that was not changed ends in the
published root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.session import materialize

FAN = 8
#: The columns of a document that its leaf covers, before the text.
FIELDS = ("doc_id", "source", "lang", "n_chars")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: From each run of leaves upwards.  Leaves of one run share all siblings above it, so they climb in one row.
CLIMB = """
WITH RECURSIVE climb AS (
    SELECT node AS run, node, folded, X'' AS path FROM {runs}
    UNION ALL
    SELECT c.run, l.parent,
           transform(c.folded, d -> unhex(sha2(lower(hex(concat(l.before, d, l.after))), 256))),
           concat(c.path, l.before, l.after)
    FROM climb c JOIN {links} l ON c.node = l.node
)
SELECT run, folded, path FROM climb WHERE node = {root}
"""


def leaf_digest(text: Column) -> Column:
    """SHA-256 over ``FIELDS`` and ``text``: each as its length in bytes, a colon and the value, or as ``-`` where it is NULL."""
    values = [*[F.col(c).cast("string") for c in FIELDS], text.cast("string")]
    coded = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*coded), 256))


def _joined(digests: Column) -> Column:
    """One digest over several, taken as hexadecimal text."""
    return F.unhex(F.sha2(F.array_join(_texts(digests), ""), 256))


def _texts(digests: Column) -> Column:
    return F.transform(digests, lambda d: F.lower(F.hex(d)))


def _leaves(docs: DataFrame, received: Column) -> DataFrame:
    """Digest of each document as published and as received, with its tree, its place there and the number of leaves.

    Sorted ranges are numbered side by side; where each range starts in its tree follows from the ranges' sizes.
    """
    tree = F.coalesce(F.concat(F.lit(":"), F.col("lang").cast("string")), F.lit(""))
    digests = materialize(docs.select(tree.alias("tree"), "doc_id", leaf_digest(F.col("text")).alias("leaf"), leaf_digest(received).alias("received")))
    order = [F.col("tree"), F.col("doc_id").asc_nulls_last(), F.col("leaf"), F.col("received")]
    ranged = digests.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(ranged.withColumn("range", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()))
    sizes = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")  # a row for each range
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("tree", "range", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return rows.join(starts, ["tree", "range"]).select(
        "tree", "size", (F.col("row") + F.col("shift")).alias("place"), "doc_id", "leaf", "received"
    )


def _grouped(nodes: DataFrame, level: int, *columns: str) -> DataFrame:
    """Parents of every ``FAN`` consecutive nodes of a tree, with these as ``members``."""
    place = F.floor(F.col("place") / FAN)
    groups = nodes.groupBy("tree", F.ceil(F.col("size") / FAN).alias("size"), place.alias("place"), (F.col("size") == 1).alias("alone")).agg(
        F.array_sort(F.collect_list(F.struct("place", *columns))).alias("members")  # FAN at most
    )
    return groups.withColumn("node", F.concat("tree", F.lit(f"/{level}/"), F.col("place").cast("string")))


def _levels(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Written levels above ``nodes``, and the last node of each tree."""
    levels, last = [], []
    while True:
        last.append(nodes.where("size = 1").select("tree", "node", "digest"))
        if not nodes.where("size > 1").limit(1).count():
            return levels, reduce(DataFrame.unionByName, last)
        level += 1
        parents = _grouped(nodes.where("size > 1"), level, "node", "digest")
        levels.append(materialize(parents.withColumn("digest", _joined(F.col("members.digest")))))
        nodes = levels[-1]


def _links(level: DataFrame) -> DataFrame:
    """For each node of the level below its parent, and the siblings before and after it."""
    member = level.select(F.col("node").alias("parent"), "members", F.posexplode("members").alias("at", "member"))
    text = lambda part: F.unhex(F.array_join(F.transform(part, lambda m: F.hex(m["digest"])), ""))
    return member.select(
        F.col("member.node").alias("node"), "parent",
        text(F.slice("members", F.lit(1), F.col("at"))).alias("before"), text(F.slice("members", F.col("at") + 2, F.lit(FAN))).alias("after"),
    )


def _climbed(runs: DataFrame, links: DataFrame, root: str) -> DataFrame:
    spark = runs.sparkSession
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # a recursion gives a row per run and level
    try:
        return materialize(spark.sql(CLIMB, runs=runs, links=links, root=root))
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def verified(docs: DataFrame, received: Column) -> DataFrame:
    """Whether the ``received`` text of each document, a column of ``docs``, leads to the root of the published documents.

    Returns one row per row of ``docs``: doc_id, leaf, subroot (of its
    language), root, proof (its siblings' digests from the leaf to the root),
    folded_root (from the received text and the proof) and verified; digests are
    lower-case hexadecimal text.  NULL values count as such and differ from
    empty ones; documents without language come first, those without id last
    in their language; repeated rows are leaves of their own; an empty table
    gives an empty result.  Other columns of ``docs`` are ignored.
    """
    leaves = _grouped(_leaves(docs, received), 0, "doc_id", "leaf", "received")
    runs = materialize(leaves.withColumn("digest", F.when(F.col("alone"), F.col("members")[0]["leaf"]).otherwise(_joined(F.col("members.leaf")))))
    levels, subroots = _levels(runs, 0)
    # a row for each language
    trees = materialize(subroots.withColumn("place", F.row_number().over(Window.orderBy("tree")) - 1).withColumn("size", F.count("*").over(Window.partitionBy())))
    upper, top = _levels(trees.withColumn("tree", F.lit("*")), 0)
    root = top.first()
    links = [_links(level) for level in levels + upper] or [runs.selectExpr("node", "node AS parent", "digest AS before", "digest AS after").limit(0)]

    others = lambda m: F.transform(F.filter("members", lambda x: x["place"] != m["place"]), lambda x: x["leaf"])
    folded = F.transform("members", lambda m: F.when(F.col("alone"), m["received"]).otherwise(
        _joined(F.transform("members", lambda x: F.when(x["place"] == m["place"], m["received"]).otherwise(x["leaf"])))
    ))
    climbed = _climbed(runs.select("node", folded.alias("folded")), reduce(DataFrame.unionByName, links), root["node"] if root else "")
    rows = runs.join(climbed, runs["node"] == climbed["run"]).join(trees.select("tree", F.col("digest").alias("subroot")), "tree")
    rows = rows.select("members", "folded", "path", "subroot", F.posexplode("members").alias("at", "member"))
    text = lambda c: F.lower(F.hex(c))
    published = F.lit(root and root["digest"].hex())
    return rows.select(
        "member.doc_id", text("member.leaf").alias("leaf"), text("subroot").alias("subroot"), published.alias("root"),
        F.concat(F.array_join(_texts(others(F.col("member"))), ""), text("path")).alias("proof"),
        text(F.get("folded", F.col("at"))).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
