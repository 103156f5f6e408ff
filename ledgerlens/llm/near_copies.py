"""Linking documents whose sets of five-word shingles are nearly equal.

A grouped prefix join, exact for every pair of different texts:

1. A hash picks two fifths of all shingles.  A document that has a partner
   misses at most a fifth of its shingles in it, so one with more picked
   shingles that no other set contains is out.
2. The sets that are left are sorted by how rare their shingles are.  Linked
   sets share a shingle of their prefixes (the rarest fifth and one more).
3. Sets that share a prefix shingle are first compared with their neighbours by
   size, then in an order by hash, which joins most copies.  Then sets of one component with equal
   prefixes and size form a group; groups that still lie in different
   components and share enough of their prefixes are expanded to their members,
   and those are compared.

Equal sets count once throughout, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.anchors import bitmap_of, marked
from ledgerlens.llm.components import components
from ledgerlens.llm.text import U64, NO_ID, follow, gathered, keyed, mix, pack, slices, total_bytes, unpack, whole_windows, windows_of, words_of
from ledgerlens.session import ScratchTables

SHINGLE = 5
PERCENT = 80
BUCKET_BYTES = 8 << 20
#: Share of all shingles, picked by hash, that the first filter looks at.
PICKED = 0.4
#: Sets with one prefix shingle that are put in order together.
CHAIN = 10_000
#: In each order, by size or by hash, a set is compared with so many before it.
REACH = 8
#: So many shingles before a common one are looked at to see that it is not the first.
EARLIER = 8


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after another; and where each text's begin and end."""
    words = words_of(column, lower=True)
    n = words.counts
    hashes = windows_of(words.hash, SHINGLE)
    hashes = hashes[whole_windows(words.first, SHINGLE, len(words.hash))]
    sizes = np.maximum(n - SHINGLE + 1, 0)
    few = np.flatnonzero((n > 0) & (n < SHINGLE))  # all words as one shingle
    if len(few):
        whole = np.full(len(few), U64(SHINGLE))
        for k in range(SHINGLE - 1):
            has = n[few] > k
            whole[has] = follow(whole[has], words.hash[words.first[few[has]] + k])
        hashes = np.insert(hashes, np.cumsum(sizes)[few], whole)
        sizes[few] = 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[i:j].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]


def _names(hashes: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """A 128-bit name for each set; None for empty ones."""
    data = memoryview(hashes.view(np.uint8))
    ends = (bounds * 8).tolist()
    return [blake2b(data[i:j], digest_size=16).digest() if j > i else None for i, j in zip(ends[:-1], ends[1:], strict=True)]


def _short(names: list[bytes | None]) -> np.ndarray:
    return np.frombuffer(b"".join((x or bytes(16))[:8] for x in names), U64)


def _slack(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set of size n can be missing in a partner."""
    return n * (100 - percent) // 100


def _pick(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes) < U64(int(PICKED * 2**64))


def _send_picked(percent: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in gathered(batches, BUCKET_BYTES):
            hashes, bounds = shingle_sets(part.column("text"))
            names = _short(_names(hashes, bounds))
            _, one = np.unique(names, return_index=True)
            first = np.zeros(len(names), bool)
            first[one] = True
            owner = np.repeat(np.arange(len(names)), np.diff(bounds))
            keep = _pick(hashes) & first[owner]
            hashes, owner = hashes[keep], owner[keep]
            picked = np.bincount(owner, minlength=len(names))
            need = picked - _slack(np.diff(bounds), percent)
            useful = need[owner] > 0
            hashes, owner = hashes[useful], owner[useful]
            bucket = ((hashes >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            present, cuts = np.unique(bucket[order], return_index=True)
            rows = []
            for b, at in zip(present.tolist(), np.split(order, cuts[1:]), strict=True) if len(order) else []:
                who, n = np.unique(owner[at], return_counts=True)  # owners are in order within a bucket
                rows.append((b, pack(hashes[at]), pack(names[who]), pack(need[who]), pack(n)))
            if rows:
                columns = list(zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                    ["bucket", "hashes", "names", "need", "n"],
                )

    return send


def _count_shared(buckets: int):
    """How many of each set's picked shingles another set has too, packed for the bucket of the set's name."""

    def count(table: pa.Table) -> pa.Table:
        hashes, names, need, n = (_unpacked(table, c) for c in ("hashes", "names", "need", "n"))
        who = np.repeat(np.arange(len(names)), n)
        order = np.argsort(hashes.view(U64), kind="stable")
        fresh = np.ones(len(order), bool)
        fresh[1:] = hashes[order][1:] != hashes[order][:-1]
        starts, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        own = names[who][order]
        shared = (np.minimum.reduceat(own, starts) != np.maximum.reduceat(own, starts))[group]
        counts = np.bincount(who[order][shared], minlength=len(names))
        some = np.flatnonzero(counts)
        some = some[np.argsort(to := names[some].view(U64) % U64(buckets), kind="stable")]
        present, cuts = np.unique(np.sort(to), return_index=True)
        parts = np.split(some, cuts[1:]) if len(some) else []
        packed = lambda x: pa.array([pack(x[at]) for at in parts], pa.binary())
        return pa.table({"bucket": pa.array(present.astype(np.int32)), "names": packed(names), "need": packed(need), "shared": packed(counts)})

    return count


def _unpacked(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([unpack(x.as_py(), np.int64) for x in table.column(column)])


def _often_shared(table: pa.Table) -> pa.Table:
    """Names of sets that share as many picked shingles as they need for a partner."""
    names, at = np.unique(_unpacked(table, "names"), return_inverse=True)
    need = np.zeros(len(names), np.int64)
    np.maximum.at(need, at, _unpacked(table, "need"))
    return pa.table({"name": names[np.bincount(at, _unpacked(table, "shared"), len(names)) >= need]})


def _describe(percent: int, bitmap):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, bounds = shingle_sets(part.column("text"))
            n = np.diff(bounds)
            names = _names(hashes, bounds)
            owner = np.repeat(np.arange(len(n)), n)
            free = np.bincount(owner[_pick(hashes)], minlength=len(n)) <= _slack(n, percent)
            stays = (n > 0) & (free | marked(bitmap.value, _short(names)))
            ends = np.concatenate([[0], np.cumsum(np.where(stays, n, 0))]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[stays[owner]].view(np.int64)))
            lists = pa.compute.if_else(pa.array(stays), lists, pa.scalar(None, lists.type))
            yield pa.RecordBatch.from_arrays(
                [part.column("row_id"), part.column("row_text"), pa.array(n), pa.array(names, pa.binary()), lists],
                ["row_id", "row_text", "n", "name", "shingles"],
            )

    return describe


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs of set names (a, b) whose sets are similar enough, with all their columns."""
    side = lambda k: sets.select(F.col("name").alias(k), F.col("shingles").alias(f"{k}_has"))
    both = F.size(F.array_intersect("a_has", "b_has"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(both * 100 >= (F.size("a_has") + F.size("b_has") - both) * percent)
        .select(*pairs.columns)
    )


def _neighbours(postings: DataFrame, order: Column, reach: int, percent: int) -> DataFrame:
    """Pairs of sets of different components at most ``reach`` places apart, in some order, among those with one prefix shingle.

    Long lists are ordered in parts.  Where a common shingle stands in the two
    sets bounds how many they share; pairs that cannot share enough are left out.
    Returns the pairs (a, b) and the list, or one of the lists, where they met.
    """
    part = F.pmod(F.xxhash64("name"), F.ceil(F.col("df") / CHAIN))
    parts = postings.select("shingle", "df", part.alias("part"), F.struct(order.alias("order"), "n", "name", "component", "known", "pos").alias("item"))
    heads = parts.where(F.col("df") > CHAIN).groupBy("shingle", "part").agg(F.min("item").alias("item"))

    def chain(df: DataFrame, *keys: str) -> DataFrame:
        places = Window.partitionBy(*keys).orderBy("item")
        earlier = F.array(*[F.lag("item", k).over(places) for k in range(1, reach + 1)])
        spot = F.xxhash64(*keys).alias("spot")
        return df.select(spot, F.col("item").alias("y"), earlier.alias("earlier")).select("spot", F.explode("earlier").alias("x"), "y")

    close = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    pairs = chain(parts, "shingle", "part").union(chain(heads, "shingle")).where(close & (F.col("x.component") != F.col("y.component")))
    most = F.least("x.pos", "y.pos") + F.least(F.col("x.known") - F.col("x.pos"), F.col("y.known") - F.col("y.pos"))
    spare = most * (100 + percent) - (F.col("x.n") + F.col("y.n")) * percent
    return (
        pairs.groupBy(F.least("x.name", "y.name").alias("a"), F.greatest("x.name", "y.name").alias("b"))
        .agg(F.min(spare).alias("spare"), F.min("spot").alias("spot")).where("spare >= 0").select("a", "b", "spot")
    )


def _group_pairs(prefixes: DataFrame, label: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that their prefixes and sizes allow to be similar."""
    placed = prefixes.join(label, F.col("name") == F.col("node"), "left").select(
        "name", "n", "known", F.coalesce("component", "name").alias("component"), "prefix", F.xxhash64("n", "prefix", F.coalesce("component", "name")).alias("grp")
    )
    groups = placed.groupBy("grp").agg(F.first("n").alias("n"), F.max("known").alias("known"), F.first("component").alias("component"), F.first("prefix").alias("prefix"))
    lists = groups.select("grp", "n", "known", "component", "prefix", F.posexplode("prefix").alias("pos", "shingle"))
    earlier = F.slice("prefix", F.greatest(F.col("pos") - EARLIER + 1, F.lit(1)), F.least("pos", F.lit(EARLIER)))
    lists = lists.select("grp", "n", "component", "shingle", (F.col("known") - F.col("pos")).alias("rest"), earlier.alias("earlier"))
    # only shingles found in more than one component can bring two groups together
    split = lists.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("shingle")
    lists = lists.join(split, "shingle")
    side = lambda k: lists.select("shingle", *[F.col(c).alias(f"{k}_{c}") for c in ("grp", "n", "component", "rest", "earlier")])
    close = (
        side("a").join(side("b"), "shingle")
        .where("a_component <> b_component AND (a_n < b_n OR a_n = b_n AND a_grp < b_grp)")
        .where(F.col("a_n") * 100 >= F.col("b_n") * percent)
        # two groups meet at their first common shingle: before it they share none, and after it no more than what is left of either
        .where(F.least("a_rest", "b_rest") * (100 + percent) >= (F.col("a_n") + F.col("b_n")) * percent)
        .where(~F.arrays_overlap("a_earlier", "b_earlier"))
        .select("a_grp", "b_grp").distinct()
    )
    members = lambda k: placed.select(F.col("grp").alias(f"{k}_grp"), F.col("name").alias(k))
    return close.join(members("a"), "a_grp").join(members("b"), "b_grp").select("a", "b")


def _joined_further(joined: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links, from those known so far: each node's link to its component stands for all earlier ones."""
    return components(joined.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links.select("a", "b")))


def _placed(docs: DataFrame, percent: int) -> DataFrame:
    """For each row its row_id and row_text, the size of its set, and its component; NULL for sets without shingles."""
    rows, spark = keyed(docs), docs.sparkSession
    write = ScratchTables(spark).write
    size = total_bytes(rows)
    shared = (
        rows.select("text").mapInArrow(_send_picked(percent, size // BUCKET_BYTES + 1), "bucket int, hashes binary, names binary, need binary, n binary")
        .groupBy("bucket").applyInArrow(_count_shared(size // BUCKET_BYTES + 1), "bucket int, names binary, need binary, shared binary")
        .groupBy("bucket").applyInArrow(_often_shared, "name long")
    )
    bitmap = spark.sparkContext.broadcast(bitmap_of(shared, "name", size))
    described = write(rows.mapInArrow(_describe(percent, bitmap), "row_id long, row_text long, n long, name binary, shingles array<long>"))

    sets = write(described.where("shingles IS NOT NULL").dropDuplicates(["name"]).select("name", "n", "shingles"))
    each = sets.select("name", "n", F.explode("shingles").alias("shingle"))
    often = each.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    # shingles that one set alone has come first in the order, then the rarest
    order = F.sort_array(F.collect_list(F.struct("df", "shingle")))
    prefix_size = F.floor(F.col("n") * (100 - percent) / 100) + 1
    alone = F.col("n") - F.size("shared")
    prefixes = write(
        each.join(often, "shingle").groupBy("name", "n").agg(order.alias("shared"))
        .where(prefix_size > alone)
        .select("name", "n", F.size("shared").alias("known"), F.slice("shared", F.lit(1), (prefix_size - alone).cast("int")).alias("shared"))
        .select("name", "n", "known", F.col("shared.shingle").alias("prefix"), "shared")
    )
    postings = prefixes.select("name", "n", "known", F.posexplode("shared").alias("pos", "s")).select("name", "n", "known", "pos", "s.shingle", "s.df")
    # sets meet others of their size first, then in an order that differs by shingle and turn, until a turn links next to none
    n_sets = sets.count()
    labelled, order, joined = postings.withColumn("component", F.col("name")), F.col("n"), None
    for turn in count():
        more = write(_verified(_neighbours(labelled, order, REACH, percent), sets, percent))
        found = more.count()
        if joined is None:
            joined = components(more, "spot")
        elif found:
            joined = _joined_further(joined, more)
        if found * 200 <= n_sets:
            break
        labelled = postings.join(joined, F.col("name") == F.col("node"), "left").withColumn("component", F.coalesce("component", "name"))
        order = F.xxhash64("name", "shingle", F.lit(turn))
    more = write(_verified(_group_pairs(prefixes, joined, percent), sets, percent))
    if not more.isEmpty():
        joined = _joined_further(joined, more)
    return described.join(joined, F.col("name") == F.col("node"), "left").select(
        "row_id", "row_text", "n", F.coalesce("component", "name").alias("component")
    )


def near_copy_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """For every document the size of its shingle set and the component of near copies that it is in.

    Two documents are linked when the shingles they share are ``percent`` of
    those that either has, or more.  Returns one row per row of ``docs``:
    doc_id, n_shingles and component_id, the smallest id reachable by links.
    Words are lower-cased; a text of fewer than five words is one shingle; a
    NULL text or one without words has none and stays alone.  Repeated rows are
    linked; a NULL id counts as the largest; an empty table gives an empty
    result.  Other columns of ``docs`` are ignored.
    """
    placed = _placed(docs, percent)
    least = placed.where("component IS NOT NULL").groupBy("component").agg(F.min("row_id").alias("first_id"))
    known = lambda c: F.when(c != F.lit(NO_ID), c)
    return placed.join(least, "component", "left").select(
        known(F.col("row_id")).alias("doc_id"), F.col("n").alias("n_shingles"), known(F.coalesce("first_id", "row_id")).alias("component_id")
    )


def without_near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Rows of ``docs``, with all their columns: of each component of near copies the one with the smallest id.

    Documents without words are no copies of each other and all stay.  Of rows
    with equal id and text one stays, whatever its other columns hold.
    """
    placed = _placed(docs, percent)
    first = placed.where("component IS NOT NULL").groupBy("component").agg(F.min(F.struct("row_id", "row_text")).alias("row"))
    stay = first.select("row.row_id", "row.row_text")
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id", "text")
    rows = keyed(whole, "document")
    worded = F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = rows.where(worded).join(stay, ["row_id", "row_text"]).groupBy("row_id", "row_text").agg(F.first("document").alias("document"))
    return kept.select("document.*").unionAll(rows.where(~worded).select("document.*"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of near copies among all documents."""
    return near_copy_components(spark.read.parquet(f"{base_dir}/documents.parquet"))
