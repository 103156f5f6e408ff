"""Finding and removing training documents that contain benchmark text verbatim.

Every task builds a suffix array over its shard of the training text: the places
where a benchmark match could start, sorted by the words that follow.  Every
suffix of every benchmark item is looked up there by binary search; hits that
continue each other are joined to the longest verbatim matches.

Benchmarks go to the tasks in blocks of bounded size, one pass over the text for
each, so a benchmark of any size works and a usual one takes a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import LETTER_WORD, U64, id_or_null, keyed, slices, spans, total_bytes, words_of

WINDOW = 13
BLOCK_BYTES = 32 << 20
MATCHES = "array<struct<item_id: string, start: long, n_words: long>>"


class Suffixes:
    """The suffixes of a block of benchmark items, as words numbered within the block."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        words = words_of(pa.array(texts, pa.string()), LETTER_WORD, lower=True)
        self.items, self.window = items, window
        self.words, code = np.unique(words.hash, return_inverse=True)
        item = np.repeat(np.arange(len(items)), words.counts)
        self.place = np.arange(len(item)) - words.first[item]
        # an item shorter than the window counts as a whole
        self.length = np.minimum(window, words.counts[item])
        starts = np.flatnonzero(self.place + self.length <= words.counts[item])
        self.item, self.place, self.length = item[starts], self.place[starts], self.length[starts]
        codes = np.concatenate([code + 1, np.zeros(window, np.int64)])
        self.low, self.high = (sort_keys(codes, starts, self.length, window, pad) for pad in (0, 0xFFFFFFFF))
        short = self.length < window
        self.short_from = int(self.length.min(initial=window))
        self.short_heads = np.unique(codes[starts[short]])

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the block, 0 for words that it lacks."""
        out = np.zeros(len(words), np.int64)
        if len(self.words):
            maybe = np.zeros(1 << 20, bool)
            maybe[(self.words >> U64(44)).astype(np.int64)] = True
            at = np.flatnonzero(maybe[(words >> U64(44)).astype(np.int64)])
            found = np.minimum(np.searchsorted(self.words, words[at]), len(self.words) - 1)
            out[at] = np.where(self.words[found] == words[at], found + 1, 0)
        return out


def sort_keys(codes: np.ndarray, starts: np.ndarray, length: np.ndarray, window: int, pad: int = 0) -> np.ndarray:
    """Byte strings that sort as the word numbers from each start on do; beyond ``length``, ``pad`` stands in."""
    out = np.empty((len(starts), window), ">u4")
    for k in range(window):
        out[:, k] = np.where(k < length, codes[np.minimum(starts + k, len(codes) - 1)], pad)
    return out.reshape(-1).view(f"S{4 * window}") if len(starts) else np.zeros(0, f"S{4 * window}")


def matches(words: np.ndarray, first: np.ndarray, suffixes: Suffixes) -> np.ndarray:
    """Longest verbatim matches: rows of document, item, first word and number of words, sorted."""
    window, codes = suffixes.window, suffixes.codes(words)
    # how many words from each place on the block knows, within the document
    stop = np.full(len(codes) + 1, len(codes))
    stop[np.flatnonzero(codes == 0)] = np.flatnonzero(codes == 0)
    stop[first[1:]] = first[1:]
    ends = np.minimum.accumulate(stop[::-1])[::-1]
    ends = np.where(codes > 0, np.append(ends[1:], len(codes))[: len(codes)], np.arange(len(codes)))
    room = np.minimum(ends - np.arange(len(codes)), window)
    useful = room >= window
    if len(suffixes.short_heads):
        useful |= (room >= suffixes.short_from) & np.isin(codes, suffixes.short_heads)
    place = np.flatnonzero(useful)
    keys = sort_keys(codes, place, room[place], window)
    order = np.argsort(keys, kind="stable")
    array, keys = place[order], keys[order]

    low, high = np.searchsorted(keys, suffixes.low, "left"), np.searchsorted(keys, suffixes.high, "right")
    which, nth = spans(high - low)
    at, item, n = array[low[which] + nth], suffixes.item[which], suffixes.length[which]
    doc = np.searchsorted(first, at, "right") - 1
    shift = at - suffixes.place[which]
    order = np.lexsort((at, shift, item, doc))
    doc, item, shift, at, n = (x[order] for x in (doc, item, shift, at, n))
    fresh = np.ones(len(at), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (at[1:] != at[:-1] + 1)
    opens = np.flatnonzero(fresh)
    closes = np.append(opens[1:], len(at))[: len(opens)] - 1
    return np.column_stack([doc[opens], item[opens], at[opens] - first[doc[opens]], at[closes] + n[closes] - at[opens]])


def _match(block, name: str, last: bool):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suffixes = Suffixes(*block.value)
        names = pa.array(suffixes.items, pa.string())
        for part in slices(batches):
            words = words_of(part.column("text"), LETTER_WORD, lower=True)
            found = matches(words.hash, words.first, suffixes)
            ends = np.searchsorted(found[:, 0], np.arange(part.num_rows + 1)).astype(np.int32)
            entries = pa.StructArray.from_arrays(
                [names.take(pa.array(found[:, 1])), pa.array(found[:, 2]), pa.array(found[:, 3])], ["item_id", "start", "n_words"]
            )
            columns = {c: part.column(c) for c in part.schema.names if not (last and c == "text")}
            columns |= {"n_words": pa.array(words.counts), name: pa.ListArray.from_arrays(pa.array(ends), entries)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return match


def benchmark_matches(rows: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``rows`` (any columns and ``text``, which is left out) with n_words and their verbatim ``matches`` with benchmark items.

    A match is ``window`` words or more; an item with fewer words matches as a
    whole.  ``start`` counts words from 0.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = total_bytes(items) // BLOCK_BYTES + 1
    spark, fields = rows.sparkSession, {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()  # about BLOCK_BYTES
        block = spark.sparkContext.broadcast(([r["item_id"] for r in part], [r["text"] for r in part], window))
        if last := k == blocks - 1:
            fields.pop("text")
        fields = fields | {"n_words": "long", f"found_{k}": MATCHES}
        rows = rows.mapInArrow(_match(block, f"found_{k}", last), ", ".join(f"`{c}` {t}" for c, t in fields.items()))
    found = [f"found_{k}" for k in range(blocks)]
    return rows.withColumn("matches", F.flatten(F.array(*found))).drop(*found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """What every document shares with the benchmark, and whether that is ``percent`` of its words or more.

    Returns one row per row of ``docs``: doc_id, n_words, n_hit (words inside
    matches), matches and contaminated.  Words are lower-cased runs of letters,
    digits and non-ASCII characters.  A NULL text or item has no words and
    matches nothing; an item without id counts for n_hit but has a NULL
    item_id; an empty benchmark leaves all documents clean.  Other columns are
    ignored.
    """
    found = benchmark_matches(keyed(docs).select("row_id", "text"), benchmark, window)
    inside = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["n_words"] - 1)))
    n_hit = F.when(F.size("matches") == 0, 0).otherwise(F.size(F.array_distinct(inside))).cast("long")
    return found.select(id_or_null(), "n_words", n_hit.alias("n_hit"), "matches").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * 100 >= F.col("n_words") * percent)
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = 5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are not contaminated."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text").cast("string").alias("text"))
    found = benchmark_matches(rows, benchmark, window)
    inside = F.flatten(F.transform("matches", lambda m: F.sequence(m["start"], m["start"] + m["n_words"] - 1)))
    clean = (F.size("matches") == 0) | (F.size(F.array_distinct(inside)) * 100 < F.col("n_words") * percent)
    return found.where(clean).select("document.*")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare all documents with all benchmark items, with a digest of the items found in each."""
    docs, benchmark = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter("matches.item_id", lambda x: x.isNotNull())))
    return contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated",
    )
