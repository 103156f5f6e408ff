"""Bringing equal windows of long sequences together without sending every window.

The anchor of a window is the smallest hash among its ``gram``-symbol pieces, so
equal windows have equal anchors wherever they stand.  Consecutive windows with
one anchor form a run, which travels as one string.  Only anchors that occur
more than once can belong to a repeated window; a bitmap of bounded size tells
the tasks which ones do.  A false hit in it costs some transport and no more.

Runs with one anchor meet in one bucket.  An anchor inside a passage that a
large part of all documents has would fill its bucket, so the runs of crowded
anchors are taken apart: each of their windows goes by its digest, to a bucket
of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import U64, mix, pack, slices, spans, unpack

_LOW = U64(0xFFFFFFFF)
#: The bitmap has a bit for this many bytes of text, within the bounds.
_BYTES_PER_BIT, _LEAST_BITS, _MOST_BITS = 16, 20, 30
SPANS = "row_id long, row_text long, start long, stop long"
RUNS = "bucket int, lengths binary, symbols binary, owners binary, done binary, windows binary, askers binary"
#: Anchors found at more places than this are crowded.
CROWD = 2048
#: Windows that are digested at a time.
_AT_ONCE = 1 << 16


def in_blocks(work: Callable[[np.ndarray], np.ndarray], x: np.ndarray, width: int, block: int = 1 << 15) -> np.ndarray:
    """``work`` gives a value for each place with ``width`` elements from it on; done block by block, it stays in the CPU's cache."""
    total = len(x) - width + 1
    if total <= 0:
        return np.zeros(0, U64)
    return np.concatenate([work(x[i : min(i + block, total) + width - 1]) for i in range(0, total, block)])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :])


def anchors(
    grams: np.ndarray, doc: np.ndarray, size: int, unique: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``size`` symbols with one anchor: first and last window, anchor; and all places of anchors.

    ``grams`` has the hash of the piece from each symbol on; ``doc`` the
    document of each symbol.  Windows that cross documents belong to no run,
    nor do those that contain a piece known to be ``unique``.
    """
    none = np.zeros(0, np.int64)
    if len(doc) < size:
        return none, none, none.view(U64), none
    width = size - (len(doc) - len(grams) + 1) + 1
    # the leftmost smallest piece: hash above, place below
    packed = (grams & ~_LOW) | np.arange(len(grams), dtype=U64)
    place = in_blocks(lambda part: _sliding_min(part, width), packed, width) & _LOW
    value = grams[place.astype(np.int64)]
    whole = doc[: len(value)] == doc[size - 1 :]
    if unique is not None:
        before = np.concatenate([[0], np.cumsum(unique)])
        whole &= before[width:] == before[:-width]
    fresh = np.ones(len(value), bool)
    fresh[1:] = ~whole[:-1] | (value[1:] != value[:-1])
    moved = fresh.copy()
    moved[1:] |= place[1:] != place[:-1]
    ends = np.ones(len(value), bool)
    ends[:-1] = fresh[1:] | ~whole[1:]
    first, last = np.flatnonzero(fresh & whole), np.flatnonzero(ends & whole)
    return first, last, value[first], place[moved & whole].astype(np.int64)


def repeated_anchors(
    rows: DataFrame, find: Callable[[pa.RecordBatch], np.ndarray], text_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bitmap of the anchors found at two or more places in all texts, and the sorted slots in it of crowded ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keys, n = np.unique(find(part), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))], ["anchor", "n"])

    found = rows.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    return _bitmap(found, "anchor", text_bytes, F.col("n") > CROWD)


def bitmap_of(hashes: DataFrame, column: str, text_bytes: int) -> np.ndarray:
    """Bitmap with a bit set for each 64-bit hash in ``column``; sized for the text, 2 ** ``_MOST_BITS`` bits at most."""
    return _bitmap(hashes, column, text_bytes, F.lit(False))[0]


def _bitmap(hashes: DataFrame, column: str, text_bytes: int, listed: Column) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap, and the slots of the hashes for which ``listed`` holds."""
    bits = min(_MOST_BITS, max(_LEAST_BITS, (text_bytes // _BYTES_PER_BIT).bit_length()))
    slot = F.shiftrightunsigned(column, 64 - bits) + 1
    parts = hashes.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"), F.collect_set(F.when(listed, slot - 1)).alias("slots")
    )
    out, slots = np.zeros((1 << bits) // 8, np.uint8), []
    for row in parts.collect():
        out[(row["at"] - 1) * 4096 : row["at"] * 4096] = np.frombuffer(row["bits"], np.uint8)
        slots += row["slots"]
    return out, np.sort(np.array(slots, np.int64))


def _slot(bitmap: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    return (anchor >> U64(64 - (len(bitmap) * 8).bit_length() + 1)).astype(np.int64)


def crowded(bitmap: np.ndarray, slots: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Whether the runs of each anchor are to be taken apart."""
    return np.isin(_slot(bitmap, anchor), slots)


def marked(bitmap: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    slot = _slot(bitmap, anchor)
    return (bitmap[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0


def digests(symbols: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each stretch of ``symbols``."""
    data, width = memoryview(np.ascontiguousarray(symbols).view(np.uint8)), symbols.itemsize
    out = np.empty(len(start), "V16")
    for at in range(0, len(start), _AT_ONCE):
        some = slice(at, at + _AT_ONCE)
        joined = b"".join(
            hashlib.blake2b(data[i * width : j * width], digest_size=16).digest()
            for i, j in zip(start[some].tolist(), stop[some].tolist(), strict=True)
        )
        out[some] = np.frombuffer(joined, "V16")
    return out


def cut_out(symbols: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The stretches of ``symbols``, one after another."""
    length = stop - start
    at = np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())
    return symbols[at]


def shipment(
    buckets: int, anchor: np.ndarray, symbols: np.ndarray, start: np.ndarray, stop: np.ndarray, owners: np.ndarray, done: np.ndarray
) -> pa.RecordBatch:
    """Rows of runs for each bucket; spans that are settled already (``done``) travel with one of them."""
    bucket = ((mix(anchor) >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, cuts = np.unique(bucket[order], return_index=True)
    groups = list(zip(present.tolist(), np.split(order, cuts[1:]), strict=True)) if len(order) else []
    chosen = int(done[:, :2].sum()) % (len(groups) or buckets)  # another one for each shipment, so that no bucket gets all
    rows = []
    for k, (b, at) in enumerate(groups):
        settled = done if k == chosen else done[:0]
        rows.append((b, pack(stop[at] - start[at]), pack(cut_out(symbols, start[at], stop[at])), pack(owners[at]), pack(settled), *_NOTHING[:2]))
    return _rows(rows or [(chosen, *_NOTHING[:3], pack(done), *_NOTHING[:2])])


def window_shipment(buckets: int, digest: np.ndarray, askers: np.ndarray) -> pa.RecordBatch:
    """Rows of single windows for each bucket: their digests, and who asks about them."""
    bucket = ((digest.view(U64)[::2] >> U64(32)) * U64(buckets) >> U64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    present, cuts = np.unique(bucket[order], return_index=True)
    groups = zip(present.tolist(), np.split(order, cuts[1:]), strict=True) if len(order) else []
    return _rows([(b, *_NOTHING, pack(digest[at]), pack(askers[at])) for b, at in groups])


_NOTHING = (pack(np.zeros(0)),) * 4


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in RUNS.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])], names)


def taken_apart(symbols: np.ndarray, first: np.ndarray, stop: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some runs: the run of each, its place in the run, and its digest."""
    run, within = spans(stop - first - size + 1)
    start = first[run] + within
    return run, within, digests(symbols, start, start + size)


def arrived(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each single window in a bucket, the same for equal ones; and who asks about it."""
    digest = np.concatenate([unpack(x.as_py(), "V16") for x in table.column("windows")])
    return np.unique(digest, return_inverse=True)[1], matrix(table.column("askers"), width)


def matrix(columns: pa.ChunkedArray, width: int) -> np.ndarray:
    """All rows of a column of packed integer matrices."""
    parts = [unpack_rows(x.as_py(), width) for x in columns]
    return np.concatenate(parts) if parts else np.zeros((0, width), np.int64)


def unpack_rows(data: bytes, width: int) -> np.ndarray:
    return unpack(data, np.dtype((np.void, 8 * width))).view(np.int64).reshape(-1, width)


def span_table(rows: np.ndarray) -> pa.Table:
    return pa.table({name: pa.array(np.ascontiguousarray(rows[:, k])) for k, name in enumerate(("row_id", "row_text", "start", "stop"))})


def joined_runs(hit: np.ndarray, run: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches covered by consecutive hit windows: the run each lies in, its first place and the place after it."""
    opens, closes = hit.copy(), hit.copy()
    same = run[1:] == run[:-1]
    opens[1:] &= ~(hit[:-1] & same)
    closes[:-1] &= ~(hit[1:] & same)
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    return run[first], place[first], place[last] + size


def with_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with the list of its spans."""
    listed = spans.groupBy("row_id", "row_text").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    return rows.join(listed, ["row_id", "row_text"], "left")


def covered(column: pa.Array, before: np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` symbols the spans of the documents cover; ``before``: symbols before each document."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    doc = np.repeat(np.arange(len(lists)), np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    flat = lists.flatten()
    step = np.zeros(total + 1, np.int64)
    if len(flat):
        np.add.at(step, before[doc] + flat.field("start").to_numpy(), 1)
        np.add.at(step, before[doc] + flat.field("stop").to_numpy(), -1)
    return np.cumsum(step)[:-1] > 0
