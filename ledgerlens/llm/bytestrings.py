"""Removing every byte of strings of 400 bytes that occur more than once in a corpus.

Equal strings are found as a suffix array groups its suffixes, by bucket-pointer
refinement: places are first put into buckets by the piece of text that starts
there, and a bucket is refined by sorting on the bucket numbers found at later
offsets of its members, so that each step multiplies the length over which they
agree.  The steps stop at 400 bytes; only places that share a bucket go on.

The corpus is split so that equal strings meet: runs of strings with one anchor
go to the bucket of that anchor, and runs that occur in one place only stay out.
Of an anchor that very many places have, each string goes to a bucket of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.anchors import (
    RUNS, SPANS, anchors, arrived, covered, crowded, digests, in_blocks, joined_runs, marked, matrix, repeated_anchors, shipment, span_table,
    taken_apart, window_shipment, with_spans,
)
from ledgerlens.llm.text import U64, id_or_null, keyed, mix, slices, spans, text_bytes, total_bytes, unpack

LENGTH = 400
#: Bytes in the pieces that anchors are chosen from.
PIECE = 128
#: One piece in so many is counted besides the anchors; a string that contains a unique one is unique.
SAMPLE = 64
BUCKET_BYTES = 8 << 20
#: Strings of crowded anchors that a task compares at a time.
AT_ONCE = 1 << 19


def _pieces(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on; for 8 bytes or fewer, the bytes themselves as one number."""
    return in_blocks(lambda part: _hashed(part, size), data, size)


def _hashed(data: np.ndarray, size: int) -> np.ndarray:
    part, width, out, done = data.astype(U64), 1, None, 0
    while True:
        if size & width:  # sizes are put together from powers of two, smallest first
            out = part if out is None else _then(out, part[done:], width + done)
            done += width
        if done == size:
            return out
        part = _then(part, part[width:], 2 * width)
        width *= 2


def _then(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    left = left[: len(right)]
    if size <= 8:
        return (left << U64(size * 4)) | right
    return left * U64(0x9E3779B97F4A7C15) + (right ^ (right >> U64(29)))


def _read(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, document bounds, document of each byte, and hash of the piece from each byte on."""
    data, bounds = text_bytes(column)
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
    return data, bounds, doc, mix(_pieces(data, min(PIECE, length // 2)))


def _sampled(pieces: np.ndarray) -> np.ndarray:
    """Pieces chosen by their hash alone, so that a string has the same ones wherever it stands."""
    return pieces & U64(SAMPLE - 1) == 0


def _numbered(key: np.ndarray) -> np.ndarray:
    """A number from 1 on for each key that occurs more than once, else 0."""
    slot = (mix(key.view(U64)) >> U64(42)).astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot, minlength=1 << 22)[slot] > 1)  # most keys are alone: spare them the sort
    _, at, n = np.unique(key[maybe], return_inverse=True, return_counts=True)
    out = np.zeros(len(key), np.int64)
    out[maybe] = np.where(n > 1, np.cumsum(n > 1), 0)[at]
    return out


def _first_buckets(data: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """Buckets of places that are followed by the same ``size`` bytes, a multiple of 8; 0 for places alone."""
    bucket = _numbered(_pieces(data, size)[place])
    shared = np.flatnonzero(bucket)
    order = shared[np.argsort(bucket[shared], kind="stable")]
    one, other = order[:-1], order[1:]
    same = bucket[one] == bucket[other]
    one, other, eight = place[one[same]], place[other[same]], _pieces(data, 8)
    if all((eight[one + k] == eight[other + k]).all() for k in range(0, size, 8)):
        return bucket
    number: dict[bytes, int] = {}  # two pieces share a hash
    return _numbered(np.array([number.setdefault(data[p : p + size].tobytes(), len(number)) for p in place.tolist()]))


def repeated_starts(data: np.ndarray, room: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place on also start at another place.

    ``room`` is how many bytes follow from each place on within its own text.
    """
    size = max(8, -(-length // 24) * 8)
    bucket = np.zeros(len(data), np.int64)
    if size > length:
        raise ValueError("strings must have 8 bytes or more")
    place = np.flatnonzero(room >= size)
    if len(place):
        bucket[place] = _first_buckets(data, place, size)
    while size < length:
        bits = max(1, int(bucket.max(initial=0)).bit_length())
        reach = min(length, size * max(2, 63 // bits))
        place = np.flatnonzero((bucket > 0) & (room >= reach))
        key, covers = bucket[place], size
        while covers < reach:
            covers = min(covers + size, reach)
            later = bucket[place + covers - size]
            # a later piece that is alone makes the whole string unique
            place, key, later = place[later > 0], key[later > 0], later[later > 0]
            key = (key << bits) | later
        bucket = np.zeros(len(data), np.int64)
        if len(place):
            bucket[place] = _numbered(key)
        size = reach
    return bucket > 0


def _send(known, length: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, crowds = known.value
        for part in slices(batches):
            data, bounds, doc, pieces = _read(part.column("text"), length)
            sampled = np.flatnonzero(_sampled(pieces))
            unique = np.zeros(len(pieces), bool)
            unique[sampled] = ~marked(bitmap, pieces[sampled])
            first, last, anchor, _ = anchors(pieces, doc, length, unique)
            keep = marked(bitmap, anchor)
            first, stop, anchor = first[keep], last[keep] + length, anchor[keep]
            if not len(first):
                continue
            at = doc[first]
            ids, texts = (part.column(c).to_numpy()[at] for c in ("row_id", "row_text"))
            start = first - bounds[at]
            _, one, same, n = np.unique(digests(data, first, stop), return_index=True, return_inverse=True, return_counts=True)
            # equal runs are settled; one of them still travels, for others to be compared with
            settled = n[same] > 1
            done = np.column_stack([ids, texts, start, start + stop - first])[settled]
            crowd = one[crowded(bitmap, crowds, anchor[one])]
            one = np.setdiff1d(one, crowd)
            for apart in np.array_split(crowd, (stop - first)[crowd].sum() // AT_ONCE + 1) if len(crowd) else []:
                run, within, digest = taken_apart(data, first[apart], stop[apart], length)
                run = apart[run]
                _, some, same, n = np.unique(digest, return_index=True, return_inverse=True, return_counts=True)
                again = n[same] > 1
                askers = np.column_stack([ids[run], texts[run], start[run] + within, again | settled[run]])[some]
                yield window_shipment(buckets, digest[some], askers)
                run, begin, end = joined_runs(again & ~settled[run], run, within, length)
                done = np.concatenate([done, np.column_stack([ids[run], texts[run], start[run] + begin, start[run] + end])])
            owners = np.column_stack([ids, texts, start, settled])[one]
            yield shipment(buckets, anchor[one], data, first[one], stop[one], owners, done)

    return send


def _judge(length: int):
    def judge(table: pa.Table) -> pa.Table:
        same, askers = arrived(table, 4)
        again = askers[(np.bincount(same)[same] > 1) & (askers[:, 3] == 0), :3]
        done = np.concatenate([matrix(table.column("done"), 4), np.column_stack([again, again[:, 2] + length])])
        lengths = np.concatenate([unpack(x.as_py(), np.int64) for x in table.column("lengths")])
        data = np.concatenate([unpack(x.as_py(), np.uint8) for x in table.column("symbols")])
        owners = matrix(table.column("owners"), 4)
        if not len(lengths):
            return span_table(done)
        stop = np.cumsum(lengths)
        _, one, same, n = np.unique(digests(data, stop - lengths, stop), return_index=True, return_inverse=True, return_counts=True)
        whole = (n[same] > 1) & (owners[:, 3] == 0)
        equal = np.column_stack([owners[:, :3], owners[:, 2] + lengths])[whole]
        repeated = np.zeros(len(one), bool)
        np.logical_or.at(repeated, same, (n[same] > 1) | (owners[:, 3] > 0))

        data, lengths, owners = cut(data, stop - lengths, stop, one), lengths[one], owners[one]
        run, within = spans(lengths)
        hit = repeated_starts(data, lengths[run] - within, length) & ~repeated[run]
        run, start, end = joined_runs(hit, run, within, length)
        found = np.column_stack([owners[run, :2], owners[run, 2] + start, owners[run, 2] + end])
        return span_table(np.concatenate([done, equal, found]))

    return judge


def cut(data: np.ndarray, start: np.ndarray, stop: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The chosen stretches, one after another."""
    return np.concatenate([data[i:j] for i, j in zip(start[which].tolist(), stop[which].tolist(), strict=True)])


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        data, bounds = text_bytes(part.column("text"))
        removed = covered(part.column("spans"), bounds[:-1], len(data))
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        heads = bounds[:-1][np.diff(bounds) > 0]
        opens[heads] = removed[heads]
        upto = lambda x: np.concatenate([[0], np.cumsum(x)])[bounds]
        kept = upto(~removed)
        left = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(kept) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~removed])])
        yield pa.RecordBatch.from_arrays(
            [part.column("row_id"), pa.array(np.diff(bounds)), pa.array(np.diff(upto(removed))), pa.array(np.diff(upto(opens))), left.cast(pa.binary())],
            ["row_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def repeated_spans(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans of ``keyed`` documents that consist of strings which also start elsewhere; spans may overlap."""
    size = total_bytes(rows)

    def find(part: pa.RecordBatch) -> np.ndarray:
        _, _, doc, pieces = _read(part.column("text"), length)
        return pieces[np.union1d(anchors(pieces, doc, length)[-1], np.flatnonzero(_sampled(pieces)))]

    known = rows.sparkSession.sparkContext.broadcast(repeated_anchors(rows, find, size))
    return rows.mapInArrow(_send(known, length, size // BUCKET_BYTES + 1), RUNS).groupBy("bucket").applyInArrow(_judge(length), SPANS)


def without_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start elsewhere in the corpus.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans
    (removed runs) and kept (the bytes left, which may cut a character).  The
    first copy goes as well.  A NULL text counts as empty; repeated rows are
    copies of each other; an empty table gives an empty result.  Other columns
    of ``docs`` are ignored.
    """
    rows = keyed(docs)
    listed = with_spans(rows, repeated_spans(rows, length)).select("row_id", "text", "spans")
    schema = "row_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return listed.mapInArrow(_strip, schema).select(id_or_null(), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated byte strings from all documents and give a digest of what is left."""
    cleaned = without_repeated_strings(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
