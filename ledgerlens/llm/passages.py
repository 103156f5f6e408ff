"""Removing passages of 50 or more words that an earlier document has already.

Windows of ``WINDOW`` words that share a minimiser travel as one packed string
of word hashes to its bucket, where all windows are sorted and each learns the
smallest document id it starts in.  Texts that repeat within a task are settled
there: only the copy with the smallest id travels.  Of a minimiser that very many
documents have, each window goes to a bucket of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.anchors import (
    RUNS, SPANS, anchors, arrived, covered, crowded, digests, joined_runs, marked, matrix, repeated_anchors, shipment, span_table, taken_apart,
    window_shipment, with_spans,
)
from ledgerlens.llm.text import U64, Words, gathered, id_or_null, keyed, slices, spans, total_bytes, unpack, windows_of, words_of

WINDOW = 50
#: Words in the pieces that anchors are chosen from.
PIECE = 8
BUCKET_BYTES = 8 << 20


def _runs(words: Words, size: int) -> tuple[np.ndarray, ...]:
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    pieces = windows_of(words.hash, min(PIECE, size))
    first, last, anchor, places = anchors(pieces, doc, size)
    return doc, first, last, anchor, pieces[places]


def _least(group: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each element the smallest id in its group."""
    least = np.full(group.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, ids)
    return least[group]


def _send(known, size: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, crowds = known.value
        for part in gathered(batches, BUCKET_BYTES):
            words = words_of(part.column("text"))
            doc, first, last, anchor, _ = _runs(words, size)
            keep = marked(bitmap, anchor)
            first, stop, anchor = first[keep], last[keep] + size, anchor[keep]
            if not len(first):
                continue
            at = doc[first]
            ids, texts = (part.column(c).to_numpy()[at] for c in ("row_id", "row_text"))
            owners = np.stack([ids, texts, first - words.first[at]], axis=1)
            # of equal runs only those in the document with the smallest id have to ask
            _, same = np.unique(digests(words.hash, first, stop), return_inverse=True)
            asks = ids == _least(same, ids)
            done = np.column_stack([owners, owners[:, 2] + stop - first])[~asks]
            apart = asks & crowded(bitmap, crowds, anchor)
            if apart.any():
                asks &= ~apart
                run, within, digest = taken_apart(words.hash, first[apart], stop[apart], size)
                owner = owners[apart]
                later = owner[run, 0] > _least(np.unique(digest, return_inverse=True)[1], owner[run, 0])
                askers = np.column_stack([owner[run, :2], owner[run, 2] + within])[~later]
                yield window_shipment(buckets, digest[~later], askers)
                run, start, end = joined_runs(later, run, within, size)
                done = np.concatenate([done, np.column_stack([owner[run, :2], owner[run, 2] + start, owner[run, 2] + end])])
            yield shipment(buckets, anchor[asks], words.hash, first[asks], stop[asks], owners[asks], done)

    return send


def equal_windows(symbols: np.ndarray, place: np.ndarray, size: int) -> np.ndarray:
    """A number for each window from the given places, equal only for windows with the same symbols."""
    order = np.argsort(key := windows_of(symbols, size)[place], kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = key[order][1:] != key[order][:-1]
    one, other = place[order][:-1][~fresh[1:]], place[order][1:][~fresh[1:]]
    if all((symbols[one + k] == symbols[other + k]).all() for k in range(size)):
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(fresh) - 1
        return group
    number: dict[bytes, int] = {}  # two windows share a hash
    return np.array([number.setdefault(symbols[p : p + size].tobytes(), len(number)) for p in place.tolist()])


def _judge(size: int):
    def judge(table: pa.Table) -> pa.Table:
        same, askers = arrived(table, 3)
        later = askers[askers[:, 0] > _least(same, askers[:, 0])]
        done = np.concatenate([matrix(table.column("done"), 4), np.column_stack([later, later[:, 2] + size])])
        lengths = np.concatenate([unpack(x.as_py(), np.int64) for x in table.column("lengths")])
        symbols = np.concatenate([unpack(x.as_py(), U64) for x in table.column("symbols")])
        owners = matrix(table.column("owners"), 3)
        run, within = spans(lengths)
        place = np.flatnonzero(within <= (lengths - size)[run])
        if not len(place):
            return span_table(done)
        run, within = run[place], within[place]
        group, ids = equal_windows(symbols, place, size), owners[run, 0]
        run, start, stop = joined_runs(ids > _least(group, ids), run, within, size)
        found = np.column_stack([owners[run, :2], owners[run, 2] + start, owners[run, 2] + stop])
        return span_table(np.concatenate([done, found]))

    return judge


def kept_words(words: Words, removed: np.ndarray) -> pa.Array:
    """The texts of the words that are left, joined by single spaces."""
    doc = np.repeat(np.arange(len(words.counts)), words.counts)
    left = np.flatnonzero(~removed)
    buf = words.buf.copy()
    step = np.zeros(len(buf) + 1, np.int8)
    step[words.start[left]] += 1
    step[words.end[left]] -= 1
    keep = np.cumsum(step[:-1], dtype=np.int8) > 0
    followed = left[:-1][doc[left][:-1] == doc[left][1:]]
    buf[words.end[followed]] = 0x20
    keep[words.end[followed]] = True
    bounds = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(buf[keep]))


def _strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words = words_of(part.column("text"))
        removed = covered(part.column("spans"), words.first[:-1], len(words.hash))
        n = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        yield pa.RecordBatch.from_arrays(
            [part.column("row_id"), pa.array(words.counts), pa.array(n), kept_words(words, removed).cast(pa.string())],
            ["row_id", "n_words", "n_removed", "kept_text"],
        )


def passage_spans(rows: DataFrame, size: int = WINDOW) -> DataFrame:
    """Word spans of ``keyed`` documents that a document with a smaller id also has; spans may overlap."""
    text_bytes = total_bytes(rows)

    def find(part: pa.RecordBatch) -> np.ndarray:
        return _runs(words_of(part.column("text")), size)[-1]

    known = rows.sparkSession.sparkContext.broadcast(repeated_anchors(rows, find, text_bytes))
    return rows.mapInArrow(_send(known, size, text_bytes // BUCKET_BYTES + 1), RUNS).groupBy("bucket").applyInArrow(_judge(size), SPANS)


def without_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every document without the words of windows that start in a document with a smaller id.

    Returns one row per row of ``docs``: doc_id, n_words, n_removed, kept_text
    (the words left, joined by single spaces).  A NULL text has no words; a
    NULL id counts as the largest; rows with one id never remove words from
    each other, so repeated rows are treated alike; an empty table gives an
    empty result.  Other columns of ``docs`` are ignored.
    """
    rows = keyed(docs)
    listed = with_spans(rows, passage_spans(rows, size)).select("row_id", "text", "spans")
    return listed.mapInArrow(_strip, "row_id long, n_words long, n_removed long, kept_text string").select(
        id_or_null(), "n_words", "n_removed", "kept_text"
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated passages from all documents and give a digest of what is left."""
    cleaned = without_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
