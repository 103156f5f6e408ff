"""Vectorised tokenising and hashing of whole text columns inside Spark tasks.

Texts arrive as Arrow string columns: one byte buffer plus offsets.  Words are
found and hashed with a few numpy passes over that buffer, so no Python object
is made per word.  A word's hash is a polynomial over its bytes with one random
64-bit value per byte, finished with a bit mixer; equal words have equal hashes
on every machine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
#: A NULL document id takes part as the largest id.
NO_ID = 2**63 - 1
#: Bytes of text that one numpy pass works on.
SLICE_BYTES = 4 << 20
_BLOCK = 1 << 17
_ODD = 0x9E3779B97F4A7C15

_BYTES = np.arange(256)
SPACES = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
#: Words are runs of bytes other than ASCII white space.
PLAIN_WORD = ~SPACES
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
LETTER_WORD = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256).astype(U64) * U64(2) + U64(1)
    base = 0xD1342543DE82EF95
    powers = np.cumprod(np.concatenate([[U64(1)], np.full(_BLOCK, base, U64)]))
    inverse = np.cumprod(np.concatenate([[U64(1)], np.full(_BLOCK, pow(base, -1, 2**64), U64)]))
    return values, powers, inverse


_VALUE, _POWER, _INVERSE = _tables()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


def follow(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    """Hash of a sequence from the hash of its start and of the symbol that follows."""
    return mix(first * U64(_ODD) + then)


@dataclass
class Words:
    """The words of a run of documents, in order.

    ``buf`` holds the documents' bytes, ``bounds`` where each document starts
    (and the last ends), ``start`` and ``end`` each word's bytes, ``hash`` its
    hash, and ``first`` the number of words before each document.
    """

    buf: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte buffer and document bounds of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    buf = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return buf[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, word_byte: np.ndarray = PLAIN_WORD, lower: bool = False) -> Words:
    """Find and hash the words of every text in ``column``."""
    buf, bounds = text_bytes(column)
    inside = word_byte[buf]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    heads = bounds[:-1][np.diff(bounds) > 0]
    begins[heads] = inside[heads]
    tails = bounds[1:][np.diff(bounds) > 0] - 1
    ends[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    values = _VALUE[_LOWER] if lower else _VALUE
    return Words(buf, bounds, start, end, _hashes(buf, start, end, values), np.searchsorted(start, bounds))


def _hashes(buf: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), U64)
    i = 0
    while i < len(start):
        at = start[i]
        j = int(np.searchsorted(end, at + _BLOCK, side="right"))
        if j <= i:  # one word longer than a block
            out[i] = int.from_bytes(hashlib.blake2b(values[buf[at : end[i]]].tobytes(), digest_size=8).digest(), "little")
            i += 1
            continue
        part = values[buf[at : end[j - 1]]]
        sums = np.zeros(len(part) + 1, U64)
        np.cumsum(part * _POWER[: len(part)], out=sums[1:])
        s, e = start[i:j] - at, end[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * _INVERSE[s]
        i = j
    return mix(out)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an array of unsigned numbers in ascending order, and for each element the place of its value among them."""
    bits = len(values).bit_length()
    if not len(values) or int(values.max()).bit_length() + bits > 64:
        coded = pa.array(values).dictionary_encode()
        found = coded.dictionary.to_numpy()
        order, rank = np.argsort(found), np.empty(len(found), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        return found[order], rank[coded.indices.to_numpy()]
    # value and place fit into one number, and sorting these is several times faster than sorting places by value
    both = (values << U64(bits)) | np.arange(len(values), dtype=U64)
    both.sort()
    at = (both & U64((1 << bits) - 1)).astype(np.int32)
    both >>= U64(bits)
    new = np.ones(len(both), bool)
    np.not_equal(both[1:], both[:-1], out=new[1:])
    which = np.empty(len(both), np.int32)
    which[at] = np.cumsum(new, dtype=np.int32) - 1
    return both[new], which


def windows_of(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of ``size`` consecutive symbols from every position that has so many after it."""
    if len(symbols) < size:
        return np.zeros(0, U64)
    out = symbols[: len(symbols) - size + 1].copy()
    for k in range(1, size):
        out *= U64(_ODD)
        out += symbols[k : k + len(out)]
    return mix(out)


def whole_windows(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Whether the window of ``size`` symbols from each position stays in its document."""
    inside = np.ones(max(0, total - size + 1), bool)
    for back in range(1, size):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside


def slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches with a ``text`` column so that each part holds about ``limit`` bytes of text or one document."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column("text"))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def gathered(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Like ``slices``, but also joins small batches until they hold ``limit`` bytes of text."""
    held, size = [], 0
    for part in slices(batches, limit):
        n = part.column("text").nbytes
        if held and size + n > limit:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, size = [], 0
        held.append(part)
        size += n
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def keyed(docs: DataFrame, *also: str) -> DataFrame:
    """Only what the text operators need of ``docs``: id, a hash that tells its texts apart, the text, and columns ``also``.

    ``row_id`` and ``row_text`` together name a document even where ids repeat.
    Other columns, whatever their names, stay out of the way.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("row_id"),
        F.xxhash64(F.col("text")).alias("row_text"),
        F.col("text").cast("string").alias("text"),
        *also,
    )


def total_bytes(docs: DataFrame) -> int:
    """UTF-8 bytes of all texts: what the number of groups is derived from."""
    return docs.agg(F.sum(F.octet_length(F.col("text")).cast("long"))).first()[0] or 0


def id_or_null(ids: str = "row_id"):
    """The document id as it came: NULL where it was NULL."""
    return F.when(F.col(ids) != F.lit(NO_ID), F.col(ids)).alias("doc_id")


def pack(array: np.ndarray) -> bytes:
    """Compressed bytes of an array; the bytes of equal significance lie together, which compresses sorted numbers."""
    if not len(array):
        return bytes(8)
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(len(array), -1).T
    return len(array).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, dtype) -> np.ndarray:
    """The array that ``pack`` was given."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    if not n:
        return np.zeros(0, dtype)
    raw = pa.decompress(data[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(width, n).T).reshape(-1).view(dtype)


def spans(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: the run of each element, and its place in the run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    return run, np.arange(len(run)) - starts[run]
