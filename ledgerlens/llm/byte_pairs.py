"""Encoding texts to the token ids of a byte-pair vocabulary, and decoding them.

The different pieces of many texts lie in one flat array of symbols.  In each
round every piece looks up its neighbouring pairs by binary search over the
sorted pairs of the vocabulary, and merges those of its lowest rank, until no
piece has a known pair.  Pieces longer than ``LONG`` bytes, which would take very
many rounds, are merged from a heap of their pairs, in the same order.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import slices, spans, text_bytes

VOCABULARY = "byte_bpe_50k.json"
LONG = 1 << 12
#: Bytes of text encoded in one numpy pass.
ENCODED = 2 << 20
#: Token ids decoded in one numpy pass.
DECODED = 1 << 18
#: Kinds of characters; all others are signs.
KINDS = (r"\s+", r"\p{L}+", r"\p{N}+")
SPACE, LETTER, NUMBER, SIGN = range(4)
_NO_RANK = np.iinfo(np.int32).max


@dataclass
class Vocabulary:
    """``byte_ids``: the token of each byte. ``pairs``: two tokens as one number, sorted, with ``rank`` and ``merged`` token.

    ``data`` and ``bounds`` hold the bytes of every token; ``whole`` names the tokens that are taken out of a text as they stand,
    and ``kinds`` has the kind of every character.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    rank: np.ndarray
    merged: np.ndarray
    data: np.ndarray
    bounds: np.ndarray
    whole: dict[str, int]
    kinds: np.ndarray


def _kinds() -> np.ndarray:
    """The kind of every character."""
    kinds = np.full(0x110000, SIGN, np.uint8)
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in enumerate(KINDS):
        for found in regex.finditer(pattern, characters):
            kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return kinds


def _letters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it is visible, else the next free one from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level vocabulary with its merges from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    ids, letters = parts["model"]["vocab"], _letters()
    byte_of = {letter: byte for byte, letter in enumerate(letters)}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
    left, right, merged = (np.array([ids[x] for x in side], np.int64) for side in (*zip(*merges, strict=True), [a + b for a, b in merges]))
    pairs = left << 32 | right
    order = np.argsort(pairs)
    whole = {token["content"]: token["id"] for token in parts["added_tokens"]}
    texts = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()} | {i: token.encode() for token, i in whole.items()}
    listed = [texts.get(i, b"") for i in range(max(texts) + 1)]
    return Vocabulary(
        np.array([ids[c] for c in letters]), pairs[order], order.astype(np.int32), merged[order],
        np.frombuffer(b"".join(listed), np.uint8), np.cumsum([0, *map(len, listed)]), whole, _kinds(),
    )


def _looked_up(v: Vocabulary, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged token of neighbouring tokens."""
    keys = left << 32 | right
    at = np.minimum(np.searchsorted(v.pairs, keys), len(v.pairs) - 1)
    return np.where(v.pairs[at] == keys, v.rank[at], _NO_RANK), v.merged[at]


def _merged_by_heap(tokens: np.ndarray, v: Vocabulary) -> np.ndarray:
    """The tokens of one long piece: its pairs leave a heap by rank, then place."""
    n = len(tokens)
    known = dict(zip(v.pairs.tolist(), zip(v.rank.tolist(), v.merged.tolist(), strict=True), strict=True))
    token, after, before = tokens.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    ranks = _looked_up(v, tokens[:-1], tokens[1:])[0].astype(np.int64)
    at = np.flatnonzero(ranks < _NO_RANK)
    heap = (ranks[at] * n + at).tolist()
    heapq.heapify(heap)
    while heap:
        rank, i = divmod(heapq.heappop(heap), n)
        j = after[i]
        if token[i] < 0 or j >= n:
            continue
        found = known.get(token[i] << 32 | token[j])
        if found is None or found[0] != rank:
            continue  # one of the two has been merged since
        token[i], token[j] = found[1], -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if new := known.get(token[i] << 32 | token[k]):
                heapq.heappush(heap, new[0] * n + i)
        if (h := before[i]) >= 0 and (new := known.get(token[h] << 32 | token[i])):
            heapq.heappush(heap, new[0] * n + h)
    return np.array([t for t in token if t >= 0], np.int64)


def merged_pieces(tokens: np.ndarray, first: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge the tokens of every piece; piece k has those from ``first[k]`` to ``first[k + 1]``. Returns the same two arrays anew."""
    lengths = np.diff(first)
    long = np.flatnonzero(lengths > LONG)
    done = [(np.full(len(x), k), x) for k in long.tolist() for x in [_merged_by_heap(tokens[first[k] : first[k + 1]], v)]]
    piece = np.repeat(np.arange(len(lengths)), lengths)
    if len(long):
        live = np.repeat(lengths <= LONG, lengths)
        piece, tokens = piece[live], tokens[live]
    same = np.append(piece[1:] == piece[:-1], False)
    rank, merged = np.full(len(tokens), _NO_RANK), np.zeros(len(tokens), np.int64)
    fresh = np.flatnonzero(same)
    while len(tokens):
        rank[fresh], merged[fresh] = _looked_up(v, tokens[fresh], tokens[fresh + 1])
        opens = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
        sizes = np.diff(np.append(opens, len(piece)))
        lowest = np.minimum.reduceat(rank, opens)
        over = np.repeat(lowest == _NO_RANK, sizes)
        done.append((piece[over], tokens[over]))
        at = np.flatnonzero((rank == np.repeat(lowest, sizes)) & ~over)
        # of pairs that overlap, as in "aaa", every second one is merged
        opens = np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1)[: len(at)])
        at = at[(at - np.repeat(at[opens], np.diff(np.append(opens, len(at))))) % 2 == 0]
        tokens[at] = merged[at]
        rank[at] = np.where(same[at + 1], 0, _NO_RANK)
        same[at] = same[at + 1]
        changed = np.zeros(len(tokens), bool)
        changed[at] = changed[at[at > 0] - 1] = True
        left = ~over
        left[at + 1] = False
        piece, tokens, rank, merged, same, changed = (x[left] for x in (piece, tokens, rank, merged, same, changed))
        fresh = np.flatnonzero(changed & same)
    if not done:
        return np.zeros(0, np.int64), first
    piece, tokens = (np.concatenate(x) for x in zip(*done, strict=True))
    return tokens[np.argsort(piece, kind="stable")], np.append(0, np.cumsum(np.bincount(piece, minlength=len(lengths))))


def pieces_of(texts: pa.Array, v: Vocabulary) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts, which are merged on their own, and the number of pieces before each text.

    A piece is a run of letters, numbers or signs with the space before it, a
    contraction such as ``'ll``, other white space, or a token that stays whole.
    """
    buf, bounds = text_bytes(texts)
    if not len(buf):
        return pa.array([], pa.large_string()), np.zeros(len(bounds), np.int64)
    points = np.frombuffer(buf.tobytes().decode().encode("utf-32-le"), np.uint32)
    byte = np.append(np.flatnonzero((buf & 0xC0) != 0x80), len(buf))
    kind, breaks = v.kinds[points], np.zeros(len(points) + 1, bool)
    breaks[np.searchsorted(byte, bounds)] = True
    whole = _whole_tokens(texts, bounds, v)
    inside = [np.searchsorted(byte, span) for span in whole]
    for start, stop in inside:
        breaks[start] = breaks[stop] = True

    opens = breaks.copy()
    opens[1:-1] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(opens)
    # the last of several spaces stands alone, and a plain one joins what follows
    after = runs[1:-1][(kind[runs[:-2]] == SPACE) & ~breaks[runs[1:-1]]]
    opens[after - 1] = True
    opens[after[points[after - 1] == 0x20]] = False
    # contractions
    near = np.append(points, [0, 0, 0])
    mark = runs[:-1][(points[runs[:-1]] == ord("'")) & opens[runs[:-1]] & ~breaks[runs[:-1] + 1]]
    one = mark[np.isin(near[mark + 1], [ord(c) for c in "stmd"])]
    two = [mark[(near[mark + 1] == ord(a)) & (near[mark + 2] == ord(b)) & ~breaks[np.minimum(mark + 2, len(points))]] for a, b in ("re", "ve", "ll")]
    for at, letters in ((one, 1), (np.concatenate(two), 2)):
        opens[at + 1] = False
        opens[at + 1 + letters] = True
    for start, stop in inside:
        opens[start + 1 : stop] = False
    edges = byte[opens]
    return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(buf)), np.searchsorted(edges, bounds)


def _whole_tokens(texts: pa.Array, bounds: np.ndarray, v: Vocabulary) -> list[tuple[int, int]]:
    """First and last byte of the tokens in the texts that stay whole."""
    if not v.whole:
        return []
    token = regex.compile("|".join(map(regex.escape, sorted(v.whole, key=len, reverse=True))).encode())
    having = pc.match_substring_regex(texts, "|".join(map(re.escape, v.whole))).fill_null(False).to_numpy(zero_copy_only=False)
    return [
        (bounds[k] + found.start(), bounds[k] + found.end()) for k in np.flatnonzero(having) for found in token.finditer(texts[k].as_py().encode())
    ]


def encoded_texts(texts: pa.Array, v: Vocabulary) -> pa.ListArray:
    """Token ids of every text; a NULL has none."""
    pieces, before = pieces_of(texts, v)
    different = pieces.dictionary_encode()
    buf, bounds = text_bytes(different.dictionary)
    tokens, first = merged_pieces(v.byte_ids[buf], bounds, v)
    for name, i in v.whole.items():
        # a piece of the usual kind never reads like a token that stays whole: those were taken out before
        at = different.dictionary.index(name).as_py()
        if at >= 0:
            tokens = np.concatenate([tokens[: first[at]], [i], tokens[first[at + 1] :]])
            first = np.append(first[: at + 1], first[at + 1 :] - (first[at + 1] - first[at] - 1))
    which = different.indices.to_numpy()
    lengths = np.diff(first)[which]
    run, within = spans(lengths)
    ends = np.append(0, np.cumsum(lengths))[before]
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens[first[which][run] + within].astype(np.int32)))


def decoded_texts(ids: pa.ListArray, v: Vocabulary) -> pa.Array:
    """The text of every list of token ids; unknown ids have none, and bytes that form no character become U+FFFD."""
    flat, ends = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    flat = np.where((flat >= 0) & (flat < len(v.bounds) - 1), flat, len(v.bounds) - 1)
    lengths = np.append(np.diff(v.bounds), 0)[flat]
    run, within = spans(lengths)
    data = v.data[v.bounds[flat][run] + within]
    bounds = np.append(0, np.cumsum(lengths))[ends]
    texts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array([data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.large_string())
    return texts.cast(pa.string())


def _vocabulary(spark: SparkSession, path: str | None):
    return spark.sparkContext.broadcast(read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)))


def encoded(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token ids of every document's text by the vocabulary file ``path``.

    Without a path, the file is ``VOCABULARY`` in the folder that the
    environment variable TOKENIZER_DIR names.  Returns one row per row of
    ``docs``: doc_id and ids.  A NULL or empty text has no ids; repeated rows
    are treated alike; an empty table gives an empty result.  Other columns of
    ``docs`` are ignored.
    """
    known = _vocabulary(docs.sparkSession, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ENCODED):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), encoded_texts(part.column("text"), known.value)], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``tokens`` (doc_id, ids) with the ``text`` that the ids stand for; NULL ids count as none."""
    known = _vocabulary(tokens.sparkSession, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            upto = np.cumsum(batch.column("ids").value_lengths().fill_null(0).to_numpy())
            at = 0
            while at < batch.num_rows:
                to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + DECODED, "right")))
                part = batch.slice(at, to - at)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded_texts(part.column("ids"), known.value)], ["doc_id", "ids", "text"])
                at = to

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all documents; number of tokens, and digests of ids and decoded text."""
    rows = decoded(encoded(spark.read.parquet(f"{base_dir}/documents.parquet")))
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"),
    )
