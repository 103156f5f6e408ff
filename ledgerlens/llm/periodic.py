"""Finding stretches of words that repeat with a period, and keeping one period of each.

How far two places of a document read alike is answered in few steps.  Places in
a difference cover are sampled: for any two places there is a shift below
``CYCLE`` that makes both sampled ones.  Only these suffixes are sorted, by
blocks of ``CYCLE`` words, and a sparse table over the blocks that neighbours
share gives the blocks that any two share; at most ``CYCLE`` words on either side
of them are compared directly.  A run of period p covers a place of the grid with
step p together with the place p words later, so comparing these pairs forwards
and backwards, for every p, finds all runs with a harmonic number of questions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.passages import kept_words
from ledgerlens.llm.text import follow, slices, spans, windows_of, words_of

#: Every difference below 31 occurs between two of these places, modulo 31.
COVER, CYCLE = (0, 1, 3, 8, 12, 18), 31
SHORTEST = 12
#: Pairs of grid places compared in one numpy pass.
PAIRS = 1 << 20


def _shifts() -> np.ndarray:
    """For each difference of two places the cover element at which the first of them is to be."""
    found = np.zeros(CYCLE, np.int64)
    for a in COVER:
        for b in COVER:
            found[(b - a) % CYCLE] = a
    return found


_TARGET = _shifts()
_SAMPLED = np.isin(np.arange(CYCLE), COVER)


class Extensions:
    """How many symbols two places of one document have in common from there on; ``stop`` has each place's document end."""

    def __init__(self, symbols: np.ndarray, stop: np.ndarray):
        self.symbols, self.stop = symbols, stop
        place = np.arange(len(symbols))
        self.place = place = place[_SAMPLED[place % CYCLE] & (place + CYCLE <= stop)]
        self.slot = np.full(len(symbols) + 1, -1)
        self.slot[place] = np.arange(len(place))
        self.rank, shared = self._sorted(place)
        self.least = [shared]
        while (half := 1 << (len(self.least) - 1)) < len(shared) and shared.any():
            last = self.least[-1]
            self.least.append(np.minimum(last[: max(0, len(last) - half)], last[half:]))

    def _later(self, at: np.ndarray, blocks: int) -> np.ndarray:
        """The samples so many blocks after samples ``at``, or -1."""
        to = self.place[at] + blocks * CYCLE
        return np.where((at >= 0) & (to < self.stop[self.place[at]]), self.slot[np.minimum(to, len(self.slot) - 1)], -1)

    def _sorted(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each sampled suffix, and the whole blocks that neighbours in this order share."""
        if not len(place):
            return np.zeros(0, np.int64), np.zeros(0, np.int32)
        # a block's name tells its document, so suffixes of others differ at once
        names = follow(windows_of(self.symbols, CYCLE)[place], self.stop[place].astype(np.uint64))
        ranks = [np.unique(names, return_inverse=True)[1]]
        most = int((self.stop[place] - place).max()) // CYCLE
        every = np.arange(len(place))
        while ranks[-1].max() + 1 < len(place) and 1 << (len(ranks) - 1) < most:
            later = self._later(every, 1 << (len(ranks) - 1))
            follower = np.where(later >= 0, ranks[-1][later], -1) + 1
            ranks.append(np.unique(ranks[-1] * (len(place) + 1) + follower, return_inverse=True)[1])
        order = np.argsort(ranks[-1], kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = every
        one, other = order[:-1], order[1:]
        shared = np.zeros(len(one), np.int64)
        for level in range(len(ranks) - 1, -1, -1):
            same = (one >= 0) & (other >= 0) & (ranks[level][one] == ranks[level][other])
            shared += same.astype(np.int64) << level
            one, other = (np.where(same, self._later(x, 1 << level), x) for x in (one, other))
        blocks = (self.stop[place] - place)[order] // CYCLE
        return rank, np.minimum(shared, np.minimum(blocks[:-1], blocks[1:])).astype(np.int32)

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common symbols, read one by one, ``most`` at most."""
        n, left = np.zeros(len(i), np.int64), np.flatnonzero(most > 0)
        while len(left):
            left = left[self.symbols[i[left] + n[left]] == self.symbols[j[left] + n[left]]]
            n[left] += 1
            left = left[n[left] < most[left]]
        return n

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common symbols from places ``i`` and ``j`` on, where ``i`` < ``j``; ``j`` may be its document's end."""
        room = self.stop[i] - j
        shift = (_TARGET[(j - i) % CYCLE] - i) % CYCLE
        n = self._compared(i, j, np.minimum(shift, room))
        further = np.flatnonzero((n == shift) & (room > shift))
        deep = further[room[further] >= shift[further] + CYCLE]
        a, b = self.rank[self.slot[i[deep] + shift[deep]]], self.rank[self.slot[j[deep] + shift[deep]]]
        n[deep] += CYCLE * self._shared(np.minimum(a, b), np.maximum(a, b)).astype(np.int64)
        n[further] += self._compared(i[further] + n[further], j[further] + n[further], np.minimum(CYCLE, room[further] - n[further]))
        return n

    def _shared(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Blocks that the suffixes of two ranks share: the least that neighbours between them do."""
        out = np.zeros(len(low), np.int32)
        if len(self.least) == 1 and not self.least[0].any():
            return out
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def runs_of(symbols: np.ndarray, first: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs: rows of document, start, end and smallest period, sorted by document, start and period.

    Document d has the symbols from ``first[d]`` to ``first[d + 1]``; places are counted over all documents.
    """
    lengths = np.diff(first)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    total = len(symbols)
    ahead = Extensions(symbols, first[1:][doc])
    back = Extensions(symbols[::-1], total - first[:-1][doc][::-1])
    which, period = spans(np.where(lengths >= shortest, lengths // 2, 0))
    period += 1
    # a run and its copy one period later overlap in at least so many words
    step = np.maximum(period, shortest - period)
    grid = (lengths[which] - period + step - 1) // step
    upto = np.cumsum(grid)
    found, at = [np.zeros((0, 4), np.int64)], 0
    while at < len(grid):
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + PAIRS, "right")))
        pair, nth = spans(grid[at:to])
        i = first[which[at:to]][pair] + nth * step[at:to][pair]
        j = i + period[at:to][pair]
        hit = np.flatnonzero(symbols[i] == symbols[j])
        i, j, pair = i[hit], j[hit], pair[hit] + at
        before = back.common(total - j, total - i)
        new = before < step[pair]  # else the grid place before has found the run
        i, j, pair, before = i[new], j[new], pair[new], before[new]
        start, end = i - before, j + ahead.common(i, j)
        long = end - start >= np.maximum(shortest, 2 * period[pair])
        found.append(np.column_stack([which[pair], start, end, period[pair]])[long])
        at = to
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1]))]
    # a multiple of a run's period finds the same run again
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:, 1] != rows[:-1, 1]) | (rows[1:, 2] != rows[:-1, 2])
    rows = rows[fresh]
    return rows[np.lexsort((rows[:, 3], rows[:, 1]))]


def _collapse(shortest: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column("text"))
            doc, start, end, period = runs_of(words.hash, words.first, shortest).T
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, end, -1)
            removed = np.cumsum(change[:-1]) > 0
            runs = pa.StructArray.from_arrays(
                [pa.array(start - words.first[doc]), pa.array(end - start), pa.array(period)], ["start", "length", "period"]
            )
            ends = pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts), pa.ListArray.from_arrays(ends, runs), kept_words(words, removed).cast(pa.string())],
                ["doc_id", "n_words", "runs", "kept_text"],
            )

    return collapse


def collapsed_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Every document with its periodic runs, and its words without all but the first period of each run.

    A run is a stretch of at least ``shortest`` words and two periods that no
    neighbouring word continues.  Returns one row per row of ``docs``: doc_id,
    n_words, runs (start, length and smallest period in words, by start and
    period) and kept_text (the words left, joined by single spaces).  A NULL
    text has no words; repeated rows are treated alike; an empty table gives an
    empty result.  Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        _collapse(shortest), "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string"
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest (the first of equals) with its exponent in thousandths, and digests of runs and kept words."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    rows = collapsed_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("kept_text", 256).alias("collapsed_sha256"),
    )
    period = -F.col("longest.period")
    return rows.select(
        "doc_id", "n_runs", (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), period.alias("period"),
        F.floor(F.col("longest.length") * 1000 / period).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
