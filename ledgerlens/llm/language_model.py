"""Scoring documents with a probabilistic suffix tree over words.

A state of the tree is a context: the last words before a place, as many as
pay.  A context becomes a state only if the next shorter one is a state and the
words that follow it differ enough from those that follow the shorter one: the
gain in log-likelihood on the training text must reach ``min_gain``.  No length
is the longest; the tree ends where no longer context gains enough.  To score a
word, the longest suffix of what precedes it that is a state is used; its
next-word distribution is smoothed with that of the next shorter state, and at
the root with add-one-half word frequencies.

Where the work is done:

1. Documents form groups of about ``GROUP_BYTES``.  Their words are counted over all
   groups, and from then on go by numbers that are the same in every group.
2. The tree grows by one word per pass.  Each group sends the contexts that can
   still gain, with the words that follow them and their counts, to buckets by
   hash of the context.  A bucket sees all that follows its contexts, decides
   which are states, and answers each group.
3. From contexts of ``REPLAYED`` words on few places can still gain from a longer one.
   Each pass then writes down what is known about these, with the words of their
   documents only, and the next one starts there.
4. Each group scores its documents with all answers.

What a later table replaces is removed at once, so the disk holds about two copies of
the numbered words and what one pass sends.

A context is left out before it is counted only where no outcome could make it a
state: it is too rare, or what follows the shorter one is too certain.  All
counts are exact sums over all training text, however it is split, and no machine
holds the states of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import U64, distinct, follow, gathered, id_or_null, keyed, mix, pack, slices, total_bytes, unpack, words_of
from ledgerlens.session import ScratchTables

GROUP_BYTES = 8 << 20
END_OF_TEXT = mix(np.array([0x5E0F], U64))[0]
#: Weight, in tokens, of the shorter state's distribution in that of one, two, and three or more words.
SMOOTHING = (2000.0, 100.0, 20.0)
#: A context seen only once says nothing about what usually follows it.
LEAST_SEEN = 2
#: Log-likelihoods are added up as whole numbers of this fraction, so that the order does not matter.
STEPS = 1 << 10
#: Words of the contexts at which groups begin to keep what they learned; until then it is shorter to take in all answers anew.
REPLAYED = 3
GROUPS = "part long, ids binary, held_out binary, lengths binary, words binary, codes binary, counts binary, learned long"
COUNTED = "part long, ids binary, held_out binary, lengths binary, words binary, codes binary, totals binary"
KEPT = (
    "part long, level int, ids binary, held_out binary, lengths binary, whole binary, words binary, codes binary, "
    "known binary, base binary, done binary, at binary, chances binary, costs binary, before binary"
)
ASKED = "part long, bucket int, contexts binary, followers binary, costs binary, words binary, counts binary"
ANSWERED = "part long, bucket int, level int, totals binary, seen binary, kinds binary, open long"
NUMBERED = "part long, bucket int, totals binary, numbers binary, distinct long"
SCORED = "row_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _numbered(table: pa.RecordBatch, part: int) -> pa.RecordBatch:
    """A group of documents as one row: ids, and lower-cased words with an end after each text, numbered as they first appear."""
    tokens, lengths = [], []
    for piece in slices(iter([table])):
        words = words_of(piece.column("text"), lower=True)
        last = np.cumsum(words.counts + 1) - 1
        out, body = np.empty(len(words.hash) + piece.num_rows, U64), np.ones(len(words.hash) + piece.num_rows, bool)
        body[last] = False
        out[last], out[body] = END_OF_TEXT, words.hash
        tokens.append(out)
        lengths.append(words.counts + 1)
    coded = pa.array(np.concatenate(tokens)).dictionary_encode()
    size, held_out = np.concatenate(lengths), table.column("held_out").to_numpy(zero_copy_only=False).astype(np.uint8)
    words, codes = coded.dictionary.to_numpy(), coded.indices.to_numpy()
    binary = {
        "ids": table.column("row_id").to_numpy().astype(np.int64), "held_out": held_out, "lengths": size.astype(np.int64),
        "words": words, "codes": codes, "counts": np.bincount(codes[np.repeat(held_out == 0, size)], minlength=len(words)),
    }
    columns = {"part": pa.array([part], pa.int64()), **{k: pa.array([pack(v)], pa.binary()) for k, v in binary.items()}}
    return pa.RecordBatch.from_pydict(columns | {"learned": pa.array([int(size[held_out == 0].sum())])})


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a task in groups, each with a number of its own."""
    first = TaskContext.get().partitionId() << 32
    for k, part in enumerate(gathered(batches, GROUP_BYTES)):
        yield _numbered(part, first + k)


def _for_buckets(part: int, buckets: int, contexts: np.ndarray, owner: np.ndarray, costs: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Ascending ``contexts``, and the words that follow them with their counts, in rows for each bucket."""
    followers = np.bincount(owner, minlength=len(contexts))
    bucket = (contexts >> U64(32)) * U64(buckets) >> U64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1))
    first = np.searchsorted(owner, cuts)
    rows = [
        (b, *map(pack, (contexts[i:j], followers[i:j], costs[i:j], words[k:m], counts[k:m])))
        for b, (i, j, k, m) in enumerate(zip(cuts[:-1], cuts[1:], first[:-1], first[1:], strict=True)) if j > i
    ]
    fields = list(zip(*rows, strict=True)) or [[]] * 6
    names = ["contexts", "followers", "costs", "words", "counts"]
    return pa.table(
        {"part": pa.array([part] * len(rows), pa.int64()), "bucket": pa.array(fields[0], pa.int32())}
        | {n: pa.array(f, pa.binary()) for n, f in zip(names, fields[1:], strict=True)}
    )


def _ask_words(buckets: int):
    """Send the words of each group, with their counts in training texts, to the buckets."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.select(["part", "words", "counts"]).to_pylist()):
            words, nothing = unpack(row["words"], U64), np.zeros(0, U64)
            order = np.argsort(words)
            counts = unpack(row["counts"], np.int64)[order]
            yield from _for_buckets(row["part"], buckets, words[order], np.arange(len(words)), nothing, nothing, counts).to_batches()

    return ask


def _number_words(buckets: int):
    """Add up the counts of a bucket's words, and give each word a number, small ones to frequent words."""

    def number(table: pa.Table) -> pa.Table:
        words, counts = ([unpack(x.as_py(), kind) for x in table.column(c)] for c, kind in (("contexts", U64), ("counts", np.int64)))
        every, which = distinct(np.concatenate(words))
        totals, numbers = np.bincount(which, np.concatenate(counts), len(every)).astype(np.int64), np.empty(len(every), U64)
        numbers[np.argsort(-totals, kind="stable")] = np.arange(len(every)) * buckets + table.column("bucket")[0].as_py()
        cuts = np.cumsum([len(x) for x in words])[:-1]
        packed = lambda values: pa.array([pack(x) for x in np.split(values[which], cuts)], pa.binary())
        known = pa.array([int((totals > 0).sum())] + [0] * (table.num_rows - 1), pa.int64())
        return pa.table({**{c: table.column(c) for c in ("part", "bucket")}, "totals": packed(totals), "numbers": packed(numbers), "distinct": known})

    return number


def _answered(answers: pa.Table, column: str, kind=np.int64) -> np.ndarray:
    """A column of the answers to one group, which come in the order of the buckets."""
    return np.concatenate([np.zeros(0, kind), *(unpack(x.as_py(), kind) for x in answers.sort_by("bucket").column(column))])


def _with_numbers(table: pa.Table, answers: pa.Table) -> pa.Table:
    """A group with numbers for its words, and how often each occurs in all training texts."""
    place = distinct(unpack(table.column("words")[0].as_py(), U64))[1]
    words, totals = _answered(answers, "numbers", U64)[place], _answered(answers, "totals")[place]
    kept = table.select(["part", "ids", "held_out", "lengths", "codes"])
    return kept.add_column(4, "words", pa.array([pack(words)], pa.binary())).append_column("totals", pa.array([pack(totals)], pa.binary()))


class _Group:
    """The words of a group of documents, and what the answers so far tell about each place."""

    def __init__(self, table: pa.Table | pa.RecordBatch, total: int, known_words: int, min_gain: float):
        row = {c: table.column(c)[0].as_py() for c in table.schema.names}
        self.part, self.min_gain = row["part"], min_gain
        self.ids, self.held_out = unpack(row["ids"], np.int64), unpack(row["held_out"], np.uint8).astype(bool)
        self.lengths = unpack(row["lengths"], np.int64)
        # documents without open places have left their words behind
        lengths = np.where(unpack(row["whole"], np.uint8) > 0, self.lengths, 0) if "whole" in row else self.lengths
        self.words, self.codes = unpack(row["words"], U64), unpack(row["codes"], np.int32)
        self.doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.place = np.arange(len(self.codes), dtype=np.int32) - (np.cumsum(lengths) - lengths).astype(np.int32)[self.doc]
        self.learned = ~self.held_out[self.doc]
        if "level" not in row:
            return self._single_words(unpack(row["totals"], np.int64), total, known_words)
        self.level = row["level"]
        self.often, self.cost, self.chance = np.zeros(len(self.codes), np.int64), np.zeros(len(self.codes), np.int32), np.ones(len(self.codes))
        self.known, self.base, self.done = unpack(row["known"], np.int64), unpack(row["base"], np.float64), unpack(row["done"], np.float64)
        self.at = unpack(row["at"], np.int32)
        self.chance[self.at], self.cost[self.at] = unpack(row["chances"], np.float64), unpack(row["costs"], np.int32)
        self.often[self.at - 1] = unpack(row["before"], np.int64)
        context = np.full(len(self.at), END_OF_TEXT)
        for back in range(1, self.level + 1):
            context = follow(context, self.words[self.codes[self.at - back]])
        self._pairs(*distinct(context))

    def kept(self) -> pa.Table:
        """The group with what it learned: sums for the documents, and details for the open places only."""
        is_open, whole = np.zeros(len(self.codes), bool), np.zeros(len(self.ids), bool)
        is_open[self.at], whole[self.doc[self.at]] = True, True
        done = self.done + self._per_document(np.where(is_open, 0.0, np.log10(self.chance)))
        stays = whole[self.doc]
        coded = pa.array(self.codes[stays]).dictionary_encode()
        binary = {
            "ids": self.ids, "held_out": self.held_out.astype(np.uint8), "lengths": self.lengths, "whole": whole.astype(np.uint8),
            "words": self.words[coded.dictionary.to_numpy()], "codes": coded.indices.to_numpy(), "known": self.known, "base": self.base, "done": done,
            "at": np.cumsum(stays, dtype=np.int32)[self.at] - 1, "chances": self.chance[self.at], "costs": self.cost[self.at], "before": self.often[self.at - 1],
        }
        columns = {"part": pa.array([self.part], pa.int64()), "level": pa.array([self.level], pa.int32())}
        return pa.table(columns | {k: pa.array([pack(v)], pa.binary()) for k, v in binary.items()})

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, values, len(self.ids))

    def _single_words(self, totals: np.ndarray, total: int, known_words: int) -> None:
        """Start with what word frequencies tell, and open the places where one word before could gain enough."""
        chance = (totals + 0.5) / (total + 0.5 * (known_words + 1))
        self.level, self.done = 1, np.zeros(len(self.ids))
        self.often, self.cost, self.chance = totals[self.codes], _cost(totals, max(total, 1))[self.codes], chance[self.codes]
        self.known, self.base = self._per_document(self.often > 0).astype(np.int64), self._per_document(np.log10(chance)[self.codes])
        worth = self._worth(totals, total)
        self.at = np.flatnonzero(worth[self.codes[:-1]] & (self.place[1:] > 0)).astype(np.int32) + np.int32(1)
        before = self.codes[self.at - 1]
        present, rank = np.flatnonzero(np.bincount(before, minlength=len(self.words))), np.zeros(len(self.words), np.int32)
        contexts, rank[present] = distinct(follow(np.full(len(present), END_OF_TEXT), self.words[present]))
        self._pairs(contexts, rank[before])

    def _worth(self, most: np.ndarray, seen: np.ndarray | int) -> np.ndarray:
        """Whether a longer context could gain enough: it is no more frequent than its end, and gains no more than the rarest word's surprise each time."""
        return (most >= LEAST_SEEN) & (most * np.log(np.maximum(seen, 1)) >= self.min_gain)

    def _pairs(self, contexts: np.ndarray, which: np.ndarray) -> None:
        """Number the distinct pairs of a context and the word that follows it at the open places."""
        width = U64(len(self.words) + 1)
        pairs, self.pair = distinct(which.astype(U64) * width + self.codes[self.at].astype(U64))
        self.owner, self.follower = (pairs // width).astype(np.int32), (pairs % width).astype(np.int32)
        self.contexts, self.which = contexts, which

    def asked(self, buckets: int) -> pa.Table:
        """The contexts at the open places with what follows them, in rows for each bucket."""
        w = self.learned[self.at]
        counts = np.bincount(self.pair, w, len(self.owner)).astype(np.int64)
        costs = np.bincount(self.which[w], self.cost[self.at[w]], len(self.contexts)).astype(np.int64)
        return _for_buckets(self.part, buckets, self.contexts, self.owner, costs, self.words[self.follower], counts)

    def learn(self, answers: pa.Table) -> None:
        """Take in the answers to what was asked last, and open the places where one more word could gain enough."""
        at, after = self.at, _answered(answers, "totals")[self.pair]
        seen, kind = _answered(answers, "seen")[self.which], _answered(answers, "kinds")[self.which]
        state, weight = kind > 0, SMOOTHING[min(self.level, len(SMOOTHING)) - 1]
        self.often[at] = after
        places = at[state]
        self.chance[places] = (after[state] + weight * self.chance[places]) / (seen[state] + weight)
        self.cost[places] = _cost(after[state], seen[state])
        self.level += 1
        going = (kind > 1) & (self.place[at] >= self.level)
        at, seen, which = at[going], seen[going], self.which[going]
        worth = self._worth(self.often[at - 1], seen)
        self.at = at[worth]
        self._pairs(*distinct(follow(self.contexts[which[worth]], self.words[self.codes[self.at - self.level]])))

    def scores(self) -> pa.Table:
        return pa.table(
            {
                "row_id": pa.array(self.ids),
                "held_out": pa.array(self.held_out),
                "n_tokens": pa.array(self.lengths),
                "n_known": pa.array(self.known),
                "base_score": pa.array(self.base),
                "score": pa.array(self.done + self._per_document(np.log10(self.chance))),
            }
        )


def _cost(n: np.ndarray, of: np.ndarray | int) -> np.ndarray:
    """Surprise at a word seen ``n`` times ``of`` so many, in steps."""
    return np.rint(-np.log(np.maximum(n, 1) / of) * STEPS).astype(np.int32)


def _decide(level: int, min_gain: float):
    """Add up what follows each context of a bucket, and tell the groups the counts and which contexts are states.

    Kinds: 0 no state, 1 a state that no longer one can improve on, 2 a state.
    """

    def decide(table: pa.Table) -> pa.Table:
        read = lambda c, kind: [unpack(x.as_py(), kind) for x in table.column(c)]
        contexts, words = read("contexts", U64), read("words", U64)
        every, context = distinct(np.concatenate(contexts))
        follower = np.concatenate(words)
        width = follower.max() + U64(1)
        pairs, pair = distinct(np.repeat(context, np.concatenate(read("followers", np.int64))).astype(U64) * width + follower)
        owner = (pairs // width).astype(np.int32)
        totals = np.bincount(pair, np.concatenate(read("counts", np.int64)), len(pairs)).astype(np.int64)
        seen = np.bincount(owner, totals, len(every)).astype(np.int64)
        surprise = lambda n: n * np.log(np.maximum(n, 1))
        left = surprise(seen) - np.bincount(owner, surprise(totals), len(every))
        costs = np.bincount(context, np.concatenate(read("costs", np.int64)), len(every)) / STEPS
        state = (seen >= LEAST_SEEN) & (costs - left >= min_gain)
        kinds = state.astype(np.int64) + (state & (left >= min_gain))
        by_context, by_pair = np.cumsum([len(x) for x in contexts])[:-1], np.cumsum([len(x) for x in words])[:-1]
        packed = lambda values, cuts: pa.array([pack(x) for x in np.split(values, cuts)], pa.binary())
        return pa.table(
            {
                "part": table.column("part"), "bucket": table.column("bucket"), "level": pa.array([level] * table.num_rows, pa.int32()),
                "totals": packed(totals[pair], by_pair), "seen": packed(seen[context], by_context), "kinds": packed(kinds[context], by_context),
                "open": pa.array([int((kinds > 1).sum())] + [0] * (table.num_rows - 1), pa.int64()),
            }
        )

    return decide


def _each(settings: tuple[int, int, float], then):
    """Give ``then`` each group as it was written."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from then(_Group(batch.slice(k, 1), *settings)).to_batches()

    return each


def _with_tree(levels: range, settings: tuple[int, int, float], then):
    """Give ``then`` each group after it took in the answers of all ``levels``."""

    def grow(table: pa.Table, answers: pa.Table) -> pa.Table:
        group, level = _Group(table, *settings), answers.column("level").to_numpy()
        for k in levels:
            group.learn(answers.filter(pa.array(level == k)))
        return then(group)

    return grow


def suffix_tree_scores(docs: DataFrame, held_out: Column, min_gain: float = 20.0) -> DataFrame:
    """Log10 probability of every text under a suffix tree learned from the rows that are not ``held_out``.

    Returns one row per row of ``docs``: doc_id, held_out, n_tokens (words and
    one end), n_known (tokens seen in training), train_tokens, base_score (word
    frequencies alone) and score.  A NULL text counts as empty, a NULL
    ``held_out`` as false; equal rows get equal scores; an empty table gives an
    empty result.  Other columns of ``docs`` are ignored.
    """
    flagged = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    buckets = total_bytes(flagged) // GROUP_BYTES + 1
    scratch = ScratchTables(docs.sparkSession)
    groups = scratch.write(keyed(flagged, "held_out").mapInArrow(_groups, GROUPS))
    total = groups.agg(F.coalesce(F.sum("learned"), F.lit(0))).first()[0]

    numbers = scratch.write(groups.mapInArrow(_ask_words(buckets), ASKED).groupBy("bucket").applyInArrow(_number_words(buckets), NUMBERED))
    settings = (total, numbers.agg(F.coalesce(F.sum("distinct"), F.lit(0))).first()[0], min_gain)
    groups = scratch.replace(groups.groupBy("part").cogroup(numbers.groupBy("part")).applyInArrow(_with_numbers, COUNTED))

    passes, first, level, going = [], 1, 1, total > 0

    def grown(then, schema: str) -> DataFrame:
        """What ``then`` makes of each group after it took in the answers since pass ``first``."""
        if not passes:
            return groups.mapInArrow(_each(settings, then), schema)
        known = reduce(DataFrame.unionByName, passes).groupBy("part")
        return groups.groupBy("part").cogroup(known).applyInArrow(_with_tree(range(first, level), settings, then), schema)

    while going:
        if level >= REPLAYED:
            groups, passes, first = scratch.replace(grown(_Group.kept, KEPT)), [], level
        asked = grown(lambda group: group.asked(buckets), ASKED)
        answers = scratch.write(asked.groupBy("bucket").applyInArrow(_decide(level, min_gain), ANSWERED))
        going = (answers.agg(F.sum("open")).first()[0] or 0) > 0
        passes.append(answers)
        level += 1

    scored = grown(_Group.scores, SCORED)
    return scored.select(
        id_or_null(), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def held_out_fold(ids: str = "doc_id", folds: int = 5, fold: int = 1) -> Column:
    """Whether the document belongs to the held-out fold, by a checksum of its id."""
    return F.crc32(F.col(ids).cast("string").cast("binary")) % folds == fold


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; every fifth, by checksum, is held out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return suffix_tree_scores(docs, held_out_fold())
