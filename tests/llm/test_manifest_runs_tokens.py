"""Digest trees, periodic runs and token ids against plain versions on small made-up corpora."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import byte_pairs
from ledgerlens.llm.manifest import verified
from ledgerlens.llm.periodic import collapsed_runs, run_report, runs_of
from ledgerlens.llm.text import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k : k + 8]) for k in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, at):
    for level in levels[:-1]:
        first = at - at % 8
        yield level[first:at], level[at + 1 : first + 8]
        at //= 8


def audited(docs):
    """What the audit is to return if every text is received in upper case."""
    by_language = {}
    for row in docs:
        by_language.setdefault(row["lang"], []).append(row)
    names = sorted(by_language, key=lambda x: (x is not None, (x or "").encode()))
    for name in names:
        by_language[name].sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], leaf(r, r["text"])))
    trees = [tree([leaf(r, r["text"]) for r in by_language[name]]) for name in names]
    top = tree([levels[-1][0] for levels in trees])
    for k, name in enumerate(names):
        for at, row in enumerate(by_language[name]):
            proof = [*siblings(trees[k], at), *siblings(top, k)]
            up = leaf(row, row["text"] and row["text"].upper())
            for before, after in proof:
                up = digest(*before, up, *after)
            yield (
                row["doc_id"], trees[k][0][at], trees[k][-1][0], top[-1][0], "".join(x for side in proof for part in side for x in part),
                up, up == top[-1][0],
            )


def test_proofs_lead_to_the_root_only_for_unchanged_texts(corpus):
    found = verified(corpus, F.upper("text")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(audited(corpus.collect()), key=repr)
    assert {r["verified"] for r in found} == {True, False}


@pytest.mark.parametrize("languages", [["en"], ["en"] * 9, [None, "", "a", "é", "z", "b", "c", "d", "e", "f"]])
def test_small_trees(spark, languages):
    rows = [(k, f"Text {k}", name, "s", k) for k, name in enumerate(languages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(tuple, verified(docs, F.upper("text")).collect())) == sorted(audited(docs.collect()))


def plain_runs(words, shortest):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(shortest, 2 * period):
                runs.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in runs.items())


@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_of_random_symbols(shortest):
    rng = np.random.default_rng(shortest)
    for _ in range(150):
        docs = []
        for _ in range(rng.integers(1, 6)):
            symbols = rng.integers(0, rng.choice([1, 2, 4, 90]), rng.integers(0, 300))
            if len(symbols) > 20 and rng.random() < 0.6:  # made-up repetition up to the end
                start, period = rng.integers(0, len(symbols) // 2), rng.integers(1, 60)
                symbols = np.concatenate([symbols[:start], np.resize(symbols[start : start + period], len(symbols) - start)])
            docs.append(symbols)
        first = np.cumsum([0, *map(len, docs)])
        found = runs_of(mix(np.concatenate(docs).astype(np.uint64) + np.uint64(9)), first, shortest)
        found = [(d, s - first[d], e - s, p) for d, s, e, p in found.tolist()]
        assert found == [(d, *run) for d, symbols in enumerate(docs) for run in plain_runs(symbols.tolist(), shortest)]


def test_one_period_of_each_run_stays(corpus, pairs):
    expected = []
    for _, text in pairs:
        words = WORD.findall(text)
        runs = plain_runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((len(words), runs, " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = [(r["n_words"], [tuple(x) for x in r["runs"]], r["kept_text"]) for r in collapsed_runs(corpus).collect()]
    assert sorted(found) == sorted(expected)


def test_the_report_names_the_first_of_the_longest_runs(spark):
    text = "a b " * 8 + "x " + "c d " * 8
    docs = spark.createDataFrame([(1, text), (2, "no run"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 16, 2, 8000)
    assert rows[1]["runs_sha256"] == digest("0,16,2\n17,16,2\n") and rows[1]["collapsed_sha256"] == digest("a b x c d")
    for k in (2, 3):
        assert tuple(rows[k])[1:7] == (0, None, None, None, None, digest(""))


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.VOCABULARY))


def test_token_ids_are_those_of_the_library(spark, corpus, nothing):
    rng = np.random.default_rng(3)
    drawn = ["".join(rng.choice(list("aeiotnslrvdm '\n\t19é.漢"), rng.integers(0, 80))) for _ in range(2000)]
    odd = ["<|endoftext|>", "a  <|endoftext|> \n b<|endoftext|><|endoftext|>'ll", "it's I'LL we've  they're", "x" * 9001, "aaab" * 3000, None]
    docs = corpus.select("doc_id", "text").union(spark.createDataFrame([(k, t) for k, t in enumerate(odd + drawn)], "doc_id long, text string"))
    rows = byte_pairs.decoded(byte_pairs.encoded(docs)).collect()
    library = tokenizer()
    texts = [r["text"] or "" for r in docs.collect()]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert sorted((r["ids"], r["text"]) for r in rows) == sorted(zip(expected, texts, strict=True))
    assert byte_pairs.decoded(byte_pairs.encoded(nothing)).count() == 0


def test_every_character_is_split_as_in_the_library(vocabulary):
    characters = [chr(c) for c in [*range(0x3100), *range(0xA000, 0xAC00), *range(0x10000, 0x11000)]]
    texts = [f"a{c}b {c} {c}{c}1{c}  {c}" for c in characters]
    expected = [e.ids for e in tokenizer().encode_batch(texts, add_special_tokens=False)]
    assert byte_pairs.encoded_texts(pa.array(texts), vocabulary).to_pylist() == expected


def test_any_ids_decode_as_in_the_library(vocabulary):
    ids = np.random.default_rng(4).integers(0, 50300, (500, 20)).tolist()
    library = tokenizer()
    expected = [library.decode(x, skip_special_tokens=False) for x in ids]
    assert byte_pairs.decoded_texts(pa.array(ids, pa.list_(pa.int32())), vocabulary).to_pylist() == expected


def test_empty_tables(nothing):
    assert verified(nothing, F.col("text")).count() == 0
    assert run_report(nothing).count() == 0


def test_long_texts_and_words(spark, vocabulary):
    """A text longer than one slice, with a word longer than a hashing block."""
    text = "ab " * 20 + "Z" * 300_000 + " " + " ".join(map(str, range(700_000)))
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    runs = {r["doc_id"]: r for r in collapsed_runs(docs).collect()}
    assert [tuple(x) for x in runs[1]["runs"]] == [(0, 20, 1)] and runs[1]["kept_text"] == text[57:]
    back = {r["doc_id"]: r["text"] for r in byte_pairs.decoded(byte_pairs.encoded(docs)).collect()}
    assert back == {1: text, 2: "short"}
