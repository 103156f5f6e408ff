"""The suffix tree's scores against a plain statement of its rules."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model
from ledgerlens.llm.text import U64, distinct
from ledgerlens.session import SHUFFLE_CLEANUP_CONF, checkpoint_root

MIN_GAIN = 6.0


def plain_scores(texts: dict[int, str], held_out: set[int]) -> tuple[dict[int, float], int]:
    """Score of each text, and the number of words in the longest state, with every context counted."""
    tokens = {i: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t)] + [None] for i, t in texts.items()}
    after = defaultdict(Counter)
    for i, words in tokens.items():
        if i not in held_out:
            for at, word in enumerate(words):
                for length in range(at + 1):
                    after[tuple(words[at - length : at])][word] += 1
    seen = {c: sum(n.values()) for c, n in after.items()}
    states = {()}
    for c in sorted(after, key=len):
        if c and c[1:] in states and seen[c] >= 2:
            shorter = c[1:]
            gain = sum(n * math.log(n / seen[c] / (after[shorter][w] / seen[shorter])) for w, n in after[c].items())
            if gain >= MIN_GAIN:
                states.add(c)
    out = {}
    for i, words in tokens.items():
        out[i] = 0.0
        for at, word in enumerate(words):
            chance = (after[()][word] + 0.5) / (seen[()] + 0.5 * (len(after[()]) + 1))
            for length in range(1, at + 1):
                c = tuple(words[at - length : at])
                if c not in states:
                    break
                weight = language_model.SMOOTHING[min(length, 3) - 1]
                chance = (after[c][word] + weight * chance) / (seen[c] + weight)
            out[i] += math.log10(chance)
    return out, max(map(len, states))


@pytest.mark.parametrize("group_bytes", [1500, 1 << 20])
def test_scores_follow_the_longest_states(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(language_model, "GROUP_BYTES", group_bytes)
    rng = random.Random(11)
    # made-up texts in which the next word depends on the one three places before
    texts = {}
    for i in range(60):
        words = [rng.choice("ABCD") for _ in range(3)]
        for _ in range(rng.randint(0, 90)):
            words.append(rng.choice("abcd") if rng.random() < 0.1 else words[-3])
        texts[i] = "  ".join(words)
    texts |= {60: "", 61: "never seen", 62: texts[5], 63: "la " * 200}
    held_out = {i for i in texts if i % 5 == 1}
    expected, longest = plain_scores(texts, held_out)
    assert longest >= 3
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = language_model.suffix_tree_scores(docs, F.col("doc_id") % 5 == 1, MIN_GAIN).collect()
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx(expected, abs=1e-6)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.suffix_tree_scores(docs, F.lit(True)).collect()}
    assert found[1]["n_tokens"] == 3 and found[1]["n_known"] == 0 and found[2]["train_tokens"] == 0


def test_replaced_tables_take_no_disk(spark):
    folder = os.path.join(checkpoint_root(spark), "materialized")
    tables = lambda: set(os.listdir(folder)) if os.path.exists(folder) else set()
    before, cleanup = tables(), spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    # made-up texts in which a word depends on how many like it came before, so that the tree takes many passes
    docs = spark.createDataFrame([(i, "a a a a a b " * 40 + "c " * i) for i in range(20)], "doc_id long, text string")
    scored = language_model.suffix_tree_scores(docs, F.lit(False), MIN_GAIN)
    assert len(tables() - before) <= 2
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) == cleanup
    assert scored.count() == scored.count() == 20


@pytest.mark.parametrize("largest", [5, 1 << 40, (1 << 64) - 1])
def test_distinct_numbers_and_their_places(largest):
    values = np.random.default_rng(3).integers(0, largest, 500, U64, endpoint=True)
    values = np.concatenate([values, values[:99], [U64(largest)]])
    for part in (values, values[:1], values[:0]):
        found, which = distinct(part)
        expected = np.unique(part, return_inverse=True)
        assert found.tolist() == expected[0].tolist() and which.tolist() == expected[1].tolist()
