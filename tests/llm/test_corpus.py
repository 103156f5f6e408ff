"""Scoring, judging, mixing and sharding of small made-up corpora."""

import math
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import language_model, licences, mixing, quality_classifier, quality_rules, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def python_free(df) -> bool:
    return not re.search("Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString())


def test_base_scores_follow_word_frequencies(corpus):
    held_out = F.col("doc_id") % 3 == 1
    rows = corpus.select("doc_id", "text", F.coalesce(held_out, F.lit(False))).collect()
    tokens = [[w.lower() if w.isascii() else re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None] for _, t, _ in rows]
    count = Counter(w for words, (_, _, out) in zip(tokens, rows, strict=True) if not out for w in words)
    total = sum(count.values())
    base = lambda words: sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words)
    expected = sorted((r[0] is None, r[0] or 0, r[2], len(w), sum(count[x] > 0 for x in w), round(base(w), 6)) for r, w in zip(rows, tokens, strict=True))
    scored = language_model.suffix_tree_scores(corpus, held_out).collect()
    assert sorted((r[0] is None, r[0] or 0, r[1], r[2], r[3], round(r["base_score"], 6)) for r in scored) == expected
    assert {r["train_tokens"] for r in scored} == {total}


def test_suffix_tree_predicts_held_out_text_better_than_frequencies(spark):
    rng = np.random.default_rng(3)
    follow = {w: rng.choice(30, 3) for w in range(30)}
    rows = []
    for doc in range(400):
        word, words = 0, []
        for _ in range(50):
            word = rng.choice(follow[word])
            words.append(f"w{word}")
        rows.append((doc, " ".join(words)))
    scored = language_model.suffix_tree_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 5 == 1)
    better = [r["score"] > r["base_score"] for r in scored.collect() if r["held_out"]]
    assert np.mean(better) > 0.95


def test_rare_contexts_count_in_a_large_corpus(spark):
    # made-up texts: two rare words always stand together, in very much other text
    rng = np.random.default_rng(4)
    filler = [(k, " ".join(f"w{x}" for x in rng.integers(0, 5000, 4000))) for k in range(500)]
    rare = [(1000 + k, f"w{k} heron lands w{k + 1}") for k in range(8)]
    docs = spark.createDataFrame([*filler, *rare, (2000, "heron lands")], "doc_id long, text string")
    scored = language_model.suffix_tree_scores(docs, F.col("doc_id") == 2000)
    row = scored.where("held_out").first()
    assert row["score"] > row["base_score"] + 2


def test_scores_do_not_depend_on_how_the_input_is_split(spark):
    rng = np.random.default_rng(6)
    follow = rng.integers(0, 300, (300, 4))
    rows = []
    for doc in range(300):
        word, words = int(rng.integers(300)), []
        for _ in range(60):
            word = int(follow[word, rng.integers(4)])
            words.append(f"w{word}")
        rows.append((doc, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lambda parts: {r["doc_id"]: round(r["score"], 9) for r in language_model.suffix_tree_scores(docs.repartition(parts), F.col("doc_id") % 5 == 1).collect()}
    assert scores(1) == scores(60)


def test_text_statistics_and_rules(corpus):
    rows = Counter()
    for doc, text in corpus.select("doc_id", "text").collect():
        words, seen, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        count = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + i for k in range(len(words) - 4) if count[tuple(words[k : k + 5])] > 1 for i in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        rows[(doc, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated), failed)] += 1
    judged = quality_rules.judged_documents(corpus)
    assert Counter(tuple(r)[:7] for r in judged.collect()) == rows
    assert judged.where("base_failed AND kept").count() == 0
    assert python_free(judged)


def test_rules_drop_what_is_unusual_in_its_group(spark):
    # made-up texts: one source writes marks all the time, the other hardly ever
    plain = [(k, " ".join(f"word{k * j % 97}" for j in range(40)), "en", "prose") for k in range(300)]
    code = [(1000 + k, " ".join(f"$v{k * j % 97}" for j in range(40)), "en", "code") for k in range(300)]
    odd = [(5000, " ".join(f"$v{j}" for j in range(40)), "en", "prose")]
    kept = quality_rules.judged_documents(spark.createDataFrame(plain + code + odd, "doc_id long, text string, lang string, source string"))
    assert [r["doc_id"] for r in kept.where("NOT kept AND n_words > 0 AND NOT base_failed").collect()] == [5000]


def test_shards_change_only_into_the_new_one(corpus):
    placed = sharding.numbered_shards(corpus, 7)
    rows = placed.collect()
    assert len(rows) == corpus.count()
    assert all(r["grown_shard"] in (r["shard"], 7) for r in rows)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert python_free(placed)


def test_shards_follow_their_weights(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    share = {r["shard"]: r["count"] / 20_000 for r in sharding.into_shards(ids, weights=(1.0, 2.0, 5.0)).groupBy("shard").count().collect()}
    assert share == pytest.approx({0: 1 / 8, 1: 2 / 8, 2: 5 / 8}, abs=0.02)


def targets_by_steps(sizes: dict) -> dict:
    """Share out all words by weight; what exceeds three times a source is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(names)}
    full, left = {}, sum(sizes.values())
    while True:
        level = left / max(1, sum(weight[s] for s in names if s not in full))
        over = [s for s in names if s not in full and level * weight[s] > 3 * sizes[s] + 1e-9]
        if not over:
            return full | {s: level * weight[s] for s in names if s not in full}
        for s in over:
            full[s] = 3 * sizes[s]
            left -= full[s]


def test_mix_meets_its_targets(corpus):
    words = lambda t: len(WORD.findall(t or ""))
    sizes = Counter()
    for source, text in corpus.select("source", "text").collect():
        sizes[source] += words(text)
    mix = mixing.words_taken(corpus)
    rows = mix.collect()
    by_size = {sizes[s]: t for s, t in targets_by_steps(sizes).items()}
    taken = Counter()
    for r in rows:
        assert r["target"] == pytest.approx(by_size[r["source_size"]])
        assert r["taken"] <= 3 * r["size"]
        taken[r["source_size"]] += r["taken"]
    assert all(abs(taken[n] - target) <= 1 for n, target in by_size.items())
    assert len(rows) == corpus.count()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.words_taken(corpus.repartition(5)).collect()))
    assert python_free(mix)
    assert mixing.mixed(corpus).columns == corpus.columns


def test_licence_notices_are_found_whatever_their_spelling(spark):
    docs = spark.createDataFrame(
        [(1, "Some text\nLICENSED under the  apache licence -- version 2.0!\nmore"), (2, "copyright 2020 A. Body\nLicensed under the MIT License"),
         (3, "It is not licensed under the MIT License, he said"), (4, None), (4, None), (5, "")],
        "doc_id long, text string",
    )
    found = licences.licences_found(docs, licences.known_licences(spark))
    assert sorted((r[0], r[1]) for r in found.collect()) == [(1, ["Apache-2.0"]), (2, ["MIT"]), (3, []), (4, []), (4, []), (5, [])]


def test_whole_licences_are_found_however_they_are_wrapped(spark):
    text = dict(reversed(licences.standard_texts()))  # the first form of each is the whole text
    mit = text["MIT"].replace("<year> <copyright holders>", "2021 A. Body")
    head, body = mit.split("\n\n", 2)[1:]
    docs = {
        "MIT": [mit, *(f"{head}\n\n" + "\n".join(textwrap.wrap(body, width)) for width in (60, 71, 100, 5000))],
        "BSD-3-Clause": [text["BSD-3-Clause"].replace("<year>, <copyright holder>", "2019, Some Body")],
        "Apache-2.0": [text["Apache-2.0"], text["Apache-2.0"].split("END OF TERMS")[0]],
        "GPL-3.0-only": [text["GPL-3.0-only"]],
    }
    rows = [(name, doc) for name, some in docs.items() for doc in some]
    table = spark.createDataFrame([(k, doc) for k, (_, doc) in enumerate(rows)], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.licences_found(table, licences.known_licences(spark)).collect()}
    assert found == {k: [name] for k, (name, _) in enumerate(rows)}


def test_grades_of_unseen_documents(spark):
    rng = np.random.default_rng(1)
    # made-up texts: shouting is junk, two invented insults are toxic
    rows, labels = [], []
    for doc in range(1500):
        words = [f"w{k}" for k in rng.integers(0, 300, 40)]
        grade = doc % 3
        if grade == 0:
            words = [w.upper() + "!!" for w in words]
        if grade == 1:
            words[rng.integers(40)] = ("grumpfel", "snorkbat")[doc % 2]
        rows.append((doc, " ".join(words)))
        if doc % 5:
            labels.append((doc, int(grade > 0), int(grade == 1)))
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    graded = quality_classifier.grade_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    unseen = [r for r in graded.collect() if r["doc_id"] is not None and r["doc_id"] % 5 == 0]
    assert np.mean([r["kept"] == (r["doc_id"] % 3 == 2) for r in unseen]) > 0.95


def test_empty_tables(nothing, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        language_model.suffix_tree_scores(nothing, F.lit(False)), quality_rules.judged_documents(nothing), sharding.numbered_shards(nothing),
        mixing.words_taken(nothing), mixing.mixed(nothing), quality_classifier.grade_documents(nothing, labels),
        licences.licences_found(nothing, licences.known_licences(spark)),
    ):
        assert result.count() == 0


def test_pipeline_stages_keep_the_columns(spark, corpus, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "never seen")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = corpus
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == corpus.columns
    assert 0 < docs.count()


def test_hashes_at_the_ends_of_their_range_make_finite_bids(spark):
    from ledgerlens.llm.sharding import share_of

    ends = spark.createDataFrame([(-(2**63),), (2**63 - 1,)], "number long").select(F.ln(share_of(F.col("number"))).alias("x")).collect()
    assert all(-1000 < r["x"] < 0 for r in ends)


def test_limits_follow_small_groups_without_a_jump(spark):
    # made-up statistics: a group of short words in a language of long ones
    def limit(size):
        rows = [(i, "en", "long", 10, 80, 0, 0, 0) for i in range(400)] + [(i, "en", "short", 10, 30, 0, 0, 0) for i in range(size)]
        names = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
        limits = quality_rules.group_limits(spark.createDataFrame(rows, names)).where("of_source = 'short'")
        return limits.first()["word_length_most"]

    few, some, more, many = map(limit, (1, 199, 200, 5000))
    assert abs(some - more) < 0.02 and few > some > many
    assert limit(200) == more
