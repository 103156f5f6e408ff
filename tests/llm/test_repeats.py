"""Deduplication and decontamination against brute force on small made-up corpora."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import anchors, bytestrings, passages
from ledgerlens.llm import components as component_search
from ledgerlens.llm.components import components
from ledgerlens.llm.decontamination import contamination, without_contaminated
from ledgerlens.llm.near_copies import near_copy_components, without_near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LARGEST = 2**63 - 1


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def ident(x):
    return LARGEST if x is None else x


@pytest.mark.parametrize("size", [8, 50])
def test_passages_of_earlier_documents_go(corpus, pairs, size):
    first = {}
    for doc, text in pairs:
        words = WORD.findall(text)
        for k in range(len(words) - size + 1):
            key = tuple(words[k : k + size])
            first[key] = min(first.get(key, LARGEST), doc)
    expected = []
    for doc, text in pairs:
        words = WORD.findall(text)
        gone = np.zeros(len(words), bool)
        for k in range(len(words) - size + 1):
            if first[tuple(words[k : k + size])] < doc:
                gone[k : k + size] = True
        expected.append((doc, len(words), int(gone.sum()), " ".join(w for w, g in zip(words, gone, strict=True) if not g)))
    found = [(ident(r[0]), *r[1:]) for r in passages.without_repeated_passages(corpus, size).collect()]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("length", [24, 60, 400])
def test_repeated_byte_strings_go(corpus, pairs, length):
    data = [(doc, text.encode()) for doc, text in pairs]
    count = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    expected = []
    for doc, b in data:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if count[b[k : k + length]] > 1:
                gone[k : k + length] = True
        runs = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])).sum()) if len(b) else 0
        expected.append((doc, len(b), int(gone.sum()), runs, bytes(x for x, g in zip(b, gone[:-1], strict=True) if not g)))
    found = [(ident(r[0]), *r[1:4], bytes(r[4])) for r in bytestrings.without_repeated_strings(corpus, length).collect()]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("length", [8, 9, 24, 31, 100])
def test_bucket_refinement_finds_repeated_starts(length):
    data = np.random.default_rng(length).integers(97, 99, 3000).astype(np.uint8)
    data[1500:1900] = data[200:600]
    room = np.where(np.arange(3000) < 1000, 1000, 3000) - np.arange(3000)
    strings = [data[k : k + length].tobytes() if room[k] >= length else None for k in range(3000)]
    count = Counter(strings)
    assert bytestrings.repeated_starts(data, room, length).tolist() == [s is not None and count[s] > 1 for s in strings]


def brute_components(pairs, percent):
    sets = []
    for _, text in pairs:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(sets)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * (len(a) + len(sets[j]) - both):
                parent[root(i)] = root(j)
    least = defaultdict(lambda: LARGEST)
    for i, (doc, _) in enumerate(pairs):
        least[root(i)] = min(least[root(i)], doc)
    return sets, [least[root(i)] for i in range(len(sets))]


@pytest.mark.parametrize("percent", [80, 90])
def test_components_of_near_copies(corpus, pairs, percent):
    sets, component = brute_components(pairs, percent)
    expected = sorted((doc, len(s), c) for (doc, _), s, c in zip(pairs, sets, component, strict=True))
    found = near_copy_components(corpus, percent).collect()
    assert sorted((ident(r[0]), r[1], ident(r[2])) for r in found) == expected


def test_one_of_each_component_stays(corpus, pairs):
    sets, component = brute_components(pairs, 80)
    kept = without_near_copies(corpus)
    assert kept.columns == corpus.columns
    found = Counter(ident(r["doc_id"]) for r in kept.collect())
    assert found == Counter({c for c, s in zip(component, sets, strict=True) if s}) + Counter(d for (d, _), s in zip(pairs, sets, strict=True) if not s)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (95, 100), (7, 7)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {k: 0 for k in range(1, 41)} | {100: 90, 95: 90}


def test_chains_that_meet_in_one_place_take_one_round(spark, monkeypatch):
    written = []
    monkeypatch.setattr(component_search, "materialize", lambda df: written.append(df) or df.localCheckpoint())
    links = spark.createDataFrame([(k + 1, k, k // 300) for k in range(600) if k != 299], "a long, b long, place long")
    found = {r["node"]: r["component"] for r in components(links, "place").collect()}
    assert found == {k: 0 for k in range(1, 300)} | {k: 300 for k in range(301, 601)}
    assert len(written) == 1


def test_benchmark_windows_are_found(spark, corpus, pairs):
    texts = [t for _, t in pairs]
    items = [(1, " ".join(WORD.findall(texts[10])[3:30])), (2, "ONE!"), (20, "one two"), (3, None), (None, "b, c"), (4, "Never seen at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = LETTERS.findall(lower(text or ""))
        n = min(13, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(item)
    expected = []
    for doc, text in pairs:
        words, hit, seen = LETTERS.findall(lower(text)), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    seen |= found
        expected.append((doc, len(words), len(hit), sorted(map(str, seen)), bool(hit) and 20 * len(hit) >= len(words)))
    rows = contamination(corpus, benchmark).collect()
    found = [(ident(r["doc_id"]), r["n_words"], r["n_hit"], sorted({str(m["item_id"]) for m in r["matches"]}), r["contaminated"]) for r in rows]
    assert sorted(found) == sorted(expected)
    assert without_contaminated(corpus, benchmark).count() == sum(not e[-1] for e in expected)


def test_empty_tables(nothing):
    benchmark = nothing.selectExpr("doc_id AS item_id", "text")
    for result in (
        passages.without_repeated_passages(nothing), bytestrings.without_repeated_strings(nothing), near_copy_components(nothing),
        without_near_copies(nothing), contamination(nothing, benchmark), without_contaminated(nothing, benchmark),
    ):
        assert result.count() == 0


@pytest.mark.parametrize("module", [passages, bytestrings])
def test_a_passage_in_very_many_documents_does_not_fill_one_group(spark, monkeypatch, module):
    # made-up texts: all have one passage in the middle, and words of their own around it
    rng = np.random.default_rng(8)
    passage = [f"common{k}" for k in range(60)]
    own = lambda: [f"{x:x}" for x in rng.integers(1 << 40, 1 << 44, 50)]
    texts = [(own(), own()) for _ in range(4000)]
    docs = spark.createDataFrame([(k, " ".join([*a, *passage, *b])) for k, (a, b) in enumerate(texts)], "doc_id long, text string").repartition(4)
    judge = module._judge

    def watched(size):
        inner = judge(size)

        def judged(table):
            if table.nbytes > 200_000:
                raise ValueError(f"a group of {table.nbytes} bytes")
            return inner(table)

        return judged

    monkeypatch.setattr(module, "_judge", watched)
    monkeypatch.setattr(module, "BUCKET_BYTES", 1 << 16)
    monkeypatch.setattr(anchors, "CROWD", 100)
    if module is passages:
        found = {r["doc_id"]: r["kept_text"] for r in passages.without_repeated_passages(docs).collect()}
        assert found == {k: " ".join([*a, *(passage if k == 0 else []), *b]) for k, (a, b) in enumerate(texts)}
    else:
        found = {r["doc_id"]: r["n_removed"] for r in bytestrings.without_repeated_strings(docs).collect()}
        assert set(found) == set(range(4000))
        shared = len(" ".join(passage)) + 2
        # a neighbouring character may be the same in another document
        assert all(shared <= n <= shared + 12 for n in found.values())
