import random

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string, name string, shard int, n long"


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, odd white space, empty and long ones."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ba", "Do", "ki", "lu", "mé", "ño") for b in ("ra", "ste", "x", "9", "én", "LT", "p.")]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, long = words(70), words(4000)
    texts = [None, "", " \n\t ", "one", "one two", "One  TWO", "a b c d", "a b c d", " ".join(long), " ".join(long[:3999])]
    for _ in range(14):
        own = words(rng.randint(60, 160))
        texts.append(" ".join(own))
        near = list(own)
        near[rng.randrange(len(near))] = "changed"
        texts += ["\n".join(near), " ".join(own[: rng.randint(5, 60)] + passage + words(5))]
    return texts + [texts[10]] * 5 + ["la la la " * 300, "x" * 900, "same line\n" * 90]


@pytest.fixture(scope="session")
def corpus(spark):
    """Made-up documents with repeated rows, missing ids, and columns named as the operators' own."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 0, "x", "y", 7, 1) for i, t in enumerate(made_up_texts())]
    rows += [rows[12], rows[12], (None, rows[14][1], "en", "s1", 0, "x", "y", 7, 1), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def pairs(corpus):
    """Id (a NULL as the largest) and text of each row."""
    rows = corpus.select(F.coalesce("doc_id", F.lit(2**63 - 1)), "text").collect()
    return [(r[0], r[1] or "") for r in rows]
