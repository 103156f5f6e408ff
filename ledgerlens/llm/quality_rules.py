"""Quality rules whose thresholds follow the data instead of being fixed.

For each language and source, a mergeable quantile sketch of a few text
statistics is built in one pass: counts of values in steps that grow with the
value.  A document is dropped where a statistic lies far outside the middle half
of its group.  Every group borrows some weight from its language, and every
language from the whole corpus, so small groups follow these and large ones
themselves, without a size at which the rule changes.  Sketches are merged by
adding counts, so the limits are the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
MARKS = r"[#*$%&|<>]"
WINDOW = 5
#: Weight, in documents, of the language's quartiles in those of a group, and of the corpus in those of a language.
BORROWED = 100.0
#: Steps of a sketch while a value grows by a factor of e.
STEPS = 500
QUARTILES = (0.25, 0.5, 0.75)
#: A limit lies this many times the distance from median to quartile beyond the median.
REACH = 8.0
#: Statistics, and the least distance from median to quartile that counts: a group without spread tolerates some.
RULES = {"word_length": 0.25, "marks_per_word": 0.01, "repeated_lines": 0.02, "repeated_words": 0.02}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of each text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, with ``doc_id``, ``lang`` and ``source``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    base = docs.select(
        "doc_id", "lang", "source", words.alias("words"), lines.alias("lines"), (F.size(F.split(text, MARKS)) - 1).cast("long").alias("n_symbols")
    )
    at = lambda i, k: F.get("words", i + k)
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[at(i, k) for k in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = base.select(
        "doc_id", "lang", "source", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # only texts with a repeated window have theirs sorted, to find where equal ones start
    pairs = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = hashed.withColumn("pairs", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), pairs)).drop("windows")
    equal = lambda p, j: (p["h"] == F.get("pairs", j - 1)["h"]) | (p["h"] == F.get("pairs", j + 1)["h"])
    starts = F.array_sort(F.transform(F.filter("pairs", lambda p, j: F.coalesce(equal(p, j), F.lit(False))), lambda p: p["i"]))
    placed = twins.withColumn("starts", F.when(F.col("pairs").isNotNull(), starts)).drop("pairs")
    covered = F.transform("starts", lambda i, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - i, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda x, y: x + y)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")


def _measures() -> dict[str, Column]:
    share = lambda c: F.try_divide(F.col(c).cast("double"), F.col("n_words"))
    return dict(zip(RULES, map(share, ("word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True))


def sketched(statistics: DataFrame) -> DataFrame:
    """Sketches of all measures: how many documents of each language and source lie in each step."""
    step = lambda name, value: F.round(F.log1p(value / RULES[name]) * STEPS).cast("int")
    steps = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), step(name, value).alias("step")) for name, value in _measures().items()]))
    rows = statistics.where("n_words > 0").select("lang", "source", steps.alias("s"))
    return rows.groupBy("lang", "source", "s.rule", "s.step").agg(F.count("*").alias("n"))


def quartiles(sketches: DataFrame, *by: str) -> DataFrame:
    """Number of documents and quartiles of each measure (an array under its name) of the sketches merged ``by`` these columns."""
    merged = sketches.groupBy(*by, "rule", "step").agg(F.sum("n").alias("n"))
    part = Window.partitionBy(*by, "rule")  # a row for each step of the sketch
    placed = merged.withColumns({"upto": F.sum("n").over(part.orderBy("step")), "docs": F.sum("n").over(part)})
    value = lambda name, p: F.min(F.when((F.col("rule") == name) & (F.col("upto") >= F.col("docs") * p), F.col("step"))) / STEPS
    return placed.groupBy(*by).agg(
        F.max("docs").alias("docs"), *[F.array(*[F.expm1(value(name, p)) * least for p in QUARTILES]).alias(name) for name, least in RULES.items()]
    )


def group_limits(statistics: DataFrame) -> DataFrame:
    """Least and most value of each measure for every language and source."""
    sketches = materialize(sketched(statistics))
    packed = lambda df, name: df.select(*[c for c in df.columns if c in ("lang", "source")], F.struct("docs", *RULES).alias(name))
    own, wider = packed(quartiles(sketches, "lang", "source"), "own"), packed(quartiles(sketches, "lang"), "wider").withColumnRenamed("lang", "of")
    groups = own.join(wider, F.col("lang").eqNullSafe(F.col("of"))).join(F.broadcast(packed(quartiles(sketches), "widest")))  # one row
    blend = lambda docs, near, far: F.zip_with(near, far, lambda x, y: (x * F.col(docs) + y * BORROWED) / (F.col(docs) + BORROWED))
    groups = groups.select(
        "lang", "source", *[blend("own.docs", F.col(f"own.{r}"), blend("wider.docs", F.col(f"wider.{r}"), F.col(f"widest.{r}"))).alias(r) for r in RULES]
    )
    limits = []
    for name, least in RULES.items():
        low, middle, high = (F.col(name)[k] for k in range(3))
        limits += [
            (middle - REACH * F.greatest(middle - low, F.lit(least))).alias(f"{name}_least"),
            (middle + REACH * F.greatest(high - middle, F.lit(least))).alias(f"{name}_most"),
        ]
    return groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judged_documents(docs: DataFrame) -> DataFrame:
    """Text statistics of every document and whether it is kept.

    Returns one row per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (fewer than 10 words, or more than
    a fifth of them repeated) and kept.  A NULL text has no words and fails; a
    NULL language or source is a group like others.  Other columns of ``docs``
    are ignored.
    """
    statistics = materialize(text_statistics(docs))
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    inside = F.lit(True)
    for name, value in _measures().items():
        inside &= value.between(F.col(f"{name}_least"), F.col(f"{name}_most"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return statistics.join(group_limits(statistics), same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.coalesce(inside, F.lit(False))).alias("kept"),
    )


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by the limits of their language and source."""
    return judged_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
