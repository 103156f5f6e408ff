"""Grading documents with an ordinal regression on hashed text.

The grades are ordered: 0 for junk, 1 for readable but toxic text, 2 for clean
text.  One weight vector over hashed features gives each document a score, and
ordered thresholds cut it: the chance of grade k or more is the logistic
function of score minus threshold k (a cumulative-link model).  From these come
the expected grade and the tail probability that selection uses.

The model is fitted in one task on at most ``SAMPLE`` labelled documents, chosen
by a hash of their ids; all documents are graded where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import U64, id_or_null, keyed, mix, slices, words_of

GRADES = 3
#: Most labelled documents that the model is fitted on.
SAMPLE = 12_000
#: Hash buckets of features.
BUCKETS = 1 << 18
#: Documents of the sample that must have a feature for it to get a weight.
LEAST_DOCS = 8
STEPS = 150
#: Standard errors by which a feature must go with the grades.
SCREEN = 8.0
RIDGE = 1e-5
#: Bytes of a word that stand for its stem.
STEM = 5

_BYTES = np.arange(256)
_KINDS = (
    (_BYTES >= 0x41) & (_BYTES <= 0x5A),  # capitals
    (_BYTES >= 0x30) & (_BYTES <= 0x39),  # digits
    (_BYTES > 0x20) & (_BYTES < 0x7F) & ~np.char.isalnum(np.array([chr(b) for b in _BYTES])),  # marks
)


def features(column: pa.Array, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the distinct features of each text, and how many texts' features lie before each.

    Features are the lower-cased words, their first ``STEM`` bytes, and how
    often words of a certain make-up (capitals, digits, marks) or words equal to
    the one before occur, in steps of an eighth, a quarter and a half.  Only
    buckets marked in ``useful`` are returned.
    """
    words = words_of(column, lower=True)
    docs, n = len(words.counts), np.maximum(words.counts, 1)
    doc = np.repeat(np.arange(docs), words.counts)
    length = words.end - words.start
    make_up = np.zeros(len(doc), np.int64)
    for kind in _KINDS:
        upto = np.concatenate([[0], np.cumsum(kind[words.buf], dtype=np.int32)])
        inside = upto[words.end] - upto[words.start]
        make_up = make_up * 4 + np.minimum(inside, 3)
    make_up = make_up * 2 + (inside == length)  # nothing but marks
    again = np.zeros(len(doc), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (doc[1:] == doc[:-1])
    often = np.bincount(doc * 129 + make_up, minlength=docs * 129).reshape(docs, 129)
    often[:, 128] = np.bincount(doc[again], minlength=docs)
    stem = np.zeros(len(doc), U64)
    padded = np.concatenate([words.buf, np.zeros(STEM, np.uint8)])
    for k in range(STEM):
        stem = (stem << U64(8)) | np.where(k < length, padded[words.start + k] | 0x20, 0).astype(U64)
    found = [(doc, _bucket(words.hash)), (doc, _bucket(mix(stem)))]
    for level, least in enumerate((1 / 8, 1 / 4, 1 / 2)):
        where, kind = np.nonzero(often / n[:, None] >= least)
        found.append((where, _bucket(mix((kind * 4 + level + 1).astype(U64)))))
    if useful is not None:
        found = [(d[keep], f[keep]) for d, f in found for keep in [useful[f]]]
    key = np.unique(np.concatenate([d * BUCKETS + f for d, f in found]))
    return key % BUCKETS, np.searchsorted(key, np.arange(docs + 1) * BUCKETS)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def fit(feature: np.ndarray, bounds: np.ndarray, grade: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of the grades.

    Only features get a weight that go with reaching one of the grades, or with
    missing it, by more than ``SCREEN`` standard errors.
    """
    n = len(grade)
    doc, row = np.repeat(np.arange(n), np.diff(bounds)), np.arange(n)
    above = np.array([(np.sum(grade >= k) + 0.5) / (n + 1) for k in range(1, GRADES)])
    cut = np.log(1 / above - 1)

    def slopes(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Slope of the mean log-likelihood by each document's score, and by each threshold."""
        tail = 1 / (1 + np.exp(-np.clip(score[:, None] - cut, -30, 30)))
        # the chance of a grade is the difference of neighbouring tails
        ends = np.column_stack([np.ones(n), tail, np.zeros(n)])
        chance = np.maximum(ends[row, grade] - ends[row, grade + 1], 1e-9)
        low, high = ((ends * (1 - ends))[row, grade + k] / chance / n for k in (0, 1))
        return low - high, np.array([high[grade == k - 1].sum() - low[grade == k].sum() for k in range(1, GRADES)])

    count = np.bincount(feature, minlength=BUCKETS)
    useful = np.zeros(BUCKETS, bool)
    for k, share in enumerate(above, 1):
        excess = np.bincount(feature, ((grade >= k) - share)[doc], BUCKETS)
        useful |= np.abs(excess) > SCREEN * np.sqrt(count * share * (1 - share)) + 1e-9
    known = np.flatnonzero(useful & (count >= LEAST_DOCS))
    at = np.full(BUCKETS, -1)
    at[known] = np.arange(len(known))
    keep = at[feature] >= 0
    doc, feature = doc[keep], at[feature[keep]]
    weight = np.zeros(len(known))
    mean, square = np.zeros(len(known) + 2), np.zeros(len(known) + 2)
    for step in range(1, STEPS + 1):
        push, by_cut = slopes(np.bincount(doc, weight[feature], n))
        slope = np.concatenate([np.bincount(feature, push[doc], len(known)) - RIDGE * weight, by_cut])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = 0.1 * (1 - step / (STEPS + 1))
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weight, cut = weight + move[:-2], np.sort(cut + move[-2:])
    out = np.zeros(BUCKETS)
    out[known] = weight
    return out, cut


def _fit(table: pa.Table) -> pa.Table:
    table = table.sort_by("row_id")
    parts = [features(p.column("text")) for p in slices(iter(table.to_batches()))]
    sizes = np.concatenate([np.diff(b) for _, b in parts])
    weight, cut = fit(np.concatenate([f for f, _ in parts]), np.concatenate([[0], np.cumsum(sizes)]), table.column("grade").to_numpy())
    return pa.table({"weights": pa.array([weight.astype(np.float32).tobytes()], pa.binary()), "cuts": pa.array([cut.tobytes()], pa.binary())})


def fit_grades(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model on documents that have a quality label; of repeated labels for one document the lowest counts."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    sample = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy(F.col("doc_id").cast("long").alias("row_id")).agg(F.min(grade).cast("long").alias("grade"))
        .orderBy(F.xxhash64("row_id"), "row_id").limit(SAMPLE)
    )
    rows = keyed(docs).join(F.broadcast(sample), "row_id").dropDuplicates(["row_id"])
    found = rows.select("row_id", "text", "grade", F.lit(0).alias("one")).groupBy("one").applyInArrow(
        lambda table: _fit(table), "weights binary, cuts binary"
    ).first()
    if found is None:
        return np.zeros(BUCKETS, np.float32), np.array([-1.0, -1.0])
    return np.frombuffer(found["weights"], np.float32), np.frombuffer(found["cuts"])


def _grade(model):
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, cut = model.value
        useful = weight != 0
        for part in slices(batches):
            feature, bounds = features(part.column("text"), useful)
            doc = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            score = np.bincount(doc, weight[feature], part.num_rows)
            tail = 1 / (1 + np.exp(-np.clip(score[:, None] - cut, -30, 30)))
            columns = {c: part.column(c) for c in part.schema.names if c != "text"}
            columns |= {"expected_grade": pa.array(tail.sum(1)), "clean_chance": pa.array(tail[:, -1])}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return grade


def with_grades(rows: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``rows`` without their ``text``, but with its expected_grade (0 to 2) and clean_chance (that of grade 2)."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "text"]
    return rows.mapInArrow(_grade(shared), ", ".join([*fields, "expected_grade double", "clean_chance double"]))


def grade_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """Expected grade of every document, and whether it is kept: its chance to be clean is ``least`` or more.

    Returns one row per row of ``docs``: doc_id, expected_grade, clean_chance
    and kept.  A NULL text counts as empty and gets the grade of a text without
    features.  Without labelled documents all are kept.  Other columns of
    ``docs`` are ignored.
    """
    graded = with_grades(keyed(docs).select("row_id", "text"), fit_grades(docs, labels))
    return graded.select(id_or_null(), "expected_grade", "clean_chance", (F.col("clean_chance") >= least).alias("kept"))


def clean_documents(docs: DataFrame, labels: DataFrame, least: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose chance to be clean is ``least`` or more."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), F.col("text").cast("string").alias("text"))
    return with_grades(rows, fit_grades(docs, labels)).where(F.col("clean_chance") >= least).select("document.*")


def document_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grade all documents with a model learned from the labelled ones."""
    docs, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    return grade_documents(docs, labels)
