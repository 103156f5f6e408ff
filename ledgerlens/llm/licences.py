"""Finding known licence texts and notices in documents by digest.

Texts are brought to one canonical form: lower case, no copyright lines, one
spelling for equivalent words, no punctuation, single spaces.  The digests of
each whole document and of each of its lines are then joined with those of the
known texts, so a licence is found only where an entire text or line is one.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import id_or_null, keyed

#: Spellings that mean the same in licence texts, as in the SPDX matching guidelines.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "favour": "favor",
    "honour": "honor",
    "authorisation": "authorization",
    "sublicence": "sublicense",
    "noncommercial": "non commercial",
    "https": "http",
}
#: Notices by which texts are placed under a licence: SPDX identifier and wording.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Released under the MIT License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
]
#: Lines that name who holds the copyright.  Wrapped licence text may also start a line with these words.
HOLDER_LINE = (
    r"(?m)^[^\S\n]*(copyright\b(?!\W*$|[,.;:\"”]|\s+(holders?|owners?|ownership|notices?|interests?|laws?|licen[cs]es?|statements?|permission"
    r"|disclaimer|doctrines|treaty|line|patent|and|or|on|if|are|the (software|library))\b)"
    r"|\(c\)(?!\s+(you must|the licen[cs]es|under patent)\b)|©)[^\n]*$"
)


def standard_texts() -> list[tuple[str, str]]:
    """SPDX identifier and wording of whole licences, also without the parts that are often left out."""
    out = []
    for file in sorted(files("ledgerlens.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text(encoding="utf-8")
        forms = [text]
        terms = re.match(r"(?s)(.*?)(\n\s*END OF TERMS AND CONDITIONS)", text)
        if terms:
            forms += [terms[1], terms[0]]
        title, _, body = text.partition("\n\n")
        if re.fullmatch(r"[\w -]+ License", title):
            forms += [body, *(re.sub(r"(?m)^\d\. ", "* ", form) for form in (text, body))]
        out += [(file.name.removesuffix(".txt"), form) for form in dict.fromkeys(forms)]
    return out


def canonical(text: Column) -> Column:
    """The form in which equal licence texts are equal; lines stay apart."""
    out = F.regexp_replace(F.lower(text), HOLDER_LINE, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, common in EQUIVALENT.items():
        out = F.regexp_replace(out, rf"\b{spelling}\b", common)
    return out


def _digest(form: Column) -> Column:
    return F.sha2(form, 256)


def _flat(form: Column) -> Column:
    return F.btrim(F.regexp_replace(form, r"\s+", " "))


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Table of licence and text; by default the notices and the whole standard licences."""
    return spark.createDataFrame(NOTICES + standard_texts() if texts is None else texts, "licence string, text string")


def licences_found(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licences whose entire text is a document or a line of it.

    Returns one row per row of ``docs``: doc_id and licences, sorted and empty
    where none is found.  ``known`` has columns licence and text.  A NULL or
    empty text has no licence.  Other columns of ``docs`` are ignored.
    """
    form = _flat(canonical(F.col("text")))
    digests = known.select("licence", form.alias("form")).where("form <> ''").select("licence", _digest(F.col("form")).alias("digest")).distinct()
    rows = keyed(docs).select("row_id", "row_text", canonical(F.coalesce("text", F.lit(""))).alias("form"))
    lines = F.transform(F.split("form", "\n"), lambda x: F.btrim(x))
    units = F.array_distinct(F.filter(F.array_append(lines, _flat(F.col("form"))), lambda x: x != ""))
    each = rows.select("row_id", "row_text", F.posexplode_outer(units).alias("place", "unit"))
    found = each.select("row_id", "row_text", "place", _digest(F.col("unit")).alias("digest")).join(digests, "digest", "left")
    # a row has one unit in the first place, or none at all
    rows_of = F.sum(F.when(F.coalesce("place", F.lit(0)) == 0, 1).otherwise(0)).cast("int")
    return (
        found.groupBy("row_id", "row_text").agg(F.array_sort(F.collect_set("licence")).alias("licences"), rows_of.alias("copies"))
        .select(id_or_null(), "licences", F.explode(F.array_repeat(F.lit(0), F.greatest("copies", F.lit(1)))))
        .select("doc_id", "licences")
    )


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licence texts and notices in all documents."""
    return licences_found(spark.read.parquet(f"{base_dir}/documents.parquet"), known_licences(spark))
