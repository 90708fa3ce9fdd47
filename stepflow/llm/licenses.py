"""Find texts that are a known licence, by the digest of their canonical form.

The canonical form ignores case, punctuation, white space, copyright lines and the spelling variants
below, so that re-wrapped and re-attributed copies have equal digests. All of it runs in Spark's own
functions.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Equivalent spellings, after lower-casing and removal of punctuation.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
    "merchantibility": "merchantability", "organisation": "organization", "acknowledgement": "acknowledgment", "https": "http", "favour": "favor",
}
_TEXTS = Path(__file__).with_name("license_texts")
#: Licence ids and patterns of the names that canonical lines give them.
_NOTICES = _TEXTS / "notices.tsv"
_BEFORE_NAME = r"\b(under|license|licensed)( the| a| an| terms| and| conditions| of)* "


def canonical(text: Column) -> Column:
    """Lower-case words with single spaces, without copyright lines and with one spelling of each word."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[ \t*#/]*(copyright[ \t:]*(\(c\)|©|[0-9]{4})|\(c\)[ \t]*[0-9]{4}|©)[^\n]*$|all rights reserved\.?", " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(plain)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(digest, license_id) of the texts that come with the library."""
    rows = [(path.name.rsplit("~")[0], path.read_text()) for path in sorted(_TEXTS.iterdir()) if path != _NOTICES]
    table = spark.createDataFrame(rows, "license_id string, text string")
    return table.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license_id").dropDuplicates(["digest"])


def named_licenses(text: Column) -> Column:
    """Sorted ids of the licences that lines of the text name, in words ("under the MIT License") or as SPDX identifiers."""
    lines = F.transform(F.filter(F.split(text, "\n"), lambda line: F.lower(line).rlike(r"licen[sc]e|\bunder\b")), canonical)
    names = [row.split("\t") for row in _NOTICES.read_text().splitlines()]
    worded = F.flatten(F.transform(lines, lambda line: F.array_compact(F.array(*[F.when(line.rlike(f"{_BEFORE_NAME}({name})\\b"), F.lit(id_)) for id_, name in names]))))
    tags = F.regexp_extract_all(text, F.lit(r"SPDX-License-Identifier:[ \t]*([^\n]*)"), F.lit(1))
    spdx = F.flatten(F.transform(tags, lambda tag: F.regexp_extract_all(F.regexp_replace(tag, r"\bWITH\s+\S+|\b(AND|OR)\b", " "), F.lit(r"([A-Za-z0-9][A-Za-z0-9.+-]*)"), F.lit(1))))
    return F.coalesce(F.array_sort(F.array_distinct(F.concat(worded, spdx))), F.expr("cast(array() as array<string>)"))


def license_scan(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: doc_id, license_id (the whole text is that licence, else NULL), notices.

    notices lists the licences that lines of the text name, sorted, without repeats. known has
    the columns digest and license_id, and each digest once. NULL, empty and unknown texts get NULL and
    an empty list. Rows with repeated or NULL ids are looked up like any other.
    """
    text = F.col(text_col).cast("string")
    units = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(canonical(text), 256).alias("digest"), named_licenses(text).alias("notices"))
    return units.join(known, "digest", "left").select("doc_id", "license_id", "notices")
