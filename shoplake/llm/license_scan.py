"""Recognise licence texts by the digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.license_texts import LICENSES, NOTICES

#: Spellings that licence texts use for one another, as (found, canonical).
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("organisation", "organization"),
    ("authorised", "authorized"), ("merchantibility", "merchantability"), ("non infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"), ("whilst", "while"), ("wilful", "willful"), ("favour", "favor"),
    ("https", "http"), ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"), ("per cent", "percent"),
]
#: Lines that only say whose a text is: with a year or its placeholder, with a copyright sign, or "Copyright" and
#: a name. Wrapped wording such as "COPYRIGHT HOLDERS BE LIABLE" or "Copyright Holder" stays.
COPYRIGHT_LINE = "(?im)" + "|".join([
    r"^[^\p{L}\n(©]*(?:copyright\b|\(c\)|©)[^\n]*(?:\d{4}|[<\[{]y(?:yyy|ear)[>\]}]|all rights reserved)[^\n]*$",
    r"^[^\p{L}\n(©]*(?:copyright\s*(?:\(c\)|©)|(?:\(c\)\s*)?©|\(c\)\s*copyright\b)[^\n]*$",
    r"^[^\p{L}\n(©]*(?-i:Copyright (?!Holder|Owner|Licen[cs]e|Notice|Law|Act|Treaty|Directive|Statement|Disclaimer)\p{Lu})[^\n]*$",
    r"^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$",
])


def canonical(text: Column) -> Column:
    """Lower case without copyright lines or punctuation, single blanks, one spelling for each word."""
    text = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    text = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for found, wanted in SPELLINGS:
        text = F.regexp_replace(text, rf"\b{found}\b", wanted)
    return text


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] = LICENSES) -> DataFrame:
    """(digest, license) of known texts: one row per digest."""
    table = spark.createDataFrame(texts, "license string, text string")
    return table.select(digest(F.col("text")).alias("digest"), "license").groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``digest`` of its whole canonical text, ``license`` if that is a
    known licence, and ``notices``, the licences that single lines grant (sorted, no repeats).

    A whole text is looked up, never a part of it; a line is looked up as a notice in the same
    way. Null texts have a null digest; they and empty texts have no licence. Repeated rows are
    each answered.
    """
    spark = documents.sparkSession
    notices = {r["digest"]: r["license"] for r in known_licenses(spark, NOTICES).collect()}  # the constant table above
    names = F.create_map(*[F.lit(x) for pair in notices.items() for x in pair])
    # a notice says "licen[cs]e" or names a licence after "SPDX"
    lines = F.filter(F.split(F.col(text), "\n"), lambda x: F.lower(x).rlike("licen[cs]e|spdx"))
    rows = documents.select(F.col(doc_id).alias("id"), digest(F.col(text)).alias("digest"),
                            F.transform(lines, lambda x: names[digest(x)]).alias("found"))
    known = F.broadcast(known_licenses(spark))  # one row for each constant text
    found = F.coalesce(F.array_sort(F.array_distinct(F.array_compact("found"))), F.array().cast("array<string>"))
    return rows.join(known, "digest", "left").select(F.col("id").alias(doc_id), "digest", "license", found.alias("notices"))
