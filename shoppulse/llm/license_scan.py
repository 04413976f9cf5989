"""Finds documents that are, as a whole, the text of a known license.

Case, punctuation, white space, copyright lines and equivalent spellings differ
between copies of a license. Both sides are brought to one canonical text and
joined on its digest, so each document costs one pass over its text and no pair
is compared. Known licenses are a short list, small enough to be broadcast.

A null or blank text has the digest of the empty text and no license.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.license_texts import known_licenses

# Spellings that a license may use for one another; parts of words cover all their forms.
EQUIVALENT = [
    ("licenc", "licens"),
    ("authoris", "authoriz"),
    ("organis", "organiz"),
    ("recognis", "recogniz"),
    ("favour", "favor"),
    ("merchantibility", "merchantability"),
    ("non infringement", "noninfringement"),
    ("sub license", "sublicense"),
    ("copyright owner", "copyright holder"),
    ("https", "http"),
]
# How license texts go on after the word copyright, or after (c) where it counts a clause.
SPOKEN_OF = (
    r"(?:and|are|disclaimers?|doctrines?|holders?|if|in|interests?|is|laws?|licen[sc]es?|notices?|of|on|or|owners?|ownership"
    r"|permissions?|resulting|statements?|the (?:software|library|program)|to|treaty)\b"
)
CLAUSE = r"\s*(?:you|under|representations|the licenses)\b"
# A line that names a year or a holder, not one that speaks of a copyright notice.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\s*(?:\(c\)|©|[0-9]{4}|<|\[)"
    rf"|copyright:?[ \t]+(?!{SPOKEN_OF})[\p{{L}}\p{{N}}]|\(c\)(?!{CLAUSE})|©)[^\n]*$"
)
ALL_RIGHTS = r"all rights reserved"


def canonical(text: Column) -> Column:
    """The words of a license text in one spelling, single-spaced, without copyright lines."""
    out = F.lower(F.coalesce(text, F.lit("")))
    # Most texts hold neither mark, and a plain search is much cheaper than the pattern.
    marked = out.contains("copyright") | out.contains("(c)") | out.contains("©")
    out = F.when(marked, F.regexp_replace(out, COPYRIGHT_LINE, " ")).otherwise(out)
    out = F.trim(F.regexp_replace(F.replace(out, F.lit(ALL_RIGHTS), F.lit(" ")), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in EQUIVALENT:
        out = F.replace(out, F.lit(spelling), F.lit(usual))
    return out


def scan_licenses(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, digest and license (null: none) of every row of ``docs``.

    ``known`` holds license and license_text; of licenses with the same canonical
    text, the first by name is reported.
    """
    digest = lambda column: F.sha2(canonical(F.col(column)), 256)
    names = (
        known.where(canonical(F.col("license_text")) != "")
        .groupBy(digest("license_text").alias("digest"))
        .agg(F.min("license").alias("license"))
    )
    return docs.select(key, digest(text).alias("digest")).join(names, "digest", "left").select(key, "digest", "license")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license that each document consists of, if any."""
    names, texts = zip(*known_licenses(), strict=True)
    known = spark.createDataFrame(pa.table({"license": names, "license_text": texts}))
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), known)
