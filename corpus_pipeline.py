"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept, and returns them with
the same columns; the last returns where each document's tokens lie in the
sequences. A document is known by its id and text together, as ids may be missing or
occur again. A stage begins by removing the tables that the one before it worked with,
so its result must be written by then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.line_dedup import remove_repeated_lines
from shoppulse.llm.ngram_join import similar_documents
from shoppulse.llm.packing import packed_tokens
from shoppulse.llm.quality_rules import judge
from shoppulse.llm.suffix_dedup import remove_repeats
from shoppulse.llm.text_arrays import free_tables, stored


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and n_chars, if there, counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    free_tables(docs)
    named = docs.select(F.col("doc_id"), "lang", "text", F.xxhash64("text").alias("text_hash"))
    verdicts = judge(named, spark.read.parquet(f"{sf_dir}/labels.parquet"), also=("text_hash",))
    rejected = verdicts.where(~F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    own = docs["doc_id"].eqNullSafe(rejected["_id"]) & (F.xxhash64(docs["text"]) == rejected["_hash"])
    return docs.join(rejected, own, "left_anti").select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that nearly repeat an earlier line."""
    free_tables(docs)
    return with_text(docs, remove_repeated_lines(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies, and of equal rows one."""
    free_tables(docs)
    row = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    groups = similar_documents(docs.select(row.alias("row"), "text"), key="row")
    again = groups.groupBy("row").agg(F.count("*").alias("n"), F.first("component_id").alias("first"))
    again = stored(again.where(~F.col("row").eqNullSafe(F.col("first")) | (F.col("n") > 1)), "copies")
    marks = again.select("row.*", F.col("row").eqNullSafe(F.col("first")).alias("stays")).toDF("_id", "_hash", "stays")
    own = docs["doc_id"].eqNullSafe(marks["_id"]) & (F.xxhash64(docs["text"]) == marks["_hash"])
    marked = docs.join(marks, own, "left")
    repeated = marked.where("stays").dropDuplicates(["_id", "_hash"])
    return marked.where("stays is null").union(repeated).select(*docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts out passages seen earlier. A character of which a part was cut goes whole."""
    free_tables(docs)
    cut = remove_repeats(docs.drop("n_chars") if "n_chars" in docs.columns else docs)
    text = F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    )
    changed = cut.withColumn("text", text)
    return with_text(docs, changed.withColumn("n_chars", F.lit(0)) if "n_chars" in docs.columns else changed)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences; ids holds each piece's tokens."""
    free_tables(docs)
    return packed_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_copies),
    ("suffix-array dedup", repeated_passages),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
