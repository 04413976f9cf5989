"""Removes lines that nearly repeat an earlier line of the corpus.

A line is the set of its words. Two lines match when their sets have a Jaccard
similarity of 0.8 or more. A line goes if a line before it matches, be it in a
document with a smaller id or higher up in its own. Lines without a word stay.

The join is exact. Words are ordered from rare to frequent. Matching lines differ in so
few words that, near the start of that order, three words follow each other in both (prefix
filter on runs of words). Short lines match only if one is the other with a word more, so
their sets are looked up whole and with one word left out. Unrelated lines hardly ever
share such a key, so the lines to compare are near copies, and their number grows with the
corpus and not with its square. Frequencies come from a table of fixed size.

Sets are not carried along. A sketch of 64 bits shows of most lines that share a key that
they differ in too many words. Only the others are read from their documents again and
compared by their full sets.

Lines with equal sets are one, whatever their number. Lines that share a key are
first compared with the earliest of them only, which settles most copies. The lines that
this leaves are compared with earlier ones until one matches.

Words are what spaces separate. A null text stays null; a text that loses all its
lines becomes empty. Rows with the same id are told apart by their text; equal rows
lose the same lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import stored, stored_at
from shoppulse.session import new_run_dir
from shoppulse.sinks.storage import delete_own

PERCENT = 80
# Buckets in which word frequencies are counted.
BUCKETS = 1 << 17
# Shared keys are looked up in so many passes, each freeing its disk before the next.
PASSES = 2
# Words in a run, and the most words of a line that is short for that.
RUN = 3
SHORT = 6
KEY = ["id", "tag"]


def words_of(line: Column) -> Column:
    return F.array_remove(F.split(line, " "), "")


def frequencies(texts: DataFrame) -> Column:
    """An array constant: for each bucket of words, a frequency class from 0 to some hundreds, times 2**53."""
    words = texts.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word")).where("word != ''")
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(F.lit(BUCKETS - 1)).alias("bucket")).count()
    classes = ["0"] * BUCKETS
    for row in counts.select("bucket", F.floor(F.log2("count") * 16).alias("class")).collect():  # BUCKETS rows at most
        classes[row["bucket"]] = str(row["class"] << 53)
    return F.split(F.lit(",".join(classes)), ",").cast("array<long>")


def hashes_of(line: Column) -> Column:
    """The distinct words of a line, hashed."""
    return F.array_distinct(F.transform(words_of(line), lambda word: F.xxhash64(word)))


def as_sets(lines: DataFrame, classes: Column) -> DataFrame:
    """``lines`` with words: their distinct words as sorted numbers, rare ones first."""
    def number(hashed: Column) -> Column:
        known = F.get(classes, hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int"))
        return known.bitwiseOR(F.shiftrightunsigned(hashed, 11))

    return lines.withColumn("words", F.sort_array(F.transform(hashes_of(F.col("line")), number))).drop("line")


def first_words(words: Column) -> Column:
    """The words whose runs hold one that every matching line has as well.

    Let a line of n words match another. Each word that only this line has parts at most
    three runs, and each that only the other has two. The first run left whole starts no
    later than three times the line's own such words plus twice the other's, which is at
    most 3 * (1 - 0.8) * n. From 6 words on, a line has that many runs. Of a line of 4 to 6
    words these are all its words. Shorter ones match only equal sets.
    """
    most = F.floor(F.size(words) * (RUN * (100 - PERCENT)) / 100).cast("int") + RUN
    return F.transform(F.slice(words, 1, F.when(F.size(words) < 4, 0).otherwise(most)), lambda word: F.hash(word))


def short_keys(words: Column) -> Column:
    """Keys of a line of up to 6 words: all of them, and all but each one.

    A line of up to 5 words matches, besides equal sets, just those with one word more or less.
    """
    without = lambda i: F.xxhash64(F.concat(F.slice(words, 1, i - 1), F.slice(words, i + 1, SHORT)))
    return F.transform(F.sequence(F.lit(1), F.size(words) + 1), without)


def sketch_of(words: Column) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it."""
    bit = lambda word: F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(bit(word)))


def near(a: str, b: str) -> Column:
    """Whether two lines may match by their sketches, which differ in no more bits than the sets in words."""
    differing = F.bit_count(F.col(f"{a}.sketch").bitwiseXOR(F.col(f"{b}.sketch")))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def keys_of(heads: DataFrame) -> DataFrame:
    """(key, id, node): every run of a line's first words as one number, and a short line's keys."""
    line, n = [F.col("at.id").alias("id"), "node"], F.size("first_words")
    run = F.xxhash64(*[F.get("first_words", F.col("i") + k) for k in range(RUN)])
    starts = heads.where(n >= SHORT).select(*line, "first_words", F.explode(F.sequence(F.lit(0), n - RUN)).alias("i"))
    short = heads.where(n.between(4, SHORT)).select(F.explode(short_keys(F.col("first_words"))).alias("key"), *line)
    return starts.select(run.alias("key"), "id", "node").union(short)


def sharing(heads: DataFrame, part: int) -> DataFrame:
    """(key, id, node, first, n) for each key in one of the passes that n > 1 lines share.

    ``first`` is the earliest of these lines.
    """
    keys = keys_of(heads).where(F.pmod("key", F.lit(PASSES)) == part).repartition("key")
    groups = keys.groupBy("key").agg(F.min_by("node", "id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return keys.join(groups.hint("shuffle_hash"), "key")


def with_near_lines(shared: DataFrame, marks: DataFrame) -> DataFrame:
    """The rows of ``shared`` whose line may match another one of the same key.

    ``marks`` has the size and the sketch of each node.
    """
    rows = shared.join(marks.select("node", F.struct("size", "sketch").alias("a")), "node")
    others = rows.select(F.col("key").alias("other_key"), F.col("node").alias("other"), F.col("a").alias("b"))
    same = (F.col("key") == F.col("other_key")) & (F.col("node") != F.col("other"))
    return rows.join(others, same & near("a", "b"), "left_semi").drop("a")


def word_sets(asked: DataFrame, heads: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, at, size, sketch, words) of the lines ``asked`` for (node), read from their documents again."""
    texts = (
        asked.join(heads.select("node", "at"), "node")
        .groupBy("at.id", "at.tag").agg(F.collect_list(F.struct("node", "at")).alias("asked"))
        .join(docs, KEY).withColumn("lines", F.split("text", "\n"))
        .select(F.inline(F.transform("asked", lambda a: F.struct(
            a["node"].alias("node"), a["at"].alias("at"), F.get("lines", a["at"]["line_no"]).alias("line")
        ))))
    )
    sets = texts.dropDuplicates(["node"]).select("node", "at", hashes_of(F.col("line")).alias("words"))
    return sets.withColumn("size", F.size("words")).withColumn("sketch", sketch_of(F.col("words")))


def match(a: str, b: str) -> Column:
    """Whether two lines match by their words."""
    size, other = F.col(f"{a}.size"), F.col(f"{b}.size")
    shared = F.size(F.array_intersect(f"{a}.words", f"{b}.words"))
    return near(a, b) & (100 * F.least(size, other) >= PERCENT * F.greatest(size, other)) & (100 * shared >= PERCENT * (size + other - shared))


def repeated_lines(docs: DataFrame, folder: str) -> DataFrame:
    """(id, tag, line_no) of the lines to remove from ``docs`` (id, tag, text).

    Tables that the work needs on the way are written to ``folder``.
    """
    def kept(df: DataFrame, name: str) -> DataFrame:
        return stored_at(df, f"{folder}/{name}")

    split = docs.select(*KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(F.trim("line") != "")
    classes = frequencies(docs)
    words = F.col("words")
    sets = as_sets(split, classes).select(
        F.struct("id", "tag", "line_no").alias("at"), F.xxhash64("words").alias("node"),
        first_words(words).alias("first_words"), F.size(words).alias("size"), sketch_of(words).alias("sketch"),
    )
    lines = kept(sets, "lines")
    # One row for each distinct set of words: where it stands first.
    first = F.min(F.struct("at", "first_words", "size", "sketch")).alias("first")
    heads = kept(lines.groupBy("node").agg(first).select("node", "first.*"), "heads")
    places = kept(lines.select("at", "node"), "places")
    delete_own(docs.sparkSession, f"{folder}/lines")
    parts = [kept(sharing(heads, part), f"sharing-{part}") for part in range(PASSES)]
    # What the keys were made of is most of the heads, and no longer needed.
    marks = kept(heads.drop("first_words"), "marks")
    delete_own(docs.sparkSession, f"{folder}/heads")
    for i, part in enumerate(parts):
        parts[i] = kept(with_near_lines(part, marks), f"near-{i}")
        delete_own(docs.sparkSession, f"{folder}/sharing-{i}")
    shared = reduce(DataFrame.union, parts)
    known = kept(word_sets(shared.select("node").distinct(), marks, docs), "words")
    known = known.select("node", F.struct("at", "size", "sketch", "words").alias("a"))

    earliest = shared.where("node != first").select("node", F.col("first").alias("other")).distinct()
    alike = earliest.join(known, "node").join(known.select(F.col("node").alias("other"), F.col("a").alias("b")), "other")
    later = F.when(F.col("a.at") > F.col("b.at"), F.col("node")).otherwise(F.col("other"))
    settled = kept(alike.where(match("a", "b")).select(later.alias("node")).distinct(), "settled")

    several = shared.where("n > 2").select("key", "node", "first")
    found = settled
    for part in range(PASSES):
        rows = several.where((F.col("node") != F.col("first")) & (F.pmod("key", F.lit(PASSES)) == part)).select("key", "node")
        left = kept(rows.join(found, "node", "left_anti"), f"left-{part}")
        others = rows.join(left.select("key").distinct(), "key", "left_semi").join(known, "node")
        others = others.select(F.col("key").alias("other_key"), F.col("a").alias("b"))
        same = (F.col("key") == F.col("other_key")) & (F.col("a.at") > F.col("b.at"))
        matched = left.join(known, "node").join(others, same & match("a", "b"), "left_semi")
        found = found.union(kept(matched.select("node").distinct(), f"matched-{part}"))

    # All lines of a matched set go; of the others, all but the first.
    return (
        places.join(marks.select("node", F.col("at").alias("first")), "node")
        .join(found.withColumn("matched", F.lit(True)), "node", "left")
        .where(F.col("matched") | (F.col("at") != F.col("first"))).select("at.*")
    )


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with what is left of ``text``, n_lines and n_removed."""
    named = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))).alias("id"), F.xxhash64(text).alias("tag"),
        F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text]).alias("row"),
    )
    # Words may be parted by other white space too; it becomes spaces where there is any.
    others = "\t\x0b\x0c\r"
    found = reduce(Column.__or__, [F.contains("text", F.lit(c)) for c in others])
    spaced = F.when(found, F.translate("text", others, " " * len(others))).otherwise(F.col("text"))
    folder = new_run_dir(docs.sparkSession, "line-dedup")
    gone = repeated_lines(named.select(*KEY, spaced.alias("text")), folder)
    gone = stored(gone.groupBy(*KEY).agg(F.collect_set("line_no").alias("gone")), "repeated-lines")
    delete_own(docs.sparkSession, folder)
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("gone", i)), "\n")
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    return named.join(gone, KEY, "left").select(
        *[kept.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
