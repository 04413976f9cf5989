"""Quality rules whose cutoffs carry a guarantee against false rejection.

Every text is measured whole. Two fixed rules fail texts that are too short or
repeat themselves. Four more measures make one score, and each stratum
(language) gets a cutoff for it: labelled good documents are a holdout on which
an exact binomial test must show that the cutoff rejects less than an allowed
share of good documents. A lower cutoff rejects all that a higher one does, so
testing from the highest down needs no share of the error per cutoff; only the
strata share it (Bonferroni), and the guarantee holds for all of them at once.
Strata with too few labels for a proof are pooled: one cutoff is proven on their
good documents taken together, so the guarantee holds for the pool as a whole, not
for each of its strata. A stratum takes that cutoff only if its own good labels bear it
out, that is, if no more than the allowed share of them would be rejected. The others,
and strata without any labels, keep all documents that pass the fixed rules.

Null text counts as empty and fails the length rule. A null stratum is a
stratum of its own. Copies of a document id are judged one by one; a document
counts as good only if all its labels say so.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import LINE_BREAK, WHITE_SPACE, Texts, count, slices, stored, texts_of, tokens_of

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
WINDOW = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = (np.arange(256) >= 65) & (np.arange(256) <= 90)
MARKS = np.isin(np.arange(256), list(b"!?"))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
# Measures that grow as a text gets worse, and the steps of each, from which the score is made.
MEASURES = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", [0.05, 0.1, 0.2, 0.4, 0.8, 1.6]),
    "marks_per_word": ("try_divide(n_marks, n_words)", [0.05, 0.1, 0.2, 0.4, 0.8, 1.6]),
    "capital_share": ("try_divide(n_capitals, word_chars)", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]),
    "repeat_share": ("try_divide(n_repeat_words, n_words)", [0.1, 0.2, 0.3, 0.4]),
}


def repeated_words(codes: np.ndarray, text: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Mask of the words in a run of ``window`` words that its text has twice or more."""
    covered = np.zeros(len(codes), bool)
    size = len(codes) - window + 1
    if size < 1:
        return covered
    key = text[:size]
    for k in range(window):
        # Ranks stay below the number of words, so the product fits 64 bits.
        key = np.unique(key * (int(codes.max()) + 1) + codes[k : k + size], return_inverse=True)[1]
    whole = text[:size] == text[window - 1 :]
    often = (np.bincount(key[whole], minlength=size)[key] > 1) & whole
    for k in range(window):
        covered[k : k + size] |= often
    return covered


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of each text, by name."""
    n = len(texts.offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(texts.offsets))
    words, lines = tokens_of(texts), tokens_of(texts, LINE_BREAK)
    inside = ~WHITE_SPACE[texts.data]
    # A line counts if a word starts in it.
    wordy = np.zeros(len(lines.starts), bool)
    wordy[np.searchsorted(lines.starts, words.starts, "right") - 1] = True
    line_text, line_code = lines.text[wordy], lines.codes[wordy]
    distinct = np.unique(line_text * (len(lines.distinct) + 1) + line_code) // (len(lines.distinct) + 1)
    return {
        "n_words": count(words.text, n),
        "word_chars": count(owner, n, inside & ((texts.data & 0xC0) != 0x80)),
        "n_symbols": count(owner, n, SYMBOLS[texts.data]),
        "n_dup_lines": count(line_text, n) - count(distinct, n),
        "n_repeat_words": count(words.text, n, repeated_words(words.codes, words.text)),
        "n_capitals": count(owner, n, CAPITALS[texts.data]),
        "n_marks": count(owner, n, MARKS[texts.data]),
    }


def text_counts(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the counts of every row's whole text."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            found = measure(texts_of(batch[text]))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *map(pa.array, found.values())], [*keys, *found])

    rows = docs.select(F.col(text).alias(text), *keys)
    kinds = ", ".join(f"`{name}` {docs.schema[name].dataType.simpleString()}" for name in keys)
    return rows.mapInArrow(counts, f"{kinds}, " + ", ".join(f"{name} bigint" for name in COUNTS))


def fails_base_rules() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def binomial_tail(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), exactly up to rounding."""
    log_term = n * math.log1p(-p)
    total = math.exp(log_term)
    for i in range(1, k + 1):
        log_term += math.log((n - i + 1) / i) + math.log(p) - math.log1p(-p)
        total += math.exp(log_term)
    return min(1.0, total)


def score() -> Column:
    """How many steps a text has passed in its worst measure."""
    return F.greatest(*[sum((F.col(name) > step).cast("int") for step in steps) for name, (_, steps) in MEASURES.items()])


def cutoffs(labelled: DataFrame, max_false_rejection: float = 0.02, error: float = 0.05) -> DataFrame:
    """(stratum, cutoff): the lowest score to reject in each stratum that has a cutoff.

    ``labelled`` holds stratum, good (boolean) and score. Of the good documents of each
    stratum that stands alone, and of the pool, at most ``max_false_rejection`` are
    rejected, except with probability ``error`` for all of these together. Of the
    proven cutoffs, the one that rejects the most bad documents beyond the good ones is
    taken, and the lowest of equals.
    """
    scores = range(1, max(len(steps) for _, steps in MEASURES.values()) + 1)
    rejected = lambda good, c: F.count_if(good & (F.col("score") >= c))
    counted = labelled.groupBy("stratum").agg(
        F.count_if("good").alias("n"),
        F.array(
            *[F.struct(F.lit(c).alias("cutoff"), rejected(F.col("good"), c).alias("k"), rejected(~F.col("good"), c).alias("bad")) for c in scores]
        ).alias("trials"),
    )
    # The largest strata stand alone, as many as can still prove a cutoff when they and the pool share the error.
    # The windows hold one row per stratum.
    place = F.row_number().over(Window.orderBy(F.desc("n"), "stratum"))
    counted = counted.withColumn("pooled", F.pow(F.lit(1 - max_false_rejection), F.col("n")) > error / (place + 1))
    counted = counted.withColumn("tests", F.count_if(~F.col("pooled")).over(Window.partitionBy()) + 1)
    tested = (
        counted.select(F.when(~F.col("pooled"), F.col("stratum")).alias("stratum"), "pooled", "tests", "n", F.inline("trials"))
        .groupBy("stratum", "pooled", "tests", "cutoff")
        .agg(*[F.sum(c).alias(c) for c in ("n", "k", "bad")])
    )

    @F.pandas_udf("double")
    def chance(k: pd.Series, n: pd.Series) -> pd.Series:
        # Beyond the allowed share the tail is over one half: no proof.
        p = max_false_rejection
        return pd.Series([binomial_tail(a, b, p) if a <= b * p else 1.0 for a, b in zip(k, n, strict=True)])

    useful = (F.col("chance") <= error / F.col("tests")) & (F.col("bad") > F.col("k"))
    best = F.max(F.when(useful, F.struct((F.col("bad") - F.col("k")).alias("gain"), (-F.col("cutoff")).alias("low"))))
    chosen = tested.withColumn("chance", chance("k", "n")).groupBy("stratum", "pooled").agg((-best["low"]).alias("cutoff"))
    chosen = stored(chosen.where("cutoff IS NOT NULL"), "proven-cutoffs")
    # The pool's cutoff, where the stratum's own good labels bear it out.
    trials = counted.where("pooled").select("stratum", "n", F.inline("trials"))
    borne_out = trials.where(F.col("k") <= max_false_rejection * F.col("n")).join(chosen.where("pooled").select("cutoff"), "cutoff")
    return chosen.where("NOT pooled").select("stratum", "cutoff").union(borne_out.select("stratum", "cutoff"))


def judge(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang", max_false_rejection: float = 0.02,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """``key``, the columns ``also``, the counts, base_failed and kept for every row of ``docs``.

    ``labels`` holds ``key`` and quality (1: good).
    """
    counted = stored(text_counts(docs, [key, stratum, *also]), "quality-counts")
    measured = counted.withColumns({name: F.expr(f"coalesce({value}, 0.0D)") for name, (value, _) in MEASURES.items()})
    measured = measured.withColumns({"base_failed": fails_base_rules(), "score": score()})
    good = labels.where(F.col("quality").isNotNull()).groupBy(key).agg((F.min("quality") == 1).alias("good"))
    labelled = measured.where(~F.col("base_failed")).join(good, key)
    chosen = cutoffs(labelled.select(F.col(stratum).alias("stratum"), "good", "score"), max_false_rejection)
    # One row per stratum; the planner broadcasts the stored table if it is small.
    chosen = stored(chosen, "quality-cutoffs").withColumnRenamed("stratum", "cutoff_of")
    judged = measured.join(chosen, F.col(stratum).eqNullSafe(F.col("cutoff_of")), "left")
    return judged.select(
        key, *also, *COUNTS, "base_failed",
        (~F.col("base_failed") & ~F.coalesce(F.col("score") >= F.col("cutoff"), F.lit(False))).alias("kept"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs proven on ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
