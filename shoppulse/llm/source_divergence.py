"""How far the sources of a language differ in their use of words.

For each language, every source is compared with every other and with the language as a
whole. A term weighs in with (p - q)**2 / q, where p and q are its smoothed shares on
both sides, in parts of 10**9. All arithmetic is in integers.

A share depends only on the source and on the number of times that it uses the term, its
count level, and few levels cover most terms. So terms are not compared one by one.
A block of terms becomes a matrix with an indicator column for each (source, level). Its
transpose times itself gives the joint table of every pair of sources at once: how many terms
have level a in the one and level b in the other. Each cell is then priced once.
Blocks hold terms of like frequency, which keeps the levels in a block few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoppulse.llm.text_arrays import Texts, slices, stored, texts_of, tokens_of

# Bytes that end a term: all of ASCII except its letters.
NO_LETTER = np.arange(256) < 0x80
NO_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = False
SHARE = 1_000_000_000
# Terms that one task compares at once, and terms and columns of one matrix.
TASK_TERMS, BLOCK_TERMS, BLOCK_COLUMNS = 16_384, 1024, 2048


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of each slice: occurrences, and documents with the term."""
    for batch in slices(batches, "text"):
        texts = texts_of(batch["text"])
        capital = (texts.data >= 0x41) & (texts.data <= 0x5A)
        tokens = tokens_of(Texts(np.where(capital, texts.data + 32, texts.data).astype(np.uint8), texts.offsets), NO_LETTER)
        if not len(tokens.codes):
            continue
        lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
        n_sources = len(source.dictionary)
        group = lang.indices.to_numpy() * np.int64(n_sources) + source.indices.to_numpy()
        n_terms = len(tokens.distinct)
        in_text, times = np.unique(tokens.text * n_terms + tokens.codes, return_counts=True)
        text, term = np.divmod(in_text, n_terms)
        keys, place = np.unique(group[text] * n_terms + term, return_inverse=True)
        group, term = np.divmod(keys, n_terms)
        yield pa.RecordBatch.from_pydict({
            "lang": lang.dictionary.take(pa.array(group // n_sources)),
            "source": source.dictionary.take(pa.array(group % n_sources)),
            "term": tokens.distinct.take(pa.array(term)).cast(pa.binary()).cast(pa.string()),
            "n": np.bincount(place, times).astype(np.int64),
            "docs": np.bincount(place).astype(np.int64),
        })


def share(count: str, total: str, kinds: str) -> Column:
    """The smoothed share of a term, rounded down, and at least 1."""
    return F.expr(f"1 + {SHARE} * cast({count} + 1 as decimal(24, 0)) div ({total} + {kinds})")


def gain(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def compare_block(shares: np.ndarray) -> np.ndarray:
    """[source, other]: the sum of gains over the rows (terms) of ``shares``, one column a source.

    Equal counts of a source have equal shares, so the share stands for the level.
    """
    n, n_sources = shares.shape
    levels, places = zip(*[np.unique(column, return_inverse=True) for column in shares.T], strict=True)
    ends = np.cumsum([len(level) for level in levels])
    # Sources whose columns fit into one side of a product.
    cuts = [0]
    for s in range(n_sources):
        if ends[s] - (ends[cuts[-1] - 1] if cuts[-1] else 0) > BLOCK_COLUMNS and s > cuts[-1]:
            cuts.append(s)
    sides = []
    for low, high in zip(cuts, [*cuts[1:], n_sources], strict=True):
        first = np.cumsum([0, *[len(level) for level in levels[low:high]]])
        hot = np.zeros((n, first[-1]), np.float32)  # exact: sums stay below 2**24
        for at, place in zip(first, places[low:high], strict=False):
            hot[np.arange(n), at + place] = 1
        sides.append((slice(low, high), first[:-1], np.concatenate(levels[low:high]), hot))
    out = np.zeros((n_sources, n_sources), np.int64)
    for rows, row_first, p, left in sides:
        for columns, column_first, q, right in sides:
            joint = (left.T @ right).astype(np.int64)
            priced = joint * gain(p[:, None], q)
            out[rows, columns] = np.add.reduceat(np.add.reduceat(priced, row_first, 0), column_first, 1)
    return out


def compare_terms(key: tuple, cells: pa.Table, unused: pa.Table) -> pa.Table:
    """Sums of gains between all sources of a language, over some of its terms.

    ``cells`` has the share of each term that a source uses, and ``unused`` the share that
    a source gives to a term that it does not use.
    """
    sources = unused["source"].combine_chunks()
    total = np.zeros((len(sources), len(sources)), np.int64)
    if cells.num_rows:
        cells = cells.combine_chunks()
        term = cells["term"].combine_chunks().dictionary_encode()
        used = np.zeros(len(term.dictionary), np.int64)
        used[term.indices.to_numpy()] = cells["uses"].to_numpy()
        by_uses = np.argsort(used, kind="stable")
        rank = np.empty_like(by_uses)
        rank[by_uses] = np.arange(len(by_uses))
        place = rank[term.indices.to_numpy()]
        order = np.argsort(place, kind="stable")
        place, share_of = place[order], cells["share"].to_numpy()[order]
        source = pc.index_in(cells["source"].combine_chunks(), value_set=sources).to_numpy()[order]
        for low in range(0, len(used), BLOCK_TERMS):
            inside = slice(*np.searchsorted(place, [low, low + BLOCK_TERMS]))
            shares = np.tile(unused["share"].to_numpy(), (min(BLOCK_TERMS, len(used) - low), 1))
            shares[place[inside] - low, source[inside]] = share_of[inside]
            total += compare_block(shares)
    one, other = (x.reshape(-1) for x in np.indices(total.shape))
    return pa.table({
        "lang": pa.array([key[0].as_py()] * total.size, pa.string()),
        "source": sources.take(pa.array(one)),
        "item": sources.take(pa.array(other)),
        "value": total.reshape(-1),
    })


def source_divergence(
    documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 3, top: int = 200
) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case. A language
    keeps those found in ``least_docs`` of its documents. Part ``pair`` has each other source
    of the language and the sum of gains over all kept terms, so its size is the square
    of the number of sources. Part ``term`` has the ``top`` terms that the source uses
    more than the language does. Ranks go by falling value, then by item.

    A null text, language or source counts as empty. Repeated rows are documents of their own.
    A source without kept terms still has its pairs. An empty table gives no rows.
    """
    blank = lambda name: F.coalesce(F.col(f"`{name}`"), F.lit(""))
    documents = documents.select(blank(text).alias("text"), blank(lang).alias("lang"), blank(source).alias("source"))
    counts = (
        documents.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    )
    terms = stored(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("uses"), F.collect_list(F.struct("source", "n")).alias("used_by"))
        .where(F.col("docs") >= least_docs)
        .drop("docs"),
        "divergence-terms",
    )
    cells = terms.select("lang", "term", "uses", F.inline("used_by"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("uses").alias("lang_total"))
    groups = stored(
        documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .na.fill(0, ["total", "kinds", "lang_total"]),
        "divergence-groups",
    )
    shares = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "uses", share("n", "total", "kinds").alias("share"),
        share("uses", "lang_total", "kinds").alias("lang_share"), "kinds",
    )

    # Each task gets its terms, and once the share of unused terms for each source.
    parts = F.ceil(F.col("kinds") / TASK_TERMS)
    unused = groups.where("kinds > 0").select(
        "lang", "source", F.expr("0L").alias("n"), "total", "kinds",
        F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("block"),
    ).select("lang", "block", "source", share("n", "total", "kinds").alias("share"))
    blocks = shares.select("lang", F.pmod(F.xxhash64("term"), parts).alias("block"), "source", "term", "uses", "share")
    sums = (
        blocks.groupBy("lang", "block")
        .cogroup(unused.groupBy("lang", "block"))
        .applyInArrow(compare_terms, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    pairs = (
        groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
        .where("source != item")
        .join(sums, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    favourites = (
        shares.where("share > lang_share")
        .select(
            "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
            F.expr("(share - lang_share) * (share - lang_share) div lang_share").alias("value"),
        )
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
    )
    return pairs.withColumn("rank", F.row_number().over(order)).union(favourites)


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
