"""Exact search for the vectors with the largest inner products.

Inner products are turned into distances: with one more component that brings
every candidate to the same length, the largest product is the smallest
distance. Distances to many pivots are computed once; by the triangle inequality
their largest difference bounds the distance between a query and a candidate
from below. A query evaluates its candidates in the order of that bound and
stops when the bound shows that no later one can enter its best k.

Candidates and queries meet in blocks, so a task holds one block of each. Every
block starts from the score that the k-th best pivot reaches, since pivots are
candidates too.

Null vectors take no part. Shorter vectors count as padded with zeros. Rows with the
query's own id are not its candidates. Ties go to the smaller id. An id that occurs
more than once, be it of a candidate or of a query, counts once, with the highest score
that any of its rows reaches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoppulse.llm.text_arrays import stored

PIVOTS = 64
# Rows of a block of candidates and of a block of queries.
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 512
# Candidates evaluated between two looks at the stopping rule.
STEP = 256


def matrix(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Integer vectors as rows, padded with zeros."""
    width = width or max([1, *map(len, vectors)])
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k ids with the highest scores, each once."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
    return ids[order], scores[order]


@dataclass(frozen=True)
class Pivots:
    """Some of the candidates, and ``top``, the squared length of all candidates with the added component."""

    ids: np.ndarray
    rows: np.ndarray
    top: float

    def distances(self, rows: np.ndarray) -> np.ndarray:
        """From each candidate to each pivot, with the added component."""
        extra = lambda x: np.sqrt(np.maximum(self.top - length(x), 0))
        products = real(rows) @ real(self.rows).T + np.outer(extra(rows), extra(self.rows))
        return np.sqrt(np.maximum(2 * self.top - 2 * products, 0))


def real(x: np.ndarray) -> np.ndarray:
    return x.astype(np.float64)


def length(x: np.ndarray) -> np.ndarray:
    return (real(x) ** 2).sum(1)


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, to_row: np.ndarray, pivots: Pivots, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, scores) of each query's best k rows of one block.

    ``to_row`` holds the distances from each row to each pivot.
    """
    top, size = pivots.top, length(queries)
    pivot_scores = queries @ pivots.rows.T
    to_query = np.sqrt(np.maximum(size[:, None] + top - 2 * real(pivot_scores), 0))
    for q, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        bound = np.abs(to_row - to_query[q]).max(1)
        # The largest product that the bound allows, with room for rounding.
        most = (size[q] + top - bound**2) / 2 + 4e-6 * (top + size[q]) + 1
        reached = best(pivots.ids[pivots.ids != own], pivot_scores[q][pivots.ids != own], k)[1]
        least = reached[-1] if len(reached) == k else -np.inf
        order = np.flatnonzero((most >= least) & (ids != own))
        order = order[np.argsort(-most[order], kind="stable")]
        found = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(order), STEP):
            if len(found[0]) == k and most[order[at]] < found[1][-1]:
                break
            part = order[at : at + STEP]
            found = best(np.append(found[0], ids[part]), np.append(found[1], rows[part] @ query), k)
        yield own, *found


def choose_pivots(rows: DataFrame) -> tuple[Pivots, int]:
    """Pivots spread over the table (the rows with the smallest hashes), and the number of rows."""
    squares = F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size = rows.agg(F.count("*").alias("n"), F.max(squares).alias("top"), F.max(F.size("v")).alias("width")).first()
    chosen = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    return Pivots(chosen["id"].to_numpy(np.int64), matrix(chosen["v"], size["width"]), size["top"] or 0.0), size["n"]


def top_k(
    candidates: DataFrame, queries: DataFrame, k: int = 10, key: str = "vec_id", vector: str = "vector",
    candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """(query_id, rank, ``key``, score): the k largest inner products of each query.

    Both tables hold ``key`` (long) and ``vector`` (array of longs). A task holds about
    ``candidate_block`` and ``query_block`` rows of them.
    """
    named = lambda df: df.select(F.col(key).alias("id"), F.col(vector).alias("v")).where("id is not null and v is not null")
    rows, asked = named(candidates), stored(named(queries), "topk-queries")
    pivots, n_rows = choose_pivots(rows)
    fit = lambda vectors: matrix(vectors, max([pivots.rows.shape[1], *map(len, vectors)]))[:, : pivots.rows.shape[1]]

    def with_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(far=list(pivots.distances(fit(batch["v"])).astype(np.float32)))

    # Each row's distances to the pivots are computed once, here.
    rows = stored(rows.mapInPandas(with_distances, "id long, v array<long>, far array<float>"), "topk-rows")
    n_blocks, n_query_blocks = max(1, -(-n_rows // candidate_block)), max(1, -(-asked.count() // query_block))

    def search(names: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search_block(
            fit(right["v"]), right["id"].to_numpy(), fit(left["v"]), left["id"].to_numpy(), real(np.stack(left["far"])), pivots, k
        ) if len(left) and len(right) else []
        parts = [pd.DataFrame({"query_id": q, key: ids, "score": scores}) for q, ids, scores in found if len(ids)]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], key: [], "score": []}, dtype="int64")

    # Every block of queries meets every block of candidates once. Rows of one id share a block.
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    pair = lambda df, own, other, n_own, n_other: df.withColumn(own, block(n_own)).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long")))
    )
    met = (
        pair(rows, "b", "q", n_blocks, n_query_blocks)
        .groupBy("b", "q")
        .cogroup(pair(asked, "q", "b", n_query_blocks, n_blocks).groupBy("b", "q"))
        .applyInPandas(search, f"query_id long, {key} long, score long")
        .groupBy("query_id", key).agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding, on components scaled to integers."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .where(F.col("vec_id").isNotNull() & usable)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long")).alias("vector"))
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0))
