"""Approximate nearest neighbours by a hierarchical k-means tree.

The tree is fitted on a bounded sample; every row is then filed under the leaf that it
reaches by the nearest centre at each node. A query opens the tree best bin first: a priority
queue holds the nodes seen but not opened, and the nearest is opened next, wherever it lies.
It thus meets the leaves in the order of their promise.

How many leaves a query visits is not a parameter. For some of the queries the true
neighbours are found by comparing them with every row, and the number of visits is widened
until the wanted share of those neighbours lies in the leaves visited.

Leaves that are near in the tree lie in one bucket, so a query's vector travels once to each
bucket that it visits. A leaf with more rows than a bucket may hold is spread
over several, all of which are visited: a vector that fills a third of the table does not
fill one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoppulse.llm.text_arrays import stored
from shoppulse.llm.vectors import is_finite, matrix

# Components of the sample that the tree is fitted on: 65,536 vectors of length 64.
SAMPLE_CELLS = 1 << 22
BRANCHES, FIT_ROUNDS = 16, 8
# Rows of the table for each leaf, as long as the sample has 16 rows for it.
LEAF_ROWS, LEAF_SAMPLE = 64, 16
BUCKET_ROWS = 16_384
CALIBRATION_QUERIES = 256
# Distances held at once.
CELLS = 1 << 20


class Tree(NamedTuple):
    centres: np.ndarray  # one row a node; node 0 is the root
    first: np.ndarray  # the first child of each node; children lie together
    children: np.ndarray  # how many
    leaf: np.ndarray  # the number of each leaf, -1 for other nodes

    def towards(self, rows: np.ndarray, nodes: slice | np.ndarray) -> np.ndarray:
        """Squared distances to the centres of ``nodes``, less a constant for each row."""
        centres = self.centres[nodes]
        return (centres**2).sum(1) - 2 * rows @ centres.T


def split(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Centres and the centre of each row, by k-means; a centre without rows is left out."""
    centres = rows[random.choice(len(rows), min(BRANCHES, len(rows)), replace=False)]
    for _ in range(FIT_ROUNDS):
        nearest = ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)
        used, nearest = np.unique(nearest, return_inverse=True)
        order = np.argsort(nearest, kind="stable")
        n = np.bincount(nearest)
        centres = np.add.reduceat(rows[order], np.cumsum(n) - n, axis=0) / n[:, None]
    return centres, nearest


def fit_tree(sample: np.ndarray, leaf_rows: int) -> Tree:
    """A tree whose leaves hold at most ``leaf_rows`` of the sample, if its rows can be told apart."""
    random = np.random.default_rng(0)
    centres, first, children = [np.zeros(sample.shape[1])], [0], [0]
    waiting = [(0, np.arange(len(sample)))]
    for node, rows in waiting:
        if len(rows) <= leaf_rows:
            continue
        found, nearest = split(sample[rows], random)
        if len(found) < 2:
            continue
        first[node], children[node] = len(centres), len(found)
        for child, centre in enumerate(found):
            waiting.append((len(centres), rows[nearest == child]))
            centres.append(centre)
            first.append(0)
            children.append(0)
    # Leaves are numbered depth first, so that those with near numbers are near.
    leaf, stack, n = np.full(len(centres), -1), [0], 0
    while stack:
        node = stack.pop()
        if children[node]:
            stack.extend(range(first[node], first[node] + children[node]))
        else:
            leaf[node], n = n, n + 1
    return Tree(np.array(centres), np.array(first), np.array(children), leaf)


def file_rows(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf of each row."""
    at = np.zeros(len(rows), np.int64)
    waiting = [(0, np.arange(len(rows)))]
    while waiting:
        node, inside = waiting.pop()
        at[inside] = node
        if tree.children[node] and len(inside):
            first = tree.first[node]
            nearest = tree.towards(rows[inside], slice(first, first + tree.children[node])).argmin(1)
            waiting += [(first + child, inside[nearest == child]) for child in np.unique(nearest)]
    return tree.leaf[at]


def leaves_by_promise(tree: Tree, distance: np.ndarray) -> Iterator[int]:
    """All leaves, best bin first, by a query's distance to every node."""
    queue = [(0.0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        if tree.children[node]:
            for child in range(tree.first[node], tree.first[node] + tree.children[node]):
                heapq.heappush(queue, (distance[child], child))
        else:
            yield int(tree.leaf[node])


def distances(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Euclidean distances, summed component by component, so that equal rows are equally far."""
    total = np.zeros((len(queries), len(rows)))
    for q, r in zip(queries.T, np.ascontiguousarray(rows.T), strict=True):
        total += (q[:, None] - r) ** 2
    return np.sqrt(total)


class Found(NamedTuple):
    query: np.ndarray  # the query's number
    id: np.ndarray
    score: np.ndarray
    leaf: np.ndarray

    @staticmethod
    def join(parts: list[Found]) -> Found:
        return Found(*map(np.concatenate, zip(*parts, strict=True)))

    def best(self, k: int) -> Found:
        """The k nearest ids of each query, each once. Ties go to the smaller id."""
        order = np.lexsort([self.score, self.id, self.query])
        query, ids = self.query[order], self.id[order]
        order = order[np.append(True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1]))[: len(order)]]
        order = order[np.lexsort([self.id[order], self.score[order], self.query[order]])]
        query = self.query[order]
        order = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        return Found(*[x[order] for x in self])


def compare(asked: np.ndarray, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, rows: np.ndarray, leaf: np.ndarray, k: int) -> list[Found]:
    """The k nearest of ``rows`` for each query, numbered by ``asked``, without its own id."""
    order = np.argsort(ids, kind="stable")
    ids, rows, leaf = ids[order], rows[order], leaf[order]
    # Ids that occur again take no place from others.
    most = k + len(ids) - len(np.unique(ids))
    out = []
    step = max(1, CELLS // max(1, len(ids)))
    for low in range(0, len(queries), step):
        part = slice(low, low + step)
        far = distances(queries[part], rows)
        far[own[part, None] == ids] = np.nan  # sorted last
        near = np.argsort(far, axis=1, kind="stable")[:, :most]
        score = np.take_along_axis(far, near, 1)
        valid = ~np.isnan(score)
        out.append(Found(np.broadcast_to(asked[part, None], near.shape)[valid], ids[near][valid], score[valid], leaf[near][valid]))
    return out


def visits_needed(rows: DataFrame, queries: DataFrame, tree: Tree, width: int, k: int, recall: float) -> int:
    """How many leaves hold ``recall`` of the true neighbours of some of the queries."""
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
    own, sought = asked["id"].to_numpy(), matrix(asked["v"], width)
    number = np.arange(len(own))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            new = compare(number, sought, own, batch["id"].to_numpy(), matrix(batch["v"], width), batch["leaf"].to_numpy(), k)
            found = Found.join([found, *new] if found else new).best(k) if new else found
        if found:
            yield pa.RecordBatch.from_pydict(found._asdict())

    nearest = rows.mapInArrow(exact, "query long, id long, score double, leaf long").toArrow()
    if not nearest.num_rows:
        return 1
    found = Found(*[nearest[name].to_numpy() for name in Found._fields]).best(k)
    place = np.zeros((len(own), tree.leaf.max() + 1), np.int64)
    for q, distance in enumerate(tree.towards(sought, slice(None))):
        place[q, list(leaves_by_promise(tree, distance))] = np.arange(place.shape[1])
    needed = np.sort(place[found.query, found.leaf])
    return int(needed[math.ceil(recall * len(needed)) - 1]) + 1


def nearest_neighbours(
    candidates: DataFrame, queries: DataFrame, key: str, vector: str, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """(query_id, rank, ``key``, score): about the k nearest candidates of each query.

    ``key`` is a long. ``score`` is the exact Euclidean distance; ``recall`` is the share of true
    neighbours to be found. Rows with a query's own key are not its candidates. Ties go to the
    smaller key. Vectors may differ in length: shorter ones count as padded with zeros.

    Rows without key or vector take no part. A key that occurs again is listed once, at its
    nearest vector; as a query it stands for its smallest vector.
    """
    spark = candidates.sparkSession
    named = lambda df: df.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("v")).where("id is not null and v is not null")
    rows, asked = named(candidates), stored(named(queries).groupBy("id").agg(F.min("v").alias("v")), "neighbour-queries")
    n, width = rows.agg(F.count("*"), F.greatest(F.max(F.size("v")), F.lit(1))).first()
    width = max(width or 1, asked.agg(F.max(F.size("v"))).first()[0] or 1)

    most = max(BRANCHES * LEAF_SAMPLE, SAMPLE_CELLS // width)
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) < int(min(1, most / max(n, 1)) * (1 << 30))
    sample = matrix(rows.where(part).limit(most).select("v").toArrow()["v"], width)
    tree = fit_tree(sample, max(LEAF_SAMPLE, LEAF_ROWS * len(sample) // max(n, 1)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(file_rows(tree, matrix(batch["v"], width))))

    filed = stored(rows.mapInArrow(file, T.StructType([*rows.schema]).add("leaf", "long")), "neighbour-rows")
    visits = visits_needed(filed, asked, tree, width, k, recall)

    # The buckets of each leaf: a run of small leaves shares one, a large leaf has several.
    size = np.zeros(tree.leaf.max() + 1, np.int64)
    for leaf, count in filed.groupBy("leaf").count().collect():
        size[leaf] = count
    bucket, pieces, last, held = np.zeros_like(size), np.maximum(1, -(-size // BUCKET_ROWS)), 0, 0
    for leaf, count in enumerate(size):
        if held and held + count > BUCKET_ROWS:
            last, held = last + 1, 0
        bucket[leaf], held = last, held + count
        if pieces[leaf] > 1:
            last, held = last + pieces[leaf], 0
    places = spark.createDataFrame(pa.table({"leaf": np.arange(len(size)), "first": bucket, "pieces": pieces}))
    dealt = filed.join(F.broadcast(places), "leaf").select(
        "id", "v", "leaf", (F.col("first") + F.pmod(F.xxhash64("id", "v"), "pieces")).alias("bucket")
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, to, leaves = [], [], []
            for q, distance in enumerate(tree.towards(matrix(batch["v"], width), slice(None))):
                chosen = np.array(list(islice(leaves_by_promise(tree, distance), visits)))
                chosen = np.sort(chosen[size[chosen] > 0])
                each = np.repeat(chosen, pieces[chosen])
                within = np.arange(len(each)) - np.searchsorted(each, each)
                targets = bucket[each] + within
                for target in np.unique(targets):
                    row.append(q)
                    to.append(target)
                    leaves.append(each[targets == target])
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"].take(pa.array(row, pa.int64())), "v": batch["v"].take(pa.array(row, pa.int64())),
                "bucket": pa.array(to, pa.int64()), "leaves": pa.array(leaves, pa.list_(pa.int64())),
            })

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            ids, vectors, leaf = left["id"].to_numpy(), matrix(left["v"], width), left["leaf"].to_numpy()
            own, sought = right["id"].to_numpy(), matrix(right["v"], width)
            leaves = right["leaves"].combine_chunks()
            visitor = np.repeat(np.arange(len(own)), np.diff(leaves.offsets.to_numpy()))
            visited = leaves.flatten().to_numpy()
            for one in np.unique(leaf):
                who, rows = visitor[visited == one], leaf == one
                if len(who):
                    found += compare(who, sought[who], own[who], ids[rows], vectors[rows], leaf[rows], k)
        if not found:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        best = Found.join(found).best(k)
        return pa.table({"query_id": own[best.query], "id": best.id, "score": best.score})

    visiting = asked.mapInArrow(visit, T.StructType([*asked.schema]).add("bucket", "long").add("leaves", T.ArrayType(T.LongType())))
    found = dealt.groupBy("bucket").cogroup(visiting.groupBy("bucket")).applyInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return (
        found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(key), "score")
    )


def close_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one; zero vectors have no direction and are left out."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(
        is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    )
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")
