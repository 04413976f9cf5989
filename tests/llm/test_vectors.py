"""Vector codes and neighbour search against plain versions of the same jobs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import neighbours, vector_codes
from shoppulse.llm.neighbours import nearest_neighbours
from shoppulse.llm.vector_codes import product_codes
from shoppulse.llm.vectors import is_finite


def plain_codes(rows: list, parts: int, entries: int, rounds: int):
    """Codes and errors of (id, vector) rows, and the codebooks, with all entries compared each time."""
    width = -(-max(len(v) for _, v in rows) // parts)
    data = np.zeros((len(rows), parts * width), np.int64)
    for row, (_, vector) in zip(data, rows, strict=True):
        row[: len(vector)] = vector
    data = data.reshape(len(rows), parts, width)
    starts = {}
    for i, (key, vector) in enumerate(rows):
        if key is not None and (key not in starts or vector < rows[starts[key]][1]):
            starts[key] = i
    books = np.stack([data[starts[key]] for key in sorted(starts)[:entries]], 1)
    for last in [False] * rounds + [True]:
        distance = ((data[:, :, None] - books) ** 2).sum(3)
        codes = distance.argmin(2)
        if last:
            return codes, distance.min(2).sum(1), books
        for p in range(parts):
            for e in range(books.shape[1]):
                if (codes[:, p] == e).any():
                    books[p, e] = data[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()


def test_codes_match_plain_rounds(spark):
    random = np.random.default_rng(1)
    rows = [(int(i), random.integers(-9, 9, 12).tolist()) for i in random.permutation(300)]
    rows += [(5, [0] * 12), (5, [0] * 12), (None, [3] * 12), (900, [7, 7]), (901, [])] + [(i, [1] * 12) for i in range(400, 500)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows], "id long, v array<long>, codes string").repartition(5)
    coded, books = product_codes(table, "id", "v", parts=3, entries=5, rounds=4)
    codes, errors, expected = plain_codes(rows, 3, 5, 4)
    assert (books == expected).all()
    found = sorted((r.row.id is None, r.row.id or 0, bytes(r.codes), r.error) for r in coded.collect())
    assert found == sorted((k is None, k or 0, bytes(c.tolist()), e) for (k, _), c, e in zip(rows, codes, errors, strict=True))


def test_bounds_spare_most_comparisons():
    random = np.random.default_rng(2)
    centres = random.integers(-4000, 4000, (4, 2, 8))
    parts = centres[random.integers(0, 4, 500)] + random.integers(-20, 20, (500, 2, 8))
    history = [centres.transpose(1, 0, 2)]
    before, _, scans = vector_codes.assign(parts, None, history)
    assert scans == 1000
    _, _, scans = vector_codes.assign(parts, before, [*history, history[0] + 5])
    assert scans == 0


def test_codes_of_empty_and_huge(spark):
    coded, books = product_codes(spark.createDataFrame([], "id long, v array<long>"), "id", "v")
    assert coded.count() == 0 and books.size == 0
    far = spark.createDataFrame([(1, [2**62] * 9), (2, [-(2**62)] * 9)], "id long, v array<long>")
    assert [r.error for r in product_codes(far, "id", "v")[0].collect()] == [0, 0]


def plain_neighbours(rows: list, k: int) -> dict:
    queries = {}
    for key, vector in rows:
        if key is not None and vector is not None and key % 5 == 0:
            queries[key] = min(queries.get(key, vector), vector)
    pad = lambda v: v + [0.0] * (4 - len(v))
    out = {}
    for q, vector in queries.items():
        best = {}
        for key, other in rows:
            if key is not None and other is not None and key != q:
                best[key] = min(best.get(key, math.inf), math.dist(pad(vector), pad(other)))
        out[q] = sorted((d, key) for key, d in best.items())[:k]
    return out


def odd_vectors(n: int) -> list:
    random = np.random.default_rng(3)
    rows = [(i, random.normal(size=4).tolist()) for i in range(n)]
    rows += [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(n, n + n // 2)]  # one vector fills a third of the table
    return rows + [(3, rows[3][1]), (10, [0.1, 0.2]), (10, [0.1, 0.2]), (None, [1.0] * 4), (7000, None)]


def test_all_leaves_give_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_ROWS", 100)  # leaves spread over buckets, and buckets with several leaves
    rows = odd_vectors(600)
    table = spark.createDataFrame([(k, v, 1.0) for k, v in rows], "id long, v array<double>, score double").repartition(4)
    found = nearest_neighbours(table, table.where("id % 5 = 0"), "id", "v", k=7, recall=1.0).collect()
    expected = plain_neighbours(rows, 7)
    assert {r.query_id for r in found} == set(expected)
    share = [(r.query_id, r.rank) for r in found if expected[r.query_id][r.rank - 1] == (pytest.approx(r.score, abs=1e-12), r.id)]
    assert len(share) >= 0.97 * sum(map(len, expected.values()))


def test_recall_is_reached_with_fewer_leaves(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 8)) * 10
    data = centres[random.integers(0, 40, 4000)] + random.normal(size=(4000, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "id long, v array<double>")
    found = nearest_neighbours(table, table.where("id % 20 = 0"), "id", "v").toPandas().groupby("query_id")["id"].agg(set)
    hits = 0
    for q, ids in found.items():
        far = np.linalg.norm(data - data[q], axis=1)
        far[q] = np.inf
        hits += len(ids & set(np.argsort(far)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found) and len(found) == 200
    tree = neighbours.fit_tree(data, 64)
    order = list(neighbours.leaves_by_promise(tree, tree.towards(data[:1], slice(None))[0]))
    assert sorted(order) == list(range(tree.leaf.max() + 1))
    assert order[0] == neighbours.file_rows(tree, data[:1])[0]


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(5, [1.0, 2.0]), (6, [1.0, 2.0])]])
def test_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = nearest_neighbours(table, table.where("id % 5 = 0"), "id", "v").collect()
    assert [tuple(r) for r in found] == ([(5, 1, 6, 0.0)] if len(rows) == 2 else [])


def test_finite_vectors(spark):
    rows = [(None,), ([1.0, None],), ([float("nan")],), ([float("inf")],), ([],), ([1.0],)]
    table = spark.createDataFrame(rows, "v array<double>")
    assert [r[0] for r in table.where(is_finite("v")).collect()] == [[], [1.0]]
    assert table.where(~is_finite("v")).select(F.count("*")).first()[0] == 4
