"""Product quantisation: vectors of integers as a few bytes each, with exact codebooks.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position. Codebooks are fitted by rounds of
k-means over all vectors, in integers, so a result does not depend on how the rows
are spread.

Most parts keep their entry from one round to the next, and that is proven without
looking at the other entries. A part remembers how far the nearest other entry
was when it last compared all of them, and in which round that was. All codebooks are
kept, so the distance by which an entry has moved since then is known exactly.
It is the norm of the sum of its steps, which is never more than the sum of their norms.
Only where the part's own entry is not nearer than the old distance less that
displacement are all entries compared again.

Vectors shorter than the longest count as padded with zeros. Components beyond
2**30 / sqrt(length) count as that limit, which keeps squared distances exact in 64 bits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import binary_array, stored, stored_at
from shoppulse.llm.vectors import is_finite, matrix
from shoppulse.session import new_run_dir
from shoppulse.sinks.storage import delete_own

# Components handled at once by one task.
CELLS = 1 << 21


class Codes(NamedTuple):
    codes: np.ndarray  # (rows, parts), the entry of each part
    rounds: np.ndarray  # (rows, parts), when all entries were last compared
    bounds: np.ndarray  # (rows, parts), the distance to the nearest other entry then


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts - entries) ** 2).sum(-1)


def displacement(history: list[np.ndarray]) -> np.ndarray:
    """[round, part, entry]: how far any *other* entry has moved at most since that round."""
    moved = np.sqrt(squared(np.stack(history), history[-1]).astype(np.float64))
    out = np.zeros_like(moved)
    for entry in range(moved.shape[2]):
        others = np.delete(moved, entry, axis=2)
        out[:, :, entry] = others.max(2) if others.shape[2] else 0
    return out


def assign(parts: np.ndarray, before: Codes | None, history: list[np.ndarray]) -> tuple[Codes, np.ndarray, int]:
    """The nearest entries of ``parts`` (rows, parts, width), their squared distances, and
    how many parts were compared with all entries. Ties go to the lower entry."""
    books, now = history[-1], len(history) - 1
    n, n_parts, _ = parts.shape
    error = np.zeros((n, n_parts), np.int64)
    if before is None:
        before = Codes(np.zeros((n, n_parts), np.uint8), np.zeros((n, n_parts), np.uint8), np.full((n, n_parts), -np.inf))
    codes, rounds, bounds = (x.copy() for x in before)
    moved = displacement(history)
    scans = 0
    for p in range(n_parts):
        own = squared(parts[:, p], books[p][codes[:, p]])
        least = bounds[:, p] - moved[rounds[:, p], p, codes[:, p]]
        # Room for the rounding of square roots.
        open_ = np.flatnonzero(~(np.sqrt(own) * (1 + 1e-9) + 1e-9 * np.abs(bounds[:, p]) < least))
        scans += len(open_)
        distance = np.stack([squared(parts[open_, p], entry) for entry in books[p]], 1)
        nearest = distance.argmin(1)
        at = np.arange(len(open_)), nearest
        own[open_] = distance[at]
        distance[at] = np.iinfo(np.int64).max
        codes[open_, p], rounds[open_, p] = nearest, now
        bounds[open_, p] = np.sqrt(distance.min(1))
        error[:, p] = own
    return Codes(codes, rounds, bounds), error, scans


def packed(values: np.ndarray) -> pa.Array:
    """Each row's bytes as one binary value."""
    size = values.shape[1] * values.itemsize
    flat = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    return binary_array(flat, np.arange(len(values) + 1) * size).cast(pa.binary())


def unpacked(column: pa.Array, kind: type, n_parts: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), n_parts)


class Quantiser(NamedTuple):
    """What tasks need to cut vectors and to read and write their state."""

    parts: int
    width: int  # of one part

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        whole = self.parts * self.width
        limit = 2**30 // max(1, math.isqrt(max(whole - 1, 0)) + 1)
        step = max(1, CELLS // max(1, whole))
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                piece = batch.slice(low, step)
                rows = np.clip(matrix(piece["vector"], whole, np.int64), -limit, limit)
                yield piece, rows.reshape(len(rows), self.parts, self.width)

    def state(self, batch: pa.RecordBatch) -> Codes | None:
        if "codes" not in batch.schema.names:
            return None
        kinds = {"codes": np.uint8, "rounds": np.uint8, "bounds": np.float64}
        return Codes(*[unpacked(batch[name], kind, self.parts) for name, kind in kinds.items()])


def assigned(table: DataFrame, quantiser: Quantiser, history: list[np.ndarray], last: bool) -> DataFrame:
    """Rows with the entries of their parts; the ``last`` time with errors in place of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in quantiser.batches(batches):
            found, error, _ = assign(parts, quantiser.state(batch), history)
            columns = {"row": batch["row"], "codes": packed(found.codes)}
            if last:
                columns["error"] = pa.array(error.sum(1))
            else:
                columns |= {"vector": batch["vector"], "rounds": packed(found.rounds), "bounds": packed(found.bounds)}
            yield pa.RecordBatch.from_pydict(columns)

    kept = table.select("row").schema.add("codes", "binary")
    if last:
        return table.mapInArrow(run, kept.add("error", "long"))
    return table.mapInArrow(run, kept.add(table.schema["vector"]).add("rounds", "binary").add("bounds", "binary"))


def means(table: DataFrame, quantiser: Quantiser, books: np.ndarray) -> np.ndarray:
    """Each entry as the mean of its parts, rounded down; entries without parts stay.

    Tasks add up their own rows first, so what is shuffled and collected has the size of
    the codebooks.
    """
    n_parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_parts, entries, width + 1), np.int64)
        for batch, parts in quantiser.batches(batches):
            codes = quantiser.state(batch).codes
            for p in range(n_parts):
                order = np.argsort(codes[:, p], kind="stable")
                used, first, n = np.unique(codes[order, p], return_index=True, return_counts=True)
                total[p, used, :width] += np.add.reduceat(parts[order, p], first, axis=0)
                total[p, used, width] += n
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.reshape(-1)})

    rows = table.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros(n_parts * entries * (width + 1), np.int64)
    for place, value in rows:
        total[place] = value
    total = total.reshape(n_parts, entries, width + 1)
    n = total[:, :, width:]
    return np.where(n > 0, total[:, :, :width] // np.maximum(n, 1), books)


def first_vectors(rows: DataFrame, key: str, n: int) -> list:
    """The vectors of the ``n`` smallest keys; of rows with the same key, the smallest vector."""
    keys, vectors = [], []
    order = F.col(f"row.{key}")
    rows = rows.where(order.isNotNull()).select(order.alias("k"), "vector")
    while len(keys) < n:
        rest = rows.where(F.col("k") > keys[-1]) if keys else rows
        found = rest.orderBy("k", "vector").limit(n).collect()
        if not found:
            break
        for k, vector in found:
            if len(keys) < n and (not keys or k != keys[-1]):
                keys.append(k)
                vectors.append(vector)
    return vectors


def product_codes(
    vectors: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """Coded rows and the codebooks (part, entry, component) that they refer to.

    ``vectors`` holds a column of integer arrays, none null. Codebooks start from the vectors
    with the smallest keys (at most 256 entries, 255 rounds). The result has all
    other columns in the struct ``row``, one byte a part in ``codes``, and the squared distance
    between vector and entries in ``error``. Rows without a key are coded too. Equal rows
    stay apart. An empty table gives no rows and codebooks without entries.
    """
    spark = vectors.sparkSession
    others = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector]).alias("row")
    table = vectors.select(others, F.col(vector).alias("vector"))
    longest = table.agg(F.max(F.size("vector"))).first()[0] or 0
    quantiser = Quantiser(parts, -(-longest // parts))
    first = first_vectors(table, key, entries)
    if not first:  # no key to start from
        first = [row[0] for row in table.select("vector").orderBy("vector").limit(1).collect()]
    batch = pa.RecordBatch.from_pydict({"vector": pa.array(first, pa.list_(pa.int64()))})
    start = [piece.transpose(1, 0, 2) for _, piece in quantiser.batches([batch])]
    history = [np.concatenate(start, 1) if start else np.zeros((parts, 0, quantiser.width), np.int64)]
    before = None  # the folder of the last round, which the next one replaces
    for _ in range(rounds if first else 0):
        folder = new_run_dir(spark, "vector-codes")
        table = stored_at(assigned(table, quantiser, history, last=False), folder)
        if before:
            delete_own(spark, before)
        before = folder
        history.append(means(table, quantiser, history[-1]))
    coded = stored(assigned(table, quantiser, history, last=True), "vector-codes")
    if before:
        delete_own(spark, before)
    return coded, history[-1]


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of all embeddings, on components scaled to integers, with their errors.

    ``label_error`` adds up the errors of a label; it is null where that exceeds a long.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 4096).cast("long"))
    vectors = (
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
        .where(is_finite("embedding"))
        .select("vec_id", "label", scaled.alias("vector"))
    )
    coded, books = product_codes(vectors, "vec_id", "vector")
    rows = coded.select("row.vec_id", "row.label", F.lower(F.hex("codes")).alias("code"), "error")
    labels = stored(rows.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return (
        rows.join(labels.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")))
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
    )
