"""Uniform shuffle of a table into shards of exactly equal size.

Each part of the input must know how many of its rows go to each shard. For a
uniform shuffle those counts follow a multivariate hypergeometric law. They are
drawn by halving the list of parts again and again, each draw seeded by its
place in that tree, so any task finds the counts of its own part in a few draws
and nobody needs the whole matrix. A part permutes its rows, deals them out by
its counts, and after the exchange each shard permutes what it got.

Both permutations are keyed functions of a row's number, so no task has to hold
a shard. The input is first written to the shared folder, where each row has a
fixed number; a lost executor cannot deal its rows differently the second time.

Shard sizes differ by one row at most. Rows are told apart by their place, so
repeated rows, null texts and null keys are dealt like all others. An empty
table gives an empty result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import stored

# Row numbers within a part, as monotonically_increasing_id lays them out.
PART_BITS = 33


def hypergeometric(rng: np.random.Generator, own: int, left: int, take: int) -> int:
    """How many of ``take`` rows, drawn without return from ``own`` + ``left``, are of the first kind.

    NumPy's sampler ends at a thousand million rows. There the distribution is
    inverted instead, from the ratios of neighbouring chances. What lies outside the
    nine standard deviations looked at is less than a random number can tell apart.
    """
    total = own + left
    if total < 1_000_000_000:
        return int(rng.hypergeometric(own, left, take)) if total else 0
    mode = (take + 1) * (own + 1) // (total + 2)
    reach = 50 + int(9 * (take * (own / total) * (left / total) * ((total - take) / (total - 1))) ** 0.5)
    k = np.arange(max(0, take - left, mode - reach), min(own, take, mode + reach) + 1)
    at = k[:-1]
    steps = np.log((own - at) / (left - take + at + 1)) + np.log((take - at) / (at + 1))
    chance = np.append(0.0, np.cumsum(steps))
    below = np.cumsum(np.exp(chance - chance.max()))
    return int(k[min(np.searchsorted(below, rng.random() * below[-1], "right"), len(k) - 1)])


def draw(rng: np.random.Generator, quota: np.ndarray, take: int) -> np.ndarray:
    """How many of ``take`` rows, drawn without return, belong to each shard: a conditional draw per shard."""
    out, left = np.zeros_like(quota), int(quota.sum())
    for j, own in enumerate(map(int, quota)):
        left -= own
        out[j] = hypergeometric(rng, own, left, take)
        take -= int(out[j])
    return out


class Matrix:
    """Rows of the communication matrix, from the parts' sizes and a seed."""

    def __init__(self, sizes: list[int], n_shards: int, seed: int):
        self.before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        total = int(self.before[-1])
        self.shards = np.array([total // n_shards + (j < total % n_shards) for j in range(n_shards)], np.int64)
        self.seed = seed

    @lru_cache(maxsize=64)
    def row(self, part: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows of ``part`` for each shard, rows that earlier parts sent there)."""
        low, high = 0, len(self.before) - 1
        quota, earlier = self.shards, np.zeros_like(self.shards)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left = draw(rng, quota, int(self.before[middle] - self.before[low]))
            if part < middle:
                quota, high = left, middle
            else:
                quota, earlier, low = quota - left, earlier + left, middle
        return quota, earlier


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a keyed permutation of 0..size-1 puts each ``index``.

    A four-step Feistel network permutes the next even power of two; a value
    that falls outside the range is sent on until it is inside.
    """
    index, size, key = (np.array(x, np.uint64) for x in np.broadcast_arrays(index, size, key))
    half = np.ceil(np.log2(np.maximum(size, 2).astype(np.float64)) / 2 + 1e-9).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    todo = np.arange(len(index))
    while len(todo):
        h, m = half[todo], mask[todo]
        left, right = index[todo] >> h, index[todo] & m
        for step in range(4):
            mixed = (right + key[todo] + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & m)
        index[todo] = (left << h) | right
        todo = todo[index[todo] >= size[todo]]
    return index.astype(np.int64)


def shard(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """All rows of ``df`` with shard (int) and slot (long, gapless from 0 in its shard).

    Rows come out grouped by shard in slot order, ready to be written. Columns
    of ``df`` named shard or slot are replaced.
    """
    numbered = stored(df.drop("shard", "slot").withColumn("_row", F.monotonically_increasing_id()), "shard-input")
    part = F.shiftright("_row", PART_BITS)
    # One count for each part: as many rows as the input had tasks.
    sizes = {r["part"]: r["count"] for r in numbered.groupBy(part.alias("part")).count().collect()}
    parts = sorted(sizes)
    matrix = (parts, [sizes[p] for p in parts])

    @F.pandas_udf("shard int, slot long")
    def deal(rows: pd.Series) -> pd.DataFrame:
        names, counts = matrix
        table = _matrix(tuple(counts), n_shards, seed)
        number = rows.to_numpy(np.int64)
        place = np.searchsorted(names, number >> PART_BITS)
        shards, slots = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        for p in np.unique(place):
            mine = place == p
            own, earlier = table.row(int(p))
            rank = permute(number[mine] & ((1 << PART_BITS) - 1), counts[p], seed * 1_000_003 + int(p))
            to = np.searchsorted(np.cumsum(own), rank, "right")
            shards[mine] = to
            slots[mine] = earlier[to] + rank - (np.cumsum(own) - own)[to]
        return pd.DataFrame({"shard": shards.astype(np.int32), "slot": permute(slots, table.shards[shards], ~shards)})

    return (
        numbered.withColumn("_to", deal("_row"))
        .select("*", "_to.*")
        .drop("_row", "_to")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )


@lru_cache(maxsize=4)
def _matrix(sizes: tuple[int, ...], n_shards: int, seed: int) -> Matrix:
    return Matrix(list(sizes), n_shards, seed)


def document_shards(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return shard(spark.read.parquet(f"{data_dir}/documents.parquet"), n_shards).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
