"""Whole columns of text as flat numpy arrays.

A column is one run of UTF-8 bytes plus the offsets of its texts. Words, lines
and other tokens are then found for all texts at once, and each distinct token
gets a code, so later work runs on small integers. Separators are ASCII bytes,
which never occur inside a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoppulse.session import new_run_dir
from shoppulse.sinks.storage import delete_own

WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
LINE_BREAK = np.arange(256) == 0x0A
# Text handled at once by one task, which bounds the memory of the arrays.
SLICE_BYTES = 1 << 20
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_RANDOM = np.random.default_rng(20_240_607)
_VALUE = _RANDOM.integers(0, 2**64, 256, np.uint64)
_FACTOR = int(_RANDOM.integers(0, 2**63)) * 2 + 1


class Texts(NamedTuple):
    data: np.ndarray  # uint8, all texts end to end
    offsets: np.ndarray  # int64, one more than there are texts


class Tokens(NamedTuple):
    codes: np.ndarray  # int64, the same code for equal tokens
    text: np.ndarray  # int64, the text that each token lies in
    starts: np.ndarray  # int64, the token's first byte in Texts.data
    distinct: pa.Array  # large_binary, the token of each code


def texts_of(column: pa.Array) -> Texts:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """The runs of ``data`` between ``offsets`` as a binary (or other) column."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind or pa.large_binary(), len(offsets) - 1, buffers)


def encode(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A code for each run of ``data`` between ``offsets``, and the distinct runs."""
    coded = binary_array(data, offsets).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def tokens_of(texts: Texts, separator: np.ndarray = WHITE_SPACE) -> Tokens:
    """Maximal runs of bytes that are not in ``separator``, none across two texts."""
    inside = ~separator[texts.data]
    first = np.ones(len(inside), bool)
    first[1:] = ~inside[:-1]
    first[texts.offsets[:-1][texts.offsets[:-1] < len(first)]] = True
    first &= inside
    starts = np.flatnonzero(first)
    packed = texts.data[inside]
    codes, distinct = encode(packed, np.append(np.flatnonzero(first[inside]), len(packed)))
    return Tokens(codes, np.searchsorted(texts.offsets, starts, "right") - 1, starts, distinct)


def count(text: np.ndarray, n: int, mask: np.ndarray | None = None) -> np.ndarray:
    """How many of the items (those in ``mask``) lie in each of ``n`` texts."""
    return np.bincount(text if mask is None else text[mask], minlength=n).astype(np.int64)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``most`` bytes in each.

    A text longer than that comes alone; texts are never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        low = 0
        while low < batch.num_rows:
            before = size[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(size, before + most, "right")))
            yield batch.slice(low, high - low)
            low = high


_TABLES: list[str] = []  # folders that this process wrote and has not removed


def free_tables(needed: DataFrame) -> None:
    """Remove the tables that earlier operators of this process left behind.

    Call it only when all their results are written. What ``needed`` reads stays.
    """
    files = needed.inputFiles()
    spark, kept = needed.sparkSession, []
    for path in _TABLES:
        if any(path in file for file in files):
            kept.append(path)
        else:
            delete_own(spark, path)
    _TABLES[:] = kept


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    It is computed once, and survives the loss of any executor. The shuffle files
    that went into it are freed at once, so a chain of tables needs no more disk
    than its largest step.
    """
    path = new_run_dir(df.sparkSession, name)
    _TABLES.append(path)
    return stored_at(df, path, partition_by)


def stored_at(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Like :func:`stored`, in a folder that the caller names and may remove."""
    spark = df.sparkSession
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        writer.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def gather(flat: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``flat`` that ``codes`` name, end to end, and their lengths."""
    length = np.diff(offsets)[codes]
    ends = np.cumsum(length)
    return flat[np.repeat(offsets[codes] - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)], length


class Lexicon:
    """Remembers the token ids of the byte strings a worker has met.

    Text repeats its words, so most of a new slice is known already. When
    ``most`` strings are held, the next slice starts afresh.
    """

    def __init__(self, most: int = 2_000_000):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.known = pa.array([], pa.large_binary())
        self.flat, self.offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids(self, codes: np.ndarray, distinct: pa.Array, look_up) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings that ``codes`` name, end to end, and how many each has.

        ``look_up`` turns an array of new strings into (ids, offsets).
        """
        if len(self.known) > self.most:
            self.clear()
        place = pc.index_in(distinct, value_set=self.known)
        new = distinct.filter(place.is_null())
        if len(new):
            flat, offsets = look_up(new)
            self.flat = np.concatenate([self.flat, flat.astype(np.uint32)])
            self.offsets = np.concatenate([self.offsets, offsets[1:] + self.offsets[-1]])
            first = len(self.known)
            self.known = pa.concat_arrays([self.known, new])
            place = place.to_numpy(zero_copy_only=False)
            missing = np.isnan(place) if place.dtype.kind == "f" else np.zeros(len(place), bool)
            place = np.where(missing, 0, place).astype(np.int64)
            place[missing] = first + np.arange(len(new))
        else:
            place = place.to_numpy(zero_copy_only=False).astype(np.int64)
        return gather(self.flat, self.offsets, place[codes])


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, and the bounds of each group's rows.

    The batches must come sorted by ``keys`` (columns without nulls). Only the last
    group of a batch waits for the next one.
    """
    waiting: list[pa.RecordBatch] = []
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for key in keys:
            column = batch[key].to_numpy(zero_copy_only=False)
            changes |= column[1:] != column[:-1]
        last = int(np.flatnonzero(changes)[-1]) + 1 if changes.any() else 0
        start = tuple(batch[key][0].as_py() for key in keys)
        if rest is not None and start != rest:
            yield _grouped(waiting, keys)
            waiting = []
        if last:
            yield _grouped([*waiting, batch.slice(0, last)], keys)
            waiting = []
        waiting.append(batch.slice(last))
        rest = tuple(batch[key][last].as_py() for key in keys)
    if waiting:
        yield _grouped(waiting, keys)


def _grouped(batches: list[pa.RecordBatch], keys: tuple[str, ...]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    changes = np.zeros(table.num_rows, bool)
    changes[0] = True
    for key in keys:
        column = table[key].to_numpy()
        changes[1:] |= column[1:] != column[:-1]
    return table, np.append(np.flatnonzero(changes), table.num_rows)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the factor and of its inverse, modulo 2**64."""
    return tuple(
        np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << bits) - 1, x, np.uint64)]))
        for x in (_FACTOR, pow(_FACTOR, -1, 2**64))
    )


class Hashes:
    """Hashes of any substrings of one run of bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data).bit_length() + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * up[: len(data)])])

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start])
