"""Packing of tokenized documents into training sequences with little padding.

A document of n tokens fills whole sequences first. What is left over is cut into
pieces of a quarter sequence at most: uncut leftovers of half a sequence and more
would leave a quarter of all windows empty. The pieces are packed in groups by
Karmarkar-Karp differencing:
every group starts as partial partitions of k windows, and the two with the
largest imbalance are merged again and again, fullest window on emptiest, so
the windows end up near-equal. If one exceeds the capacity, the group is dealt
anew over one window more.

Each task packs its own documents as they stream by, so no token is shuffled
and memory is bounded by a group. Text is null or empty: the document is its end
token alone. Copies of a document are packed like any other rows.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import WHITE_SPACE, Lexicon, Texts, encode, slices, texts_of

SEQUENCE = 2048
END = 1
# Leftover pieces packed together: more of them balance better and take more memory.
GROUP = 2048

# The tokenizer first splits a text into runs of letters, digits or marks, each with
# the space before it, and joins nothing across them. A text is cut where such a
# run surely starts: at the last white space before a character that is none, and
# where ASCII letters meet ASCII marks. An apostrophe may belong to the letters
# after it. Bytes that may start white space outside ASCII are left out.
_BYTE = np.arange(256)
_SOLID = (_BYTE > 0x20) & ~np.isin(_BYTE, [0x7F, 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = ((_BYTE | 0x20) >= ord("a")) & ((_BYTE | 0x20) <= ord("z"))
_MARK = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~_LETTER & ~((_BYTE >= ord("0")) & (_BYTE <= ord("9")))
# Special tokens are written with these; a cut could part them.
_MARK &= ~np.isin(_BYTE, list(b"<|>"))
_KIND = np.select([WHITE_SPACE, _MARK & (_BYTE != ord("'")), _BYTE == ord("'"), _LETTER, _SOLID], [1, 2, 3, 4, 5], 0)
_CUT_BEFORE_NEXT = np.zeros((6, 6), bool)
_CUT_BEFORE_NEXT[2, 4] = _CUT_BEFORE_NEXT[4, 2] = _CUT_BEFORE_NEXT[4, 3] = True


def segments_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the segments, and the text that each lies in."""
    filled = np.diff(texts.offsets) > 0
    kind = _KIND[texts.data]
    first = np.zeros(len(kind), bool)
    first[:-1] = (kind[:-1] == 1) & (kind[1:] > 1)
    # White space that ends a text is not followed by the next text's characters.
    first[texts.offsets[1:][filled] - 1] = False
    first[1:] |= _CUT_BEFORE_NEXT[kind[:-1], kind[1:]]
    first[texts.offsets[:-1][filled]] = True
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(texts.offsets, starts, "right") - 1


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by multiway differencing.

    Items in order of size are cut into runs of ``windows`` items; each run is a
    partial partition with one item in each window.
    """
    order = np.argsort(-sizes, kind="stable")
    heap = []
    for i in range(0, len(order), windows):
        items = order[i : i + windows]
        sums = np.zeros(windows, np.int64)
        sums[: len(items)] = sizes[items]
        sets = np.full((windows, 1), -1)
        sets[: len(items), 0] = items
        heapq.heappush(heap, (int(sums.min() - sums.max()), i, sums, sets))
    while len(heap) > 1:
        _, _, a, a_sets = heapq.heappop(heap)
        _, i, b, b_sets = heapq.heappop(heap)
        down, up = np.argsort(-a, kind="stable"), np.argsort(b, kind="stable")
        sums = a[down] + b[up]
        heapq.heappush(heap, (int(sums.min() - sums.max()), i, sums, np.hstack([a_sets[down], b_sets[up]])))
    window, at = np.empty(len(sizes), np.int64), heap[0][3]
    rows, columns = np.nonzero(at >= 0)
    window[at[rows, columns]] = rows
    return window


def pack(sizes: np.ndarray, capacity: int = SEQUENCE) -> np.ndarray:
    """The window of each item; no window holds more than ``capacity``."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = balance(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            return window
        windows += 1


class Encoder:
    """Token ids of whole texts; each distinct segment is encoded once by the library."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self.tokenizer = Tokenizer.from_str(model)
        self.lexicon = Lexicon()

    def encode_segments(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments = distinct.cast(pa.large_string()).to_pylist()
        found = [x.ids for x in self.tokenizer.encode_batch_fast(segments, add_special_tokens=False)]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
        return np.fromiter(chain.from_iterable(found), np.uint32, int(offsets[-1])), offsets

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts with their end tokens, tokens of each text)."""
        starts, text = segments_of(texts)
        codes, distinct = encode(texts.data, np.append(starts, len(texts.data)))
        flat, length = self.lexicon.ids(codes, distinct, self.encode_segments)
        tokens = np.bincount(text, length, len(texts.offsets) - 1).astype(np.int64)
        return np.insert(flat, np.cumsum(tokens), END), tokens + 1


@lru_cache(maxsize=2)
def encoder(model: str) -> Encoder:
    return Encoder(model)


def packed_tokens(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: ``key``, start, length, doc_tokens, sequence_id, offset, ids.

    ids holds the piece's tokens as little-endian unsigned 32-bit integers.
    Equal sequence_id: one sequence; offset: the piece's place in it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()  # workers need not reach the driver's file

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoder(model).encode
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def rows(pieces: list[tuple], sequence: np.ndarray, offset: np.ndarray) -> pa.RecordBatch:
            keys, start, ids, total = zip(*pieces, strict=True)
            length = pa.array([len(x) // 4 for x in ids], pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, kind), pa.array(start, pa.int64()), length, pa.array(total, pa.int64())]
                + [pa.array(sequence, pa.int64()), pa.array(offset, pa.int64()), pa.array(ids, pa.binary())],
                [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        def packed(pieces: list[tuple]) -> pa.RecordBatch:
            nonlocal next_id
            sizes = np.array([len(x[2]) // 4 for x in pieces], np.int64)
            window = pack(sizes)
            order = np.argsort(window, kind="stable")
            before = np.cumsum(sizes[order]) - sizes[order]
            first = np.searchsorted(window[order], window[order])
            sequence = next_id + window[order]
            next_id += int(window.max()) + 1
            return rows([pieces[i] for i in order], sequence, before - before[first])

        for batch in slices(batches, text):
            kind = batch[key].type
            ids, tokens = tokens_of(texts_of(batch[text]))
            data, whole, end = ids.astype("<u4").tobytes(), [], 0
            for name, total in zip(batch[key].to_pylist(), tokens.tolist(), strict=True):
                full = total - total % SEQUENCE
                for start in [*range(0, full, SEQUENCE), *range(full, total, SEQUENCE // 4)]:
                    stop = start + SEQUENCE if start < full else min(total, start + SEQUENCE // 4)
                    piece = (name, start, data[4 * (end + start) : 4 * (end + stop)], total)
                    (whole if start < full else waiting).append(piece)
                end += total
            if whole:
                yield rows(whole, next_id + np.arange(len(whole)), np.zeros(len(whole), np.int64))
                next_id += len(whole)
            while len(waiting) >= GROUP:
                yield packed(waiting[:GROUP])
                del waiting[:GROUP]
        if waiting:
            yield packed(waiting)

    return docs.select(F.col(text).alias(text), key).mapInArrow(
        sequences,
        f"`{key}` {docs.schema[key].dataType.simpleString()}, start bigint, length bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint, ids binary",
    )


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its tokens."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return packed_tokens(docs, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
