"""SentencePiece BPE encoding and decoding of whole text columns.

Merging cannot join two neighbours that stand side by side in no piece, so texts
split there into words, and each distinct word is encoded once. All words are merged together in rounds on flat arrays: look up the
rank of every pair of neighbours, take each word's best pair, merge its places
from left to right, drop the merged symbols, until no pair is left.

Characters without a piece become byte pieces. A null text counts as empty; it
encodes to the begin and end tokens and decodes to an empty text.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import Lexicon, binary_array, encode, gather, slices, texts_of

SPACE_MARK = "▁"
NONE = np.iinfo(np.int64).max
# Symbols kept at each end of a long run of one symbol.
RUN = 128
codecs.register_error("each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class PairTable:
    """From two neighbouring symbols to the piece they merge into, or -1.

    A hash table of one slot per key; keys that share a slot go to the next table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables = []
        while len(keys):
            bits = max(8, int(len(keys)).bit_length() + 4)
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.tables) * 0x51ED270B)
            slot = self.slots(keys, factor, bits)
            _, first = np.unique(slot, return_index=True)
            held, to = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int64)
            held[slot[first]], to[slot[first]] = keys[first], values[first]
            self.tables.append((factor, bits, held, to))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values = keys[rest], values[rest]

    @staticmethod
    def slots(keys: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
        return (keys.view(np.uint64) * factor >> np.uint64(64 - bits)).view(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        out = np.full(len(key), -1, np.int64)
        for factor, bits, held, to in self.tables:
            slot = self.slots(key, factor, bits)
            out = np.where(held[slot] == key, to[slot], out)
        return out


class Vocabulary:
    """Lookup tables of one SentencePiece BPE model with plain normalisation."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        if sp.decode(sp.encode("ﬁ  Ⅳ ")) != "ﬁ  Ⅳ ":
            raise ValueError("only models that keep their text as it is are supported")
        n = self.size = sp.vocab_size()
        self.begin, self.end = sp.bos_id(), sp.eos_id()
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in range(n)]
        pieces = [sp.id_to_piece(i) for i in range(n)]
        ids = {piece: i for i, piece in enumerate(pieces) if not special[i]}
        self.byte_ids = np.array([sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        # Best score first; equal scores share a rank.
        self.rank = np.unique([-sp.get_score(i) for i in range(n)], return_inverse=True)[1].astype(np.int64)
        self.of_char = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        symbol = lambda text: ids.get(text, n + ord(text) if len(text) == 1 else None)
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        keys, merged = (np.array(list(x), np.int64) for x in (pairs, pairs.values()))
        self.pairs = PairTable(keys, merged)
        # A merge may open a better-ranked pair; such pieces merge one place at a time.
        self.one_by_one = np.zeros(n, bool)
        for side in (keys >> 32, keys & 0xFFFFFFFF):
            whole = side < n
            worse = self.rank[merged[whole]] <= self.rank[side[whole]]
            self.one_by_one[side[whole][worse]] = True
        # Last and first bytes of characters that stand side by side in some piece.
        self.joins = np.zeros((256, 256), bool)
        for piece in ids:
            chars = [c.encode() for c in piece.replace(SPACE_MARK, " ")]
            for left, right in zip(chars, chars[1:]):
                self.joins[left[-1], right[0]] = True
        self.lexicon = Lexicon()
        self.length = np.array([len(piece) for piece in pieces])
        self.periods: dict[int, tuple[int, int]] = {}
        text = [
            b"" if sp.is_control(i)
            else " ⁇ ".encode() if sp.is_unknown(i)
            else bytes([int(pieces[i][3:5], 16)]) if sp.is_byte(i)
            else pieces[i].replace(SPACE_MARK, " ").encode()
            for i in range(n)
        ]
        self.keeps_space = np.array([sp.is_byte(i) or sp.is_unknown(i) for i in range(n)])
        self.bytes = np.frombuffer(b"".join(text), np.uint8)
        self.byte_offsets = np.concatenate([[0], np.cumsum([len(x) for x in text])]).astype(np.int64)

    def symbols(self, chars: np.ndarray) -> np.ndarray:
        """Single-character pieces; a character without one is its code point above all ids."""
        distinct, inverse = np.unique(chars, return_inverse=True)
        return np.array([self.of_char.get(c, self.size + c) for c in distinct.tolist()], np.int64)[inverse]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words until no pair is left; ``word`` numbers each symbol's word."""
        done = []
        while len(symbols):
            into = np.append(self.pairs.find(symbols[:-1], symbols[1:]), -1)
            into[:-1][word[:-1] != word[1:]] = -1
            rank = np.where(into >= 0, self.rank[into], NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            idle = best == NONE
            done.append((symbols[idle], word[idle]))
            at = np.flatnonzero((rank == best) & ~idle)
            # Of places that overlap, every second one from the left; of careful pieces, the leftmost.
            run = np.flatnonzero(np.append(True, np.diff(at) != 1)) if len(at) else at
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            leftmost = np.append(True, word[at][1:] != word[at][:-1])[: len(at)]
            careful = self.one_by_one[into[at]]
            if careful.any():
                careful = np.isin(word[at], word[at][careful])
            at = at[leftmost | ~careful]
            symbols = symbols.copy()
            symbols[at] = into[at]
            keep = ~idle
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols, word = (np.concatenate([x[i] for x in done] or [np.zeros(0, np.int64)]) for i in (0, 1))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def period(self, symbol: int) -> tuple[int, int]:
        """The piece that a long run of ``symbol`` settles into, and its length; length 0 if there is none."""
        if symbol not in self.periods:
            pieces, _ = self.merge(np.full(2 * RUN, symbol), np.zeros(2 * RUN, np.int64))
            inner = pieces[len(pieces) // 4 : len(pieces) // 2]
            same = len(inner) > 1 and inner[0] < self.size and (inner == inner[0]).all()
            self.periods[symbol] = (int(inner[0]), int(self.length[inner[0]])) if same else (0, 0)
        return self.periods[symbol]

    def merge_runs(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`merge`, in time that does not grow with the square of a run of one symbol.

        Deep inside a long run, merging repeats one piece. So the run is shortened by a multiple of
        that piece, and the pieces left out are put back in its middle.
        """
        start = np.flatnonzero(np.append(True, (symbols[1:] != symbols[:-1]) | (word[1:] != word[:-1]))[: len(symbols)])
        size = np.diff(np.append(start, len(symbols)))
        keep, cuts = np.ones(len(symbols), bool), []
        for run in np.flatnonzero(size > 4 * RUN):
            piece, length = self.period(int(symbols[start[run]]))
            times = (int(size[run]) - 2 * RUN) // length if length else 0
            if times:
                keep[start[run] + RUN : start[run] + RUN + times * length] = False
                cuts.append((start[run] + RUN, piece, length, times))
        if not cuts:
            return self.merge(symbols, word)
        at = np.cumsum(keep)[[cut[0] for cut in cuts]]  # where each gap lies among the symbols kept
        pieces, owner = self.merge(symbols[keep], word[keep])
        ends = np.cumsum(np.where(pieces < self.size, self.length[np.minimum(pieces, self.size - 1)], 1))
        where = np.searchsorted(ends, at, "right")
        around = np.stack([pieces[where - 1], pieces[where], pieces[where + 1]])
        if (around != [cut[1] for cut in cuts]).any():  # not settled there
            return self.merge(symbols, word)
        times = np.ones(len(pieces), np.int64)
        times[where] += [cut[3] for cut in cuts]
        return np.repeat(pieces, times), np.repeat(owner, times)

    def to_ids(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece spelled out as byte pieces."""
        raw = symbols >= self.size
        if not raw.any():
            return symbols, word
        spelled = [x.encode("utf-8", "surrogatepass") for x in map(chr, (symbols[raw] - self.size).tolist())]
        length = np.ones(len(symbols), np.int64)
        length[raw] = [len(x) for x in spelled]
        ids, from_raw = np.repeat(symbols, length), np.repeat(raw, length)
        ids[from_raw] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.repeat(word, length)

    def encode_words(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, offsets of each word's ids)."""
        words = texts_of(distinct)
        chars = words.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(chars, np.uint32).astype(np.int64)
        chars[chars == 0x20] = ord(SPACE_MARK)
        word = np.repeat(np.arange(len(distinct)), np.diff(words.offsets))[(words.data & 0xC0) != 0x80]
        ids, word = self.to_ids(*self.merge_runs(self.symbols(chars), word))
        return ids, np.searchsorted(word, np.arange(len(distinct) + 1))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets of each text's ids), begin and end ids included."""
        column = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), SPACE_MARK, " ")
        empty = pc.equal(pc.binary_length(column), 0)
        nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
        texts = texts_of(pc.if_else(empty, column, pc.binary_join_element_wise(space, column, nothing)))
        n = len(column)
        first = np.ones(len(texts.data), bool)
        first[1:] = ~self.joins[texts.data[:-1], texts.data[1:]] & ((texts.data[1:] & 0xC0) != 0x80)
        first[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(first)
        codes, distinct = encode(texts.data, np.append(starts, len(texts.data)))
        flat, length = self.lexicon.ids(codes, distinct, self.encode_words)
        text = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.cumsum(np.bincount(text, length, n).astype(np.int64) + 2)
        out, inner = np.empty(len(flat) + 2 * n, np.uint32), np.ones(len(flat) + 2 * n, bool)
        bounds = np.concatenate([[0], ends]).astype(np.int64)
        for place, value in ((bounds[:-1], self.begin), (bounds[1:] - 1, self.end)):
            out[place], inner[place] = value, False
        out[inner] = flat
        return out, bounds

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ids, without the space that encoding put first."""
        data, length = gather(self.bytes, self.byte_offsets, ids.astype(np.int64))
        bounds = np.concatenate([[0], np.cumsum(length)])[offsets]
        n = len(offsets) - 1
        # The mark in front of the first piece that is not a control piece.
        real = np.flatnonzero(length > 0)
        where = np.searchsorted(real, offsets[:-1])
        leads = np.where(where < len(real), real[np.minimum(where, max(len(real) - 1, 0))], len(ids)) if len(real) else np.full(n, len(ids))
        drop = leads < offsets[1:]
        drop[drop] &= (data[bounds[:-1][drop]] == 0x20) & ~self.keeps_space[ids[leads[drop]]]
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][drop]] = False
        bounds = bounds - np.concatenate([[0], np.cumsum(drop)])
        found = binary_array(data[keep], bounds)
        try:
            return found.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "each-byte") for x in found.to_pylist()], pa.large_string())


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def encode_texts(df: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``df`` with ids, the tokens of ``text`` as little-endian unsigned 32-bit integers,
    and decoded, the text that they stand for. Other columns named so are replaced."""
    with open(model_file, "rb") as file:
        model = file.read()  # workers need not reach the driver's file
    df = df.drop("ids", "decoded")
    others = [c for c in df.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(model)
        for batch in slices(batches, text):
            ids, bounds = vocab.encode(batch[text])
            packed = binary_array(ids.astype("<u4").view(np.uint8), bounds * 4)
            decoded = vocab.decode(ids, bounds).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, packed.cast(pa.binary()), decoded], [*batch.schema.names, "ids", "decoded"]
            )

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(text, *others).schema)
    return df.select(text, *others).mapInArrow(run, f"{kinds}, ids binary, decoded string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
