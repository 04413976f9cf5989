"""Removes every byte that lies in a long string seen earlier in the corpus.

A string of ``LENGTH`` bytes is a window. Each window is assigned to its anchor,
the short string in it with the smallest hash, so equal windows have the same
anchor at the same place. Neighbouring windows with one anchor form a run.

1. Runs that are equal as a whole meet by hash. All but the first are repeats.
2. Different runs around one anchor may still share some of their windows. They
   are lined up at the anchor and sorted as a collection of short documents,
   column by column from the right: each round puts one symbol of every run in
   front of its suffix, which updates the collection's suffix order (the order
   of its Burrows-Wheeler transform) and the common prefixes of neighbours.
   Neighbours that share ``LENGTH`` symbols hold equal windows.
3. The spans found are cut from their documents.

Whole documents would need as many rounds as the longest has bytes; runs need
fewer than 2 * LENGTH, whatever the corpus holds.

Earlier means a smaller id, or an earlier start in the same document. A null id
sorts first, a null text is empty. Rows with equal id and text count as one
document and get the same result. Different texts with one id are told apart by a
hash of the text, in all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.text_arrays import Hashes, Texts, mix, slices, stored, texts_of, whole_groups

LENGTH = 100
ANCHOR = 24
REACH = LENGTH - ANCHOR  # bytes of a window besides its anchor
ABSENT = 256  # symbol of the columns that a run does not fill
FIRST_ID = -(2**63)
SLICE = 1 << 20

# A run's place in one number, which sorts by start: start | windows | anchor's place.
WINDOWS_AT, START_AT = 7, 14


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs_of(texts: Texts) -> tuple[np.ndarray, ...]:
    """All runs: text, start, windows, place of the anchor, hash of the anchor, hash of the run."""
    if len(texts.data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    hashes, n = Hashes(texts.data), len(texts.data) - ANCHOR + 1
    gram = hashes.of(slice(0, n), slice(ANCHOR, ANCHOR + n))
    # Half hash, half position: the smallest is the leftmost of the smallest anchors.
    half = np.uint64(32)
    anchor = (smallest(gram >> half << half | np.arange(n, dtype=np.uint64), REACH + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))[: len(anchor)]
    window = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= texts.offsets[1:][text])
    anchor, text = anchor[window], text[window]
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))[: len(window)]
    start, windows = window[first], np.diff(np.append(first, len(window)))
    content = hashes.of(start, start + windows + LENGTH - 1).view(np.int64)
    own = gram[anchor[first]].view(np.int64)
    return text[first], start - texts.offsets[text[first]], windows, anchor[first] - start, own, content


def once(rows: np.ndarray) -> np.ndarray:
    """Mask of the columns that differ from the one before: a row that occurs twice has each of its runs twice."""
    return np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))[: rows.shape[1]]


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of texts (text, id, tag). Copies within a slice are known repeats and spread by their own hash."""
    for batch in slices(batches, "text", SLICE):
        text, start, windows, place, anchor, content = runs_of(texts_of(batch["text"]))
        ids, tags = (batch[c].to_numpy(zero_copy_only=False)[text] for c in ("id", "tag"))
        run = start << START_AT | windows << WINDOWS_AT | place
        order = np.lexsort((run, tags, ids, content, anchor))
        rows = np.array([anchor, content, ids, tags, run])[:, order]
        rows = rows[:, once(rows)]
        again = np.append(False, (rows[:2, 1:] == rows[:2, :-1]).all(0))[: rows.shape[1]]
        rows[0] = np.where(again, mix((rows[2] ^ rows[4]).view(np.uint64)).view(np.int64), rows[0])
        columns = [*rows, again]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "content", "id", "tag", "run", "repeat"])


def sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats of whole runs, and the runs whose anchor has other runs too.

    Rows come sorted by anchor, content, id, tag and run. Only one row is carried from
    batch to batch, however many share an anchor.
    """
    names = ["anchor", "content", "id", "tag", "run"]
    held, sibling = None, False

    def out(rows: np.ndarray, repeat: np.ndarray) -> pa.RecordBatch:
        columns = [*map(pa.array, rows[[0, 2, 3, 4]]), pa.array(repeat)]
        return pa.RecordBatch.from_arrays(columns, ["anchor", "id", "tag", "run", "repeat"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.array([batch[c].to_numpy(zero_copy_only=False) for c in names])
        known = batch["repeat"].to_numpy(zero_copy_only=False)
        yield out(rows[:, known], np.ones(known.sum(), bool))
        rows = rows[:, ~known]
        if held is not None:
            rows = np.hstack([held, rows])
        if not rows.shape[1]:
            continue
        rows = rows[:, once(rows)]
        same_anchor = rows[0, 1:] == rows[0, :-1]
        first = np.append(True, ~same_anchor | (rows[1, 1:] != rows[1, :-1]))
        yield out(rows[:, ~first], np.ones((~first).sum(), bool))
        rows = rows[:, first]
        pair = rows[0, 1:] == rows[0, :-1]
        shared = np.append(sibling, pair) | np.append(pair, False)
        yield out(rows[:, :-1][:, shared[:-1]], np.zeros(shared[:-1].sum(), bool))
        held, sibling = rows[:, -1:], bool(shared[-1])
    if held is not None and sibling:
        yield out(held, np.zeros(1, bool))


def repeated_windows(symbols: np.ndarray, group: np.ndarray, place: np.ndarray, windows: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Mask (run, column) of the windows that a run with a smaller rank in its group has too.

    ``symbols`` holds a run per row, lined up so that all anchors start in column REACH.
    """
    n, width = symbols.shape
    order, common = np.arange(n), np.zeros(n + 1, np.int64)
    found = np.zeros((n, REACH + 1), bool)
    first = REACH - place
    for column in range(width - 1, -1, -1):
        # Put this column's symbol in front of every suffix: a stable sort by symbol within each group.
        move = np.argsort(symbols[order, column], kind="stable")
        move = move[np.argsort(group[order[move]], kind="stable")]
        order = order[move]
        symbol = symbols[order, column]
        alike = np.flatnonzero((symbol[1:] == symbol[:-1]) & (group[order][1:] == group[order][:-1])) + 1
        # Neighbours now share one symbol more than the least shared by all that stood between them.
        between = np.column_stack([move[alike - 1] + 1, move[alike] + 1]).ravel()
        fresh = np.zeros(n + 1, np.int64)
        if len(alike):
            fresh[alike] = np.minimum.reduceat(common, between)[::2] + 1
        common = fresh
        if column <= REACH:
            equal = np.flatnonzero(common[:n] < LENGTH)
            least = np.repeat(np.minimum.reduceat(rank[order], equal), np.diff(np.append(equal, n)))
            has = (column >= first[order]) & (column < first[order] + windows[order])
            found[order, column] = has & (rank[order] > least)
    return found


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans (id, tag, low, high) of repeated windows among runs (anchor, id, tag, run, data) sorted by anchor."""
    for table, bounds in whole_groups(batches, "anchor"):
        # As many whole groups at once as keep the symbols small and their numbers within 16 bits.
        low = 0
        while low < len(bounds) - 1:
            high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + 65_536, "right")) - 1)
            part = table.slice(bounds[low], bounds[high] - bounds[low])
            group = np.repeat(np.arange(high - low, dtype=np.uint16), np.diff(bounds[low : high + 1]))
            low = high
            ids, tags, run = (part[name].to_numpy() for name in ("id", "tag", "run"))
            start, windows, place = run >> START_AT, run >> WINDOWS_AT & 127, run & 127
            texts = texts_of(part["data"])
            size = np.diff(texts.offsets)
            symbols = np.full((len(run), REACH + LENGTH), ABSENT, np.uint16)
            row = np.repeat(np.arange(len(run)), size)
            symbols[row, np.arange(len(row)) - texts.offsets[row] + (REACH - place)[row]] = texts.data
            rank = np.empty(len(run), np.int64)
            rank[np.lexsort((start + place, tags, ids))] = np.arange(len(run))
            found = np.pad(repeated_windows(symbols, group, place, windows, rank), ((0, 0), (1, 1)))
            edge = np.diff(found.astype(np.int8), axis=1)
            (which, begin), (_, end) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            shift = (start + place - REACH)[which]
            columns = [ids[which], tags[which], begin + shift, end + shift + LENGTH - 1]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["id", "tag", "low", "high"])


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans: adds n_bytes, n_removed, n_spans and kept, drops text and spans."""
    for batch in slices(batches, "text"):
        texts = texts_of(batch["text"])
        counts, kept = np.zeros((3, batch.num_rows), np.int64), []
        counts[0] = np.diff(texts.offsets)
        spans = batch["spans"]
        offsets, values = spans.offsets.to_numpy(), spans.values
        low, high = values.field("low").to_numpy(), values.field("high").to_numpy()
        for i in range(batch.num_rows):
            data = texts.data[texts.offsets[i] : texts.offsets[i + 1]]
            if spans[i].is_valid and offsets[i + 1] > offsets[i]:
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, low[offsets[i] : offsets[i + 1]], 1)
                np.add.at(depth, high[offsets[i] : offsets[i + 1]], -1)
                stays = np.cumsum(depth[:-1]) == 0
                counts[1, i] = len(data) - stays.sum()
                counts[2, i] = (~stays & np.append(True, stays[:-1])).sum()
                data = data[stays]
            kept.append(data.tobytes())
        others = [c for c in batch.schema.names if c not in ("text", "spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in others), *map(pa.array, counts), pa.array(kept, pa.binary())],
            [*others, "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` with n_bytes, n_removed, n_spans and kept (binary) instead of ``text``."""
    named = docs.select(
        F.col(text).alias("text"), F.coalesce(F.col(key).cast("long"), F.lit(FIRST_ID)).alias("id"),
        F.struct(*[c for c in docs.columns if c != text]).alias("row"),
    )
    # Few ids occur again, so most tags are 0 and take no room.
    shared_ids = stored(named.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared")), "shared-ids")
    tag = F.when(F.col("shared"), F.xxhash64("text")).otherwise(0)
    named = named.join(shared_ids, "id", "left").select("text", "id", tag.alias("tag"), "row")
    runs = named.select("text", "id", "tag").mapInArrow(
        find_runs, "anchor long, content long, id long, tag long, run long, repeat boolean"
    )
    sorted_out = stored(
        runs.repartition("anchor")
        .sortWithinPartitions("anchor", "content", "id", "tag", "run")
        .mapInArrow(sort_out, "anchor long, id long, tag long, run long, repeat boolean"),
        "repeated-runs",
    )
    start, windows = F.shiftright("run", START_AT), F.shiftright("run", WINDOWS_AT).bitwiseAND(F.lit(127))
    places = sorted_out.select(
        "anchor", "id", "tag", "run", "repeat",
        start.alias("low"), (start + windows + LENGTH - 1).alias("high"),
    )
    shared = places.where(~F.col("repeat")).groupBy("id", "tag").agg(F.collect_list(F.struct("anchor", "run", "low", "high")).alias("runs"))
    piece = lambda r: F.struct(
        r["anchor"].alias("anchor"), r["run"].alias("run"),
        F.substring(F.col("data"), (r["low"] + 1).cast("int"), (r["high"] - r["low"]).cast("int")).alias("data"),
    )
    texts = named.select("id", "tag", F.col("text").cast("binary").alias("data"))
    pieces = texts.join(shared, ["id", "tag"]).select("id", "tag", F.inline(F.transform("runs", piece)))
    windows_found = (
        pieces.dropDuplicates(["anchor", "id", "tag", "run"])
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare_runs, "id long, tag long, low long, high long")
    )
    spans = (
        places.where("repeat").select("id", "tag", "low", "high").union(windows_found)
        .groupBy("id", "tag").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    )
    kind = docs.drop(text).schema
    row = f"struct<{', '.join(f'`{f.name}`: {f.dataType.simpleString()}' for f in kind)}>"
    return (
        named.join(spans, ["id", "tag"], "left").select("text", "spans", "row")
        .mapInArrow(cut, f"row {row}, n_bytes long, n_removed long, n_spans long, kept binary")
        .select("row.*", "n_bytes", "n_removed", "n_spans", "kept")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings seen earlier are removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
