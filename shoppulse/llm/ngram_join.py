"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word shingles
is at least 0.8. Links are found in a metric space:

1. Documents that link share one of their rarest shingles: a set of n keeps at
   most n - ceil(0.8 n) shingles from its partner. So documents meet in regions
   named by rare shingles. How rare a shingle is comes from a table of counts of
   fixed size, filled from the whole corpus.
2. A region compares parity sketches: a set flips one bit per shingle, so the
   Hamming distance of two sketches never exceeds the size of the sets' symmetric
   difference. Large regions are split around pivots into Voronoi cells. By the
   triangle inequality a partner of a cell's member lies in the cell or at most
   twice the allowed distance beyond its border; those documents are copied into the
   cell, and cells are split further until they are small.
3. Candidates are checked on the full sets. A first pass proposes just enough
   of them to connect each cluster, a second proposes every pair that is
   still in two components. So copies never become all pairs, and no link is lost.

A text with fewer than five words has one shingle, all its words. A text
without words, or null, has an empty set and links with nothing. Rows with equal
sets are one node. A null id never names a component unless no other id is there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.components import connected
from shoppulse.llm.text_arrays import Hashes, Texts, binary_array, mix, slices, stored, texts_of, tokens_of, whole_groups

SHINGLE = 5
# Similarity of 0.8 or more: the symmetric difference is a ninth of both sizes together, or less.
PERCENT = 80
COUNT_BITS = 18
COUNT_ROWS = 64
# Two bits for each shingle already tell most sets apart that are less than 70 % alike.
BITS_PER_SHINGLE = 2
MARK_BITS = 23
LEAF = 256
PIVOTS = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of each text's distinct shingles in order, offsets of each text's set)."""
    n = len(texts.offsets) - 1
    words = tokens_of(Texts(_LOWER[texts.data], texts.offsets))
    spelled = texts_of(words.distinct)
    word = Hashes(spelled.data).of(spelled.offsets[:-1], spelled.offsets[1:])[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    total, factor = np.zeros(len(word), np.uint64), 1
    for k in range(min(SHINGLE, len(word))):
        same = words.text[k:] == words.text[: len(word) - k]
        total[: len(word) - k] += np.where(same, word[k:], np.uint64(0)) * np.uint64(factor)
        factor = factor * int(_FACTOR) % 2**64
    size = np.bincount(words.text, minlength=n)
    place = np.arange(len(word)) - (np.cumsum(size) - size)[words.text]
    starts = (place + SHINGLE <= size[words.text]) | (place == 0)
    shingles, text = mix(total[starts]), words.text[starts]
    bounds = np.searchsorted(text, np.arange(n + 1))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        shingles[low:high].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(n + 1))


def per_set(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values of each set, modulo 2**64."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """id, n, node (hash of the whole set) and shingles of rows (text, id)."""
    for batch in slices(batches, "text"):
        shingles, offsets = shingle_sets(texts_of(batch["text"]))
        node = mix(per_set(mix(shingles ^ _FACTOR), offsets)).view(np.int64)
        packed = binary_array(shingles.view(np.uint8), offsets * 8).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(np.diff(offsets)), pa.array(node), packed],
            ["id", "n", "node", "shingles"],
        )


def unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Stored sets as numbers, end to end, and their offsets."""
    texts = texts_of(column)
    return np.frombuffer(texts.data.tobytes(), np.uint64), texts.offsets // 8


def bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COUNT_BITS) - 1)).astype(np.int64)


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of the corpus fall into each bucket: a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            total += np.bincount(bucket(unpack(batch["shingles"])[0]), minlength=len(total))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(COUNT_ROWS)), pa.array(list(total.reshape(COUNT_ROWS, -1)))], ["row", "counts"]
        )

    def add(table: pa.Table) -> pa.Table:
        total = table["counts"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(0)
        return pa.table({"row": table["row"][:1], "counts": [total]})

    schema = "row long, counts array<long>"
    rows = sets.select("shingles").mapInArrow(count, schema).groupBy("row").applyInArrow(add, schema).collect()
    table = np.zeros((COUNT_ROWS, (1 << COUNT_BITS) // COUNT_ROWS), np.int64)
    for row in rows:
        table[row["row"]] = row["counts"]
    return table.ravel()


def rare_shingles(sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """(shingle, node): of each set, those of which any linked set has at least one."""
    rank = np.empty(len(counts), np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            shingles, offsets = unpack(batch["shingles"])
            # Rank of the bucket first, then the rest of the hash: one order for the whole corpus.
            key = rank[bucket(shingles)] << np.uint64(64 - COUNT_BITS) | shingles >> np.uint64(COUNT_BITS)
            size = np.diff(offsets)
            take = np.where(size > 0, size - (PERCENT * size + 99) // 100 + 1, 0)
            kept = [
                np.partition(key[low:high], k - 1)[:k]
                for low, high, k in zip(offsets[:-1].tolist(), offsets[1:].tolist(), take.tolist(), strict=True)
                if k
            ]
            node = np.repeat(batch["node"].to_numpy(), take)
            kept = np.concatenate(kept) if kept else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64)), pa.array(node)], ["shingle", "node"])

    return sets.select("shingles", "node").mapInArrow(rows, "shingle long, node long")


def sketches(sets: DataFrame) -> DataFrame:
    """(node, n, sketch): the parity of the shingles that fall on each bit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "shingles"):
            shingles, offsets = unpack(batch["shingles"])
            shingles, out = mix(shingles), []
            for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                bits = max(64, 1 << ((high - low) * BITS_PER_SHINGLE - 1).bit_length())
                place = (shingles[low:high] & np.uint64(bits - 1)).astype(np.int64)
                out.append(np.packbits(np.bincount(place, minlength=bits) & 1 == 1).tobytes())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], pa.array(out, pa.binary())], ["node", "n", "sketch"])

    return sets.where("n > 0").select("shingles", "node", "n").mapInArrow(rows, "node long, n long, sketch binary")


class Region:
    """The members of one region: sizes and sketches, comparable across two sketch sizes."""

    def __init__(self, n: np.ndarray, sketch: list[bytes]):
        self.n = n
        self.width = np.array([len(s) for s in sketch]) // 8
        self.sketch = [np.frombuffer(s, np.uint64) for s in sketch]
        self.rows = np.zeros(len(n), np.int64)
        self.tables = {}
        for width in np.unique(self.width).tolist():
            own = np.flatnonzero(self.width == width)
            self.rows[own] = np.arange(len(own))
            self.tables[width, width] = np.stack([self.sketch[i] for i in own])

    def folded(self, width: int, to: int) -> np.ndarray:
        """Sketches of one size as sketches of a smaller one: parities of joined bits."""
        if (width, to) not in self.tables:
            table = self.tables[width, width]
            self.tables[width, to] = np.bitwise_xor.reduce(table.reshape(len(table), width // to, to), axis=1)
        return self.tables[width, to]

    def distance(self, p: int, others: np.ndarray) -> np.ndarray:
        """A lower bound of the symmetric difference between ``p`` and each of ``others``."""
        out = np.empty(len(others), np.int64)
        for width in np.unique(self.width[others]).tolist():
            at = np.flatnonzero(self.width[others] == width)
            to = min(width, int(self.width[p]))
            own = self.folded(int(self.width[p]), to)[self.rows[p]]
            out[at] = np.bitwise_count(self.folded(width, to)[self.rows[others[at]]] ^ own).sum(1)
        return np.maximum(out, np.abs(self.n[others] - self.n[p]))

    def cells(self, members: np.ndarray) -> Iterator[np.ndarray]:
        """Small sets of members, such that each possible link lies within one of them.

        Splitting stops when most members lie near every border.
        """
        if len(members) <= LEAF or len(np.unique(self.width[members])) > 1:
            # Distances between three sizes of sketches obey no triangle inequality: split by size first.
            if len(members) <= LEAF:
                yield members
                return
            widths = np.unique(self.width[members])
            for width in widths.tolist():
                own, next_up = members[self.width[members] == width], members[self.width[members] == 2 * width]
                yield from self.cells(own)
                if len(next_up) and len(own):
                    yield np.concatenate([own, next_up])
            return
        pivots = members[np.linspace(0, len(members) - 1, PIVOTS).astype(int)]
        away = np.stack([self.distance(p, members) for p in pivots])
        reach = 2 * (self.n[members] + self.n[members].max()) // 9 + 1
        inside = away - away.min(0) <= reach
        if inside.sum() > 2 * len(members):
            yield members
            return
        for cell in inside:
            if cell.any():
                yield from self.cells(members[cell]) if not cell.all() else iter([members])

    def connect(self, members: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Possible links that connect all members which a chain of possible links connects."""
        left = members
        while len(left):
            frontier, left = [int(left[0])], left[1:]
            while frontier and len(left):
                p = frontier.pop()
                near = 9 * self.distance(p, left) <= self.n[left] + self.n[p]
                if near.any():
                    yield p, left[near]
                    frontier += left[near].tolist()
                    left = left[~near]

    def across(self, members: np.ndarray, component: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """All possible links between members of two components."""
        _, inverse, size = np.unique(component[members], return_inverse=True, return_counts=True)
        main = members[inverse == size.argmax()]
        rest = members[inverse != size.argmax()]
        for i, p in enumerate(rest.tolist()):
            later = rest[i + 1 :]
            others = np.concatenate([main, later[component[later] != component[p]]])
            if len(others):
                near = 9 * self.distance(p, others) <= self.n[others] + self.n[p]
                if near.any():
                    yield p, others[near]


def propose(regions: DataFrame, every: bool) -> DataFrame:
    """Distinct possible links (x, y) within regions (low, node, n, sketch, component)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "low"):
            node, n, component = (table[c].to_numpy() for c in ("node", "n", "component"))
            sketch, found = table["sketch"].to_pylist(), []
            for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = component[low:high]
                if high - low < 2 or every and (own == own[0]).all():
                    continue
                region = Region(n[low:high], sketch[low:high])
                for members in region.cells(np.arange(high - low)):
                    pairs = region.across(members, own) if every else region.connect(members)
                    found += [(np.full(len(y), node[low + p]), node[low + y]) for p, y in pairs]
            x, y = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["x", "y"])

    return regions.repartition("low").sortWithinPartitions("low").mapInArrow(rows, "x long, y long").distinct()


def marks(nodes: DataFrame) -> np.ndarray:
    """A table of fixed size with a mark at the hash of every node."""
    place = F.shiftrightunsigned("node", 64 - MARK_BITS)
    rows = nodes.groupBy(F.shiftright(place, 15).alias("row")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")
    )
    table = np.zeros((1 << MARK_BITS - 15, 1 << 12), np.uint8)
    for row in rows.collect():  # one row for each row of the table at most
        table[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def only_marked(sets: DataFrame, table: np.ndarray) -> DataFrame:
    """(node, shingles) of the marked nodes and few others, so that a join need not move all sets."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["node"].to_numpy().view(np.uint64) >> np.uint64(64 - MARK_BITS)
            hit = table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1
            yield batch.filter(pa.array(hit == 1))

    return sets.select("node", "shingles").mapInArrow(rows, "node long, shingles binary")


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (x, y) that link, by their full sets."""
    asked = pairs.select(F.col("x").alias("node")).union(pairs.select("y")).distinct()
    full = stored(only_marked(sets, marks(asked)).join(asked, "node").dropDuplicates(["node"]), "candidate-sets")
    side = lambda name: full.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (a, a_at), (b, b_at) = unpack(batch["x_set"]), unpack(batch["y_set"])
            links = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                both = np.concatenate([a[a_at[i] : a_at[i + 1]], b[b_at[i] : b_at[i + 1]]])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                links[i] = 100 * shared >= PERCENT * (len(both) - shared)
            yield batch.select(["x", "y"]).filter(pa.array(links))

    return pairs.join(side("x"), "x").join(side("y"), "y").select("x", "y", "x_set", "y_set").mapInArrow(rows, "x long, y long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, n_shingles and component_id (the smallest ``key`` that links reach) of every row."""
    sets = stored(docs.select(F.col(text).alias("text"), F.col(key).alias("id")).mapInArrow(
        make_sets, f"id {docs.schema[key].dataType.simpleString()}, n long, node long, shingles binary"
    ), "shingle-sets")
    rare = rare_shingles(sets, shingle_counts(sets))
    # A region is named by its smallest node; regions of the same name are joined as one.
    ends = rare.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(rare.join(ends, "shingle").select("low", "node").distinct(), "regions")
    drawn = stored(sketches(sets).dropDuplicates(["node"]), "sketches")
    regions = members.join(drawn, "node").withColumn("component", F.col("node"))
    links = stored(verify(stored(propose(regions, every=False), "pairs"), sets), "links")
    joined = connected(links)
    # Regions that lie in one component by now have no more to add.
    labelled = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("low").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    more = stored(propose(labelled.join(mixed.select("low"), "low", "left_semi").join(drawn, "node"), every=True), "pairs")
    if not more.isEmpty():
        joined = connected(links.union(verify(more, sets)))
    named = sets.select("id", "n", "node").join(joined, "node", "left").select(
        "id", "n", F.when(F.col("n") > 0, F.coalesce("component", "node")).alias("component")
    )
    first = named.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(first, "component", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
