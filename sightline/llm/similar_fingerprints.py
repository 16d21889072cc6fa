"""Near-duplicate documents by SimHash: fingerprints of 64 bits that differ in few bits are linked.

The fingerprints are joined with each other as a binary trie: pairs of nodes are gone through together from the first bit
on. A pair keeps count of the bits in which its two nodes differ, and is dropped as soon as they are too many.

To spread this over tasks, the 64 bits are cut into parts. Fingerprints that differ in at most four bits agree in all parts but four,
so for each choice of the other parts, those that agree in them meet in a *cell*, and a trie is built for each cell. The more fingerprints
there are, the more parts are cut, and the same holds for cells that are still crowded. With 16 parts no cell can hold more than 65,536.

Links are given out only as far as they join groups, so a large group of alike documents never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm import words
from sightline.llm.components import connected_components
from sightline.llm.storage import in_small_batches, store

SHINGLE_WORDS = 4
MOST_DIFFERING = 4
HASH_SEED = 42
#: A cell with more fingerprints is cut into more parts.
CROWDED = 500_000
#: The parts to cut, and up to how many fingerprints: about a thousand share a cell by chance then.
PARTS = {5: 8_000_000, 6: 2_000_000_000, 8: 4_000_000_000_000}
MOST_PARTS = 16
#: Node pairs with fewer pairs of fingerprints are compared one by one.
FEW = 64
#: Node pairs that are gone through at once.
FRONT = 500_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOW_BITS = np.uint64(0x0101010101010101)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of every text, and for each text the index of its first shingle (one more for the end)."""
    content, bounds = words.text_bytes(texts)
    starts, ends, firsts = words.word_ranges(content, bounds)
    solid = ~words.SPACES[content]
    kept = solid.copy()
    kept[1:] |= solid[:-1]  # one separator after each word
    spaced = np.where(solid, _LOWER[content], 0x20).astype(np.uint8)[kept]
    place = np.concatenate([[0], np.cumsum(kept)])
    starts, ends = place[starts], place[ends]
    # Texts that follow each other without a separator share no shingle, so nothing stands between their words.
    counts = np.diff(firsts)
    shingles = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    edges = np.concatenate([[0], np.cumsum(shingles)])
    first = np.repeat(firsts[:-1] - edges[:-1], shingles) + np.arange(edges[-1])
    last = first + np.repeat(np.minimum(counts, SHINGLE_WORDS), shingles) - 1
    view, digest = memoryview(spaced.tobytes()), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], HASH_SEED) for a, b in zip(starts[first].tolist(), ends[last].tolist())), np.uint64, len(first))
    return hashes, edges


def fingerprints(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A bit is 1 if more than half of a text's hashes have it; a text without any gets 0."""
    found = np.zeros(len(edges) - 1, dtype=np.uint64)
    some = np.flatnonzero(np.diff(edges))
    if not len(some):
        return found
    sizes = np.diff(edges)[some]
    blocks = -(-sizes // 255)  # a byte counts that far
    of_text = np.cumsum(blocks) - blocks
    starts = np.repeat(edges[some], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(of_text, blocks))
    ones = np.zeros((len(some), 64), dtype=np.int64)
    for bit in range(8):
        counted = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, starts)
        ones[:, bit::8] = np.add.reduceat(counted.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), of_text, axis=0)
    bits = (2 * ones > sizes[:, None]).astype(np.uint8)
    found[some] = np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
    return found


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text", 2 << 20):
        found = fingerprints(*shingle_hashes(batch.column("text")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(found.view(np.int64))], names=["doc_id", "bits"])


class Groups:
    """Groups of numbered members that grow together as links come in."""

    def __init__(self, size: int):
        self.least = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the groups of each pair; returns pairs that are enough to join the same groups."""
        kept_left, kept_right = [], []
        while True:
            a, b = self.least[left], self.least[right]
            apart = np.flatnonzero(a != b)
            if not len(apart):
                return np.concatenate([*kept_left, left[:0]]), np.concatenate([*kept_right, right[:0]])
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            high, chosen = np.unique(np.maximum(a, b), return_index=True)  # each group goes under one below it
            kept_left.append(left[chosen])
            kept_right.append(right[chosen])
            self.least[high] = np.minimum(a, b)[chosen]
            while (self.least[self.least] != self.least).any():
                self.least = self.least[self.least]


def trie_links(cells: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that join all rows of a cell that are linked, directly or over others.

    Rows are in order of their cell and, within it, of their bits, so every node of a cell's trie is a range of rows.
    """
    groups, size = Groups(len(bits)), len(bits)
    edges = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1], [True]]))
    found = []
    near = np.flatnonzero((cells[1:] == cells[:-1]) & (np.bitwise_count(bits[1:] ^ bits[:-1]) <= MOST_DIFFERING))
    found.append(groups.link(near, near + 1))  # neighbours first: what is joined already needs no comparison
    low, high = edges[:-1], edges[1:]
    fronts = [(63, np.stack([low, high, low, high, np.zeros(len(low), dtype=np.int64)]))]
    while fronts:
        level, front = fronts.pop()
        if front.shape[1] > FRONT:
            fronts += [(level, front[:, :FRONT]), (level, front[:, FRONT:])]
            continue
        changes = np.concatenate([[0], np.cumsum(groups.least[1:] != groups.least[:-1])])
        a, a_end, b, b_end, _ = front
        joined = ((changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (groups.least[a] == groups.least[b]))
        front = front[:, ~joined]
        few = (front[1] - front[0]) * (front[3] - front[2]) <= FEW
        if few.any():
            found.append(groups.link(*_compare(front[:, few], bits)))
            front = front[:, ~few]
        if not front.shape[1]:
            continue
        ones = np.concatenate([[0], np.cumsum((bits >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        a, a_end, b, b_end, differing = front
        a_middle, b_middle = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        apart = a != b  # a node with itself has one mixed pair of halves, not two
        front = np.concatenate([
            np.stack([a, a_middle, b, b_middle, differing]), np.stack([a_middle, a_end, b_middle, b_end, differing]),
            np.stack([a, a_middle, b_middle, b_end, differing + 1]),
            np.stack([a_middle, a_end, b, b_middle, differing + 1])[:, apart]], axis=1)
        front = front[:, (front[0] < front[1]) & (front[2] < front[3]) & (front[4] <= MOST_DIFFERING)]
        if front.shape[1]:
            fronts.append((level - 1, front))
    left, right = (np.concatenate([pair[side] for pair in found]) for side in (0, 1))
    return left, right


def _compare(front: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a, a_end, b, b_end, _ = front
    width = b_end - b
    counts = (a_end - a) * width
    pair = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
    left, right = a[pair] + at // width[pair], b[pair] + at % width[pair]
    near = np.bitwise_count(bits[left] ^ bits[right]) <= MOST_DIFFERING
    return left[near], right[near]


def _link_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the last cell of a batch waits for the next one."""
    waiting = [np.zeros((3, 0), dtype=np.int64)]

    def links(rows: np.ndarray) -> pa.RecordBatch:
        changes = np.concatenate([[0], np.cumsum((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))])[:rows.shape[1]]
        left, right = trie_links(changes, rows[2].view(np.uint64)) if rows.shape[1] else (np.zeros(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(rows[2][left]), pa.array(rows[2][right])], names=["left", "right"])

    for batch in batches:
        rows = np.stack([column.to_numpy() for column in batch.columns]).astype(np.int64)
        waiting.append(rows)
        if not rows.shape[1] or sum(x.shape[1] for x in waiting) < CROWDED // 2:
            continue
        rows = np.concatenate(waiting, axis=1)
        same = (rows[:2] == rows[:2, -1:]).all(axis=0)
        last = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
        waiting = [np.ascontiguousarray(rows[:, last:])]
        if last:
            yield links(np.ascontiguousarray(rows[:, :last]))
    yield links(np.ascontiguousarray(np.concatenate(waiting, axis=1)))


def _masks(parts: int) -> list[int]:
    """The bits of all parts but four, for each choice of the four, as signed numbers."""
    edges = [64 * k // parts for k in range(parts + 1)]
    ranges = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(ranges, parts - MOST_DIFFERING)]
    return [mask - 2 ** 64 if mask >> 63 else mask for mask in masks]


def _links(spark: SparkSession, distinct: DataFrame, parts: int) -> DataFrame:
    """Links that join all alike fingerprints of ``distinct`` (``bits``)."""
    cells = (distinct.select("bits", F.posexplode(F.lit(_masks(parts))).alias("choice", "mask"))
             .select("choice", F.col("bits").bitwiseAND(F.col("mask")).alias("shared"), "bits"))
    finer = None
    if parts < MOST_PARTS:
        crowded = store(spark, cells.groupBy("choice", "shared").count().where(F.col("count") > CROWDED), "simhash-crowded")
        if not crowded.isEmpty():
            members = store(spark, cells.join(crowded, ["choice", "shared"], "left_semi").select("bits").distinct(), "simhash-members")
            finer = _links(spark, members, min(2 * parts, MOST_PARTS))
            cells = cells.join(crowded, ["choice", "shared"], "left_anti")
    found = (cells.select(F.col("choice").cast("long"), "shared", "bits").repartition("choice", "shared")
             .sortWithinPartitions("choice", "shared", F.col("bits") < 0, "bits")  # as unsigned numbers
             .mapInArrow(_link_cells, "left long, right long"))
    return found if finer is None else found.union(finer)


def group_similar(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a shingle is four words joined by
    spaces, or the whole text if it has fewer. Fingerprints (16 hexadecimal digits) that differ in at most four bits are linked, and
    ``component_id`` is the least doc_id that can be reached. Null and blank texts have the fingerprint zero and are linked like any other. Repeated rows each
    get theirs, rows without doc_id take part but never name a component, and other columns are ignored.
    """
    signed = in_small_batches(documents).select("doc_id", "text").mapInArrow(_sign, "doc_id long, bits long")
    signed = store(spark, signed, "simhash-signed")
    distinct = store(spark, signed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    size = distinct.count()
    parts = next((parts for parts, most in PARTS.items() if size <= most), MOST_PARTS)
    roots = connected_components(spark, _links(spark, distinct.select("bits"), parts))
    placed = store(spark, distinct.join(roots, distinct["bits"] == roots["node"], "left")
                   .select("bits", "first_id", F.coalesce("root", "bits").alias("root")), "simhash-placed")
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store(spark, placed.join(least, "root").select("bits", "component_id"), "simhash-named")
    return signed.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and group of similar documents: see ``group_similar``."""
    return group_similar(spark, spark.read.parquet(f"{folder}/documents.parquet"))
