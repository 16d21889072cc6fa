"""Ranked search: the best documents for every query text, by the words that they share.

A word weighs more the fewer documents hold it, and counts for less in long documents. All scores are integers, so ties
are true ties. The queries are worked through in blocks, and a block is sent to the tasks; the documents never move.

Not every document is scored. Within a batch of documents, each word of a query has a bitmap of the documents that hold it.
The bitmaps of a query's words, read across, give each document the mask of the words that it matches. No document scores
more than the greatest shares that its mask's words reach anywhere in the batch. Masks are therefore taken from the greatest such
sum down, until it falls below the last place of the ranking so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sightline.llm import words
from sightline.llm.storage import in_small_batches

BEST = 10
#: Words of queries in one block.
BLOCK_WORDS = 100_000
#: Documents scored at once while the masks of a query are gone through.
STEP = 64

#: Letters and digits of ASCII and all other characters beyond it make words.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Queries:
    """A block of queries: the known words as sorted hashes, and for each query its words' places there and how often they occur."""

    def __init__(self, texts: list[tuple[int, np.ndarray]]):
        self.ids = [name for name, _ in texts]
        self.known = np.unique(np.concatenate([hashes for _, hashes in texts]))
        counted = [np.unique(np.searchsorted(self.known, hashes), return_counts=True) for _, hashes in texts]
        self.words = [places for places, _ in counted]
        self.repeats = [counts for _, counts in counted]


class Matches:
    """The known words of a batch of texts: one entry for each text and word, in this order."""

    def __init__(self, known: np.ndarray, texts: pa.Array):
        hashes, firsts = words.word_hashes(texts, lower=True, separators=_SEPARATORS)
        self.lengths = np.diff(firsts)
        likely = np.zeros(1 << 20, dtype=bool)  # most words are ruled out by their low bits
        likely[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
        at = np.flatnonzero(likely[(hashes & np.uint64(0xFFFFF)).astype(np.int64)])
        place = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        same = known[place] == hashes[at]
        text = np.searchsorted(firsts, at[same], side="right") - 1
        self.keys, self.counts = np.unique(text * len(known) + place[same], return_counts=True)
        self.text, self.word = np.divmod(self.keys, len(known))


def _count(queries: Queries):
    """Documents that hold each known word; under -1 the documents with any word, under -2 all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.known), dtype=np.int64)
        documents = length = 0
        for batch in words.slices(batches, "text"):
            found = Matches(queries.known, batch.column("text"))
            held += np.bincount(found.word, minlength=len(held))
            documents, length = documents + int(np.count_nonzero(found.lengths)), length + int(found.lengths.sum())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([*some.tolist(), -1, -2], pa.int64()),
                                          pa.array([*held[some].tolist(), documents, length], pa.int64())], names=["word", "total"])

    return count


class Ranking:
    """The best documents of a task for each query of a block."""

    def __init__(self, queries: Queries, totals: dict[int, int]):
        self.queries, self.documents, self.length = queries, totals.get(-1, 0), totals.get(-2, 0)
        self.weights = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * totals.get(k, 0) + 1)))
                                 for k in range(len(queries.known))], dtype=np.int64)

    def rank(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.queries.ids)
        for batch in words.slices(batches, "text"):
            names = batch.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            found = Matches(self.queries.known, batch.column("text"))
            if not len(found.keys):
                continue
            size = 25 + 75 * found.lengths * self.documents // self.length
            shares = self.weights[found.word] * (1_000_000_000 * found.counts // (1000 * found.counts + 8 * size[found.text]))
            greatest = np.zeros(len(self.weights), dtype=np.int64)
            np.maximum.at(greatest, found.word, shares)
            present, row = np.unique(found.word, return_inverse=True)
            bitmaps = np.zeros((len(present), (len(names) + 7) // 8), dtype=np.uint8)
            np.bitwise_or.at(bitmaps, (row, found.text >> 3), (128 >> (found.text & 7)).astype(np.uint8))
            for k in range(len(best)):
                best[k] = self._best(k, names, found, shares, greatest, present, bitmaps, best[k])
        sizes = [len(scores) for scores, _ in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(self.queries.ids, dtype=np.int64), sizes)),
             pa.array(np.repeat(np.arange(len(best)), sizes)),
             *(pa.array(np.concatenate([pair[side] for pair in best]).astype(np.int64)) for side in (1, 0))],
            names=["item_id", "query", "doc_id", "score"])

    def _best(self, query, names, found, shares, greatest, present, bitmaps, best):
        """The best of a query once a batch's documents are added to those before."""
        places, repeats = self.queries.words[query], self.queries.repeats[query]
        held = np.isin(places, present)
        places, repeats = places[held], repeats[held]
        if not len(places):
            return best
        bits = np.unpackbits(bitmaps[np.searchsorted(present, places)], axis=1, count=len(names))
        masks = np.ascontiguousarray(np.packbits(bits, axis=0).T)
        _, example, mask = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_index=True, return_inverse=True)
        most = (greatest[places] * repeats) @ bits[:, example].astype(np.int64)
        order = np.argsort(-most[mask], kind="stable")
        ceiling = most[mask][order]
        first = 0
        while first < len(order):
            least = best[0][-1] if len(best[0]) == BEST else 1
            last = min(first + STEP, int(np.searchsorted(-ceiling, -least, side="right")))
            if last <= first:
                break
            texts = order[first:last]
            wanted = texts[:, None] * len(self.weights) + places
            at = np.minimum(np.searchsorted(found.keys, wanted), len(found.keys) - 1)
            scores = np.where(found.keys[at] == wanted, shares[at], 0) @ repeats
            scores, ids = np.concatenate([best[0], scores]), np.concatenate([best[1], names[texts]])
            top = np.lexsort((ids, -scores))[:BEST]
            top = top[scores[top] > 0]
            best, first = (scores[top], ids[top]), last
        return best


def _blocks(items: DataFrame) -> Iterator[Queries]:
    texts, size = [], 0
    for row in items.select("item_id", "text").where("text is not null and item_id is not null").distinct().toLocalIterator():
        hashes, _ = words.word_hashes(pa.array([row["text"]]), lower=True, separators=_SEPARATORS)
        if len(hashes):
            texts.append((row["item_id"], hashes))
            size += len(hashes)
        if size >= BLOCK_WORDS:
            yield Queries(texts)
            texts, size = [], 0
    if texts:
        yield Queries(texts)


def search(spark: SparkSession, documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ten best documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Words are runs of letters and digits; all characters beyond ASCII count as letters, and only A-Z are lower-cased. With N documents
    that have a word, L words in all of them and n in one, a word held by df documents and tf times by this one adds
    ``w * (10**9 * tf // (1000 * tf + 8 * m))`` for each time that it stands in the item, where
    ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and ``m = 25 + 75 * n * N // L``.

    Equal scores rank by ``doc_id``, and a score of 0 is no match. Documents without ``doc_id`` count in the totals but are
    not returned. Repeated documents each take a rank. Equal items count once; different texts under one ``item_id`` are ranked
    one by one. Null and wordless texts match nothing, and an empty table gives no rows.
    """
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    texts = in_small_batches(documents).select("doc_id", "text")
    best_first = Window.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    for queries in _blocks(items):
        totals = texts.select("text").mapInArrow(_count(queries), "word long, total long").groupBy("word").agg(F.sum("total").alias("total"))
        ranking = Ranking(queries, {row["word"]: row["total"] for row in totals.collect()})  # no more than the block's words
        found = texts.where("doc_id is not null").mapInArrow(ranking.rank, "item_id long, query long, doc_id long, score long")
        ranked = ranked.union(found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= BEST)
                              .select("item_id", "rank", "doc_id", "score"))
    return ranked


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item: see ``search``."""
    return search(spark, spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
