"""Find training passages that copy, edit or paraphrase test items.

Rare word pairs of the items are looked up in every document; where enough of them are close together, the words
around them are aligned with the item by Smith and Waterman's method, and the score of the best local alignment decides. Items of a few words
may stand in any text and are left out.

A replaced or missing word of an item costs one word, an added word half of one. A copy of an item of n words may cost n/5: up to n/5
replaced words or 2n/5 added ones. A replaced word spoils two of the item's pairs of neighbours and an added word one, so
no such copy loses more than 2n/5 pairs. Of any 2n/5 + k pairs, k are intact in it. The pairs rarest in the corpus are taken.

The items are worked through in blocks of bounded size. A block is sent to the tasks; the documents never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm import words
from sightline.llm.storage import in_small_batches

SIMILARITY = 0.8
SEED_WORDS = 2
#: Shorter items are phrases that prove nothing.
LEAST_WORDS = 8
#: Words of items in one block: about 16 MB in each task.
BLOCK_WORDS = 500_000
#: Seeds found in texts that are sorted at once, counted for each item they stand in.
MOST_HITS = 2_000_000
#: Scores of a local alignment: a word of the item that the passage keeps, and one that the passage has added. Replaced and missing words score nothing.
KEPT, ADDED = 2, -1

#: Only letters and digits of ASCII and all other characters beyond it make words: punctuation never differs.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Items:
    """A block of test items: their numbers, and their words as hashes."""

    ids: list[int]
    texts: list[np.ndarray]

    def seed_length(self, item: int) -> int:
        return min(SEED_WORDS, len(self.texts[item]))

    def seeds_needed(self, item: int) -> int:
        """Seeds that every copy holds."""
        return max(1, len(self.texts[item]) // 5)


def cost_allowed(count: int) -> int:
    """Half words that a copy of an item of ``count`` words may cost: also the most seeds it spoils, and the most words added."""
    return int(2 * (1 - SIMILARITY) * count + 1e-9)


def item_words(texts: pa.Array) -> list[np.ndarray]:
    hashes, firsts = words.word_hashes(texts, lower=True, separators=_SEPARATORS)
    return [hashes[a:b] for a, b in zip(firsts, firsts[1:])]


def _seed_hashes(items: Items, item: int) -> np.ndarray:
    length = items.seed_length(item)
    return words.window_hashes(items.texts[item], length) ^ np.uint64(length)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """The score of the part of ``passage`` most like the item (1 for a copy), and the words it spans.

    A row holds, for each end in the passage, the best score of an alignment that ends there, and where that begins. An alignment
    without score begins anew.
    """
    steps = np.arange(len(passage) + 1)
    score, begin = np.zeros(len(passage) + 1, dtype=np.int64), steps
    for word in item:
        fresh, origin = score.copy(), begin.copy()
        diagonal = score[:-1] + np.where(passage == word, KEPT, 0)
        better = diagonal >= fresh[1:]
        fresh[1:][better], origin[1:][better] = diagonal[better], begin[:-1][better]
        # Added words: the best cell to the left, and the way from there.
        lifted = fresh - ADDED * steps
        most = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == most, steps, 0))
        score = np.maximum(most + ADDED * steps, 0)
        begin = np.where(score > 0, origin[source], steps)
    end = int(score.argmax())
    return float(score[end]) / (KEPT * max(1, len(item))), int(begin[end]), end


def _count_seeds(items: Items):
    """Documents in which each n-gram of the items occurs, added up within a task."""
    wanted = {}
    for k in range(len(items.ids)):
        wanted.setdefault(items.seed_length(k), []).append(_seed_hashes(items, k))
    wanted = {length: np.unique(np.concatenate(found)) for length, found in wanted.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {length: np.zeros(len(known), dtype=np.int64) for length, known in wanted.items()}
        for batch in words.slices(batches, "text"):
            hashes, firsts = words.word_hashes(batch.column("text"), lower=True, separators=_SEPARATORS)
            for length, known in wanted.items():
                place, at = _look_up(hashes, length, known)
                owner = np.searchsorted(firsts, at, side="right")
                pairs = np.unique(owner.astype(np.int64) * len(known) + place)
                totals[length] += np.bincount(pairs % len(known), minlength=len(known))
        for length, known in wanted.items():
            some = totals[length] > 0
            yield pa.RecordBatch.from_arrays([pa.array(known[some].view(np.int64)), pa.array(totals[length][some])],
                                             names=["seed", "documents"])

    return count


def _look_up(hashes: np.ndarray, length: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the n-grams of a run of words stand among the known ones (sorted), and at which word."""
    grams = words.window_hashes(hashes, length) ^ np.uint64(length)
    if not len(grams) or not len(known):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    table = np.zeros(1 << 20, dtype=bool)  # most n-grams are ruled out by their low bits
    table[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(table[(grams & np.uint64(0xFFFFF)).astype(np.int64)])
    place = np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)
    same = known[place] == grams[at]
    return place[same], at[same]


class Search:
    """Finds the items of one block in batches of texts.

    ``seeds`` has, for each length, the n-grams to look for, with the items they stand in.
    """

    def __init__(self, items: Items, seeds: dict[int, dict[int, set[int]]]):
        self.items = items
        self.needed = np.array([items.seeds_needed(k) for k in range(len(items.ids))])
        self.reach = np.array([len(text) + cost_allowed(len(text)) for text in items.texts])
        self.tables = {}
        for length, found in seeds.items():
            known = sorted(found)
            owners = [sorted(found[gram]) for gram in known]
            self.tables[length] = (np.array(known, dtype=np.uint64), np.concatenate(owners).astype(np.int64),
                                   np.cumsum([0, *map(len, owners)]))

    def candidates(self, hashes: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and first and end word of each stretch that holds enough of the item's seeds close together."""
        for length, (known, owners, bounds) in self.tables.items():
            place, at = _look_up(hashes, length, known)
            row = np.searchsorted(firsts, at, side="right") - 1
            fits = at + length <= firsts[row + 1]
            place, at, row = place[fits], at[fits], row[fits]
            counts = bounds[place + 1] - bounds[place]
            ends = np.cumsum(counts)
            first = 0
            while first < len(at):  # whole texts, with a bounded number of seeds unless one text has more
                last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + MOST_HITS, side="right"))
                last = max(int(np.searchsorted(row, row[min(last, len(row) - 1)])) if last < len(row) else last,
                           int(np.searchsorted(row, row[first], side="right")))
                part = slice(first, last)
                yield from self._dense(row[part], at[part], place[part], counts[part], owners, bounds, firsts)
                first = last

    def _dense(self, row, at, place, counts, owners, bounds, firsts) -> Iterator[tuple[int, int, int, int]]:
        hit = np.repeat(np.arange(len(at)), counts)
        item = owners[np.arange(len(hit)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[place], counts)]
        pair = row[hit].astype(np.int64) * len(self.needed) + item
        order = np.argsort(pair, kind="stable")  # the words of a pair stay in order
        pair, word, item = pair[order], at[hit[order]], item[order]
        later = np.arange(len(pair)) + self.needed[item] - 1
        inside = np.minimum(later, len(pair) - 1)
        dense = np.flatnonzero((later < len(pair)) & (pair[inside] == pair) & (word[inside] - word < self.reach[item]))
        stretch = None
        for k in dense.tolist():
            text, wanted = divmod(int(pair[k]), len(self.needed))
            reach = int(self.reach[wanted])
            begin, end = max(int(firsts[text]), int(word[inside[k]]) - reach), min(int(firsts[text + 1]), int(word[k]) + reach)
            if stretch and stretch[:2] == (text, wanted) and begin <= stretch[3]:
                stretch = (text, wanted, stretch[2], max(end, stretch[3]))
            else:
                if stretch:
                    yield stretch
                stretch = (text, wanted, begin, end)
        if stretch:
            yield stretch

    def matches(self, texts: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """Row, item, score, and first and end word of the best passage of each text for each item it holds."""
        hashes, firsts = words.word_hashes(texts, lower=True, separators=_SEPARATORS)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for text, item, begin, end in self.candidates(hashes, firsts):
            score, a, b = align(self.items.texts[item], hashes[begin:end])
            if score >= SIMILARITY - 1e-9 and score > best.get((text, item), (0.0,))[0]:
                low = int(firsts[text])
                best[text, item] = (score, begin - low + a, begin - low + b)
        return [(text, self.items.ids[item], *found) for (text, item), found in best.items()]


def _report(search: Search):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            found = search.matches(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([f[0] for f in found], pa.int64())).cast(pa.int64()),
                 *(pa.array([f[k] for f in found], t) for k, t in ((1, pa.int64()), (2, pa.float64()), (3, pa.int64()), (4, pa.int64())))],
                names=["doc_id", "item_id", "score", "first_word", "end_word"])

    return report


def _drop(search: Search):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            clean = np.ones(batch.num_rows, dtype=bool)
            clean[[f[0] for f in search.matches(batch.column("text"))]] = False
            yield batch.filter(pa.array(clean))

    return drop


def _blocks(items: DataFrame) -> Iterator[Items]:
    block = Items([], [])
    for row in items.select("item_id", "text").where("text is not null and item_id is not null").toLocalIterator():
        hashes = item_words(pa.array([row["text"]]))[0]
        if len(hashes) >= LEAST_WORDS:
            block.ids.append(row["item_id"])
            block.texts.append(hashes)
        if sum(map(len, block.texts[-1:])) and sum(map(len, block.texts)) >= BLOCK_WORDS:
            yield block
            block = Items([], [])
    if block.ids:
        yield block


def _searches(documents: DataFrame, items: DataFrame) -> Iterator[Search]:
    """A search for each block of items, with the seeds that are rarest in ``documents``."""
    for block in _blocks(items):
        counted = (in_small_batches(documents).select("text").mapInArrow(_count_seeds(block), "seed long, documents long")
                   .groupBy("seed").agg(F.sum("documents").alias("documents")).collect())
        frequency = {row["seed"] % 2**64: row["documents"] for row in counted}  # no more than the block's n-grams
        seeds: dict[int, dict[int, set[int]]] = {}
        for k, text in enumerate(block.texts):
            grams, length = _seed_hashes(block, k).tolist(), block.seed_length(k)
            costs = np.array([frequency.get(g, 0) for g in grams])
            for start in np.argsort(costs, kind="stable")[:cost_allowed(len(text)) + block.seeds_needed(k)]:
                seeds.setdefault(length, {}).setdefault(grams[start], set()).add(k)
        yield Search(block, seeds)


def find_contamination(spark: SparkSession, documents: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, item_id, score, first_word, end_word)``: the best passage of each document for each item it holds.

    ``score`` is the share of the item's words that the passage keeps, less half a word for each word added between them; it is
    0.8 at least. Case and punctuation do not count. Items of fewer than eight words are ignored. ``first_word`` and ``end_word`` bound the passage
    among the document's words. Null or wordless texts and items match nothing; an empty table gives no rows; repeated
    rows each give theirs.
    """
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    found = spark.createDataFrame([], schema)
    for search in _searches(documents, items):
        found = found.union(documents.select("doc_id", "text").mapInArrow(_report(search), schema))
    return found


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, that hold none of the items."""
    clean = documents
    for search in _searches(documents, items):
        clean = clean.mapInArrow(_drop(search), documents.schema)
    return clean


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a training document: see ``find_contamination``."""
    return find_contamination(spark, spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
