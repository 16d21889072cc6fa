"""Group the spelling variants of a corpus's words: which words are one letter apart, and which of them is the usual form.

Words with one letter put in, taken out or replaced have letter counts whose squared distance is at most two. Products of
matrices of letter counts (Gram matrices) give these distances for whole blocks of words at once; only the pairs that remain are
compared letter by letter.

Blocks stay small however many words there are. One change touches the counts of two letters at most. So of three sets of letters, one at
least is counted alike in both words. Words meet in a *cell* if they agree in one set's counts and their lengths are equal or adjacent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm import words
from sightline.llm.storage import in_small_batches, store

LEAST_LENGTH = 6
LEAST_COUNT = 5
#: The usual form occurs at least so many times as often as its variant.
FORM_RATIO = 5
#: Words of a cell in one block; a larger cell is cut into blocks that are compared with each other in many tasks.
BLOCK = 20_000
#: Rows of a Gram matrix, and entries of one that are held at once.
ROWS, ENTRIES = 256, 8_000_000
#: Letters that are compared at once.
LETTERS = 4_000_000

FIRST_ACCENTED = 0xC0
ALPHABET = 26 + 64
#: Frequent letters are spread over the three sets.
SETS = [np.arange(k, ALPHABET, 3) for k in range(3)]

_ASCII_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_ACCENT = 0xC3  # begins U+00C0 to U+00FF in UTF-8, and nothing else


def _count_words(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    """Words of each batch and how often they occur in it."""
    for batch in words.slices(batches, "text"):
        content, bounds = words.text_bytes(batch.column("text"))
        accents = content == _ACCENT
        letters = _ASCII_LETTERS[content] | accents
        letters[1:] |= accents[:-1]
        starts, ends, _ = words.word_ranges(letters.view(np.uint8), bounds, np.array([True, False]))
        before = np.concatenate([[0], np.cumsum(accents)])
        long = ends - starts - (before[ends] - before[starts]) >= least_length
        starts, ends = starts[long], ends[long]
        content = np.where((content >= ord("A")) & (content <= ord("Z")), content + 32, content).astype(np.uint8)
        _, first, counts = np.unique(words.hash_pieces(content, starts, ends), return_index=True, return_counts=True)
        whole = content.tobytes()
        found = [whole[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])


def count_words(documents: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: runs of letters (A-Z, a-z, U+00C0 to U+00FF) of all texts, with A-Z lower-cased, and their number."""
    found = in_small_batches(documents).select("text").mapInArrow(
        lambda batches: _count_words(batches, least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """The letters of many words in a row, as places in the alphabet."""

    def __init__(self, texts: list[str]):
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        self.codes = np.where(codes < 128, codes - ord("a"), codes - FIRST_ACCENTED + 26).astype(np.uint8)
        self.sizes = np.array([len(text) for text in texts], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def counts(self) -> np.ndarray:
        place = np.repeat(np.arange(len(self.sizes)), self.sizes) * ALPHABET + self.codes
        return np.bincount(place, minlength=len(self.sizes) * ALPHABET).reshape(-1, ALPHABET)

    def one_change(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether one letter put in, taken out or replaced turns the one word into the other. The left one is not longer."""
        found = np.zeros(len(left), dtype=bool)
        ends = np.cumsum(self.sizes[left])
        first = 0
        while first < len(left):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + LETTERS, side="right")))
            found[first:last] = self._one_change(left[first:last], right[first:last])
            first = last
        return found

    def _one_change(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self.sizes[left]
        begin = np.cumsum(sizes) - sizes
        step = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        ours, theirs = (np.repeat(self.starts[side], sizes) + step for side in (left, right))
        longer = self.sizes[right] > sizes
        differs = self.codes[ours] != self.codes[theirs]
        replaced = np.add.reduceat(differs.astype(np.int64), begin) == 1
        # Put in: the words agree up to some letter, and from there on with the longer one moved by a letter.
        moved = self.codes[ours] != self.codes[np.minimum(theirs + 1, len(self.codes) - 1)]
        whole = np.repeat(sizes, sizes)
        agree_before = np.minimum.reduceat(np.where(differs, step, whole), begin)
        agree_from = np.maximum.reduceat(np.where(moved, step + 1, 0), begin)
        return np.where(longer, agree_before >= agree_from, replaced)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Six rows for each word: its three sets of letters, each with words as long or longer and with words as long or shorter."""
    for batch in batches:
        letters = Letters(batch.column("word").to_pylist())
        counts = letters.counts().astype(np.uint64)
        keys = []
        for k, chosen in enumerate(SETS):
            key = words.mix(np.full(len(counts), k + 1, dtype=np.uint64))  # far apart, as counts are added
            for letter in chosen:
                key = words.mix(key + counts[:, letter])
            keys += [words.mix(key + length.astype(np.uint64)) for length in (letters.sizes, letters.sizes - 1)]
        row = pa.array(np.repeat(np.arange(batch.num_rows), 6))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.stack(keys, axis=1).reshape(-1).view(np.int64)), pa.array(np.tile([0, 0, 1, 1, 2, 2], batch.num_rows), pa.int32()),
             pa.array(np.tile([False, True], 3 * batch.num_rows)), batch.column("word").take(row), batch.column("n").take(row)],
            names=["cell", "letter_set", "longer", "word", "n"])


def near_pairs(cell: np.ndarray, longer: np.ndarray, letter_set: np.ndarray, blocks: np.ndarray, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose words are one change apart, out of rows in order of their cell.

    ``blocks`` has two columns: the pair of blocks that is compared, as one number, and the row's own one. A pair that agrees in several
    sets of letters is found in the cell of the first of them only.
    """
    counts = letters.counts().astype(np.float32)
    squares = (counts * counts).sum(axis=1)
    different = np.flatnonzero((cell[1:] != cell[:-1]) | (blocks[1:, 0] != blocks[:-1, 0])) + 1
    ends = np.append(different, len(cell))
    end = ends[np.searchsorted(ends, np.arange(len(cell)), side="right")]
    found = [(np.zeros(0, np.int64),) * 2]
    for first in range(0, len(cell), ROWS):
        last = min(first + ROWS, len(cell))
        most = int(end[last - 1])
        width = max(ROWS, ENTRIES // (last - first))
        for column in range(first, most, width):
            columns = slice(column, min(most, column + width))
            distance = squares[first:last, None] + squares[columns] - 2 * (counts[first:last] @ counts[columns].T)
            i, j = np.nonzero(distance <= 2)
            i, j = i + first, j + column
            fits = (j > i) & (j < end[i]) & ~(longer[i] & longer[j]) & ((blocks[i, 1] != blocks[j, 1]) | (blocks[i, 0] < 0))
            i, j = i[fits], j[fits]
            for k, chosen in enumerate(SETS[:-1]):
                before = letter_set[i] > k
                again = np.zeros(len(i), dtype=bool)
                again[before] = (counts[i[before]][:, chosen] == counts[j[before]][:, chosen]).all(axis=1)
                i, j = i[~again], j[~again]
            i, j = np.where(longer[i], j, i), np.where(longer[i], i, j)
            same = letters.one_change(i, j)
            found.append((i[same], j[same]))
    return tuple(np.concatenate([pair[side] for pair in found]) for side in (0, 1))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a cell that has any: how many words are one change away, and the most frequent of them."""
    waiting: list[pa.RecordBatch] = []

    def report(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        texts = rows.column("word").to_pylist()
        cell, longer, letter_set, pair, block, n = (rows.column(c).to_numpy() for c in ("cell", "longer", "letter_set", "pair", "block", "n"))
        left, right = near_pairs(cell, longer, letter_set, np.stack([pair, block], axis=1), Letters(texts))
        found = pd.DataFrame({"row": np.concatenate([left, right]), "other": np.concatenate([right, left])})
        found["other_n"] = n[found["other"]]
        found["name"] = np.array(texts, dtype=object)[found["other"]]
        found = found.sort_values(["row", "other_n", "name"], ascending=[True, False, True])
        best = found.groupby("row").agg(n_near=("other", "size"), form=("name", "first"), form_n=("other_n", "first"))
        yield pa.RecordBatch.from_arrays(
            [pa.array([texts[k] for k in best.index], pa.string()), pa.array(best["n_near"], pa.int64()),
             pa.array(best["form"], pa.string()), pa.array(best["form_n"], pa.int64())], names=["word", "n_near", "form", "form_n"])

    for batch in batches:
        waiting.append(batch)
        if not batch.num_rows or sum(x.num_rows for x in waiting) < BLOCK:
            continue
        rows = pa.Table.from_batches(waiting)
        cell, pair = rows.column("cell").to_numpy(), rows.column("pair").to_numpy()
        other = np.flatnonzero((cell != cell[-1]) | (pair != pair[-1]))
        last = int(other[-1]) + 1 if len(other) else 0  # the last cell may go on in the next batch
        yield from report(rows.slice(0, last))
        waiting = rows.slice(last).to_batches()
    if waiting:
        yield from report(pa.Table.from_batches(waiting))


def _in_blocks(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Adds ``pair`` and ``block``: a crowded cell's words go into blocks, and each block meets all others."""
    crowded = store(spark, cells.groupBy("cell").count().where(F.col("count") > BLOCK)
                    .select("cell", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "spelling-crowded")
    alone = cells.select("*", F.lit(-1).alias("pair"), F.lit(0).alias("block"))
    if crowded.isEmpty():
        return alone
    cut = cells.join(crowded, "cell").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    others = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.when(k == F.col("block"), -1 - k).otherwise(
        F.least(k, F.col("block")) * F.col("blocks") + F.greatest(k, F.col("block")))))
    return (alone.join(crowded, "cell", "left_anti")
            .unionByName(cut.select("*", others.alias("pair")).drop("blocks")))


def _with_roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """Adds ``root``: the end of the chain from a word to its form, that word's form, and so on.

    Each step doubles the length that is followed. A form is five times as frequent, so chains are short and never closed.
    """
    links = store(spark, forms.where("form is not null").select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("end"))
        longer = links.join(further, "root", "left").select("word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved"))
        longer = store(spark, longer, "spelling-roots")
        links = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return forms.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(spark: SparkSession, vocabulary: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``vocabulary`` (``word``, ``n``), which has each word once.

    Words are near if one letter put in, taken out or replaced turns one into the other; ``n_near`` counts them. ``form`` is the
    near word of largest ``n`` (of equal ones the first in code-point order) if it occurs at least five times as often, else null, and
    ``form_n`` is its number. ``root`` is reached from a word by going from form to form; a word without form is its own.
    """
    vocabulary = store(spark, vocabulary.select("word", "n"), "spelling-words")
    cells = vocabulary.mapInArrow(_cells, "cell long, letter_set int, longer boolean, word string, n long")
    near = (_in_blocks(spark, cells).repartition("cell", "pair").sortWithinPartitions("cell", "pair")
            .mapInArrow(_neighbours, "word string, n_near long, form string, form_n long"))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
    usual = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = vocabulary.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"))
    return _with_roots(spark, store(spark, forms, "spelling-forms")).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The words of all texts with at least six letters and five occurrences, each with its usual form: see ``group_variants``.

    Null and empty texts have no words; an empty table gives no rows; repeated rows count each time.
    """
    return group_variants(spark, count_words(documents))
