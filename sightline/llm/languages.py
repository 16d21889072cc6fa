"""Language identification by compression.

A text compresses best with a dictionary of its own language. For each language, a sample of labelled documents
becomes the raw content of a Zstandard dictionary; a text is compressed with each in turn, and the smallest result
names the language. Texts are compressed in pieces, so that the dictionary counts as much at the end of a long text
as at its start.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sightline.llm import words
from sightline.llm.storage import in_small_batches, sent_if_small

UNDETERMINED = "und"
#: The sample a dictionary is made of: excerpts for each language, and characters of each excerpt.
EXCERPTS, EXCERPT_CHARS = 120, 1_000
#: Languages that a task has compressors for at a time (some 3 MB each); more are worked through in blocks.
BLOCK_LANGUAGES = 100
PIECE_CHARS = 4_000
LEVEL = 6
#: A text is accepted if its runner-up is larger by this share.
LEAST_MARGIN = 0.01

_NO_LETTERS = re.compile(r"[\W\d_]+")


@dataclass
class Dictionaries:
    """Raw content per language, the language with the most documents first: it wins ties."""

    content: dict[str, bytes]


def letters_only(text: str) -> str:
    """Lower-case words of letters with one space between them; empty without letters."""
    plain = _NO_LETTERS.sub(" ", text.lower()).strip()
    return plain if any(map(str.isalpha, plain)) else ""  # fractions and Roman numerals are neither digits nor letters


def learn_dictionaries(documents: DataFrame, usable: Column | None = None) -> Dictionaries:
    """Dictionaries from the rows of ``documents`` (``doc_id``, ``text``, ``lang``) with a label and ``usable``."""
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labelled = labelled.where(usable) if usable is not None else labelled
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    sizes = documents.sparkSession.createDataFrame([(r["lang"], r["count"]) for r in counts], "of_lang string, of_count long")
    # The hash of the id spreads the sample over the table; a row is taken with the same chance everywhere.
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    begin = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1  # anywhere in the text
    drawn = (labelled.select("doc_id", "lang", "text").join(sent_if_small(sizes), F.col("lang") == F.col("of_lang"))
             .where(place < F.lit(2.0 * EXCERPTS) / F.col("of_count"))
             .select("lang", F.col("text").substr(begin, F.lit(EXCERPT_CHARS)).alias("text"), place.alias("place")))
    # Rows that repeat an id are drawn together, so a language's excerpts are held to a number before they are sent.
    ranked = drawn.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text")))
    sample = ranked.where(F.col("rank") <= 4 * EXCERPTS).orderBy("lang", "rank").toLocalIterator()
    content = {}
    for lang, excerpts in groupby(sample, lambda r: r["lang"]):
        texts = dict.fromkeys(letters_only(r["text"]) for r in excerpts)
        content[lang] = " ".join([t for t in texts if t][:EXCERPTS]).encode()
    return Dictionaries({r["lang"]: content[r["lang"]] for r in counts if content.get(r["lang"])})


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    pieces = [text[k:k + PIECE_CHARS].encode() for k in range(0, len(text), PIECE_CHARS)]
    return np.array([sum(len(c.compress(p)) for p in pieces) for c in compressors])


class Classifier:
    """Compressors for each language, made where they are used, a block of languages at a time."""

    def __init__(self, dictionaries: Dictionaries):
        self.names, self.content = list(dictionaries.content), list(dictionaries.content.values())
        self.first, self.compressors = None, []

    def block(self, first: int) -> list[zstandard.ZstdCompressor]:
        """Compressors of the languages from ``first`` on; those of the last call are kept."""
        if first != self.first:
            self.first, self.compressors = first, []
            for raw in self.content[first:first + BLOCK_LANGUAGES]:
                shared = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                shared.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=shared, write_content_size=False, write_checksum=False))
        return self.compressors

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """For each text the language, its score, and whether the margin is wide enough."""
        plain = [letters_only(text or "") for text in texts]
        best = np.zeros(len(texts), dtype=np.int64)
        smallest = np.full((len(texts), 2), np.inf)  # the two smallest results so far
        weight = np.zeros(len(texts))  # of all results so far, against a weight of 1 for the smallest
        for first in range(0, len(self.names), BLOCK_LANGUAGES):
            compressors = self.block(first)
            for row, text in enumerate(plain):
                if text:
                    sizes = compressed_sizes(text, compressors)
                    before, low = smallest[row, 0], min(smallest[row, 0], sizes.min())
                    if low < before:
                        best[row] = first + sizes.argmin()
                    weight[row] = weight[row] * np.exp(-min(before - low, 700) / 2) + np.exp(-np.minimum(sizes - low, 700) / 2).sum()
                    smallest[row] = np.sort(np.append(sizes, smallest[row]))[:2]
        return [(self.names[best[row]], float(1 / weight[row]), bool(1 - smallest[row, 0] / smallest[row, 1] >= LEAST_MARGIN))
                if text and self.names else (UNDETERMINED, 0.0, False) for row, text in enumerate(plain)]


def _predict(dictionaries: Dictionaries):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in words.slices(batches, "text"):
            found = classifier.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.float64(), pa.bool_())))],
                names=["doc_id", "lang_pred", "score", "accepted"])

    return predict


def keep_identified(documents: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose language is accepted."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in words.slices(batches, "text"):
            yield batch.filter(pa.array([f[2] for f in classifier.predict(batch.column("text").to_pylist())], pa.bool_()))

    return in_small_batches(documents).mapInArrow(keep, documents.schema)


def identify_languages(documents: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """``(doc_id, lang_pred, score, accepted)`` for every row of ``documents`` (``doc_id``, ``text``).

    ``lang_pred`` is ``und`` (and ``score`` 0) for a null text, a text without letters, or if no language was learned.
    ``score`` is near 1 when the other languages' results are much larger. ``accepted`` is false for ``und`` and where
    the runner-up is larger by less than 1 %. Repeated rows give repeated rows. Other columns are ignored.
    """
    return in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _predict(dictionaries), "doc_id long, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """One document in five, by its id: never learned from, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(documents, learn_dictionaries(documents, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
