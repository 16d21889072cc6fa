"""Delete later copies of line runs that repeat across the corpus.

All documents' non-blank lines form one sequence of line ids, cut between documents. Prefix doubling names runs of
1, 2, 4, ... lines: a run of twice the length is named by its two halves. Suffixes that share a run stand next to each
other in the suffix array and form one interval of its longest-common-prefix table; here each interval is a group of
equal names, so suffixes are dealt out by name and never sorted as a whole.

Of every interval whose common prefix has ``LEAST_WORDS`` words, the earliest occurrence stays whole, even if later ones overlap it. A run is seen through
its windows: the shortest ones of that many words, taken from each line forwards and backwards. Together they cover
every maximal repeated run to its last line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm import words
from sightline.llm.storage import sent_if_small, store

LEAST_WORDS = 50

_NEWLINE = np.arange(256) == ord("\n")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def text_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the lines that hold a word: their names, numbers of words and places in the text, and each text's first line."""
    content, bounds = words.text_bytes(texts)
    starts, ends, _ = words.word_ranges(content, bounds, _NEWLINE)
    word_starts, _, _ = words.word_ranges(content, bounds)
    counts = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
    breaks = np.flatnonzero(_NEWLINE[content])
    owner = np.searchsorted(bounds, starts, side="right") - 1
    place = np.searchsorted(breaks, starts) - np.searchsorted(breaks, bounds[owner])
    wordy = counts > 0
    starts, ends = starts[wordy], ends[wordy]
    return words.hash_pieces(content, starts, ends), counts[wordy], place[wordy], np.searchsorted(starts, bounds)


def name_runs(lines: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Names of the runs of ``lengths`` lines from ``starts``: equal runs have equal names.

    Doubling gives names to all runs of 2**k lines; any other run is named by the two such runs that cover it.
    """
    names = np.zeros(len(starts), dtype=np.uint64)
    level, span = lines, 1
    while len(starts):
        ready = (lengths >= span) & (lengths < 2 * span)
        first, last = starts[ready], starts[ready] + lengths[ready] - span
        names[ready] = words.mix(level[first] * _GOLDEN + words.mix(level[last] + lengths[ready].astype(np.uint64)))
        if not (lengths >= 2 * span).any():
            break
        level = words.mix(level[:-span] * _GOLDEN + level[span:])
        span *= 2
    return names


def windows(counts: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the shortest runs with ``least`` words, from each line forwards and backwards."""
    total = np.concatenate([[0], np.cumsum(counts)])
    ends = np.searchsorted(total, total[:-1] + least)  # one past the last line
    forward = np.flatnonzero(ends <= len(counts))
    starts = np.searchsorted(total, total[1:] - least, side="right") - 1
    backward = np.flatnonzero(starts >= 0)
    both = np.unique(np.stack([np.concatenate([forward, starts[backward]]),
                               np.concatenate([ends[forward] - forward, backward + 1 - starts[backward]])], axis=1), axis=0)
    return both[:, 0], both[:, 1]


def _name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text"):
        lines, counts, place, firsts = text_lines(batch.column("text"))
        rows, names, begins, ends = [], [], [], []
        for row, (a, b) in enumerate(zip(firsts, firsts[1:])):
            starts, lengths = windows(counts[a:b])
            if len(starts):
                rows.append(np.full(len(starts), row))
                names.append(name_runs(lines[a:b], starts, lengths))
                begins.append(place[a:b][starts])
                ends.append(place[a:b][starts + lengths - 1])
        if rows:
            owners = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(owners), batch.column("copy").take(owners),
                 pa.array(np.concatenate(names).view(np.int64)),
                 *(pa.array(np.concatenate(x).astype(np.int32)) for x in (begins, ends))],
                names=["doc_id", "copy", "run", "first_line", "last_line"])


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            drop = {k for span in spans or () for k in range(span["first_line"], span["last_line"] + 1)}
            if drop:
                text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in drop)
            texts.append(text)
            removed.append(len(drop))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                                         names=["doc_id", "text", "removed_lines"])


def remove_repeated_runs(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """``(doc_id, text, removed_lines)``: every document's text without the runs that an earlier one has.

    A run is a sequence of whole lines with 50 words or more in all; blank lines inside it go with it and do not
    keep runs apart. Earlier is the smaller doc_id (a null comes last), then the earlier line, so runs that repeat
    within a text lose their later copies too. A null text stays null, and rows that repeat a doc_id with
    the same text are treated alike. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("copy"))
    found = texts.mapInArrow(_name_windows, "doc_id long, copy long, run long, first_line int, last_line int")
    found = store(spark, found, "line-runs")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy", "first_line", "last_line")
    earliest = found.groupBy("run").agg(F.min(place).alias("earliest"), F.count("*").alias("copies")).where("copies > 1")
    later = found.join(store(spark, earliest.select("run", "earliest"), "line-runs-earliest"), "run").where(place > F.col("earliest"))
    first = F.col("earliest")
    same_text = first["doc_id"].eqNullSafe(F.col("doc_id")) & (first["copy"] == F.col("copy"))
    later = later.withColumn("first_line", F.when(same_text, F.greatest("first_line", first["last_line"] + 1)).otherwise(F.col("first_line")))
    spans = later.where("first_line <= last_line").groupBy("doc_id", "copy").agg(F.collect_set(F.struct("first_line", "last_line")).alias("spans"))
    spans = store(spark, spans, "line-runs-later").toDF("in_id", "in_copy", "spans")
    spans = sent_if_small(spans, F.size("spans"))
    return (texts.join(spans, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("copy") == F.col("in_copy")), "left")
            .select("doc_id", "text", "spans").mapInArrow(_without_lines, "doc_id long, text string, removed_lines long"))


def documents_without_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier document has: see ``remove_repeated_runs``."""
    return remove_repeated_runs(spark, spark.read.parquet(f"{folder}/documents.parquet"))
