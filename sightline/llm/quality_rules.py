"""Rule-based quality filtering with a ledger.

Every rule is evaluated once for each document. The ledger keeps one bit per failed rule beside the measurements
behind them, so that a policy (a set of rules under a version number) is a bit mask: applying another version, or
asking what a rule adds to a policy, reads the ledger and never the texts.

There is no list of insults: everyday words insult in one text and not in another. The beginnings of words that set toxic texts apart are
learned from labelled documents, whatever language they are in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sightline.llm import words

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
#: Bytes at the beginning of a word that make its stem.
STEM_BYTES = 6
#: Labelled documents of each class, toxic or not, that stems are learned from.
LABELLED_ROWS = 20_000
#: A toxic stem occurs in this many toxic documents of the sample and in 1 % of them at least, and its share of them is
#: this many times its share of the others.
LEAST_DOCUMENTS, LEAST_RATIO = 5, 4

#: Name and failure condition. The bit of each rule is its place in this list; new rules go to the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("shouting", "2 * n_upper > n_upper + n_lower"),
    ("toxic_stems", "n_toxic_stems >= 2 and 100 * n_toxic_stems > n_words"),
)
BASE = ("few_words", "repeated_words")
#: Rules of each version of the policy.
POLICIES: dict[int, tuple[str, ...]] = {
    1: BASE,
    2: (*BASE, "word_length", "symbols", "repeated_lines", "shouting"),
    3: (*BASE, "word_length", "symbols", "repeated_lines", "shouting", "toxic_stems"),
}
CURRENT_POLICY = 3

MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper", "n_lower",
                "n_toxic_stems")
_NEWLINE = np.arange(256) == ord("\n")
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # the first byte of a character


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _later_copies(names: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """For each text, its pieces that are equal to an earlier piece."""
    distinct = np.unique(names ^ words.mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    return np.bincount(owner, minlength=texts) - np.bincount(owner[distinct], minlength=texts)


def _repeated_words(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each text, its words inside windows that the text has twice or more."""
    windows = words.window_hashes(hashes, WINDOW_WORDS)
    owner = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    at = np.flatnonzero(owner[:len(windows)] == owner[WINDOW_WORDS - 1:]) if len(windows) else np.zeros(0, np.int64)
    _, group, count = np.unique(windows[at] ^ words.mix(owner[at].astype(np.uint64) + np.uint64(1)),
                                return_inverse=True, return_counts=True)
    again = at[count[group] > 1]
    change = np.bincount(again, minlength=len(hashes) + 1) - np.bincount(again + WINDOW_WORDS, minlength=len(hashes) + 1)
    return _per_text(np.cumsum(change)[:len(hashes)] > 0, firsts)


def _measure(toxic_stems: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "text"):
            content, bounds = words.text_bytes(batch.column("text"))
            starts, ends, firsts = words.word_ranges(content, bounds)
            hashes = words.hash_pieces(content, starts, ends)
            line_starts, line_ends, _ = words.word_ranges(content, bounds, _NEWLINE)
            wordy = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            line_starts, line_ends = line_starts[wordy], line_ends[wordy]
            owner = np.searchsorted(bounds, line_starts, side="right") - 1
            measured = {
                "n_words": np.diff(firsts),
                "word_chars": _per_text(_CHARACTER[content] & ~words.SPACES[content], bounds),
                "n_symbols": _per_text(_SYMBOL[content], bounds),
                "n_lines": np.bincount(owner, minlength=batch.num_rows),
                "n_dup_lines": _later_copies(words.hash_pieces(content, line_starts, line_ends), owner, batch.num_rows),
                "n_repeat_words": _repeated_words(hashes, firsts),
                "n_upper": _per_text((content >= ord("A")) & (content <= ord("Z")), bounds),
                "n_lower": _per_text((content >= ord("a")) & (content <= ord("z")), bounds),
                "n_toxic_stems": _per_text(np.isin(words.stem_hashes(content, starts, ends, STEM_BYTES), toxic_stems), firsts),
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(measured[m].astype(np.int64)) for m in MEASUREMENTS)],
                names=["doc_id", *MEASUREMENTS])

    return measure


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct stems, with its label."""
    for batch in words.slices(batches, "text"):
        content, bounds = words.text_bytes(batch.column("text"))
        starts, ends, firsts = words.word_ranges(content, bounds)
        stems = words.stem_hashes(content, starts, ends, STEM_BYTES)
        distinct = [np.unique(stems[a:b]) for a, b in zip(firsts, firsts[1:])]
        owner = pa.array(np.repeat(np.arange(len(distinct)), [len(d) for d in distinct]))
        yield pa.RecordBatch.from_arrays([batch.column("toxic").take(owner), pa.array(np.concatenate(distinct).view(np.int64))],
                                         names=["toxic", "stem"])


def learn_toxic_stems(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Hashes of the stems that set toxic documents apart, by ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Rows without doc_id or label are left out; a document labelled twice is toxic if one label says so. Without toxic
    or without other documents, and with too few of them, there are no stems.
    """
    labelled = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
                .agg(F.max(F.col("toxic") > 0).alias("toxic")))
    counts = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return np.zeros(0, dtype=np.uint64)
    # The hash of the id spreads the sample over the table; only twice the rows needed are put in order.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    toxic, other = (labelled.where(F.col("toxic") == label).where(place < 2 * LABELLED_ROWS / counts[label])
                    .orderBy(place, "doc_id").limit(LABELLED_ROWS) for label in (True, False))
    n_toxic, n_other = (min(LABELLED_ROWS, counts[label]) for label in (True, False))
    texts = documents.select("doc_id", "text").join(F.broadcast(toxic.union(other)), "doc_id")
    stems = (texts.select("toxic", "text").mapInArrow(_stems, "toxic boolean, stem long").groupBy("stem")
             .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("other")))
    typical = stems.where((F.col("toxic") >= max(LEAST_DOCUMENTS, n_toxic / 100))
                          & (F.col("toxic") * n_other > LEAST_RATIO * (F.col("other") + 1) * n_toxic))
    return np.array(sorted(row["stem"] % 2**64 for row in typical.select("stem").collect()), dtype=np.uint64)


def rule_ledger(documents: DataFrame, toxic_stems: np.ndarray | None = None) -> DataFrame:
    """``doc_id``, the measurements of its whole text and ``failed``: one bit for each rule that it fails.

    A null text measures as an empty one. Rows are independent: repeated rows give repeated rows, and an empty table
    none. Other columns are ignored. Without ``toxic_stems`` (see ``learn_toxic_stems``) no text has any.
    """
    stems = np.zeros(0, dtype=np.uint64) if toxic_stems is None else toxic_stems
    measured = documents.select("doc_id", "text").mapInArrow(
        _measure(stems), ", ".join(["doc_id long", *(f"{m} long" for m in MEASUREMENTS)]))
    failed = F.lit(0).cast("long")
    for bit, (_, rule) in enumerate(RULES):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", failed)


def policy_mask(rules: tuple[str, ...]) -> int:
    return sum(1 << bit for bit, (name, _) in enumerate(RULES) if name in rules)


def passes(rules: tuple[str, ...]) -> Column:
    """True where a ledger's row fails none of the rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(rules)).cast("long")) == 0


def ablation(ledger: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """``(rule, failed, only_this)`` for each rule of a policy: documents that fail it, and those that it alone rejects."""
    mask = policy_mask(POLICIES[version])
    seen = F.col("failed").bitwiseAND(F.lit(mask).cast("long"))
    counts = ledger.groupBy(seen.alias("bits")).agg(F.count("*").alias("documents"))
    bits = [(name, 1 << bit) for bit, (name, _) in enumerate(RULES) if name in POLICIES[version]]
    rule = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in bits)))
    return (counts.select("bits", "documents", rule.alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("documents")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("only_this")))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its measurements, the rules it fails and the current policy's verdict (``kept``)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    ledger = rule_ledger(documents, learn_toxic_stems(documents, spark.read.parquet(f"{folder}/labels.parquet")))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes(BASE)).alias("base_failed"), passes(POLICIES[CURRENT_POLICY]).alias("kept"), "failed")
