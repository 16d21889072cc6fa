"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full sets, union-find grouping.

A document's set holds its distinct shingles of some words, three by default. Two documents are linked when their sets have
a Jaccard similarity of 0.85 or more (or another threshold), and a component is everything reachable over links.

How the work stays in proportion to the input, however large a group of copies is:

1. Documents with the same set form a *class*; only one signature of a class goes on.
2. Signatures are cut into bands. In each bucket of equal bands, every class is compared with one hub only.
3. Verified links give components. Where a bucket still holds several components, only classes of different
   components are compared, in blocks of bounded size, and a pair is given out only if it joins two of them.
4. Every candidate pair is confirmed on full sets before it counts as a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from sightline.llm import words
from sightline.llm.components import connected_components
from sightline.llm.storage import in_small_batches, sent_if_small, store

SIGNATURE_SLOTS = 120
#: The share of links at the threshold that banding may miss.
MOST_MISSED = 1e-6
#: Shingles in one block of a bucket; a comparison holds two blocks.
BLOCK_SHINGLES = 1_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Rule:
    """What counts as a link: words of a shingle, and the least similarity in per cent."""

    shingle_words: int = 3
    similarity_percent: int = 85

    @property
    def band_rows(self) -> int:
        """The longest bands that miss no more than ``MOST_MISSED``: long bands bring fewer unlike pairs together."""
        alike = self.similarity_percent / 100
        return max((rows for rows in (4, 5, 6, 8, 10) if (1 - alike ** rows) ** (SIGNATURE_SLOTS // rows) <= MOST_MISSED), default=4)

    @property
    def bands(self) -> int:
        return SIGNATURE_SLOTS // self.band_rows

    @property
    def least_agreeing(self) -> int:
        """Pairs that agree in fewer slots are not verified: five and a half standard deviations, so that no more links go than by banding."""
        alike = self.similarity_percent / 100
        return int(SIGNATURE_SLOTS * (alike - 5.5 * (alike * (1 - alike) / SIGNATURE_SLOTS) ** 0.5))


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text shorter than a shingle gives one shingle of all its words."""
    if 0 < len(hashes) < length:
        return words.window_hashes(hashes, len(hashes))
    return np.unique(words.window_hashes(hashes, length))


def set_key(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name of a set; none for the empty set, which is like no other."""
    if not len(shingles):
        return None
    return shingles.sum(dtype=np.uint64).tobytes() + words.mix(shingles ^ _GOLDEN).sum(dtype=np.uint64).tobytes()


def super_minhash(sets: list[np.ndarray], slots: int = SIGNATURE_SLOTS) -> np.ndarray:
    """One row of ``slots`` 16-bit values per set.

    Every element walks through the slots in a random order of its own and offers the slot of step j a
    random value between j and j + 1; a slot keeps the least offer. Steps run for all elements at once, and a
    set drops out as soon as each of its slots has an offer, because later steps offer more.
    """
    least = np.full((len(sets), slots), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets) if len(sets) else np.zeros(0, dtype=np.uint64)
    order = None
    for step in range(slots):
        drawn = words.mix(element + np.uint64((step + 1) * int(_GOLDEN) % 2**64))
        offer = step + (drawn >> np.uint64(32)).astype(np.float64) / 2.0**32
        chosen = step + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(slots - step)).astype(np.int64)
        if order is None:
            slot = chosen
        else:
            rows = np.arange(len(element))
            slot = order[rows, chosen].astype(np.int64)
            order[rows, chosen] = order[rows, step]
        np.minimum.at(least.reshape(-1), owner * slots + slot, offer)
        open_sets = np.isinf(least).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if order is None:  # the shuffle so far: step 0 swapped places 0 and `chosen`
            count = int(going.sum())
            order = np.tile(np.arange(slots, dtype=np.uint8), (count, 1))
            order[np.arange(count), chosen[going]] = 0
        else:
            order = order[going]
        element, owner = element[going], owner[going]
    values = words.mix(np.nan_to_num(least, posinf=0.0).view(np.uint64))
    return (values >> np.uint64(48)).astype(np.uint16)


def _sign(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    for batch in words.slices(batches, "text", 2 << 20):
        hashes, firsts = words.word_hashes(batch.column("text"), lower=True)
        sets = [shingle_set(hashes[a:b], rule.shingle_words) for a, b in zip(firsts, firsts[1:])]
        signatures = super_minhash([s for s in sets if len(s)])
        rows = iter(signatures)
        signed = [next(rows).tobytes() if len(s) else None for s in sets]
        keys = [set_key(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(keys, pa.binary()), pa.array(signed, pa.binary())],
            names=["doc_id", "n_shingles", "class", "signature"])


def _bands(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """One row per class and band; the key holds the band's number and a hash of its slots."""
    for batch in batches:
        table = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        table = table.reshape(-1, rule.bands, rule.band_rows).astype(np.uint64)
        keys = np.full(table.shape[:2], 1, dtype=np.uint64)
        for k in range(rule.band_rows):
            keys = words.mix(keys * _GOLDEN + table[:, :, k])
        keys = (keys & ~np.uint64(31)) | np.arange(rule.bands, dtype=np.uint64)
        owners = pa.array(np.repeat(np.arange(batch.num_rows), rule.bands))
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.reshape(-1).view(np.int64)), *(batch.column(c).take(owners) for c in ("class", "n_shingles"))],
            names=["bucket", "class", "n_shingles"])


def _agreeing(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in enough slots to be worth verifying."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SIGNATURE_SLOTS)
                       for c in ("left_signature", "right_signature"))
        enough = (left == right).sum(axis=1) >= rule.least_agreeing
        yield batch.select(["left", "right"]).filter(pa.array(enough))


def _compare_block(rows: pd.DataFrame, rule: Rule) -> pd.DataFrame:
    """Pairs that join components of one bucket, out of two of its blocks (or one block with itself).

    Sets are compared by the low half of their shingle hashes, which can only make them look more alike. A pair
    that meets in several buckets is looked at in that of the first band only.
    """
    signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, SIGNATURE_SLOTS)
    sets = [np.frombuffer(x, dtype=np.uint64).astype(np.uint32) for x in rows["shingles"]]
    sizes, side = np.array([len(s) for s in sets]), rows["side"].to_numpy()
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    present = np.zeros(sum(map(len, codes)), dtype=bool)
    component, names = pd.factorize(rows["component"])[0], rows["class"].to_numpy()
    band = int(rows["bucket"].iloc[0]) & 31
    inside = rows["row_block"].iloc[0] == rows["column_block"].iloc[0]
    columns = np.flatnonzero(side == (0 if inside else 1))
    found: list[tuple[bytes, bytes]] = []
    for i in np.flatnonzero(side == 0):
        others = columns[(component[columns] != component[i]) & ((columns > i) | (not inside))]
        small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * small >= rule.similarity_percent * large]
        same = signatures[others] == signatures[i]
        near = same.sum(axis=1) >= rule.least_agreeing
        first_band = same[near].reshape(-1, rule.bands, rule.band_rows).all(axis=2).argmax(axis=1)
        present[codes[i]] = True
        for j in others[near][first_band == band]:
            if component[i] != component[j]:
                shared = int(np.count_nonzero(present[codes[j]]))
                if 100 * shared >= rule.similarity_percent * (sizes[i] + sizes[j] - shared):
                    found.append((names[i], names[j]))
                    component[component == component[j]] = component[i]
        present[codes[i]] = False
    return pd.DataFrame({"left": [min(p) for p in found], "right": [max(p) for p in found]}, dtype=object)


def _to_sets(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    """The full set of each text that has the set its class is named after (a repeated doc_id may have other texts)."""
    for batch in words.slices(batches, "text"):
        hashes, firsts = words.word_hashes(batch.column("text"), lower=True)
        sets = [shingle_set(hashes[a:b], rule.shingle_words) for a, b in zip(firsts, firsts[1:])]
        packed = [s.tobytes() if set_key(s) == name else None for s, name in zip(sets, batch.column("class").to_pylist())]
        table = pa.RecordBatch.from_arrays([batch.column("class"), pa.array(packed, pa.binary())], names=["class", "shingles"])
        yield table.filter(table.column("shingles").is_valid())


def _confirm(batches: Iterator[pa.RecordBatch], rule: Rule) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("left_set"), batch.column("right_set")):
            a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
            both = np.sort(np.concatenate([a, b]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= rule.similarity_percent * (len(a) + len(b) - shared))
        yield batch.select(["left", "right"]).filter(pa.array(keep, pa.bool_()))


def _full_sets(spark: SparkSession, documents: DataFrame, classes: DataFrame, buckets: DataFrame, rule: Rule) -> DataFrame:
    """``(class, shingles)`` of every class that shares a bucket."""
    wanted = store(spark, classes.select("class", "first_id").join(buckets.select("class").distinct(), "class"), "dedup-wanted")
    texts = documents.select("doc_id", "text").join(sent_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("first_id")))
    sets = texts.select("class", "text").mapInArrow(lambda batches: _to_sets(batches, rule), "class binary, shingles binary")
    return store(spark, sets.dropDuplicates(["class"]), "dedup-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs of classes that are links, by their full sets."""
    return (pairs.join(sets.toDF("left", "left_set"), "left").join(sets.toDF("right", "right_set"), "right")
            .select("left", "right", "left_set", "right_set")
            .mapInArrow(lambda batches: _confirm(batches, rule), "left binary, right binary"))


def _with_hubs(spark: SparkSession, bands: DataFrame) -> DataFrame:
    """Buckets of two classes and more, each row with its bucket's hub (the least class) and number of blocks."""
    hubs = bands.groupBy("bucket").agg(
        F.min("class").alias("hub"), F.count("*").alias("size"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")).where("size > 1").drop("size")
    return store(spark, bands.join(store(spark, hubs, "dedup-hubs"), "bucket").drop("n_shingles"), "dedup-buckets")


def _across_components(spark: SparkSession, buckets: DataFrame, classes: DataFrame, sets: DataFrame,
                       roots: DataFrame, rule: Rule) -> DataFrame:
    """Candidate pairs between components that share a bucket; pairs with the hub are settled already."""
    rest = (buckets.where("class != hub").join(roots, buckets["class"] == roots["node"], "left")
            .select("bucket", "class", "blocks", F.coalesce("root", "class").alias("component")))
    rest = store(spark, rest, "dedup-rest")
    still_open = (rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low != high").select("bucket"))
    members = (rest.join(store(spark, still_open, "dedup-open"), "bucket")
               .join(classes.select("class", "signature"), "class").join(sets, "class"))
    # Block i meets every block j >= i: as rows of the comparison with the later ones, as columns with the earlier.
    meets = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(
        F.least(k, F.col("block")).alias("row_block"), F.greatest(k, F.col("block")).alias("column_block"),
        F.when(k < F.col("block"), 1).otherwise(0).alias("side"))))
    cells = members.withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")).withColumn("cell", meets)
    return (cells.select("bucket", "class", "component", "signature", "shingles", "cell.*")
            .groupBy("bucket", "row_block", "column_block")
            .applyInPandas(lambda rows: _compare_block(rows, rule), "left binary, right binary"))


def mark_near_duplicates(spark: SparkSession, documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents`` (``doc_id``, ``text``).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text shorter than a
    shingle has one shingle of all its words. A null or blank text has an empty set: it is linked with nothing and kept.
    ``component_id`` is the least doc_id of the component; rows without doc_id take part but never name one.
    ``kept`` holds for the rows whose doc_id is the component's (repeated rows share it). Other columns are ignored.
    """
    signed = in_small_batches(documents).select("doc_id", "text").mapInArrow(
        lambda batches: _sign(batches, rule), "doc_id long, n_shingles long, class binary, signature binary")
    signed = store(spark, signed, "dedup-signatures")
    classes = (signed.where("class is not null").groupBy("class")
               .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                    F.first("signature").alias("signature")))
    classes = store(spark, classes, "dedup-classes")
    bands = classes.select("class", "signature", "n_shingles").mapInArrow(
        lambda batches: _bands(batches, rule), "bucket long, class binary, n_shingles long")
    buckets = _with_hubs(spark, bands)
    sets = _full_sets(spark, documents, classes, buckets, rule)

    to_hubs = buckets.where("class != hub").select(F.col("hub").alias("left"), F.col("class").alias("right")).distinct()
    signature = classes.select("class", "signature")
    likely = (to_hubs.join(signature.toDF("left", "left_signature"), "left")
              .join(signature.toDF("right", "right_signature"), "right")
              .select("left", "right", "left_signature", "right_signature")
              .mapInArrow(lambda batches: _agreeing(batches, rule), "left binary, right binary"))
    links = store(spark, _confirmed(likely, sets, rule), "dedup-links")
    roots = connected_components(spark, links)
    further = _confirmed(_across_components(spark, buckets, classes, sets, roots, rule).distinct(), sets, rule)
    roots = connected_components(spark, links.union(further))

    placed = classes.select("class", "first_id").join(roots, classes["class"] == roots["node"], "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root"))
    placed = store(spark, placed, "dedup-placed")
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store(spark, placed.join(names, "root").select("class", "component_id"), "dedup-named")
    found = signed.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    component = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """One row of each component, with all its columns: the one that names it. Rows that repeat it go too."""
    kept = mark_near_duplicates(spark, documents, rule).where("kept").groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = store(spark, kept, "dedup-kept").withColumnRenamed("doc_id", "kept_id")
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("copy"))
    same = F.col("own_id").eqNullSafe(F.col("kept_id"))
    single, repeated = (kept.where(condition).select("kept_id") for condition in ("rows = 1", "rows > 1"))
    found = rows.join(sent_if_small(single), same, "left_semi")
    if not repeated.isEmpty():  # only these rows are compared with each other
        found = found.union(rows.join(sent_if_small(repeated), same, "left_semi").dropDuplicates(["own_id", "copy"]))
    return found.select("document.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate component: see ``mark_near_duplicates``."""
    return mark_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"))
