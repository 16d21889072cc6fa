"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated up to ``MOST_REPEATS`` times. A document's virtual
finish time is the number of words its source has sent once half of it is through, divided by the source's target. Taking all
queues' documents in the order of these times keeps the sources in proportion at every point; the mix ends where the
budget of words is reached. As a document's middle decides, a source misses its target by half a document, not by a whole one.

Running totals over a source, or over the whole mix, are taken in ranges of equal width with a small table of range totals, so
no task holds a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sightline.llm.storage import sent_if_small, store
from sightline.llm.words import WORD_PATTERN

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(spark: SparkSession, sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)``: all words shared out by weight, no source above ``MOST_REPEATS`` times its own.

    ``sizes`` has one row ``(source, size)`` for each source. Sources take the weights in turn, in code point order with null last.
    What a full source cannot take is shared among the others by weight: the words for a weight of 1 rise until no further
    source is full. Only sums reach the driver, however many sources there are.
    """
    ranged = sizes.select("source", "size").repartitionByRange(F.col("source").isNull(), F.col("source"))
    ranged = store(spark, ranged.withColumn("part", F.spark_partition_id()), "mix-sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    parts = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").isNull(), "source"))
    turn = (F.col("before") + F.col("within") - 1) % len(WEIGHTS)
    weighed = store(spark, ranged.withColumn("within", within).join(F.broadcast(parts), "part").select(
        "source", "size", F.get(F.array(*map(F.lit, WEIGHTS)), turn.cast("int")).alias("weight")), "mix-weights")

    most = MOST_REPEATS * F.col("size")
    unit, rising = 0.0, True
    while rising:
        full = most <= F.lit(unit) * F.col("weight")
        left, weights = weighed.where("size > 0").agg(
            F.sum(F.col("size") - F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        level = left / weights if weights else unit
        unit, rising = level, level > unit
    return weighed.select("source", F.col("size").alias("source_size"),
                          F.least(most.cast("double"), F.lit(unit) * F.col("weight")).alias("target"))


def running_total(spark: SparkSession, rows: DataFrame, keys: list[str], at: Column, order: list[Column], value: str,
                  count: int) -> DataFrame:
    """``rows`` with ``total``: the sum of ``value`` up to and including each row, by key, in the given order.

    ``at`` lies in [0, 1) and leads the order. It cuts each key into ranges; only a range is ever sorted in one task.
    """
    ranges = max(1, count // RANGE_ROWS)
    rows = rows.withColumn("range", F.floor(at * ranges))
    sums = rows.groupBy(*keys, "range").agg(F.sum(value).alias("in_range"))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(k).alias(f"of_{k}") for k in keys), F.col("range").alias("of_range"),
                       F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*keys, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = F.col("range") == F.col("of_range")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"of_{k}"))
    return (rows.withColumn("within", F.sum(value).over(within)).join(store(spark, sums, "range-totals"), same)
            .withColumn("total", F.col("before") + F.col("within"))
            .drop("range", "of_range", "before", "within", *(f"of_{k}" for k in keys)))


def shuffled_place(seed: int) -> Column:
    return F.xxhash64("doc_id", "text", F.lit(seed))


def mix_sources(spark: SparkSession, documents: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies)`` for every row of ``documents`` (``doc_id``, ``text``, ``source``).

    ``size`` counts the words of the text (none if null), ``source_size`` and ``target`` those of its source and what the mix
    should take of it; ``copies`` is how often the mix takes the document, and ``taken`` the words it gets by that. The shuffled
    order is a hash of id, text and seed, so a rerun takes the same documents. Equal rows can differ in ``copies``, but always in
    the same numbers. A wordless document adds nothing and is taken once, so that mixing does not filter it out.
    """
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), shuffled_place(seed).alias("shuffled"))
    sized = store(spark, sized.withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    targets = source_targets(spark, sized.groupBy("source").agg(F.sum("size").alias("size"))).withColumnRenamed("source", "of_source")
    rows, budget = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    queued = sized.join(sent_if_small(targets), F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")

    unit = F.col("shuffled") / F.lit(2.0**64) + F.lit(0.5)
    order = [F.col("shuffled"), F.col("doc_id"), F.col("row")]
    sent = running_total(spark, queued.where("size > 0"), ["source"], F.least(unit, F.lit(1 - 1e-9)), order, "size", rows)
    passes = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1))).alias("pass")
    finish = (F.col("pass") * F.col("source_size") + F.col("total") - F.col("size") / 2) / F.col("target")
    # The budget is spent soon after time 1; a document with its middle beyond time 2 would give its source twice its target.
    offered = (sent.select("row", "doc_id", "size", "shuffled", "source_size", "target", "total", passes)
               .where("pass * source_size < target").withColumn("finish", finish).where("finish < 2"))
    offered = store(spark, offered.select("row", "doc_id", "size", "shuffled", "finish"), "mix-offers")
    merged = running_total(spark, offered, [], F.col("finish") / 2,
                           [F.col("finish"), F.col("shuffled"), F.col("doc_id"), F.col("row")], "size", MOST_REPEATS * rows)
    copies = merged.where(F.col("total") - F.col("size") / 2 <= budget).groupBy("row").agg(F.count("*").alias("copies"))
    times = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.coalesce("copies", F.lit(0))).cast("long")
    return (queued.join(copies, "row", "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("copies"), "shuffled"))


def take_mix(spark: SparkSession, documents: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` that the mix takes, with all their columns, each as often as it is taken."""
    copies = mix_sources(spark, documents, seed).groupBy("shuffled").agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct("*").alias("document"), shuffled_place(seed).alias("place")).dropDuplicates(["place"])
    taken = rows.join(store(spark, copies, "mix-copies"), F.col("place") == F.col("shuffled"))
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes of it: see ``mix_sources``."""
    return mix_sources(spark, spark.read.parquet(f"{folder}/documents.parquet")).drop("shuffled")
