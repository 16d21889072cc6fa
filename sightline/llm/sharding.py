"""Deal documents out to shards of nearly equal bytes by histogram sort.

Every document gets a sort key: the high half comes from its text, so that equal texts are neighbours, the low half from its
id. Between them, the shards' boundaries (splitters) are searched for by counting: the bytes below a few
thousand candidate boundaries are summed up over all partitions, the two candidates around each splitter enclose the next
round's, and a splitter is final once it is close enough to its target. Rows move once, when the splitters are known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sightline.llm.storage import store

SHARDS = 24
#: Bytes that a splitter may be off, as a share of a shard.
TOLERANCE = 0.001
#: Bits of the key that one round of probes resolves.
PROBE_BITS = 12
KEY_BITS = 60
SLOT_ROWS = 50_000
#: Text in one task when whole documents are dealt out.
PART_BYTES = 128 << 20
ROW_BYTES = 8


def sort_key(doc_id: Column, text: Column) -> Column:
    """60 bits: 30 of the text's hash, then 30 of the hash of id and text."""
    high = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit((1 << 30) - 1))
    return F.shiftleft(high, 30).bitwiseOR(F.xxhash64(doc_id, text).bitwiseAND(F.lit((1 << 30) - 1)))


def find_splitters(keyed: DataFrame, shards: int) -> list[int]:
    """``shards - 1`` keys in order: shard k holds the keys from splitter k-1 (included) to splitter k."""
    total = keyed.agg(F.sum("size")).first()[0] or 0
    allowed = TOLERANCE * total / shards
    final: dict[int, int] = {}
    # Brackets by their lowest key: the bytes below it, and the splitters that lie within.
    brackets, shift = {0: (0, list(range(1, shards)))}, KEY_BITS - PROBE_BITS
    while brackets and total:
        width = shift + PROBE_BITS
        inside = F.shiftright("key", width).isin([low >> width for low in brackets])
        counted = keyed.where(inside).groupBy(F.shiftright("key", shift).alias("probe")).agg(F.sum("size").alias("size"))
        sizes = sorted((row["probe"] << shift, row["size"]) for row in counted.collect())  # 4096 a bracket at most
        following = {}
        for low, (below, splitters) in brackets.items():
            steps = [(key, size) for key, size in sizes if low <= key < low + (1 << width)]
            for k in splitters:
                target, reached = k * total / shards, below
                for key, size in steps:
                    if reached + size >= target:
                        break
                    reached += size
                ends = ((abs(reached - target), key), (abs(reached + size - target), key + (1 << shift)))
                if min(ends)[0] <= allowed or shift == 0:
                    final[k] = min(ends)[1]
                else:
                    following.setdefault(key, (reached, []))[1].append(k)
        brackets, shift = following, max(0, shift - PROBE_BITS)
    return [final.get(k, 0) for k in range(1, shards)]


def _shard_keys(spark: SparkSession, documents: DataFrame) -> DataFrame:
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), sort_key(F.col("doc_id"), F.col("text")).alias("key"),
                             size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return store(spark, keyed, "shard-keys")


def shard_of(key: Column, splitters: list[int]) -> Column:
    return reduce(lambda a, b: a + b, [(key >= s).cast("int") for s in splitters], F.lit(0))


def deal_to_shards(spark: SparkSession, documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``documents`` with their shard (instead of a column of that name), in tasks that hold parts of one shard each."""
    keyed = _shard_keys(spark, documents)
    total = keyed.agg(F.sum("size")).first()[0] or 0
    splitters, parts = find_splitters(keyed, shards), -(-total // (shards * PART_BYTES)) or 1
    key = sort_key(F.col("doc_id"), F.col("text"))
    shard = shard_of(key, splitters)
    task = shard * parts + F.pmod(key.bitwiseAND(F.lit((1 << 30) - 1)), F.lit(parts))
    return documents.withColumn("shard", shard).repartitionById(shards * parts, task.cast("int"))


def shard_documents(spark: SparkSession, documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``(doc_id, key, size, text_crc32, shard, slot)`` for every row of ``documents`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes (none if null) plus 8. Shards differ by about 0.2 % of a shard, or by one document if that is
    larger. Equal texts share a shard unless their group is larger than the tolerance and lies across a splitter. ``slot`` numbers
    a shard's rows from 0 without gaps. Repeated rows each get a slot; an empty table gives none. Other columns are ignored.
    """
    keyed = _shard_keys(spark, documents)
    shard = shard_of(F.col("key"), find_splitters(keyed, shards))

    # A shard's rows are numbered in parts of some 50,000, dealt by the id's half of the key: a common text is spread out too.
    parts = max(1, keyed.count() // (shards * SLOT_ROWS))
    placed = keyed.withColumn("shard", shard).withColumn("part", F.pmod(F.col("key").bitwiseAND(F.lit((1 << 30) - 1)), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id")) - 1
    return (placed.withColumn("within", within).join(store(spark, offsets, "shard-offsets"), ["shard", "part"])
            .select("doc_id", "key", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).cast("long").alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document. Sizes decide (``law`` is ``bytes``), so another number of shards moves many rows
    and ``grown_shard`` is not given."""
    found = shard_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
