"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sightline.session import run_folder


def store(spark: SparkSession, table: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps start from the files: nothing before them runs again when an executor is lost, and
    the planner knows the table's real size.
    """
    folder = run_folder(spark, name)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


#: Narrow rows (ids and hashes) that may be sent to every executor: some 60 MB.
BROADCAST_ROWS = 1_000_000


def sent_if_small(table: DataFrame, entries: Column | None = None) -> DataFrame:
    """A stored table of narrow rows as the small side of a join with whole texts.

    While it is small, it goes to the texts. Beyond that, both sides are shuffled. ``entries`` counts the narrow items of a
    row that holds several.
    """
    size = table.count() if entries is None else table.agg(F.sum(entries)).first()[0] or 0
    return F.broadcast(table) if size <= BROADCAST_ROWS else table


#: Text that one Python task is sent at once; Spark's own limits count rows first, however long they are.
BATCH_BYTES = 8 << 20


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, on their way to Python tasks, with the session's Arrow batches held to ``BATCH_BYTES``.

    A batch exists twice, in the executor's JVM and in the Python worker, and both keep the memory for later tasks.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts
