"""Sinks: CSV outputs, the saved baseline, message topics and per-user sample logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.session import run_folder


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Whatever reads it several times computes it once, and a join with it can be broadcast or split by its real size.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a result that is the same each time, unless an earlier attempt has finished writing it.

    What an attempt that broke off has left is not read by Spark, so nothing has to be removed. With ``partition_by``, rows are first brought
    together by that column: otherwise every task would write a small file for every value.
    """
    spark = df.sparkSession
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        if partition_by:
            df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
        else:
            df.write.mode("append").parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write part files of comma-separated text; by default refuse an existing path."""
    df.write.mode(mode).option("header", header).csv(path)


def write_baseline(baseline: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save the baseline as a headed CSV table; ``token`` stays text so leading zeros survive."""
    baseline.write.mode(mode).option("header", True).csv(path)


def publish_messages(messages: DataFrame, target: str, topic: str | None = None,
                     kafka_servers: str | None = None, mode: str = "append") -> None:
    """Publish ``(key, value)`` messages in batch.

    With ``kafka_servers`` the rows go to a Kafka topic (the Kafka connector
    must be on the classpath); otherwise they are appended as Parquet files
    below ``target``, one folder per topic.
    """
    if kafka_servers:
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", topic or "stream1").save())
        return
    out = f"{target.rstrip('/')}/{topic}" if topic else target
    messages.write.mode(mode).parquet(out)


def write_sample_logs(samples: DataFrame, path: str, columns: list[str], keys: tuple[str, ...] = ("token",),
                      mode: str = "errorifexists") -> None:
    """Write per-user sample files as comma-space lines, one folder per token (or per value of all ``keys``)."""
    line = F.concat_ws(", ", *[F.col(c).cast("string") for c in columns]).alias("value")
    samples.select(*[F.col(k).cast("string") for k in keys], line).write.mode(mode).partitionBy(*keys).text(path)
