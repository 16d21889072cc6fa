"""Frame summaries from a stream that lose no frame, however late it arrives.

A summary is sent once the newest frame is ``delay`` ahead of its end. If frames of it arrive after that, the summary is sent again, corrected.
Frames are kept on disk by hour, so no state grows with history: each micro-batch reads the hours whose intervals it closes or corrects.
Frames sent twice count once, even if they arrive far apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sightline.operators import frames as fr
from sightline.sources.sinks import stored, write_once

INTERVAL_S = 5


def _hour(time: Column) -> Column:
    return F.date_format(time, "yyyyMMddHH").cast("int")


def _end(time: Column) -> Column:
    """The end of the interval that a time falls in."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(time) / INTERVAL_S) + 1) * INTERVAL_S)


def _latest(spark: SparkSession, folder: str, epoch: int, batch: DataFrame):
    """The newest frame time before this micro-batch and with it; kept for the next one."""
    before = spark.read.parquet(f"{folder}/latest/{epoch - 1}").first()["ts"] if epoch else None
    now = batch.agg(F.max("ts").alias("ts"))
    if before is not None:
        now = now.select(F.greatest("ts", F.lit(before)).alias("ts"))
    write_once(now, f"{folder}/latest/{epoch}")
    return before, spark.read.parquet(f"{folder}/latest/{epoch}").first()["ts"]


def send_summaries(batch: DataFrame, epoch: int, boxes: DataFrame, folder: str, delay: str) -> None:
    """Add a micro-batch of frames, and write the record lines of all intervals that it closes or changes.

    Everything a micro-batch writes lies under its number: if it is run again after a failure, it writes only what is missing.
    """
    spark, wait = batch.sparkSession, F.expr(f"INTERVAL {delay}")
    write_once(batch.withColumn("hour", _hour(F.col("ts"))), f"{folder}/frames/epoch={epoch}", partition_by="hour")
    before, now = _latest(spark, folder, epoch, batch)
    seen = spark.read.schema(f"{_columns(batch)}, epoch int, hour int").option("basePath", f"{folder}/frames").parquet(f"{folder}/frames").where(
        F.col("epoch") <= epoch).drop("epoch")
    end, closed = _end(F.col("ts")), F.lit(now).cast("timestamp") - wait
    rows = seen.where((end <= closed) & (F.col("hour") <= _hour(closed)))
    if before is not None:
        sent = F.lit(before) - wait
        late = stored(spark, batch.where(end <= sent).select("token", end.alias("_end"), _hour(F.col("ts")).alias("_hour")).distinct(), "late-intervals")
        hours = [r["_hour"] for r in late.select("_hour").distinct().collect()]  # one number per hour
        again = rows.where(F.col("hour").isin(hours)).withColumn("_end", end).join(late.drop("_hour"), ["token", "_end"], "left_semi").drop("_end")
        rows = rows.where((end > sent) & (F.col("hour") >= _hour(sent))).unionByName(again)
    observations = fr.frame_observations(rows.drop("hour"), boxes)
    write_once(fr.summary_lines(fr.summarize_frames(observations)), f"{folder}/out/epoch={epoch}")


def _columns(table: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in table.dtypes)


def summary_writer(frames: DataFrame, boxes: DataFrame, folder: str, delay: str = "1 hour") -> DataStreamWriter:
    """A writer that turns a stream of frames into record lines below ``folder``: ``(token, window_start, line)``.

    A frame's boxes must be in ``boxes`` when its interval is sent.
    """

    def send(batch: DataFrame, epoch: int) -> None:
        kept = batch.persist()
        try:
            send_summaries(kept, epoch, boxes, folder, delay)
        finally:
            kept.unpersist()

    return frames.writeStream.foreachBatch(send)


def latest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The last line sent for every interval."""
    sent = spark.read.option("basePath", f"{folder}/out").parquet(f"{folder}/out")
    last = F.max_by(F.struct("window_start", "line"), "epoch").alias("last")
    return sent.groupBy("token", F.col("window_start").alias("_start")).agg(last).select("token", "last.*")
