"""Recalibration as a stream: equal to the batch job over restarts, and patient with late events."""

import tempfile

from pyspark.sql import functions as F

from sightline.plans import recalibration, streams
from sightline.sources.tables import read_table
from sightline.streaming.recalibration import SAMPLE_SCHEMA, recalibration_samples_stream
from sightline.streaming.runner import run_stream
from tests.conftest import data_root
from tests.test_streams import _link


def _rows(samples):
    return sorted(tuple(r) for r in samples.select("token", "version", "sample_file", "line_no", "line").collect())


def test_samples_equal_the_batch_job_over_restarts(spark):
    root, folder = data_root("sf0.01"), tempfile.mkdtemp(prefix="recalibration-")
    for table in ("cam_messages", "model_versions", "face_boxes"):
        _link(root, table, folder)
    batch = recalibration.recalibrate_users(spark, root)
    frames = read_table(spark, root, "face_frames")
    trained = batch.where("sample_file = 'train_frames.txt'").select(F.col("line").cast("long").alias("frame_id"))
    middle = F.lit(frames.join(trained, "frame_id").agg(F.min_by("ts", F.col("frame_id"))).first()[0]) + F.expr("INTERVAL 1 SECOND")
    sizes = []
    for part in (F.col("ts") <= middle, F.col("ts") > middle):  # a restart in the middle of a collection
        frames.where(part).write.mode("append").parquet(f"{folder}/face_frames.parquet")
        found = streams.recalibrate_users_stream(spark, folder, state=f"{folder}/state")
        sizes.append(found.count())
    assert sizes[0] < sizes[1]
    assert _rows(found) == _rows(batch)


def test_frames_wait_for_events_that_come_later(spark):
    """Made-up frames, one a second, all sent twice; the event of second 50 arrives with the second half."""
    work = tempfile.mkdtemp(prefix="late-events-")
    at = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id"))
    frames = spark.range(600).select(F.col("id").alias("frame_id"), F.lit("a").alias("token"), at.alias("ts"), (F.col("id") % 2 == 0).alias("has_face"),
                                     F.lit(None).cast("boolean").alias("has_eye"), F.lit(1.5).alias("confidence"))
    boxes = frames.select("frame_id", F.lit(0).alias("box_idx"), *[F.lit(k).alias(c) for k, c in enumerate("xywh", 1)])
    events = spark.range(50, 51).select(F.lit("a").alias("token"), at.alias("ts"), F.lit(2).alias("version"), F.lit("retrain").alias("action"))

    def send(lo, hi):
        for _ in range(2):
            frames.where(F.col("frame_id").between(lo, hi - 1)).write.mode("append").parquet(f"{work}/frames")
        stream = spark.readStream.schema(frames.schema).parquet(f"{work}/frames")
        found = recalibration_samples_stream(stream, boxes, spark.readStream.schema(events.schema).parquet(f"{work}/events"), delay_s=280, utc_offset_hours=0)
        run_stream(found.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")

    events.limit(0).write.parquet(f"{work}/events")
    send(0, 300)
    events.write.mode("append").parquet(f"{work}/events")
    send(300, 600)
    assert spark.read.schema(SAMPLE_SCHEMA).parquet(f"{work}/out").count() == 0  # 135 of 200 frames so far; the rest waits
    send(600, 600)
    frames = frames.unionByName(frames.limit(1).select((F.lit(900)).cast("long").alias("frame_id"), "token", F.timestamp_seconds(F.lit(1_700_000_900)).alias("ts"),
                                                       "has_face", "has_eye", "confidence"))
    send(900, 901)
    found = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{work}/out")
    ids = [int(r.line) for r in found.where("sample_file = 'train_frames.txt'").orderBy("line_no").collect()]
    assert ids == list(range(52, 252, 2))
    assert {r.sample_file: r["count"] for r in found.groupBy("sample_file").count().collect()} == {
        "rectangle_coord.txt": 200, "train_frames.txt": 100, "confidence.txt": 100, "count.txt": 200}
    assert {r.line for r in found.where("sample_file = 'count.txt' AND line_no < 200").collect()} == {"2, 1, 0"}
