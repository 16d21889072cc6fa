"""Streaming telemetry queries: echo, running statistics, feature-stream join and attention scoring.

The operators are the batch ones applied to a stream; only sinks and the
stream-specific joins live here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import box_area, center_distance
from sightline.functions.scoring import detection_ratio
from sightline.operators import scoring, telemetry


#: What joining feature streams reads of a record, and what it returns.
JOINED_FIELDS = ["token", "time", "ts", "confidence", "x", "y", "w", "h", "img_cnt", "face_cnt", "eye_cnt"]
JOINED_SCHEMA = ("token string, time string, confidence double, x double, y double, wh double, dist double, area double, img_cnt double, "
                 "face_ratio double, eye_ratio double")


def echo_messages(messages: DataFrame) -> DataFrame:
    """Every message as text key and value, with its partition and offset."""
    d = telemetry.decode_messages(messages)
    return d.select("partition", "offset", "key", "value")


def running_stream_stats(records: DataFrame) -> DataFrame:
    """One ungrouped running aggregate over all records seen so far (complete output mode)."""
    return records.agg(
        F.min("confidence").alias("confidence_min"), F.avg("confidence").alias("confidence_mean"),
        F.count(F.lit(1)).alias("count"),
        *[F.avg(k).alias(f"{k}_mean") for k in ("x", "y", "w", "h", "img_cnt", "face_cnt", "eye_cnt")],
    ).select("confidence_min", "confidence_mean", "count", "x_mean", "y_mean", "w_mean", "h_mean",
             "img_cnt_mean", "face_cnt_mean", "eye_cnt_mean")


def join_feature_streams(conf: DataFrame, geometry: DataFrame, counts: DataFrame,
                         watermark: str | None = None) -> DataFrame:
    """Inner join of three feature streams on token and interval time.

    Inputs are three streams of parsed records, or tables of them. Each matching triple gives a
    row, so repeated records multiply. With ``watermark`` (for example
    "2 minutes"), state older than the watermark is dropped and later rows may
    be ignored; without it nothing is dropped and state grows with the input.
    """
    c = F.col

    def side(df: DataFrame, cols: list) -> DataFrame:
        d = df.select("token", "time", "ts", *cols)
        return d.withWatermark("ts", watermark) if watermark else d

    a = side(conf, ["confidence"]).alias("a")
    b = side(geometry, ["x", "y", c("w").alias("wh"),
                        center_distance(c("x"), c("y"), c("w"), c("h")).alias("dist"),
                        box_area(c("w"), c("h")).alias("area")]).alias("b")
    k = side(counts, ["img_cnt", detection_ratio(c("face_cnt"), c("img_cnt")).alias("face_ratio"),
                      detection_ratio(c("eye_cnt"), c("img_cnt")).alias("eye_ratio")]).alias("k")
    ab = a.join(b, (c("a.token") == c("b.token")) & (c("a.time") == c("b.time")))
    abk = ab.join(k, (c("a.token") == c("k.token")) & (c("a.time") == c("k.time")))
    return abk.select(c("a.token").alias("token"), c("a.time").alias("time"), "a.confidence", "b.x", "b.y", "b.wh",
                      "b.dist", "b.area", "k.img_cnt", "k.face_ratio", "k.eye_ratio")


def score_messages(messages: DataFrame, baseline: DataFrame) -> DataFrame:
    """Verdict messages (key = token, value = JSON) for every parsed record of an enrolled user."""
    features = telemetry.telemetry_features(telemetry.parse_telemetry(messages))
    return scoring.encode_verdicts(scoring.score_attention(features, baseline))


def message_writer(messages: DataFrame, target: str, topic: str, kafka_servers: str | None = None):
    """A streaming writer publishing ``(key, value)`` messages to a Kafka topic, or to Parquet files below ``target``.

    The Kafka path needs the Kafka connector on the classpath; the file path
    is exactly-once through the file sink's commit log.
    """
    if kafka_servers:
        return (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary")).writeStream
                .format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic))
    return messages.writeStream.format("parquet").option("path", f"{target.rstrip('/')}/{topic}")
