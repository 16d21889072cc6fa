"""The telemetry topic as a stream: from Kafka when the connector is available, else from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.tables import SCHEMAS


def read_message_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                        options: dict[str, str] | None = None) -> DataFrame:
    """Messages ``(key, value, topic, partition, offset, timestamp, timestampType)`` as a stream.

    ``fmt="kafka"`` subscribes to topic ``stream1`` from the earliest offset
    unless ``options`` say otherwise (``kafka.bootstrap.servers`` is
    required). Any other format reads new files below ``path`` with the
    declared message schema, the same columns a Kafka source yields.
    """
    options = dict(options or {})
    if fmt == "kafka":
        opts = {"subscribe": "stream1", "startingOffsets": "earliest"} | options
        return spark.readStream.format("kafka").options(**opts).load()
    return spark.readStream.schema(SCHEMAS["cam_messages"]).format(fmt).options(**options).load(path)
