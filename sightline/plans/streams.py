"""Streaming jobs over the telemetry topic, run to completion over what has arrived.

Each job reads ``cam_messages`` as a stream with its declared schema, runs
with an ``availableNow`` trigger and a checkpoint, writes to an exactly-once
sink and returns the sink's contents. Jobs with a ``state`` parameter keep
checkpoint and sink in that folder: a later run with the same folder resumes
where the last one stopped. Without it, every run starts from the first message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import baseline as bl
from sightline.operators import telemetry as tl
from sightline.plans.attention import (_WS, ATTENTIVE_INTERVALS_SQL, SAMPLE_MEASURES_SQL, TELEMETRY_RECORDS_SQL, _mean_std_sql,
                                       save_baseline)
from sightline.plans.drift import DETECT_MODEL_DRIFT_SQL
from sightline.session import run_folder, prepare_session
from sightline.sources.messages import read_message_stream
from sightline.sources.sinks import stored, write_baseline, write_once
from sightline.sources.tables import read_table, read_table_stream
from sightline.sources.text import read_baseline
from sightline.streaming import state as st
from sightline.streaming import telemetry as stl
from sightline.streaming.recalibration import SAMPLE_SCHEMA, recalibration_samples_stream
from sightline.streaming.runner import run_stream
from sightline.streaming.summaries import summary_writer


#: Files of one micro-batch in the jobs with per-user state: a user's rows of one micro-batch are sorted in one task.
FILES_PER_TRIGGER = 16


def _file_sink(df: DataFrame, folder: str, mode: str = "append") -> None:
    writer = df.writeStream.outputMode(mode).format("parquet").option("path", f"{folder}/out")
    run_stream(writer, f"{folder}/checkpoint")


def echo_messages(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Every message of the topic as text, as a connectivity check."""
    prepare_session(spark)
    folder = state or run_folder(spark, "echo")
    _file_sink(stl.echo_messages(read_table_stream(spark, root, "cam_messages")), folder)
    return spark.read.parquet(f"{folder}/out")


def running_stream_stats(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The complete running aggregate over all records, rewritten after every micro-batch."""
    prepare_session(spark)
    folder = state or run_folder(spark, "running-stats")
    records = tl.parse_telemetry(read_table_stream(spark, root, "cam_messages"))
    out = f"{folder}/out"

    def write_latest(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = stl.running_stream_stats(records).writeStream.outputMode("complete").foreachBatch(write_latest)
    run_stream(writer, f"{folder}/checkpoint")
    return spark.read.parquet(out)


def join_feature_streams(spark: SparkSession, root: str, watermark: str | None = None,
                         state: str | None = None) -> DataFrame:
    """Three feature streams of the same records joined back on user and interval time (append mode).

    With ``watermark``, Spark's state store holds the records that can still match. Without it every record can match forever, so the
    records are kept in a table by day instead: each micro-batch is joined with itself and with earlier records of its users and times.
    """
    prepare_session(spark)
    folder = state or run_folder(spark, "feature-join")
    if watermark:
        streams = [tl.parse_telemetry(read_table_stream(spark, root, "cam_messages")) for _ in range(3)]
        _file_sink(stl.join_feature_streams(*streams, watermark=watermark), folder)
        return spark.read.parquet(f"{folder}/out")

    def append_matches(batch: DataFrame, epoch: int) -> None:
        write_once(batch.withColumn("day", F.translate(F.substring("time", 1, 10), "/", "-")), f"{folder}/records/epoch={epoch}", "day")
        schema = batch.schema.add("epoch", "long").add("day", "string")
        records = spark.read.schema(schema).option("basePath", f"{folder}/records").parquet(f"{folder}/records")
        new = records.where(F.col("epoch") == epoch)
        matches = stl.join_feature_streams(new, new, new)
        if epoch:
            old = records.where(F.col("epoch") < epoch).join(new.select("day", "token", "time").distinct(), ["day", "token", "time"], "left_semi")
            both = old.unionByName(new)
            matches = (stl.join_feature_streams(new, both, both).unionAll(stl.join_feature_streams(old, new, both))
                       .unionAll(stl.join_feature_streams(old, old, new)))
        write_once(matches, f"{folder}/out/{epoch}")

    records = tl.parse_telemetry(read_table_stream(spark, root, "cam_messages")).select(*stl.JOINED_FIELDS)
    run_stream(records.writeStream.foreachBatch(append_matches), f"{folder}/checkpoint")
    return spark.read.schema(stl.JOINED_SCHEMA).option("recursiveFileLookup", True).parquet(f"{folder}/out")


def score_attention_stream(spark: SparkSession, root: str, kafka_servers: str | None = None,
                           state: str | None = None) -> DataFrame:
    """Score incoming messages against the saved baselines and publish verdicts; quarantine bad lines.

    Two queries share the source: verdicts go to topic ``stream2`` and
    malformed lines to a rejects table, each with its own checkpoint so a
    restart neither loses nor repeats output. With ``kafka_servers``, messages
    come from topic ``stream1`` there instead of the table.
    """
    prepare_session(spark)
    folder = state or run_folder(spark, "scoring")
    baseline = read_baseline(spark, save_baseline(spark, root))

    def messages() -> DataFrame:
        if kafka_servers:
            return read_message_stream(spark, options={"kafka.bootstrap.servers": kafka_servers})
        return read_table_stream(spark, root, "cam_messages")

    verdicts = stl.score_messages(messages(), baseline)
    run_stream(stl.message_writer(verdicts, f"{folder}/topics", "stream2", kafka_servers),
               f"{folder}/checkpoint-verdicts")
    rejects = tl.telemetry_rejects(messages())
    run_stream(rejects.writeStream.format("parquet").option("path", f"{folder}/rejects"),
               f"{folder}/checkpoint-rejects")
    if kafka_servers:
        return baseline.sparkSession.read.format("kafka").option("kafka.bootstrap.servers", kafka_servers) \
            .option("subscribe", "stream2").load().selectExpr("CAST(key AS STRING) AS key",
                                                             "CAST(value AS STRING) AS value")
    return spark.read.parquet(f"{folder}/topics/stream2").select("key", "value")


def detect_model_drift_stream(spark: SparkSession, root: str, state: str | None = None,
                              files_per_trigger: int = FILES_PER_TRIGGER, delay_s: float = 0) -> DataFrame:
    """Drift events from the telemetry stream with per-user state kept across micro-batches.

    With ``delay_s``, records wait so many seconds for earlier ones that are still on their way.
    """
    prepare_session(spark)
    folder = state or run_folder(spark, "drift-stream")
    records = tl.parse_telemetry(read_table_stream(spark, root, "cam_messages", files_per_trigger))
    events = st.detect_drift_stream(records, read_table(spark, root, "model_versions"), delay_s=delay_s)
    _file_sink(events, folder)
    return spark.read.parquet(f"{folder}/out")


def frames_to_messages_stream(spark: SparkSession, root: str, delay: str = "1 hour", state: str | None = None,
                              files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Frames summarised as they arrive, then packed twelve summaries at a time with per-user pending state.

    Two chained queries: the first writes each 5-second summary once the newest frame is ``delay`` ahead of its end, and once more
    if frames of it come later still; the second packs the summaries in the order in which they were written. The boxes of a
    frame must be in their table when the frame arrives.
    """
    prepare_session(spark)
    folder = state or run_folder(spark, "frames-stream")
    frames = read_table_stream(spark, root, "face_frames", files_per_trigger)
    run_stream(summary_writer(frames, read_table(spark, root, "face_boxes"), f"{folder}/summaries", delay), f"{folder}/summaries/checkpoint")
    summaries = spark.readStream.schema("token string, window_start timestamp, line string").option("recursiveFileLookup", True)
    _file_sink(st.pack_messages_stream(summaries.parquet(f"{folder}/summaries/out")), f"{folder}/packed")
    return spark.read.schema(st.PACK_SCHEMA).parquet(f"{folder}/packed/out")


def recalibrate_users_stream(spark: SparkSession, root: str, state: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER,
                             delay_s: float = 0) -> DataFrame:
    """Fresh samples for users whose model has drifted, as soon as enough of their frames have arrived.

    Two chained queries: the first finds drift events in the telemetry, the second collects the frames that follow each 'retrain' event.
    Frames wait ``delay_s`` seconds for events that are found later than they are sent.
    """
    prepare_session(spark)
    folder = state or run_folder(spark, "recalibration-stream")
    detect_model_drift_stream(spark, root, f"{folder}/drift", files_per_trigger)
    events = spark.readStream.schema("token string, ts timestamp, version int, action string").parquet(f"{folder}/drift/out")
    frames = read_table_stream(spark, root, "face_frames", files_per_trigger)
    _file_sink(recalibration_samples_stream(frames, read_table(spark, root, "face_boxes"), events, delay_s), f"{folder}/samples")
    return spark.read.schema(SAMPLE_SCHEMA).parquet(f"{folder}/samples/out")


def ingest_enrolments(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Take in enrolment samples as they are uploaded, keep every user's baseline current, and show who can be scored.

    A line counts once, however often and far apart it is uploaded. Each micro-batch stores its accepted lines by user and its unusable ones, and
    merges its moments with those so far; earlier lines are not read again. The baselines of all ready users are saved for the scorer.
    """
    prepare_session(spark)
    folder = state or run_folder(spark, "enrolments")

    def take_in(batch: DataFrame, epoch: int) -> None:
        lines = stored(spark, bl.measured_lines(batch), "sample-lines")
        write_once(lines.where("usable").select("token", "sample_file", "line"), f"{folder}/accepted/epoch={epoch}")
        write_once(lines.where(~F.col("usable")).select("token", "sample_file", "line"), f"{folder}/rejects/epoch={epoch}")
        moments = bl.sample_moments(lines)
        if epoch:
            moments = bl.merge_moments(spark.read.parquet(f"{folder}/moments/{epoch - 1}"), moments)
        write_once(moments, f"{folder}/moments/{epoch}")
        write_once(spark.range(1).select(F.lit(epoch).alias("epoch")), f"{folder}/done/epoch={epoch}")

    samples = read_table_stream(spark, root, "enrol_samples").dropDuplicates(["token", "sample_file", "line_no", "line"])
    run_stream(samples.writeStream.foreachBatch(take_in), f"{folder}/checkpoint")
    last = spark.read.parquet(f"{folder}/done").agg(F.max("epoch")).first()[0]
    found = bl.baseline_of_moments(spark.read.parquet(f"{folder}/moments/{last}"))
    write_baseline(found.where("ready").select(*bl.BASELINE_COLUMNS), f"{folder}/baseline-{last}", mode="ignore")
    return found


# The same results stated in DuckDB SQL, used by the tests.

ECHO_MESSAGES_SQL = 'SELECT "partition", "offset", decode(key) AS key, decode(value) AS value FROM cam_messages'

RUNNING_STREAM_STATS_SQL = f"""
SELECT min(confidence) AS confidence_min, avg(confidence) AS confidence_mean, count(*) AS count,
       avg(x) AS x_mean, avg(y) AS y_mean, avg(w) AS w_mean, avg(h) AS h_mean, avg(img_cnt) AS img_cnt_mean,
       avg(face_cnt) AS face_cnt_mean, avg(eye_cnt) AS eye_cnt_mean
FROM ({TELEMETRY_RECORDS_SQL})
"""

JOIN_FEATURE_STREAMS_SQL = f"""
SELECT a.token, a.time, a.confidence, b.x, b.y, b.w AS wh,
       sqrt(power(b.x + b.w / 2 - 240, 2) + power(b.y + b.h / 2 - 180, 2)) AS dist, b.w * b.h AS area,
       k.img_cnt, CASE WHEN k.img_cnt = 0 THEN 0.0 ELSE k.face_cnt / k.img_cnt END AS face_ratio,
       CASE WHEN k.img_cnt = 0 THEN 0.0 ELSE k.eye_cnt / k.img_cnt END AS eye_ratio
FROM ({TELEMETRY_RECORDS_SQL}) a
JOIN ({TELEMETRY_RECORDS_SQL}) b ON a.token = b.token AND a.time = b.time
JOIN ({TELEMETRY_RECORDS_SQL}) k ON a.token = k.token AND a.time = k.time
"""

SCORE_ATTENTION_STREAM_SQL = f"""
SELECT token AS key,
       '{{"token":' || to_json(token) || ',"time":' || to_json(time)
       || CASE WHEN result IS NULL THEN '' ELSE ',"result":' || CAST(result AS VARCHAR) END || '}}' AS value
FROM ({ATTENTIVE_INTERVALS_SQL})
"""

# With records arriving in time order (one micro-batch here), the stream's events are the batch events.
DRIFT_EVENTS_STREAM_SQL = DETECT_MODEL_DRIFT_SQL

INGEST_ENROLMENTS_SQL = f"""
WITH lines AS (SELECT DISTINCT token, sample_file, line_no, line FROM enrol_samples),
measures AS ({SAMPLE_MEASURES_SQL}),
usable AS (
  SELECT token, count(*) AS n, count(*) FILTER (WHERE sample_file = 'count.txt') AS count_lines,
         count(*) FILTER (WHERE sample_file = 'confidence.txt') AS confidence_lines,
         count(*) FILTER (WHERE sample_file = 'rectangle_coord.txt') AS box_lines,
         {_mean_std_sql([(m, 'w' if m == 'wh' else m) for m in bl.BASELINE_MEASURES])}
  FROM measures GROUP BY token)
SELECT a.token, coalesce(count_lines, 0) AS count_lines, coalesce(confidence_lines, 0) AS confidence_lines, coalesce(box_lines, 0) AS box_lines,
       a.n - coalesce(u.n, 0) AS rejected_lines, coalesce(least(count_lines, confidence_lines, box_lines) > 0, false) AS ready,
       {', '.join(bl.BASELINE_COLUMNS[1:])}
FROM (SELECT token, count(*) FILTER (WHERE trim(line, {_WS}) <> '') AS n FROM lines GROUP BY token) a LEFT JOIN usable u ON a.token = u.token
"""
