"""Streaming jobs: equal to their batch forms, to DuckDB SQL, and across restarts."""

import datetime as dt
import json
import os
import random
import tempfile
import time
from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sightline.operators import drift as dr
from sightline.operators import scoring, telemetry
from sightline.plans import attention as A
from sightline.plans import drift as D
from sightline.plans import streams as S
from sightline.sources.tables import read_table, read_table_stream
from sightline.streaming import state as st
from sightline.streaming import telemetry as stl
from sightline.streaming.runner import run_stream
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (S.echo_messages, S.ECHO_MESSAGES_SQL),
    (S.running_stream_stats, S.RUNNING_STREAM_STATS_SQL),
    (S.join_feature_streams, S.JOIN_FEATURE_STREAMS_SQL),
    (S.score_attention_stream, S.SCORE_ATTENTION_STREAM_SQL),
    (S.detect_model_drift_stream, S.DRIFT_EVENTS_STREAM_SQL),
    (S.ingest_enrolments, S.INGEST_ENROLMENTS_SQL),
], ids=["echo", "running_stats", "feature_join", "scoring", "drift", "enrolments"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_matches_duckdb_sql(spark, job, sql, scale):
    root = data_root(scale)
    assert assert_same(job(spark, root), duck(root), sql, digits=8) > 0


def _verdicts_as_rows(df):
    out = []
    for r in df.collect():
        v = json.loads(r["value"])
        assert r["key"] == v["token"]
        assert list(v)[:2] == ["token", "time"]
        out.append((v["token"], v["time"], v.get("result")))
    return sorted(out, key=repr)


def test_scoring_stream_equals_batch(spark):
    root = data_root("sf0.01")
    streamed = _verdicts_as_rows(S.score_attention_stream(spark, root))
    batch = sorted(((r["token"], r["time"], r["result"]) for r in A.attentive_intervals(spark, root).collect()),
                   key=repr)
    assert streamed == batch


def test_drift_stream_equals_batch(spark):
    root = data_root("sf0.01")
    cols = ["token", "time", "ts", "version", "action"]
    a = sorted(tuple(r) for r in S.detect_model_drift_stream(spark, root).select(*cols).collect())
    b = sorted(tuple(r) for r in D.detect_model_drift(spark, root).select(*cols).collect())
    assert a == b and len(a) > 0


def replay_in_time_order(spark, df, ts_col: str, n_chunks: int, start_query, work: str) -> int:
    """Feed ``df`` to a stream in ``n_chunks`` time-ordered files, restarting the query after each file.

    ``start_query(stream)`` runs the streaming query to completion on what has
    arrived; its checkpoint carries state from one chunk to the next.
    """
    from pyspark.sql import functions as F

    micros = df.select(F.unix_micros(F.col(ts_col)).alias("t"))
    cuts = micros.approxQuantile("t", [i / n_chunks for i in range(1, n_chunks)], 0.0)
    edges = [None] + cuts + [None]
    live = os.path.join(work, "live")
    os.makedirs(live)
    fed = 0
    for i in range(n_chunks):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.unix_micros(F.col(ts_col)) >= edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.unix_micros(F.col(ts_col)) < edges[i + 1])
        stage = os.path.join(work, "stage", str(i))
        df.where(cond).coalesce(1).write.parquet(stage)
        for name in sorted(f for f in os.listdir(stage) if f.endswith(".parquet")):
            os.link(os.path.join(stage, name), os.path.join(live, f"chunk-{i:03d}-{name}"))
            fed += 1
        start_query(spark.readStream.schema(df.schema).parquet(live))
    return fed


def _split_messages(root: str, folder: str, n_parts: int) -> list[str]:
    """Write the message table as ``n_parts`` files in arrival order; returns the file paths (unwritten yet)."""
    table = pq.read_table(os.path.join(root, "cam_messages.parquet")).sort_by([("timestamp", "ascending")])
    os.makedirs(os.path.join(folder, "stage"))
    size = (table.num_rows + n_parts - 1) // n_parts
    staged = []
    for i in range(n_parts):
        path = os.path.join(folder, "stage", f"part-{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        staged.append(path)
    return staged


def test_scoring_stream_resumes_after_restart(spark):
    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="restart-")
    staged = _split_messages(root, work, 3)
    live = os.path.join(work, "live", "cam_messages.parquet")
    os.makedirs(live)
    baseline = A.baseline_from_samples(spark, root)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def run_once():
        stream = read_table_stream(spark, os.path.join(work, "live"), "cam_messages", max_files_per_trigger=1)
        writer = stl.score_messages(stream, baseline).writeStream.format("parquet").option("path", out)
        run_stream(writer, ckpt)

    os.link(staged[0], os.path.join(live, "part-0.parquet"))
    run_once()
    first = spark.read.parquet(out).count()
    os.link(staged[1], os.path.join(live, "part-1.parquet"))
    os.link(staged[2], os.path.join(live, "part-2.parquet"))
    run_once()
    got = _verdicts_as_rows(spark.read.parquet(out))
    want = sorted(((r["token"], r["time"], r["result"]) for r in A.attentive_intervals(spark, root).collect()),
                  key=repr)
    assert 0 < first < len(got)
    assert got == want


def test_drift_stream_over_many_batches_equals_batch(spark):
    """Records arriving in time order over several restarts give the batch events."""
    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="drift-")
    records = telemetry.parse_telemetry(read_table(spark, root, "cam_messages"))
    versions = read_table(spark, root, "model_versions")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def start(stream):
        events = st.detect_drift_stream(stream, versions)
        run_stream(events.writeStream.format("parquet").option("path", out), ckpt)

    assert replay_in_time_order(spark, records, "ts", 5, start, work) > 1
    cols = ["token", "time", "ts", "version", "action"]
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(*cols).collect())
    want = sorted(tuple(r) for r in dr.detect_drift(records, versions).select(*cols).collect())
    assert got == want and len(got) > 0


def test_verdict_json_omits_null_result(spark):
    df = spark.createDataFrame([("007", "2024/01/01 09:00:05", None), ("007", "2024/01/01 09:00:10", 1)],
                               "token string, time string, result int")
    values = [json.loads(r["value"]) for r in scoring.encode_verdicts(df).collect()]
    assert values == [{"token": "007", "time": "2024/01/01 09:00:05"},
                      {"token": "007", "time": "2024/01/01 09:00:10", "result": 1}]


def test_packing_stream_over_many_batches_equals_batch(spark):
    from pyspark.sql import functions as F

    from sightline.operators import frames as fr
    from sightline.plans import frames as FP

    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="pack-")
    lines = fr.summary_lines(FP.summarize_frames(spark, root))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def start(stream):
        run_stream(st.pack_messages_stream(stream).writeStream.format("parquet").option("path", out), ckpt)

    replay_in_time_order(spark, lines, "window_start", 4, start, work)
    got = sorted(tuple(r) for r in spark.read.parquet(out).select("token", "seq", "value").collect())
    want = sorted(tuple(r) for r in fr.pack_messages(lines, [F.col("window_start")]).collect())
    assert got == want and len(got) > 0


def test_window_counts_stream_emits_closed_windows(spark):
    from pyspark.sql import functions as F

    from sightline.operators import frames as fr
    from sightline.plans import frames as FP

    root = data_root("sf0.01")
    work = tempfile.mkdtemp(prefix="windows-")
    obs = fr.frame_observations(read_table(spark, root, "face_frames"), read_table(spark, root, "face_boxes"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def start(stream):
        counts = fr.summarize_frames(stream.withWatermark("ts", "1 hour"), every="2 seconds", counts_only=True)
        run_stream(counts.writeStream.outputMode("append").format("parquet").option("path", out), ckpt)

    replay_in_time_order(spark, obs, "ts", 4, start, work)
    got = {(r["token"], r["window_start"]): tuple(r)[3:] for r in spark.read.parquet(out).collect()}
    batch = {(r["token"], r["window_start"]): tuple(r)[3:] for r in FP.calibration_counts(spark, root).collect()}
    assert got and all(batch[k] == v for k, v in got.items())
    max_ts = obs.agg(F.max("ts")).first()[0]
    closed = {k for k in batch if k[1] + dt.timedelta(seconds=2) <= max_ts - dt.timedelta(hours=1)}
    late_dropped = {k for k in closed if k not in got}
    assert len(late_dropped) <= 0.01 * len(closed)


def _in_parts(root: str, table: str, order: str, folder: str, parts: int) -> list:
    """Functions that each add the next part of a table to ``folder``, in the given order."""
    rows = pq.read_table(os.path.join(root, f"{table}.parquet")).sort_by([(order, "ascending")])
    live, size = os.path.join(folder, f"{table}.parquet"), -(-rows.num_rows // parts)
    os.makedirs(live)
    return [lambda k=k: pq.write_table(rows.slice(k * size, size), os.path.join(live, f"part-{k}.parquet")) for k in range(parts)]


def _link(root: str, table: str, folder: str) -> None:
    os.symlink(os.path.join(root, f"{table}.parquet"), os.path.join(folder, f"{table}.parquet"))


def test_enrolments_continue_and_repeats_count_once(spark):
    root, folder = data_root("sf0.01"), tempfile.mkdtemp(prefix="enrolments-")
    adds = _in_parts(root, "enrol_samples", "line", folder, 3)  # every user's lines are spread over all parts
    for add in [*adds, lambda: os.link(os.path.join(folder, "enrol_samples.parquet", "part-1.parquet"), os.path.join(folder, "enrol_samples.parquet", "again.parquet"))]:
        add()
        found = S.ingest_enrolments(spark, folder, state=os.path.join(folder, "state"))
    assert assert_same(found, duck(root), S.INGEST_ENROLMENTS_SQL, digits=8) > 0
    assert found.where("ready").count() == A.build_user_baseline(spark, root).count()
    accepted = spark.read.parquet(os.path.join(folder, "state", "accepted")).count()
    assert accepted == found.selectExpr("sum(count_lines + confidence_lines + box_lines)").first()[0]


def test_message_jobs_continue_with_new_data(spark):
    root, folder = data_root("sf0.01"), tempfile.mkdtemp(prefix="continued-")
    for table in ("enrol_samples", "model_versions"):
        _link(root, table, folder)
    jobs = {"echo": S.echo_messages, "scoring": S.score_attention_stream, "drift": S.detect_model_drift_stream}
    for add in _in_parts(root, "cam_messages", "timestamp", folder, 2):
        add()
        found = {name: job(spark, folder, state=os.path.join(folder, "state", name)) for name, job in jobs.items()}
    assert found["echo"].count() == found["echo"].distinct().count() == read_table(spark, root, "cam_messages").count()
    assert _verdicts_as_rows(found["scoring"]) == sorted(
        (tuple(r) for r in A.attentive_intervals(spark, root).select("token", "time", "result").collect()), key=repr)
    events = found["drift"].select("token", "version")
    assert events.count() == events.distinct().count() > 0


def test_joined_records_match_those_of_earlier_runs_without_a_state_store(spark):
    root, folder = data_root("sf0.01"), tempfile.mkdtemp(prefix="joined-")
    state = os.path.join(folder, "state")
    for add in _in_parts(root, "cam_messages", "offset", folder, 2):
        add()
        S.join_feature_streams(spark, folder, state=state)
    # A repeated message: its records match themselves and both of the earlier ones.
    rows = pq.read_table(os.path.join(root, "cam_messages.parquet"))
    pq.write_table(rows.slice(0, 20), os.path.join(folder, "cam_messages.parquet", "repeated.parquet"))
    found = S.join_feature_streams(spark, folder, state=state)
    whole = tempfile.mkdtemp(prefix="joined-whole-")
    pq.write_table(pa.concat_tables([rows, rows.slice(0, 20)]), os.path.join(whole, "cam_messages.parquet"))
    assert assert_same(found, duck(whole), S.JOIN_FEATURE_STREAMS_SQL, digits=8) > 0
    assert not os.path.exists(os.path.join(state, "checkpoint", "state"))


def test_frame_job_continues_with_new_data(spark):
    from pyspark.sql import functions as F

    from sightline.operators import frames as fr
    from sightline.plans import frames as FP

    root, folder = data_root("sf0.01"), tempfile.mkdtemp(prefix="continued-")
    _link(root, "face_boxes", folder)
    for add in _in_parts(root, "face_frames", "ts", folder, 2):
        add()
        packed = S.frames_to_messages_stream(spark, folder, state=os.path.join(folder, "state"))
    batch = FP.summarize_frames(spark, root)
    closed = batch.where(F.col("window_end") <= read_table(spark, root, "face_frames").agg(F.max("ts")).first()[0] - timedelta(hours=1))
    expected = sorted((r.token, r.line) for r in fr.summary_lines(closed).collect())
    written = spark.read.parquet(os.path.join(folder, "state", "summaries", "out"))
    assert sorted((r.token, r.line) for r in written.collect()) == expected
    sent = Counter((r.token, line) for r in packed.collect() for line in r.value.split("\n"))
    assert set(sent.values()) == {1} and set(sent) <= set(expected)
    assert Counter(token for token, _ in sent) == +Counter({t: n // 12 * 12 for t, n in Counter(t for t, _ in expected).items()})


def test_late_rows_count_when_they_arrive(spark):
    from pyspark.sql import functions as F

    ids = spark.range(24, numPartitions=1)
    at = F.timestamp_seconds(F.lit(1_700_000_000) + 5 * F.col("id"))
    late_half = ids.select(F.lit("007").alias("token"), at.alias("ts"), F.date_format(at, "yyyy/MM/dd HH:mm:ss").alias("time"),
                           F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(0).alias("line_pos"), F.lit(70.0).alias("confidence"),
                           at.alias("window_start"), F.concat(F.lit("line "), "id").alias("line"))
    work = tempfile.mkdtemp(prefix="late-")
    live = os.path.join(work, "live")
    versions = spark.createDataFrame([("007", 3)], "token string, version int")
    for rows in ("id >= 15", "id < 15"):  # the older rows come last
        late_half.where(rows.replace("id", "offset")).write.mode("append").parquet(live)
        for name, build in (("drift", lambda s: st.detect_drift_stream(s, versions)), ("pack", st.pack_messages_stream)):
            stream = build(spark.readStream.schema(late_half.schema).parquet(live))
            run_stream(stream.writeStream.format("parquet").option("path", f"{work}/{name}"), f"{work}/{name}-checkpoint")
    assert sorted((r.version, r.action) for r in spark.read.parquet(f"{work}/drift").collect()) == [(2, "retrain"), (3, "load")]
    packed = spark.read.parquet(f"{work}/pack").collect()
    assert sorted(line for r in packed for line in r.value.split("\n")) == sorted(f"line {k}" for k in range(24))


def test_drift_stream_puts_records_in_order_and_timers_release_them(spark):
    from pyspark.sql import functions as F

    draw = random.Random(3)
    times = [1_700_000_000 + 5 * k for k in range(200)]
    level = [draw.choice([10.0, 70.0, 130.0]) for _ in times]
    rows = [("007", f"t{k}", dt.datetime.fromtimestamp(t, dt.timezone.utc), 0, k, 0, c) for k, (t, c) in enumerate(zip(times, level))]
    records = spark.createDataFrame(rows, "token string, time string, ts timestamp, partition int, offset long, line_pos int, confidence double")
    versions = spark.createDataFrame([("007", 3)], "token string, version int")
    order = sorted(range(200), key=lambda k: k + draw.randrange(8))  # up to 40 seconds late
    work = tempfile.mkdtemp(prefix="ordered-")
    live = os.path.join(work, "live")

    def feed(part):
        part.write.mode("append").parquet(live)
        events = st.detect_drift_stream(spark.readStream.schema(records.schema).parquet(live), versions, high=60.0, low=58.0, patience=5, delay_s=45)
        run_stream(events.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/checkpoint")
        return {(r.time, r.version, r.action) for r in spark.read.parquet(f"{work}/out").collect()}

    for k in range(0, 200, 50):
        found = feed(records.where(F.col("offset").isin(order[k:k + 50])))
    wanted = {(r.time, r.version, r.action) for r in dr.detect_drift(records, versions, high=60.0, low=58.0, patience=5).collect()}
    assert found == {e for e in wanted if int(e[0][1:]) < 191} and len(found) > 3
    time.sleep(46)
    other = records.limit(1).withColumn("token", F.lit("other"))
    assert feed(other) == wanted  # user 007 has been silent for long enough
    spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
