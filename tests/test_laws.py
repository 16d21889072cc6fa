"""Laws over whole tables: partitions of lines, round trips, brute-force state machines, model accuracy."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.operators import drift, frames, telemetry
from sightline.plans import frames as FP
from sightline.plans import predictions as PR
from sightline.plans import search as S
from sightline.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_nonempty_line_is_parsed_or_rejected(spark, scale):
    parsed = telemetry.parse_messages(read_table(spark, data_root(scale), "cam_messages"))
    ok = telemetry.valid_records(parsed).select("partition", "offset", "line_pos")
    bad = telemetry.rejected_lines(parsed).select("partition", "offset", "line_pos")
    nonempty = parsed.where(F.col("status") != "empty").select("partition", "offset", "line_pos")
    assert ok.intersect(bad).count() == 0
    assert ok.union(bad).exceptAll(nonempty).count() == 0 and nonempty.exceptAll(ok.union(bad)).count() == 0


def brute_force_drift(rows, high=60.0, low=20.0, patience=12):
    out, state = [], {}
    for r in sorted(rows, key=lambda r: (r["token"], r["ts"], r["partition"], r["offset"], r["line_pos"])):
        total, n, counter, version = state.get(r["token"], (0.0, 0, 0, 1))
        total, n = total + r["confidence"], n + 1
        mean = total / n
        if mean >= high:
            counter += 1
        elif mean < low:
            counter = 0
        if counter == patience:
            counter, version = 0, version + 1
            out.append((r["token"], r["time"], r["ts"], version))
        state[r["token"]] = (total, n, counter, version)
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_drift_equals_sequential_state_machine(spark, scale):
    records = telemetry.parse_telemetry(read_table(spark, data_root(scale), "cam_messages"))
    got = sorted(tuple(r) for r in drift.drift_events(records).select("token", "time", "ts", "version").collect())
    assert got == brute_force_drift(records.collect())


def test_running_confidence_equals_sequential_mean(spark):
    records = telemetry.parse_telemetry(read_table(spark, data_root("sf0.01"), "cam_messages"))
    got = {(r["partition"], r["offset"], r["line_pos"]): r["running_mean"]
           for r in drift.running_confidence(records).collect()}
    sums = {}
    for r in sorted(records.collect(), key=lambda r: (r["token"], r["ts"], r["partition"], r["offset"], r["line_pos"])):
        t, n = sums.get(r["token"], (0.0, 0))
        t, n = t + r["confidence"], n + 1
        sums[r["token"]] = (t, n)
        assert abs(got[(r["partition"], r["offset"], r["line_pos"])] - t / n) < 1e-9


def test_frames_to_messages_round_trip(spark):
    root = data_root("sf0.01")
    packed = FP.frames_to_messages(spark, root)
    summaries = FP.summarize_frames(spark, root)
    msgs = packed.select(F.col("token").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
                         F.lit(0).alias("partition"), F.col("seq").alias("offset"))
    parsed = telemetry.parse_messages(msgs)
    assert parsed.where(F.col("status") != "ok").count() == 0
    assert parsed.groupBy("token", "offset").count().where(F.col("count") != 12).count() == 0
    back = parsed.select("token", (F.col("ts") - F.expr("INTERVAL 9 HOURS")).alias("window_end"),
                         F.col("img_cnt").alias("img_back"), F.col("confidence").alias("conf_back"))
    joined = back.join(summaries, ["token", "window_end"])
    assert joined.count() == parsed.count() == 12 * packed.count() > 0
    assert joined.where((F.col("img_back") != F.col("img_cnt"))
                        | (F.abs(F.col("conf_back") - F.col("confidence")) > 0.0006)).count() == 0


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 400), st.integers(0, 400),
                          st.floats(0, 500, allow_nan=False), st.floats(0, 480, allow_nan=False)),
                min_size=1, max_size=5))
def test_format_then_parse_round_trip(spark, values):
    end = dt.datetime(2026, 3, 2, 1, 2, 5)
    rows = [(a, b, c, d, e, end) for a, b, c, d, e in values]
    df = spark.createDataFrame(rows, "img long, face long, eye long, conf double, x double, ts timestamp")
    line = telemetry.format_record(F.col("img"), F.col("face"), F.col("eye"), F.col("conf"), F.col("x"), F.col("x"),
                                   F.col("x"), F.col("ts"))
    parsed = telemetry.parse_record_fields(df.select(line.alias("line"), "img", "conf", "x")).collect()
    for r in parsed:
        assert r["status"] == "ok"
        assert r["img_cnt"] == r["img"] and abs(r["confidence"] - r["conf"]) <= 0.0005 + 1e-9
        assert r["time"] == "2026/03/02 10:02:05"


def test_recommendations_are_five_distinct_labels(spark):
    root = data_root("sf0.01")
    recs = PR.recommend_top5(spark, root)
    aligned = {(r["family"], r["id"]): r for r in PR.align_predictions(spark, root).collect()}
    rows = recs.collect()
    assert len(rows) == len(aligned)
    for r in rows:
        labels = r["recommendations"]
        assert len(labels) == 5 and len(set(labels)) == 5 and all(0 <= v < 100 for v in labels)
        a = aligned[(r["family"], r["id"])]
        c = [p for p in (a["p1"], a["p2"], a["p3"], a["p4"]) if p is not None]
        d = list(dict.fromkeys(c[:3]))
        assert labels[:len(d)] == d
        assert r["hotel_cluster"] == "".join(f" {v}" for v in labels)


def test_enrolment_samples_feed_the_baseline(spark):
    root = data_root("sf0.01")
    base = FP.frame_enrolment_baseline(spark, root)
    assert base.count() > 0
    assert base.where(F.col("confidence_mean").isNull() | F.col("x_mean").isNull()).count() == 0
    samples = FP.enrol_users(spark, root)
    per_file = {r["sample_file"]: r["count"] for r in samples.groupBy("sample_file").count().collect()}
    assert per_file["rectangle_coord.txt"] == 50 * per_file["anchor.txt"]


def test_count_blocks_partition_all_frames(spark):
    root = data_root("sf0.01")
    blocks = FP.count_blocks(spark, root)
    frames_per_token = {r["token"]: r["count"] for r in
                        frames.unique_frames(read_table(spark, root, "face_frames")).groupBy("token").count().collect()}
    got = {r["token"]: r["n"] for r in blocks.groupBy("token").agg(F.count("*").alias("n")).collect()}
    assert got == {t: n // 50 for t, n in frames_per_token.items() if n >= 50}


def test_event_assignment_equals_range_join(spark):
    from sightline.operators import recalibration as rc
    from sightline.operators.frames import frame_observations

    root = data_root("sf0.01")
    records = telemetry.parse_telemetry(read_table(spark, root, "cam_messages"))
    events = drift.detect_drift(records, read_table(spark, root, "model_versions"))
    obs = frame_observations(read_table(spark, root, "face_frames"), read_table(spark, root, "face_boxes"))
    windows = rc.retrain_windows(events)
    c = F.col
    faces = obs.where(c("has_face") & c("x").isNotNull())
    brute = faces.join(windows, "token").where((c("ts") > c("start")) & (c("end").isNull() | (c("ts") < c("end"))))
    got = sorted((r["frame_id"], r["version"]) for r in rc.assign_events(faces, windows).collect())
    want = sorted((r["frame_id"], r["version"]) for r in brute.collect())
    assert got == want and len(got) > 0


def test_recalibration_samples_shape(spark):
    from sightline.plans import recalibration as RP

    samples = RP.recalibrate_users(spark, data_root("sf0.01"))
    counts = {(r["token"], r["version"], r["sample_file"]): r["count"]
              for r in samples.groupBy("token", "version", "sample_file").count().collect()}
    events = {(t, v) for t, v, _ in counts}
    assert events
    for t, v in events:
        assert counts[(t, v, "rectangle_coord.txt")] == 200
        assert counts[(t, v, "train_frames.txt")] == 100
        assert counts.get((t, v, "confidence.txt"), 0) <= 100
        assert counts.get((t, v, "count.txt"), 0) > 0
