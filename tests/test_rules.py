"""Hand-derived expected values of the column rules and small operators."""

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.functions import dates, geometry, recommend, scoring
from sightline.operators import cleaning, drift, enrolment, frames


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_center_distance(spark):
    got = one(spark, [(190, 130, 100, 100), (193, 134, 100, 100), (0, 0, 0, 0)], "x int, y int, w int, h int",
              geometry.center_distance(F.col("x"), F.col("y"), F.col("w"), F.col("h")))
    assert got == [0.0, 5.0, 300.0]


def test_detection_ratio(spark):
    got = one(spark, [(70, 140), (0, 0)], "hits int, frames int",
              scoring.detection_ratio(F.col("hits"), F.col("frames")))
    assert got == [0.5, 0.0]


def test_zscore_flag(spark):
    rows = [(13.0, 0.0, 10.0), (-13.0, 0.0, 10.0), (12.9, 0.0, 10.0), (5.0, 5.0, 0.0), (6.0, 5.0, 0.0),
            (6.0, 5.0, None), (6.0, 5.0, float("nan")), (None, 5.0, 1.0), (6.0, None, 1.0)]
    got = one(spark, rows, "v double, m double, s double", scoring.zscore_flag(F.col("v"), F.col("m"), F.col("s")))
    assert got == [1, 1, 0, 0, 1, 0, 0, None, None]


def test_overlap_flag(spark):
    rows = [(140.0, 100.0, 100.0), (141.0, 100.0, 100.0), (0.0, 0.0, 0.0), (300.0, 300.0, 100.0),
            (100.0, 150.0, 200.0)]
    df = spark.createDataFrame(rows, "x double, y double, wh double")
    b = [F.lit(100.0)] * 3
    got = [r[0] for r in df.select(scoring.overlap_flag(F.col("x"), F.col("y"), F.col("wh"), *b)).collect()]
    assert got == [0, 1, 0, 1, 0]
    down = df.select(scoring.overlap_flag(F.col("x"), F.col("y"), F.col("wh"), *b, y_down=True)).collect()
    assert down[4][0] == 1
    unknown = df.select(scoring.overlap_flag(F.col("x"), F.col("y"), F.col("wh"), F.lit(None).cast("double"),
                                             *b[1:])).collect()
    assert [r[0] for r in unknown] == [None, None, 0, None, None]


def test_attention_vote(spark):
    rows = [(1, 1, 1, 0, 0, 0), (1, 1, 1, 1, 0, 0), (1, None, 0, 0, 0, 0)]
    df = spark.createDataFrame(rows, "a int, b int, c int, d int, e int, f int")
    got = [r[0] for r in df.select(scoring.attention_vote([F.col(c) for c in "abcdef"])).collect()]
    assert got == [1, 0, None]


def test_contains_center_and_covers_anchor(spark):
    got = one(spark, [(240, 100, 50, 100), (239, 179, 2, 2)], "x int, y int, w int, h int",
              geometry.contains_center(F.col("x"), F.col("y"), F.col("w"), F.col("h")))
    assert got == [False, True]
    a = [F.lit(100)] * 4
    got = one(spark, [(120, 100, 100, 100), (121, 100, 100, 100), (None, None, None, None)],
              "x int, y int, w int, h int",
              geometry.covers_anchor(F.col("x"), F.col("y"), F.col("w"), F.col("h"), *a))
    assert got == [True, False, False]


def test_date_features(spark):
    df = spark.createDataFrame([("2014-12-03 10:00:00", "2015-01-02", "2015-01-09", 2.0, 1.0, 2.0),
                                ("2014-08-01 00:00:00", "2013.5-09-00", "2013.5-09-00", 2.0, 1.0, 0.0)],
                               "date_time string, srch_ci string, srch_co string, srch_adults_cnt double, "
                               "srch_children_cnt double, srch_rm_cnt double")
    parts = cleaning.cast_numeric(dates.date_parts(df))
    rows = parts.collect()
    assert (rows[1]["check_in_year"], rows[1]["check_in_month"]) == (2013.5, 9.0)
    out = dates.stay_intervals(dates.party_size(parts)).collect()
    assert [r["reserv_check_in_interval"] for r in out] == [35.0, -152.5]
    assert [(r["total_cnt"], r["avg_room_cnt"]) for r in out] == [(3.0, 1.5), (3.0, None)]


def test_standardize_keeps_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 4.0), (2.0, 4.0), (3.0, 4.0)], "a double, b double")
    out = cleaning.standardize(df, ["a", "b"])
    assert out.columns == ["normed_a", "b"]
    assert [r["normed_a"] for r in out.collect()] == [-1.0, 0.0, 1.0]


def test_recommendation_padding(spark):
    df = spark.createDataFrame([(1, [7, 7, 7, 9]), (2, [1, 2, 3, 4]), (3, [7, 91, 7, 9])], "id long, c array<int>")
    padded = [r[0] for r in df.select(recommend.pad_defaults(F.col("c"))).collect()]
    assert padded == [[7, 91, 41, 65, 48], [1, 2, 3, 91, 41], [7, 91, 41, 65]]
    full = df.select(recommend.pad_random(recommend.pad_defaults(F.col("c")), F.col("id")).alias("r")).collect()
    last = full[2]["r"]
    assert last[:4] == [7, 91, 41, 65] and len(set(last)) == 5 and all(0 <= v < 100 for v in last)
    text = one(spark, [([1, 2, 3, 91, 41],)], "c array<int>", recommend.format_recommendations(F.col("c")))
    assert text == [" 1 2 3 91 41"]


def test_anchor_box_truncates(spark):
    rows = [("u", i + 1, 1 + (i % 2), 10, 10, 10, dt.datetime(2026, 3, 2, 0, 0, i)) for i in range(50)]
    df = spark.createDataFrame(rows, "token string, rank int, x int, y int, w int, h int, ts timestamp")
    got = enrolment.anchor_box(df).collect()
    assert [(r["x"], r["w"]) for r in got] == [(1, 10)]


def _records(spark, confidences):
    start = dt.datetime(2026, 3, 2, 9, 0, 0)
    rows = [("u", 0, i, 1, (start + dt.timedelta(seconds=5 * i)).strftime("%Y/%m/%d %H:%M:%S"),
             start + dt.timedelta(seconds=5 * i), float(c)) for i, c in enumerate(confidences)]
    return spark.createDataFrame(rows, "token string, partition int, offset long, line_pos int, time string, "
                                       "ts timestamp, confidence double")


def test_drift_events(spark):
    ev = drift.drift_events(_records(spark, [60] * 24)).orderBy("ts").collect()
    assert [(r["time"][-2:], r["version"]) for r in ev] == [("55", 2), ("55", 3)]
    assert [r["ts"].minute * 60 + r["ts"].second for r in ev] == [55, 115]
    ev = drift.drift_events(_records(spark, [60] * 11 + [0, 120])).collect()
    assert [r["ts"].second for r in ev] == [0] and ev[0]["version"] == 2


def test_largest_box_ties_take_lowest_index(spark):
    rows = [(1, 2, 0, 0, 10, 10), (1, 1, 5, 5, 10, 10), (1, 3, 0, 0, 5, 5), (1, 1, 5, 5, 10, 10), (2, 1, 0, 0, 1, 1)]
    df = spark.createDataFrame(rows, "frame_id long, box_idx int, x int, y int, w int, h int")
    got = sorted(tuple(r) for r in frames.largest_box(df).collect())
    assert got == [(1, 1, 5, 5, 10, 10), (2, 1, 0, 0, 1, 1)]


def test_detection_state(spark):
    rows = [(1, "u", dt.datetime(2026, 3, 2), False, True, None), (2, "u", dt.datetime(2026, 3, 2), True, False, 1.0),
            (3, "u", dt.datetime(2026, 3, 2), True, True, 1.0), (3, "u", dt.datetime(2026, 3, 2), True, True, 1.0)]
    df = spark.createDataFrame(rows, "frame_id long, token string, ts timestamp, has_face boolean, "
                                     "has_eye boolean, confidence double")
    got = sorted((r["frame_id"], r["state"]) for r in frames.detection_states(df).collect())
    assert got == [(1, 1), (2, 2), (3, 3)]


@pytest.mark.parametrize("value,expected", [("12", 12.0), (" 1.5 ", 1.5), ("nan", None), ("inf", None),
                                            ("1e3", 1000.0), ("", None), ("1.2.3", None), ("-0.5", -0.5)])
def test_number_parsing(spark, value, expected):
    from sightline.functions.text import strip_ws, to_finite_number
    got = one(spark, [(value,)], "s string", to_finite_number(strip_ws(F.col("s"))))[0]
    assert got == expected or (expected is not None and math.isclose(got, expected))


def test_ordered_split_roles(spark):
    from sightline.operators.sequence import ordered_split
    rows = [("a", i) for i in range(15)] + [("b", i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t int")
    out = ordered_split(df, ["k"], ["t"], skip=2, n_train=8, n_calibrate=3).orderBy("t").collect()
    assert [r["role"] for r in out] == ["skip"] * 2 + ["train"] * 8 + ["calibrate"] * 3
    assert {r["k"] for r in out} == {"a"}


def test_pick_statistics_and_head_sample(spark):
    from sightline.operators.profiling import head_sample, pick_statistics
    df = spark.createDataFrame([(float(i),) for i in range(10)], "v double")
    assert sorted(r["summary"] for r in pick_statistics(df.describe()).collect()) == ["mean", "stddev"]
    assert [r["v"] for r in head_sample(df, [F.col("v").desc()], 3).collect()] == [9.0, 8.0, 7.0]


def test_message_stream_from_files(spark, tmp_path):
    from sightline.sources.messages import read_message_stream
    from sightline.streaming.runner import run_stream
    src = tmp_path / "topic"
    # Made-up telemetry message for the test.
    rows = [(b"007", b"140, 126, 70, 42.5, 190, 130, 100, 100, 2024/01/01 09:00:05", "stream1", 0, 1,
             dt.datetime(2024, 1, 1), 0)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                "timestamp timestamp, timestampType int").write.parquet(str(src))
    stream = read_message_stream(spark, fmt="parquet", path=str(src))
    writer = stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
    run_stream(writer, str(tmp_path / "ckpt"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def sequential_drift(values, total=0.0, n=0, counter=0, high=60.0, low=20.0, patience=12):
    fired = []
    for i, v in enumerate(values):
        total, n = total + v, n + 1
        mean = total / n
        if mean >= high:
            counter += 1
        elif mean < low:
            counter = 0
        if counter == patience:
            counter = 0
            fired.append(i)
    return fired, total, n, counter


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from([0.0, 10.0, 30.0, 60.0, 90.0, 150.0]), min_size=1, max_size=80),
       st.integers(0, 11), st.integers(0, 30))
def test_vectorised_drift_steps_equal_sequential(values, counter, n_before):
    import numpy as np

    from sightline.streaming.state import drift_steps
    total = 50.0 * n_before
    fired, t, n, c = drift_steps(np.array(values), total, n_before, counter)
    want = sequential_drift(values, total, n_before, counter)
    assert (list(fired), n, c) == (want[0], want[2], want[3]) and abs(t - want[1]) < 1e-6


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["hot", "a", "b"]), st.integers(0, 400),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=120))
def test_bucketed_scans_equal_plain_windows(spark, rows):
    from pyspark.sql import Window

    from sightline.operators.sequence import positions, running_last, running_totals
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, i int, v int")
    order = [F.col("t"), F.col("i")]
    bucket = F.floor(F.col("t") / 50)
    got = running_last(running_totals(df, ["k"], bucket, order, {"s": F.coalesce("v", F.lit(0))}),
                       ["k"], bucket, order, {"lv": F.col("v")})
    got = positions(got, ["k"], bucket, order)
    w = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("i", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"),
                     F.last("v", ignorenulls=True).over(w).alias("lv"), F.row_number().over(w).alias("position"))
    a = sorted((r["i"], r["s"], r["lv"], r["position"]) for r in got.collect())
    b = sorted((r["i"], r["s"], r["lv"], r["position"]) for r in want.collect())
    assert a == b
