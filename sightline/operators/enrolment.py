"""Enrolment from a user's first camera frames.

Phase one takes the first 50 frames whose face box contains the frame
centre; their mean box is the user's anchor. After a 5-second pause, the
first 100 frames whose box covers the anchor are the training frames (the
first 10 are skipped as warm-up). After another 5 seconds, the next 100
covering frames give the confidence samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions.geometry import contains_center, covers_anchor
from sightline.operators.sequence import first_n

N_BOX_SAMPLES = 50
N_TRAIN = 100
N_SKIP = 10
N_CONFIDENCE = 100
PAUSE = "5 seconds"

_ORDER = ["ts", "frame_id"]


def first_centred_boxes(observations: DataFrame, n: int = N_BOX_SAMPLES) -> DataFrame:
    """Per user, the first ``n`` face frames whose box strictly contains the frame centre, ranked from 1."""
    c = F.col
    q = observations.where(c("has_face") & c("x").isNotNull() & contains_center(c("x"), c("y"), c("w"), c("h")))
    ranked = first_n(q, ["token"], _ORDER, n, "rank")
    return ranked.select("token", c("rank").cast("int"), "frame_id", "x", "y", "w", "h", "ts")


def anchor_box(box_samples: DataFrame, n: int = N_BOX_SAMPLES) -> DataFrame:
    """Per user with all ``n`` box samples: the mean box truncated to whole pixels, and the last sample's time."""
    agg = box_samples.groupBy("token").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.floor(F.avg(k)).cast("int").alias(k) for k in ("x", "y", "w", "h")],
        F.max(F.when(F.col("rank") == n, F.col("ts"))).alias("phase_end"),
    )
    return agg.where(F.col("_n") == n).select("token", "x", "y", "w", "h", "phase_end")


def _with_anchor(observations: DataFrame, anchors: DataFrame) -> DataFrame:
    a = anchors.select("token", F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("w").alias("aw"),
                       F.col("h").alias("ah"), "phase_end")
    return observations.join(a, "token")


def _covering(df: DataFrame) -> DataFrame:
    c = F.col
    return df.withColumn("covers", covers_anchor(c("x"), c("y"), c("w"), c("h"), c("ax"), c("ay"), c("aw"), c("ah")))


def anchor_coverage(observations: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per user with an anchor: face frames with a box after box sampling, how many cover the anchor, and the rate."""
    c = F.col
    after = _covering(_with_anchor(observations, anchors)) \
        .where(c("has_face") & c("x").isNotNull() & (c("ts") > c("phase_end")))
    agg = after.groupBy("token").agg(F.count(F.lit(1)).alias("n_frames"), F.count_if("covers").alias("n_covering"))
    full = anchors.select("token").join(agg, "token", "left").select(
        "token", F.coalesce("n_frames", F.lit(0)).alias("n_frames"),
        F.coalesce("n_covering", F.lit(0)).alias("n_covering"))
    return full.withColumn("coverage", F.when(c("n_frames") > 0, c("n_covering") / c("n_frames")))


def _first_covering(observations: DataFrame, starts: DataFrame, n: int) -> DataFrame:
    """Per user, the first ``n`` covering face frames at or after the user's start time, or none if fewer."""
    c = F.col
    cand = _covering(observations.join(starts, "token")) \
        .where(c("has_face") & c("covers") & (c("ts") >= c("start")))
    top = first_n(cand, ["token"], _ORDER, n)
    complete = top.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("token")))
    return complete.where(c("_n") == n).drop("_n")


def training_frames(observations: DataFrame, anchors: DataFrame) -> DataFrame:
    """Per user, the first 100 anchor-covering frames after the pause; roles 'skip' (1-10) and 'train'."""
    starts = anchors.select("token", "x", "y", "w", "h", "phase_end") \
        .withColumn("start", F.col("phase_end") + F.expr(f"INTERVAL {PAUSE}"))
    a = starts.select("token", F.col("x").alias("ax"), F.col("y").alias("ay"), F.col("w").alias("aw"),
                      F.col("h").alias("ah"), "start")
    top = _first_covering(observations, a, N_TRAIN)
    role = F.when(F.col("position") <= N_SKIP, F.lit("skip")).otherwise(F.lit("train"))
    return top.select("token", F.col("position").cast("int"), "frame_id", role.alias("role"), "ts",
                      "ax", "ay", "aw", "ah")


def confidence_frames(observations: DataFrame, training: DataFrame) -> DataFrame:
    """Per user, the 100 covering frames after the training frames and a second pause, with their confidence."""
    starts = training.where(F.col("position") == N_TRAIN).select(
        "token", "ax", "ay", "aw", "ah", (F.col("ts") + F.expr(f"INTERVAL {PAUSE}")).alias("start"))
    top = _first_covering(observations, starts, N_CONFIDENCE)
    return top.select("token", F.col("position").cast("int"), "frame_id", "confidence", "ts")


def _lines(df: DataFrame, sample_file: str, line_no, cols: list) -> DataFrame:
    line = F.concat_ws(", ", *[F.col(c).cast("string") if isinstance(c, str) else c for c in cols])
    return df.select("token", F.lit(sample_file).alias("sample_file"), line_no.cast("int").alias("line_no"),
                     line.alias("line"))


def enrolment_counts(observations: DataFrame, anchors: DataFrame, training: DataFrame, size: int = 50) -> DataFrame:
    """Count samples of the training phase: blocks of ``size`` frames from the end of box sampling to the
    last training frame, warm-up included; eyes count only on frames whose box covers the anchor."""
    from sightline.operators.sequence import positions

    c = F.col
    span = training.where(c("position") == N_TRAIN).select("token", c("ts").alias("train_end"))
    a = anchors.select("token", c("x").alias("ax"), c("y").alias("ay"), c("w").alias("aw"), c("h").alias("ah"),
                       "phase_end")
    frames = _covering(observations.join(a, "token").join(span, "token")) \
        .where((c("ts") > c("phase_end")) & (c("ts") <= c("train_end")))
    numbered = positions(frames, ["token"], F.date_trunc("hour", "ts"), [c("ts"), c("frame_id")])
    blocks = numbered.groupBy("token", F.floor((c("position") - 1) / size).alias("block")).agg(
        F.count(F.lit(1)).alias("img"), F.count_if(c("has_face")).alias("face"),
        F.count_if(c("has_face") & c("has_eye") & c("covers")).alias("eye"))
    return blocks.where(c("img") == size)


def enrolment_samples(observations: DataFrame, boxes: DataFrame, anchors: DataFrame, training: DataFrame) -> DataFrame:
    """All enrolment sample lines per user, in the uploaded layout ``(token, sample_file, line_no, line)``.

    Files: ``rectangle_coord.txt`` (the 50 box samples), ``anchor.txt`` (the
    anchor box), ``count.txt`` (count blocks of the training phase),
    ``train_frames.txt`` (ids of the 90 training frames) and
    ``confidence.txt`` (match distances of the 100 confidence frames). Users
    who do not finish a phase get no lines for it or any later phase. The
    result feeds the baseline job directly.

    ``boxes``, ``anchors`` and ``training`` are the results of the phases above. Each is read several times: store them.
    """
    c = F.col
    conf = confidence_frames(observations, training)
    complete_boxes = boxes.join(anchors.select("token"), "token")
    parts = [
        _lines(complete_boxes, "rectangle_coord.txt", c("rank"), ["x", "y", "w", "h"]),
        _lines(anchors, "anchor.txt", F.lit(1), ["x", "y", "w", "h"]),
        _lines(enrolment_counts(observations, anchors, training), "count.txt", c("block") + 1,
               ["img", "face", "eye"]),
        _lines(training.where(c("role") == "train"), "train_frames.txt", c("position") - N_SKIP, ["frame_id"]),
        _lines(conf.where(c("confidence").isNotNull()), "confidence.txt", c("position"), ["confidence"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
