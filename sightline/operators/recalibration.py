"""Recalibration: after a 'retrain' drift event, fresh samples replace a user's enrolment samples.

The 200 face frames that follow the event (up to the user's next drift
event) give 200 box samples; the first 100 are the training frames and the
next 100 give the confidence samples; frame, face and eye counts in 2-second
windows over the same span give the count samples. Events followed by fewer
than 200 face frames are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.baseline import build_baseline
from sightline.operators.cleaning import concat_batches
from sightline.operators.sequence import first_n, running_last

N_FRAMES = 200
N_TRAIN = 100
# Telemetry times are client wall-clock times (UTC+9) read as UTC; frames carry true UTC times.
CLIENT_UTC_OFFSET_HOURS = 9


def retrain_windows(events: DataFrame, utc_offset_hours: int = CLIENT_UTC_OFFSET_HOURS) -> DataFrame:
    """Per retrain event: token, version, and the UTC span until the user's next drift event (open-ended if none)."""
    shift = F.expr(f"INTERVAL {int(utc_offset_hours)} HOURS")
    e = events.withColumn("start", F.col("ts") - shift)
    nxt = F.lead("start").over(Window.partitionBy("token").orderBy("start", "version"))
    return e.withColumn("end", nxt).where(F.col("action") == "retrain").select("token", "version", "start", "end")


def assign_events(frames: DataFrame, windows: DataFrame, inclusive: bool = False) -> DataFrame:
    """Tag each frame with the latest retrain event before it whose window still covers it (an as-of join).

    Event starts are merged into each user's frame order as markers, and the
    latest marker is carried forward with a bucketed scan; a frame is matched
    with at most one event, so no frame is paired with all of its user's events.
    """
    c = F.col
    marker = F.struct(c("version"), c("start"), c("end"))
    markers = windows.select("token", c("start").alias("ts"), F.lit(None).cast("long").alias("frame_id"),
                             F.lit(1).alias("_is_event"), marker.alias("_event"))
    rows = frames.select("token", "ts", "frame_id", F.lit(0).alias("_is_event"),
                         F.lit(None).cast(markers.schema["_event"].dataType).alias("_event"))
    merged = running_last(markers.unionByName(rows), ["token"], F.date_trunc("hour", "ts"),
                          [c("ts"), -c("_is_event"), c("frame_id")], {"_current": c("_event")})
    tagged = merged.where((c("_is_event") == 0) & c("_current").isNotNull()).select(
        "frame_id", c("_current.version").alias("version"), c("_current.start").alias("start"),
        c("_current.end").alias("end"))
    joined = frames.join(tagged, "frame_id")
    if inclusive:
        return joined.where((c("ts") >= c("start")) & (c("end").isNull() | (c("ts") <= c("end"))))
    return joined.where((c("ts") > c("start")) & (c("end").isNull() | (c("ts") < c("end"))))


def recalibration_frames(observations: DataFrame, windows: DataFrame, n: int = N_FRAMES) -> DataFrame:
    """The first ``n`` face frames with a box after each retrain event; events with fewer are skipped."""
    c = F.col
    j = assign_events(observations.where(c("has_face") & c("x").isNotNull()), windows)
    top = first_n(j, ["token", "version"], ["ts", "frame_id"], n)
    full = top.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("token", "version")))
    return full.where(c("_n") == n).drop("_n")


def _lines(df: DataFrame, sample_file: str, line_no, cols: list[str]) -> DataFrame:
    line = F.concat_ws(", ", *[F.col(k).cast("string") for k in cols])
    return df.select("token", "version", F.lit(sample_file).alias("sample_file"), line_no.cast("int").alias("line_no"),
                     line.alias("line"))


def recalibration_samples(observations: DataFrame, events: DataFrame) -> DataFrame:
    """Fresh sample lines ``(token, version, sample_file, line_no, line)`` per completed retrain event."""
    return samples_from_frames(observations, recalibration_frames(observations, retrain_windows(events)))


def samples_from_frames(observations: DataFrame, frames: DataFrame) -> DataFrame:
    """Sample lines from the 200 frames chosen per event (boxes, training ids, confidences, 2-second counts).

    ``frames`` is read by every sample file; store it first (for example with
    ``DataFrame.checkpoint``) when it is expensive to compute.
    """
    c = F.col
    span = frames.groupBy("token", "version").agg(F.min("ts").alias("start"), F.max("ts").alias("end"))
    in_span = assign_events(observations, span, inclusive=True)
    counts = in_span.groupBy("token", "version", F.window("ts", "2 seconds").alias("win")).agg(
        F.count(F.lit(1)).alias("img"), F.count_if(c("has_face")).alias("face"),
        F.count_if(c("has_face") & c("has_eye")).alias("eye"))
    counts = counts.withColumn("line_no", F.row_number().over(
        Window.partitionBy("token", "version").orderBy("win")))
    parts = [
        _lines(frames, "rectangle_coord.txt", c("position"), ["x", "y", "w", "h"]),
        _lines(frames.where(c("position") <= N_TRAIN), "train_frames.txt", c("position"), ["frame_id"]),
        _lines(frames.where((c("position") > N_TRAIN) & c("confidence").isNotNull()), "confidence.txt",
               c("position") - N_TRAIN, ["confidence"]),
        _lines(counts, "count.txt", c("line_no"), ["img", "face", "eye"]),
    ]
    return concat_batches(parts)


def refresh_baselines(saved: DataFrame, samples: DataFrame) -> DataFrame:
    """Saved baseline with every recalibrated user's row rebuilt from the latest recalibration samples.

    Users without a complete recalibration keep their saved row; the result
    has a ``refreshed`` flag and one row per user.
    """
    latest = samples.groupBy("token").agg(F.max("version").alias("version"))
    newest = samples.join(latest, ["token", "version"]).drop("version")
    rebuilt = build_baseline(newest)
    kept = saved.join(rebuilt.select("token"), "token", "left_anti")
    cols = saved.columns
    return kept.select(*cols, F.lit(False).alias("refreshed")).unionByName(
        rebuilt.select(*cols, F.lit(True).alias("refreshed")))
