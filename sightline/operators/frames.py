"""Per-frame face detections: de-duplication, the face box of each frame, states and summaries.

A frame row says whether a face and an eye were found and how far the face
is from the user's model (``confidence``, lower is better). Box rows list the
detector's face candidates per frame; the largest is taken as the face.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.sequence import positions
from sightline.operators.telemetry import format_record

OBSERVATION_COLUMNS = ["frame_id", "token", "ts", "has_face", "has_eye", "confidence", "box_idx", "x", "y", "w", "h"]


def unique_frames(frames: DataFrame) -> DataFrame:
    """One row per frame id (frames sent twice are identical copies).

    Copies are whole-row duplicates, so a hash ``distinct`` within a
    ``frame_id`` partitioning removes them; the partitioning is then reused by
    the join with each frame's face box.
    """
    return frames.repartition("frame_id").distinct()


def largest_box(boxes: DataFrame) -> DataFrame:
    """Per frame, the candidate with the largest area; the lowest ``box_idx`` wins a tie.

    A single ``max`` over ``(area, -box_idx, box)`` aggregates map-side, and
    repeated candidate rows cannot change a maximum, so no separate
    de-duplication shuffle is needed.
    """
    best = F.max(F.struct(
        (F.col("w").cast("long") * F.col("h")).alias("area"),
        (-F.col("box_idx")).alias("neg_idx"),
        "box_idx", "x", "y", "w", "h",
    )).alias("b")
    return boxes.groupBy("frame_id").agg(best).select("frame_id", "b.box_idx", "b.x", "b.y", "b.w", "b.h")


def detection_state(has_face, has_eye):
    """1 no face, 2 face only, 3 face and eye; an eye without a face is state 1."""
    return F.when(~has_face, F.lit(1)).when(has_eye, F.lit(3)).otherwise(F.lit(2))


def detection_states(frames: DataFrame) -> DataFrame:
    """State of every unique frame."""
    f = unique_frames(frames)
    return f.select("frame_id", "token", "ts", detection_state(F.col("has_face"), F.col("has_eye")).alias("state"))


def frame_observations(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Unique frames with their face box (NULL box when the detector found no candidate).

    Both inputs are grouped by ``frame_id`` first, so the join reuses that
    partitioning instead of shuffling again.
    """
    return unique_frames(frames).join(largest_box(boxes), "frame_id", "left").select(*OBSERVATION_COLUMNS)


def summarize_frames(observations: DataFrame, every: str = "5 seconds", counts_only: bool = False) -> DataFrame:
    """Per user and epoch-aligned tumbling window: frame, face and eye counts and mean face signals.

    ``confidence`` is the mean over face frames; ``x, y, w`` the mean box over
    face frames with a box; each mean is 0 without values and ``h`` repeats
    ``w``. Works on a batch or a watermarked stream.
    """
    face = F.col("has_face")
    counts = [
        F.count(F.lit(1)).alias("img_cnt"),
        F.count_if(face).alias("face_cnt"),
        F.count_if(face & F.col("has_eye")).alias("eye_cnt"),
    ]
    means = []
    if not counts_only:
        with_box = face & F.col("x").isNotNull()
        means = [
            F.coalesce(F.avg(F.when(face, F.col("confidence"))), F.lit(0.0)).alias("confidence"),
            F.coalesce(F.avg(F.when(with_box, F.col("x"))), F.lit(0.0)).alias("x"),
            F.coalesce(F.avg(F.when(with_box, F.col("y"))), F.lit(0.0)).alias("y"),
            F.coalesce(F.avg(F.when(with_box, F.col("w"))), F.lit(0.0)).alias("w"),
        ]
    out = observations.groupBy("token", F.window("ts", every).alias("win")).agg(*counts, *means)
    cols = ["token", F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"),
            "img_cnt", "face_cnt", "eye_cnt"]
    if not counts_only:
        cols += ["confidence", "x", "y", "w", F.col("w").alias("h")]
    return out.select(*cols)


def count_blocks(frames: DataFrame, size: int = 50) -> DataFrame:
    """Per user, counts over consecutive blocks of ``size`` frames in time order; a partial last block is dropped.

    Frame positions come from a bucketed running count (hourly buckets), so a
    user with a huge share of frames is still numbered by many tasks.
    """
    f = unique_frames(frames)
    numbered = positions(f, ["token"], F.date_trunc("hour", "ts"), [F.col("ts"), F.col("frame_id")])
    blocks = numbered.withColumn("block", F.floor((F.col("position") - 1) / size))
    out = blocks.groupBy("token", "block").agg(
        F.count(F.lit(1)).alias("img_cnt"),
        F.count_if(F.col("has_face")).alias("face_cnt"),
        F.count_if(F.col("has_face") & F.col("has_eye")).alias("eye_cnt"),
    )
    return out.where(F.col("img_cnt") == size).select("token", F.col("block").cast("long"), "img_cnt",
                                                       "face_cnt", "eye_cnt")


def summary_lines(summaries: DataFrame, utc_offset_hours: int = 9) -> DataFrame:
    """Telemetry record lines of 5-second summaries, as the client writes them."""
    line = format_record(F.col("img_cnt"), F.col("face_cnt"), F.col("eye_cnt"), F.col("confidence"),
                         F.col("x"), F.col("y"), F.col("w"), F.col("window_end"), utc_offset_hours)
    return summaries.select("token", "window_start", line.alias("line"))


def pack_messages(lines: DataFrame, order: list, size: int = 12, bucket=None) -> DataFrame:
    """Per user, consecutive groups of ``size`` lines in ``order``, joined by line breaks.

    Groups are numbered ``seq`` from 0; an incomplete last group is not sent.
    Each group holds a bounded number of lines, so collecting one group never
    gathers a user's whole history.
    """
    bucket = bucket if bucket is not None else F.date_trunc("day", order[0])
    numbered = positions(lines, ["token"], bucket, order)
    grouped = numbered.withColumn("seq", F.floor((F.col("position") - 1) / size).cast("long")) \
        .groupBy("token", "seq").agg(F.collect_list(F.struct("position", "line")).alias("items"))
    value = F.array_join(F.transform(F.array_sort("items"), lambda i: i["line"]), "\n")
    return grouped.where(F.size("items") == size).select("token", "seq", value.alias("value"))


def frames_to_messages(observations: DataFrame, size: int = 12) -> DataFrame:
    """5-second summaries packed ``size`` records at a time into message bodies per user."""
    lines = summary_lines(summarize_frames(observations))
    return pack_messages(lines, [F.col("window_start")], size)
