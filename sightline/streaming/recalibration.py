"""Recalibration from two streams: a 'retrain' event opens a collection, the user's next face frames fill it.

Both streams meet in one state per user. It holds rows only: events and frames that wait for their turn, and the open event with what
was seen since its first face frame. Users without an open event have no state.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sightline.operators.frames import largest_box
from sightline.operators.recalibration import CLIENT_UTC_OFFSET_HOURS, N_FRAMES, N_TRAIN

SAMPLE_SCHEMA = "token string, version int, sample_file string, line_no int, line string"
#: A row is a frame or an event, whose ``id`` is its version; times are microseconds.
_ROW = {"ts": "long", "is_frame": "boolean", "id": "long", "retrain": "boolean", "face": "boolean", "eye": "boolean", "confidence": "double",
        "x": "double", "y": "double", "w": "double", "h": "double"}
_STATE_SCHEMA = ", ".join(f"`{name}` array<{kind}>" for name, kind in _ROW.items())
_COUNT_MICROS = 2_000_000


def _sample_file(name: str, numbers: pd.DataFrame) -> pd.DataFrame:
    lines = [", ".join(str(int(v)) for v in row if v == v) for row in numbers.to_numpy()]
    return pd.DataFrame({"sample_file": name, "line_no": range(1, len(lines) + 1), "line": lines})


def sample_lines(seen: pd.DataFrame, faces: pd.DataFrame) -> pd.DataFrame:
    """The four sample files of a full collection: ``faces`` are its frames, ``seen`` all frames since the event."""
    span = seen[seen["ts"].between(faces["ts"].iloc[0], faces["ts"].iloc[-1])]
    counts = pd.DataFrame({"img": 1, "face": span["face"], "eye": span["face"] & span["eye"]}).groupby(span["ts"] // _COUNT_MICROS).sum()
    confidence = faces["confidence"].iloc[N_TRAIN:].reset_index(drop=True).dropna()
    confidence = pd.DataFrame({"sample_file": "confidence.txt", "line_no": confidence.index + 1, "number": confidence})
    return pd.concat([_sample_file("rectangle_coord.txt", faces[["x", "y", "w", "h"]]), _sample_file("train_frames.txt", faces[["id"]].iloc[:N_TRAIN]),
                      confidence, _sample_file("count.txt", counts)], ignore_index=True)


def collection_state_machine(n: int = N_FRAMES, delay_s: float = 0):
    """Per user, collect ``n`` face frames after each 'retrain' event, as a function for ``applyInPandasWithState``."""

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        kept = [pd.DataFrame(dict(zip(_ROW, state.get)))] if state.exists else []
        rows = pd.concat([*kept, *(chunk[list(_ROW)] for chunk in chunks)], ignore_index=True)
        rows = rows.drop_duplicates(["is_frame", "id"]).sort_values(["ts", "is_frame", "id"])
        due = rows["ts"] <= rows["ts"].where(rows["is_frame"]).max() - delay_s * 1e6
        keep = [rows[~due]]
        ready = rows[due]
        event_no = (~ready["is_frame"]).cumsum()
        for number, part in ready[event_no > 0].groupby(event_no):
            event, seen = part.iloc[0], part.iloc[1:]
            if not event["retrain"]:
                continue
            seen = seen[seen["ts"] > event["ts"]]
            faces = seen[seen["face"] & seen["x"].notna()]
            if len(faces) >= n:
                yield sample_lines(seen, faces.iloc[:n]).assign(token=key[0], version=event["id"])
            elif number == event_no.iloc[-1]:  # still open: no other event has followed
                keep += [part.iloc[:1], seen[seen["ts"] >= faces["ts"].iloc[0]] if len(faces) else faces]
        rows = pd.concat(keep)
        if len(rows):
            state.update(tuple(rows[name].tolist() for name in _ROW))
        elif state.exists:
            state.remove()

    return step


def recalibration_samples_stream(frames: DataFrame, boxes: DataFrame, events: DataFrame, delay_s: float = 0,
                                 utc_offset_hours: int = CLIENT_UTC_OFFSET_HOURS) -> DataFrame:
    """Fresh sample lines ``(token, version, sample_file, line_no, line)`` as soon as the frames after a retrain event suffice.

    ``frames`` and ``events`` are streams, ``boxes`` is a table that must hold a frame's boxes when the frame arrives. A frame
    waits until the user's newest one is ``delay_s`` seconds later. If no event and no frame is later than that, the samples are
    those of ``recalibration_samples``. Frames sent twice count once.
    """
    c = F.col
    missing = {name: F.lit(None).cast(kind).alias(name) for name, kind in _ROW.items()}
    seen = frames.where(c("frame_id").isNotNull()).join(largest_box(boxes), "frame_id", "left").select(
        "token", F.unix_micros("ts").alias("ts"), F.lit(True).alias("is_frame"), c("frame_id").alias("id"), F.lit(False).alias("retrain"),
        F.coalesce("has_face", F.lit(False)).alias("face"), F.coalesce("has_eye", F.lit(False)).alias("eye"), "confidence",
        *[c(k).cast("double").alias(k) for k in "xywh"])
    opened = events.select(
        "token", (F.unix_micros("ts") - utc_offset_hours * 3_600_000_000).alias("ts"), F.lit(False).alias("is_frame"),
        c("version").cast("long").alias("id"), (c("action") == "retrain").alias("retrain"), F.lit(False).alias("face"), F.lit(False).alias("eye"),
        *[missing[k] for k in ("confidence", "x", "y", "w", "h")])
    lines = seen.unionByName(opened).where(c("token").isNotNull() & c("ts").isNotNull()).groupBy("token").applyInPandasWithState(
        collection_state_machine(delay_s=delay_s), f"{SAMPLE_SCHEMA}, number double", _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return lines.select("token", "version", "sample_file", "line_no", F.coalesce("line", c("number").cast("string")).alias("line"))
