"""Stateful per-user stream operators built on ``applyInPandasWithState``.

Each user's state is a handful of numbers, at most eleven pending lines, or the records of a short delay,
so state size does not grow with history. Rows of a group can arrive in
several unordered chunks within a micro-batch; they are concatenated and
sorted before the state machine runs, so limit the files per micro-batch. No row
is left out: one that is older than those of earlier micro-batches counts when it arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sightline.operators.drift import HIGH, LOW, PATIENCE

DRIFT_EVENT_SCHEMA = "token string, time string, ts timestamp, version long"
#: Columns of records that wait for their turn, each kept as an array; times are microseconds.
_WAITING = ["time", "ts", "partition", "offset", "line_pos", "confidence"]
DRIFT_STATE_SCHEMA = ("total double, n long, counter long, version int, time array<string>, ts array<long>, partition array<long>, "
                      "offset array<long>, line_pos array<long>, confidence array<double>")

PACK_SCHEMA = "token string, seq long, value string"
PACK_STATE_SCHEMA = "next_seq long, pending array<string>"


def _concat(chunks: Iterator[pd.DataFrame]) -> pd.DataFrame:
    frames = [c for c in chunks if len(c)]
    return pd.concat(frames, ignore_index=True) if frames else pd.DataFrame()


def drift_steps(confidence: np.ndarray, total: float, n: int, counter: int, high: float = HIGH, low: float = LOW,
                patience: int = PATIENCE) -> tuple[np.ndarray, float, int, int]:
    """Run the drift counter over time-ordered confidences, vectorised.

    Returns the positions of rows where an event fires and the new
    ``(total, n, counter)``. The counter equals the number of high intervals
    since the last low one (plus the carried counter before any low one),
    modulo ``patience``; an event fires on a high interval where that number
    reaches a multiple of ``patience``.
    """
    k = len(confidence)
    sums = total + np.cumsum(confidence)
    counts = n + np.arange(1, k + 1)
    means = sums / counts
    is_high = means >= high
    is_low = means < low
    highs = np.cumsum(is_high)
    idx = np.arange(k)
    last_low = np.maximum.accumulate(np.where(is_low, idx, -1))
    base = np.where(last_low >= 0, highs[np.maximum(last_low, 0)], -counter)
    in_segment = highs - base
    fires = is_high & (in_segment > 0) & (in_segment % patience == 0)
    return np.flatnonzero(fires), float(sums[-1]), int(counts[-1]), int(in_segment[-1] % patience)


def drift_state_machine(high: float = HIGH, low: float = LOW, patience: int = PATIENCE, delay_s: float = 0):
    """The per-user drift counter as a function for ``applyInPandasWithState``.

    Records wait in the state until the user's newest one is ``delay_s`` seconds later, and are then counted in time order. If the user
    falls silent for as long, a timer releases them.
    """
    delay = pd.Timedelta(seconds=delay_s)

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, n, counter, version, *waiting = state.get if state.exists else (0.0, 0, 0, 1, *([] for _ in _WAITING))
        waiting = pd.DataFrame(dict(zip(_WAITING, waiting)))
        waiting["ts"] = pd.to_datetime(waiting["ts"].astype("int64"), unit="us")
        rows = _concat(iter([waiting] if state.hasTimedOut else [waiting, *chunks]))
        if not len(rows):
            return
        rows = rows.sort_values(["ts", "partition", "offset", "line_pos"], kind="mergesort").reset_index(drop=True)
        due = len(rows) if state.hasTimedOut else int((rows["ts"] <= rows["ts"].iloc[-1] - delay).sum())
        rest, rows = rows.iloc[due:], rows.iloc[:due]
        events = rows[["time", "ts"]].iloc[:0]
        if due:
            fired, total, n, counter = drift_steps(rows["confidence"].to_numpy(dtype=float), total, n, counter, high, low, patience)
            events = rows.iloc[fired][["time", "ts"]].copy()
            events.insert(0, "token", key[0])
            events["version"] = version + np.arange(1, len(fired) + 1)
            version += len(fired)
        micros = (rest["ts"] - pd.Timestamp(0)) // pd.Timedelta(microseconds=1)
        state.update((total, n, counter, version, *(rest.assign(ts=micros)[c].tolist() for c in _WAITING)))
        if len(rest):
            state.setTimeoutDuration(max(1, int(delay_s * 1000)))
        if len(events):
            yield events

    return step


def detect_drift_stream(records: DataFrame, versions: DataFrame, high: float = HIGH, low: float = LOW,
                        patience: int = PATIENCE, delay_s: float = 0) -> DataFrame:
    """Streaming drift events per user, with the 'load' or 'retrain' action from the known model versions.

    Events equal those of ``detect_drift`` when no record of a user arrives more than ``delay_s`` seconds of event time after a newer one.
    One that is later still counts in the mean from its arrival on. State survives restarts through the query checkpoint.
    With a delay, timers are looked at whenever any records arrive; Spark's micro-batches without data are switched off for the session, because
    with timers a run over all available data would never end.
    """
    if delay_s:
        records.sparkSession.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    timeout = GroupStateTimeout.ProcessingTimeTimeout if delay_s else GroupStateTimeout.NoTimeout
    events = records.select("token", *_WAITING).groupBy("token").applyInPandasWithState(
        drift_state_machine(high, low, patience, delay_s), DRIFT_EVENT_SCHEMA, DRIFT_STATE_SCHEMA, "append", timeout)
    # The cast also turns Arrow rows into the rows that a shuffle takes; without it, a shuffled join fails.
    events = events.withColumn("version", F.col("version").cast("int"))
    known = versions.select("token", "version").distinct().withColumn("_known", F.lit(True))
    return events.join(known, ["token", "version"], "left").select(
        "token", "time", "ts", "version",
        F.when(F.col("_known"), F.lit("load")).otherwise(F.lit("retrain")).alias("action"))


def pack_state_machine(size: int = 12):
    """Per user, collect record lines and emit each full group of ``size`` as one message body."""

    def step(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = _concat(chunks)
        if not len(rows):
            return
        next_seq, pending = state.get if state.exists else (0, [])
        lines = list(pending) + rows.sort_values(["window_start"], kind="mergesort")["line"].tolist()
        full = len(lines) // size
        out = [(key[0], next_seq + g, "\n".join(lines[g * size:(g + 1) * size])) for g in range(full)]
        state.update((next_seq + full, lines[full * size:]))
        if out:
            yield pd.DataFrame(out, columns=["token", "seq", "value"])

    return step


def pack_messages_stream(lines: DataFrame, size: int = 12) -> DataFrame:
    """Streaming message packing: ``(token, window_start, line)`` in, ``(token, seq, value)`` out."""
    return lines.select("token", "window_start", "line").groupBy("token").applyInPandasWithState(
        pack_state_machine(size), PACK_SCHEMA, PACK_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
