"""Model drift: watch each user's running mean match distance and raise retraining events.

A counter gains one on each interval whose running mean is at or above
``high``, resets below ``low`` and holds in between. At ``patience`` an event
fires and the counter resets; each event raises the user's model version. The
event loads that version if it was already trained, otherwise asks for
retraining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.sequence import positions, running_totals

HIGH = 60.0
LOW = 20.0
PATIENCE = 12


def record_order() -> list:
    return [F.col("ts"), F.col("partition"), F.col("offset"), F.col("line_pos")]


def _day(col: str = "ts"):
    return F.date_trunc("day", col)


def running_confidence(records: DataFrame) -> DataFrame:
    """Add ``running_mean``: the user's mean confidence over all records up to this one (faceless ones count 0).

    Running sums are computed per (user, day) and offset by earlier days, so a
    heavy user is scanned by many tasks.
    """
    sums = running_totals(records, ["token"], _day(), record_order(),
                          {"_sum": F.col("confidence"), "_n": F.lit(1).cast("long")})
    return sums.withColumn("running_mean", F.col("_sum") / F.col("_n")).drop("_sum", "_n")


def _highs_since_low(flagged: DataFrame) -> DataFrame:
    """Add ``_in_segment``: the user's ``_high`` records up to this one, counted from the last ``_low`` one.

    The count of high records never falls, so its value at the last low record is the largest one at any low
    record. Both are scanned per (user, day) and carried over from earlier days.
    """
    c = F.col
    within = Window.partitionBy("token", "_day").orderBy(*record_order()).rowsBetween(Window.unboundedPreceding, 0)
    d = (flagged.withColumn("_day", _day()).withColumn("_highs", F.sum("_high").over(within))
         .withColumn("_at_low", F.max(F.when(c("_low") == 1, c("_highs"))).over(within)))
    earlier = Window.partitionBy("token").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (d.groupBy("token", "_day").agg(F.sum("_high").alias("_total"), F.max("_at_low").alias("_last"))
            .withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
            .withColumn("_carried", F.max(c("_before") + c("_last")).over(earlier)))
    start = F.coalesce(c("_before") + c("_at_low"), c("_carried"), F.lit(0))
    return d.join(days.drop("_total", "_last"), ["token", "_day"]).withColumn("_in_segment", c("_before") + c("_highs") - start)


def drift_events(records: DataFrame, high: float = HIGH, low: float = LOW, patience: int = PATIENCE) -> DataFrame:
    """Event rows ``(token, time, ts, version)``: where the counter reaches ``patience``.

    ``records`` may be a stored result of ``running_confidence``; otherwise the means are computed here.

    Without a sequential loop: segments start at low intervals; within a
    segment, the counter is the number of high intervals so far modulo
    ``patience``, so an event fires on a high interval whose count in the
    segment is a multiple of ``patience``.
    """
    m = records if "running_mean" in records.columns else running_confidence(records)
    flagged = m.select("token", "time", "ts", "partition", "offset", "line_pos",
                       (F.col("running_mean") >= high).cast("long").alias("_high"),
                       (F.col("running_mean") < low).cast("long").alias("_low"))
    count = F.col("_in_segment")
    events = _highs_since_low(flagged).where((F.col("_high") == 1) & (count > 0) & (count % patience == 0))
    numbered = positions(events.select("token", "time", "ts", "partition", "offset", "line_pos"),
                         ["token"], _day(), record_order(), "_event_no")
    return numbered.select("token", "time", "ts", (F.col("_event_no") + 1).cast("int").alias("version"))


def detect_drift(records: DataFrame, versions: DataFrame, high: float = HIGH, low: float = LOW,
                 patience: int = PATIENCE) -> DataFrame:
    """Drift events with their action: 'load' when the raised version exists, else 'retrain'."""
    known = versions.select("token", "version").distinct().withColumn("_known", F.lit(True))
    ev = drift_events(records, high, low, patience)
    return ev.join(known, ["token", "version"], "left").select(
        "token", "time", "ts", "version",
        F.when(F.col("_known"), F.lit("load")).otherwise(F.lit("retrain")).alias("action"))
