"""Labelled scenario recordings: telemetry captured while a user behaved in a known way.

Comparing scenarios period by period against the concentrating control shows
which signals separate attentive from inattentive behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.sequence import positions
from sightline.operators.telemetry import RECORD_NUMBERS, parse_record_fields

# Behaviour scenarios of the labelled recordings.
SCENARIOS = ["concentration", "glass", "non_concentration", "phone", "phone_under", "sleep", "another_person"]
CONTROL = "concentration"


def file_pattern(scenarios: list[str] = SCENARIOS) -> str:
    return "^(" + "|".join(scenarios) + r")([0-9]+)\.txt$"


def labelled_logs(logs: DataFrame, scenarios: list[str] = SCENARIOS) -> DataFrame:
    """Typed telemetry rows of the recordings named ``<scenario><n>.txt``; other files and bad lines are skipped."""
    pat = file_pattern(scenarios)
    named = logs.where(F.col("file_name").rlike(pat)).select(
        F.regexp_extract("file_name", pat, 1).alias("scenario"),
        F.regexp_extract("file_name", pat, 2).try_cast("bigint").alias("file_no"),
        "line_no", "line")
    parsed = parse_record_fields(named).where(F.col("status") == "ok")
    return parsed.select("scenario", "file_no", "line_no", "time", *RECORD_NUMBERS)


def scenario_ratios(df: DataFrame) -> DataFrame:
    """Eye/frames, face/frames, eye/face and confidence/frames per interval; NULL for a zero denominator."""
    c = F.col

    def ratio(a, b):
        return F.when(c(b) != 0, c(a) / c(b))

    return df.select("scenario", "file_no", "line_no",
                     ratio("eye_cnt", "img_cnt").alias("eye_img"), ratio("face_cnt", "img_cnt").alias("face_img"),
                     ratio("eye_cnt", "face_cnt").alias("eye_face"), ratio("confidence", "img_cnt").alias("conf_img"))


def period_index(df: DataFrame) -> DataFrame:
    """Add ``period``: the 0-based position of a row in its scenario, by file number then line number."""
    numbered = positions(df, ["scenario"], F.col("file_no"), [F.col("file_no"), F.col("line_no")], "_pos")
    return numbered.withColumn("period", F.col("_pos") - 1).drop("_pos")


def scenario_series(df: DataFrame, metric: str = "confidence", scenarios: list[str] = SCENARIOS) -> DataFrame:
    """One row per period, one column per scenario holding its metric at that period."""
    p = period_index(df)
    return p.groupBy("period").pivot("scenario", scenarios).agg(F.max(metric)).select("period", *scenarios)


def compare_scenarios(df: DataFrame, metric: str = "confidence", control: str = CONTROL) -> DataFrame:
    """Each scenario against the control at the same period: both values and their difference."""
    p = period_index(df).select("scenario", "period", F.col(metric).alias("value"))
    ctl = p.where(F.col("scenario") == control).select("period", F.col("value").alias("control_value"))
    others = p.where(F.col("scenario") != control)
    return others.join(ctl, "period").select("scenario", "period", "control_value", "value",
                                             (F.col("value") - F.col("control_value")).alias("diff"))
