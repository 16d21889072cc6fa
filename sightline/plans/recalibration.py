"""Jobs that refresh users' samples and baselines after model drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import recalibration as rc
from sightline.operators.frames import frame_observations
from sightline.plans.attention import save_baseline
from sightline.plans.drift import detect_model_drift
from sightline.session import checkpoint_root, run_folder, prepare_session
from sightline.sources.sinks import write_baseline
from sightline.sources.tables import read_table
from sightline.sources.text import read_baseline


def _samples(spark: SparkSession, root: str) -> DataFrame:
    """Drift events and the frames chosen after them are stored once (checkpoint folder), then read by
    every sample file."""
    prepare_session(spark)
    checkpoint_root(spark)
    events = detect_model_drift(spark, root).checkpoint()
    obs = frame_observations(read_table(spark, root, "face_frames"), read_table(spark, root, "face_boxes"))
    frames = rc.recalibration_frames(obs, rc.retrain_windows(events)).checkpoint()
    return rc.samples_from_frames(obs, frames)


def recalibrate_users(spark: SparkSession, root: str) -> DataFrame:
    """Fresh sample lines per user and retrain event, written once and returned."""
    path = f"{run_folder(spark, 'recalibration')}/samples"
    _samples(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def refresh_user_baselines(spark: SparkSession, root: str) -> DataFrame:
    """The saved baseline with recalibrated users rebuilt, saved as a new baseline table."""
    saved = read_baseline(spark, save_baseline(spark, root))
    samples = recalibrate_users(spark, root)
    refreshed = rc.refresh_baselines(saved, samples)
    path = f"{run_folder(spark, 'baseline-refresh')}/baseline"
    write_baseline(refreshed, path)
    out = read_baseline(spark, path)
    flags = spark.read.option("header", True).csv(path).select("token", "refreshed")
    return out.join(flags, "token").withColumn("refreshed", flags["refreshed"] == "true")
