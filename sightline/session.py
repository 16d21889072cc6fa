"""Session conventions shared by every job.

All jobs read and write times in UTC, and every job that persists an
intermediate result writes it below the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "sightline", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (tests and laptops)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def prepare_session(spark: SparkSession) -> None:
    """Settings that results and plans rely on, for a session made elsewhere.

    Telemetry times are read as UTC wall clock. A hot user's join is split even where that costs another
    shuffle for the aggregation after it.
    """
    for name, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")):
        if spark.conf.get(name) != value:
            spark.conf.set(name, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context). Only a local-mode session without either gets a fresh local
    folder; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="sightline-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/sightline/{job}-{uuid.uuid4().hex[:12]}"
