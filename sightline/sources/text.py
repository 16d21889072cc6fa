"""Readers for the text layouts the workloads exchange: CSV exports, line files and the saved baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.baseline import BASELINE_COLUMNS


def read_raw_csv(spark: SparkSession, path: str, width: int | None = None) -> DataFrame:
    """A headerless CSV as positional string columns ``_c0, _c1, ...``: ``width`` of them, or as many as the first line has."""
    reader = spark.read.option("header", False).option("inferSchema", False)
    return (reader.schema(", ".join(f"_c{k} string" for k in range(width))) if width else reader).csv(path)


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose first field is NULL or repeats the first column's name (header lines inside the data)."""
    first = df.columns[0]
    return df.where(F.col(first).isNotNull() & (F.col(first) != F.lit(first)))


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export whose first line names the columns; all columns stay text."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return drop_header_rows(df)


def read_lines(spark: SparkSession, path: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """One ``value`` row per text line, with the ``keys`` that name its folders as text, so leading zeros survive."""
    return spark.read.schema(", ".join(f"{name} string" for name in ("value", *keys))).text(path)


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """The saved baseline: token as text, the 16 statistics as doubles, selected by name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    stats = [c for c in BASELINE_COLUMNS if c != "token"]
    return raw.select(F.col("token").cast("string").alias("token"),
                      *[F.col(c).try_cast("double").alias(c) for c in stats])
