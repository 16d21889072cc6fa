"""Declared schemas of the raw input tables and a reader that applies them.

Reading with a declared schema keeps scans cheap (no inference) and lets a
streaming read of the same folder use the identical layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEARCH_COLUMNS = [
    "date_time", "attr_01", "posa_continent", "attr_02", "attr_03", "attr_04",
    "orig_destination_distance", "user_id", "attr_05", "attr_06", "attr_07", "srch_ci", "srch_co",
    "srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt", "attr_08", "attr_09", "is_booking", "cnt",
    "attr_10", "attr_11", "attr_12", "hotel_cluster",
]
SEARCH_LOG_COLUMNS = list(_SEARCH_COLUMNS)
SEARCH_QUERY_COLUMNS = ["id"] + [c for c in _SEARCH_COLUMNS if c not in ("is_booking", "cnt", "hotel_cluster")]

SCHEMAS: dict[str, T.StructType] = {
    "face_frames": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("has_face", T.BooleanType()),
        T.StructField("has_eye", T.BooleanType()),
        T.StructField("confidence", T.DoubleType()),
    ]),
    "face_boxes": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("box_idx", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
        T.StructField("w", T.IntegerType()),
        T.StructField("h", T.IntegerType()),
    ]),
    "cam_messages": T.StructType([
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]),
    "enrol_samples": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("sample_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("uploaded_at", T.TimestampType()),
    ]),
    "scenario_logs": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "search_log": T.StructType([T.StructField(c, T.StringType()) for c in SEARCH_LOG_COLUMNS]),
    "search_queries": T.StructType([T.StructField(c, T.StringType()) for c in SEARCH_QUERY_COLUMNS]),
    "prediction_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "face_vectors": T.StructType([
        T.StructField("vec_id", T.LongType()),
        T.StructField("token", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("hist", T.ArrayType(T.DoubleType())),
    ]),
    "model_versions": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("n_samples", T.IntegerType()),
    ]),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table folder as a stream of new files, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if os.path.isfile(path):
        # A single local file: stream its folder, filtered to that file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
    return reader.parquet(path)
