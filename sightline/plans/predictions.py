"""Jobs over model prediction files: gather, align variants and recommend five clusters per search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import predictions as pr
from sightline.session import run_folder
from sightline.sources.tables import read_table


def read_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All prediction part files as ``(family, variant, id, prediction)``."""
    return pr.read_predictions(read_table(spark, root, "prediction_files"))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Per family and search, the four variants' predictions side by side."""
    return pr.align_predictions(read_predictions(spark, root))


def recommend_top5(spark: SparkSession, root: str) -> DataFrame:
    """Five distinct recommended clusters per family and search, also written as one submission per family."""
    recs = pr.recommend_top5(align_predictions(spark, root))
    folder = f"{run_folder(spark, 'submissions')}/recommendations"
    recs.write.parquet(folder)
    stored = spark.read.parquet(folder)
    pr.write_submissions(stored, f"{folder}_csv")
    return stored


# The same results stated in DuckDB SQL, used by the tests.

_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _integral_sql(text: str) -> str:
    t = f"trim({text})"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({t}, {_NUM}) AND isfinite({v}) AND {v} = floor({v}) THEN {v} END"


READ_PREDICTIONS_SQL = f"""
SELECT DISTINCT family, variant, id, prediction FROM (
  SELECT TRY_CAST(regexp_extract(path, '^model([0-9]+)_result([0-9]+)/', 1) AS INT) AS family,
         TRY_CAST(regexp_extract(path, '^model([0-9]+)_result([0-9]+)/', 2) AS INT) AS variant,
         TRY_CAST(CASE WHEN len(f) = 2 THEN {_integral_sql('f[1]')} END AS BIGINT) AS id,
         TRY_CAST(CASE WHEN len(f) = 2 THEN {_integral_sql('f[2]')} END AS INT) AS prediction
  FROM (SELECT path, string_split(line, ',') AS f FROM prediction_files)
  WHERE regexp_matches(path, '^model([0-9]+)_result([0-9]+)/'))
WHERE family IS NOT NULL AND variant IS NOT NULL AND id IS NOT NULL AND prediction IS NOT NULL
"""

ALIGN_PREDICTIONS_SQL = f"""
SELECT family, id, min(prediction) FILTER (WHERE variant = 1) AS p1, min(prediction) FILTER (WHERE variant = 2) AS p2,
       min(prediction) FILTER (WHERE variant = 3) AS p3, min(prediction) FILTER (WHERE variant = 4) AS p4
FROM ({READ_PREDICTIONS_SQL}) GROUP BY family, id
"""
