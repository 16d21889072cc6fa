"""Jobs over the telemetry history: running confidence, model drift, repacking, template matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import drift as dr
from sightline.operators import telemetry as tl
from sightline.operators.templates import nearest_template as match_templates
from sightline.plans.attention import TELEMETRY_LINES_SQL, TELEMETRY_RECORDS_SQL, _VALID, _WS
from sightline.session import run_folder, prepare_session
from sightline.sources.sinks import publish_messages, stored
from sightline.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return tl.parse_telemetry(read_table(spark, root, "cam_messages"))


def running_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Per record, the user's running mean match distance."""
    r = dr.running_confidence(_records(spark, root))
    return r.select("token", "partition", "offset", "line_pos", "ts", "running_mean")


def detect_model_drift(spark: SparkSession, root: str) -> DataFrame:
    """Model-drift events per user with the action they call for ('load' or 'retrain')."""
    means = dr.running_confidence(_records(spark, root)).select(
        "token", "time", "ts", "partition", "offset", "line_pos", "running_mean")
    return dr.detect_drift(stored(spark, means, "running-confidence"), read_table(spark, root, "model_versions"))


def repack_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Clean twelve-record message bodies per user, published keyed by token to the telemetry topic."""
    prepare_session(spark)
    packed = tl.repack_records(tl.parse_messages(read_table(spark, root, "cam_messages")))
    folder = run_folder(spark, "repack")
    publish_messages(packed.select(F.col("token").alias("key"), "value", "seq"), folder, topic="stream1")
    stored = spark.read.parquet(f"{folder}/stream1")
    return stored.select(F.col("key").alias("token"), "seq", "value")


def nearest_template(spark: SparkSession, root: str) -> DataFrame:
    """Per observed face descriptor, the best match among its user's current templates."""
    return match_templates(read_table(spark, root, "face_vectors"))


# The same results stated in DuckDB SQL, used by the tests.

RUNNING_CONFIDENCE_SQL = f"""
SELECT token, "partition", "offset", line_pos, ts,
       avg(confidence) OVER (PARTITION BY token ORDER BY ts, "partition", "offset", line_pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
FROM ({TELEMETRY_RECORDS_SQL})
"""

DETECT_MODEL_DRIFT_SQL = f"""
WITH m AS (
  SELECT *, CAST(running_mean >= 60 AS INT) AS hi, CAST(running_mean < 20 AS INT) AS lo FROM ({RUNNING_CONFIDENCE_SQL
  .replace('SELECT token, "partition", "offset", line_pos, ts,', 'SELECT token, "partition", "offset", line_pos, ts, time,')})),
c AS (
  SELECT *, sum(hi) OVER w AS highs FROM m
  WINDOW w AS (PARTITION BY token ORDER BY ts, "partition", "offset", line_pos ROWS UNBOUNDED PRECEDING)),
s AS (
  SELECT *, highs - coalesce(max(CASE WHEN lo = 1 THEN highs END) OVER w, 0) AS in_seg FROM c
  WINDOW w AS (PARTITION BY token ORDER BY ts, "partition", "offset", line_pos ROWS UNBOUNDED PRECEDING)),
e AS (
  SELECT token, time, ts,
         CAST(1 + row_number() OVER (PARTITION BY token ORDER BY ts, "partition", "offset", line_pos) AS INT)
           AS version
  FROM s WHERE hi = 1 AND in_seg > 0 AND in_seg % 12 = 0)
SELECT e.token, e.time, e.ts, e.version,
       CASE WHEN EXISTS (SELECT 1 FROM model_versions v WHERE v.token = e.token AND v.version = e.version)
            THEN 'load' ELSE 'retrain' END AS action
FROM e
"""

REPACK_TELEMETRY_SQL = f"""
SELECT token, seq, string_agg(line, chr(10) ORDER BY pos) AS value FROM (
  SELECT *, (pos - 1) // 12 AS seq FROM (
    SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts, line) AS pos FROM (
      SELECT DISTINCT token, ts,
             array_to_string(list_transform(string_split(line, ','), lambda s: trim(s, {_WS})), ', ') AS line
      FROM ({TELEMETRY_LINES_SQL}) WHERE {_VALID})))
GROUP BY token, seq HAVING count(*) = 12
"""

NEAREST_TEMPLATE_SQL = """
WITH t AS (
  SELECT token, version, vec_id AS template_id, hist AS template FROM face_vectors v
  WHERE kind = 'template'
    AND version = (SELECT max(version) FROM face_vectors w WHERE w.kind = 'template' AND w.token = v.token)),
d AS (
  SELECT p.vec_id, p.token, t.version, t.template_id,
         list_sum(list_transform(range(1, len(p.hist) + 1),
                  lambda i: CASE WHEN p.hist[i] + t.template[i] > 0
                                 THEN (p.hist[i] - t.template[i]) * (p.hist[i] - t.template[i])
                                      / (p.hist[i] + t.template[i]) ELSE 0.0 END)) AS dist
  FROM face_vectors p JOIN t ON p.token = t.token WHERE p.kind = 'probe')
SELECT vec_id, token, version, dist AS confidence, template_id FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY dist, template_id) AS rn FROM d) WHERE rn = 1
"""
