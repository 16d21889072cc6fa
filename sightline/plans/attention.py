"""Attention monitoring jobs over telemetry messages and enrolment samples.

Each function takes a session and the folder holding the raw tables
(``cam_messages``, ``enrol_samples``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import baseline as bl
from sightline.operators import scoring, telemetry
from sightline.operators.profiling import describe_columns
from sightline.session import run_folder, prepare_session
from sightline.sources.sinks import write_baseline
from sightline.sources.tables import read_table
from sightline.sources.text import read_baseline


def _records(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return telemetry.parse_telemetry(read_table(spark, root, "cam_messages"))


def parse_telemetry(spark: SparkSession, root: str) -> DataFrame:
    """Typed telemetry records, one per valid line of every message (retries included)."""
    return _records(spark, root)


def telemetry_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unparseable telemetry lines.

    Messages are parsed once and written as one table split by parse status,
    so valid records and rejects sit side by side; the rejects are returned.
    """
    prepare_session(spark)
    out = run_folder(spark, "telemetry")
    parsed = telemetry.parse_messages(read_table(spark, root, "cam_messages")).where(F.col("status") != "empty")
    parsed.write.partitionBy("status").parquet(out)
    stored = spark.read.parquet(out)
    return stored.where(F.col("status") == "bad").select(*telemetry.REJECT_COLUMNS)


def telemetry_features(spark: SparkSession, root: str) -> DataFrame:
    """Scoring features of every telemetry record."""
    return telemetry.telemetry_features(_records(spark, root)).select(*telemetry.FEATURE_COLUMNS)


def telemetry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of the eight numeric telemetry fields."""
    return describe_columns(_records(spark, root), telemetry.RECORD_NUMBERS)


def enrol_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed frame, face and eye count samples."""
    return bl.enrol_counts(read_table(spark, root, "enrol_samples"))


def enrol_confidences(spark: SparkSession, root: str) -> DataFrame:
    """Parsed match-distance samples."""
    return bl.enrol_confidences(read_table(spark, root, "enrol_samples"))


def enrol_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Parsed face box samples with centre distance and area."""
    return bl.enrol_boxes(read_table(spark, root, "enrol_samples"))


def enrol_wide_summary(spark: SparkSession, root: str) -> DataFrame:
    """One wide row of enrolment statistics per user with any usable sample."""
    return bl.enrol_wide_summary(read_table(spark, root, "enrol_samples"))


def enrolment_norms(spark: SparkSession, root: str) -> DataFrame:
    """What is usual among all enrolled users: the mean and standard deviation of every enrolment measure."""
    return bl.enrolment_norms(read_table(spark, root, "enrol_samples"))


def baseline_from_samples(spark: SparkSession, root: str) -> DataFrame:
    """The per-user baseline computed from the uploaded samples (not saved)."""
    return bl.build_baseline(read_table(spark, root, "enrol_samples"))


def save_baseline(spark: SparkSession, root: str) -> str:
    """Build the baseline and save it as a headed CSV table; returns its location."""
    path = f"{run_folder(spark, 'baseline')}/baseline"
    write_baseline(baseline_from_samples(spark, root), path)
    return path


def build_user_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Build, save and reload the baseline exactly as the scorer reads it (by column name)."""
    return read_baseline(spark, save_baseline(spark, root))


def attention_flags(spark: SparkSession, root: str) -> DataFrame:
    """The six deviation flags of every record of an enrolled user."""
    features = telemetry.telemetry_features(_records(spark, root))
    keep = ["token", "partition", "offset", "line_pos", "time"]
    return scoring.attention_flags(features, build_user_baseline(spark, root), keep=keep)


def attentive_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Attentive (1) or not (0) for every telemetry interval of an enrolled user."""
    features = telemetry.telemetry_features(_records(spark, root))
    return scoring.score_attention(features, build_user_baseline(spark, root))


def attention_share_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-user counts of scored, attentive, inattentive and unknown intervals."""
    return scoring.attention_share(attentive_intervals(spark, root))


def attention_lapses(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of time in which a user was inattentive, for a teacher to follow up."""
    return scoring.inattentive_runs(attentive_intervals(spark, root))


# The same results stated in DuckDB SQL, used by the tests.

_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
_NUM = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TIME = r"'[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _sql_number(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, {_NUM}) AND isfinite(TRY_CAST({text} AS DOUBLE)) "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


TELEMETRY_LINES_SQL = f"""
SELECT token, "partition", "offset", line_pos, line, n, f[9] AS time,
       {_sql_number('f[1]')} AS img_cnt, {_sql_number('f[2]')} AS face_cnt, {_sql_number('f[3]')} AS eye_cnt,
       {_sql_number('f[4]')} AS confidence, {_sql_number('f[5]')} AS x, {_sql_number('f[6]')} AS y,
       {_sql_number('f[7]')} AS w, {_sql_number('f[8]')} AS h,
       CASE WHEN regexp_full_match(f[9], {_TIME}) THEN try_strptime(f[9], '%Y/%m/%d %H:%M:%S') END AS ts,
       trim(line, {_WS}) = '' AS is_empty
FROM (
  SELECT *, len(f) AS n FROM (
    SELECT token, "partition", "offset", line_pos, line,
           list_transform(string_split(line, ','), lambda s: trim(s, {_WS})) AS f
    FROM (
      SELECT decode(key) AS token, "partition", "offset",
             unnest(string_split(decode(value), chr(10))) AS line,
             generate_subscripts(string_split(decode(value), chr(10)), 1) AS line_pos
      FROM cam_messages)))
"""

_VALID = ("n = 9 AND img_cnt IS NOT NULL AND face_cnt IS NOT NULL AND eye_cnt IS NOT NULL "
          "AND confidence IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL "
          "AND h IS NOT NULL AND ts IS NOT NULL AND NOT is_empty")

TELEMETRY_RECORDS_SQL = f"""
SELECT token, "partition", "offset", line_pos, time, ts, img_cnt, face_cnt, eye_cnt, confidence, x, y, w, h
FROM ({TELEMETRY_LINES_SQL}) WHERE {_VALID}
"""

TELEMETRY_REJECTS_SQL = f"""
SELECT token, "partition", "offset", line_pos, line
FROM ({TELEMETRY_LINES_SQL}) WHERE NOT is_empty AND NOT ({_VALID})
"""

_FEATURES_SQL = f"""
SELECT token, "partition", "offset", line_pos, time, confidence, x, y, w AS wh,
       sqrt(power(x + w / 2 - 240, 2) + power(y + h / 2 - 180, 2)) AS dist, w * h AS area,
       CASE WHEN img_cnt = 0 THEN 0.0 ELSE face_cnt / img_cnt END AS face_ratio,
       CASE WHEN img_cnt = 0 THEN 0.0 ELSE eye_cnt / img_cnt END AS eye_ratio, ts
FROM ({TELEMETRY_RECORDS_SQL})
"""

TELEMETRY_PROFILE_SQL = f"""
WITH r AS ({TELEMETRY_RECORDS_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM r"
    for c in ["img_cnt", "face_cnt", "eye_cnt", "confidence", "x", "y", "w", "h"])

SAMPLE_VALUES_SQL = f"""
SELECT token, sample_file, line_no, v FROM (
  SELECT token, sample_file, line_no,
         list_transform(string_split(line, ','),
                        lambda s: CASE WHEN regexp_full_match(trim(s, {_WS}), {_NUM})
                                   AND isfinite(TRY_CAST(trim(s, {_WS}) AS DOUBLE))
                                  THEN TRY_CAST(trim(s, {_WS}) AS DOUBLE) END) AS v
  FROM (SELECT DISTINCT token, sample_file, line_no, line FROM enrol_samples))
WHERE len(v) = CASE sample_file WHEN 'count.txt' THEN 3 WHEN 'confidence.txt' THEN 1
                                WHEN 'rectangle_coord.txt' THEN 4 END
  AND len(list_filter(v, lambda e: e IS NULL)) = 0
"""

ENROL_COUNTS_SQL = f"""
SELECT token, line_no, v[1] AS frames, v[2] AS faces, v[3] AS eyes
FROM ({SAMPLE_VALUES_SQL}) WHERE sample_file = 'count.txt'
"""

ENROL_CONFIDENCES_SQL = f"""
SELECT token, line_no, v[1] AS confidence FROM ({SAMPLE_VALUES_SQL}) WHERE sample_file = 'confidence.txt'
"""

ENROL_BOXES_SQL = f"""
SELECT token, line_no, v[1] AS x, v[2] AS y, v[3] AS w, v[4] AS h,
       sqrt(power(v[1] + v[3] / 2 - 240, 2) + power(v[2] + v[4] / 2 - 180, 2)) AS dist, v[3] * v[4] AS area
FROM ({SAMPLE_VALUES_SQL}) WHERE sample_file = 'rectangle_coord.txt'
"""

SAMPLE_MEASURES_SQL = f"""
SELECT token, sample_file,
       CASE WHEN sample_file = 'count.txt' AND v[1] <> 0 THEN v[2] / v[1] END AS face_ratio,
       CASE WHEN sample_file = 'count.txt' AND v[1] <> 0 THEN v[3] / v[1] END AS eye_ratio,
       CASE WHEN sample_file = 'confidence.txt' THEN v[1] END AS confidence,
       CASE WHEN sample_file = 'rectangle_coord.txt' THEN v[1] END AS x,
       CASE WHEN sample_file = 'rectangle_coord.txt' THEN v[2] END AS y,
       CASE WHEN sample_file = 'rectangle_coord.txt' THEN v[3] END AS w,
       CASE WHEN sample_file = 'rectangle_coord.txt' THEN v[4] END AS h,
       CASE WHEN sample_file = 'rectangle_coord.txt'
            THEN sqrt(power(v[1] + v[3] / 2 - 240, 2) + power(v[2] + v[4] / 2 - 180, 2)) END AS dist,
       CASE WHEN sample_file = 'rectangle_coord.txt' THEN v[3] * v[4] END AS area
FROM ({SAMPLE_VALUES_SQL})
"""


def _mean_std_sql(measures: list[tuple[str, str]]) -> str:
    return ", ".join(f"avg({e}) AS {m}_mean, stddev_samp({e}) AS {m}_std" for m, e in measures)


BASELINE_SQL = f"""
SELECT token, {_mean_std_sql([('face_ratio', 'face_ratio'), ('eye_ratio', 'eye_ratio'),
                              ('confidence', 'confidence'), ('x', 'x'), ('y', 'y'), ('wh', 'w'),
                              ('dist', 'dist'), ('area', 'area')])}
FROM ({SAMPLE_MEASURES_SQL})
GROUP BY token
HAVING count(*) FILTER (WHERE sample_file = 'count.txt') > 0
   AND count(*) FILTER (WHERE sample_file = 'confidence.txt') > 0
   AND count(*) FILTER (WHERE sample_file = 'rectangle_coord.txt') > 0
"""

ENROL_WIDE_SUMMARY_SQL = f"""
SELECT token, {_mean_std_sql([(m, m) for m in ['confidence', 'x', 'y', 'w', 'h', 'face_ratio', 'eye_ratio']])}
FROM ({SAMPLE_MEASURES_SQL}) GROUP BY token
"""


ENROLMENT_NORMS_SQL = f"""
SELECT 'mean' AS summary, {', '.join(f'avg({m}) AS {m}' for m in bl.SUMMARY_MEASURES)} FROM ({SAMPLE_MEASURES_SQL})
UNION ALL
SELECT 'stddev', {', '.join(f'stddev_samp({m})' for m in bl.SUMMARY_MEASURES)} FROM ({SAMPLE_MEASURES_SQL})
"""


def _zflag_sql(m: str) -> str:
    v, mean, std = f"f.{m}", f"b.{m}_mean", f"b.{m}_std"
    return (f"CASE WHEN {v} IS NULL OR {mean} IS NULL THEN NULL "
            f"WHEN {std} IS NULL OR isnan({std}) THEN 0 "
            f"WHEN {std} = 0 THEN CASE WHEN abs({v} - {mean}) > 1e-9 THEN 1 ELSE 0 END "
            f"WHEN abs({v} - {mean}) / {std} >= 1.3 THEN 1 ELSE 0 END")


_DEVIATIONS_SQL = f"""
       {_zflag_sql('confidence')} AS confidence_flag,
       CASE WHEN f.x = 0 THEN 0
            WHEN b.x_mean IS NULL OR b.y_mean IS NULL OR b.wh_mean IS NULL THEN NULL
            WHEN b.wh_mean > 0
             AND least(f.x + f.wh, b.x_mean + b.wh_mean) - greatest(f.x, b.x_mean) >= 0
             AND least(f.y, b.y_mean) - greatest(f.y - f.wh, b.y_mean - b.wh_mean) >= 0
             AND (least(f.x + f.wh, b.x_mean + b.wh_mean) - greatest(f.x, b.x_mean))
               * (least(f.y, b.y_mean) - greatest(f.y - f.wh, b.y_mean - b.wh_mean))
                 >= 0.6 * b.wh_mean * b.wh_mean THEN 0
            ELSE 1 END AS overlap_flag,
       {_zflag_sql('dist')} AS dist_flag,
       {_zflag_sql('area')} AS area_flag,
       {_zflag_sql('face_ratio')} AS face_ratio_flag,
       {_zflag_sql('eye_ratio')} AS eye_ratio_flag
"""

_FLAGS_SQL = f"""
SELECT f.token, f."partition", f."offset", f.line_pos, f.time, f.ts, {_DEVIATIONS_SQL}
FROM ({_FEATURES_SQL}) f JOIN ({BASELINE_SQL}) b ON f.token = b.token
"""

TELEMETRY_FEATURES_SQL = f"""
SELECT token, "partition", "offset", line_pos, time, confidence, x, y, wh, dist, area, face_ratio, eye_ratio
FROM ({_FEATURES_SQL})
"""

ATTENTION_FLAGS_SQL = f"""
SELECT token, "partition", "offset", line_pos, time, confidence_flag, overlap_flag, dist_flag, area_flag,
       face_ratio_flag, eye_ratio_flag
FROM ({_FLAGS_SQL})
"""

ATTENTIVE_INTERVALS_SQL = f"""
SELECT token, time, ts,
       CASE WHEN s IS NULL THEN NULL WHEN s >= 4 THEN 0 ELSE 1 END AS result
FROM (SELECT *, confidence_flag + overlap_flag + dist_flag + area_flag + face_ratio_flag + eye_ratio_flag AS s
      FROM ({_FLAGS_SQL}))
"""

ATTENTION_SHARE_SQL = f"""
SELECT token, CAST(ts AS DATE) AS day, count(*) AS n_intervals,
       count(*) FILTER (WHERE result = 1) AS n_attentive,
       count(*) FILTER (WHERE result = 0) AS n_inattentive,
       count(*) FILTER (WHERE result IS NULL) AS n_unknown,
       CASE WHEN count(*) FILTER (WHERE result IN (0, 1)) > 0
            THEN count(*) FILTER (WHERE result = 1) / count(*) FILTER (WHERE result IN (0, 1)) END
         AS attentive_share
FROM ({ATTENTIVE_INTERVALS_SQL}) GROUP BY token, CAST(ts AS DATE)
"""

ATTENTION_LAPSES_SQL = f"""
SELECT token, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_intervals FROM (
  SELECT *, sum(CASE WHEN joined THEN 0 ELSE 1 END) OVER (PARTITION BY token ORDER BY ts) AS run FROM (
    SELECT *, coalesce(lag(result) OVER w = 0 AND ts - lag(ts) OVER w <= INTERVAL 60 SECONDS, false) AS joined
    FROM (SELECT token, ts, max(result) AS result FROM ({ATTENTIVE_INTERVALS_SQL}) GROUP BY token, ts)
    WINDOW w AS (PARTITION BY token ORDER BY ts))
  WHERE result = 0)
GROUP BY token, run
"""
