"""Jobs over labelled scenario recordings (``scenario_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import scenarios as sc
from sightline.operators.scoring import compare_with_control
from sightline.operators.telemetry import scoring_measures
from sightline.plans.attention import _DEVIATIONS_SQL, _TIME, _WS, _sql_number
from sightline.sources.sinks import stored
from sightline.sources.tables import read_table


def read_labelled_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed telemetry rows of every recording, with scenario and file number from the file name."""
    return sc.labelled_logs(read_table(spark, root, "scenario_logs"))


def scenario_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Detection ratios of every recorded interval."""
    return sc.scenario_ratios(read_labelled_logs(spark, root))


def scenario_series(spark: SparkSession, root: str, metric: str = "confidence") -> DataFrame:
    """One metric of every scenario side by side per period."""
    return sc.scenario_series(read_labelled_logs(spark, root), metric)


def scenario_comparison(spark: SparkSession, root: str, metric: str = "confidence") -> DataFrame:
    """Each scenario against the concentrating control, period by period."""
    return sc.compare_scenarios(read_labelled_logs(spark, root), metric)


def check_attention_rule(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario, the share of intervals judged attentive and how often each signal deviates from the concentrating control.

    The baseline is taken from the control's intervals with a face.
    """
    logs = read_labelled_logs(spark, root)
    measures = stored(spark, logs.select("scenario", (F.col("face_cnt") > 0).alias("has_face"), *scoring_measures()), "labelled-measures")
    return compare_with_control(measures, "scenario", (F.col("scenario") == sc.CONTROL) & F.col("has_face"))


# The same results stated in DuckDB SQL, used by the tests.

_PATTERN = "'" + sc.file_pattern() + "'"

LABELLED_LOGS_SQL = f"""
SELECT scenario, file_no, line_no, f[9] AS time, img_cnt, face_cnt, eye_cnt, confidence, x, y, w, h FROM (
  SELECT *, {_sql_number('f[1]')} AS img_cnt, {_sql_number('f[2]')} AS face_cnt, {_sql_number('f[3]')} AS eye_cnt,
         {_sql_number('f[4]')} AS confidence, {_sql_number('f[5]')} AS x, {_sql_number('f[6]')} AS y,
         {_sql_number('f[7]')} AS w, {_sql_number('f[8]')} AS h,
         CASE WHEN regexp_full_match(f[9], {_TIME}) THEN try_strptime(f[9], '%Y/%m/%d %H:%M:%S') END AS ts
  FROM (SELECT regexp_extract(file_name, {_PATTERN}, 1) AS scenario,
               CAST(regexp_extract(file_name, {_PATTERN}, 2) AS BIGINT) AS file_no, line_no,
               list_transform(string_split(line, ','), lambda s: trim(s, {_WS})) AS f
        FROM scenario_logs WHERE regexp_matches(file_name, {_PATTERN})))
WHERE len(f) = 9 AND img_cnt IS NOT NULL AND face_cnt IS NOT NULL AND eye_cnt IS NOT NULL
  AND confidence IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND w IS NOT NULL AND h IS NOT NULL
  AND ts IS NOT NULL
"""

SCENARIO_RATIOS_SQL = f"""
SELECT scenario, file_no, line_no,
       CASE WHEN img_cnt <> 0 THEN eye_cnt / img_cnt END AS eye_img,
       CASE WHEN img_cnt <> 0 THEN face_cnt / img_cnt END AS face_img,
       CASE WHEN face_cnt <> 0 THEN eye_cnt / face_cnt END AS eye_face,
       CASE WHEN img_cnt <> 0 THEN confidence / img_cnt END AS conf_img
FROM ({LABELLED_LOGS_SQL})
"""

_PERIODS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY scenario ORDER BY file_no, line_no) - 1 AS period
FROM ({LABELLED_LOGS_SQL})
"""

SCENARIO_SERIES_SQL = f"""
SELECT period, {', '.join(f"max(confidence) FILTER (WHERE scenario = '{s}') AS {s}" for s in sc.SCENARIOS)}
FROM ({_PERIODS_SQL}) GROUP BY period
"""

SCENARIO_COMPARISON_SQL = f"""
SELECT o.scenario, o.period, c.confidence AS control_value, o.confidence AS value,
       o.confidence - c.confidence AS diff
FROM ({_PERIODS_SQL}) o JOIN ({_PERIODS_SQL}) c ON o.period = c.period AND c.scenario = 'concentration'
WHERE o.scenario <> 'concentration'
"""


_SIGNALS = ["confidence", "overlap", "dist", "area", "face_ratio", "eye_ratio"]

CHECK_ATTENTION_RULE_SQL = f"""
WITH f AS (
  SELECT scenario, face_cnt, confidence, x, y, w AS wh, sqrt(power(x + w / 2 - 240, 2) + power(y + h / 2 - 180, 2)) AS dist, w * h AS area,
         CASE WHEN img_cnt = 0 THEN 0.0 ELSE face_cnt / img_cnt END AS face_ratio,
         CASE WHEN img_cnt = 0 THEN 0.0 ELSE eye_cnt / img_cnt END AS eye_ratio
  FROM ({LABELLED_LOGS_SQL})),
b AS (
  SELECT {', '.join(f'avg({m}) AS {m}_mean, stddev_samp({m}) AS {m}_std' for m in ['confidence', 'x', 'y', 'wh', 'dist', 'area', 'face_ratio', 'eye_ratio'])}
  FROM f WHERE scenario = 'concentration' AND face_cnt > 0 HAVING count(*) > 0)
SELECT scenario, count(*) AS n_intervals, count(*) FILTER (WHERE {' + '.join(f'{s}_flag' for s in _SIGNALS)} < 4) AS n_attentive,
       count(*) FILTER (WHERE {' + '.join(f'{s}_flag' for s in _SIGNALS)} < 4) / count(*) AS attentive_share,
       {', '.join(f'count(*) FILTER (WHERE {s}_flag = 1) / count(*) AS {s}_share' for s in _SIGNALS)}
FROM (SELECT f.scenario, {_DEVIATIONS_SQL} FROM f, b) GROUP BY scenario
"""
