"""Jobs over per-frame detections (``face_frames``, ``face_boxes``): face boxes, states,
5-second summaries, message packing and enrolment samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators import enrolment as en
from sightline.operators.baseline import build_baseline, measured_lines
from sightline.operators import frames as fr
from sightline.operators import scoring
from sightline.operators.telemetry import scoring_measures
from sightline.plans.attention import _DEVIATIONS_SQL
from sightline.session import prepare_session, run_folder
from sightline.sources.sinks import publish_messages, stored, write_baseline, write_sample_logs
from sightline.sources.tables import read_table
from sightline.sources.text import read_baseline, read_lines


def _observations(spark: SparkSession, root: str) -> DataFrame:
    prepare_session(spark)
    return fr.frame_observations(read_table(spark, root, "face_frames"), read_table(spark, root, "face_boxes"))


def largest_box(spark: SparkSession, root: str) -> DataFrame:
    """The face box of each frame: the largest detector candidate."""
    return fr.largest_box(read_table(spark, root, "face_boxes"))


def detection_states(spark: SparkSession, root: str) -> DataFrame:
    """Every frame labelled 1 (no face), 2 (face only) or 3 (face and eye)."""
    prepare_session(spark)
    return fr.detection_states(read_table(spark, root, "face_frames"))


def first_centred_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the first fifty centred face boxes: the enrolment box samples."""
    return en.first_centred_boxes(_observations(spark, root)).drop("ts")


def user_anchor_box(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the anchor box averaged from the fifty box samples."""
    obs = _observations(spark, root)
    return en.anchor_box(en.first_centred_boxes(obs)).drop("phase_end")


def _anchors(spark: SparkSession, observations: DataFrame) -> DataFrame:
    """Anchor boxes, stored: the frames of a hot user can then be split in the joins with them."""
    return stored(spark, en.anchor_box(en.first_centred_boxes(observations)), "anchors")


def anchor_coverage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the share of later face frames whose box still covers the anchor."""
    obs = _observations(spark, root)
    return en.anchor_coverage(obs, _anchors(spark, obs))


def training_frame_split(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the hundred training frames after the warm-up, the first ten marked 'skip'."""
    obs = _observations(spark, root)
    return en.training_frames(obs, _anchors(spark, obs)).select("token", "position", "frame_id", "role")


def enrol_confidence_frames(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the hundred covering frames whose match distances become confidence samples."""
    obs = _observations(spark, root)
    training = stored(spark, en.training_frames(obs, _anchors(spark, obs)), "training-frames")
    return en.confidence_frames(obs, training).drop("ts")


def count_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Per user, frame, face and eye counts over consecutive blocks of fifty frames."""
    prepare_session(spark)
    return fr.count_blocks(read_table(spark, root, "face_frames"))


def summarize_frames(spark: SparkSession, root: str) -> DataFrame:
    """Per user, 5-second telemetry summaries of the frames."""
    return fr.summarize_frames(_observations(spark, root))


def calibration_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user, frame, face and eye counts in 2-second windows."""
    return fr.summarize_frames(_observations(spark, root), every="2 seconds", counts_only=True)


def frames_to_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per user, 5-second summaries packed twelve at a time into message bodies."""
    return fr.frames_to_messages(_observations(spark, root))


def enrol_users(spark: SparkSession, root: str) -> DataFrame:
    """Each user's enrolment sample lines derived from the first frames of the camera session.

    Every phase is stored once; the sample files of the later ones read it.
    """
    obs = stored(spark, _observations(spark, root), "observations")
    boxes = stored(spark, en.first_centred_boxes(obs), "box-samples")
    anchors = stored(spark, en.anchor_box(boxes), "anchors")
    training = stored(spark, en.training_frames(obs, anchors), "training-frames")
    return en.enrolment_samples(obs, boxes, anchors, training)


def frame_enrolment_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The per-user baseline built from enrolment samples derived from camera frames."""
    return build_baseline(enrol_users(spark, root))


def write_enrolment_files(spark: SparkSession, root: str, path: str) -> None:
    """Each user's derived enrolment samples as text files below ``path``, one folder per user and kind, lines in order."""
    lines = enrol_users(spark, root).repartition("token", "sample_file").sortWithinPartitions("token", "sample_file", "line_no")
    write_sample_logs(lines, path, ["line"], ("token", "sample_file"))


def export_enrolments(spark: SparkSession, root: str) -> DataFrame:
    """Enrol users from their frames, hand their samples out as text files, and list the lines of each file.

    The list is read from the files, so it shows what a user would upload. ``usable_lines`` are those a baseline can be built from;
    training frames and anchor boxes are for the face model and have none.
    """
    path = f"{run_folder(spark, 'enrolment-files')}/samples"
    write_enrolment_files(spark, root, path)
    lines = measured_lines(read_lines(spark, path, ("token", "sample_file")).withColumnRenamed("value", "line"))
    return lines.groupBy("token", "sample_file").agg(F.count("*").alias("lines"), F.count_if("usable").alias("usable_lines"))


def attention_from_frames(spark: SparkSession, root: str) -> DataFrame:
    """The attention job from camera frames alone: enrol each user from the first frames, then judge every later interval.

    The derived baseline is saved for later runs, and each verdict is published as a message keyed by token.
    """
    obs = stored(spark, _observations(spark, root), "observations")
    boxes = stored(spark, en.first_centred_boxes(obs), "box-samples")
    anchors = stored(spark, en.anchor_box(boxes), "anchors")
    training = stored(spark, en.training_frames(obs, anchors), "training-frames")
    folder = run_folder(spark, "frame-attention")
    write_baseline(build_baseline(en.enrolment_samples(obs, boxes, anchors, training)), f"{folder}/baseline")
    ends = en.confidence_frames(obs, training).where(F.col("position") == en.N_CONFIDENCE).select("token", F.col("ts").alias("_enrolled"))
    enrolled = stored(spark, read_baseline(spark, f"{folder}/baseline").join(ends, "token"), "enrolled")
    judged = stored(spark, fr.summarize_frames(obs), "summaries").join(enrolled.select("token", "_enrolled"), "token")
    measures = judged.where(F.col("window_start") > F.col("_enrolled")).select("token", "window_start", "window_end", *scoring_measures())
    verdicts = scoring.attention_result(scoring.attention_flags(measures, enrolled, keep=["token", "window_start", "window_end"]))
    deviations = sum((F.coalesce(F.col(flag), F.lit(0)) for flag in scoring.FLAG_COLUMNS), F.lit(0))
    verdicts = stored(spark, verdicts.select("token", "window_start", "window_end", "result", deviations.alias("deviations")), "frame-verdicts")
    time = F.date_format("window_end", "yyyy/MM/dd HH:mm:ss")
    publish_messages(scoring.encode_verdicts(verdicts.withColumn("time", time)), f"{folder}/topics", "stream2")
    return verdicts


# The same results stated in DuckDB SQL, used by the tests.

UNIQUE_FRAMES_SQL = "SELECT DISTINCT ON (frame_id) * FROM face_frames"

LARGEST_BOX_SQL = """
SELECT frame_id, box_idx, x, y, w, h FROM (
  SELECT *, row_number() OVER (PARTITION BY frame_id ORDER BY CAST(w AS BIGINT) * h DESC, box_idx) AS rn
  FROM (SELECT DISTINCT * FROM face_boxes)) WHERE rn = 1
"""

DETECTION_STATES_SQL = f"""
SELECT frame_id, token, ts,
       CASE WHEN NOT has_face THEN 1 WHEN has_eye THEN 3 ELSE 2 END AS state
FROM ({UNIQUE_FRAMES_SQL})
"""

OBSERVATIONS_SQL = f"""
SELECT f.frame_id, f.token, f.ts, f.has_face, f.has_eye, f.confidence, b.box_idx, b.x, b.y, b.w, b.h
FROM ({UNIQUE_FRAMES_SQL}) f LEFT JOIN ({LARGEST_BOX_SQL}) b ON f.frame_id = b.frame_id
"""

_FIRST_CENTRED_SQL = f"""
SELECT token, CAST(rank AS INT) AS rank, frame_id, x, y, w, h, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts, frame_id) AS rank
  FROM ({OBSERVATIONS_SQL})
  WHERE has_face AND x IS NOT NULL AND x < 240 AND x + w > 240 AND y < 180 AND y + h > 180)
WHERE rank <= 50
"""

_ANCHOR_SQL = f"""
SELECT token, CAST(floor(avg(x)) AS INT) AS x, CAST(floor(avg(y)) AS INT) AS y,
       CAST(floor(avg(w)) AS INT) AS w, CAST(floor(avg(h)) AS INT) AS h,
       max(ts) FILTER (WHERE rank = 50) AS phase_end
FROM ({_FIRST_CENTRED_SQL}) GROUP BY token HAVING count(*) = 50
"""

COVERING_SQL = f"""
SELECT o.*, a.x AS ax, a.y AS ay, a.w AS aw, a.h AS ah, a.phase_end,
       o.x IS NOT NULL AND a.w * a.h > 0
       AND least(o.x + o.w, a.x + a.w) - greatest(o.x, a.x) >= 0
       AND least(o.y + o.h, a.y + a.h) - greatest(o.y, a.y) >= 0
       AND (least(o.x + o.w, a.x + a.w) - greatest(o.x, a.x)) * (least(o.y + o.h, a.y + a.h) - greatest(o.y, a.y))
           >= 0.8 * a.w * a.h AS covers
FROM ({OBSERVATIONS_SQL}) o JOIN ({_ANCHOR_SQL}) a ON o.token = a.token
"""

ANCHOR_COVERAGE_RATE_SQL = f"""
SELECT a.token, coalesce(c.n_frames, 0) AS n_frames, coalesce(c.n_covering, 0) AS n_covering,
       CASE WHEN coalesce(c.n_frames, 0) > 0 THEN c.n_covering / c.n_frames END AS coverage
FROM ({_ANCHOR_SQL}) a LEFT JOIN (
  SELECT token, count(*) AS n_frames, count(*) FILTER (WHERE covers) AS n_covering
  FROM ({COVERING_SQL}) WHERE has_face AND x IS NOT NULL AND ts > phase_end GROUP BY token) c
ON a.token = c.token
"""

_TRAINING_SQL = f"""
SELECT token, CAST(position AS INT) AS position, frame_id,
       CASE WHEN position <= 10 THEN 'skip' ELSE 'train' END AS role, ts, ax, ay, aw, ah
FROM (SELECT *, max(position) OVER (PARTITION BY token) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY token ORDER BY ts, frame_id) AS position
        FROM ({COVERING_SQL}) WHERE has_face AND covers AND ts >= phase_end + INTERVAL 5 SECOND)
      WHERE position <= 100)
WHERE n = 100
"""

ENROL_CONFIDENCE_FRAMES_SQL = f"""
SELECT token, CAST(position AS INT) AS position, frame_id, confidence FROM (
  SELECT *, max(position) OVER (PARTITION BY token) AS n FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.token ORDER BY c.ts, c.frame_id) AS position
    FROM ({COVERING_SQL}) c
    JOIN (SELECT token, ts AS t100 FROM ({_TRAINING_SQL}) WHERE position = 100) t ON c.token = t.token
    WHERE c.has_face AND c.covers AND c.ts >= t.t100 + INTERVAL 5 SECOND)
  WHERE position <= 100)
WHERE n = 100
"""

FIRST_CENTRED_BOXES_SQL = f"SELECT token, rank, frame_id, x, y, w, h FROM ({_FIRST_CENTRED_SQL})"
USER_ANCHOR_BOX_SQL = f"SELECT token, x, y, w, h FROM ({_ANCHOR_SQL})"
TRAINING_FRAME_SPLIT_SQL = f"SELECT token, position, frame_id, role FROM ({_TRAINING_SQL})"

COUNT_BLOCKS_SQL = f"""
SELECT token, block, count(*) AS img_cnt, count(*) FILTER (WHERE has_face) AS face_cnt,
       count(*) FILTER (WHERE has_face AND has_eye) AS eye_cnt
FROM (SELECT *, (row_number() OVER (PARTITION BY token ORDER BY ts, frame_id) - 1) // 50 AS block
      FROM ({UNIQUE_FRAMES_SQL}))
GROUP BY token, block HAVING count(*) = 50
"""


def _window_sql(seconds: int, counts_only: bool) -> str:
    means = "" if counts_only else """,
       coalesce(avg(confidence) FILTER (WHERE has_face), 0) AS confidence,
       coalesce(avg(x) FILTER (WHERE has_face AND x IS NOT NULL), 0) AS x,
       coalesce(avg(y) FILTER (WHERE has_face AND x IS NOT NULL), 0) AS y,
       coalesce(avg(w) FILTER (WHERE has_face AND x IS NOT NULL), 0) AS w,
       coalesce(avg(w) FILTER (WHERE has_face AND x IS NOT NULL), 0) AS h"""
    return f"""
SELECT token, make_timestamp(b * {seconds * 1000000}) AS window_start,
       make_timestamp((b + 1) * {seconds * 1000000}) AS window_end,
       count(*) AS img_cnt, count(*) FILTER (WHERE has_face) AS face_cnt,
       count(*) FILTER (WHERE has_face AND has_eye) AS eye_cnt{means}
FROM (SELECT *, epoch_us(ts) // {seconds * 1000000} AS b FROM ({OBSERVATIONS_SQL}))
GROUP BY token, b
"""


SUMMARIZE_FRAMES_SQL = _window_sql(5, False)
CALIBRATION_COUNTS_SQL = _window_sql(2, True)

# Values are rounded half-up before formatting, as the job's %.3f does.
FRAMES_TO_MESSAGES_SQL = f"""
WITH lines AS (
  SELECT token, window_start,
         printf('%d, %d, %d, %.3f, %.3f, %.3f, %.3f, %.3f, %s', img_cnt, face_cnt, eye_cnt, round(confidence, 3),
                round(x, 3), round(y, 3), round(w, 3), round(w, 3),
                strftime(window_end + INTERVAL 9 HOUR, '%Y/%m/%d %H:%M:%S')) AS line
  FROM ({SUMMARIZE_FRAMES_SQL})),
numbered AS (SELECT *, row_number() OVER (PARTITION BY token ORDER BY window_start) AS pos FROM lines)
SELECT token, (pos - 1) // 12 AS seq, string_agg(line, chr(10) ORDER BY pos) AS value
FROM numbered GROUP BY token, (pos - 1) // 12 HAVING count(*) = 12
"""

FRAME_ENROLMENT_BASELINE_SQL = f"""
WITH boxes AS (SELECT f.token, f.x, f.y, f.w, f.h FROM ({_FIRST_CENTRED_SQL}) f JOIN ({_ANCHOR_SQL}) a ON f.token = a.token),
conf AS (SELECT token, confidence FROM ({ENROL_CONFIDENCE_FRAMES_SQL}) WHERE confidence IS NOT NULL),
train_end AS (SELECT token, ts AS train_end FROM ({_TRAINING_SQL}) WHERE position = 100),
span AS (SELECT c.* FROM ({COVERING_SQL}) c JOIN train_end t ON c.token = t.token
         WHERE c.ts > c.phase_end AND c.ts <= t.train_end),
blocks AS (SELECT token, (row_number() OVER (PARTITION BY token ORDER BY ts, frame_id) - 1) // 50 AS block,
                  has_face, has_eye, covers FROM span),
counts AS (SELECT token, count(*) AS img, count(*) FILTER (WHERE has_face) AS face,
                  count(*) FILTER (WHERE has_face AND has_eye AND covers) AS eye
           FROM blocks GROUP BY token, block HAVING count(*) = 50),
measures AS (
  SELECT token, 'count' AS kind, CASE WHEN img <> 0 THEN face / img END AS face_ratio,
         CASE WHEN img <> 0 THEN eye / img END AS eye_ratio, NULL::DOUBLE AS confidence, NULL::DOUBLE AS x,
         NULL::DOUBLE AS y, NULL::DOUBLE AS wh, NULL::DOUBLE AS dist, NULL::DOUBLE AS area FROM counts
  UNION ALL
  SELECT token, 'confidence', NULL, NULL, confidence, NULL, NULL, NULL, NULL, NULL FROM conf
  UNION ALL
  SELECT token, 'box', NULL, NULL, NULL, x, y, w, sqrt(power(x + w / 2 - 240, 2) + power(y + h / 2 - 180, 2)),
         w * h FROM boxes)
SELECT token, avg(face_ratio) AS face_ratio_mean, stddev_samp(face_ratio) AS face_ratio_std,
       avg(eye_ratio) AS eye_ratio_mean, stddev_samp(eye_ratio) AS eye_ratio_std,
       avg(confidence) AS confidence_mean, stddev_samp(confidence) AS confidence_std,
       avg(x) AS x_mean, stddev_samp(x) AS x_std, avg(y) AS y_mean, stddev_samp(y) AS y_std,
       avg(wh) AS wh_mean, stddev_samp(wh) AS wh_std, avg(dist) AS dist_mean, stddev_samp(dist) AS dist_std,
       avg(area) AS area_mean, stddev_samp(area) AS area_std
FROM measures GROUP BY token
HAVING count(*) FILTER (WHERE kind = 'count') > 0 AND count(*) FILTER (WHERE kind = 'confidence') > 0
   AND count(*) FILTER (WHERE kind = 'box') > 0
"""

ATTENTION_FROM_FRAMES_SQL = f"""
WITH ends AS (SELECT token, ts AS enrolled FROM ({ENROL_CONFIDENCE_FRAMES_SQL}) JOIN ({UNIQUE_FRAMES_SQL}) USING (frame_id, token) WHERE position = 100),
f AS (
  SELECT token, window_start, window_end, confidence, x, y, w AS wh, sqrt(power(x + w / 2 - 240, 2) + power(y + h / 2 - 180, 2)) AS dist,
         w * h AS area, CASE WHEN img_cnt = 0 THEN 0.0 ELSE face_cnt / img_cnt END AS face_ratio,
         CASE WHEN img_cnt = 0 THEN 0.0 ELSE eye_cnt / img_cnt END AS eye_ratio
  FROM ({SUMMARIZE_FRAMES_SQL}) JOIN ends USING (token) WHERE window_start > enrolled)
SELECT token, window_start, window_end, CASE WHEN s >= 4 THEN 0 WHEN s < 4 THEN 1 END AS result, deviations FROM (
  SELECT *, confidence_flag + overlap_flag + dist_flag + area_flag + face_ratio_flag + eye_ratio_flag AS s,
         coalesce(confidence_flag, 0) + coalesce(overlap_flag, 0) + coalesce(dist_flag, 0) + coalesce(area_flag, 0)
         + coalesce(face_ratio_flag, 0) + coalesce(eye_ratio_flag, 0) AS deviations
  FROM (SELECT f.token, f.window_start, f.window_end, {_DEVIATIONS_SQL} FROM f JOIN ({FRAME_ENROLMENT_BASELINE_SQL}) b ON f.token = b.token))
"""
