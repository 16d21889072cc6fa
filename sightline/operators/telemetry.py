"""Telemetry messages: decoding, parsing, rejects, scoring features and profiles.

A message is keyed by the user's token; its value holds telemetry records
separated by line breaks. A record has nine comma-separated fields: frame,
face and eye counts, mean match distance, mean box x, y, width, the width
again, and the interval end as client wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.geometry import box_area, center_distance
from sightline.functions.scoring import detection_ratio
from sightline.functions.text import TIME_FORMAT, field_value, record_pattern, strip_ws

# The eight numeric fields of a telemetry record, in field order.
RECORD_NUMBERS = ["img_cnt", "face_cnt", "eye_cnt", "confidence", "x", "y", "w", "h"]
RECORD_COLUMNS = ["token", "partition", "offset", "line_pos", "time", "ts"] + RECORD_NUMBERS
REJECT_COLUMNS = ["token", "partition", "offset", "line_pos", "line"]
FEATURE_COLUMNS = ["token", "partition", "offset", "line_pos", "time", "confidence", "x", "y", "wh",
                   "dist", "area", "face_ratio", "eye_ratio"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text (key is the token)."""
    return messages.withColumns({
        "key": F.col("key").cast("string"),
        "value": F.col("value").cast("string"),
    })


def explode_records(messages: DataFrame) -> DataFrame:
    """One row per line of each message: token, partition, offset, line_pos (from 1) and the raw line."""
    pieces = messages.select(
        F.col("key").cast("string").alias("token"),
        "partition",
        "offset",
        F.posexplode(F.split(F.col("value").cast("string"), "\n")).alias("pos", "line"),
    )
    return pieces.select("token", "partition", "offset", (F.col("pos") + 1).alias("line_pos"), "line")


def parse_record_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed record columns and a ``status`` of 'ok', 'empty' or 'bad' for each line.

    A line is 'ok' with exactly nine comma-separated fields which, stripped of
    white space, are eight finite decimal numbers and a valid time
    ``yyyy/MM/dd HH:mm:ss``. ``time`` is the stripped ninth field and ``ts``
    that wall-clock time read in the session time zone. The shape of the line
    is checked by one anchored regular expression; values come from one split.
    """
    text = F.col(line)
    values = {name: field_value(text, i) for i, name in enumerate(RECORD_NUMBERS)}
    time = strip_ws(F.get(F.split(text, ","), 8))
    ts = F.try_to_timestamp(time, F.lit(TIME_FORMAT))
    finite = F.lit(True)
    for v in values.values():
        finite = finite & (F.abs(v) < F.lit(float("inf")))
    status = (
        F.when(strip_ws(text) == "", F.lit("empty"))
        .when(text.rlike(record_pattern()) & ts.isNotNull() & finite, F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    return df.withColumns(values | {"time": time, "ts": ts, "status": status})


def parse_messages(messages: DataFrame) -> DataFrame:
    """Every line of every message with its parse status and parsed fields."""
    return parse_record_fields(explode_records(messages))


def valid_records(parsed: DataFrame) -> DataFrame:
    """Typed telemetry records: the lines that parsed."""
    return parsed.where(F.col("status") == "ok").select(*RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Non-empty lines that did not parse, exactly as received."""
    return parsed.where(F.col("status") == "bad").select(*REJECT_COLUMNS)


def parse_telemetry(messages: DataFrame) -> DataFrame:
    """Typed telemetry records of a message table or stream; repeats at other offsets are kept."""
    return valid_records(parse_messages(messages))


def telemetry_rejects(messages: DataFrame) -> DataFrame:
    """The lines of a message table or stream that cannot be parsed."""
    return rejected_lines(parse_messages(messages))


def scoring_measures() -> list[Column]:
    """The measures that are compared with a baseline, from a record's or a frame summary's columns."""
    return [F.col("confidence"), F.col("x"), F.col("y"), F.col("w").alias("wh"),
            center_distance(F.col("x"), F.col("y"), F.col("w"), F.col("h")).alias("dist"),
            box_area(F.col("w"), F.col("h")).alias("area"),
            detection_ratio(F.col("face_cnt"), F.col("img_cnt")).alias("face_ratio"),
            detection_ratio(F.col("eye_cnt"), F.col("img_cnt")).alias("eye_ratio")]


def telemetry_features(records: DataFrame) -> DataFrame:
    """Scoring features per record: box distance from centre, area and detection ratios.

    ``wh`` is the box width (boxes are treated as squares); a faceless record
    (all zeros) has ``dist`` 300 and ``area`` 0; ratios are 0 without frames.
    Keeps ``ts`` after the feature columns.
    """
    return records.select("token", "partition", "offset", "line_pos", "time", *scoring_measures(), "ts")


def format_record(img: Column, face: Column, eye: Column, confidence: Column, x: Column, y: Column,
                  w: Column, end: Column, utc_offset_hours: int = 9) -> Column:
    """One telemetry line: three integers, five 3-decimal numbers and the local interval end.

    The width is written twice (the client reports square boxes); the end time
    is shifted from UTC to the client's zone and written ``yyyy/MM/dd HH:mm:ss``.
    """
    local_end = end + F.expr(f"INTERVAL {int(utc_offset_hours)} HOURS")
    return F.format_string(
        "%d, %d, %d, %.3f, %.3f, %.3f, %.3f, %.3f, %s",
        img.cast("long"), face.cast("long"), eye.cast("long"),
        confidence.cast("double"), x.cast("double"), y.cast("double"), w.cast("double"), w.cast("double"),
        F.date_format(local_end, "yyyy/MM/dd HH:mm:ss"),
    )


def record_line(line: Column) -> Column:
    """A record rewritten cleanly: its nine stripped fields joined by ", "."""
    return F.concat_ws(", ", F.transform(F.split(line, ","), strip_ws))


def repack_records(parsed: DataFrame, size: int = 12) -> DataFrame:
    """Clean message bodies of ``size`` records per user from parsed lines, without retried duplicates.

    A record equal in token and all nine field texts counts once; records are
    ordered by time, then text, and an incomplete last group is not sent.
    """
    from sightline.operators.frames import pack_messages

    ok = parsed.where(F.col("status") == "ok").select("token", "ts", record_line(F.col("line")).alias("line"))
    unique = ok.dropDuplicates(["token", "line"])
    return pack_messages(unique, [F.col("ts"), F.col("line")], size)
