"""Parsing helpers for the comma-separated text the clients upload.

Every helper is a native column expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, optionally in exponent form.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_WS = r"[ \t\n\r\f\x0B]*"

# Telemetry interval end, client wall-clock time.
TIME_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"

_WHITE_SPACE = " \t\n\r\f\u000b"
_INF = float("inf")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def to_finite_number(text: Column) -> Column:
    """The number written in ``text`` as a double; NULL unless it is a finite decimal number."""
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def split_fields(line: Column) -> Column:
    """The comma-separated fields of ``line``, each stripped of white space."""
    return F.transform(F.split(line, ","), strip_ws)


def numbers_pattern(n_fields: int) -> str:
    """A whole line of exactly ``n_fields`` comma-separated numbers, white space allowed around each."""
    field = _WS + _NUMBER + _WS
    return "^" + ",".join([field] * n_fields) + "$"


def field_value(line: Column, index: int) -> Column:
    """The ``index``-th comma-separated field of ``line`` (from 0), stripped and read as a double."""
    return strip_ws(F.get(F.split(line, ","), index)).try_cast("double")


def numeric_fields(line: Column, n_fields: int) -> Column:
    """Array of ``n_fields`` doubles, or NULL unless the line holds exactly that many finite numbers.

    One anchored regular expression validates the whole line, so the check
    stays a single native predicate however often the planner copies it.
    """
    values = [field_value(line, i) for i in range(n_fields)]
    finite = F.lit(True)
    for v in values:
        finite = finite & (F.abs(v) < F.lit(_INF))
    return F.when(line.rlike(numbers_pattern(n_fields)) & finite, F.array(*values))


def record_pattern(n_numbers: int = 8) -> str:
    """A telemetry line: ``n_numbers`` comma-separated decimal numbers, then a ``yyyy/MM/dd HH:mm:ss`` time."""
    field = _WS + _NUMBER + _WS
    return "^" + ",".join([field] * n_numbers) + "," + _WS + TIME_PATTERN[1:-1] + _WS + "$"


def to_time(text: Column) -> Column:
    """Parse ``yyyy/MM/dd HH:mm:ss`` as a timestamp in the session time zone; NULL if malformed."""
    return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))
