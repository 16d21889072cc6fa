"""Rules that compare one telemetry interval with a user's baseline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Deviation, in standard deviations, from which a signal counts as unusual.
Z_THRESHOLD = 1.3
# Share of the baseline box area the current box must cover.
OVERLAP_MIN_RATIO = 0.6
# Number of unusual signals (out of six) that marks an interval inattentive.
VOTE_LIMIT = 4
# Tolerance for "different from the mean" when the baseline has no spread.
ZERO_STD_TOLERANCE = 1e-9


def detection_ratio(hits: Column, frames: Column) -> Column:
    """Hits over frames, 0.0 when there are no frames."""
    return F.when(frames == 0, F.lit(0.0)).otherwise(hits / frames)


def zscore_flag(value: Column, mean: Column, std: Column, threshold: float = Z_THRESHOLD) -> Column:
    """1 when ``|value - mean| / std >= threshold`` (two-sided, inclusive), else 0.

    With std 0 the flag is 1 for any real difference; with a NULL or NaN std
    it is 0; with a NULL value or mean it is NULL.
    """
    diff = F.abs(value - mean)
    return (
        F.when(value.isNull() | mean.isNull(), F.lit(None).cast("int"))
        .when(std.isNull() | F.isnan(std), F.lit(0))
        .when(std == 0, F.when(diff > F.lit(ZERO_STD_TOLERANCE), 1).otherwise(0))
        .when(diff / std >= F.lit(threshold), F.lit(1))
        .otherwise(F.lit(0))
    )


def overlap_flag(x: Column, y: Column, wh: Column, x_mean: Column, y_mean: Column, wh_mean: Column,
                 min_ratio: float = OVERLAP_MIN_RATIO, y_down: bool = False) -> Column:
    """0 when the interval's box covers enough of the baseline box, else 1.

    Both boxes are squares of side ``wh``. A faceless interval (``x = 0``) is 0.
    By default a box spans ``y - wh`` to ``y`` vertically, as the scorer has
    always measured it; ``y_down=True`` measures ``y`` to ``y + wh`` instead.
    NULL when the baseline box is unknown.
    """
    dx = F.least(x + wh, x_mean + wh_mean) - F.greatest(x, x_mean)
    if y_down:
        dy = F.least(y + wh, y_mean + wh_mean) - F.greatest(y, y_mean)
    else:
        dy = F.least(y, y_mean) - F.greatest(y - wh, y_mean - wh_mean)
    covered = (wh_mean > 0) & (dx >= 0) & (dy >= 0) & (dx * dy >= F.lit(min_ratio) * wh_mean * wh_mean)
    return (
        F.when(x == 0, F.lit(0))
        .when(x_mean.isNull() | y_mean.isNull() | wh_mean.isNull(), F.lit(None).cast("int"))
        .when(x.isNull() | y.isNull() | wh.isNull(), F.lit(None).cast("int"))
        .when(covered, F.lit(0))
        .otherwise(F.lit(1))
    )


def attention_vote(flags: list[Column], limit: int = VOTE_LIMIT) -> Column:
    """0 (inattentive) when at least ``limit`` flags are set, 1 otherwise; NULL if any flag is NULL."""
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return F.when(total.isNull(), F.lit(None).cast("int")).when(total >= limit, F.lit(0)).otherwise(F.lit(1))


def encode_verdict(token: Column, time: Column, result: Column) -> tuple[Column, Column]:
    """Message key and JSON value ``{token, time, result}``; a NULL result leaves the field out."""
    key = token
    value = F.to_json(F.struct(token.alias("token"), time.alias("time"), result.alias("result")))
    return key, value
