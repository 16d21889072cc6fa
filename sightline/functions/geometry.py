"""Face box geometry in a 480 x 360 camera frame (top-left origin, y grows downwards)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FRAME_WIDTH = 480
FRAME_HEIGHT = 360


def center_distance(x: Column, y: Column, w: Column, h: Column,
                    center: tuple[float, float] = (FRAME_WIDTH / 2, FRAME_HEIGHT / 2)) -> Column:
    """Euclidean distance from the box centre to the frame centre."""
    return F.hypot(x + w / 2 - F.lit(center[0]), y + h / 2 - F.lit(center[1]))


def box_area(w: Column, h: Column) -> Column:
    """Box width times height."""
    return w * h


def contains_center(x: Column, y: Column, w: Column, h: Column,
                    frame: tuple[int, int] = (FRAME_WIDTH, FRAME_HEIGHT)) -> Column:
    """True when the box strictly contains the frame centre."""
    cx, cy = frame[0] / 2, frame[1] / 2
    return (x < cx) & (x + w > cx) & (y < cy) & (y + h > cy)


def covers_anchor(x: Column, y: Column, w: Column, h: Column,
                  ax: Column, ay: Column, aw: Column, ah: Column,
                  min_ratio: float = 0.8) -> Column:
    """True when the box overlaps at least ``min_ratio`` of the anchor box's area.

    The anchor must have a positive area; a missing box never covers it.
    """
    dx = F.least(x + w, ax + aw) - F.greatest(x, ax)
    dy = F.least(y + h, ay + ah) - F.greatest(y, ay)
    anchor_area = aw * ah
    covered = (anchor_area > 0) & (dx >= 0) & (dy >= 0) & (dx * dy >= F.lit(min_ratio) * anchor_area)
    has_box = x.isNotNull() & y.isNotNull() & w.isNotNull() & h.isNotNull()
    return F.when(has_box, F.coalesce(covered, F.lit(False))).otherwise(F.lit(False))
