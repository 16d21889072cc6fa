"""How good recommendations are: split bookings by time, and measure where the booked cluster stands in the list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.recommend import N_RECOMMENDATIONS


def split_by_time(bookings: DataFrame, start: str, column: str = "date_time") -> tuple[DataFrame, DataFrame]:
    """Rows before ``start`` (text such as ``2014-01-01``), and all others."""
    before = F.coalesce(F.col(column) < F.lit(start), F.lit(False))
    return bookings.where(before), bookings.where(~before)


def most_booked(bookings: DataFrame, k: int = N_RECOMMENDATIONS, label: str = "label") -> list[int]:
    """The ``k`` most frequent labels, most frequent first; the smaller label comes first on a tie."""
    counts = bookings.where(F.col(label).isNotNull()).groupBy(label).count()
    return [r[label] for r in counts.orderBy(F.desc("count"), label).limit(k).collect()]


def reciprocal_rank(recommended: Column, booked: Column) -> Column:
    """One over the position of ``booked`` in the list, 0 if it is absent."""
    place = F.array_position(recommended, booked)
    return F.when(place > 0, 1 / place).otherwise(F.lit(0.0))


def rate_recommendations(recommended: DataFrame, booked: DataFrame, popular: list[int]) -> DataFrame:
    """Per family: how often the booked cluster is first (``hit1``) or listed at all (``hit5``), and the mean reciprocal rank.

    ``recommended`` has ``family, id, recommendations``, ``booked`` has ``id, booked``. A booking has one cluster, so ``map5``, its
    mean average precision, is the mean reciprocal rank. ``popular_map5`` is what the same ``popular`` list for everyone reaches.
    """
    always = F.array(*[F.lit(label) for label in popular]).cast("array<int>")
    rated = recommended.join(booked, "id").select(
        "family", reciprocal_rank(F.col("recommendations"), F.col("booked")).alias("rank"), reciprocal_rank(always, F.col("booked")).alias("base"))
    return rated.groupBy("family").agg(
        F.avg((F.col("rank") == 1).cast("double")).alias("hit1"), F.avg((F.col("rank") > 0).cast("double")).alias("hit5"),
        F.avg("rank").alias("map5"), F.avg("base").alias("popular_map5"))


def top_labels(bookings: DataFrame, key: str, k: int = N_RECOMMENDATIONS, label: str = "label") -> DataFrame:
    """``(key, labels)``: the ``k`` labels booked most often for each value of ``key``, smaller ones first on a tie.

    Counted before anything is gathered, so a value's list is made of at most one number per label.
    """
    counts = bookings.where(F.col(key).isNotNull()).groupBy(key, label).agg((-F.count("*")).alias("less"))
    ranked = F.array_sort(F.collect_list(F.struct("less", label)))
    return counts.groupBy(key).agg(F.transform(F.slice(ranked, 1, k), lambda x: x[label]).alias("labels"))
