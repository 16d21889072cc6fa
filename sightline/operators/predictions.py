"""Model prediction files: gathering, aligning variants and merging them into recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions.recommend import (DEFAULT_CLUSTERS, candidate_list, format_recommendations, pad_defaults,
                                           pad_random)
from sightline.functions.text import field_value, numbers_pattern

PATH_PATTERN = r"^model([0-9]+)_result([0-9]+)/"


def read_predictions(files: DataFrame) -> DataFrame:
    """``(family, variant, id, prediction)`` from prediction part-file lines ``id,prediction``.

    Family and variant come from the first folder ``model<m>_result<v>``; other
    paths and malformed lines are skipped; a prediction repeated by retried
    part files counts once.
    """
    c = F.col
    # One pass of each pattern decides which lines qualify; the values are plain split-and-cast.
    shaped = files.where(c("path").rlike(PATH_PATTERN) & c("line").rlike(numbers_pattern(2)))
    values = shaped.select(
        F.regexp_extract("path", PATH_PATTERN, 1).try_cast("int").alias("family"),
        F.regexp_extract("path", PATH_PATTERN, 2).try_cast("int").alias("variant"),
        field_value(c("line"), 0).alias("a"),
        field_value(c("line"), 1).alias("b"),
    )
    integral = (c("a") == F.floor("a")) & (c("b") == F.floor("b"))
    typed = values.where(integral).select(
        "family", "variant", c("a").try_cast("bigint").alias("id"), c("b").try_cast("int").alias("prediction"))
    return typed.where(c("family").isNotNull() & c("variant").isNotNull() & c("id").isNotNull()
                       & c("prediction").isNotNull()).distinct()


def align_predictions(predictions: DataFrame, variants=(1, 2, 3, 4)) -> DataFrame:
    """Per family and id, the prediction of each variant side by side (``p1`` ...); the smallest wins repeats.

    One aggregation with a fixed pivot list, partially aggregated map-side.
    """
    pivoted = predictions.groupBy("family", "id").pivot("variant", list(variants)).agg(F.min("prediction"))
    return pivoted.select("family", "id", *[F.col(str(v)).alias(f"p{v}") for v in variants])


def recommend_top5(aligned: DataFrame, defaults=DEFAULT_CLUSTERS, use_first: int = 3, seed: int = 0) -> DataFrame:
    """Five distinct clusters per family and id: predictions first, then defaults, then a seeded fill."""
    c = F.col
    cands = candidate_list(c("p1"), c("p2"), c("p3"), c("p4"))
    recs = pad_random(pad_defaults(cands, defaults, use_first), c("id"), seed=seed)
    return aligned.select("family", "id", recs.alias("recommendations"),
                          format_recommendations(recs).alias("hotel_cluster"))


def write_submissions(recommendations: DataFrame, folder: str) -> None:
    """One headed CSV submission ``id,hotel_cluster`` per family, ordered by id across part files."""
    (recommendations.select("family", "id", "hotel_cluster")
     .repartitionByRange("family", "id").sortWithinPartitions("family", "id")
     .write.partitionBy("family").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def write_submission(recommendations: DataFrame, folder: str) -> None:
    """A headed CSV submission ``id,hotel_cluster``, ordered by id (as a number) across part files."""
    number = F.col("id").cast("bigint")
    (recommendations.select("id", "hotel_cluster").repartitionByRange(number).sortWithinPartitions(number).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
