"""Face descriptor matching: the distance of each observed descriptor to its user's templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def chi_square(a: Column, b: Column) -> Column:
    """Chi-square distance of two histograms: sum of (a-b)^2/(a+b) over bins where a+b > 0."""
    terms = F.zip_with(a, b, lambda x, y: F.when(x + y > 0, (x - y) * (x - y) / (x + y)).otherwise(F.lit(0.0)))
    return F.aggregate(terms, F.lit(0.0), lambda acc, t: acc + t)


def current_templates(vectors: DataFrame) -> DataFrame:
    """Templates of the highest version each user has."""
    t = vectors.where(F.col("kind") == "template")
    latest = t.groupBy("token").agg(F.max("version").alias("version"))
    return t.join(latest, ["token", "version"]).select(
        "token", "version", F.col("vec_id").alias("template_id"), F.col("hist").alias("template"))


def nearest_template(vectors: DataFrame) -> DataFrame:
    """Per probe: the smallest distance to its user's current templates and the template reaching it.

    Each probe meets only its own user's templates of one version (a bounded
    number), and the minimum is a map-side partial aggregate.
    """
    probes = vectors.where(F.col("kind") == "probe").select("vec_id", "token", "hist")
    pairs = probes.join(current_templates(vectors), "token")
    scored = pairs.select("vec_id", "token", "version",
                          F.struct(chi_square(F.col("hist"), F.col("template")).alias("d"),
                                   F.col("template_id").alias("t")).alias("m"))
    best = scored.groupBy("vec_id", "token", "version").agg(F.min("m").alias("m"))
    return best.select("vec_id", "token", "version", F.col("m.d").alias("confidence"),
                       F.col("m.t").alias("template_id"))
