"""The hotel product as a whole: from the raw search log to recommended clusters, and how well they do.

Each job takes a session and the folder of the raw tables. Recommendations are also written as submissions, headed
CSV files with ``id`` and ``hotel_cluster``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.recommend import N_LABELS, N_RECOMMENDATIONS, format_recommendations
from sightline.operators import backtest as bt
from sightline.operators import models as ml
from sightline.operators import predictions as pr
from sightline.plans.search import clean_log, prepare_variants, prepared_variants
from sightline.session import run_folder
from sightline.sources.sinks import stored
from sightline.sources.tables import SEARCH_QUERY_COLUMNS, read_table

#: Bookings from here on are held out in a backtest.
HELD_OUT_FROM = "2014-01-01"


def _recommended(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Five clusters per family and test row, out of the predictions of all four variants."""
    aligned = pr.align_predictions(ml.model_grid(tables, write_to=f"{folder}/predictions"))
    both = pr.recommend_top5(aligned).join(aligned, ["family", "id"])
    return stored(spark, both.select("family", "id", F.array("p1", "p2", "p3", "p4").alias("predictions"), "recommendations", "hotel_cluster"),
                  "recommendations")


def recommend_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Prepare, fit, predict and recommend: five hotel clusters per model family for every search to predict."""
    folder = run_folder(spark, "hotels")
    found = _recommended(spark, prepared_variants(spark, root), folder)
    pr.write_submissions(found, f"{folder}/submissions")
    return found


def _number(name: str) -> Column:
    """A text column as a finite number, else NULL."""
    value = F.col(name).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def backtest_hotels(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the bookings of 2013, recommend for later ones, and report hit rates per model family.

    The rates are NULL if there is nothing to learn from or nothing held out.
    """
    log = clean_log(spark, root).where((F.col("is_booking").try_cast("double") == 1) & _number("hotel_cluster").isNotNull())
    log = stored(spark, log.withColumn("id", F.monotonically_increasing_id().cast("string")), "bookings")  # fixed ids
    history, held_out = bt.split_by_time(log, HELD_OUT_FROM)
    sizes = [F.lit(rows.count()).cast("bigint").alias(name) for name, rows in (("n_history", history), ("n_held_out", held_out))]
    families = spark.createDataFrame([(f,) for f in ml.GRID_FAMILIES], "family int")
    rates = ["hit1", "hit5", "map5", "popular_map5"]
    if history.isEmpty() or held_out.isEmpty():
        return families.select("family", *sizes, *(F.lit(None).cast("double").alias(c) for c in rates))
    folder = run_folder(spark, "backtest")
    tables = prepare_variants(history.drop("id"), held_out.select(*SEARCH_QUERY_COLUMNS), f"{folder}/variants")
    cluster = F.when(_number("hotel_cluster") == F.floor(_number("hotel_cluster")), _number("hotel_cluster").cast("int"))
    popular = bt.most_booked(history.select(cluster.alias("label")))
    booked = held_out.select(F.col("id").cast("bigint").alias("id"), cluster.alias("booked"))
    rated = bt.rate_recommendations(_recommended(spark, tables, folder), booked, popular)
    return rated.select("family", *sizes, *rates)


def recommend_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Five hotel clusters for every search: those booked most at its destination, then in its market, then anywhere.

    Five of each list are enough: at most four of them stand in the lists before, as longer ones need no more.
    """
    label = _number("hotel_cluster")
    history = clean_log(spark, root).where((F.col("is_booking").try_cast("double") == 1) & (label == F.floor(label)) & label.between(0, N_LABELS - 1)).select(
        label.cast("int").alias("label"), _number("attr_08").alias("destination"), _number("attr_12").alias("market"))
    anywhere = F.array(*[F.lit(c) for c in bt.most_booked(history)]).cast("array<int>")
    searches = read_table(spark, root, "search_queries").select(
        "id", _number("attr_08").alias("destination"), _number("attr_12").alias("market"))
    for key in ("destination", "market"):
        tops = stored(spark, bt.top_labels(history, key).withColumnRenamed("labels", f"at_{key}"), f"top-{key}")
        searches = searches.join(tops, key, "left")
    none = F.array().cast("array<int>")
    found = F.array_union(F.array_union(F.coalesce("at_destination", none), F.coalesce("at_market", none)), anywhere)
    found = searches.select("id", F.slice(found, 1, N_RECOMMENDATIONS).alias("recommendations"))
    found = stored(spark, found.withColumn("hotel_cluster", format_recommendations(F.col("recommendations"))), "by-destination")
    pr.write_submission(found, f"{run_folder(spark, 'by-destination')}/submission")
    return found


# The same result stated in DuckDB SQL, used by the tests.

_HISTORY_SQL = """
SELECT CAST(TRY_CAST(hotel_cluster AS DOUBLE) AS INT) AS label, TRY_CAST(attr_08 AS DOUBLE) AS destination, TRY_CAST(attr_12 AS DOUBLE) AS market
FROM search_log WHERE date_time IS NOT NULL AND date_time <> 'date_time' AND TRY_CAST(is_booking AS DOUBLE) = 1
  AND TRY_CAST(hotel_cluster AS DOUBLE) IN (SELECT * FROM range(100))
"""

RECOMMEND_BY_DESTINATION_SQL = f"""
WITH history AS ({_HISTORY_SQL}), choices AS (
  SELECT id, label, 1 AS step, n FROM search_queries JOIN (
    SELECT destination, label, count(*) AS n FROM history WHERE isfinite(destination) GROUP BY ALL) ON TRY_CAST(attr_08 AS DOUBLE) = destination
  UNION ALL
  SELECT id, label, 2, n FROM search_queries JOIN (
    SELECT market, label, count(*) AS n FROM history WHERE isfinite(market) GROUP BY ALL) ON TRY_CAST(attr_12 AS DOUBLE) = market
  UNION ALL
  SELECT id, label, 3, n FROM search_queries, (SELECT label, count(*) AS n FROM history GROUP BY ALL)),
firsts AS (SELECT * FROM choices QUALIFY row_number() OVER (PARTITION BY id, label ORDER BY step) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY step, n DESC, label) AS place FROM firsts)
SELECT id, list(label ORDER BY place) AS recommendations, ' ' || string_agg(CAST(label AS VARCHAR), ' ' ORDER BY place) AS hotel_cluster
FROM ranked WHERE place <= 5 GROUP BY id
"""
