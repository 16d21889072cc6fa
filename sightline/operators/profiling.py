"""Column profiles: summary statistics, medians and table shapes, each in one pass over the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["column", "count", "mean", "stddev", "min", "max"]


def _numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).try_cast("double").alias(c) for c in cols])


def _one_row_per_column(stats: DataFrame, cols: list[str], fields: list[str]) -> DataFrame:
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in cols
    ])
    return stats.select(F.inline(rows))


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per column, one row per column.

    All columns are read as doubles (text that is not a number counts as
    missing). A single aggregation covers every column, so the data is
    scanned once however many columns are profiled.
    """
    cols = cols or df.columns
    d = _numeric(df, cols)
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    return _one_row_per_column(d.agg(*aggs), cols, PROFILE_COLUMNS[1:])


def approx_median(df: DataFrame, cols: list[str] | None = None, rel_error: float = 0.25) -> DataFrame:
    """Approximate median per column with rank error at most ``rel_error`` (one row per column).

    The sketch is sized for half the allowed error, so the answer stays within
    the bound with margin. ``rel_error=0`` gives the exact lower median.
    """
    cols = cols or df.columns
    if rel_error <= 0:
        return exact_median(df, cols).select("column", "median")
    accuracy = max(int(2 / rel_error), 1)
    d = _numeric(df, cols)
    stats = d.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__median") for c in cols])
    return _one_row_per_column(stats, cols, ["median"])


def profile_with_median(df: DataFrame, cols: list[str] | None = None, rel_error: float = 0.25) -> DataFrame:
    """Column profile plus an approximate median column, in one aggregation."""
    cols = cols or df.columns
    accuracy = max(int(2 / rel_error), 1)
    d = _numeric(df, cols)
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__count"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__stddev"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max"), F.percentile_approx(c, 0.5, accuracy).alias(f"{c}__median")]
    return _one_row_per_column(d.agg(*aggs), cols, PROFILE_COLUMNS[1:] + ["median"])


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """Row and column counts of a table, as one row ``(table_name, n_rows, n_cols)``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_cols"))


def exact_median(df: DataFrame, cols: list[str] | None = None, n_buckets: int = 200) -> DataFrame:
    """Exact lower median per column: the smallest value with at least half the values at or below it.

    No column is sorted whole. Values are first counted per distinct value;
    approximate quantiles of the distinct values cut each column into
    ``n_buckets`` ranges of similar size; counts per range locate the range
    holding the middle rank; only that range's distinct values are ordered to
    find the exact answer. One row per column ``(column, n, median)``; median
    is NULL for a column without numbers.
    """
    cols = cols or df.columns
    d = _numeric(df, cols)
    long = d.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in cols]))) \
        .where(F.col("v").isNotNull())
    counts = long.groupBy("column", "v").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = counts.groupBy("column").agg(F.percentile_approx("v", probs, 10 * n_buckets).alias("bounds"))
    bucketed = counts.join(F.broadcast(bounds), "column") \
        .withColumn("bucket", F.size(F.filter("bounds", lambda b: b < F.col("v")))).drop("bounds")
    per_bucket = bucketed.groupBy("column", "bucket").agg(F.sum("cnt").alias("bn"))
    by_column = Window.partitionBy("column")
    upto = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = per_bucket.withColumns({"n": F.sum("bn").over(by_column), "cum": F.sum("bn").over(upto)}) \
        .withColumn("before", F.col("cum") - F.col("bn")) \
        .where((F.col("cum") * 2 >= F.col("n")) & (F.col("before") * 2 < F.col("n"))) \
        .select("column", "bucket", "n", "before")
    inside = bucketed.join(F.broadcast(located), ["column", "bucket"])
    w = Window.partitionBy("column").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = inside.withColumn("rank_upto", F.col("before") + F.sum("cnt").over(w)) \
        .where(F.col("rank_upto") * 2 >= F.col("n"))
    medians = reached.groupBy("column").agg(F.first("n").alias("n"), F.min("v").alias("median"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _i int")
    return names.join(F.broadcast(medians), "column", "left").orderBy("_i").select(
        "column", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "median")


def pick_statistics(summary: DataFrame, names: tuple[str, ...] = ("mean", "stddev")) -> DataFrame:
    """Keep the named statistic rows of a ``describe()``/``summary()`` table."""
    return summary.where(F.col("summary").isin(list(names)))


def head_sample(df: DataFrame, order: list, n: int = 100) -> DataFrame:
    """The first ``n`` rows in ``order`` as a table (a distributed top-k, no full sort, nothing on the driver)."""
    return df.orderBy(*order).limit(n)


def daily_profiles(df: DataFrame, day: Column, cols: list[str]) -> DataFrame:
    """One summary per day and column, which can be merged into a profile of any span of days: see ``profile_days``.

    Values are read as doubles. A summary has their number, mean and sum of squared deviations (``m2``), least and greatest value, and a
    quantile sketch, so it stays small however many rows the day has. Rows without a day are left out.
    """
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).try_cast("double").alias("value")) for c in cols]))
    rows = df.withColumn("_day", day).where(F.col("_day").isNotNull())
    return rows.select(F.col("_day").alias("day"), values).groupBy("day", "column").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count("value")).alias("m2"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.kll_sketch_agg_double("value").alias("sketch"))


def profile_days(daily: DataFrame, days: int) -> DataFrame:
    """For each day of ``daily``, the profile of every column over that day and the ``days - 1`` calendar days before it.

    ``median`` is a value of the column whose rank is a few per cent from the middle at most.
    """
    c = F.col
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda k: F.date_add("day", k)))
    spread = daily.withColumn("day", later).join(daily.select("day").distinct(), "day", "left_semi")

    def add(a: Column, b: Column) -> Column:
        n, apart = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                        (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2"))

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    some = F.when(c("n") > 0, F.struct("n", "mean", "m2"))
    merged = spread.groupBy("day", "column").agg(
        F.aggregate(F.collect_list(some), none, add).alias("all"),  # one entry per day of the span
        F.min("min").alias("min"), F.max("max").alias("max"), F.kll_merge_agg_double(F.when(c("n") > 0, c("sketch"))).alias("sketch"))
    n = c("all.n")
    return merged.select(
        "day", "column", n.alias("count"), F.when(n > 0, c("all.mean")).alias("mean"), F.when(n > 1, F.sqrt(c("all.m2") / (n - 1))).alias("stddev"),
        "min", "max", F.when(n > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))).alias("median"))
