"""Order-dependent scans per key that stay parallel when one key is very large.

A running total over a user's whole history would put all of that user's
rows into one sorted task. Instead rows are cut into buckets that follow the
order (for example the hour or day of the timestamp, whose size is bounded
by how fast one user can produce rows): each (key, bucket) is scanned on its
own, the small table of bucket totals is scanned per key, and the two are
joined back. One hot key is then spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def running_totals(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                   totals: dict[str, Column]) -> DataFrame:
    """Add inclusive running sums per key along ``order``.

    ``bucket`` must never decrease along ``order`` within a key. Each entry of
    ``totals`` names an output column and the value to accumulate.
    """
    d = df.withColumn(_B, bucket).withColumns({f"_v_{n}": e for n, e in totals.items()})
    offsets = _bucket_offsets(d, keys, {n: F.sum(f"_v_{n}") for n in totals}, "sum")
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns({f"_in_{n}": F.sum(f"_v_{n}").over(within) for n in totals})
    out = d.join(offsets, [*keys, _B], "left").withColumns(
        {n: F.col(f"_in_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0)) for n in totals})
    drop = [_B] + [f"_{p}_{n}" for n in totals for p in ("v", "in", "off")]
    return out.drop(*drop)


def running_last(df: DataFrame, keys: list[str], bucket: Column, order: list[Column],
                 lasts: dict[str, Column]) -> DataFrame:
    """Add, per key along ``order``, the last non-NULL value of each expression up to the current row.

    ``order`` holds plain columns, all ascending. Only rows within a bucket are sorted; a bucket's own last value is aggregated.
    """
    d = df.withColumn(_B, bucket).withColumns({f"_v_{n}": e for n, e in lasts.items()})
    within = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.struct(*[e.alias(f"k{i}") for i, e in enumerate(order)])
    offsets = _bucket_offsets(d, keys, {n: F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), at)) for n in lasts}, "last")
    d = d.withColumns({f"_in_{n}": F.last(f"_v_{n}", ignorenulls=True).over(within) for n in lasts})
    out = d.join(offsets, [*keys, _B], "left").withColumns(
        {n: F.coalesce(F.col(f"_in_{n}"), F.col(f"_off_{n}")) for n in lasts})
    drop = [_B] + [f"_{p}_{n}" for n in lasts for p in ("v", "in", "off")]
    return out.drop(*drop)


def _bucket_offsets(d: DataFrame, keys: list[str], per_bucket: dict[str, Column], how: str) -> DataFrame:
    """Per (key, bucket): the combined value of all earlier buckets of the key."""
    buckets = d.groupBy(*keys, _B).agg(*[e.alias(f"_bt_{n}") for n, e in per_bucket.items()])
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    if how == "sum":
        carried = {f"_off_{n}": F.sum(f"_bt_{n}").over(earlier) for n in per_bucket}
    else:
        carried = {f"_off_{n}": F.last(f"_bt_{n}", ignorenulls=True).over(earlier) for n in per_bucket}
    return buckets.select(*keys, _B, *[e.alias(n) for n, e in carried.items()])


def positions(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its key along ``order`` (a skew-safe row number)."""
    return running_totals(df, keys, bucket, order, {name: F.lit(1).cast("long")})


def first_n(df: DataFrame, keys: list[str], order: list[Column], n: int, name: str = "position") -> DataFrame:
    """Keep the first ``n`` rows per key along ``order``, numbered from 1.

    ``row_number() <= n`` lets the planner insert a per-partition group limit
    before the shuffle, so at most ``n`` rows per key and map task are moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def ordered_split(df: DataFrame, keys: list[str], order: list, skip: int, n_train: int, n_calibrate: int = 0,
                  complete_only: bool = True) -> DataFrame:
    """Positional roles per key: the first ``skip`` rows 'skip', the next ``n_train`` 'train', then ``n_calibrate``
    'calibrate'. With ``complete_only``, keys with fewer rows than all roles need get no rows."""
    total = skip + n_train + n_calibrate
    top = first_n(df, keys, order, total)
    pos = F.col("position")
    role = F.when(pos <= skip, F.lit("skip")).when(pos <= skip + n_train, F.lit("train")).otherwise(F.lit("calibrate"))
    out = top.withColumn("role", role)
    if complete_only:
        out = out.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("_n") == total) \
            .drop("_n")
    return out
