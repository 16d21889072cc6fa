"""Search-log cleaning: header lines, bookings, missing values, numeric casts and scaling.

All statistics a step needs (column means, deviations) come from one
aggregation over the table; they are a single row, so collecting them to the
driver is bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.sources.text import drop_header_rows

# Filler dates for missing search dates: training data uses year 2013.5, test data 2015.
TRAIN_DATE_DEFAULTS = {"date_time": "2013.5-08-00 00:00:00", "srch_ci": "2013.5-09-00", "srch_co": "2013.5-09-00"}
TEST_DATE_DEFAULTS = {"date_time": "2015-08-00 00:00:00", "srch_ci": "2015-09-00", "srch_co": "2015-09-00"}

# Fallbacks for columns with no values at all when filling with the mean.
TRAIN_FALLBACKS = {"check_in_year": 2013.5, "check_out_year": 2013.5, "check_in_month": 9.0, "check_out_month": 9.0}
TEST_FALLBACKS = {"check_in_year": 2015.0, "check_out_year": 2015.0, "check_in_month": 9.0, "check_out_month": 9.0}

# Columns scaled to zero mean and unit deviation in the derived variants.
SCALED_COLUMNS = ["orig_destination_distance", "srch_adults_cnt", "srch_children_cnt", "srch_rm_cnt",
                  "total_cnt", "avg_room_cnt"]


def clean_search_header(df: DataFrame) -> DataFrame:
    """Drop header lines repeated inside the export and rows without a first field."""
    return drop_header_rows(df)


def keep_bookings(df: DataFrame, flag: str = "is_booking") -> DataFrame:
    """Keep rows whose booking flag reads as the number 1, then drop the flag."""
    return df.where(F.col(flag).try_cast("double") == 1).drop(flag)


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove columns that exist in the table."""
    return df.drop(*[c for c in cols if c in df.columns])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Remove rows with any NULL (or, in numeric columns, NaN) value."""
    return df.na.drop(how="any")


def fill_date_defaults(df: DataFrame, split: str = "train") -> DataFrame:
    """Fill missing search dates with the filler dates of the training or test split."""
    defaults = TRAIN_DATE_DEFAULTS if split == "train" else TEST_DATE_DEFAULTS
    return df.na.fill({k: v for k, v in defaults.items() if k in df.columns})


def cast_numeric(df: DataFrame, cols: list[str] | None = None, keep: dict[str, str] | None = None) -> DataFrame:
    """Cast columns to double (text that is not a number becomes NULL) in one projection.

    ``keep`` maps columns to another target type, e.g. ``{"id": "bigint"}``.
    """
    cols = cols if cols is not None else df.columns
    keep = keep or {}
    return df.withColumns({c: F.col(c).try_cast(keep.get(c, "double")) for c in cols})


def column_means(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Means of the given columns' non-NULL values, from one aggregation (one small row)."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute_mean(df: DataFrame, fallbacks: dict[str, float], exclude: tuple[str, ...] = ("id",)) -> DataFrame:
    """Fill each double column's NULLs with its mean; a column without values takes its fallback, else 0."""
    cols = [c for c, t in df.dtypes if t == "double" and c not in exclude]
    means = column_means(df, cols)
    fill = {c: means[c] if means[c] is not None else fallbacks.get(c, 0.0) for c in cols}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(float(v))) for c, v in fill.items()})


def fill_zero(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Set remaining NULLs of numeric columns to 0."""
    cols = [c for c, t in df.dtypes if t in ("double", "float", "int", "bigint") and c not in exclude]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t)) for c, t in df.dtypes if c in cols})


def column_stats(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample deviation of each column, from one aggregation."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def standardize(df: DataFrame, cols: list[str], stats: dict[str, tuple[float | None, float | None]] | None = None
                ) -> DataFrame:
    """Replace each column by ``normed_<c> = (c - mean) / std`` in place.

    The statistics are the table's own unless ``stats`` is given (for
    example, a training table's). A column whose deviation is 0 or unknown
    keeps its name and values. The statistics decide the output schema, so
    they are computed eagerly, as one small row.
    """
    stats = stats or column_stats(df, cols)
    out = []
    for c in df.columns:
        mean, std = stats.get(c, (None, None)) if c in cols else (None, None)
        if c in cols and std is not None and std != 0 and std == std:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(std)).alias(f"normed_{c}"))
        else:
            out.append(F.col(c))
    return df.select(*out)


def shared_features(train: DataFrame, test: DataFrame, exclude: tuple[str, ...] = ("hotel_cluster", "id")
                    ) -> list[str]:
    """Training columns the test table also has, in training order, minus the label and ids."""
    test_cols = set(test.columns)
    return [c for c in train.columns if c in test_cols and c not in exclude]


def concat_batches(frames: list[DataFrame]) -> DataFrame:
    """Row concatenation by column name that keeps duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
