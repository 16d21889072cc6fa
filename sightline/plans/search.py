"""Hotel search jobs: clean the search log, profile it and prepare the training and test variants.

Training variants (from the booked searches of ``search_log``):
1. complete rows only, dates split into year and month, all numeric;
2. missing dates filled with filler dates, then incomplete rows dropped;
3. and 4. variants 1 and 2 with party size, stay intervals and six scaled columns.
Test tables (from ``search_queries``): 1 keeps every search with gaps filled by
column means; 2 adds the derived columns of variants 3 and 4.
Each prepared table is written to Parquet below the checkpoint folder, which
cuts its lineage and lets the model fits reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.dates import date_parts, party_size, stay_intervals
from sightline.operators import cleaning as cl
from sightline.operators.profiling import daily_profiles, exact_median, profile_days, profile_with_median, table_shape
from sightline.session import run_folder
from sightline.sources.tables import SEARCH_LOG_COLUMNS, SEARCH_QUERY_COLUMNS, read_table

VARIANT_NAMES = ["search_train_v1", "search_train_v2", "search_train_v3", "search_train_v4",
                 "search_test_v1", "search_test_v2"]


def clean_log(spark: SparkSession, root: str) -> DataFrame:
    return cl.clean_search_header(read_table(spark, root, "search_log"))


def train_v1(log: DataFrame) -> DataFrame:
    """Booked searches without missing fields, dates split, all numeric."""
    return cl.cast_numeric(date_parts(cl.drop_incomplete(cl.keep_bookings(log))))


def train_v2(log: DataFrame) -> DataFrame:
    """Booked searches with filler dates, split, numeric, then incomplete rows dropped."""
    return cl.drop_incomplete(cl.cast_numeric(date_parts(cl.fill_date_defaults(cl.keep_bookings(log), "train"))))


def train_filled(log: DataFrame) -> DataFrame:
    """Every booked search with a label: filler dates, numeric, other gaps filled with column means or fallbacks."""
    typed = cl.cast_numeric(date_parts(cl.fill_date_defaults(cl.keep_bookings(log), "train")))
    finite = typed.select(*(F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in typed.columns))  # NaN is above infinity
    return cl.impute_mean(finite.where(F.col("hotel_cluster").isNotNull()), cl.TRAIN_FALLBACKS)


def test_v1(queries: DataFrame) -> DataFrame:
    """Every search to predict: filler dates, split, numeric, gaps filled with means or fallbacks, then 0."""
    typed = cl.cast_numeric(date_parts(cl.fill_date_defaults(queries, "test")), keep={"id": "bigint"})
    return cl.fill_zero(cl.impute_mean(typed, cl.TEST_FALLBACKS), exclude=("id",))


def derive(df: DataFrame, drop: list[str], stats=None) -> DataFrame:
    """Drop identifying columns, add party size and stay intervals, scale six columns, fill missing room shares."""
    d = stay_intervals(party_size(cl.drop_columns(df, drop)))
    d = cl.standardize(d, cl.SCALED_COLUMNS, stats)
    room = "normed_avg_room_cnt" if "normed_avg_room_cnt" in d.columns else "avg_room_cnt"
    return d.withColumn(room, F.coalesce(F.col(room), F.lit(0.0)))


TRAIN_DROP = ["posa_continent", "user_id", "cnt"]
TEST_DROP = ["posa_continent", "user_id"]


def prepare_variants(log: DataFrame, queries: DataFrame, folder: str | None = None) -> dict[str, DataFrame]:
    """The four training variants and two test tables.

    With ``folder``, each table is written there as Parquet and read back
    before the tables derived from it are built.
    """
    spark = log.sparkSession

    def save(name: str, df: DataFrame) -> DataFrame:
        if folder is None:
            return df
        path = f"{folder}/{name}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    out = {}
    out["search_train_v1"] = save("search_train_v1", train_v1(log))
    out["search_train_v2"] = save("search_train_v2", train_v2(log))
    out["search_test_v1"] = save("search_test_v1", test_v1(queries))
    out["search_train_v3"] = save("search_train_v3", derive(out["search_train_v1"], TRAIN_DROP))
    out["search_train_v4"] = save("search_train_v4", derive(out["search_train_v2"], TRAIN_DROP))
    out["search_test_v2"] = save("search_test_v2", derive(out["search_test_v1"], TEST_DROP))
    return {n: out[n] for n in VARIANT_NAMES}


def _saved(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    path = f"{run_folder(spark, name)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def clean_search_header(spark: SparkSession, root: str) -> DataFrame:
    """The search log without header lines and rows lacking a first field; all text."""
    return clean_log(spark, root)


def search_head_sample(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The first ``n`` cleaned search log rows ordered by every column as text (a top-k, no full sort)."""
    log = clean_log(spark, root)
    return log.orderBy(*[F.col(c).asc_nulls_first() for c in log.columns]).limit(n)


def profile_search_log(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, max and approximate median of every search log column read as numbers."""
    log = clean_log(spark, root)
    return profile_with_median(log, SEARCH_LOG_COLUMNS, rel_error=0.25)


def search_log_trend(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """For each day, a profile of every search log column over the last four weeks.

    The daily summaries are stored; they answer for other spans, and for further days, without the log.
    """
    text = F.substring("date_time", 1, 10)
    day = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    return profile_days(_saved(spark, "search_log_days", daily_profiles(clean_log(spark, root), day, SEARCH_LOG_COLUMNS)), days)


def search_log_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median of every search log column read as numbers."""
    return exact_median(clean_log(spark, root), SEARCH_LOG_COLUMNS)


def search_train_v1(spark: SparkSession, root: str) -> DataFrame:
    """Training variant 1, written for the model fits."""
    return _saved(spark, "search_train_v1", train_v1(clean_log(spark, root)))


def search_train_v2(spark: SparkSession, root: str) -> DataFrame:
    """Training variant 2, written for the model fits."""
    return _saved(spark, "search_train_v2", train_v2(clean_log(spark, root)))


def search_train_v3(spark: SparkSession, root: str) -> DataFrame:
    """Training variant 3 (variant 1 with derived and scaled columns), written for the model fits."""
    v1 = _saved(spark, "search_train_v1", train_v1(clean_log(spark, root)))
    return _saved(spark, "search_train_v3", derive(v1, TRAIN_DROP))


def search_train_v4(spark: SparkSession, root: str) -> DataFrame:
    """Training variant 4 (variant 2 with derived and scaled columns), written for the model fits."""
    v2 = _saved(spark, "search_train_v2", train_v2(clean_log(spark, root)))
    return _saved(spark, "search_train_v4", derive(v2, TRAIN_DROP))


def search_train_filled(spark: SparkSession, root: str) -> DataFrame:
    """The training table that keeps every labelled booking, written for the model fits."""
    return _saved(spark, "search_train_filled", train_filled(clean_log(spark, root)))


def search_test_v1(spark: SparkSession, root: str) -> DataFrame:
    """Test table 1, written for prediction."""
    return _saved(spark, "search_test_v1", test_v1(read_table(spark, root, "search_queries")))


def search_test_v2(spark: SparkSession, root: str) -> DataFrame:
    """Test table 2 (test table 1 with derived and scaled columns), written for prediction."""
    t1 = _saved(spark, "search_test_v1", test_v1(read_table(spark, root, "search_queries")))
    return _saved(spark, "search_test_v2", derive(t1, TEST_DROP))


def prepared_variants(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All six prepared tables, written once below a new run folder."""
    folder = run_folder(spark, "variants")
    return prepare_variants(clean_log(spark, root), read_table(spark, root, "search_queries"), folder)


def variant_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the six prepared tables."""
    tables = prepared_variants(spark, root)
    shapes = [table_shape(df, name) for name, df in tables.items()]
    out = shapes[0]
    for s in shapes[1:]:
        out = out.unionByName(s)
    return out


# The same results stated in DuckDB SQL, used by the tests.

_DATES = ["date_time", "srch_ci", "srch_co"]
_PARTS = ["reserv_year", "reserv_month", "check_in_year", "check_in_month", "check_out_year", "check_out_month"]
_TRAIN_PLAIN = [c for c in SEARCH_LOG_COLUMNS if c not in _DATES + ["is_booking"]]
_TEST_PLAIN = [c for c in SEARCH_QUERY_COLUMNS if c not in _DATES + ["id"]]


def _parts_sql() -> str:
    out = []
    for src, (y, m) in zip(_DATES, [("reserv_year", "reserv_month"), ("check_in_year", "check_in_month"),
                                     ("check_out_year", "check_out_month")]):
        out.append(f"string_split(string_split({src}, ' ')[1], '-')[1] AS {y}")
        out.append(f"string_split(string_split({src}, ' ')[1], '-')[2] AS {m}")
    return ", ".join(out)


def _doubles(cols: list[str]) -> str:
    return ", ".join(f"TRY_CAST({c} AS DOUBLE) AS {c}" for c in cols)


CLEAN_SEARCH_HEADER_SQL = "SELECT * FROM search_log WHERE date_time IS NOT NULL AND date_time <> 'date_time'"

SEARCH_HEAD_SAMPLE_SQL = (f"SELECT * FROM ({CLEAN_SEARCH_HEADER_SQL}) ORDER BY "
                          + ", ".join(f"{c} ASC NULLS FIRST" for c in SEARCH_LOG_COLUMNS) + " LIMIT 100")

SEARCH_TRAIN_V1_SQL = f"""
SELECT {_doubles(_TRAIN_PLAIN + _PARTS)} FROM (
  SELECT {', '.join(_TRAIN_PLAIN)}, {_parts_sql()} FROM ({CLEAN_SEARCH_HEADER_SQL})
  WHERE TRY_CAST(is_booking AS DOUBLE) = 1 AND {' AND '.join(f'{c} IS NOT NULL' for c in SEARCH_LOG_COLUMNS)})
"""

SEARCH_TRAIN_V2_SQL = f"""
SELECT * FROM (
  SELECT {_doubles(_TRAIN_PLAIN + _PARTS)} FROM (
    SELECT {', '.join(_TRAIN_PLAIN)}, {_parts_sql()} FROM (
      SELECT * REPLACE (coalesce(date_time, '2013.5-08-00 00:00:00') AS date_time,
                        coalesce(srch_ci, '2013.5-09-00') AS srch_ci, coalesce(srch_co, '2013.5-09-00') AS srch_co)
      FROM ({CLEAN_SEARCH_HEADER_SQL}) WHERE TRY_CAST(is_booking AS DOUBLE) = 1)))
WHERE {' AND '.join(f'{c} IS NOT NULL AND NOT isnan({c})' for c in _TRAIN_PLAIN + _PARTS)}
"""

_TRAIN_FALLBACK = {"check_in_year": 2013.5, "check_out_year": 2013.5, "check_in_month": 9, "check_out_month": 9}

SEARCH_TRAIN_FILLED_SQL = f"""
SELECT {', '.join(f'coalesce({c}, avg({c}) OVER (), {_TRAIN_FALLBACK.get(c, 0)}) AS {c}' for c in _TRAIN_PLAIN + _PARTS)} FROM (
  SELECT {', '.join(f'CASE WHEN isfinite({c}) THEN {c} END AS {c}' for c in _TRAIN_PLAIN + _PARTS)} FROM (
    SELECT {_doubles(_TRAIN_PLAIN + _PARTS)} FROM (
      SELECT {', '.join(_TRAIN_PLAIN)}, {_parts_sql()} FROM (
        SELECT * REPLACE (coalesce(date_time, '2013.5-08-00 00:00:00') AS date_time,
                          coalesce(srch_ci, '2013.5-09-00') AS srch_ci, coalesce(srch_co, '2013.5-09-00') AS srch_co)
        FROM ({CLEAN_SEARCH_HEADER_SQL}) WHERE TRY_CAST(is_booking AS DOUBLE) = 1))))
WHERE hotel_cluster IS NOT NULL
"""

_TEST_FALLBACK = {"check_in_year": 2015, "check_out_year": 2015, "check_in_month": 9, "check_out_month": 9}

SEARCH_TEST_V1_SQL = f"""
SELECT id, {', '.join(f'coalesce({c}, avg({c}) OVER (), {_TEST_FALLBACK.get(c, 0)}, 0) AS {c}'
                      for c in _TEST_PLAIN + _PARTS)}
FROM (
  SELECT CAST(id AS BIGINT) AS id, {_doubles(_TEST_PLAIN + _PARTS)} FROM (
    SELECT id, {', '.join(_TEST_PLAIN)}, {_parts_sql()} FROM (
      SELECT * REPLACE (coalesce(date_time, '2015-08-00 00:00:00') AS date_time,
                        coalesce(srch_ci, '2015-09-00') AS srch_ci, coalesce(srch_co, '2015-09-00') AS srch_co)
      FROM search_queries)))
"""


def _derived_sql(source: str, drop: list[str]) -> str:
    keep = [c for c in _TEST_PLAIN + ["cnt", "hotel_cluster"] + _PARTS if c not in drop]
    return f"""
SELECT * EXCLUDE (reserv_year, check_in_year, check_out_year) FROM (
  SELECT *, 365 * (check_in_year - reserv_year) + 30 * (check_in_month - reserv_month) AS reserv_check_in_interval,
         365 * (check_out_year - check_in_year) + 30 * (check_out_month - check_in_month) AS check_in_out_interval
  FROM (SELECT *, srch_adults_cnt + srch_children_cnt AS total_cnt,
               CASE WHEN srch_rm_cnt <> 0 THEN (srch_adults_cnt + srch_children_cnt) / srch_rm_cnt END AS avg_room_cnt
        FROM ({source})))
""", keep


def _scaled_sql(source: str, drop: list[str]) -> str:
    inner, _ = _derived_sql(source, drop)
    scaled = []
    for c in cl.SCALED_COLUMNS:
        e = (f"CASE WHEN stddev_samp({c}) OVER () IS NULL OR stddev_samp({c}) OVER () = 0 THEN {c} "
             f"ELSE ({c} - avg({c}) OVER ()) / stddev_samp({c}) OVER () END")
        if c == "avg_room_cnt":
            e = f"coalesce({e}, 0)"
        scaled.append(f"{e} AS normed_{c}")
    return f"SELECT * EXCLUDE ({', '.join(cl.SCALED_COLUMNS)}), {', '.join(scaled)} FROM ({inner})"


SEARCH_TRAIN_V3_SQL = _scaled_sql(f"SELECT * EXCLUDE (posa_continent, user_id, cnt) FROM ({SEARCH_TRAIN_V1_SQL})",
                                  TRAIN_DROP)
SEARCH_TRAIN_V4_SQL = _scaled_sql(f"SELECT * EXCLUDE (posa_continent, user_id, cnt) FROM ({SEARCH_TRAIN_V2_SQL})",
                                  TRAIN_DROP)
SEARCH_TEST_V2_SQL = _scaled_sql(f"SELECT * EXCLUDE (posa_continent, user_id) FROM ({SEARCH_TEST_V1_SQL})",
                                 TEST_DROP)

_LOG_NUMBERS = f"SELECT {_doubles(SEARCH_LOG_COLUMNS)} FROM ({CLEAN_SEARCH_HEADER_SQL})"

SEARCH_LOG_MEDIANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", (SELECT count({c}) FROM ({_LOG_NUMBERS})) AS n, "
    f"(SELECT min(v) FROM (SELECT {c} AS v, sum(1) OVER (ORDER BY {c} ROWS UNBOUNDED PRECEDING) AS k, "
    f"count(*) OVER () AS n FROM ({_LOG_NUMBERS}) WHERE {c} IS NOT NULL) WHERE 2 * k >= n) AS median"
    for c in SEARCH_LOG_COLUMNS)

SEARCH_LOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM ({_LOG_NUMBERS})" for c in SEARCH_LOG_COLUMNS)

SEARCH_LOG_TREND_SQL = f"""
WITH numbers AS (SELECT TRY_CAST(substr(day_text, 1, 10) AS DATE) AS day, * EXCLUDE (day_text)
                 FROM (SELECT date_time AS day_text, {_doubles(SEARCH_LOG_COLUMNS)} FROM ({CLEAN_SEARCH_HEADER_SQL}))),
spans AS (SELECT d.day AS last_day, n.* FROM (SELECT DISTINCT day FROM numbers WHERE day IS NOT NULL) d
          JOIN numbers n ON n.day BETWEEN d.day - 27 AND d.day)
""" + " UNION ALL ".join(
    f"SELECT last_day AS day, '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, "
    f"max({c}) AS max, list({c}) FILTER ({c} IS NOT NULL) AS span_values FROM spans GROUP BY last_day" for c in SEARCH_LOG_COLUMNS)

VARIANT_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS n_rows, "
    f"(SELECT count(*) FROM (DESCRIBE ({sql}))) AS n_cols"
    for name, sql in [("search_train_v1", SEARCH_TRAIN_V1_SQL), ("search_train_v2", SEARCH_TRAIN_V2_SQL),
                      ("search_train_v3", SEARCH_TRAIN_V3_SQL), ("search_train_v4", SEARCH_TRAIN_V4_SQL),
                      ("search_test_v1", SEARCH_TEST_V1_SQL), ("search_test_v2", SEARCH_TEST_V2_SQL)])
