"""Search-log jobs against the same results stated in DuckDB SQL over the sample tables."""

import pytest

from sightline.plans import hotels as H
from sightline.plans import search as S
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (S.clean_search_header, S.CLEAN_SEARCH_HEADER_SQL),
    (S.search_head_sample, S.SEARCH_HEAD_SAMPLE_SQL),
    (S.search_train_v1, S.SEARCH_TRAIN_V1_SQL),
    (S.search_train_v2, S.SEARCH_TRAIN_V2_SQL),
    (S.search_train_v3, S.SEARCH_TRAIN_V3_SQL),
    (S.search_train_v4, S.SEARCH_TRAIN_V4_SQL),
    (S.search_test_v1, S.SEARCH_TEST_V1_SQL),
    (S.search_test_v2, S.SEARCH_TEST_V2_SQL),
    (S.search_train_filled, S.SEARCH_TRAIN_FILLED_SQL),
    (H.recommend_by_destination, H.RECOMMEND_BY_DESTINATION_SQL),
    (S.search_log_medians, S.SEARCH_LOG_MEDIANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, job, sql, scale):
    root = data_root(scale)
    n = assert_same(job(spark, root), duck(root), sql, digits=8)
    assert n > 0


def test_variant_shapes(spark):
    root = data_root("sf0.01")
    con = duck(root)
    assert_same(S.variant_shapes(spark, root), con, S.VARIANT_SHAPES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_with_median_within_rank_bound(spark, scale):
    root = data_root(scale)
    con = duck(root)
    prof = S.profile_search_log(spark, root)
    cols = ["column", "count", "mean", "stddev", "min", "max"]
    assert_same(prof.select(*cols), con, S.SEARCH_LOG_PROFILE_SQL, cols, digits=8)
    numbers = con.execute(S._LOG_NUMBERS).fetchall()
    names = [d[0] for d in con.execute(f"DESCRIBE ({S._LOG_NUMBERS})").fetchall()]
    for row in prof.collect():
        values = sorted(r[names.index(row["column"])] for r in numbers if r[names.index(row["column"])] is not None)
        if not values:
            assert row["median"] is None
            continue
        n = len(values)
        below = sum(1 for v in values if v < row["median"])
        upto = sum(1 for v in values if v <= row["median"])
        assert row["median"] in values
        assert below <= 0.75 * n and upto >= 0.25 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trend_merges_days_into_profiles(spark, scale):
    root = data_root(scale)
    con, found = duck(root), S.search_log_trend(spark, root).cache()
    cols = ["day", "column", "count", "mean", "stddev", "min", "max"]
    assert assert_same(found.select(*cols), con, S.SEARCH_LOG_TREND_SQL, cols, digits=8) > 0
    spans = {(day, name): values for day, name, values in con.execute(f'SELECT day, "column", span_values FROM ({S.SEARCH_LOG_TREND_SQL})').fetchall()}
    for row in found.collect():
        values = spans[row["day"], row["column"]]
        if not values:
            assert row["median"] is None
            continue
        assert row["median"] in values
        assert sum(v < row["median"] for v in values) <= 0.75 * len(values) and sum(v <= row["median"] for v in values) >= 0.25 * len(values)
