"""Boosted trees, the backtest's measures, the inattentive runs and the recommendation jobs on small cases and laws."""

import datetime as dt

import numpy as np
import pytest

from sightline.operators import backtest, scoring
from sightline.plans import hotels


def points(spark, count=400, parts=3):
    draw = np.random.default_rng(3)
    x, y = draw.uniform(0, 4, count), draw.uniform(0, 4, count)
    label = np.where(x < 1, 7, np.where(y < 2, 3, 40))
    rows = [(k, float(a), float(b) if k % 50 else None, int(c)) for k, (a, b, c) in enumerate(zip(x, y, label))]
    return spark.createDataFrame([*rows, (count, 1.0, 1.0, None)], "id long, x double, y double, label int").repartition(parts)


def test_rates_by_hand(spark):
    recommended = spark.createDataFrame([(1, 1, [5, 6, 7, 8, 9]), (1, 2, [5, 6, 7, 8, 9]), (1, 3, [1, 2, 3, 4, 5]), (1, 4, [1, 2, 3, 4, 5])],
                                        "family int, id long, recommendations array<int>")
    booked = spark.createDataFrame([(1, 5), (2, 8), (3, 99), (4, None)], "id long, booked int")
    found = backtest.rate_recommendations(recommended, booked, [8, 99]).first()
    assert (found.hit1, found.hit5, found.map5, found.popular_map5) == (0.25, 0.5, (1 + 1 / 4) / 4, (1 + 1 / 2) / 4)
    labels = spark.createDataFrame([(4,), (4,), (9,), (9,), (2,), (None,)], "label int")
    assert backtest.most_booked(labels, 2) == [4, 9]
    before, after = backtest.split_by_time(spark.createDataFrame([("2013-12-31 23:59:59",), ("2014-01-01 00:00:00",), (None,)], "date_time string"), "2014-01-01")
    assert (before.count(), after.count()) == (1, 2)


def test_inattentive_runs_over_midnight_and_repeats(spark):
    start = dt.datetime(2026, 3, 2, 23, 59, 0)
    verdicts = [("a", s, 0) for s in (0, 30, 60, 90)] + [("a", 0, 0), ("a", 150, 0), ("a", 211, 0), ("a", 220, None), ("a", 230, 0), ("a", 240, 1), ("a", 240, 0),
                ("a", 250, 0), ("b", 5, 1)]
    rows = spark.createDataFrame([(t, start + dt.timedelta(seconds=s), r) for t, s, r in verdicts], "token string, ts timestamp, result int")
    found = {(r.token, (r.started_at - start).seconds, (r.ended_at - start).seconds, r.n_intervals) for r in scoring.inattentive_runs(rows).collect()}
    assert found == {("a", 0, 150, 5), ("a", 211, 211, 1), ("a", 230, 230, 1), ("a", 250, 250, 1)}


def check_lists(rows):
    for r in rows:
        first = list(dict.fromkeys(r.predictions[:3]))
        assert len(r.predictions) == 4 and r.recommendations[:len(first)] == first
        assert len(set(r.recommendations)) == 5 and set(r.predictions + r.recommendations) <= set(range(100))
        assert r.hotel_cluster == "".join(f" {c}" for c in r.recommendations)


def test_recommend_hotels_keeps_its_laws(spark, root):
    found = hotels.recommend_hotels(spark, root).collect()
    searches = {int(r.id) for r in spark.read.parquet(f"{root}/search_queries.parquet").select("id").collect()}
    assert {(r.family, r.id) for r in found} == {(f, s) for f in (1, 2, 3, 5) for s in searches} and len(found) == 4 * len(searches)
    check_lists(found)


def test_backtest_keeps_its_laws(spark, root):
    found = hotels.backtest_hotels(spark, root).collect()
    assert sorted(r.family for r in found) == [1, 2, 3, 5]
    for r in found:
        assert 0 <= r.hit1 <= r.map5 <= r.hit5 <= 1 and r.n_history > 0 and r.n_held_out > 0
