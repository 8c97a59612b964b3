"""Hand-computed cases for the core operators, on small rows built here (made up for the test)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hourcast.operators import profile as pf, windows
from hourcast.operators.dense import dense_series
from hourcast.plans.store import keyed_update

T0 = dt.datetime(2025, 1, 6)  # a Monday


def hours(*hs):
    return [T0 + dt.timedelta(hours=h) for h in hs]


def _one_group(spark, values):
    # every value in the same (weekend, month, hour) group: same hour of day, consecutive days
    rows = [("s", T0 + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id string, date_start timestamp, fact double")


def _empty_calendar(spark):
    return spark.createDataFrame([], "day date")


def test_profile_statistics(spark):
    prof = pf.seasonal_profile(_one_group(spark, [1, 2, 3, 4, 100]), _empty_calendar(spark)).first()
    assert prof.fact_count == 5 and prof.fact_mean == pytest.approx(22)
    assert prof.fact_median == pytest.approx(3)
    assert (prof.fact_q1, prof.fact_q2) == (pytest.approx(1.04), pytest.approx(1.08))
    assert (prof.fact_q25, prof.fact_q75) == (pytest.approx(2), pytest.approx(4))
    assert (prof.fact_q98, prof.fact_q99) == (pytest.approx(92.32), pytest.approx(96.16))


def test_approximate_profile_is_close(spark):
    prof = pf.seasonal_profile(_one_group(spark, [1, 2, 3, 4, 100]), _empty_calendar(spark), exact=False).first()
    assert prof.fact_count == 5 and prof.fact_median == 3


def test_replacement_uses_fences_and_median(spark):
    out = pf.replace_outliers(_one_group(spark, [1, 2, 3, 4, 100]), _empty_calendar(spark)).orderBy("date_start").collect()
    assert [r.fact_clean for r in out] == [1, 2, 3, 4, 3]
    assert [r.replaced for r in out] == [False] * 4 + [True]


def test_replacement_rounds_half_to_even(spark):
    out = pf.replace_outliers(_one_group(spark, [1, 2, 2, 3, 3, 100]), _empty_calendar(spark)).collect()
    assert sorted(r.fact_clean for r in out) == [1, 2, 2, 2, 3, 3]


def test_unseen_group_is_kept(spark):
    series = _one_group(spark, [1, 2, 3, 4, 100])
    profile = pf.seasonal_profile(series.filter(F.col("fact") < 50), _empty_calendar(spark))
    # a February hour has no profile group: kept as it is
    new = spark.createDataFrame([("s", dt.datetime(2025, 2, 3), 1000.0)], series.schema)
    got = pf.replace_with_profile(new, profile, _empty_calendar(spark)).first()
    assert got.fact_clean == 1000.0 and got.replaced is False


def test_rolling_window(spark):
    s = spark.createDataFrame([("s", t, v) for t, v in zip(hours(0, 1, 2, 3), [1.0, 2.0, 4.0, 8.0])],
                              "series_id string, date_start timestamp, fact double")
    got = windows.rolling_features(dense_series(s), 2).orderBy("date_start").collect()
    assert [r.rolling_mean for r in got] == [None, None, 1.5, 3.0]
    assert [None if r.rolling_std is None else round(r.rolling_std, 4) for r in got] == [None, None, 0.7071, 1.4142]


def test_lags_skip_missing_hours(spark):
    # hour 2 is missing: lag_1 at hour 3 is NULL, lag_2 at hour 3 is hour 1's value
    s = spark.createDataFrame([("s", t, v) for t, v in zip(hours(0, 1, 3), [1.0, 2.0, 4.0])],
                              "series_id string, date_start timestamp, fact double")
    got = windows.lag_features(dense_series(s), 3).orderBy("date_start").collect()
    assert (got[2].lag_1, got[2].lag_2, got[2].lag_3) == (None, 2.0, 1.0)


def _pred(spark):
    y = [[0, 2], [4, 8]]
    p = [[1, 2], [1, 4]]
    rows = [("s", T0 + dt.timedelta(days=o), h, float(y[o][h]), float(p[o][h])) for o in range(2) for h in range(2)]
    return spark.createDataFrame(rows, "series_id string, origin timestamp, h int, y double, p double")


def test_keyed_update_and_upsert(spark):
    store = spark.createDataFrame([("s", t, 1.0, 5.0) for t in hours(0, 1)],
                                  "series_id string, date_start timestamp, fact double, predict double")
    upd = spark.createDataFrame([("s", t, 9.0) for t in hours(1, 2)], "series_id string, date_start timestamp, fact double")
    only = keyed_update(store, upd, ["series_id", "date_start"], ["fact"]).orderBy("date_start").collect()
    assert [(r.fact, r.predict) for r in only] == [(1.0, 5.0), (9.0, 5.0)]
    ups = keyed_update(store, upd, ["series_id", "date_start"], ["fact"], insert=True).orderBy("date_start").collect()
    assert [(r.fact, r.predict) for r in ups] == [(1.0, 5.0), (9.0, 5.0), (9.0, None)]
    again = keyed_update(keyed_update(store, upd, ["series_id", "date_start"], ["fact"], insert=True), upd,
                         ["series_id", "date_start"], ["fact"], insert=True)
    assert again.count() == 3
