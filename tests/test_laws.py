"""Laws every series computation must obey, checked on the regular tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hourcast.operators import features as ft, windows
from hourcast.operators.dense import dense_series
from hourcast.sources import series as sr, tables


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_series_are_independent(spark, sf_dir):
    store = tables.read(spark, sf_dir, "series_store")
    cal = sr.load_calendar(tables.read(spark, sf_dir, "nonwork_days"))
    one = store.select("series_id").distinct().orderBy("series_id").first().series_id
    together = ft.feature_table(dense_series(store), cal).filter(F.col("series_id") == one)
    alone = ft.feature_table(dense_series(store.filter(F.col("series_id") == one)), cal)
    assert together.count() > 0 and _same(together, alone)


def test_input_order_does_not_matter(spark, sf_dir):
    store = tables.read(spark, sf_dir, "series_store")
    shuffled = store.orderBy(F.rand(seed=11)).repartition(5)
    assert _same(windows.rolling_features(dense_series(store), 24),
                 windows.rolling_features(dense_series(shuffled), 24))


def test_no_feature_reads_the_future(spark, sf_dir):
    store = tables.read(spark, sf_dir, "series_store")
    cal = sr.load_calendar(tables.read(spark, sf_dir, "nonwork_days"))
    cut = dt.datetime(2025, 1, 1)
    full = ft.feature_table(dense_series(store), cal).filter(F.col("date_start") < F.lit(cut - dt.timedelta(hours=23)))
    past = ft.feature_table(dense_series(store.filter(F.col("date_start") < F.lit(cut))), cal)
    assert full.count() > 0 and _same(full, past)
    lags_full = windows.lag_features(dense_series(store), 24).filter(F.col("date_start") < F.lit(cut))
    lags_past = windows.lag_features(dense_series(store.filter(F.col("date_start") < F.lit(cut))), 24)
    assert _same(lags_full, lags_past)
