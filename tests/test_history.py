"""Archived years in the store, and seasonal profiles kept up month by month."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hourcast import session
from hourcast.operators.profile import QUANTILES
from hourcast.plans import history
from hourcast.plans import store as st
from hourcast.sources import tables
from tests.compare import assert_same

KEY = ["series_id", "version", "weekend", "month", "hour"]


@pytest.mark.parametrize("folder, db", [("sf_dir", "duck"), ("odd_dir", "duck_odd")])
def test_history_equals_reference_sql(spark, request, folder, db):
    got = history.import_history(spark, request.getfixturevalue(folder), write=False).toPandas()
    assert_same(got, request.getfixturevalue(db).sql(history.IMPORT_HISTORY_SQL).df())


def test_import_fills_gaps_only_and_once(spark, sf_dir, tmp_path):
    os.symlink(sf_dir, data := str(tmp_path / "tables"))
    table = st.store_table(spark, session.dataset_dir(spark, data), data)
    before = table.read().filter("fact is not null or predict is not null").checkpoint()
    history.import_history(spark, data)
    after = table.read()
    assert before.filter("fact is not null").exceptAll(after).isEmpty()
    assert before.filter("predict is not null").select("series_id", "date_start", "predict").exceptAll(after.select("series_id", "date_start", "predict")).isEmpty()
    want = history.import_history(spark, data, write=False)
    assert after.filter("fact is not null").select("series_id", "date_start").distinct().count() == want.count()
    versions = table.versions()
    history.import_history(spark, data)
    assert table.versions() == versions


def _tables(spark, folder, archive, store):
    """Small tables: a calendar with one day off, and the given hours."""
    for name, rows in {"series_archive": archive, "series_store": store, "nonwork_days": [(dt.date(2024, 5, 1), "holiday")], "nonwork_days_past": [(dt.date(2023, 1, 1), "holiday")]}.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.mode("overwrite").parquet(tables.table_path(folder, name))


def _check(got: pd.DataFrame, hours: pd.DataFrame, days_off: set, last: dt.date) -> None:
    """Compare with profiles computed from all hours before each month start; ranks may be off by 1 %."""
    hours = hours.assign(weekend=hours["date_start"].dt.date.isin(days_off).astype(int), month=hours["date_start"].dt.month, hour=hours["date_start"].dt.hour)
    want = {}
    for series, own in hours.groupby("series_id"):
        for version in pd.date_range(own["date_start"].min().normalize() + pd.Timedelta(days=1), pd.Timestamp(last), freq="MS"):
            for group, rows in own[own["date_start"] < version].groupby(["weekend", "month", "hour"]):
                want[series, version.date(), *group] = sorted(rows["fact"])
    assert len(got) == len(want)
    for row in got.itertuples():
        facts = want[tuple(getattr(row, k) for k in KEY)]
        n = len(facts)
        assert row.fact_count == n and math.isclose(row.fact_mean, sum(facts) / n, rel_tol=1e-9, abs_tol=1e-12)
        for name, p in QUANTILES:
            low, high = max(math.floor(p * n - 0.01 * n), 1), min(math.ceil(p * n + 0.01 * n) + 1, n)
            assert facts[low - 1] <= getattr(row, name) <= facts[high - 1]


def test_profiles_follow_new_and_corrected_months(spark, tmp_path):
    def hours(series, begin, n, step=1):
        return [(series, dt.datetime.fromisoformat(begin) + dt.timedelta(hours=i * step), float((i * 7919) % 101)) for i in range(n)]

    archive = [(*r, dt.date(2024, 5, 1)) for r in hours("a", "2022-12-30", 24 * 60, 5)]
    store = [(*r, None) for r in hours("a", "2024-04-20", 24 * 20) + hours("b", "2024-05-01", 30)]
    june = [(*r, None) for r in hours("a", "2024-06-01", 100)]
    fixed = [(s, t, f + 5 if t.month == 4 else f, p) for s, t, f, p in store]
    data, folder, days_off = str(tmp_path / "tables"), str(tmp_path / "profiles"), {dt.date(2024, 5, 1), dt.date(2023, 1, 1)}

    def known(rows):
        return pd.DataFrame([r[:3] for r in archive + rows], columns=["series_id", "date_start", "fact"])

    _tables(spark, data, archive, store)
    _check(history.profile_versions(spark, data, dt.date(2024, 6, 1), folder=folder).toPandas(), known(store), days_off, dt.date(2024, 6, 1))
    _tables(spark, data, archive, store + june)
    _check(history.profile_versions(spark, data, dt.date(2024, 8, 1), [dt.date(2024, 6, 1)], folder).toPandas(), known(store + june), days_off, dt.date(2024, 8, 1))
    _tables(spark, data, archive, fixed + june)
    _check(history.profile_versions(spark, data, dt.date(2024, 8, 1), [dt.date(2024, 4, 1)], folder).toPandas(), known(fixed + june), days_off, dt.date(2024, 8, 1))


def test_months_reach_the_scan(spark, sf_dir):
    plan = history._history(spark, sf_dir, [dt.date(2024, 4, 1)])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(date_start,2024-04-01") == 2


def test_profiles_of_full_history(spark, sf_dir):
    rows = history.import_history(spark, sf_dir, write=False).select("series_id", "date_start", "fact").toPandas()
    days = {r[0] for r in history.all_nonwork_days(spark, sf_dir).collect()}
    first = sorted(rows["series_id"].unique())[:1]
    got = history.profile_versions(spark, sf_dir).filter(F.col("series_id").isin(first)).toPandas()
    _check(got, rows[rows["series_id"].isin(first)], days, history.LAST_VERSION)
