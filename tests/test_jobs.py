"""Jobs that build on each other: saved models, tuned parameters and refreshed facts reach the next job."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast import session
from hourcast.operators import features
from hourcast.plans import cleaning, modelling, transform
from hourcast.plans import store as st
from hourcast.sources import tables


@pytest.fixture(scope="module")
def data(spark, sf_dir, tmp_path_factory):
    """The tables under a path of their own, so that no earlier run has updated them."""
    path = str(tmp_path_factory.mktemp("jobs") / "tables")
    os.symlink(sf_dir, path)
    return path


# A month without delivered trials, so that the winners are those of the test.
AS_OF = dt.datetime(2024, 12, 10)


def _models(spark, data):
    rows = st.load_artifact(spark, modelling.artifact_root(spark, data, "model"), dt.date(2024, 12, 1)).collect()
    return {r["series_id"]: (r["depth"], r["iterations"], bytes(r["model"])) for r in rows}


def test_tuned_parameters_reach_the_forecast(spark, data):
    trials = modelling.monthly_tuning(spark, data, AS_OF, depths=[2], iterations=[10, 20]).toPandas()
    assert set(trials["iter"]) == {10, 20} and not trials.duplicated(["model_name", "depth", "iter"]).any()
    published = modelling.refit_publish(spark, data, AS_OF, current=True).toPandas()
    assert len(published) == 24 * trials["techn_proc"].nunique()
    models = _models(spark, data)
    assert models and all(depth == 2 and iterations in (10, 20) for depth, iterations, _ in models.values())
    for _ in range(2):
        forecast = modelling.forecast_next_day(spark, data, AS_OF, current=True).toPandas()
        assert {k: v for k, v in _models(spark, data).items() if k in models} == models
    assert (forecast.groupby("series_id").size() == 24).all()
    assert (forecast["predict"] >= 0).all() and (forecast["predict"] % 1 == 0).all()


def test_saving_some_series_keeps_the_others(spark, tmp_path):
    path = str(tmp_path / "saved")
    for rows in ([("a", 1, "m1"), ("b", 2, "m1")], [("b", 3, "m1"), ("c", 4, "m2")]):
        st.save_artifact(spark.createDataFrame(rows, "series_id string, x int, version string"), path)
    assert sorted(map(tuple, spark.read.parquet(path).select("series_id", "x", "version").collect())) == [("a", 1, "m1"), ("b", 3, "m1"), ("c", 4, "m2")]


def test_overlapping_writers_lose_nothing(spark, data):
    first, second = (st.trials_table(spark, session.dataset_dir(spark, data), data, "best_trials") for _ in range(2))
    a, b = first.read(), second.read()
    first.write(a)
    with pytest.raises(st.ConcurrentWrite):
        second.write(b)


def test_an_update_leaves_other_months_alone(spark, tmp_path):
    hours = [dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1), dt.datetime(2025, 3, 1)]
    columns = "series_id string, date_start timestamp, fact double"
    table = st.VersionedTable(spark, str(tmp_path / "store"), "series_store", partition_by=["date_start"])
    table.write(spark.createDataFrame([("a", h, 1.0) for h in hours], columns).selectExpr("*", "cast(null as double) predict"))
    before = table.current_paths()
    key = ["series_id", "date_start"]
    table.update(spark.createDataFrame([("a", hours[1], 5.0), ("b", hours[1], 7.0)], columns), key, ["fact"], insert=True)
    assert len(set(before) & set(table.current_paths())) == 2
    table.update(spark.createDataFrame([("a", dt.datetime(2025, 4, 1), 9.0)], columns), key, ["fact"])
    found = sorted((r["series_id"], r["date_start"], r["fact"]) for r in table.read().collect())
    assert found == [("a", hours[0], 1.0), ("a", hours[1], 5.0), ("a", hours[2], 1.0), ("b", hours[1], 7.0)]


def test_feature_rows_with_many_lags_and_rolling_columns(spark):
    start, values = dt.datetime(2025, 1, 1), np.random.default_rng(1).integers(0, 50, 24 * 7).astype(float)
    hourly = spark.createDataFrame([("s", start + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)],
                                   "series_id string, date_start timestamp, fact double")
    calendar = spark.createDataFrame([(dt.date(2025, 1, 1),)], "day date")
    rows = features.feature_table(hourly, calendar, n_lags=48, horizon=30, rolling=60).orderBy("date_start").collect()
    assert [r["date_start"].day for r in rows] == [4, 5, 6]
    for r in rows:
        at = 24 * (r["date_start"].day - 1)
        assert [r[f"lag_{i}"] for i in range(1, 49)] == list(values[at - 48:at][::-1])
        assert [r[f"fact_{h}"] for h in range(30)] == list(values[at:at + 30])
        assert np.isclose(r["rolling_mean"], values[at - 60:at].mean()) and np.isclose(r["rolling_std"], values[at - 60:at].std(ddof=1))


def test_a_series_that_left_the_store_leaves_profile_and_parameters(spark, sf_dir, tmp_path):
    for name in ("series_store", "nonwork_days"):
        os.symlink(f"{sf_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    data = str(tmp_path)
    jobs = (transform.boxcox_fit, cleaning.artifact_roundtrip)
    before = [{r[0] for r in job(spark, data).select("series_id").distinct().collect()} for job in jobs]
    gone = min(before[0])
    rows = tables.read(spark, sf_dir, "series_store").filter(F.col("series_id") != gone)
    os.unlink(tmp_path / "series_store.parquet")
    rows.write.parquet(f"{data}/series_store.parquet")
    assert [{r[0] for r in job(spark, data).select("series_id").distinct().collect()} for job in jobs] == [b - {gone} for b in before]


def test_writers_at_the_same_time_keep_each_others_changes(spark, tmp_path):
    """Eight writers change one column each row; a folder without a manifest, left by a writer that stopped, is never read."""
    hour, columns = dt.datetime(2025, 1, 1), "series_id string, date_start timestamp, fact double"
    root = str(tmp_path / "store")

    def table():
        return st.VersionedTable(spark, root, "series_store", partition_by=["date_start"])

    first = spark.createDataFrame([(str(i), hour, 0.0) for i in range(8)], columns).selectExpr("*", "cast(null as double) predict")
    table().write(first)
    first.write.parquet(f"{root}/data/stopped/_part=2025-01")
    updates = [spark.createDataFrame([(str(i), hour, float(i + 1))], columns) for i in range(8)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda rows: table().update(rows, ["series_id", "date_start"], ["fact"]), updates))
    assert sorted((r["series_id"], r["fact"]) for r in table().read().collect()) == [(str(i), i + 1.0) for i in range(8)]
    assert len(table().versions()) == 9
    assert table().remove_outdated(keep=1) == 8 and table().read().count() == 8


def test_boxcox_histogram_doesnt_read_the_store_again(spark, data):
    found = transform.boxcox_histogram(spark, data, nbins=5)
    assert not found.inputFiles()
    sizes = {row.series_id: row.n for row in found.groupBy("series_id").agg(F.sum("n").alias("n")).collect()}
    hours = tables.read(spark, data, "series_store").filter("fact IS NOT NULL").groupBy("series_id").agg(F.count_distinct("date_start").alias("n"))
    assert sizes == {row.series_id: row.n for row in hours.collect()}
