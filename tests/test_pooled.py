"""One model for all series, on made-up series of very different size and age."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hourcast.plans import feature_sets, pooled
from hourcast.plans import store as st
from hourcast.sources import tables

AS_OF = dt.datetime(2025, 3, 10)
SPLIT = dt.datetime(2025, 2, 1)


def _write(spark, folder, change_tests=False):
    """Hourly series with a daily shape and quiet weekends; ``young`` begins within the test month."""
    rng, rows = np.random.default_rng(0), []
    begins = {"large": dt.datetime(2024, 11, 1), "small": dt.datetime(2024, 11, 1), "young": dt.datetime(2025, 2, 6), "stray": dt.datetime(2024, 11, 1)}
    for name, begin in begins.items():
        for i in range(int((dt.datetime(2025, 3, 5) - begin).total_seconds()) // 3600):
            t = begin + dt.timedelta(hours=i)
            level = {"large": 5000, "small": 40}.get(name, 600) * (2 + np.sin(t.hour / 24 * 2 * np.pi)) * (0.3 if t.weekday() > 4 else 1)
            fact = float(rng.poisson(level))
            missing = name == "small" and t == dt.datetime(2024, 12, 10, 5)
            rows.append((name, t, None if missing else fact * 7 + 1 if change_tests and t >= SPLIT else fact, None))
    weekend = [(d, "weekend") for d in (dt.date(2024, 11, 1) + dt.timedelta(days=i) for i in range(130)) if d.weekday() > 4]
    config = [(n, n, "operations", "count", 0, None) for n in ("large", "small", "young", "new")]
    for name, data in (("series_store", rows), ("nonwork_days", weekend), ("series_config", config)):
        spark.createDataFrame(data, tables.SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return _write(spark, tmp_path_factory.mktemp("pooled"))


def _saved(spark, data):
    return bytes(st.load_artifact(spark, pooled.artifact_root(spark, data, "model_pooled"), dt.date(2025, 3, 1)).first()["model"])


def test_young_series_get_forecasts_and_test_facts_do_not_leak(spark, data, tmp_path):
    found = {r["series_id"]: r for r in pooled.pooled_forecaster(spark, data, AS_OF).collect()}
    # 1 November to 31 January, without the first day; a missing hour costs the day it is in and the next.
    assert {k: (r["n_train"], r["n_test"]) for k, r in found.items()} == {"large": (91, 28), "small": (89, 28), "young": (0, 22)}
    assert all(r["mape"] < 0.6 * r["naive_mape"] for r in found.values())
    changed = _write(spark, tmp_path, change_tests=True)
    pooled.pooled_forecaster(spark, changed, AS_OF)
    assert _saved(spark, changed) == _saved(spark, data)


def test_feature_sets_share_their_days(spark, data):
    rows = feature_sets.feature_set_comparison(spark, data, AS_OF, depth=2, iterations=20).collect()
    assert sorted((r["series_id"], r["feature_set"]) for r in rows) == [(s, f) for s in ("large", "small") for f in sorted(feature_sets.FEATURE_SETS)]
    assert {(r["series_id"], r["n_train"], r["n_test"]) for r in rows} == {("large", 91, 28), ("small", 89, 28)}
    assert all(0 <= r["mape_test"] < 1 for r in rows)
