"""Laws and brute-force checks for jobs whose result SQL cannot state exactly."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.operators import adf
from hourcast.operators.dense import dense_series
from hourcast.plans import cleaning, evaluation, modelling, raw, series, transform
from hourcast.sources import tables


def test_approx_distinct_within_bounds(spark, sf_dir, duck):
    got = raw.approx_hourly_distinct(spark, sf_dir).toPandas()
    want = duck.sql("SELECT series_id, date_trunc('hour', ts) AS hour, count(DISTINCT oper_id) AS n "
                    "FROM operations GROUP BY ALL").df()
    m = got.merge(want, on=["series_id", "hour"], how="outer")
    assert len(m) == len(got) == len(want)
    small = m.n <= 20
    assert (m.approx_distinct[small] == m.n[small]).all()
    assert (abs(m.approx_distinct - m.n) <= 0.05 * m.n).all()


def test_approx_profile_rank_error(spark, sf_dir):
    approx = cleaning.approx_seasonal_profile(spark, sf_dir).toPandas()
    rows = cleaning.pf.with_groups(series.input_series(spark, sf_dir), series.calendar(spark, sf_dir),
                                   cleaning.pf.DEFAULT_GROUPS).toPandas()
    groups = {k: np.sort(g.fact.to_numpy()) for k, g in rows.groupby(["series_id", "weekend", "month", "hour"])}
    for r in approx.itertuples():
        x = groups[(r.series_id, r.weekend, r.month, r.hour)]
        n = len(x)
        assert r.fact_count == n and r.fact_mean == pytest.approx(x.mean(), rel=1e-9)
        for name, p in cleaning.pf.QUANTILES:
            lo = max(1, min(n, math.floor(p * n - 0.01 * n)))
            hi = max(1, min(n, math.ceil(p * n + 0.01 * n)))
            assert x[lo - 1] <= getattr(r, name) <= x[hi - 1]


def test_kde_matches_brute_force_and_integrates_to_one(spark, sf_dir):
    got = transform.kde(spark, sf_dir).toPandas()
    facts_pd = series.input_series(spark, sf_dir).toPandas()
    for sid, g in got.groupby("series_id"):
        x = facts_pd[facts_pd.series_id == sid].fact.to_numpy()
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = g.sort_values("j")
        dens = np.exp(-0.5 * ((grid.x.to_numpy()[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert np.allclose(grid.density, dens, rtol=1e-9)
        # the same density over a range wide enough to hold its tails integrates to 1
        wide = np.linspace(x.min() - 6 * h, x.max() + 6 * h, 4000)
        full = np.exp(-0.5 * ((wide[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        assert np.trapezoid(full, wide) == pytest.approx(1.0, abs=1e-3)
        assert 0.5 < np.trapezoid(grid.density, grid.x) <= 1.0 + 1e-9


def test_decomposition_laws(spark, sf_dir):
    d = transform.seasonal_decompose(spark, sf_dir).toPandas()
    ok = d.dropna()
    assert np.allclose(ok.fact, ok.trend + ok.seasonal + ok.resid)
    phases = d.dropna(subset=["seasonal"]).assign(ph=lambda t: t.date_start.dt.hour).groupby(["series_id", "ph"]).seasonal.first()
    assert np.allclose(phases.groupby(level=0).sum(), 0, atol=1e-9)


def test_boxcox_round_trip(spark, sf_dir):
    r = transform.boxcox_inverse(spark, sf_dir).toPandas()
    assert np.allclose(r.restored, r.fact, rtol=1e-6, atol=1e-6)


def test_boxcox_histogram_counts_all_hours(spark, sf_dir):
    h = transform.boxcox_histogram(spark, sf_dir).toPandas()
    n = series.input_series(spark, sf_dir).groupBy("series_id").count().toPandas().set_index("series_id")["count"]
    assert (h.groupby("series_id").n.sum() == n.loc[sorted(h.series_id.unique())]).all()


def test_flattened_values_equal_input_facts(spark, sf_dir):
    flat = evaluation.flatten_forecast(spark, sf_dir)
    inp = series.input_series(spark, sf_dir)
    bad = flat.join(inp, ["series_id", "date_start"], "left").filter(~F.col("value").eqNullSafe(F.col("fact")))
    assert bad.count() == 0
    assert flat.groupBy("series_id", "origin").count().filter("count <> 24").count() == 0


def test_feature_rows_agree_with_lags_and_targets(spark, sf_dir):
    ft = evaluation.feature_table(spark, sf_dir)
    lags = series.lag_features(spark, sf_dir).drop("fact")
    tg = series.horizon_targets(spark, sf_dir)
    j = ft.join(lags, ["series_id", "date_start"]).join(tg, ["series_id", "date_start"])
    assert j.count() == ft.count()
    assert ft.filter(F.hour("date_start") != 0).count() == 0


def test_split_shares_sum_to_100(spark, sf_dir):
    s = evaluation.time_split_summary(spark, sf_dir).toPandas()
    assert np.allclose(s.groupby("series_id").pct.sum(), 100)


def test_append_origin_uses_last_day(spark, sf_dir):
    rows = evaluation.append_origin(spark, sf_dir).collect()
    inp = series.input_series(spark, sf_dir)
    for r in rows:
        want = inp.filter((F.col("series_id") == r.series_id)
                          & (F.col("date_start") == dt.datetime(2025, 3, 24, 23))).first().fact
        assert r.lag_1 == want and r.origin == dt.datetime(2025, 3, 25)


def test_saved_profile_round_trip_is_idempotent(spark, sf_dir):
    a = cleaning.artifact_roundtrip(spark, sf_dir).count()
    b = cleaning.artifact_roundtrip(spark, sf_dir).count()
    assert a == b > 0


def test_adf_separates_noise_from_random_walk(spark):
    # made-up hourly series: white noise (stationary) and a random walk (unit root)
    rng = np.random.default_rng(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for sid, values in (("noise", rng.normal(0, 1, 600)), ("walk", np.cumsum(rng.normal(0, 1, 600)))):
        rows += [(sid, t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "series_id string, date_start timestamp, fact double")
    res = {r.series_id: r for r in adf.adf_test(dense_series(df)).collect()}
    assert res["noise"].stationary is True and res["walk"].stationary is False


def test_adf_statistic_matches_numpy(spark):
    # made-up random walk: compare the chosen-lag regression with a direct least-squares fit
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(0, 1, 400))
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("w", t0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(y)],
                               "series_id string, date_start timestamp, fact double")
    r = adf.adf_test(dense_series(df)).first()
    k = r.used_lag
    dy = np.diff(y)
    rows = range(k, len(dy))
    x = np.array([[1.0, y[t]] + [dy[t - j] for j in range(1, k + 1)] for t in rows])
    target = np.array([dy[t] for t in rows])
    beta, res, *_ = np.linalg.lstsq(x, target, rcond=None)
    s2 = ((target - x @ beta) ** 2).sum() / (len(target) - x.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(x.T @ x)[1, 1])
    assert r.n_obs == len(target) and r.adf_stat == pytest.approx(beta[1] / se, rel=1e-6)


def test_train_evaluate_is_deterministic(spark, odd_dir):
    a = modelling.train_evaluate(spark, odd_dir, depth=2, iterations=20).toPandas()
    b = modelling.train_evaluate(spark, odd_dir, depth=2, iterations=20).toPandas()
    assert a.sort_values("model_name").reset_index(drop=True).equals(b.sort_values("model_name").reset_index(drop=True))


def test_train_scope_fits_artifacts_before_split(spark, odd_dir):
    frame = modelling.monthly_frame(spark, odd_dir, dt.datetime(2025, 3, 25), fit_scope="train")
    assert frame["profile"].filter(F.col("month") == 2).count() == 0
    out = modelling.train_evaluate(spark, odd_dir, depth=2, iterations=10, fit_scope="train")
    assert out.count() >= 1


def _llf(z: np.ndarray, lam: float) -> float:
    lz = np.log(z)
    y = lz if lam == 0 else np.expm1(lam * lz) / lam
    return (lam - 1) * lz.sum() - len(z) / 2 * np.log(y.var())


def test_boxcox_fit_matches_brute_force(spark, sf_dir):
    params = transform.boxcox_fit(spark, sf_dir, save=False).collect()
    inp = series.input_series(spark, sf_dir).toPandas()
    for r in params:
        x = inp[inp.series_id == r.series_id].fact.to_numpy()
        z = x + abs(x.min()) + 1
        assert r.const == abs(x.min()) + 1 and r.n == len(x)
        coarse = np.linspace(-5, 5, 1001)
        c = coarse[int(np.argmax([_llf(z, v) for v in coarse]))]
        fine = np.linspace(c - 0.01, c + 0.01, 2001)
        vals = [_llf(z, v) for v in fine]
        best = fine[int(np.argmax(vals))]
        assert abs(r.best_lambda - best) < 1e-3 or abs(_llf(z, r.best_lambda) - max(vals)) <= 1e-9 * abs(max(vals))


def test_boxcox_apply_matches_numpy(spark, sf_dir):
    params = {r.series_id: r for r in transform.boxcox_fit(spark, sf_dir, save=False).collect()}
    got = transform.boxcox_apply(spark, sf_dir).toPandas()
    for sid, g in got.groupby("series_id"):
        p = params[sid]
        z = g.fact.to_numpy() + p.const
        want = np.log(z) if p.best_lambda == 0 else (z ** p.best_lambda - 1) / p.best_lambda
        assert np.allclose(g.y, want, rtol=1e-9, atol=1e-12)


def test_publish_scores_every_horizon_and_saves_models(spark, odd_dir):
    as_of = dt.datetime(2025, 3, 25)
    ids = [r.series_id for r in tables.read(spark, odd_dir, "series_config").select("series_id").collect()]
    params = spark.createDataFrame([(s, 2, 10) for s in ids], "series_id string, depth int, iter int")
    scores = modelling.publish(spark, odd_dir, as_of, params).toPandas()
    assert set(scores.hour) == set(range(24))
    assert scores.groupby("model_name").size().eq(24).all()
    assert scores.model_name.str.endswith("_01032025.cbm").all()
    saved = modelling.ensure_artifacts(spark, odd_dir, as_of)
    assert saved["model"].select("series_id").distinct().count() == len(ids)


def test_load_series_bounds_and_filter(spark, sf_dir, duck):
    got = series.load_series(spark, sf_dir, series=["TP000000"], start="2025-03-01 06:00:00", end="2025-03-02")
    want = duck.sql("""SELECT count(DISTINCT date_start) FROM series_store WHERE fact IS NOT NULL
                       AND series_id = 'TP000000' AND date_start >= TIMESTAMP '2025-03-01 06:00'
                       AND date_start < TIMESTAMP '2025-03-03'""").fetchall()[0][0]
    assert got.count() == want > 0
    assert got.agg(F.max("date_start")).first()[0] == dt.datetime(2025, 3, 2, 23)
    inclusive = series.load_series(spark, sf_dir, series=["TP000000"], end=dt.datetime(2025, 3, 2, 5))
    assert inclusive.agg(F.max("date_start")).first()[0] == dt.datetime(2025, 3, 2, 5)


def test_profile_time_bounds(spark, sf_dir, duck):
    got = cleaning.seasonal_profile(spark, sf_dir, start=dt.datetime(2025, 1, 1), end=dt.datetime(2025, 1, 31, 23))
    assert set(r.month for r in got.select("month").distinct().collect()) == {1}
    n = duck.sql("""SELECT count(*) FROM (SELECT DISTINCT series_id, date_start FROM series_store
                    WHERE fact IS NOT NULL AND date_start BETWEEN TIMESTAMP '2025-01-01' AND TIMESTAMP '2025-01-31 23:00')""").fetchall()[0][0]
    assert got.agg(F.sum("fact_count")).first()[0] == n
