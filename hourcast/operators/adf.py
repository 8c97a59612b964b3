"""Augmented Dickey-Fuller unit-root test per series, with the lag order chosen by AIC.

Regression with a constant: Δy_t = a + b·y_{t-1} + Σ_{j<=k} c_j·Δy_{t-j} + e_t.
The largest order is ``ceil(12·(n/100)^(1/4))`` (Schwert), capped at
``n/2 - 2``.  Orders 0..max are compared by AIC on one common sample (rows
where all lags of the largest order exist); the chosen order is then refitted
on every row where its own lags exist.  Lags are clock hours on the dense frame,
so a missing hour removes the rows whose lags touch it.

The cross-product sums XᵀX, Xᵀy and yᵀy of every series are reduced per
Arrow batch inside the tasks and summed per series; only these small matrices
are solved, one row per series.  The p-value uses MacKinnon's (1994) response
surface for the constant-only case.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.operators.dense import lag_hours

# MacKinnon (1994) approximate p-value coefficients, constant term, one series.
TAU_MAX, TAU_MIN, TAU_STAR = 2.74, -18.83, -1.61
TAU_SMALL_P = [2.1659, 1.4412, 0.038269]
TAU_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]
SIGNIFICANCE = 0.05


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat is None or not np.isfinite(stat):
        return float("nan")
    if stat > TAU_MAX:
        return 1.0
    if stat < TAU_MIN:
        return 0.0
    coef = TAU_SMALL_P if stat <= TAU_STAR else TAU_LARGE_P
    z = sum(c * stat ** i for i, c in enumerate(coef))
    return 0.5 * math.erfc(-z / math.sqrt(2.0))


def max_lag(n: int) -> int:
    return max(0, min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2))


def _design(dense: DataFrame, lags: int) -> DataFrame:
    """Per hour: Δy, y_{t-1}, Δy_{t-1..t-lags} and ``run``, the number of leading known Δy lags."""
    d = dense.withColumn("dy", F.col("fact") - lag_hours("fact", 1))
    cols = [lag_hours("dy", j).alias(f"dl{j}") for j in range(1, lags + 1)]
    out = d.select("series_id", "dy", lag_hours("fact", 1).alias("ylag"), *cols)
    if lags == 0:
        return out.withColumn("run", F.lit(0))
    missing = F.array_position(F.array(*[F.col(f"dl{j}").isNull() for j in range(1, lags + 1)]), True)
    return out.withColumn("run", F.when(missing == 0, F.lit(lags)).otherwise(missing - 1).cast("int"))


def _cross_sums(rows: DataFrame, k_col: str, lags: int) -> DataFrame:
    """Per series: sums of products of [1, y_{t-1}, Δy lags...] (lags beyond ``k_col`` zeroed) and Δy.

    Each Arrow batch is reduced to one small partial matrix per series with
    NumPy (``mapInPandas``); partials are then summed per series, so the
    shuffle carries one row per series and batch.
    """
    m = lags + 2
    lag_cols = [f"dl{j}" for j in range(1, lags + 1)]

    def partial(batches):
        for pdf in batches:
            for (sid, k), g in pdf.groupby(["series_id", k_col], sort=False):
                x = np.column_stack([np.ones(len(g)), g["ylag"].to_numpy(dtype=float)]
                                    + [g[c].fillna(0.0).to_numpy(dtype=float) * (j + 1 <= k)
                                       for j, c in enumerate(lag_cols)])
                y = g["dy"].to_numpy(dtype=float)
                iu = np.triu_indices(m)
                yield pd.DataFrame({"series_id": [sid], k_col: [int(k)], "nobs": [len(g)],
                                    "yy": [float(y @ y)], "xy": [(x.T @ y).tolist()],
                                    "xx": [(x.T @ x)[iu].tolist()]})

    schema = f"series_id string, {k_col} int, nobs long, yy double, xy array<double>, xx array<double>"
    cols = ["series_id", k_col, "dy", "ylag", *lag_cols]
    parts = rows.select(*cols).mapInPandas(partial, schema)

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]], k_col: [int(pdf[k_col].iloc[0])],
                             "nobs": [int(pdf["nobs"].sum())], "yy": [float(pdf["yy"].sum())],
                             "xy": [np.sum(np.stack(pdf["xy"].map(np.asarray).to_list()), axis=0).tolist()],
                             "xx": [np.sum(np.stack(pdf["xx"].map(np.asarray).to_list()), axis=0).tolist()]})

    return parts.groupBy("series_id", k_col).applyInPandas(total, schema)


def _unpack(row, m: int):
    xx = np.zeros((m, m))
    vals = list(row["xx"])
    idx = 0
    for i in range(m):
        for j in range(i, m):
            xx[i, j] = xx[j, i] = vals[idx]
            idx += 1
    return xx, np.asarray(list(row["xy"]), dtype=float), float(row["yy"]), int(row["nobs"])


def _fit(xx, xy, yy, n, k):
    p = k + 2
    a = xx[:p, :p]
    b = np.linalg.lstsq(a, xy[:p], rcond=None)[0]
    ssr = max(yy - b @ xy[:p], 0.0)
    return b, ssr, p, a


def adf_test(dense: DataFrame) -> DataFrame:
    """``series_id, n_obs, used_lag, adf_stat, p_value, stationary`` per series."""
    known = dense.groupBy("series_id").agg(F.count("fact").alias("n"))
    schwert = F.ceil(F.lit(12.0) * F.pow(F.col("n") / 100.0, F.lit(0.25)))
    known = known.withColumn("maxlag", F.greatest(F.lit(0), F.least(schwert, F.floor(F.col("n") / 2) - 2)).cast("int"))
    lags = int(known.agg(F.max("maxlag")).first()[0] or 0)
    design = _design(dense, lags).join(known.select("series_id", "maxlag"), "series_id")
    usable = F.col("dy").isNotNull() & F.col("ylag").isNotNull()
    common = design.filter(usable & (F.col("run") >= F.col("maxlag")))
    sums1 = _cross_sums(common, "maxlag", lags)
    m = lags + 2

    def choose(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            xx, xy, yy, n = _unpack(row, m)
            best, best_aic = 0, np.inf
            for k in range(int(row["maxlag"]) + 1):
                if n <= k + 2:
                    break
                _, ssr, p, _ = _fit(xx, xy, yy, n, k)
                if ssr <= 0:
                    continue
                llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1)
                aic = -2 * llf + 2 * p
                if aic < best_aic - 1e-12:
                    best, best_aic = k, aic
            out.append((row["series_id"], best))
        return pd.DataFrame(out, columns=["series_id", "used_lag"])

    chosen = sums1.groupBy("series_id").applyInPandas(choose, "series_id string, used_lag int")
    refit_rows = design.join(chosen, "series_id").filter(usable & (F.col("run") >= F.col("used_lag")))
    sums2 = _cross_sums(refit_rows, "used_lag", lags)

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            xx, xy, yy, n = _unpack(row, m)
            k = int(row["used_lag"])
            stat = float("nan")
            if n > k + 2:
                b, ssr, p, a = _fit(xx, xy, yy, n, k)
                s2 = ssr / (n - p)
                try:
                    cov = s2 * np.linalg.inv(a)
                    stat = b[1] / math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
                except np.linalg.LinAlgError:
                    pass
            pv = mackinnon_p(stat)
            out.append((row["series_id"], n, k, None if np.isnan(stat) else stat,
                        None if np.isnan(pv) else pv, None if np.isnan(pv) else bool(pv < SIGNIFICANCE)))
        return pd.DataFrame(out, columns=["series_id", "n_obs", "used_lag", "adf_stat", "p_value", "stationary"])

    schema = "series_id string, n_obs long, used_lag int, adf_stat double, p_value double, stationary boolean"
    return sums2.groupBy("series_id").applyInPandas(test, schema)
