"""Box-Cox and diagnostic jobs over the series store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.transforms import inv_boxcox
from hourcast.operators import adf, boxcox as bc, diagnostics as dg
from hourcast.plans import series as ps
from hourcast.plans import store as st
from hourcast.plans.cleaning import artifact_root


def boxcox_fit(spark: SparkSession, data_dir: str, end: dt.datetime | None = None,
               save: bool = True) -> DataFrame:
    """Box-Cox parameters per series over hours before ``end``; saved keyed by series and end."""
    params = bc.boxcox_fit(ps.input_series(spark, data_dir), end)
    if not save:
        return params
    path = artifact_root(spark, data_dir, "boxcox_params")
    version = end.strftime("%Y-%m-%dT%H") if end is not None else "all"
    st.save_artifact(params.withColumn("version", F.lit(version)), path, key=())
    return st.load_artifact(spark, path, version).select("series_id", "n", "const", "best_lambda")


def boxcox_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly fact with its Box-Cox transform ``y``."""
    s = ps.input_series(spark, data_dir)
    y = bc.apply_params(s, bc.boxcox_fit(s))
    return y.select("series_id", "date_start", "fact", "y")


def boxcox_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip: transform and invert every hourly fact."""
    s = ps.input_series(spark, data_dir)
    y = bc.apply_params(s, bc.boxcox_fit(s))
    return y.select("series_id", "date_start", "fact", "y",
                    inv_boxcox("y", "const", "best_lambda").alias("restored"))


def boxcox_histogram(spark: SparkSession, data_dir: str, nbins: int = 20) -> DataFrame:
    s = ps.input_series(spark, data_dir)
    # kept once: the histogram reads it several times, and each reading would sort all hours again in the same task
    y = bc.apply_params(s, bc.boxcox_fit(s)).select("series_id", "y").checkpoint()
    return dg.histogram(y, "y", nbins)


def histogram(spark: SparkSession, data_dir: str, nbins: int = 20) -> DataFrame:
    return dg.histogram(ps.input_series(spark, data_dir), "fact", nbins)


def kde(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    return dg.kde(ps.input_series(spark, data_dir), "fact", points)


def seasonal_decompose(spark: SparkSession, data_dir: str, period: int = 24) -> DataFrame:
    return dg.seasonal_decompose(ps.dense(spark, data_dir), period)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test per series: statistic, lag order, p-value, stationary flag."""
    return adf.adf_test(ps.dense(spark, data_dir))


def dickey_fuller_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return dg.dickey_fuller(ps.dense(spark, data_dir))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_INPUT = """SELECT series_id, date_start, max(fact) AS fact FROM series_store
            WHERE fact IS NOT NULL GROUP BY ALL"""

HISTOGRAM_SQL = f"""
WITH s AS (SELECT *, min(fact) OVER (PARTITION BY series_id) AS lo, max(fact) OVER (PARTITION BY series_id) AS hi
           FROM ({_INPUT})),
b AS (SELECT series_id, CASE WHEN hi = lo THEN 0 ELSE least(floor((fact - lo) / ((hi - lo) / 20)), 19) END AS bin,
             count(*) AS n FROM s GROUP BY ALL),
st AS (SELECT DISTINCT series_id, lo, hi FROM s),
sp AS (SELECT series_id, lo, hi, bin FROM st, range(20) r(bin) WHERE hi > lo OR bin = 0)
SELECT sp.series_id, sp.bin::INT AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + sp.bin * ((hi - lo) / 20) END AS lower,
  CASE WHEN hi = lo THEN lo ELSE lo + sp.bin * ((hi - lo) / 20) + (hi - lo) / 20 END AS upper,
  coalesce(b.n, 0) AS n
FROM sp LEFT JOIN b ON b.series_id = sp.series_id AND b.bin = sp.bin
"""

DICKEY_FULLER_STATISTIC_SQL = f"""
WITH p AS (SELECT a.series_id, b.fact AS x, a.fact - b.fact AS d
           FROM ({_INPUT}) a JOIN ({_INPUT}) b ON b.series_id = a.series_id AND b.date_start = a.date_start - INTERVAL 1 HOUR),
m AS (SELECT series_id, count(*) AS n, regr_slope(d, x) AS b, var_pop(x) * count(*) AS sxx,
             var_pop(d) * count(*) AS sdd, covar_pop(x, d) * count(*) AS sxd FROM p GROUP BY ALL)
SELECT series_id, n AS n_pairs, b,
  CASE WHEN sdd - sxd * sxd / sxx <= 1e-12 * sdd THEN NULL
       ELSE b / sqrt(((sdd - sxd * sxd / sxx) / (n - 2)) / sxx) END AS stat
FROM m WHERE n >= 3 AND sxx > 0
"""

SEASONAL_DECOMPOSE_SQL = f"""
WITH t AS (
  SELECT series_id, date_start, fact,
    CASE WHEN count(fact) OVER c = 23 AND l12 IS NOT NULL AND f12 IS NOT NULL
         THEN (l12 + f12) / 48 + sum(fact) OVER c / 24 END AS trend
  FROM (SELECT *,
          max(fact) OVER (PARTITION BY series_id ORDER BY date_start
                          RANGE BETWEEN INTERVAL 12 HOUR PRECEDING AND INTERVAL 12 HOUR PRECEDING) AS l12,
          max(fact) OVER (PARTITION BY series_id ORDER BY date_start
                          RANGE BETWEEN INTERVAL 12 HOUR FOLLOWING AND INTERVAL 12 HOUR FOLLOWING) AS f12
        FROM ({_INPUT}))
  WINDOW c AS (PARTITION BY series_id ORDER BY date_start
               RANGE BETWEEN INTERVAL 11 HOUR PRECEDING AND INTERVAL 11 HOUR FOLLOWING)),
ph AS (SELECT series_id, hour(date_start) AS phase, avg(fact - trend) AS pm FROM t WHERE trend IS NOT NULL GROUP BY ALL),
pc AS (SELECT series_id, phase, pm - avg(pm) OVER (PARTITION BY series_id) AS seasonal FROM ph)
SELECT t.series_id, t.date_start, t.fact, t.trend, pc.seasonal, t.fact - t.trend - pc.seasonal AS resid
FROM t LEFT JOIN pc ON pc.series_id = t.series_id AND pc.phase = hour(t.date_start)
"""

KDE_SQL = f"""
WITH s AS ({_INPUT}),
st AS (SELECT series_id, count(*) AS n, stddev_samp(fact) AS sd, min(fact) AS lo, max(fact) AS hi
       FROM s GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(fact) > 0),
g AS (SELECT series_id, j, lo + j * (hi - lo) / 199 AS x, n, sd * pow(n, -0.2) AS bw FROM st, range(200) r(j))
SELECT g.series_id, g.j::INT AS j, g.x,
       sum(exp(-0.5 * ((g.x - s.fact) / g.bw) ^ 2) / sqrt(2 * pi())) / (any_value(g.n) * any_value(g.bw)) AS density
FROM g JOIN s USING (series_id) GROUP BY g.series_id, g.j, g.x
"""
