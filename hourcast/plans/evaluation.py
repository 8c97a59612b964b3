"""Feature-table, scoring and trial-table jobs.

Scoring jobs measure a seasonal-naive forecast (the value 24 hours earlier):
it needs no model, so the metric definitions are checked independently of
any fitted forecaster and give a baseline every model must beat.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.periods import periods
from hourcast.operators import features as ft, metrics, trials
from hourcast.plans import series as ps
from hourcast.plans import store as st
from hourcast import session
from hourcast.sources import tables

SCORE_START = dt.datetime(2025, 3, 1)
SCORE_END = dt.datetime(2025, 3, 25)
CURRENT_AS_OF = dt.datetime(2025, 3, 25)


def _naive(spark, data_dir, start, end):
    return metrics.naive_predictions(ps.dense(spark, data_dir), start, end)


def error_metrics(spark: SparkSession, data_dir: str, start: dt.datetime = SCORE_START,
                  end: dt.datetime = SCORE_END) -> DataFrame:
    """MAE, MAPE, RMSE (mean of per-horizon RMSEs) and MSE of the naive forecast per series."""
    m = metrics.overall(_naive(spark, data_dir, start, end))
    return m.select("series_id", "n_origins", "mae", "mape", "rmse", "mse")


def r2_by_origin(spark: SparkSession, data_dir: str, start: dt.datetime = SCORE_START,
                 end: dt.datetime = SCORE_END) -> DataFrame:
    """R² within each forecast day, averaged over days, per series."""
    return metrics.overall(_naive(spark, data_dir, start, end)).select("series_id", "n_origins", "r2")


def scores_by_horizon(spark: SparkSession, data_dir: str, start: dt.datetime = SCORE_START,
                      end: dt.datetime = SCORE_END) -> DataFrame:
    """RMSE, MAE, MAPE and R² for each of the 24 horizon hours, per series."""
    return metrics.by_horizon(_naive(spark, data_dir, start, end))


def score_summary(spark: SparkSession, data_dir: str, split: dt.datetime = SCORE_START,
                  end: dt.datetime = SCORE_END) -> DataFrame:
    """Train and test metrics side by side; train origins start at the series' first day."""
    pred = metrics.naive_predictions(ps.dense(spark, data_dir), dt.datetime(1970, 1, 1), end)
    return metrics.score_summary(pred, split)


def feature_table(spark: SparkSession, data_dir: str, target_hour: int = 0) -> DataFrame:
    """Complete model rows at the daily origin hour."""
    return ft.feature_table(ps.dense(spark, data_dir), ps.calendar(spark, data_dir), target_hour)


def append_origin(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF) -> DataFrame:
    """Feature row of the next origin of every series, without targets."""
    return ft.append_origin(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir), as_of)


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target vectors of the feature table back as hourly rows."""
    return ft.flatten_forecast(feature_table(spark, data_dir))


def time_split_summary(spark: SparkSession, data_dir: str, split: dt.datetime = SCORE_START) -> DataFrame:
    """Train and test origin counts and shares per series."""
    return ft.time_split_summary(feature_table(spark, data_dir), split)


def training_periods(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                     n_period: int = 1) -> DataFrame:
    """Train, test and plan periods and the model name of every configured series."""
    p = periods(as_of, n_period)
    config = tables.read(spark, data_dir, "series_config").select("series_id")
    first = (ps.store(spark, data_dir).filter(F.col("fact").isNotNull() & (F.col("date_start") < F.lit(p["end"])))
             .groupBy("series_id").agg(F.min("date_start").alias("date_start_train")))
    return (config.join(first, "series_id")
            .select("series_id", trials.model_name(F.col("series_id"), p["end"]).alias("model_name"),
                    "date_start_train",
                    *[F.lit(p[c]).alias(c) for c in ["date_end_train", "date_start_test", "date_end_test",
                                                     "date_start_plan", "date_end_plan"]]))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning trial of every tuned model."""
    return trials.best_trial(tables.read(spark, data_dir, "tuning_trials"))


def model_drift(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF) -> DataFrame:
    """Error of this month's published forecasts beside the test error each model was chosen for; above 0 where it got worse."""
    month = periods(as_of)["end"]
    hours = (ps.store(spark, data_dir).filter((F.col("date_start") >= F.lit(month)) & (F.col("date_start") < F.lit(as_of)))
             .dropna(subset=["fact", "predict"]).distinct())
    live = (hours.groupBy("series_id").agg(F.count("*").alias("n_hours"), F.avg(F.abs(F.col("fact") - F.col("predict")) / (F.col("fact") + 1)).alias("live_mape"))
            .withColumn("model_name", trials.model_name(F.col("series_id"), month)))
    chosen = best_trial(spark, data_dir).select("model_name", F.col("mape_test").alias("test_mape"))
    return live.join(chosen, "model_name", "left").select("series_id", "model_name", "n_hours", "live_mape", "test_mape", (F.col("live_mape") - F.col("test_mape")).alias("drift"))


def best_params_lookup(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF) -> DataFrame:
    """This month's winning depth and iterations per configured series."""
    return trials.best_params(tables.read(spark, data_dir, "series_config"),
                              tables.read(spark, data_dir, "best_trials"), periods(as_of)["end"])


def replace_best(spark: SparkSession, data_dir: str, month: dt.datetime = SCORE_START, current: bool = False) -> DataFrame:
    """Best-trial table after replacing the rows of ``month``'s tuned models; written as a new version.

    The version written builds on the previous one, so winners of other months
    stay.  The result shows the change to the delivered tables, or with
    ``current`` to the tables as the jobs have updated them.
    """
    work = session.dataset_dir(spark, data_dir)
    best_t = st.trials_table(spark, work, data_dir, "best_trials")
    tuned = st.input_table(spark, data_dir, "tuning_trials", current)
    best_t.write(trials.replace_best(best_t.read(), tuned, month).checkpoint())
    return trials.replace_best(st.input_table(spark, data_dir, "best_trials", current), tuned, month)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_INPUT = """SELECT series_id, date_start, max(fact) AS fact FROM series_store
            WHERE fact IS NOT NULL GROUP BY ALL"""


def naive_sql(first_origin: str, last_origin: str) -> str:
    """Seasonal-naive (y, p) pairs at complete midnight origins in ``[first, last]``."""
    return f"""
SELECT * FROM (
  SELECT a.series_id, date_trunc('day', a.date_start) AS origin, hour(a.date_start) AS h, a.fact AS y, b.fact AS p,
         count(*) OVER (PARTITION BY a.series_id, date_trunc('day', a.date_start)) AS n
  FROM ({_INPUT}) a JOIN ({_INPUT}) b ON b.series_id = a.series_id AND b.date_start = a.date_start - INTERVAL 24 HOUR
  WHERE date_trunc('day', a.date_start) BETWEEN TIMESTAMP '{first_origin}' AND TIMESTAMP '{last_origin}')
WHERE n = 24
"""


_NAIVE = naive_sql("2025-03-01", "2025-03-24")

_R2 = "CASE WHEN count(*) < 2 THEN NULL WHEN var_pop(y) = 0 THEN (sum((y - p) ^ 2) = 0)::INT ELSE 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END"

ERROR_METRICS_SQL = f"""
WITH n AS ({_NAIVE}),
h AS (SELECT series_id, h, sqrt(avg((y - p) ^ 2)) AS rmse_h FROM n GROUP BY ALL)
SELECT series_id, count(DISTINCT origin) AS n_origins, round_even(avg(abs(y - p)), 2) AS mae,
  round_even(avg(abs(y - p) / (y + 1)), 2) AS mape,
  round_even(any_value((SELECT avg(rmse_h) FROM h WHERE h.series_id = n.series_id)), 2) AS rmse,
  round_even(avg((y - p) ^ 2), 2) AS mse
FROM n GROUP BY series_id
"""

R2_BY_ORIGIN_SQL = f"""
SELECT series_id, count(*) AS n_origins, round_even(avg(r2), 2) AS r2
FROM (SELECT series_id, origin, {_R2} AS r2 FROM ({_NAIVE}) GROUP BY ALL) GROUP BY series_id
"""

SCORES_BY_HORIZON_SQL = f"""
SELECT series_id, h AS hour, round_even(sqrt(avg((y - p) ^ 2)), 2) AS rmse, round_even(avg(abs(y - p)), 2) AS mae,
  round_even(avg(abs(y - p) / (y + 1)), 2) AS mape, round_even({_R2}, 2) AS r2
FROM ({_NAIVE}) GROUP BY ALL
"""

TRAINING_PERIODS_SQL = """
SELECT c.series_id, 'model_cb_' || c.series_id || '_01032025.cbm' AS model_name,
  min(s.date_start) AS date_start_train, TIMESTAMP '2025-01-31 23:00' AS date_end_train,
  TIMESTAMP '2025-02-01' AS date_start_test, TIMESTAMP '2025-02-28 23:00' AS date_end_test,
  TIMESTAMP '2025-03-01' AS date_start_plan, TIMESTAMP '2025-03-31 23:00' AS date_end_plan
FROM series_config c JOIN series_store s ON s.series_id = c.series_id
WHERE s.fact IS NOT NULL AND s.date_start < TIMESTAMP '2025-03-01' GROUP BY c.series_id
"""

BEST_TRIAL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name
      ORDER BY mape_test, depth, iter, rmse_test NULLS LAST, time, rmse_train NULLS LAST,
               date_start_train, techn_proc) AS rn
  FROM (SELECT DISTINCT * FROM tuning_trials) WHERE mape_test IS NOT NULL) WHERE rn = 1
"""

MODEL_DRIFT_SQL = f"""
SELECT s.series_id, s.model_name, n_hours, live_mape, b.mape_test AS test_mape, live_mape - b.mape_test AS drift
FROM (SELECT series_id, 'model_cb_' || series_id || '_01032025.cbm' AS model_name, count(*) AS n_hours, avg(abs(fact - predict) / (fact + 1)) AS live_mape
      FROM (SELECT DISTINCT * FROM series_store WHERE date_start >= TIMESTAMP '2025-03-01' AND date_start < TIMESTAMP '2025-03-25' AND fact IS NOT NULL AND predict IS NOT NULL)
      GROUP BY ALL) s
LEFT JOIN ({BEST_TRIAL_SQL}) b USING (model_name)
"""

BEST_PARAMS_LOOKUP_SQL = """
SELECT series_id, model_name, depth, iter FROM (
  SELECT c.series_id, b.model_name, b.depth, b.iter,
         row_number() OVER (PARTITION BY c.series_id ORDER BY b.mape_test NULLS LAST, b.depth, b.iter) AS rn
  FROM series_config c JOIN best_trials b ON b.model_name = 'model_cb_' || c.series_id || '_01032025.cbm')
WHERE rn = 1
"""


def _range_value(name: str, k: int) -> str:
    """Fact ``k`` clock hours away (negative: earlier) as a RANGE frame."""
    frame = (f"INTERVAL {-k} HOUR PRECEDING AND INTERVAL {-k} HOUR PRECEDING" if k < 0 else
             f"INTERVAL {k} HOUR FOLLOWING AND INTERVAL {k} HOUR FOLLOWING")
    return f"max(fact) OVER (PARTITION BY series_id ORDER BY date_start RANGE BETWEEN {frame}) AS {name}"


_LAG_NAMES = [f"lag_{i}" for i in range(1, 25)]
_TARGET_NAMES = [f"fact_{h}" for h in range(24)]

FEATURE_TABLE_SQL = f"""
WITH w AS (
  SELECT series_id, date_start, {", ".join(_range_value(f"lag_{i}", -i) for i in range(1, 25))},
         fact AS fact_0, {", ".join(_range_value(f"fact_{h}", h) for h in range(1, 24))}
  FROM ({_INPUT}))
SELECT w.series_id, w.date_start, (c.day IS NOT NULL)::INT AS weekend, month(w.date_start) AS month,
       isodow(w.date_start) - 1 AS weekday, hour(w.date_start) AS hour,
       {", ".join(_LAG_NAMES)}, {", ".join(_TARGET_NAMES)}
FROM w LEFT JOIN (SELECT DISTINCT day FROM nonwork_days) c ON c.day = w.date_start::DATE
WHERE hour(w.date_start) = 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in _LAG_NAMES + _TARGET_NAMES)}
"""

TIME_SPLIT_SUMMARY_SQL = f"""
SELECT series_id, part, n, 100.0 * n / sum(n) OVER (PARTITION BY series_id) AS pct
FROM (SELECT series_id, CASE WHEN date_start <= TIMESTAMP '2025-02-28 23:00' THEN 'train' ELSE 'test' END AS part,
             count(*) AS n FROM ({FEATURE_TABLE_SQL}) GROUP BY ALL)
"""

APPEND_ORIGIN_SQL = f"""
SELECT series_id, TIMESTAMP '2025-03-25' AS origin, ((SELECT count(*) FROM nonwork_days WHERE day = DATE '2025-03-25') > 0)::INT AS weekend, 3 AS month, 1 AS weekday, 0 AS hour,
       {", ".join(f"max(fact) FILTER (date_start = TIMESTAMP '2025-03-25' - INTERVAL {i} HOUR) AS lag_{i}" for i in range(1, 25))}
FROM ({_INPUT}) WHERE date_start >= TIMESTAMP '2025-03-24' AND date_start < TIMESTAMP '2025-03-25'
GROUP BY series_id HAVING count(*) = 24
"""
_NAIVE_ALL = naive_sql("1970-01-01", "2025-03-24")

SCORE_SUMMARY_SQL = f"""
WITH n AS (SELECT *, CASE WHEN origin < TIMESTAMP '2025-03-01' THEN 'train' ELSE 'test' END AS part FROM ({_NAIVE_ALL})),
h AS (SELECT series_id, part, avg(rmse_h) AS rmse FROM
        (SELECT series_id, part, h, sqrt(avg((y - p) ^ 2)) AS rmse_h FROM n GROUP BY ALL) GROUP BY ALL),
o AS (SELECT series_id, part, avg(r2) AS r2 FROM (SELECT series_id, part, origin, {_R2} AS r2 FROM n GROUP BY ALL) GROUP BY ALL),
m AS (SELECT series_id, part, avg(abs(y - p)) AS mae, avg(abs(y - p) / (y + 1)) AS mape FROM n GROUP BY ALL),
a AS (SELECT * FROM m JOIN h USING (series_id, part) JOIN o USING (series_id, part))
SELECT series_id,
  round_even(max(rmse) FILTER (part = 'train'), 2) AS rmse_train, round_even(max(mae) FILTER (part = 'train'), 2) AS mae_train,
  round_even(max(mape) FILTER (part = 'train'), 2) AS mape_train, round_even(max(r2) FILTER (part = 'train'), 2) AS r2_train,
  round_even(max(rmse) FILTER (part = 'test'), 2) AS rmse_test, round_even(max(mae) FILTER (part = 'test'), 2) AS mae_test,
  round_even(max(mape) FILTER (part = 'test'), 2) AS mape_test, round_even(max(r2) FILTER (part = 'test'), 2) AS r2_test
FROM a GROUP BY series_id
"""

REPLACE_BEST_SQL = f"""
WITH names AS (SELECT DISTINCT model_name FROM tuning_trials WHERE model_name LIKE '%\\_01032025.cbm' ESCAPE '\\'),
win AS ({BEST_TRIAL_SQL.replace("FROM tuning_trials", "FROM tuning_trials WHERE model_name IN (SELECT model_name FROM names)")})
SELECT * FROM best_trials WHERE model_name NOT IN (SELECT model_name FROM names)
UNION ALL
SELECT * FROM win
"""


def tuning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How flat each tuned model's optimum is: test MAPE by depth across iteration counts.

    One row per model and depth with trials: the best and worst test MAPE over
    the iteration grid, the iteration count of the best (fewest on ties), and
    the number of trials with a MAPE; identical rows count once.
    """
    t = tables.read(spark, data_dir, "tuning_trials").select(*trials.TRIAL_COLUMNS).distinct()
    best_iter = F.min_by("iter", F.struct(F.col("mape_test"), F.col("iter")))
    return (t.filter(F.col("mape_test").isNotNull())
            .groupBy("model_name", "techn_proc", "depth")
            .agg(F.count(F.lit(1)).alias("n_trials"), F.min("mape_test").alias("best_mape"),
                 F.max("mape_test").alias("worst_mape"), best_iter.alias("best_iter")))


TUNING_SUMMARY_SQL = """
SELECT model_name, techn_proc, depth, count(*) AS n_trials, min(mape_test) AS best_mape,
       max(mape_test) AS worst_mape, arg_min(iter, (mape_test, iter)) AS best_iter
FROM (SELECT DISTINCT * FROM tuning_trials) WHERE mape_test IS NOT NULL GROUP BY ALL
"""
