"""Jobs over the hourly series store: loading, calendar, windows and coverage.

Most jobs start from the input series -- one row per series and hour with a
known fact, the largest when an hour is stored twice -- and, for clock-hour
offsets, from its dense per-series hour spine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.calendar import calendar_parts as parts, with_nonwork_flag
from hourcast.functions.transforms import floor_count, round_count
from hourcast.operators import dense as dn, metrics, quality, windows
from hourcast.sources import series as sr, tables


def store(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "series_store")


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.load_calendar(tables.read(spark, data_dir, "nonwork_days"))


def input_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.input_series(store(spark, data_dir))


def dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return dn.dense_series(store(spark, data_dir))


def load_series(spark: SparkSession, data_dir: str, series: list[str] | None = None,
                start=None, end=None) -> DataFrame:
    """Known facts of the chosen series within optional inclusive bounds."""
    return sr.load_series(store(spark, data_dir), series, start, end)


def load_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-working date once."""
    return calendar(spark, data_dir)


def calendar_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with ``weekend`` = 1 when its date is a listed non-working day."""
    s = store(spark, data_dir).select("series_id", "date_start", "fact")
    return with_nonwork_flag(s, calendar(spark, data_dir))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, quarter, month, ISO week, weekday and hour of every distinct stored hour."""
    s = store(spark, data_dir).select("series_id", "date_start").distinct()
    return s.select("series_id", "date_start", *[c.alias(n) for n, c in parts("date_start").items()])


def last_n(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """The latest ``n`` known hours of every series."""
    return windows.last_n(input_series(spark, data_dir), n)


def lag_features(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return windows.lag_features(dense(spark, data_dir), n)


def rolling_features(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return windows.rolling_features(dense(spark, data_dir), n)


def horizon_targets(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    return windows.horizon_targets(dense(spark, data_dir), n)


def seasonal_diff(spark: SparkSession, data_dir: str, lag_diff: int = 24) -> DataFrame:
    return windows.seasonal_diff(dense(spark, data_dir), lag_diff)


def moving_average(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    return windows.moving_average(dense(spark, data_dir), n)


def store_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, gaps, missing facts, repeated and conflicting hours per stored series."""
    return quality.store_coverage(store(spark, data_dir))


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily accuracy of forecasts already published in the store."""
    return metrics.published_accuracy(store(spark, data_dir))


def forecast_bias_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of forecast minus fact per series, non-working flag and hour of day; above 0 where forecasts are too high."""
    rows = store(spark, data_dir).dropna(subset=["fact", "predict"]).distinct()
    return (with_nonwork_flag(rows, calendar(spark, data_dir), ts="date_start")
            .groupBy("series_id", F.col("weekend").cast("int").alias("weekend"), F.hour("date_start").alias("hour"))
            .agg(F.count("*").alias("n_hours"), F.avg("fact").alias("mean_fact"), F.avg("predict").alias("mean_predict"),
                 F.avg(F.col("predict") - F.col("fact")).alias("bias")))


def clip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts from real-valued predictions, floored and half-to-even rounded.

    Predictions here are a stand-in derived from the facts: a third of the
    day-over-day change, so negative, fractional and half values all occur.
    """
    p = (F.col("fact") - dn.lag_hours("fact", 24)) / 3.0
    rows = dense(spark, data_dir).select("series_id", "date_start", "known", p.alias("p"))
    return (rows.filter(F.col("known") & F.col("p").isNotNull())
            .select("series_id", "date_start", "p", floor_count("p").alias("floored"),
                    round_count("p").alias("rounded")))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

INPUT_SERIES_SQL = """
SELECT series_id, date_start, max(fact) AS fact FROM series_store WHERE fact IS NOT NULL GROUP BY ALL
"""

CALENDAR_SQL = "SELECT DISTINCT day FROM nonwork_days WHERE day IS NOT NULL"


def _offset_sql(expr_name: str, k: int) -> str:
    """Value ``k`` clock hours away (negative: earlier) as a RANGE window frame."""
    frame = (f"RANGE BETWEEN INTERVAL {-k} HOUR PRECEDING AND INTERVAL {-k} HOUR PRECEDING" if k < 0 else
             f"RANGE BETWEEN INTERVAL {k} HOUR FOLLOWING AND INTERVAL {k} HOUR FOLLOWING")
    return f"max(fact) OVER (PARTITION BY series_id ORDER BY date_start {frame}) AS {expr_name}"


LOAD_SERIES_SQL = INPUT_SERIES_SQL

LOAD_CALENDAR_SQL = CALENDAR_SQL

CALENDAR_FLAG_SQL = f"""
SELECT s.series_id, s.date_start, s.fact, (c.day IS NOT NULL)::INT AS weekend
FROM series_store s LEFT JOIN ({CALENDAR_SQL}) c ON c.day = s.date_start::DATE
"""

CALENDAR_PARTS_SQL = """
SELECT DISTINCT series_id, date_start, year(date_start) AS year, quarter(date_start) AS quarter,
       month(date_start) AS month, weekofyear(date_start) AS week, isodow(date_start) - 1 AS weekday,
       hour(date_start) AS hour
FROM series_store
"""

LAST_N_SQL = f"""
SELECT * FROM (SELECT series_id, date_start, fact,
                      row_number() OVER (PARTITION BY series_id ORDER BY date_start DESC) AS rank
               FROM ({INPUT_SERIES_SQL})) WHERE rank <= 168
"""

LAG_FEATURES_SQL = ("SELECT series_id, date_start, fact, "
                    + ", ".join(_offset_sql(f"lag_{i}", -i) for i in range(1, 25))
                    + f" FROM ({INPUT_SERIES_SQL})")

HORIZON_TARGETS_SQL = ("SELECT series_id, date_start, fact AS fact_0, "
                       + ", ".join(_offset_sql(f"fact_{h}", h) for h in range(1, 24))
                       + f" FROM ({INPUT_SERIES_SQL})")

ROLLING_FEATURES_SQL = f"""
SELECT series_id, date_start, fact,
  CASE WHEN n = 24 THEN m END AS rolling_mean, CASE WHEN n = 24 THEN sd END AS rolling_std
FROM (SELECT *,
  count(fact) OVER w AS n, avg(fact) OVER w AS m, stddev_samp(fact) OVER w AS sd
  FROM ({INPUT_SERIES_SQL})
  WINDOW w AS (PARTITION BY series_id ORDER BY date_start
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING))
"""

SEASONAL_DIFF_SQL = f"""
SELECT a.series_id, a.date_start, a.fact, b.fact AS fact_lag, a.fact - b.fact AS diff
FROM ({INPUT_SERIES_SQL}) a JOIN ({INPUT_SERIES_SQL}) b
  ON b.series_id = a.series_id AND b.date_start = a.date_start - INTERVAL 24 HOUR
"""

MOVING_AVERAGE_SQL = f"""
SELECT series_id, date_start, fact, CASE WHEN n = 168 THEN m END AS moving_avg
FROM (SELECT *, count(fact) OVER w AS n, avg(fact) OVER w AS m FROM ({INPUT_SERIES_SQL})
  WINDOW w AS (PARTITION BY series_id ORDER BY date_start
               RANGE BETWEEN INTERVAL 167 HOUR PRECEDING AND CURRENT ROW))
"""

STORE_COVERAGE_SQL = """
WITH h AS (SELECT series_id, date_start, count(*) AS rows, count(fact) AS facts,
                  count(DISTINCT fact) AS distinct_facts FROM series_store GROUP BY ALL),
l AS (SELECT series_id, max(date_start) FILTER (facts > 0) AS lf FROM h GROUP BY ALL)
SELECT h.series_id, min(date_start) AS first_hour, max(date_start) AS last_hour, any_value(l.lf) AS last_fact_hour,
  sum(rows)::BIGINT AS n_rows, count(*) AS n_hours,
  (epoch(max(date_start)) - epoch(min(date_start))) // 3600 + 1 - count(*) AS missing_hours,
  count(*) FILTER (facts = 0 AND date_start <= l.lf) AS null_fact_hours,
  count(*) FILTER (rows > 1) AS repeated_hours, count(*) FILTER (distinct_facts >= 2) AS conflicting_hours
FROM h JOIN l USING (series_id) GROUP BY h.series_id
"""

PUBLISHED_FORECAST_ACCURACY_SQL = """
SELECT series_id, date_start::DATE AS day, count(*) AS n_hours, avg(abs(fact - predict)) AS mae,
  avg(abs(fact - predict) / (fact + 1)) AS mape, sqrt(avg((fact - predict) ^ 2)) AS rmse,
  avg(predict - fact) AS bias
FROM (SELECT DISTINCT series_id, date_start, fact, predict FROM series_store
      WHERE fact IS NOT NULL AND predict IS NOT NULL) GROUP BY ALL
"""

CLIP_COUNTS_SQL = f"""
SELECT series_id, date_start, p,
  CASE WHEN p < 0 THEN 0 ELSE floor(p + 1e-9) END AS floored,
  CASE WHEN p < 0 THEN 0 ELSE round_even(p, 0) END AS rounded
FROM (SELECT a.series_id, a.date_start, (a.fact - b.fact) / 3 AS p
      FROM ({INPUT_SERIES_SQL}) a JOIN ({INPUT_SERIES_SQL}) b
        ON b.series_id = a.series_id AND b.date_start = a.date_start - INTERVAL 24 HOUR)
"""

FORECAST_BIAS_BY_CALENDAR_SQL = """
SELECT series_id, (date_start::DATE IN (SELECT day FROM nonwork_days))::INT AS weekend, hour(date_start)::INT AS hour,
       count(*) AS n_hours, avg(fact) AS mean_fact, avg(predict) AS mean_predict, avg(predict - fact) AS bias
FROM (SELECT DISTINCT * FROM series_store WHERE fact IS NOT NULL AND predict IS NOT NULL) GROUP BY ALL
"""
