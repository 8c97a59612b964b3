"""Seasonal profile and outlier-cleaning jobs over the series store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.operators import profile as pf
from hourcast.plans import series as ps
from hourcast.plans import store as st

CURRENT_AS_OF = dt.datetime(2025, 3, 25)   # default "now" of the monthly jobs
PROFILE_SPLIT = dt.datetime(2025, 3, 1)    # default split between fitted and new hours


def artifact_root(spark: SparkSession, data_dir: str, kind: str) -> str:
    return f"{session.dataset_dir(spark, data_dir)}/artifacts/{kind}"


def seasonal_profile(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Profile by (non-working flag, month, hour) of every series, optionally bounded in time."""
    s = ps.input_series(spark, data_dir)
    if start is not None:
        s = s.filter(F.col("date_start") >= F.lit(start))
    if end is not None:
        s = s.filter(F.col("date_start") <= F.lit(end))
    return pf.seasonal_profile(s, ps.calendar(spark, data_dir))


def seasonal_profile_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile by weekday and hour, the alternative calendar grouping."""
    return pf.seasonal_profile(ps.input_series(spark, data_dir), None, ["weekday", "hour"])


def approx_seasonal_profile(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Profile with approximate quantiles (rank error below ``1/accuracy`` of a group)."""
    return pf.seasonal_profile(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir),
                               exact=False, accuracy=accuracy)


def group_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.group_size_histogram(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.outlier_report(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir))


def replace_outliers(spark: SparkSession, data_dir: str, k: float = pf.K_DEFAULT) -> DataFrame:
    """Every hour cleaned against its seasonal group's IQR fences."""
    return pf.replace_outliers(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir), k)


def replace_outliers_past_years(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF,
                                k: float = pf.K_DEFAULT) -> DataFrame:
    """Cleaning that leaves hours of ``as_of``'s year as they are."""
    return pf.replace_outliers(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir), k,
                               keep_year_of=as_of)


def save_profile(spark: SparkSession, data_dir: str, profile: DataFrame, version: dt.date) -> str:
    path = artifact_root(spark, data_dir, "profile_cleaning")
    st.save_artifact(profile.withColumn("version", F.lit(version)), path, key=())
    return path


def load_profile(spark: SparkSession, data_dir: str, version: dt.date) -> DataFrame:
    return st.load_artifact(spark, artifact_root(spark, data_dir, "profile_cleaning"), version)


def replace_outliers_saved(spark: SparkSession, data_dir: str, split: dt.datetime = PROFILE_SPLIT,
                           k: float = pf.K_DEFAULT) -> DataFrame:
    """Clean hours from ``split`` on with a profile fitted on earlier hours, saved and reloaded."""
    s = ps.input_series(spark, data_dir)
    cal = ps.calendar(spark, data_dir)
    version = split.date()
    save_profile(spark, data_dir, pf.seasonal_profile(s.filter(F.col("date_start") < F.lit(split)), cal), version)
    prof = load_profile(spark, data_dir, version)
    new = s.filter(F.col("date_start") >= F.lit(split))
    return pf.replace_with_profile(new, prof, cal, k)


def artifact_roundtrip(spark: SparkSession, data_dir: str, version: dt.datetime = PROFILE_SPLIT) -> DataFrame:
    """Save the profile fitted on hours before ``version`` and read that version back."""
    s = ps.input_series(spark, data_dir)
    prof = pf.seasonal_profile(s.filter(F.col("date_start") < F.lit(version)), ps.calendar(spark, data_dir))
    v = version.date() if isinstance(version, dt.datetime) else version
    save_profile(spark, data_dir, prof, v)
    back = load_profile(spark, data_dir, v)
    return back.select("series_id", F.col("version").cast("date"), *pf.DEFAULT_GROUPS, *pf.STATS)


# Reference SQL (DuckDB dialect) stating what the jobs above return.

_INPUT = """SELECT series_id, date_start, max(fact) AS fact FROM series_store
            WHERE fact IS NOT NULL GROUP BY ALL"""

GROUPED_INPUT_SQL = f"""
SELECT s.*, (c.day IS NOT NULL)::INT AS weekend, month(s.date_start) AS month, hour(s.date_start) AS hour
FROM ({_INPUT}) s LEFT JOIN (SELECT DISTINCT day FROM nonwork_days) c ON c.day = s.date_start::DATE
"""

def _quantile_sql(p: float) -> str:
    """Linear interpolation a + (b - a)·frac between exact order statistics of the sorted list ``l``."""
    pos = f"((n - 1) * {p})"
    lo = f"(floor{pos}::BIGINT + 1)"
    hi = f"least(floor{pos}::BIGINT + 2, n)"
    return f"(l[{lo}] + (l[{hi}] - l[{lo}]) * ({pos} - floor{pos}))"


_LEVELS = [("fact_median", 0.5), ("fact_q25", 0.25), ("fact_q75", 0.75), ("fact_q2", 0.02),
           ("fact_q98", 0.98), ("fact_q1", 0.01), ("fact_q99", 0.99)]


def _profile_sql(source: str, keys: str) -> str:
    stats = ", ".join(f"{_quantile_sql(p)} AS {name}" for name, p in _LEVELS)
    return f"""
SELECT {keys}, n AS fact_count, m AS fact_mean, {stats}
FROM (SELECT {keys}, count(fact) AS n, avg(fact) AS m, list_sort(list(fact)) AS l FROM ({source}) GROUP BY ALL)
"""


SEASONAL_PROFILE_SQL = _profile_sql(GROUPED_INPUT_SQL, "series_id, weekend, month, hour")

SEASONAL_PROFILE_BY_WEEKDAY_SQL = _profile_sql(
    f"SELECT series_id, isodow(date_start) - 1 AS weekday, hour(date_start) AS hour, fact FROM ({_INPUT})",
    "series_id, weekday, hour")

GROUP_SIZE_HISTOGRAM_SQL = f"""
SELECT series_id, group_size, sum(group_size)::BIGINT AS n_rows
FROM (SELECT series_id, count(*) AS group_size FROM ({GROUPED_INPUT_SQL}) GROUP BY series_id, weekend, month, hour)
GROUP BY ALL
"""

WITH_PROFILE_SQL = f"""
SELECT g.*, p.* EXCLUDE (series_id, weekend, month, hour)
FROM ({GROUPED_INPUT_SQL}) g JOIN ({SEASONAL_PROFILE_SQL}) p USING (series_id, weekend, month, hour)
"""

OUTLIER_REPORT_SQL = f"""
SELECT series_id, count(*) AS n,
  count(*) FILTER (fact < fact_q25 - 1.5 * (fact_q75 - fact_q25) OR fact > fact_q75 + 1.5 * (fact_q75 - fact_q25)) AS out_iqr15,
  100.0 * out_iqr15 / n AS pct_iqr15,
  count(*) FILTER (fact < fact_q25 - 1.2 * (fact_q75 - fact_q25) OR fact > fact_q75 + 1.2 * (fact_q75 - fact_q25)) AS out_iqr12,
  100.0 * out_iqr12 / n AS pct_iqr12,
  count(*) FILTER (fact < fact_q1 OR fact > fact_q99) AS out_q1_q99, 100.0 * out_q1_q99 / n AS pct_q1_q99,
  count(*) FILTER (fact < fact_q2 OR fact > fact_q98) AS out_q2_q98, 100.0 * out_q2_q98 / n AS pct_q2_q98
FROM ({WITH_PROFILE_SQL}) GROUP BY series_id
"""

REPLACE_OUTLIERS_SQL = f"""
SELECT series_id, date_start, fact,
  CASE WHEN replaced THEN round_even(fact_median, 0) ELSE fact END AS fact_clean, replaced
FROM (SELECT *, (fact < fact_q25 - 1.5 * (fact_q75 - fact_q25)
                 OR fact > fact_q75 + 1.5 * (fact_q75 - fact_q25)) AS replaced FROM ({WITH_PROFILE_SQL}))
"""

REPLACE_OUTLIERS_PAST_YEARS_SQL = f"""
SELECT series_id, date_start, fact,
  CASE WHEN replaced THEN round_even(fact_median, 0) ELSE fact END AS fact_clean, replaced
FROM (SELECT *, (fact < fact_q25 - 1.5 * (fact_q75 - fact_q25)
                 OR fact > fact_q75 + 1.5 * (fact_q75 - fact_q25)) AND year(date_start) <> 2025 AS replaced
      FROM ({WITH_PROFILE_SQL}))
"""

_BEFORE_SPLIT = f"SELECT * FROM ({GROUPED_INPUT_SQL}) WHERE date_start < TIMESTAMP '2025-03-01'"

REPLACE_OUTLIERS_SAVED_SQL = f"""
SELECT series_id, date_start, fact,
  CASE WHEN replaced THEN round_even(fact_median, 0) ELSE fact END AS fact_clean, replaced
FROM (SELECT g.*, p.fact_median,
             coalesce(g.fact < p.fact_q25 - 1.5 * (p.fact_q75 - p.fact_q25)
                      OR g.fact > p.fact_q75 + 1.5 * (p.fact_q75 - p.fact_q25), false) AS replaced
      FROM ({GROUPED_INPUT_SQL}) g
      LEFT JOIN ({_profile_sql(_BEFORE_SPLIT, "series_id, weekend, month, hour")}) p
        USING (series_id, weekend, month, hour)
      WHERE g.date_start >= TIMESTAMP '2025-03-01')
"""

ARTIFACT_ROUNDTRIP_SQL = f"""
SELECT series_id, DATE '2025-03-01' AS version, * EXCLUDE (series_id)
FROM ({_profile_sql(_BEFORE_SPLIT, "series_id, weekend, month, hour")})
"""
