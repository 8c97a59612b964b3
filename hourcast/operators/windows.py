"""Per-series window features in clock hours: lags, leads, rolling and moving statistics.

Every function takes an hourly frame from ``dense_series`` and returns one row
per known hour.  All offsets of one call share a single sort of the series;
frames are RANGE frames over the hour index, so gaps are never skipped over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.operators.dense import by_series, lag_hours, lead_hours


def lag_columns(n: int = 24, col: str = "fact", prefix: str = "lag_") -> list:
    return [lag_hours(col, i).alias(f"{prefix}{i}") for i in range(1, n + 1)]


def lead_columns(n: int = 24, col: str = "fact", prefix: str = "fact_") -> list:
    return [(F.col(col) if h == 0 else lead_hours(col, h)).alias(f"{prefix}{h}") for h in range(n)]


def lag_features(dense: DataFrame, n: int = 24) -> DataFrame:
    """``lag_i`` = fact ``i`` hours earlier (NULL when that hour has no fact), i = 1..n."""
    return (dense.select("series_id", "date_start", "fact", "known", *lag_columns(n))
            .filter("known").drop("known"))


def horizon_targets(dense: DataFrame, n: int = 24) -> DataFrame:
    """``fact_h`` = fact ``h`` hours later, h = 0..n-1; ``fact_0`` is the hour itself."""
    return (dense.select("series_id", "date_start", "known", *lead_columns(n))
            .filter("known").drop("known"))


def rolling_features(dense: DataFrame, n: int = 24) -> DataFrame:
    """Mean and sample deviation of the previous ``n`` hours, current hour excluded.

    Both are NULL unless all ``n`` hours have facts.
    """
    if n <= 1:
        raise ValueError("rolling window needs n > 1")
    w = by_series().rangeBetween(-n, -1)
    full = F.count("fact").over(w) == n
    return (dense.select("series_id", "date_start", "fact", "known",
                         F.when(full, F.avg("fact").over(w)).alias("rolling_mean"),
                         F.when(full, F.stddev_samp("fact").over(w)).alias("rolling_std"))
            .filter("known").drop("known"))


def seasonal_diff(dense: DataFrame, lag_diff: int = 24) -> DataFrame:
    """Fact, the fact ``lag_diff`` hours earlier and their difference; hours without it dropped."""
    return (dense.select("series_id", "date_start", "fact", "known",
                         lag_hours("fact", lag_diff).alias("fact_lag"))
            .filter(F.col("known") & F.col("fact_lag").isNotNull())
            .select("series_id", "date_start", "fact", "fact_lag",
                    (F.col("fact") - F.col("fact_lag")).alias("diff")))


def moving_average(dense: DataFrame, n: int = 168) -> DataFrame:
    """Trailing mean over the last ``n`` hours including the current one; NULL until all are known."""
    w = by_series().rangeBetween(-(n - 1), 0)
    return (dense.select("series_id", "date_start", "fact", "known",
                         F.when(F.count("fact").over(w) == n, F.avg("fact").over(w)).alias("moving_avg"))
            .filter("known").drop("known"))


def last_n(series: DataFrame, n: int = 168) -> DataFrame:
    """The ``n`` latest known hours per series, ``rank`` 1 for the latest.

    Planned as a per-group top-k (window group limit), so each task keeps at
    most ``n`` rows per series before the final window.
    """
    w = Window.partitionBy("series_id").orderBy(F.col("date_start").desc())
    return (series.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("series_id", "date_start", "fact", F.col("rank").cast("int")))
