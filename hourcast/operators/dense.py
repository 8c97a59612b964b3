"""Hourly frames: clock-hour offsets as RANGE window frames.

Lags, leads and rolling windows are defined in clock hours, not rows.  Each
hour gets an integer index (hours since 1970-01-01); ``lag_hours(col, k)`` is
the value in the RANGE frame ``[-k, -k]`` of that index, so a missing hour
yields NULL and is never skipped over.  No hour spine is generated: the
window operator walks each series once, whatever its gaps.

The frame needs one shuffle: stored rows are hash-partitioned by
``series_id`` and de-duplicated per hour; that partitioning satisfies every
later per-series window, so no further exchange is planned.  A partition holds
whole series, whose size is bounded by their time span (hours), not by raw
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_hour() -> Column:
    return F.expr("INTERVAL 1 HOUR")


def hour_index(ts: str = "date_start") -> Column:
    """Whole hours since 1970-01-01 00:00."""
    return F.floor(F.unix_seconds(F.col(ts)) / 3600)


def by_series() -> Window:
    """Per-series window ordered by hour index (RANGE offsets are hours)."""
    return Window.partitionBy("series_id").orderBy("_h")


def dense_series(store: DataFrame, values: tuple[str, ...] = ("fact",)) -> DataFrame:
    """Known hourly values of ``store`` with their hour index, partitioned by series.

    Columns ``series_id, date_start, *values, known, _h``: one row per hour with
    a value of the first column (the largest when stored twice); ``known`` is
    always true and kept for readers that filter on it.
    """
    first = values[0]
    rows = store.filter(F.col(first).isNotNull()).select("series_id", "date_start", *values)
    return (rows.repartition("series_id")
            .groupBy("series_id", "date_start")
            .agg(*[F.max(v).alias(v) for v in values])
            .withColumn("known", F.lit(True))
            .withColumn("_h", hour_index()))


def dense_from_series(series: DataFrame) -> DataFrame:
    """Same as ``dense_series`` for an input that already has one row per hour."""
    return dense_series(series)


def lag_hours(col: str, k: int) -> Column:
    """Value exactly ``k`` clock hours earlier, NULL when that hour has none."""
    return F.max(col).over(by_series().rangeBetween(-k, -k))


def lead_hours(col: str, k: int) -> Column:
    """Value exactly ``k`` clock hours later, NULL when that hour has none."""
    return F.max(col).over(by_series().rangeBetween(k, k))
