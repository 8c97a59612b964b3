"""Reading hourly series and the non-working-day calendar from storage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["series_id"]
TS = "date_start"


def input_series(store: DataFrame) -> DataFrame:
    """One row per ``(series_id, date_start)`` with a known fact.

    Exact repeats count once; an hour stored twice with different facts keeps
    the largest.  Rows are hash-partitioned by ``series_id`` first: the
    de-duplication needs no other exchange, and every later per-series window
    or grouping (profiles, histograms, Box-Cox) reuses this partitioning.  A
    series holds one row per hour, so a partition grows with the history
    span, not with raw volume.
    """
    return (store.filter(F.col("fact").isNotNull()).select("series_id", TS, "fact")
            .repartition("series_id")
            .groupBy("series_id", TS).agg(F.max("fact").alias("fact")))


def _end_bound(end: dt.datetime | dt.date | str | None):
    """Inclusive end; a date without time covers the whole day."""
    if end is None:
        return None, False
    if isinstance(end, str):
        if len(end.strip()) <= 10:
            end = dt.date.fromisoformat(end.strip())
        else:
            end = dt.datetime.fromisoformat(end.strip())
    if isinstance(end, dt.date) and not isinstance(end, dt.datetime):
        return dt.datetime.combine(end + dt.timedelta(days=1), dt.time()), True
    return end, False


def _start_bound(start):
    if start is None:
        return None
    if isinstance(start, str):
        start = dt.datetime.fromisoformat(start.strip())
    if isinstance(start, dt.date) and not isinstance(start, dt.datetime):
        start = dt.datetime.combine(start, dt.time())
    return start


def load_series(store: DataFrame, series: list[str] | None = None,
                start=None, end=None) -> DataFrame:
    """Known hourly facts of the chosen series within inclusive bounds.

    ``series`` lists ids to keep (default all); ``start``/``end`` are both
    inclusive, and an end given as a bare date covers that whole day.  The
    filters sit below the aggregation so they reach the Parquet scan.
    """
    s = store.select("series_id", TS, "fact")
    if series is not None:
        s = s.filter(F.col("series_id").isin(list(series)))
    lo = _start_bound(start)
    if lo is not None:
        s = s.filter(F.col(TS) >= F.lit(lo))
    hi, exclusive = _end_bound(end)
    if hi is not None:
        s = s.filter(F.col(TS) < F.lit(hi)) if exclusive else s.filter(F.col(TS) <= F.lit(hi))
    return input_series(s)


def load_calendar(nonwork_days: DataFrame) -> DataFrame:
    """Each listed non-working date once, whatever its kind or repeats.

    At most one row per calendar day, so the result is small enough to
    broadcast (366 rows per year of history).
    """
    return nonwork_days.filter(F.col("day").isNotNull()).select("day").distinct()
