"""Calendar attributes of an hour and the non-working-day flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def weekday(ts: Column | str) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(_c(ts)).cast("int")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """year, quarter, month, ISO week, weekday (Monday = 0) and hour of ``ts``."""
    t = _c(ts)
    return {
        "year": F.year(t).cast("int"),
        "quarter": F.quarter(t).cast("int"),
        "month": F.month(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "weekday": weekday(t),
        "hour": F.hour(t).cast("int"),
    }


def with_nonwork_flag(df: DataFrame, calendar: DataFrame, ts: str = "date_start",
                      name: str = "weekend") -> DataFrame:
    """Add ``name`` = 1 when the date of ``ts`` is in ``calendar`` (distinct days), else 0.

    It is a lookup, not weekday logic: an unlisted Saturday is a working day.
    The calendar is reduced to distinct dates here, so a date listed twice
    never multiplies rows; at most 366 rows per year of calendar, it is
    broadcast and the join never shuffles ``df``.
    """
    days = calendar.filter(F.col("day").isNotNull()).select("day").distinct()
    cal = F.broadcast(days.select(F.col("day").alias("_nw_day"), F.lit(1).alias("_nw_flag")))
    return (df.join(cal, F.to_date(F.col(ts)) == F.col("_nw_day"), "left")
            .withColumn(name, F.coalesce(F.col("_nw_flag"), F.lit(0)).cast("int"))
            .drop("_nw_day", "_nw_flag"))
