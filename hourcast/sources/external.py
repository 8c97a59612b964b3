"""External sources: time-bounded database queries, parameterized SQL and series files.

An extraction query returns two columns: a time and either an operation id or
a value.  Against a database it is read with ``spark.read.jdbc`` and split
into one predicate per time slice, so executors read the window in parallel
and the bounds are applied by the database.  Against tables registered in the
session it runs as ``spark.sql`` with bound parameters -- values are never
pasted into SQL text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session


def time_slices(start: dt.datetime, end: dt.datetime, parts: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``parts`` half-open slices covering ``[start, end)``."""
    parts = max(1, parts)
    step = (end - start) / parts
    edges = [start + step * i for i in range(parts)] + [end]
    return list(zip(edges[:-1], edges[1:]))


def read_jdbc_window(spark: SparkSession, url: str, table: str, time_col: str, start: dt.datetime,
                     end: dt.datetime, properties: dict[str, str] | None = None, parts: int = 8,
                     value_col: str | None = None, names: tuple[str, str] = ("ts", "oper_id")) -> DataFrame:
    """Rows of ``table`` (a table or a parenthesised sub-query with alias) with ``time_col`` in ``[start, end)``.

    One JDBC partition per time slice; the two columns are named ``names``.
    """
    fmt = "%Y-%m-%d %H:%M:%S"
    predicates = [f"{time_col} >= '{a.strftime(fmt)}' AND {time_col} < '{b.strftime(fmt)}'"
                  for a, b in time_slices(start, end, parts)]
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    if value_col is None:
        return df
    return df.select(F.col(time_col).cast("timestamp").alias(names[0]), F.col(value_col).alias(names[1]))


def run_query(spark: SparkSession, sql: str, args: dict | None = None,
              names: tuple[str, str] | None = None) -> DataFrame:
    """Run an extraction query over registered tables with named parameter markers (``:start``).

    With ``names`` the two result columns are renamed by position.
    """
    session.prepare(spark)
    df = spark.sql(sql, args=args or {})
    if names is not None:
        df = df.toDF(*names, *df.columns[len(names):])
    return df


def read_series_file(spark: SparkSession, path: str, fmt: str = "parquet", series_id: str | None = None,
                     time_col: str = "date_start", value_col: str = "fact",
                     timestamp_format: str | None = None) -> DataFrame:
    """Read one hourly series from a Parquet or CSV file as ``(series_id, date_start, fact)``.

    CSV is read with an explicit schema of strings and converted, never inferred.
    """
    session.prepare(spark)
    if fmt == "csv":
        raw = spark.read.option("header", "true").csv(path)
        ts = F.to_timestamp(F.col(time_col), timestamp_format) if timestamp_format else F.to_timestamp(F.col(time_col))
        df = raw.select(ts.alias("date_start"), F.col(value_col).cast("double").alias("fact"),
                        *([F.col("series_id")] if "series_id" in raw.columns and series_id is None else []))
    else:
        raw = spark.read.parquet(path)
        df = raw.select(F.col(time_col).cast("timestamp").alias("date_start"),
                        F.col(value_col).cast("double").alias("fact"),
                        *([F.col("series_id")] if "series_id" in raw.columns and series_id is None else []))
    if series_id is not None or "series_id" not in df.columns:
        df = df.withColumn("series_id", F.lit(series_id or path))
    return df.select("series_id", "date_start", "fact")
