"""The full history of every series: archived years joined to the store, and the seasonal profiles kept over it."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.operators import profile_versions as pv
from hourcast.plans import store as st
from hourcast.sources import series as sr, tables

LAST_VERSION = dt.date(2025, 3, 1)  # default month start of the latest profile


def merge_history(archive: DataFrame, store: DataFrame) -> DataFrame:
    """One row per series and hour with a known fact in either table.

    A stored fact counts before an archived one.  Of several exports of an hour the latest
    with a fact counts, and the largest fact if that date has several.
    """
    exported = archive.select("series_id", "date_start", F.when(F.col("fact").isNotNull(), F.struct("exported", "fact")).alias("export"), F.lit(None).cast("double").alias("stored"))
    stored = store.select("series_id", "date_start", F.lit(None).cast(exported.schema["export"].dataType).alias("export"), F.col("fact").alias("stored"))
    hours = (exported.unionByName(stored).groupBy("series_id", "date_start")
             .agg(F.max("stored").alias("stored"), F.max("export")["fact"].alias("archived")))
    return (hours.withColumn("fact", F.coalesce("stored", "archived")).filter(F.col("fact").isNotNull())
            .select("series_id", "date_start", "fact", F.when(F.col("stored").isNotNull(), "store").otherwise("archive").alias("source"), "archived"))


def import_history(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Bring archived facts into the store, where it has none, and return the full history of the delivered tables.

    Stored facts and all predictions stay as they are, so importing again changes nothing.  Hours
    whose stored fact differs from the archived one are kept in the table ``history_differences``.
    """
    archive = tables.read(spark, data_dir, "series_archive")
    if write:
        work = session.dataset_dir(spark, data_dir)
        table = st.store_table(spark, work, data_dir)
        known = merge_history(archive, table.read()).checkpoint()
        missing = known.filter("source = 'archive'").select("series_id", "date_start", "fact")
        if not missing.isEmpty():
            table.update(missing, ["series_id", "date_start"], ["fact"], insert=True)
        differing = known.filter("source = 'store' and archived <> fact").select("series_id", "date_start", "fact", "archived")
        st.VersionedTable(spark, f"{work}/history_differences", "history_differences").write(differing)
    return merge_history(archive, tables.read(spark, data_dir, "series_store"))


def _history(spark: SparkSession, data_dir: str, months: list[dt.date] | None) -> DataFrame:
    """The full history, or the hours of some months; the bounds reach the scans of both tables."""
    parts = [tables.read(spark, data_dir, name) for name in ("series_archive", "series_store")]
    if months is not None:
        wanted = F.lit(False)
        for month in months:
            begin = dt.datetime(month.year, month.month, 1)
            wanted = wanted | ((F.col("date_start") >= F.lit(begin)) & (F.col("date_start") < F.lit(_next_month(begin))))
        parts = [part.filter(wanted) for part in parts]
    return merge_history(*parts)


def _next_month(day: dt.datetime) -> dt.datetime:
    return dt.datetime(day.year + day.month // 12, day.month % 12 + 1, 1)


def all_nonwork_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.load_calendar(tables.read(spark, data_dir, "nonwork_days").unionByName(tables.read(spark, data_dir, "nonwork_days_past")))


def profile_versions(spark: SparkSession, data_dir: str, last: dt.date = LAST_VERSION, months: list[dt.date] | None = None,
                     folder: str | None = None) -> DataFrame:
    """Seasonal profile of the full history as it stood at every month start up to ``last``.

    The first run reads all history and keeps a sketch per month in ``folder``, a new one by default.
    Later runs name that folder and the ``months`` that are new or were
    corrected: only their hours are read, and only versions after the earliest of them are written.
    """
    folder = folder or f"{session.dataset_dir(spark, data_dir)}/profile_versions/{uuid.uuid4().hex}"
    sketches = pv.month_sketches(_history(spark, data_dir, months), all_nonwork_days(spark, data_dir))
    if months is not None:
        # a row without a series replaces what was kept for a month that has lost all its facts
        named = spark.createDataFrame([(dt.date(m.year, m.month, 1),) for m in months], "lot date")
        sketches = sketches.unionByName(named, allowMissingColumns=True)
    kept = st.VersionedTable(spark, f"{folder}/sketches", "profile_sketches", partition_by=["lot"])
    kept.write(sketches)
    after = None if months is None else min(dt.date(m.year, m.month, 1) for m in months)
    versions = st.VersionedTable(spark, f"{folder}/versions", "profile_versions", partition_by=["version"])
    versions.write(pv.profile_versions(kept.read().filter("series_id is not null"), last, after))
    return versions.read().filter(F.col("version") <= F.lit(last))


# Reference SQL (DuckDB dialect) stating what the jobs above return.

IMPORT_HISTORY_SQL = """
WITH a AS (SELECT series_id, date_start, max(fact) AS archived FROM
             (SELECT *, rank() OVER (PARTITION BY series_id, date_start ORDER BY exported DESC) AS r FROM series_archive WHERE fact IS NOT NULL)
           WHERE r = 1 GROUP BY ALL),
s AS (SELECT series_id, date_start, max(fact) AS stored FROM series_store WHERE fact IS NOT NULL GROUP BY ALL)
SELECT series_id, date_start, coalesce(stored, archived) AS fact, CASE WHEN stored IS NULL THEN 'archive' ELSE 'store' END AS source, archived
FROM a FULL JOIN s USING (series_id, date_start)
"""
