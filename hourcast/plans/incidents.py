"""What incidents cost: the volume of a process while an incident lasted, against what is usual for those hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.operators import profile as pf
from hourcast.operators.dense import one_hour
from hourcast.plans import series as ps
from hourcast.plans.cleaning import GROUPED_INPUT_SQL
from hourcast.plans.modelling import CURRENT_AS_OF
from hourcast.sources import tables

SUMS = ["n_hours", "fact_total", "usual_total"]


def running_sums(hours: DataFrame) -> DataFrame:
    """``SUMS`` of ``hours (series_id, date_start, fact, usual)`` up to and including every hour from a series' first to its last."""
    bounds = hours.groupBy("series_id").agg(F.min("date_start").alias("lo"), F.max("date_start").alias("hi"))
    spine = bounds.select("series_id", F.explode(F.sequence("lo", "hi", one_hour())).alias("date_start"), F.lit(0).alias("n_hours"), F.lit(0.0).alias("fact_total"), F.lit(0.0).alias("usual_total"))
    known = hours.select("series_id", "date_start", F.lit(1).alias("n_hours"), F.col("fact").alias("fact_total"), F.col("usual").alias("usual_total"))
    each = known.unionByName(spine).groupBy("series_id", "date_start").agg(*[F.sum(c).alias(c) for c in SUMS])
    before = Window.partitionBy("series_id").orderBy("date_start").rowsBetween(Window.unboundedPreceding, 0)
    return each.select("series_id", "date_start", *[F.sum(c).over(before).alias(c) for c in SUMS])


def impact(incidents: DataFrame, service_map: DataFrame, hours: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Sums over the hours that each incident touches, for each process of its service.

    They are the difference of two running sums, read at the end and before the start,
    so an incident of a year takes as much work as one of an hour.
    """
    sums = running_sums(hours)
    last = hours.groupBy("series_id").agg(F.max("date_start").alias("last"))
    end = F.coalesce("ended", F.lit(as_of))
    cases = incidents.dropDuplicates(["ticket"]).join(service_map.select("service", "series_id").distinct(), "service").filter(end > F.col("started")).join(last, "series_id").select(
        "ticket", "series_id", "started", "ended", F.least(F.date_trunc("hour", end - F.expr("INTERVAL 1 MICROSECOND")), "last").alias("to"),
        F.least(F.date_trunc("hour", "started") - one_hour(), "last").alias("from"))

    def read_at(rows: DataFrame, at: str) -> DataFrame:
        found = sums.select("series_id", F.col("date_start").alias(at), *[F.col(c).alias(f"{at}_{c}") for c in SUMS])
        return rows.join(found, ["series_id", at], "left")

    totals = {c: F.coalesce(f"to_{c}", F.lit(0)) - F.coalesce(f"from_{c}", F.lit(0)) for c in SUMS}
    found = read_at(read_at(cases, "to"), "from").select("ticket", "series_id", "started", "ended", *[total.alias(c) for c, total in totals.items()])
    return found.filter("n_hours > 0").withColumn("n_hours", F.col("n_hours").cast("bigint")).withColumn("lost", F.col("usual_total") - F.col("fact_total"))


def incident_impact(spark: SparkSession, data_dir: str, as_of: dt.datetime = CURRENT_AS_OF) -> DataFrame:
    """Volume lost in every incident per process; open incidents last until ``as_of``.  Usual is the median of the hour's seasonal group."""
    hours = pf.with_profile(ps.input_series(spark, data_dir), ps.calendar(spark, data_dir)).select("series_id", "date_start", "fact", F.col("fact_median").alias("usual"))
    return impact(tables.read(spark, data_dir, "incidents"), tables.read(spark, data_dir, "service_map"), hours.checkpoint(), as_of)


# Reference SQL (DuckDB dialect), with every incident expanded into its hours.

INCIDENT_IMPACT_SQL = f"""
WITH hours AS (SELECT *, median(fact) OVER (PARTITION BY series_id, weekend, month, hour) AS usual FROM ({GROUPED_INPUT_SQL})),
cases AS (SELECT i.*, m.series_id, coalesce(i.ended, TIMESTAMP '2025-03-25') AS stop FROM (SELECT DISTINCT ON (ticket) * FROM incidents) i JOIN (SELECT DISTINCT service, series_id FROM service_map) m ON m.service = i.service)
SELECT c.ticket, c.series_id, c.started, c.ended, count(*) AS n_hours, sum(h.fact) AS fact_total, sum(h.usual) AS usual_total, sum(h.usual) - sum(h.fact) AS lost
FROM cases c JOIN hours h ON h.series_id = c.series_id AND h.date_start + INTERVAL 1 HOUR > c.started AND h.date_start < c.stop
WHERE c.stop > c.started GROUP BY ALL
"""
