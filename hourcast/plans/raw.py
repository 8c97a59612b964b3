"""Jobs over the raw operation log, monitoring samples and incident tickets.

Each job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; ``data_dir`` holds one Parquet folder per table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.operators import quality, resample
from hourcast.plans import store as st
from hourcast.sources import extract, tables

FACT_REFRESH_AS_OF = dt.datetime(2025, 3, 28)   # default reference hour of the hourly refresh
INCIDENT_AS_OF = dt.datetime(2025, 4, 1)        # default reference time of the incident extract
MONTH_START = dt.datetime(2025, 3, 1)
MONTH_END = dt.datetime(2025, 4, 1)


def _t(spark, data_dir, *names):
    return [tables.read(spark, data_dir, n) for n in names]


def distinct_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(series_id, ts, oper_id)`` of all raw operations with their number of copies."""
    (ops,) = _t(spark, data_dir, "operations")
    return resample.distinct_operations(ops)


def hourly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw operation rows per series and clock hour."""
    (ops,) = _t(spark, data_dir, "operations")
    return resample.hourly_count(ops)


def hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of monitoring samples per item and hour."""
    (s,) = _t(spark, data_dir, "metric_samples")
    return resample.hourly_sum(s)


def approx_hourly_distinct(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Approximate distinct operation ids per series and hour.

    A DataSketches HLL sketch per group (``2^lg_k`` buckets, about 0.4 %
    relative error at 16) merges map-side, so the shuffle carries one small
    sketch per group and task whatever the raw volume.  Small groups stay in
    the sketch's exact list mode, so counts of a few dozen are exact.
    """
    (ops,) = _t(spark, data_dir, "operations")
    return (ops.groupBy("series_id", F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("oper_id", lg_k)).alias("approx_distinct")))


def fill_gaps(spark: SparkSession, data_dir: str, start: dt.datetime = MONTH_START,
              end: dt.datetime = MONTH_END) -> DataFrame:
    """Gap-free hourly counts of qualifying distinct operations of every count series."""
    ops, contracts, products, excluded, config = _t(
        spark, data_dir, "operations", "contracts", "products", "excluded_codes", "series_config")
    q = extract.qualifying_operations(ops, contracts, products, excluded, config, start, end)
    return resample.fill_range(resample.count_facts(q), extract.count_series(config), start, end)


def operation_extract(spark: SparkSession, data_dir: str, as_of: dt.datetime = FACT_REFRESH_AS_OF) -> DataFrame:
    """Distinct qualifying operations of the 24 local hours before ``as_of``."""
    ops, contracts, products, excluded, config = _t(
        spark, data_dir, "operations", "contracts", "products", "excluded_codes", "series_config")
    return extract.operation_extract(ops, contracts, products, excluded, config, as_of)


def metric_extract(spark: SparkSession, data_dir: str, as_of: dt.datetime = FACT_REFRESH_AS_OF) -> DataFrame:
    """Monitoring samples of sum series in the 24 local hours before ``as_of``."""
    samples, config = _t(spark, data_dir, "metric_samples", "series_config")
    return extract.metric_extract(samples, config, as_of)


def incident_extract(spark: SparkSession, data_dir: str, as_of: dt.datetime = INCIDENT_AS_OF) -> DataFrame:
    """Incidents updated in the 24 h before ``as_of`` with the processes they affect."""
    inc, smap = _t(spark, data_dir, "incidents", "service_map")
    return extract.incident_extract(inc, smap, as_of)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operation rows loaded after the 24-hour correction window of their hour."""
    (ops,) = _t(spark, data_dir, "operations")
    return quality.late_arrivals(ops)


def fact_completeness(spark: SparkSession, data_dir: str, max_age: int = 48) -> DataFrame:
    """Share of each count series' operations loaded 0 to ``max_age`` hours after their hour ended, to judge the correction window."""
    *inputs, config = _t(spark, data_dir, "operations", "contracts", "products", "excluded_codes", "series_config")
    return quality.completeness_by_age(quality.classify_operations(*inputs), config.filter("mode = 'count'"), max_age)


def operations_quality_report(spark: SparkSession, data_dir: str, quarantine: bool = True) -> DataFrame:
    """Per series counts of rows failing each extraction rule; failing rows go to quarantine."""
    ops, contracts, products, excluded = _t(spark, data_dir, "operations", "contracts", "products",
                                            "excluded_codes")
    classified = quality.classify_operations(ops, contracts, products, excluded)
    if quarantine:
        root = f"{session.dataset_dir(spark, data_dir)}/operations_quarantine"
        q = quality.quarantine_rows(classified)
        # one folder per run, named by its time
        q.write.mode("errorifexists").parquet(f"{root}/{dt.datetime.now():%Y%m%dT%H%M%S%f}")
    return quality.operations_quality(classified)


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the jobs above return; the test suite compares the two.

QUALIFYING_OPERATIONS_SQL = """
SELECT DISTINCT o.series_id, o.ts, o.oper_id,
       o.ts + to_hours(c.offset_hours) AS local_ts
FROM operations o
JOIN series_config c ON c.series_id = o.series_id AND c.mode = 'count'
JOIN contracts k ON k.contract_id = o.contract_id AND k.status IN (2, 3, 17)
JOIN products p ON p.product_id = k.product_id AND p.kind = 3
WHERE o.code IS NOT NULL AND o.code NOT IN (SELECT code FROM excluded_codes)
"""

DISTINCT_OPERATIONS_SQL = """
SELECT series_id, ts, oper_id, count(*) AS n_copies FROM operations GROUP BY ALL
"""

HOURLY_COUNT_SQL = """
SELECT series_id, date_trunc('hour', ts) AS hour, count(*) AS n FROM operations GROUP BY ALL
"""

HOURLY_SUM_SQL = """
SELECT item_id, date_trunc('hour', TIMESTAMP '1970-01-01' + to_seconds(epoch_s)) AS hour,
       sum(value) AS total, count(*) AS n
FROM metric_samples GROUP BY ALL
"""

FILL_GAPS_SQL = f"""
WITH q AS ({QUALIFYING_OPERATIONS_SQL}),
spine AS (
  SELECT c.series_id, h AS date_start
  FROM series_config c,
       generate_series(TIMESTAMP '2025-03-01', TIMESTAMP '2025-03-31 23:00', INTERVAL 1 HOUR) t(h)
  WHERE c.mode = 'count'),
n AS (SELECT series_id, date_trunc('hour', local_ts) AS date_start, count(*) AS n FROM q GROUP BY ALL)
SELECT s.series_id, s.date_start, coalesce(n.n, 0)::DOUBLE AS fact
FROM spine s LEFT JOIN n USING (series_id, date_start)
"""

OPERATION_EXTRACT_SQL = f"""
SELECT series_id, local_ts, oper_id FROM ({QUALIFYING_OPERATIONS_SQL})
WHERE local_ts >= TIMESTAMP '2025-03-27' AND local_ts < TIMESTAMP '2025-03-28'
"""

METRIC_EXTRACT_SQL = """
SELECT c.series_id, TIMESTAMP '1970-01-01' + to_seconds(m.epoch_s) + to_hours(c.offset_hours) AS local_ts, m.value
FROM metric_samples m JOIN series_config c ON c.item_id = m.item_id AND c.mode = 'sum'
WHERE TIMESTAMP '1970-01-01' + to_seconds(m.epoch_s) + to_hours(c.offset_hours) >= TIMESTAMP '2025-03-27'
  AND TIMESTAMP '1970-01-01' + to_seconds(m.epoch_s) + to_hours(c.offset_hours) < TIMESTAMP '2025-03-28'
"""

INCIDENT_EXTRACT_SQL = """
SELECT i.ticket, m.series_id, i.service, i.started, i.ended
FROM incidents i JOIN service_map m ON m.service = i.service
WHERE i.started >= TIMESTAMP '2024-01-01' AND i.updated >= TIMESTAMP '2025-03-31'
"""

LATE_ARRIVALS_SQL = """
SELECT series_id, ts, oper_id, loaded_at,
       (epoch_us(loaded_at) - epoch_us(ts)) / 3.6e9 AS delay_hours
FROM operations WHERE loaded_at >= date_trunc('hour', ts) + INTERVAL 24 HOUR
"""

FACT_COMPLETENESS_SQL = """
WITH q AS (
  SELECT o.series_id, o.ts, o.oper_id, min(o.loaded_at) AS loaded_at
  FROM operations o
  JOIN series_config c ON c.series_id = o.series_id AND c.mode = 'count'
  JOIN contracts k ON k.contract_id = o.contract_id AND k.status IN (2, 3, 17)
  JOIN products p ON p.product_id = k.product_id AND p.kind = 3
  WHERE o.code IS NOT NULL AND o.code NOT IN (SELECT code FROM excluded_codes) GROUP BY ALL)
SELECT series_id, age::INT AS age, count(*) FILTER (loaded_at < date_trunc('hour', ts) + to_hours(1 + age::INT)) AS known, count(*) AS total, known / total AS share
FROM q, range(49) AS a(age) GROUP BY ALL
"""

OPERATIONS_QUALITY_SQL = """
WITH r AS (
  SELECT o.*, k.contract_id IS NOT NULL AS found, k.status, p.kind,
         o.code IN (SELECT code FROM excluded_codes) AS excl
  FROM operations o LEFT JOIN contracts k ON k.contract_id = o.contract_id
  LEFT JOIN products p ON p.product_id = k.product_id),
f AS (
  SELECT *, contract_id IS NULL AS null_contract,
         contract_id IS NOT NULL AND NOT found AS unknown_contract,
         found AND NOT coalesce(status IN (2, 3, 17), false) AS bad_status,
         found AND NOT coalesce(kind = 3, false) AS bad_product,
         code IS NULL AS null_code, coalesce(excl, false) AS excluded_code FROM r)
SELECT series_id, count(*) AS n_rows,
  count(*) FILTER (null_contract) AS null_contract, count(*) FILTER (unknown_contract) AS unknown_contract,
  count(*) FILTER (bad_status) AS bad_status, count(*) FILTER (bad_product) AS bad_product,
  count(*) FILTER (null_code) AS null_code, count(*) FILTER (excluded_code) AS excluded_code,
  count(*) - count(DISTINCT (ts, oper_id)) AS repeated,
  count(*) FILTER (loaded_at >= date_trunc('hour', ts) + INTERVAL 24 HOUR) AS late,
  count(DISTINCT (ts, oper_id)) FILTER (NOT (null_contract OR unknown_contract OR bad_status OR bad_product
                                             OR null_code OR excluded_code)) AS qualifying
FROM f GROUP BY series_id
"""


def incident_hours(spark: SparkSession, data_dir: str, start: dt.datetime = MONTH_START,
                   end: dt.datetime = MONTH_END) -> DataFrame:
    """Open incidents per series and hour in ``[start, end)``, next to the stored fact.

    An incident is open from the hour it started until ``ended`` (exclusive,
    rounded up to the hour), or until ``end`` while still open; tickets ending
    before they start are ignored.  Each incident contributes its open hours
    inside the window only (an interval join by exploding that overlap), so the
    work grows with incident-hours in the window, never with the full history.
    Hours without incidents give no row.
    """
    inc, smap, store = _t(spark, data_dir, "incidents", "service_map", "series_store")
    lo, hi = F.lit(start), F.lit(end)
    first = F.greatest(F.date_trunc("hour", "started"), lo)
    stop = F.least(F.coalesce(F.date_trunc("hour", F.timestamp_add("MICROSECOND", F.lit(3_599_999_999),
                                                                    F.col("ended"))), hi), hi)
    spans = (inc.filter(F.col("ended").isNull() | (F.col("ended") >= F.col("started")))
             .join(smap, "service", "inner")
             .select("ticket", "series_id", first.alias("a"), stop.alias("b"))
             .filter(F.col("a") < F.col("b")))
    hours = spans.select("series_id", "ticket", F.explode(F.sequence(
        "a", F.timestamp_add("HOUR", F.lit(-1), F.col("b")), F.expr("INTERVAL 1 HOUR"))).alias("date_start"))
    counts = hours.groupBy("series_id", "date_start").agg(F.count_distinct("ticket").alias("n_incidents"))
    facts = (store.filter((F.col("date_start") >= lo) & (F.col("date_start") < hi))
             .groupBy("series_id", "date_start").agg(F.max("fact").alias("fact")))
    return counts.join(facts, ["series_id", "date_start"], "left").select(
        "series_id", "date_start", "n_incidents", "fact")


INCIDENT_HOURS_SQL = """
WITH spans AS (
  SELECT i.ticket, m.series_id,
         greatest(date_trunc('hour', i.started), TIMESTAMP '2025-03-01') AS a,
         least(coalesce(date_trunc('hour', i.ended + INTERVAL 3599999999 MICROSECOND), TIMESTAMP '2025-04-01'),
               TIMESTAMP '2025-04-01') AS b
  FROM incidents i JOIN service_map m ON m.service = i.service
  WHERE i.ended IS NULL OR i.ended >= i.started),
h AS (SELECT series_id, ticket, unnest(generate_series(a, b - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS date_start
      FROM spans WHERE a < b),
c AS (SELECT series_id, date_start, count(DISTINCT ticket) AS n_incidents FROM h GROUP BY ALL)
SELECT c.series_id, c.date_start, c.n_incidents, s.fact
FROM c LEFT JOIN (SELECT series_id, date_start, max(fact) AS fact FROM series_store GROUP BY ALL) s
  USING (series_id, date_start)
"""
