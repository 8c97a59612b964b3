"""Extraction of raw operations, monitoring samples and incidents.

An operation counts for a count series when its contract exists with status 2,
3 or 17, the contract's product exists with kind 3, and its code is present and
not in the excluded list.  Local time is the source clock plus the series'
``offset_hours``.  Monitoring samples carry whole epoch seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


QUALIFYING_STATUSES = (2, 3, 17)  # contract states whose operations are counted
QUALIFYING_PRODUCT_KIND = 3       # product kind whose operations are counted


def shift_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """``ts`` moved by a whole number of hours (exact, microseconds kept)."""
    h = F.lit(hours) if isinstance(hours, int) else (F.col(hours) if isinstance(hours, str) else hours)
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("HOUR", h, t)


def epoch_to_ts(epoch_s: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 as a naive timestamp (never milli/nano)."""
    c = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.timestamp_seconds(c)


def qualifying_contracts(contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Contract ids whose operations count: allowed status and a product of the counted kind."""
    kinds = products.filter(F.col("kind") == QUALIFYING_PRODUCT_KIND).select("product_id")
    return (contracts.filter(F.col("status").isin(*QUALIFYING_STATUSES))
            .join(kinds, "product_id", "left_semi")
            .select("contract_id"))


def count_series(config: DataFrame) -> DataFrame:
    return config.filter(F.col("mode") == "count").select("series_id", "offset_hours")


def sum_series(config: DataFrame) -> DataFrame:
    return (config.filter((F.col("mode") == "sum") & F.col("item_id").isNotNull())
            .select("series_id", "item_id", "offset_hours"))


def _offset_range(series: DataFrame) -> tuple[int, int]:
    row = series.agg(F.min("offset_hours"), F.max("offset_hours")).first()
    return (int(row[0] or 0), int(row[1] or 0))


def qualifying_operations(operations: DataFrame, contracts: DataFrame, products: DataFrame,
                          excluded: DataFrame, config: DataFrame,
                          start: dt.datetime | None = None, end: dt.datetime | None = None,
                          ) -> DataFrame:
    """Distinct qualifying operations of count series with their local time.

    Returns ``(series_id, ts, oper_id, local_ts)``, one row per distinct
    ``(series_id, ts, oper_id)``.  With ``start``/``end`` only local times in
    ``[start, end)`` are kept; the raw ``ts`` range implied by the offsets is
    applied first so that the filter reaches the Parquet scan.
    """
    series = count_series(config)
    ops = operations.filter(F.col("code").isNotNull() & F.col("contract_id").isNotNull())
    if start is not None or end is not None:
        lo, hi = _offset_range(series)
        if start is not None:
            ops = ops.filter(F.col("ts") >= F.lit(start - dt.timedelta(hours=hi)))
        if end is not None:
            ops = ops.filter(F.col("ts") < F.lit(end - dt.timedelta(hours=lo)))
    ops = (ops.select("series_id", "ts", "oper_id", "contract_id", "code")
           .join(excluded.select("code").distinct(), "code", "left_anti")
           .join(qualifying_contracts(contracts, products), "contract_id", "left_semi")
           .join(series, "series_id", "inner")
           .withColumn("local_ts", shift_hours("ts", "offset_hours")))
    if start is not None:
        ops = ops.filter(F.col("local_ts") >= F.lit(start))
    if end is not None:
        ops = ops.filter(F.col("local_ts") < F.lit(end))
    return ops.select("series_id", "ts", "oper_id", "local_ts").dropDuplicates(["series_id", "ts", "oper_id"])


def series_samples(samples: DataFrame, config: DataFrame,
                   start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Samples of sum series with local time: ``(series_id, local_ts, value)``, repeats kept."""
    series = sum_series(config)
    s = samples
    if start is not None or end is not None:
        lo, hi = _offset_range(series)
        epoch0 = dt.datetime(1970, 1, 1)
        if start is not None:
            s = s.filter(F.col("epoch_s") >= int((start - epoch0).total_seconds()) - hi * 3600)
        if end is not None:
            s = s.filter(F.col("epoch_s") < int((end - epoch0).total_seconds()) - lo * 3600)
    out = (s.join(series, "item_id", "inner")
           .select("series_id", shift_hours(epoch_to_ts("epoch_s"), "offset_hours").alias("local_ts"),
                   "value"))
    if start is not None:
        out = out.filter(F.col("local_ts") >= F.lit(start))
    if end is not None:
        out = out.filter(F.col("local_ts") < F.lit(end))
    return out


def operation_extract(operations, contracts, products, excluded, config, as_of: dt.datetime) -> DataFrame:
    """Distinct qualifying operations whose local time lies in ``[as_of - 24 h, as_of)``."""
    ops = qualifying_operations(operations, contracts, products, excluded, config,
                                as_of - dt.timedelta(hours=24), as_of)
    return ops.select("series_id", "local_ts", "oper_id")


def metric_extract(samples, config, as_of: dt.datetime) -> DataFrame:
    """Samples of every sum series in the local window ``[as_of - 24 h, as_of)``, repeats kept."""
    return series_samples(samples, config, as_of - dt.timedelta(hours=24), as_of)


INCIDENTS_SINCE = dt.datetime(2024, 1, 1)  # incidents started earlier are never reported


def incident_extract(incidents: DataFrame, service_map: DataFrame, as_of: dt.datetime,
                     since: dt.datetime = INCIDENTS_SINCE) -> DataFrame:
    """Incidents updated in the last 24 h, mapped to the processes their service feeds.

    Service names match exactly; a service feeding two processes gives two rows.
    """
    recent = incidents.filter((F.col("started") >= F.lit(since))
                              & (F.col("updated") >= F.lit(as_of - dt.timedelta(hours=24))))
    return (recent.join(service_map, "service", "inner")
            .select("ticket", "series_id", "service", "started", "ended"))
