"""Streaming hourly facts: distinct qualifying operations and monitoring sums.

The batch jobs recompute the last 24 hours every hour.  Here the same facts are
kept up to date by a stream.  Each micro-batch leaves what it contributes in a
ledger, by day and batch: the distinct operations, or partial sums.  The facts of the hours that
it touches are then added up from the ledger, of which only those days are read.  So the result depends neither on
the order in which rows arrive nor on how they fall into batches, no clock is
needed to decide what to remember, and a batch repeated after a restart replaces its own part and counts once.  The
latest value of each hour is merged into the series store.  Operation rows loaded 24 hours or
more after the start of their hour are diverted to a late-rows table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.operators.quality import late_flag
from hourcast.operators.resample import safe_sum
from hourcast.plans import store as st
from hourcast.sources import extract, tables


def _stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None, source: str | None):
    """Stream table ``name`` from ``source`` (a landing folder of arriving files), else the table file."""
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source:
        return reader.parquet(source)
    # a one-file table is streamed through a glob naming just that file
    return reader.parquet(tables.table_path(data_dir, name)[:-1] + "[t]")


def qualifying_stream(ops: DataFrame, contracts: DataFrame, products: DataFrame, excluded: DataFrame,
                      config: DataFrame) -> DataFrame:
    """Streaming qualifying operations with their local time (no dedupe yet)."""
    series = extract.count_series(config)
    codes = excluded.select("code").distinct().withColumn("_x", F.lit(True))
    return (ops.filter(F.col("code").isNotNull() & F.col("contract_id").isNotNull())
            .join(codes, "code", "left").filter(F.col("_x").isNull())
            .join(extract.qualifying_contracts(contracts, products), "contract_id", "left_semi")
            .join(series, "series_id", "inner")
            .withColumn("local_ts", extract.shift_hours("ts", "offset_hours")))


def _latest_bounds(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """Per-series first and last hour written by the newest batch before ``before``."""
    p, fs = st._fs(spark, f"{root}/bounds")
    if not fs.exists(p):
        return None
    ids = [int(x.getPath().getName().split("=")[1]) for x in fs.listStatus(p)
           if x.getPath().getName().startswith("batch_id=")]
    ids = [i for i in ids if i < before]
    return spark.read.parquet(f"{root}/bounds/batch_id={max(ids)}") if ids else None


def _ledger_facts(ledger: DataFrame, batch_id: int, total: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Facts of all hours that a batch touches, from this and all earlier batches."""
    ledger = ledger.filter(F.col("batch_id") <= batch_id)
    touched = ledger.filter(F.col("batch_id") == batch_id).select("day", "series_id", "date_start").distinct()
    days = [r["day"] for r in touched.select("day").distinct().collect()]
    return total(ledger.filter(F.col("day").isin(days)).join(touched.drop("day"), ["series_id", "date_start"], "left_semi"))


def _batch_writer(spark: SparkSession, root: str, data_dir: str, keep: Callable[[DataFrame], DataFrame],
                  total: Callable[[DataFrame], DataFrame], zero_fill: bool) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: what a batch contributes (``keep``) to the ledger, its hours' facts (``total``) to the sink and the store.

    With ``zero_fill``, hours a series newly spans (between its earlier first
    and last hour and this batch's) get 0 unless the batch counts them; a
    small per-series bounds table carries first and last hours between
    batches, so a batch never re-reads the sink.  Repeating a batch after a
    restart replaces its ledger, sink and bounds folders.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        part = keep(batch).withColumn("day", F.date_format("date_start", "yyyy-MM-dd")).withColumn("batch_id", F.lit(batch_id))
        # a day of all series is spread over several tasks
        spread = F.pmod(F.xxhash64("series_id"), F.lit(st.SERIES_BUCKETS))
        (part.repartition("day", spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(f"{root}/ledger"))
        facts = _ledger_facts(spark.read.schema(part.schema).parquet(f"{root}/ledger"), batch_id, total).withColumn("batch_id", F.lit(batch_id))
        facts.write.mode("overwrite").parquet(f"{root}/sink/batch_id={batch_id}")
        new = spark.read.parquet(f"{root}/sink/batch_id={batch_id}").select("series_id", "date_start", "fact")
        updates = new
        if zero_fill:
            now = new.groupBy("series_id").agg(F.min("date_start").alias("lo"), F.max("date_start").alias("hi"))
            prev = _latest_bounds(spark, root, batch_id)
            if prev is None:
                merged = now.select("series_id", "lo", "hi", F.lit(None).cast("timestamp").alias("plo"),
                                    F.lit(None).cast("timestamp").alias("phi"))
            else:
                merged = (now.join(prev.select("series_id", F.col("lo").alias("plo"), F.col("hi").alias("phi")),
                                   "series_id", "full")
                          .select("series_id", F.least("lo", "plo").alias("lo"), F.greatest("hi", "phi").alias("hi"),
                                  "plo", "phi"))
            merged = merged.checkpoint()
            merged.select("series_id", "lo", "hi").write.mode("overwrite").parquet(f"{root}/bounds/batch_id={batch_id}")
            hours = merged.select("series_id", "plo", "phi",
                                  F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("date_start"))
            spanned = hours.filter(F.col("plo").isNull() | (F.col("date_start") < F.col("plo"))
                                   | (F.col("date_start") > F.col("phi")))
            zeros = (spanned.select("series_id", "date_start", F.lit(0.0).alias("fact"))
                     .join(new, ["series_id", "date_start"], "left_anti"))
            updates = new.unionByName(zeros)
        table = st.store_table(spark, session.dataset_dir(spark, data_dir), data_dir)
        table.update(updates, ["series_id", "date_start"], ["fact"], insert=True)

    return write


def latest_facts(spark: SparkSession, root: str) -> DataFrame:
    """Latest value per series and hour over all completed micro-batches."""
    sink = spark.read.parquet(f"{root}/sink")
    return (sink.groupBy("series_id", "date_start")
            .agg(F.max_by("fact", "batch_id").alias("fact")))


def _run(rows: DataFrame, root: str, write: Callable[[DataFrame, int], None]) -> None:
    (rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write)
     .trigger(availableNow=True).start().awaitTermination())


def _count_distinct(operations: DataFrame) -> DataFrame:
    distinct = operations.select("series_id", "date_start", "ts", "oper_id").distinct()
    return distinct.groupBy("series_id", "date_start").agg(F.count(F.lit(1)).cast("double").alias("fact"))


def _add_up(column: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy("series_id", "date_start").agg(safe_sum(column).alias("fact"))


def stream_hourly_facts(spark: SparkSession, data_dir: str, root: str | None = None,
                        max_files: int | None = None, source: str | None = None) -> DataFrame:
    """Run the operations stream to the end of the available input and return hourly counts.

    ``root`` holds the checkpoint, sink and late-rows table (default: a folder
    under the work folder); running again with the same ``root`` resumes.
    ``source`` is a landing folder of operation files (default: the table).
    """
    session.prepare(spark)
    root = root or f"{session.dataset_dir(spark, data_dir)}/streams/hourly_facts"
    ops = _stream(spark, data_dir, "operations", max_files, source)
    contracts, products, excluded, config = [tables.read(spark, data_dir, n) for n in
                                             ("contracts", "products", "excluded_codes", "series_config")]
    q = qualifying_stream(ops, contracts, products, excluded, config)
    late = q.filter(late_flag())
    (late.select("series_id", "ts", "oper_id", "loaded_at").writeStream.format("parquet")
     .option("checkpointLocation", f"{root}/late_checkpoint").option("path", f"{root}/late")
     .trigger(availableNow=True).start().awaitTermination())
    on_time = q.filter(~late_flag()).select("series_id", F.date_trunc("hour", "local_ts").alias("date_start"), "ts", "oper_id")
    _run(on_time, root, _batch_writer(spark, root, data_dir, DataFrame.distinct, _count_distinct, zero_fill=True))
    return latest_facts(spark, root)


def stream_metric_sums(spark: SparkSession, data_dir: str, root: str | None = None,
                       max_files: int | None = None, source: str | None = None) -> DataFrame:
    """Run the monitoring-sample stream to the end of the available input and return hourly sums; no sample comes too late."""
    session.prepare(spark)
    root = root or f"{session.dataset_dir(spark, data_dir)}/streams/metric_sums"
    samples = _stream(spark, data_dir, "metric_samples", max_files, source)
    series = extract.sum_series(tables.read(spark, data_dir, "series_config"))
    rows = (samples.join(series, "item_id", "inner")
            .select("series_id", F.date_trunc("hour", extract.shift_hours(extract.epoch_to_ts("epoch_s"), "offset_hours")).alias("date_start"),
                    "value"))

    _run(rows, root, _batch_writer(spark, root, data_dir, _add_up("value"), _add_up("fact"), zero_fill=False))
    return latest_facts(spark, root)


def stream_metric_sums_late(spark: SparkSession, data_dir: str, root: str | None = None,
                            max_files: int | None = None, source: str | None = None) -> DataFrame:
    """Hourly sums of samples as they arrive, each hour correctable until 24 hours after its start.

    Samples that come later are set aside in the late-rows table and change no sum.
    """
    session.prepare(spark)
    root = root or f"{session.dataset_dir(spark, data_dir)}/streams/metric_sums_late"
    samples = _stream(spark, data_dir, "metric_arrivals", max_files, source)
    series = extract.sum_series(tables.read(spark, data_dir, "series_config"))
    rows = samples.join(series, "item_id", "inner").withColumn("ts", extract.epoch_to_ts("epoch_s"))
    late = rows.filter(late_flag()).select("series_id", "item_id", "epoch_s", "value", "loaded_at")
    (late.writeStream.format("parquet").option("checkpointLocation", f"{root}/late_checkpoint").option("path", f"{root}/late")
     .trigger(availableNow=True).start().awaitTermination())
    on_time = rows.filter(~late_flag()).select("series_id", F.date_trunc("hour", extract.shift_hours("ts", "offset_hours")).alias("date_start"), "value")
    _run(on_time, root, _batch_writer(spark, root, data_dir, _add_up("value"), _add_up("fact"), zero_fill=False))
    return latest_facts(spark, root)


# Reference SQL (DuckDB dialect): the final result of each stream over the whole table.

STREAM_HOURLY_FACTS_SQL = """
SELECT o.series_id, date_trunc('hour', o.ts + to_hours(c.offset_hours)) AS date_start,
       count(DISTINCT (o.ts, o.oper_id))::DOUBLE AS fact
FROM operations o
JOIN series_config c ON c.series_id = o.series_id AND c.mode = 'count'
JOIN contracts k ON k.contract_id = o.contract_id AND k.status IN (2, 3, 17)
JOIN products p ON p.product_id = k.product_id AND p.kind = 3
WHERE o.code IS NOT NULL AND o.code NOT IN (SELECT code FROM excluded_codes)
  AND o.loaded_at < date_trunc('hour', o.ts) + INTERVAL 24 HOUR
GROUP BY ALL
"""

STREAM_METRIC_SUMS_SQL = """
SELECT c.series_id,
       date_trunc('hour', TIMESTAMP '1970-01-01' + to_seconds(m.epoch_s) + to_hours(c.offset_hours)) AS date_start,
       coalesce(sum(m.value), 0)::DOUBLE AS fact
FROM metric_samples m JOIN series_config c ON c.item_id = m.item_id AND c.mode = 'sum' GROUP BY ALL
"""

STREAM_METRIC_SUMS_LATE_SQL = """
SELECT c.series_id,
       date_trunc('hour', TIMESTAMP '1970-01-01' + to_seconds(m.epoch_s) + to_hours(c.offset_hours)) AS date_start,
       sum(m.value)::DOUBLE AS fact
FROM metric_arrivals m JOIN series_config c ON c.item_id = m.item_id AND c.mode = 'sum'
WHERE m.loaded_at < date_trunc('hour', TIMESTAMP '1970-01-01' + to_seconds(m.epoch_s)) + INTERVAL 24 HOUR
GROUP BY ALL
"""
