"""Streams give the batch answer whatever the micro-batch sizes, and resume after a stop."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from hourcast.sources import tables
from hourcast.streaming import facts as streams
from tests.compare import assert_same

STREAM_COUNTS_SQL = streams.STREAM_HOURLY_FACTS_SQL
STREAM_SUMS_SQL = streams.STREAM_METRIC_SUMS_SQL


def _land(spark, sf_dir, name, order_col, parts):
    """Write the table as ``parts`` arrival-ordered files of a fresh landing folder."""
    folder = tempfile.mkdtemp(prefix="landing-")
    df = tables.read(spark, sf_dir, name)
    files = []
    bucketed = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)) - 1)
    for b in range(parts):
        path = os.path.join(folder, f"part-{b:03d}")
        bucketed.filter(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(path + ".tmp")
        files.append(path)
    return folder, files


def _stage(folder, files, upto):
    """Move the first ``upto`` written chunks into the watched folder (files arrive)."""
    for path in files[:upto]:
        src = path + ".tmp"
        if os.path.exists(src):
            for f in os.listdir(src):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(src, f), os.path.join(folder, os.path.basename(path) + ".parquet"))


def test_metric_sums_equal_batch(spark, sf_dir, duck):
    want = duck.sql(STREAM_SUMS_SQL).df()
    folder, files = _land(spark, sf_dir, "metric_samples", "epoch_s", 3)
    _stage(folder, files, 3)
    got = streams.stream_metric_sums(spark, sf_dir, root=tempfile.mkdtemp(prefix="stream-"), max_files=1,
                                     source=folder).toPandas()
    assert_same(got[["series_id", "date_start", "fact"]], want)


def test_metric_sums_do_not_depend_on_the_order_of_arrival(spark, sf_dir, duck, tmp_path):
    """Samples that land newest first count in full, in the result and in the store."""
    from hourcast import session
    from hourcast.plans import store as st

    data = str(tmp_path / "tables")
    os.symlink(sf_dir, data)
    folder, files = _land(spark, data, "metric_samples", F.desc("epoch_s"), 3)
    _stage(folder, files, 3)
    got = streams.stream_metric_sums(spark, data, root=str(tmp_path / "stream"), max_files=1, source=folder)
    assert_same(got.toPandas()[["series_id", "date_start", "fact"]], duck.sql(STREAM_SUMS_SQL).df())
    stored = st.store_table(spark, session.dataset_dir(spark, data), data).read().withColumnRenamed("fact", "stored")
    joined = got.join(stored, ["series_id", "date_start"], "left")
    assert joined.filter(~F.col("stored").eqNullSafe(F.col("fact"))).isEmpty()


def test_counts_do_not_depend_on_order_or_batches(spark, tmp_path):
    """Series whose clocks are six hours apart, newest file first: each on-time operation counts once.  All rows are made up."""
    start, ops = dt.datetime(2025, 3, 10), []
    for i in range(96):
        ts = start + dt.timedelta(hours=i)
        for series in ("early", "late"):
            ops += [(series, ts, f"{series}{i}", 1, "C", ts + dt.timedelta(hours=delay)) for delay in (0, i % 30)]
    inputs = {"operations": ops, "contracts": [(1, 1, 2, start.date())], "products": [(1, 3, "p")], "excluded_codes": [("X", "")],
              "series_config": [("early", "e", "operations", "count", -3, None), ("late", "l", "operations", "count", 3, None)], "series_store": []}
    for name, rows in inputs.items():
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    results = []
    for batch_files in (1, 100):
        folder, files = _land(spark, str(tmp_path), "operations", F.desc("loaded_at"), 6)
        _stage(folder, files, 6)
        found = streams.stream_hourly_facts(spark, str(tmp_path), root=str(tmp_path / f"stream{batch_files}"), max_files=batch_files, source=folder)
        results.append(sorted(map(tuple, found.select("series_id", "date_start", "fact").collect())))
    assert results[0] == results[1] == sorted((s, start + dt.timedelta(hours=i + shift), 1.0) for s, shift in (("early", -3), ("late", 3)) for i in range(96))


def test_late_samples_are_set_aside_whatever_the_batches(spark, sf_dir, duck, tmp_path):
    want = duck.sql(streams.STREAM_METRIC_SUMS_LATE_SQL).df()
    folder, files = _land(spark, sf_dir, "metric_arrivals", "loaded_at", 4)
    _stage(folder, files, 2)
    streams.stream_metric_sums_late(spark, sf_dir, root=str(tmp_path / "s"), max_files=1, source=folder)
    _stage(folder, files, 4)
    got = streams.stream_metric_sums_late(spark, sf_dir, root=str(tmp_path / "s"), max_files=2, source=folder)
    assert_same(got.toPandas()[["series_id", "date_start", "fact"]], want)
    assert not spark.read.parquet(str(tmp_path / "s" / "late")).isEmpty()
