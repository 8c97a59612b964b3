"""Physical-plan properties the jobs rely on at scale: pushdown, pruning, few shuffles, broadcasts."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from hourcast.operators import quality
from hourcast.plans import evaluation, modelling, raw, series


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_scan_is_pushed_down_and_pruned(spark, sf_dir):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # untruncated scan metadata
    try:
        plan = plan_of(raw.fill_gaps(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "oper_id" in line)
    assert "GreaterThanOrEqual(ts," in scan and "LessThan(ts," in scan
    assert "loaded_at" not in scan  # column pruning: the load time is never read here


def test_dimension_joins_are_broadcast(spark, sf_dir):
    plan = plan_of(raw.operation_extract(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_hourly_windows_need_one_series_shuffle(spark, sf_dir):
    plan = plan_of(series.lag_features(spark, sf_dir))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^,)]*)", plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("series_id")
    assert "Window" in plan and "SortMergeJoin" not in plan


def test_feature_rows_join_calendar_by_broadcast(spark, sf_dir):
    plan = plan_of(evaluation.feature_table(spark, sf_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    data_shuffles = [s for s in re.findall(r"Exchange hashpartitioning\(([^,)]*)", plan) if s.startswith("series_id")]
    assert len(data_shuffles) == 1


def test_fits_read_the_cleaned_hours_instead_of_cleaning_again(spark, sf_dir, monkeypatch):
    plans, fit = [], modelling.bc.boxcox_fit
    monkeypatch.setattr(modelling.bc, "boxcox_fit", lambda hours: plans.append(plan_of(hours)) or fit(hours))
    for scope in ("history", "train"):
        modelling.monthly_frame(spark, sf_dir, modelling.CURRENT_AS_OF, fit_scope=scope)
    assert len(plans) == 2 and not any("Window" in plan or "Join" in plan for plan in plans)


def test_operations_of_one_contract_are_spread_over_tasks(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    operations = spark.range(400).select(
        F.lit("a").alias("series_id"), F.lit(noon).alias("ts"), F.col("id").cast("string").alias("oper_id"),
        F.when(F.col("id") < 200, 7).cast("long").alias("contract_id"), F.lit("x").alias("code"), F.lit(noon).alias("loaded_at"))
    contracts = spark.createDataFrame([(7, 1, 2)], "contract_id long, product_id long, status int")
    products = spark.createDataFrame([(1, 3)], "product_id long, kind int")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = quality.with_contracts(operations, contracts, products)
        found = joined.groupBy("contract_id", F.spark_partition_id().alias("task")).count().collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    for contract in (7, None):
        rows = [r["count"] for r in found if r["contract_id"] == contract]
        assert sum(rows) == 200 and max(rows) < 150
