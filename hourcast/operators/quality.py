"""Data-quality reports over the raw and stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.sources.extract import QUALIFYING_PRODUCT_KIND, QUALIFYING_STATUSES

LATE_AFTER_HOURS = 24  # an hour is refreshed for this long after it starts
CONTRACT_PARTS = 16  # tasks among which the operations of one contract are spread while they are joined with it


def late_flag(ts: str = "ts", loaded: str = "loaded_at") -> Column:
    """Loaded at or after the start of its ``ts`` hour plus 24 hours."""
    return F.col(loaded) >= F.timestamp_add("HOUR", F.lit(LATE_AFTER_HOURS), F.date_trunc("hour", ts))


def late_arrivals(operations: DataFrame) -> DataFrame:
    """Raw rows (repeats kept) that arrived too late for every hourly refresh of their hour."""
    delay = (F.unix_micros("loaded_at") - F.unix_micros("ts")) / 3.6e9
    return (operations.filter(late_flag())
            .select("series_id", "ts", "oper_id", "loaded_at", delay.alias("delay_hours")))


def with_contracts(operations: DataFrame, contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Raw operations with the status and the kind of product of their contract, if it is known.

    A few contracts, and the operations without any, can hold a large share of all rows.  Every contract is
    therefore joined in ``CONTRACT_PARTS`` copies, each with its part of the operations.
    """
    c = contracts.select("contract_id", "status", "product_id", F.lit(True).alias("_c_found"))
    copies = (c.join(products.select("product_id", "kind"), "product_id", "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CONTRACT_PARTS - 1)))))
    part = F.pmod(F.xxhash64("oper_id", "ts"), F.lit(CONTRACT_PARTS)).cast("int")
    return operations.withColumn("_part", part).join(copies, ["contract_id", "_part"], "left")


def classify_operations(operations: DataFrame, contracts: DataFrame, products: DataFrame,
                        excluded: DataFrame) -> DataFrame:
    """Raw operations with one boolean column per extraction rule they fail."""
    x = excluded.select("code").distinct().withColumn("_excluded", F.lit(True))
    rows = with_contracts(operations, contracts, products).join(x, "code", "left")
    found = F.coalesce(F.col("_c_found"), F.lit(False))
    return rows.select(
        "series_id", "ts", "oper_id", "contract_id", "code", "loaded_at",
        F.col("contract_id").isNull().alias("null_contract"),
        (F.col("contract_id").isNotNull() & ~found).alias("unknown_contract"),
        (found & ~F.coalesce(F.col("status").isin(*QUALIFYING_STATUSES), F.lit(False))).alias("bad_status"),
        (found & ~F.coalesce(F.col("kind") == QUALIFYING_PRODUCT_KIND, F.lit(False))).alias("bad_product"),
        F.col("code").isNull().alias("null_code"),
        F.coalesce(F.col("_excluded"), F.lit(False)).alias("excluded_code"),
        late_flag().alias("late"))


RULES = ["null_contract", "unknown_contract", "bad_status", "bad_product", "null_code", "excluded_code"]


def operations_quality(classified: DataFrame) -> DataFrame:
    """Per series counts of rows failing each rule, repeats, late rows and qualifying operations.

    Aggregated first per ``(series_id, ts, oper_id)`` -- fine-grained keys, so a
    hot series or contract spreads over many tasks -- then per series.
    """
    passing = ~F.greatest(*[F.col(r) for r in RULES])
    per_op = classified.groupBy("series_id", "ts", "oper_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(r)).alias(r) for r in RULES + ["late"]],
        F.max(passing.cast("int")).alias("ok"))
    out = per_op.groupBy("series_id").agg(
        F.sum("n").alias("n_rows"), *[F.sum(r).alias(r) for r in RULES],
        (F.sum("n") - F.count(F.lit(1))).alias("repeated"), F.sum("late").alias("late"),
        F.sum("ok").alias("qualifying"))
    return out.select("series_id", *[F.col(c).cast("long") for c in
                                     ["n_rows"] + RULES + ["repeated", "late", "qualifying"]])


def completeness_by_age(classified: DataFrame, series: DataFrame, max_age: int) -> DataFrame:
    """Per series and age in hours, how many of all its qualifying operations were loaded that long after their hour ended."""
    loaded = (classified.filter(~F.greatest(*[F.col(r) for r in RULES])).join(series.select("series_id"), "series_id", "left_semi")
              .groupBy("series_id", "ts", "oper_id").agg(F.min("loaded_at").alias("loaded_at")))
    since_end = F.unix_micros("loaded_at") - F.unix_micros(F.date_trunc("hour", "ts")) - F.lit(3_600_000_000)
    age = F.greatest(F.floor(since_end / 3.6e9) + 1, F.lit(0))
    counts = loaded.groupBy("series_id", F.least(age, F.lit(max_age + 1)).alias("age")).agg(F.count("*").alias("n"))
    known = F.array(*[F.coalesce(F.sum(F.when(F.col("age") <= i, F.col("n"))), F.lit(0)) for i in range(max_age + 1)])
    return (counts.groupBy("series_id").agg(F.sum("n").alias("total"), known.alias("by_age"))
            .select("series_id", "total", F.posexplode("by_age").alias("age", "known"))
            .select("series_id", "age", "known", "total", (F.col("known") / F.col("total")).alias("share")))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with the names of the rules they fail."""
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return (classified.withColumn("reasons", reasons).filter(F.size("reasons") > 0)
            .select("series_id", "ts", "oper_id", "contract_id", "code", "loaded_at", "reasons"))


def store_coverage(store: DataFrame) -> DataFrame:
    """Span, gaps, missing facts and repeated or conflicting hours per stored series."""
    per_hour = store.groupBy("series_id", "date_start").agg(
        F.count(F.lit(1)).alias("rows"), F.count("fact").alias("facts"),
        F.count_distinct("fact").alias("distinct_facts"))
    last_fact = F.max(F.when(F.col("facts") > 0, F.col("date_start"))).over(Window.partitionBy("series_id"))
    per_hour = per_hour.withColumn("_lf", last_fact)
    agg = per_hour.groupBy("series_id").agg(
        F.min("date_start").alias("first_hour"), F.max("date_start").alias("last_hour"),
        F.max("_lf").alias("last_fact_hour"), F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_hours"),
        F.count_if((F.col("facts") == 0) & (F.col("date_start") <= F.col("_lf"))).alias("null_fact_hours"),
        F.count_if(F.col("rows") > 1).alias("repeated_hours"),
        F.count_if(F.col("distinct_facts") >= 2).alias("conflicting_hours"))
    hours_in_span = F.floor((F.unix_micros("last_hour") - F.unix_micros("first_hour")) / 3_600_000_000) + 1
    return agg.select("series_id", "first_hour", "last_hour", "last_fact_hour",
                      F.col("n_rows").cast("long"), F.col("n_hours").cast("long"),
                      (hours_in_span - F.col("n_hours")).cast("long").alias("missing_hours"),
                      F.col("null_fact_hours").cast("long"), F.col("repeated_hours").cast("long"),
                      F.col("conflicting_hours").cast("long"))
