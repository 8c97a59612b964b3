"""Explicit schemas and a reader for every input table.

Files are read with a declared schema (no inference); naive timestamps are read
as ``TimestampType`` under the UTC session zone, i.e. unchanged wall clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hourcast import session

S, L, I, D, TS, DT = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                      T.TimestampType(), T.DateType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRIAL_FIELDS = (
    ("model_name", S), ("techn_proc", S),
    ("date_start_train", TS), ("date_end_train", TS), ("date_start_test", TS), ("date_end_test", TS),
    ("depth", I), ("iter", I),
    ("rmse_train", D), ("mae_train", D), ("mape_train", D), ("r2_train", D),
    ("rmse_test", D), ("mae_test", D), ("mape_test", D), ("r2_test", D),
    ("time", I),
)

SCHEMAS: dict[str, T.StructType] = {
    "operations": _schema(("series_id", S), ("ts", TS), ("oper_id", S), ("contract_id", L),
                          ("code", S), ("loaded_at", TS)),
    "contracts": _schema(("contract_id", L), ("product_id", L), ("status", I), ("opened", DT)),
    "products": _schema(("product_id", L), ("kind", I), ("name", S)),
    "excluded_codes": _schema(("code", S), ("note", S)),
    "metric_samples": _schema(("item_id", L), ("epoch_s", L), ("value", L)),
    "metric_arrivals": _schema(("item_id", L), ("epoch_s", L), ("value", L), ("loaded_at", TS)),
    "incidents": _schema(("ticket", S), ("service", S), ("started", TS), ("ended", TS),
                         ("updated", TS), ("summary", S)),
    "service_map": _schema(("service", S), ("series_id", S)),
    "series_config": _schema(("series_id", S), ("title", S), ("source", S), ("mode", S),
                             ("offset_hours", I), ("item_id", L)),
    "nonwork_days": _schema(("day", DT), ("kind", S)),
    "nonwork_days_past": _schema(("day", DT), ("kind", S)),
    "series_store": _schema(("series_id", S), ("date_start", TS), ("fact", D), ("predict", D)),
    "series_archive": _schema(("series_id", S), ("date_start", TS), ("fact", D), ("exported", DT)),
    "tuning_trials": _schema(*TRIAL_FIELDS),
    "best_trials": _schema(*TRIAL_FIELDS),
    # written by jobs only
    "history_differences": _schema(("series_id", S), ("date_start", TS), ("fact", D), ("archived", D)),
    "profile_sketches": _schema(("series_id", S), ("lot", DT), ("weekend", I), ("month", I), ("hour", I),
                                ("fact_count", L), ("fact_sum", D), ("sketch", T.BinaryType())),
    "profile_versions": _schema(("series_id", S), ("version", DT), ("weekend", I), ("month", I), ("hour", I), ("fact_count", L), ("fact_mean", D),
                                ("fact_median", D), ("fact_q25", D), ("fact_q75", D), ("fact_q2", D), ("fact_q98", D), ("fact_q1", D), ("fact_q99", D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    session.prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table stored at an explicit path (e.g. a later version) with ``name``'s schema."""
    session.prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(path)
