"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hourcast.session import work_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    return f"{work_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def arrow_batches(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs started within get their rows in Python in batches of about ``size`` bytes; a batch may hold one longer row."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Later steps then read files instead of computing the rows again, also after
    an executor is lost, and read only the columns they need.  ``path`` is a new
    folder by default.
    """
    spark = df.sparkSession
    path = path or new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run got from ``new_folder`` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
