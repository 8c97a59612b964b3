"""Versioned Parquet tables, keyed updates and artifacts.

Parquet has no row-level update and a path must not be overwritten while the
plan writing it still reads it.  So a write puts its rows into a new folder, and a
small manifest names the folders that make up the table from then on.  Manifests are numbered; a
new one appears in one step, and only if its number is free.  A write that stops
midway is never seen, and of two writers that
finish together one has to start again from what the other wrote.  A table split by month writes only the months that an
update touches; its manifest takes the others from the one before.  Artifacts (profiles, Box-Cox parameters, models) are Parquet tables
partitioned by ``version``; saving a version again overwrites only that
partition (dynamic partition overwrite).
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast import session
from hourcast.sources import tables


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


#: Groups of series that are written apart within a month.
SERIES_BUCKETS = 64
#: How often an update starts again because another writer was faster.
ATTEMPTS = 10
#: Folders of tables that this process has written; only these may be removed.
_written: set[str] = set()


class ConcurrentWrite(RuntimeError):
    """Another job wrote the table since this one read it; run the job again."""


class VersionedTable:
    """A table stored under ``root``, with a numbered manifest for each version.

    ``base`` is the path read while no version has been written yet (the
    table as delivered by its source system).
    """

    def __init__(self, spark: SparkSession, root: str, schema_name: str, base: str | None = None,
                 partition_by: list[str] | None = None):
        self.spark, self.root, self.schema_name = spark, root.rstrip("/"), schema_name
        self.base, self.partition_by, self.seen = base, partition_by or [], None

    def versions(self) -> list[int]:
        """Numbers of the versions that have a manifest."""
        p, fs = _fs(self.spark, f"{self.root}/manifests")
        names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(int(name[:-5]) for name in names if name.endswith(".json"))

    def manifest(self, version: int) -> dict[str, str]:
        """Folder of each month in a version; a table that isn't split has one folder, under an empty name."""
        if not version:
            return {}
        p, fs = _fs(self.spark, self._manifest_path(version))
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:08d}.json"

    def _latest(self) -> int:
        return (self.versions() or [0])[-1]

    def _publish(self, version: int, folders: dict[str, str]) -> bool:
        """Put a complete manifest in place in one step; False if another writer has taken the number."""
        context = self.spark.sparkContext
        jvm = context._jvm
        draft, fs = _fs(self.spark, f"{self.root}/drafts/{uuid.uuid4().hex}")
        target = jvm.org.apache.hadoop.fs.Path(self._manifest_path(version))
        fs.mkdirs(target.getParent())
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(folders).encode()))
        stream.close()
        kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = context._gateway.new_array(kind, 1)
        options[0] = kind.NONE
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration()).rename(draft, target, options)
        except Py4JJavaError as error:
            if not fs.exists(target):
                raise error
            fs.delete(draft, False)
            return False
        return True

    def current_paths(self, months: list[str] | None = None) -> list[str]:
        """Folders that make up the table now; ``months`` (``yyyy-MM``) keeps those of some months."""
        latest = self._latest()
        if not latest:
            return [self.base] if self.base else []
        return [path for month, path in self.manifest(latest).items() if months is None or month in months]

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The table now, or only some of its months once it has been written by month."""
        self.seen = self._latest()
        if not self.seen and self.base is None:
            raise FileNotFoundError(self.root)
        folders = self.manifest(self.seen) if self.seen else {"": self.base}
        paths = [path for month, path in folders.items() if not self.seen or months is None or month in months]
        schema = tables.SCHEMAS[self.schema_name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def update(self, updates: DataFrame, key: list[str], set_cols: list[str], insert: bool = False) -> int:
        """``keyed_update`` as the next version, reading and writing only the months of ``updates``.

        If another writer changes the same months meanwhile, the update is applied
        again to what it wrote, so the changes of both stay.
        """
        months = [r[0] for r in updates.select(self._month()).distinct().collect()] if self.partition_by else None
        for attempt in range(ATTEMPTS):
            try:
                return self.write(keyed_update(self.read(months), updates, key, set_cols, insert))
            except ConcurrentWrite:
                if attempt == ATTEMPTS - 1:
                    raise
        raise AssertionError("unreachable")

    def _month(self):
        return F.date_format(F.col(self.partition_by[0]), "yyyy-MM")

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number.

        In a table split by month, months without rows in ``df`` stay as they are.  Fails if another job has changed any of
        the written months since this object last read the table, as its changes would be lost.
        """
        seen, folder = self.seen, f"{self.root}/data/{uuid.uuid4().hex}"
        w = df.select(*[f.name for f in tables.SCHEMAS[self.schema_name].fields])
        if self.partition_by:
            w = w.withColumn("_part", self._month())
            # a month of all series is spread over several tasks, each series in one of them
            spread = F.pmod(F.xxhash64(w.columns[0]), F.lit(SERIES_BUCKETS))
            w.repartition("_part", spread).write.mode("errorifexists").partitionBy("_part").parquet(folder)
            p, fs = _fs(self.spark, f"{folder}/_part=*")
            new = {st.getPath().getName()[len("_part="):]: st.getPath().toString() for st in fs.globStatus(p)}
        else:
            w.write.mode("errorifexists").parquet(folder)
            new = {"": folder}
        before = None if seen is None else self.manifest(seen)
        while True:
            latest = self._latest()
            now = self.manifest(latest)
            if before is not None and any(now.get(month) != before.get(month) for month in new):
                _remove(self.spark, folder)
                raise ConcurrentWrite(self.root)
            if self._publish(latest + 1, now | new):
                _written.update(new.values())
                self.seen = latest + 1
                return latest + 1

    def remove_outdated(self, keep: int = 2) -> int:
        """Remove the folders that none of the last ``keep`` versions uses, and return how many.

        Only folders written by this process are removed; readers of older versions must have finished.
        """
        used = {path for version in self.versions()[-keep:] for path in self.manifest(version).values()}
        outdated = {path for path in _written if f"{self.root}/data/" in path} - used
        for path in outdated:
            _remove(self.spark, path)
        _written.difference_update(outdated)
        return len(outdated)


def _remove(spark: SparkSession, folder: str) -> None:
    p, fs = _fs(spark, folder)
    fs.delete(p, True)


def store_table(spark: SparkSession, work: str, data_dir: str) -> VersionedTable:
    """The series store: versions under the work folder, the delivered table as base."""
    return VersionedTable(spark, f"{work}/series_store", "series_store",
                          base=tables.table_path(data_dir, "series_store"), partition_by=["date_start"])


def trials_table(spark: SparkSession, work: str, data_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{work}/{name}", name, base=tables.table_path(data_dir, name))


def input_table(spark: SparkSession, data_dir: str, name: str, current: bool) -> DataFrame:
    """A table as delivered, or with ``current`` as the jobs have updated it since."""
    if not current:
        return tables.read(spark, data_dir, name)
    work = session.dataset_dir(spark, data_dir)
    table = store_table(spark, work, data_dir) if name == "series_store" else trials_table(spark, work, data_dir, name)
    return table.read()


def keyed_update(target: DataFrame, updates: DataFrame, key: list[str], set_cols: list[str],
                 insert: bool = False) -> DataFrame:
    """``target`` with ``set_cols`` replaced where its key matches an update row.

    Every matching target row changes (repeated rows too); other columns are
    kept.  With ``insert=True`` update rows without a target row are appended
    with the remaining columns NULL.  ``updates`` must be unique on ``key``.
    """
    u = updates.select(*key, *[F.col(c).alias(f"_new_{c}") for c in set_cols],
                       F.lit(True).alias("_matched"))
    joined = target.join(u, key, "left")
    cols = []
    for c in target.columns:
        if c in set_cols:
            cols.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    out = joined.select(*cols)
    if insert:
        new = updates.join(target.select(*key).distinct(), key, "left_anti")
        fill = [F.col(c) if c in key or c in set_cols else F.lit(None).cast(target.schema[c].dataType).alias(c)
                for c in target.columns]
        out = out.unionByName(new.select(*fill))
    return out


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def finished_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders directly under ``root`` that were written completely, in order."""
    p, fs = _fs(spark, f"{root}/*/_SUCCESS")
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(p) or [])


def save_artifact(df: DataFrame, path: str, version_col: str = "version", key: tuple[str, ...] = ("series_id",)) -> None:
    """Write ``df`` partitioned by ``version``; rows saved earlier under other keys of a version stay.

    Saving some series therefore never removes what is saved for the others.  With an
    empty ``key`` the rows are the whole version and replace all of it.
    """
    spark = df.sparkSession
    if exists(spark, path):
        df = df.checkpoint()
        saved = spark.read.schema(df.schema).parquet(path)  # nothing to infer it from if only empty results were saved
        kept = (saved.join(F.broadcast(df.select(version_col).distinct()), version_col, "left_semi")
                .join(df.select(version_col, *key).distinct(), [version_col, *key], "left_anti"))
        df = df.unionByName(kept.select(df.columns)).checkpoint()  # the files read are replaced below
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(version_col).parquet(path))
    df.sparkSession.catalog.refreshByPath(path)  # drop cached listings of replaced files


def load_artifact(spark: SparkSession, path: str, version, version_col: str = "version") -> DataFrame:
    """Rows of one saved version (partition pruning reads only that folder)."""
    df = spark.read.parquet(path)
    # partition values are compared as text, whatever type discovery inferred
    return df.filter(F.col(version_col).cast("string") == F.lit(str(version)))
