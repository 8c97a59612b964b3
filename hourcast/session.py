"""Session settings and the shared work folder.

All timestamps in the data are naive wall-clock values.  Spark's session time
zone is pinned to UTC so that no implicit shift ever happens between reading,
hour truncation and writing.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Bumped whenever the meaning of saved tables or artifacts changes, so that
# older derived data in a shared work folder is never read back.
LAYOUT_VERSION = 5

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; enable AQE (re-plans joins and skew at runtime).

    Tasks already use every core, so NumPy gets one thread in each unless the environment says otherwise;
    Spark itself sees to that on a cluster, but not in local mode.
    """
    if "OMP_NUM_THREADS" not in os.environ:
        spark.sparkContext.environment.setdefault("OMP_NUM_THREADS", "1")
    for key, value in UTC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    if spark.conf.get("spark.sql.adaptive.enabled", "true") != "true":
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for versioned tables, artifacts and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder (tests, laptops); on a
    cluster the setting is required, because executors must share the folder.
    """
    conf = spark.sparkContext.getConf()
    path = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="hourcast-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


class Branch(str):
    """A data folder whose written tables are kept apart under a name.

    Any job takes it in place of the folder's path: it reads the delivered tables, but
    keeps stores, trials and models of its own and sees only those.
    """

    def __new__(cls, data_dir: str, name: str) -> Branch:
        found = super().__new__(cls, data_dir)
        found.name = name
        return found


def dataset_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder under the work folder for everything derived from the tables in ``data_dir``.

    Stores, artifacts and stream checkpoints of different data sets never mix.
    """
    import hashlib

    name = os.path.basename(data_dir.rstrip("/")) or "data"
    slug = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    branch = f"/branches/{data_dir.name}" if isinstance(data_dir, Branch) else ""
    return f"{work_dir(spark)}/hourcast-v{LAYOUT_VERSION}/{slug}-{digest}{branch}"
