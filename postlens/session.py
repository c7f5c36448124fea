"""Spark session defaults and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private folder of its own, which keeps tests and laptop runs working
without ever using machine-local storage on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "postlens",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume (UTC, AQE on, no UI).

    ``driver_memory`` only takes effect when this call starts the JVM (local runs).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints this application writes.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session is local, a private folder is made and registered as the
    checkpoint directory; on a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(_CHECKPOINT_KEY, None) or spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="postlens-")
    spark.conf.set(_CHECKPOINT_KEY, local)
    sc.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used location under the work folder for one job's output."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def ship_library_code() -> None:
    """Make functions of this package travel to Python workers by value.

    Python-side operators (mapInPandas, applyInPandasWithState) then run even
    where the package is not installed on the executors.
    """
    import postlens
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(postlens)


def ensure_utc(spark: SparkSession) -> None:
    """Run the session in UTC: post times, calendar days and ISO texts are defined in UTC.

    JSON records may repeat a key; the last value counts, as in most parsers.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", "UTC") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
