"""Session settings and shared-folder helpers.

Every job in this library runs on a plain ``SparkSession``.  ``get_session``
builds one with the settings the library relies on (UTC session time zone,
adaptive query execution with skew handling, Arrow for pandas exchange, the
RocksDB state store for stateful streams).  On a cluster, pass your own
session; the helpers below only fill in settings that are unset.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the library's results depend on (time zone) or its plans are tuned for.
LIBRARY_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
}


def get_session(master: str | None = None, app_name: str = "sensorflow",
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a session configured for this library.

    ``master`` and ``shuffle_partitions`` are only applied when given, so a
    cluster submission keeps the values of its own launcher.
    """
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**LIBRARY_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library settings that can change on a live session."""
    for key, value in LIBRARY_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of an existing session stay as they are
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint
    directory).  Raises when none is configured: a machine-local temporary
    folder is not visible to every executor and would lose data when one is
    lost.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = jdir.get() if jdir.isDefined() else None
    if not path:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir to a location "
            "every executor can reach (for example an object-store or HDFS path)."
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's ``spark.checkpoint.dir``; set ``default`` only where unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = default
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
