"""Spark session defaults and the shared work folder.

Jobs that persist intermediate results (landing areas, merged tables, stream
checkpoints) write below the folder named by ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; it is read from the session
and never replaced.  Only a local session without the setting gets a fresh
folder of its own, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import lastmile

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (per-key records, per-driver aggregates) grows with the
    # keys seen; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "lastmile", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables and stream checkpoints.

    Returns ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a new private folder (and the RDD checkpoint dir is
    pointed there too); any other session must set it explicitly.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current.rstrip("/")
    context = spark.sparkContext
    if context.applicationId in _LOCAL_DIRS:
        return _LOCAL_DIRS[context.applicationId]
    if not (context.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage "
            "reachable from every executor")
    folder = tempfile.mkdtemp(prefix="lastmile-")
    context.setCheckpointDir(os.path.join(folder, "rdd"))
    try:
        spark.conf.set(CHECKPOINT_CONF, folder)
    except Exception:               # some sessions refuse core settings at run time
        pass
    _LOCAL_DIRS[context.applicationId] = folder
    return folder


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared folder, unique to one job run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def send_package_code() -> None:
    """Send the package code that a task calls along with the task itself.

    Functions of this package are then pickled by value, so executors need only
    the libraries they use and no installed copy of the package.
    """
    cloudpickle.register_pickle_by_value(lastmile)


def session_param(spark: SparkSession, key: str, default: str | None = None) -> str | None:
    """Read a ``lastmile.*`` job parameter from the session configuration."""
    return spark.conf.get(f"lastmile.{key}", default)
