"""Session settings and shared working folders.

All date texts and day partitions are UTC, so every job pins the session time
zone to UTC. Jobs that materialise intermediate results or write tables use a
fresh folder under the cluster's shared ``spark.checkpoint.dir``; only a local
session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "bucketeer",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """A session with UTC time, adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC; date texts and day buckets depend on it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing and the session is local (tests, laptops), a
    private folder is created and registered; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="bucketeer-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


_LOCAL_ROOTS: dict[str, str] = {}


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "work", f"{name}-{uuid.uuid4().hex[:12]}")


def ship_package(spark: SparkSession) -> None:
    """Let executors run this package's functions without having it installed.

    Functions of the package are then serialised whole into each Python task
    instead of by import path, so nothing is written to any folder.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
