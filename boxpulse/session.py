"""Spark session settings and the shared folder jobs write state into."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: zone-less timestamps read as written, adaptive
# execution for runtime join choice, partition coalescing and skew splitting.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "boxpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (adaptive execution coalesces small ones); locally pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if key.startswith("spark.sql.") and not key.startswith("spark.sql.warehouse"):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Snapshots, stream checkpoints and materialised intermediates live here so
    that every executor sees them and a lost executor loses nothing.  When the
    setting is unset on a local master (tests, notebooks) a fresh local folder
    is created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="boxpulse-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_path(spark, 'kpi', 'snapshot')``."""
    return "/".join([checkpoint_root(spark), "boxpulse", *[p.strip("/") for p in parts]])


def path_key(path: str) -> str:
    """A folder-name-safe key for an input location, so runs over different inputs keep apart."""
    location = os.path.normpath(path)
    name = "".join(c if c.isalnum() else "_" for c in os.path.basename(location))
    return f"{name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
