"""Spark session settings the warehouse jobs rely on, and shared folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every warehouse session should carry.  UTC keeps date_key and
# event dates stable; AQE re-plans joins and aggregates with runtime sizes,
# splits skewed join partitions and coalesces small shuffle partitions.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_DIR_CONF = "spark.starmart.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "starmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse settings.

    On a cluster, ``master`` stays None so spark-submit decides; locally pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in WAREHOUSE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """Shared folder that holds the warehouse's written tables.

    ``spark.starmart.warehouse.dir`` wins; otherwise Spark's own
    ``spark.sql.warehouse.dir``, which on a cluster names shared storage.
    """
    root = spark.conf.get(WAREHOUSE_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; set one under the warehouse only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        sc.setCheckpointDir(os.path.join(warehouse_root(spark), "_checkpoints"))
        current = sc.getCheckpointDir()
    if current.startswith("file:"):
        current = current[len("file:"):]
    return current


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the warehouse for one run of a job."""
    return os.path.join(warehouse_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
