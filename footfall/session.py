"""Session settings the jobs rely on, and the shared folder they write work tables to.

All dates and hours are UTC. Spark renders timestamps in the session time zone,
so every job pins ``spark.sql.session.timeZone`` to UTC before building plans
(plans are lazy, so the setting stays in place afterwards).

Work tables (staged merges, progress logs, result collections of the packaged
jobs) live under the folder the cluster names in ``spark.checkpoint.dir``; it
must be a shared file system path such as HDFS or an object store, never a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Parquet min/max statistics on timestamps let time-range filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows go to Python workers a few megabytes at a time, however long their texts are.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    # Session windows merge per map partition before the shuffle (skew guard).
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes (UTC time zone, parquet timestamps, AQE)."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the session setting, then the SparkContext's checkpoint directory.
    When neither is set, the session's warehouse folder (shared storage in a
    cluster deployment) gets a ``_footfall_work`` folder, which is then set as
    the checkpoint directory, so DataFrame checkpoints land there too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_footfall_work"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/footfall/{label}-{uuid.uuid4().hex[:12]}"
