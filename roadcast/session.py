"""Spark session settings and the shared working folder.

Jobs that write (sinks, stream checkpoints, lineage cuts) put their output in
a fresh folder below the cluster's shared checkpoint directory, read from the
session (``spark.checkpoint.dir`` or the SparkContext checkpoint directory).
Only a local-mode session without one gets a private folder of its own, so
tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every roadcast job expects.  Times in the archives are epoch
# numbers, so the session zone only matters for displaying timestamps; UTC
# keeps those displays stable across machines.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# For streams whose window state outgrows the JVM heap (long watermark
# delays, national networks): keep state off-heap in RocksDB and checkpoint
# only the changes.  Pass as ``extra_conf`` or on spark-submit.  Small states
# run faster in the default in-memory store.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "roadcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings roadcast jobs expect."""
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


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job output: the session's checkpoint directory.

    On a cluster this must be a shared file system path named in
    ``spark.checkpoint.dir``.  A local-mode session without one gets a new
    private folder, which is then registered as its checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; roadcast jobs keep "
            "their output and stream checkpoints there")
    folder = tempfile.mkdtemp(prefix="roadcast-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder below :func:`work_dir` for one run."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
