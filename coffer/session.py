"""Session helpers: recommended settings and the shared folder for outputs and state."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library's plans are tuned for. Adaptive execution coalesces shuffle
# partitions, splits skewed join partitions and picks broadcast joins from measured sizes.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (running sums per vault and per vault-hour) lives in RocksDB
    # off the JVM heap, so it can grow far beyond executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints, from the session's ``spark.checkpoint.dir``.

    If the setting is missing on a local session, a private folder is created and set
    as the checkpoint directory; on a cluster a missing setting is an error, since a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="coffer-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/coffer/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder in the shared one that a job over ``tables_dir`` writes to on every run, replacing its last outputs."""
    return f"{shared_dir(spark)}/coffer/jobs/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
