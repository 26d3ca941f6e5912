"""Session helpers: a configured local session and a scratch area for jobs.

Jobs that write (staging appends, warehouse loads, snapshots, stream
checkpoints) put their output under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that must be a shared file system; only
a local-mode session that leaves it unset gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Temporary roots handed out to local-mode sessions, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


# Settings for large clusters (hundreds of executors, tens of terabytes):
# start from many shuffle partitions and let adaptive execution coalesce
# them to about the advisory size; split skewed join partitions; read files
# in splits that fit comfortably in task memory.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "tillwise", shuffle_partitions: int | None = None,
                  extra: dict | None = None, cluster: bool = False) -> SparkSession:
    """A session with the settings the jobs assume: UTC, ANSI on, AQE on.

    ``cluster=True`` adds :data:`CLUSTER_SETTINGS`.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a fresh temporary folder is created and registered; on a
    cluster an unset value is an error, because executors cannot share a
    machine-local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running warehouse jobs")
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="tillwise-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "rdd"))
    return _LOCAL_ROOTS[key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
