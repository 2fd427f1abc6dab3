"""Where jobs write: the shared folder the cluster names for checkpoints.

Jobs that store tables, JSON documents or streaming checkpoints write below
the session's checkpoint directory (``spark.checkpoint.dir``, or the one set
with ``SparkContext.setCheckpointDir``), which on a cluster is a shared,
fault-tolerant file system. Each call takes a fresh sub-folder, so reruns and
concurrent jobs never clobber each other and nothing is ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory.

    When the session names none and runs in local mode (a test or a laptop), a
    new temporary folder is set as the checkpoint directory. A cluster session
    without one is an error: a machine-local folder would not survive the loss
    of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradewise-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint directory for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
