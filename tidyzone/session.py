"""Where jobs keep files they write for themselves.

Intermediate tables, curated zones built on demand and streaming checkpoints must live on
storage that every executor (and a restarted driver) can reach.  The cluster names that
place in ``spark.checkpoint.dir``; we read it from the session.  Only a local session
without the setting (a laptop or a test) gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a fresh temporary folder, which is
    then also used for ``DataFrame.checkpoint``.  A cluster session without the setting
    raises, because a machine-local folder would be invisible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (HDFS, S3, ...)"
        )
    folder = tempfile.mkdtemp(prefix="tidyzone-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the checkpoint root, e.g. for one run's curated zone."""
    return f"{checkpoint_root(spark)}/tidyzone/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable (sets the local fallback if needed)."""
    checkpoint_root(spark)
