"""Where jobs keep their intermediate tables, stream outputs and checkpoints.

A cluster names its shared, fault-tolerant folder in ``spark.checkpoint.dir``; every job reads
that setting from the session. Only when it is unset on a local master (a test or a laptop run)
does the library choose a fresh temporary folder itself and record it as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; set for local runs where it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="reviewlake-")
    sc.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: the RDD checkpoint folder follows the setting."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/reviewlake/{job}/{uuid.uuid4().hex}"
