"""Shared scratch folders for intermediate results.

Intermediate tables, streaming checkpoints and lineage cuts go to the folder
the cluster names in ``spark.checkpoint.dir``, which every executor can read.
Only a local-mode session that names none (a test session, say) gets a local
folder created and registered; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a local one only when none is set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can read")
    local = tempfile.mkdtemp(prefix="scriptorium-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
