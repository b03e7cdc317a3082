"""Where jobs write intermediate and published tables.

On a cluster the shared folder named by `spark.checkpoint.dir` holds every table a job writes to
cut lineage or to publish. A local session without that setting (tests, a laptop) gets a fresh
scratch folder of its own; a cluster session without it is refused, because a machine-local folder
would not be visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up for local sessions when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="leakwise-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of job `name`."""
    return f"{checkpoint_root(spark)}/leakwise/{name}-{uuid.uuid4().hex[:12]}"
