"""Shared working folders for jobs that write side outputs, stores or stream progress.

On a cluster these must live on shared storage. They are placed under the session's
``spark.checkpoint.dir``, which the cluster names; only a local-mode session without that
setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, also made the context's checkpoint
    directory so ``DataFrame.checkpoint`` can use it.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). When
    neither is set and Spark runs in local mode, a new temporary folder is made and set as
    the checkpoint directory; on a cluster an unset value is an error.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tallyworks-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/tallyworks/{purpose}-{uuid.uuid4().hex}"


def stage(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage of a costly input (parsed CSV text): later reports scan the written
    table with column pruning instead of re-parsing, and lost executors recompute nothing
    before it.
    """
    path = f"{work_dir(spark, purpose)}/staged"
    df.write.parquet(path)
    return spark.read.parquet(path)
