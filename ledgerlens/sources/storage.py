"""Durable outputs in the cluster's shared checkpoint folder.

Jobs that write tables (clean movements, compacted facts, report tables,
streaming state) put them under the folder named by ``spark.checkpoint.dir``,
which on a cluster is a shared file system every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir``.

    In local mode (tests, a laptop) an unset folder is replaced by a fresh
    temporary one, which is then also used for ``DataFrame.checkpoint``. On a
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a shared folder for written tables")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or delete folders."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/ledgerlens/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under a fresh shared folder and read it back.

    Used where one intermediate feeds several branches of a plan: the branches
    then read a columnar copy instead of recomputing it, and the lineage is
    cut, so a lost executor does not send work back to the raw facts.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"stage/{name}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
