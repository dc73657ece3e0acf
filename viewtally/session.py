"""Where jobs keep their own files: under the session's checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach
(HDFS, object storage). Jobs that persist tables between runs, cut lineage or
stage exports place them there, each run in a fresh sub-folder, so nothing
lands on a machine-local disk that a lost executor would take with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/viewtally/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Set the checkpoint folder to ``fallback`` only if the session has none."""
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        spark.sparkContext.setCheckpointDir(fallback)


def write_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame into a new folder under the checkpoint folder and read it
    back: computed once, cut from its lineage, and safe from lost executors."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
