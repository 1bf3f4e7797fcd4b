"""Session-level helpers: the shared work folder and checkpointing."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimlake.sources.lake import COMPACT, Lake


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their scratch tables and streaming progress below it, so every
    executor sees them.  Without that setting the session's checkpoint folder
    serves, which on a local master is created if there is none; on a cluster
    one of the two is required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimlake-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_lake(spark: SparkSession, label: str) -> Lake:
    """A fresh lake below the work folder, private to one run."""
    return Lake(spark, f"{work_root(spark)}/claimlake/{label}-{uuid.uuid4().hex[:12]}")


def kept_lake(spark: SparkSession, label: str, inputs: list[str]) -> Lake:
    """A lake that later runs over the same input files find again; changed files lead to a new one."""
    base = Lake(spark, f"{work_root(spark)}/claimlake")
    return Lake(spark, f"{base.root}/{label}-{base.files_version(inputs)}")


def stored_step(df: DataFrame) -> DataFrame:
    """Stores ``df`` below the work folder and reads it back; for wide rows, of which a checkpoint takes several times the room."""
    folder = f"{work_root(df.sparkSession)}/claimlake/steps/{uuid.uuid4().hex}"
    df.write.options(**COMPACT).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder; survives executor loss."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
