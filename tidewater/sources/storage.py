"""Shared storage folders for job outputs, quarantines and stream checkpoints.

Jobs that write (quarantines, published tables, stream sinks) place their folders under the
shared folder the cluster names in ``spark.checkpoint.dir``. Only when that setting is absent,
as in local runs and tests, is a private folder created and registered as the checkpoint
directory, so that ``DataFrame.checkpoint()`` and these jobs agree on one place.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set up locally when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder for one run of one job."""
    return f"{shared_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "table") -> DataFrame:
    """Write the table to a fresh folder and read it back, so that it is computed only once."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
