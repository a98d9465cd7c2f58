"""Shared folders for intermediate tables, models and stream checkpoints.

Jobs write what they materialise under the cluster's checkpoint folder, the
``spark.checkpoint.dir`` setting, which on a cluster names shared storage that
every executor can reach. A local session without that setting gets a fresh
temporary folder; a cluster session without it is an error, because a folder on
one machine is not visible to the others.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a temporary one only in local mode."""
    folder = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CONF} is not set; name a shared folder (HDFS, object store) for intermediate tables"
        )
    folder = tempfile.mkdtemp(prefix="aerofare-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared folder."""
    folder = root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the workspace (not yet created)."""
    return f"{root(spark)}/aerofare/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once as Parquet under the workspace and read back.

    Cuts the lineage at a table every executor can read, so a lost executor costs
    a re-read and later jobs do not recompute what led here.
    """
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
