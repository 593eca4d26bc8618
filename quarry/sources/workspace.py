"""Where jobs keep the tables they write.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir`` unless the caller
passes a root. That folder must be visible to every executor (HDFS, object storage, a shared mount);
a machine-local folder would lose data when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running quarry jobs")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder, for one job run."""
    return f"{checkpoint_root(spark)}/quarry/{purpose}-{uuid.uuid4().hex[:12]}"


def read_source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder, ``<source_dir>/<name>.parquet``, spread over the
    cluster's cores when it is too small to be split by the scan itself."""
    from quarry.operators.joins import ensure_parallelism

    return ensure_parallelism(spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet"))
