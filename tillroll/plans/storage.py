"""Where intermediate and output tables live.

Lineage is cut with ``DataFrame.checkpoint()`` or by writing a table, always
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local-mode session without that setting (tests, a laptop) gets a private
temporary folder; a cluster session without it is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    Used for intermediates that several branches of one plan read: each
    branch then scans the written table (pruned to its columns) instead of
    recomputing the shared work.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.partitionBy(*(partition_by or [])).parquet(folder)
    return read_written(df, folder)


def read_written(df: DataFrame, folder: str) -> DataFrame:
    """Read a folder that ``df`` was written to; an empty table may have left no file there."""
    return df.sparkSession.read.schema(df.schema).parquet(folder)
