"""Checkpoint intermediate DataFrames to the shared directory set by ``spark.checkpoint.dir``.

A result reused by several branches of a plan is written once as Parquet. Unlike a cache, it
survives executor loss, allows column pruning in each branch, and gives the planner accurate size
statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set outside local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


class ManagedFolder:
    """A new, uniquely named directory under ``parent``. Only managed directories are deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/ringrank-{uuid.uuid4().hex}"
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._own_folder = self._new_path(self.path)
        self._fs = self._own_folder.getFileSystem(spark._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._own_folder)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._own_folder, True)


class ScratchFolder(ManagedFolder):
    """A temporary directory under ``parent``, which defaults to the shared checkpoint directory.

    It is deleted at the end of its ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        super().__init__(spark, parent or get_shared_root(spark))
        self._spark = spark
        self._own_tables: list[str] = []
        self._fs.deleteOnExit(self._own_folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``df`` to Parquet and read it back, truncating its lineage."""
        checkpoint_path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(checkpoint_path)
        self._own_tables.append(checkpoint_path)
        return self._spark.read.schema(df.schema).parquet(checkpoint_path)

    def supersede(self, df: DataFrame) -> DataFrame:
        """Checkpoint an iteration's result, then delete this directory's earlier checkpoints."""
        checkpointed_df = self.keep(df)
        while len(self._own_tables) > 1:
            self._fs.delete(self._new_path(self._own_tables.pop(0)), True)
        return checkpointed_df

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._fs.cancelDeleteOnExit(self._own_folder)
        self.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to a temporary table that is retained until the application exits."""
    return ScratchFolder(df.sparkSession).keep(df)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a temporary directory if the caller needs no persistent output."""
    return (
        str(output_dir).rstrip("/")
        if output_dir is not None
        else ScratchFolder(spark).path
    )
