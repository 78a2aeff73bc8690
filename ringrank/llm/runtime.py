"""Utilities for limiting the disk space and worker memory used by an operator's steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringrank.storage.scratch import ScratchFolder
from ringrank.workers import ship_package

# Limit the slice size because vectorized code allocates temporaries of about 20x its input.
_SLICE_BYTES = 2 << 20


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to remove the shuffle files of completed steps.

    Spark removes them only once their plan is garbage collected, and by default it forces a
    collection every 30 minutes. Until then, files from every step accumulate on the executors.
    """
    spark._jvm.System.gc()


class Workspace(ScratchFolder):
    """Scratch space for an operator whose steps each shuffle a large part of the corpus."""

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a step's result and clean up its upstream shuffle files."""
        # A plan survives the GC that runs right after its job, so run GC again here.
        cleanup_shuffle_files(df.sparkSession)
        materialized_df = super().keep(df)
        cleanup_shuffle_files(df.sparkSession)
        return materialized_df


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    bulk: str = "text",
) -> DataFrame:
    """Apply ``func`` to size-limited Arrow batches; it must return the columns of ``schema``.

    Args:
        bulk: The string, binary or array column used to measure size. Rows are never split.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, bulk):
            yield pa.record_batch(list(func(batch)), schema=arrow_schema)
        # The Python worker stays alive, and the executor's later tasks may need this memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterator[pa.RecordBatch], bulk: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of bounded size, measured by the ``bulk`` column."""
    for batch in batches:
        values = batch[bulk]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_func(values).fill_null(0).to_numpy()) // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
