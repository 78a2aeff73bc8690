"""Base class for streaming jobs: reading input, deduplicating rows and committing batches."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ringrank.functions.calls import is_countable
from ringrank.operators.calls import resolve_calls
from ringrank.operators.narrowing import prune_sources_for_calls
from ringrank.sources.schemas import TABLES
from ringrank.sources.tables import Sources
from ringrank.storage.scratch import ScratchFolder

# Deduplication state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents jobs started from different threads from unsetting each other's config defaults.
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Reads one input as a stream and the others as tables, and writes results under ``store``.

    Every batch is committed under its batch id, and the checkpoint is stored next to the tables.
    On restart, Spark replays the unfinished batch and the tables skip loads already committed.

    Args:
        sources: The static tables and the rules.
        store: A directory on shared storage, dedicated to this job.
        forget_after: How long deduplication state is retained after a row arrives, such as
            ``"30 days"``. This bounds the state size. By default, state never expires.
    """

    role = "calls"

    def __init__(self, sources: Sources, store: str, forget_after: str | None = None):
        self.spark = sources.spark
        self.sources = sources
        self.store = str(store).rstrip("/")
        self._forget_after = forget_after

    def read_arrivals(self, input_path: str, files_per_batch: int) -> DataFrame:
        """Read the Parquet files in ``input_path`` as a stream with the declared schema."""
        reader = self.spark.readStream.schema(TABLES[self.role].schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            str(input_path)
        )

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.store}/_checkpoint")
            .foreachBatch(self._commit)
        )
        with _QUERY_START_LOCK, _temporary_conf_defaults(self.spark, _STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream. By default, filter to countable calls and deduplicate by id."""
        return self.first_arrivals(
            stream.filter(is_countable(self.sources.rules)), ["id"]
        )

    @abstractmethod
    def apply(self, load: str, batch: DataFrame, scratch: ScratchFolder) -> None:
        """Commit one materialized batch from ``prepare`` to the job's tables under id ``load``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def first_arrivals(self, stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Deduplicate a stream on ``key_cols``, within and across batches."""
        if self._forget_after is None:
            return stream.dropDuplicates(list(key_cols))
        # Watermark on processing time rather than event time, so late calls are never dropped.
        return (
            stream.withColumn("arrived_at", current_timestamp())
            .withWatermark("arrived_at", self._forget_after)
            .dropDuplicatesWithinWatermark(list(key_cols))
            .drop("arrived_at")
        )

    def resolve(self, calls: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
        """Build call facts for a batch, pruning the static tables to limit the data read."""
        return resolve_calls(prune_sources_for_calls(self.sources, calls), detail_cols)

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchFolder(self.spark) as scratch:
            self.apply(f"batch-{batch_id}", scratch.keep(batch), scratch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set missing config keys. A query started in the block keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
