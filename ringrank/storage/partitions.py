"""Partitioned output where each partition is versioned and can be rebuilt independently.

::

    <output>/call_month=2023-07/revision=2/part-*
    <output>/call_month=2023-07/revision=2/_FINISHED

Readers use each partition's latest committed revision. An interrupted rebuild therefore leaves
the previous revision visible and never affects other partitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ringrank.sources.literals import create_literal_df
from ringrank.sources.schemas import column_names
from ringrank.storage.files import Folder

Partition = tuple[str, ...]

_SUCCESS_MARKER = "_FINISHED"
_CLAIMS_DIR = "_claims"
_PARTITION_VALUE_PATTERN = re.compile(r"[\w.-]+")


class PartitionedOutput:
    """A dataset with a declared ``schema``, partitioned by the string columns ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._any_partition = "/".join(f"{name}=*" for name in partition_by)

    def finished(self) -> dict[Partition, str]:
        """Map each committed partition to the directory of its latest committed revision."""
        markers = self._folder.find(
            f"{self._any_partition}/revision=*/{_SUCCESS_MARKER}"
        )
        revision_dirs = sorted(
            (marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers),
            key=_parse_revision_number,
        )
        return {
            _parse_partition_values(revision_dir)[:-1]: self._folder / revision_dir
            for revision_dir in revision_dirs
        }

    def note_of(self, partition: Partition) -> str | None:
        """Return the note from a partition's latest commit, or None if it has no commits."""
        markers = self._folder.find(
            f"{self._name(partition)}/revision=*/{_SUCCESS_MARKER}"
        )
        revision_dirs = [
            marker.removesuffix(f"/{_SUCCESS_MARKER}") for marker in markers
        ]
        return (
            self._folder.read(
                f"{max(revision_dirs, key=_parse_revision_number)}/{_SUCCESS_MARKER}"
            )
            if revision_dirs
            else None
        )

    def write_partition(
        self, partition: Partition, df: DataFrame, note: str = ""
    ) -> str:
        """Write ``df`` as a new revision of one partition and return the revision's directory.

        Sort order is preserved across the output files.
        """
        partition_dir = self._name(partition)
        revision_dir = f"{partition_dir}/revision={self._next_number(partition_dir)}"
        output_df = df.select(*column_names(self._schema))
        output_df.write.format(self._format).save(self._folder / revision_dir)
        self._folder.publish(f"{revision_dir}/{_SUCCESS_MARKER}", note)
        return self._folder / revision_dir

    def write(self, df: DataFrame, covering: Iterable[Partition] = ()) -> None:
        """Replace all partitions present in ``df`` in a single job, without a shuffle.

        Each task writes one file per output partition in its data. Rebalance ``df`` first if that
        would produce too many files.

        Args:
            covering: Partitions to commit as empty if they have no rows in ``df``.
        """
        revision = self._next_number(self._any_partition)
        covered_dirs = [
            f"{self._name(partition)}/revision={revision}" for partition in covering
        ]
        # A killed job leaves task files that the next job's commit moves into place. Reserve the
        # revision number first so those files land in a revision that never gets a success marker.
        self._folder.create(f"{_CLAIMS_DIR}/revision={revision}")
        output_df = df.select(*column_names(self._schema), *self._partition_by)
        output_df.withColumn("revision", lit(revision)).write.save(
            self._folder.path, self._format, "append", [*self._partition_by, "revision"]
        )
        written_dirs = self._folder.find(f"{self._any_partition}/revision={revision}")
        for revision_dir in {*written_dirs, *covered_dirs}:
            self._folder.create(f"{revision_dir}/{_SUCCESS_MARKER}")

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read committed data for ``partitions`` (default: all), including partition columns."""
        committed = self.finished()
        selected = (
            committed.keys()
            if partitions is None
            else committed.keys() & set(partitions)
        )
        schema = ", ".join(
            [self._schema, *(f"{name} string" for name in self._partition_by)]
        )
        if not selected:
            return create_literal_df(self._spark, [], schema)
        paths = [committed[partition] for partition in sorted(selected)]
        reader = self._spark.read.options(basePath=self._folder.path, mode="FAILFAST")
        return reader.load(paths, self._format, schema).drop("revision")

    def _name(self, partition: Partition) -> str:
        if not all(map(_PARTITION_VALUE_PATTERN.fullmatch, partition)):
            raise ValueError(
                f"partition {partition} may hold only letters, digits, _, . and -"
            )
        pairs = zip(self._partition_by, partition, strict=True)
        return "/".join(f"{name}={value}" for name, value in pairs)

    def _next_number(self, pattern: str) -> int:
        used_revisions = (
            self._folder.find(f"{prefix}/revision=*")
            for prefix in (pattern, _CLAIMS_DIR)
        )
        return 1 + max(
            map(_parse_revision_number, chain.from_iterable(used_revisions)), default=0
        )


def _parse_partition_values(path: str) -> Partition:
    return tuple(component.split("=", 1)[1] for component in path.split("/"))


def _parse_revision_number(revision: str) -> int:
    return int(revision.rsplit("=", 1)[1])
