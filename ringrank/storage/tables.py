"""Log-structured Parquet tables that commit each named load atomically and exactly once.

::

    <table>/<segment>/part-*.parquet     rows from one load, or from several after compaction
    <table>/<segment>/_files.json        min/max key statistics for each data file
    <table>/_journal/<revision>.json     commit record, written last: load ID and active segments
    <table>/_loads/load=<load_id>        the revision at which an earlier load was committed

The cost of a load scales with its own size rather than the table's. It writes only its own rows,
sorted by key. Key lookups prune files by key range, skip Parquet pages within the remaining files,
and filter out most non-matching rows before any shuffle. When there are too many segments,
size-tiered compaction merges the newest with those of similar size, so each row is rewritten a
logarithmic number of times. Compacted segments are not deleted, and only active ones are listed.

A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from ringrank.functions.columns import named
from ringrank.operators.joins import (
    lookup_join,
    split_by_bloom_filter,
    should_use_bloom_filter,
)
from ringrank.operators.narrowing import (
    Range,
    merge_nearby_ranges,
    compute_key_ranges_and_count,
    build_range_filter,
)
from ringrank.operators.sizing import is_broadcastable
from ringrank.sources.literals import create_literal_df
from ringrank.sources.schemas import column_names, parse_column_types
from ringrank.storage.files import Folder
from ringrank.storage.journal import Journal

ACTION_COLUMN = "merge_action"
DELETED = "deleted"

DEFAULT_COMPACT_AFTER = 32


class _Segment(NamedTuple):
    """A directory of Parquet files sorted by key, and its row count."""

    folder: str
    rows: int


class _LoadLog(ABC):
    """Base class for segmented tables that use ``ordered_by`` as their sort and lookup key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        ordered_by: str | None = None,
        compact_after: int = DEFAULT_COMPACT_AFTER,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._journal = Journal(spark, self._folder / "_journal")
        self._schema = schema
        self._compact_after = compact_after
        self._ordered_by = ordered_by = ordered_by or column_names(schema)[0]
        is_bigint = parse_column_types(schema)[ordered_by] == "bigint"
        self._position = ordered_by if is_bigint else f"xxhash64({ordered_by})"
        # Physical sort column: bigint keys are used directly; other types are hashed into ``_at``.
        self._at = ordered_by if is_bigint else "_at"

    @property
    def revision(self) -> int:
        """The number of committed loads."""
        return len(self._journal)

    def has(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return self._revision_of(load_id) is not None

    @abstractmethod
    def _merged(self, segments: Sequence[_Segment], are_all: bool) -> DataFrame:
        """Return the compacted rows that replace the newest ``segments``."""

    def _apply(self, load_id: str, df: DataFrame) -> DataFrame:
        if not self.has(load_id):
            revision = self.revision
            last_commit = self._journal.read()
            if last_commit and not self._folder.exists(
                _load_marker_path(last_commit["load"])
            ):
                self._folder.publish(
                    _load_marker_path(last_commit["load"]), str(revision)
                )
            segments = self._compacted(self._parts())
            new_segment = self._write(df.withColumn("_revision", lit(revision + 1)))
            segments = [segment for segment in (*segments, new_segment) if segment.rows]
            self._journal.append(
                {"load": load_id, "own": new_segment, "parts": segments}
            )
        return self._rows_of(load_id)

    def _compacted(self, segments: list[_Segment]) -> list[_Segment]:
        if len(segments) <= self._compact_after:
            return segments
        start = len(segments) - 2
        while start and segments[start - 1].rows <= 2 * sum(
            segment.rows for segment in segments[start:]
        ):
            start -= 1
        return [
            *segments[:start],
            self._write(self._merged(segments[start:], are_all=start == 0)),
        ]

    def _write(self, df: DataFrame) -> _Segment:
        segment_dir = uuid.uuid4().hex
        df = df.selectExpr(*column_names(self._schema), "_revision")
        df = df.withColumn(self._at, expr(self._position))
        # Break ties by row hash so a hot key can be spread across several files.
        sorted_df = df.orderBy(self._at, F.hash(*df.columns))
        sorted_df.write.parquet(self._folder / segment_dir, compression="zstd")
        stats_exprs = named(
            low=f"min({self._at})", high=f"max({self._at})", n="count(*)"
        )
        file_stats = (
            self._open([segment_dir])
            .groupBy("_metadata.file_name")
            .agg(*stats_exprs)
            .collect()
        )
        self._folder.create(
            f"{segment_dir}/_files.json", json.dumps([row[:3] for row in file_stats])
        )
        return _Segment(segment_dir, sum(row.n for row in file_stats))

    def _revision_of(self, load_id: str) -> int | None:
        if self._folder.exists(_load_marker_path(load_id)):
            return int(self._folder.read(_load_marker_path(load_id)))
        return self.revision if self._journal.read().get("load") == load_id else None

    def _parts(self, before: str | None = None) -> list[_Segment]:
        revision = None if before is None else self._revision_of(before)
        commit = self._journal.read(None if revision is None else revision - 1)
        return [_Segment(*segment) for segment in commit.get("parts", ())]

    def _part_of(self, load_id: str) -> _Segment:
        return _Segment(*self._journal.read(self._revision_of(load_id))["own"])

    def _rows_of(self, load_id: str) -> DataFrame:
        return self._scan([self._part_of(load_id)]).drop("_revision")

    def _scan(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        if matching is None or not segments:
            return self._open([segment.folder for segment in segments]).drop("_at")
        keys_df = matching.select(self._ordered_by)
        ranges, key_count = compute_key_ranges_and_count(
            keys_df.selectExpr(self._position)
        )
        files = [
            name for segment in segments for name in self._files_within(segment, ranges)
        ]
        df = (
            self._open(files)
            .filter(build_range_filter(self._at, merge_nearby_ranges(ranges)))
            .drop("_at")
        )
        if _needs_prefilter(df, segments, keys_df, key_count):
            df, _ = split_by_bloom_filter(df, keys_df, key_count)
        return lookup_join(df, keys_df.distinct(), self._ordered_by)

    def _files_within(self, segment: _Segment, ranges: Sequence[Range]) -> list[str]:
        def overlaps(low: int, high: int) -> bool:
            index = bisect_left(ranges, low, key=lambda key_range: key_range[1])
            return index < len(ranges) and ranges[index][0] <= high

        file_stats = json.loads(self._folder.read(f"{segment.folder}/_files.json"))
        matching_files = (
            name
            for name, low, high in file_stats
            if low is not None and overlaps(low, high)
        )
        return [f"{segment.folder}/{name}" for name in matching_files]

    def _open(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self._schema}, _revision int, _at bigint"
        if not paths:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            *(self._folder / path for path in paths)
        )


class AppendTable(_LoadLog):
    """An append-only table. The sort key defaults to the first column."""

    def append(self, load_id: str, df: DataFrame) -> DataFrame:
        """Append ``df`` unless the load is already committed, and return the load's stored rows."""
        return self._apply(load_id, df)

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the rows from all committed loads. See ``KeyedTable.read`` for the arguments."""
        return self._scan(self._parts(before), matching).drop("_revision")

    def _merged(self, segments: Sequence[_Segment], are_all: bool) -> DataFrame:
        return self._scan(segments)


class KeyedTable(_LoadLog):
    """A merge-on-read table with one row per key, stored as a last-write-wins changelog.

    The ``ordered_by`` value must never change for a given key. It defaults to the first key column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        ordered_by: str | None = None,
        compact_after: int = DEFAULT_COMPACT_AFTER,
    ):
        storage_schema = f"{schema}, {ACTION_COLUMN} string"
        super().__init__(
            spark, path, storage_schema, ordered_by or key[0], compact_after
        )
        self.columns = column_names(schema)
        self._key = list(key)

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the latest record for each key, excluding deleted keys.

        Args:
            matching: Return only rows whose ``ordered_by`` value appears in this DataFrame.
            before: Read the snapshot preceding this load, if the load has been committed.
        """
        latest_df = self._newest(self._parts(before), matching)
        return latest_df.filter(f"{ACTION_COLUMN} != '{DELETED}'").selectExpr(
            *self.columns
        )

    def upsert(self, load_id: str, changes_df: DataFrame) -> DataFrame:
        """Apply one change per key unless the load is already committed; return its stored changes.

        An optional ``merge_action`` column is stored with each change. A value of ``deleted`` is a
        tombstone that removes the key.
        """
        if ACTION_COLUMN not in changes_df.columns:
            changes_df = _with_action(changes_df, "upserted")
        return self._apply(load_id, changes_df)

    def merge(
        self, load_id: str, source_df: DataFrame, replacing: DataFrame
    ) -> DataFrame:
        """Diff ``source_df`` against the stored rows in ``replacing`` and upsert only the changes.

        New keys are marked ``inserted``, changed rows ``updated``, and keys found only in
        ``replacing`` ``deleted``.

        Args:
            replacing: The result of a ``read`` that covers at least the keys in ``source_df``.
        """
        value_columns = ", ".join(
            name for name in self.columns if name not in self._key
        )
        old_df = replacing.selectExpr(*self._key, f"struct({value_columns}) AS old")
        new_df = source_df.selectExpr(*self._key, f"struct({value_columns}) AS new")
        action_expr = f"if(old IS NULL, 'inserted', if(new IS NULL, '{DELETED}', 'updated')) AS {ACTION_COLUMN}"
        changes_df = new_df.join(old_df, self._key, "full").filter(
            "old IS DISTINCT FROM new"
        )
        return self.upsert(
            load_id, changes_df.selectExpr(*self._key, "new.*", action_expr)
        )

    def outcome_of(self, load_id: str, otherwise: str = "unchanged") -> DataFrame:
        """Return the snapshot just after a load, with each row's change type in ``merge_action``."""
        changes_df = self._rows_of(load_id)
        previous_df = self.read(before=load_id)
        keys_df = changes_df.select(*self._key)
        key_count = self._part_of(load_id).rows
        if _needs_prefilter(previous_df, self._parts(load_id), keys_df, key_count):
            candidates_df, unmatched_df = split_by_bloom_filter(
                previous_df, keys_df, key_count
            )
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(keys_df, self._key, "left_anti")
            )
        else:
            unchanged_df = previous_df.join(keys_df, self._key, "left_anti")
        upserted_df = changes_df.filter(f"{ACTION_COLUMN} != '{DELETED}'")
        return upserted_df.unionByName(_with_action(unchanged_df, otherwise))

    def _newest(
        self, segments: Sequence[_Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(segments, matching)
        if len(segments) < 2:
            return df
        # Each key has at most one row per segment, so the window partitions stay small.
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY _revision DESC)"
        return df.selectExpr("*", f"{rank_expr} AS _age").filter("_age = 1")

    def _merged(self, segments: Sequence[_Segment], are_all: bool) -> DataFrame:
        # Retain tombstones as long as an older segment may still contain the deleted key.
        return self._newest(segments).filter(
            f"{ACTION_COLUMN} != '{DELETED}'" if are_all else "true"
        )


def _needs_prefilter(
    df: DataFrame, segments: Sequence[_Segment], keys_df: DataFrame, key_count: int
) -> bool:
    """Return whether a Bloom filter on ``df`` would avoid shuffling many non-matching rows."""
    row_count = sum(segment.rows for segment in segments)
    return (
        should_use_bloom_filter(row_count, key_count)
        and not is_broadcastable(keys_df)
        and not is_broadcastable(df)
    )


def _load_marker_path(load_id: str) -> str:
    return f"_loads/load={quote(load_id, safe='')}"


def _with_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn(ACTION_COLUMN, lit(action))
