"""An append-only log of small JSON records, where the latest holds a store's current state."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from ringrank.storage.files import Folder


class Journal:
    """A log of atomically written records with consecutive revision numbers starting at 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def __len__(self) -> int:
        """Count records by exponential search from the last known revision, avoiding a listing."""
        revision, step = self._known, 1
        while self._folder.exists(_name(revision + step)):
            revision, step = revision + step, 2 * step
        while step := step // 2:
            if self._folder.exists(_name(revision + step)):
                revision += step
        self._known = revision
        return revision

    def read(self, revision: int | None = None) -> dict:
        """Read the record at ``revision`` (default: latest). Revision 0 is an empty dict."""
        revision = len(self) if revision is None else revision
        return json.loads(self._folder.read(_name(revision))) if revision else {}

    def append(self, record: dict) -> None:
        """Append a record as the next revision."""
        self._folder.publish(_name(len(self) + 1), json.dumps(record))


def _name(revision: int) -> str:
    return f"{revision:010d}.json"
