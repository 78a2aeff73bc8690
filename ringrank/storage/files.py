"""Basic file operations for any file system that Spark can write to."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._at(pattern))
        if not matches:
            return []
        # Concatenate the paths in the JVM to avoid a Py4J call per path.
        paths = getattr(self._gateway.jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        listing = (
            getattr(self._gateway.jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(
            path.removeprefix(f"{self.path}/") for path in listing.split("\n")
        )

    def create(self, name: str, content: str | bytes = b"") -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._fs.create(self._at(name), False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        parent = name.rpartition("/")[0] or "."
        temp_name = f"{parent}/.draft-{uuid.uuid4().hex}"
        self.create(temp_name, text)
        self.move(temp_name, self / name)

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._fs.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def last_change(self) -> str:
        """Return the size and modification time if this path is a file, or an empty string.

        A single file keeps its name when rewritten, so the name alone cannot reveal a change.
        """
        hadoop_path = self._new_path(self.path)
        if not self._fs.isFile(hadoop_path):
            return ""
        status = self._fs.getFileStatus(hadoop_path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def move(self, name: str, path: str) -> None:
        """Move a file within the same file system, failing if the target already exists."""
        target = self._new_path(path)
        if self._fs.exists(target):
            raise FileExistsError(path)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(name), target):
            raise OSError(f"could not move {self / name} to {path}")

    def concatenate(self, part_files: Sequence[str], name: str) -> None:
        """Concatenate files into a new file in the same directory.

        HDFS relinks the blocks without copying data. On other file systems, the bytes are streamed
        through a fixed-size buffer.
        """
        target = self._at(name)
        paths = [
            path
            for path in map(self._at, part_files)
            if self._fs.getFileStatus(path).getLen()
        ]
        if self._fs.hasPathCapability(target, _CONCAT_CAPABILITY):
            java_paths = self._gateway.new_array(self._new_path, len(paths))
            java_paths[:] = paths
            self.create(name)
            self._fs.concat(target, java_paths)
            return
        logger.warning(
            "%s cannot join files, so %s is copied by this process", self.path, name
        )
        with closing(self._fs.create(target, False)) as output_stream:
            for path in paths:
                with closing(self._fs.open(path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def _at(self, name: str):
        return self._new_path(self / name)
