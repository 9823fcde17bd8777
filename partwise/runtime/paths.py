"""Paths on any file system that the Spark session can access."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_HIDDEN_PATH_PATTERN = re.compile(r"/\.|/_[^/=]*(/|$)")


class StoragePath:
    """A file or folder URI; the scheme (``file``, ``hdfs``, ``s3a``) selects the file system.

    Use this for listings, renames and small control files. Row data goes through Spark's readers
    and writers.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri

    @classmethod
    def on_client(cls, spark: SparkSession, path: str) -> StoragePath:
        """Resolve a path, defaulting to the submitting machine's local disk if it has no scheme."""
        return cls(
            spark,
            (
                path
                if re.match(r"[A-Za-z][\w+.-]*:/", path)
                else f"file:{os.path.abspath(path)}"
            ),
        )

    def __repr__(self) -> str:
        return f"StoragePath({self.uri!r})"

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> StoragePath:
        """Return the absolute path, including its scheme."""
        return StoragePath(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def holds_data(self) -> bool:
        """Return whether any file at or under this path is not hidden from Spark's readers."""
        if not self.exists():
            return False
        if self.is_file():
            return not _HIDDEN_PATH_PATTERN.search(f"/{self.name}")
        root = self.qualified().uri
        files = self.file_system.listFiles(self.hadoop_path, True)
        while files.hasNext():
            if not _HIDDEN_PATH_PATTERN.search(
                files.next().getPath().toString().removeprefix(root)
            ):
                return True
        return False

    def lies_in(self, folder: StoragePath) -> bool:
        """Return whether this path is ``folder`` or one of its descendants."""
        return f"{self.qualified().uri}/".startswith(f"{folder.qualified().uri}/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def children(self) -> list[StoragePath]:
        """List this folder's entries sorted by name. A missing folder gives an empty list."""
        if not self.exists():
            return []
        return self._from_statuses(self.file_system.listStatus(self.hadoop_path))

    def glob(self, pattern: str) -> list[StoragePath]:
        """List the paths under this folder that match a relative glob pattern, sorted by name."""
        return self._from_statuses(self.pattern_for(pattern)._matches())

    def pattern_for(self, pattern: str) -> StoragePath:
        """Append a relative glob pattern to this folder's glob-escaped path."""
        return StoragePath(self.spark, self.as_literal_pattern()) / pattern

    def matches(self) -> Iterator[StoragePath]:
        """Expand this path as a glob pattern."""
        return (
            StoragePath(self.spark, status.getPath().toString())
            for status in self._matches()
        )

    def matches_any(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return len(self._matches()) > 0

    def as_literal_pattern(self) -> str:
        """Escape glob metacharacters in this path, for readers that always expand globs."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)

    def make_folder(self) -> StoragePath:
        self.file_system.mkdirs(self.hadoop_path)
        return self

    def move_to(self, target: StoragePath) -> None:
        """Rename to a path that doesn't exist yet."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def copy_to(self, target: StoragePath) -> None:
        """Atomically copy this file to a new path on any file system, via a temporary file."""
        temp_path = target.parent / f"_draft-{uuid.uuid4().hex}"
        copy_args = (
            self.file_system,
            self.hadoop_path,
            temp_path.file_system,
            temp_path.hadoop_path,
        )
        try:
            file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
            file_util.copy(*copy_args, False, self.spark._jsc.hadoopConfiguration())
        except Py4JJavaError as error:
            raise OSError(
                f"could not copy {self.uri}: {error.java_exception}"
            ) from error
        temp_path.move_to(target)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically write a small file to this folder, so readers never see a partial write."""
        temp_path = self / f"_draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self / name)

    def _matches(self):
        return self.file_system.globStatus(self.hadoop_path) or []

    def _from_statuses(self, statuses) -> list[StoragePath]:
        uris = sorted(status.getPath().toString() for status in statuses)
        return [StoragePath(self.spark, uri) for uri in uris]
