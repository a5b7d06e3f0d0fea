"""Replace a directory's contents atomically, on any file system that Spark can write to.

Each write goes to a new numbered subdirectory and is committed by creating a marker file. Readers
use the latest committed version, so an interrupted job leaves the previous one in place. Versions
are never renamed or deleted. Only one writer per directory is supported at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)(?:-(.+))?")


class IncompleteOutputError(RuntimeError):
    """Raised when a required output is missing or was only partially written."""


class Location:
    """A path accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def child_names(self) -> list[str]:
        return (
            [
                status.getPath().getName()
                for status in self._files.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def create_empty(self) -> None:
        self._files.create(self._path, False).close()

    def remove_at_exit(self) -> None:
        """Mark the path for deletion on exit. Use only for scratch directories created by this run."""
        self._files.deleteOnExit(self._path)


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str


class VersionStore:
    """A directory of numbered output versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Iterate over published versions, newest first, checking commit markers lazily."""
        all_versions = sorted(self._started(), reverse=True)
        return (version for version in all_versions if self._marker(version).exists())

    def newest(self) -> Version | None:
        return next(self.newest_first(), None)

    def current(self) -> Version:
        version = self.newest()
        if version is None:
            raise IncompleteOutputError(f"Nothing has been published in {self.path}.")
        return version

    @contextmanager
    def publish(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it as current if the block exits without an exception."""
        version_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        dir_name = (
            f"v{version_number:06d}-{label}" if label else f"v{version_number:06d}"
        )
        version = Version(version_number, label, f"{self.path}/{dir_name}")
        yield version
        self._marker(version).create_empty()

    def _started(self) -> list[Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch,
            Location(self.spark, self.path).child_names(),
        )
        return [
            Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _marker(self, version: Version) -> Location:
        return Location(self.spark, f"{version.path}/{_PUBLISHED_MARKER}")
