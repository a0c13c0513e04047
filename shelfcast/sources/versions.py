"""Versioned output directories that become visible only on commit.

Nothing is overwritten in place. Each write goes to a new directory and then publishes a commit
marker under `_commits/`, so a crash at any point leaves earlier versions intact. Markers are
numbered consecutively, so the latest is found with a few existence checks and no directory listing.
Only one application may write to a location at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from shelfcast.sources import files


class Version(NamedTuple):
    """A commit's 1-based version number, directory name and writer-supplied metadata."""

    number: int
    name: str
    notes: dict


class VersionLog:
    """The commit log for a single location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._seen = 0

    def count(self) -> int:
        """Return the number of committed versions."""
        num_versions, step = self._seen, 1
        while step:
            if files.exists(self.spark, self._marker(num_versions + step)):
                num_versions, step = num_versions + step, step * 2
            else:
                step //= 2
        self._seen = num_versions
        return num_versions

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if the log is empty."""
        number = self.count()
        return self._read(number) if number else None

    def committed(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self._read(index + 1) for index in range(self.count())]

    def folder(self, name: str) -> str:
        """Return the data directory of the named version."""
        return f"{self.location}/{name}"

    @contextmanager
    def writing(self, metadata: dict) -> Iterator[str]:
        """Yield a new version directory and commit it if the block exits without an error.

        `metadata` is serialized at commit time, so changes made inside the block are included.
        """
        number = self.count() + 1
        version = Version(number, f"{number:010d}-{uuid.uuid4().hex[:12]}", metadata)
        yield self.folder(version.name)
        files.publish(
            self.spark, self._marker(number), json.dumps(version._asdict()).encode()
        )

    def record(self, metadata: dict) -> None:
        """Commit a metadata-only version."""
        with self.writing(metadata):
            pass

    def _read(self, number: int) -> Version:
        return Version(**json.loads(files.read_bytes(self.spark, self._marker(number))))

    def _marker(self, number: int) -> str:
        return f"{self.location}/_commits/{number:010d}"
