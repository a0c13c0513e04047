"""Fault injection and config override helpers for tests."""

import itertools
from contextlib import contextmanager
from unittest import mock

from shelfcast.sources import files


class Stopped(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_at_commit(number: int, below: str = ""):
    """Simulate a crash after the data files are written but just before the commit.

    `number` is the 1-based index of the commit to fail, counting only paths that contain `below`.
    """
    original_publish = files.publish
    commit_counter = itertools.count(1)

    def publish_or_fail(spark, path: str, content: bytes) -> None:
        if "/_commits/" in path and below in path and next(commit_counter) == number:
            raise Stopped(path)
        original_publish(spark, path, content)

    with mock.patch.object(files, "publish", publish_or_fail):
        yield


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
