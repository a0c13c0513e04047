"""Small-file I/O and directory listing for Hadoop-compatible file systems."""

import posixpath
import uuid

from pyspark.sql import SparkSession

from shelfcast.errors import InputError


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise `InputError` if nothing matches `location`, which may be a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, location)
    if not fs.globStatus(path):
        raise InputError(f"Input not found: {location}")


def has_suffix(location: str, suffix: str) -> bool:
    """Return whether the lowercased path or glob ends with `suffix`, ignoring trailing slashes."""
    return location.rstrip("/").lower().endswith(suffix)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is an existing file."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in `folder`, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(name for name in names if not name.startswith("."))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the recursive size of a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into driver memory."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    fs, path = _resolve_hadoop_path(spark, location)
    _, temp_path = _resolve_hadoop_path(
        spark, posixpath.join(posixpath.dirname(location), f".{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(f"Cannot create {location}")
