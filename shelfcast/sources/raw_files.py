"""Readers for raw files in a landing directory: CSV uploads and JSON requests, one per file.

A file is identified by its path and modification time, so an overwritten file is treated as new.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.operators.ordering import BLOCK_COLUMN, with_running_totals
from shelfcast.session import materialize


def scan_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read text lines from `location` with the file metadata that `number_lines` needs."""
    return reader.text(location).select(
        _file_id_column().alias("upload_id"),
        _file_mtime_column().alias("uploaded_at"),
        F.col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        F.col("value").alias("line"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Add a per-file `line_no`, even when a large file is split across multiple tasks."""
    indexed_df = lines_df.withColumns(
        {"place": F.monotonically_increasing_id(), "one": F.lit(1)}
    )
    numbered_df = with_running_totals(
        materialize(indexed_df), ["place"], {"line_no": "one"}, ["upload_id"]
    )
    return numbered_df.select(
        "upload_id", F.col("line_no").cast("int"), "uploaded_at", "line"
    )


def scan_bodies(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read one raw forecast request per file, using the modification time as `received_at`."""
    return reader.text(location, wholetext=True).select(
        _file_id_column().alias("request_id"),
        _file_mtime_column().alias("received_at"),
        F.col("value").alias("body"),
    )


def _file_id_column() -> Column:
    return F.xxhash64("_metadata.file_path", "_metadata.file_modification_time")


def _file_mtime_column() -> Column:
    return F.col("_metadata.file_modification_time").cast("timestamp_ntz")
