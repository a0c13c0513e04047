"""Helpers for reading file streams and running micro-batch queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfcast.sources import files

# State grows with every distinct ID, so keep it on disk in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming query.

    Without an `interval` (e.g. "1 minute"), the query processes all available files and stops.
    `files_per_batch` limits the number of files in each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


def create_stream_reader(spark: SparkSession, trigger: Pace) -> DataStreamReader:
    """Create a stream reader that applies the per-batch file limit from `trigger`."""
    options = (
        {"maxFilesPerTrigger": trigger.files_per_batch}
        if trigger.files_per_batch
        else {}
    )
    return spark.readStream.options(**options)


def read_stream(
    spark: SparkSession, path: str, schema: str, trigger: Pace
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    files.require_exists(spark, path)
    if files.is_file(spark, path):
        # Spark can only stream from a single file if the path is a glob.
        directory, separator, filename = path.rpartition("/")
        path = f"{directory}{separator}{{{filename}}}"
    return create_stream_reader(spark, trigger).schema(schema).parquet(path)


def deduplicate_stream(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive."""
    return df.dropDuplicates(list(key_columns))


def start(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch of `df` and its batch ID to `process_batch`."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fully evaluate the batch to commit its state, even if a retry skips all of its writes.
        batch_df.persist()
        try:
            batch_df.count()
            process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(mode)
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger_options)
    )
    with _use_rocksdb_state_store(df.sparkSession):
        return writer.start()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply unset `_STATE_STORE_SETTINGS` while a starting query copies the config."""
    with _start_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
