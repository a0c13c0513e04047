"""Spark session setup, shared checkpoint storage and concurrent job execution."""

import itertools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.errors import SetupError

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression dominates the planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Acts as a reference count: a session has one entry per active `small_batches` context.
_batching_sessions, _batching_lock = [], RLock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and shuffle settings are left to `spark-submit`."""
    builder = SparkSession.builder.appName("shelfcast")
    return builder.config(map=DEFAULT_SETTINGS | (settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which all executors can reach.

    A session on one machine may leave it unset and gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise SetupError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/shelfcast-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def iterating(checkpoint_every: int = 5) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that caches or checkpoints each iteration of a DataFrame.

    At most two iterations stay cached. Checkpointing every `checkpoint_every` iterations truncates
    the lineage, which bounds both plan size and recomputation after executor loss.
    """
    cached_dfs = []
    iteration_counter = itertools.count(1)

    def cache_or_checkpoint(df: DataFrame) -> DataFrame:
        while len(cached_dfs) > 1:
            cached_dfs.pop(0).unpersist()
        if next(iteration_counter) % checkpoint_every == 0:
            return materialize(df)
        cached_dfs.append(df.persist())
        return df

    try:
        yield cache_or_checkpoint
    finally:
        for cached_df in reversed(cached_dfs):
            cached_df.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 4 MB, unless the session already sets a limit.

    Multi-megabyte rows are then sent to Python one at a time. By default, Spark would buffer 64 MB
    in newly allocated memory in both the JVM and Python, which takes twice as long.
    """
    with _batching_lock:
        if (
            should_override := spark in _batching_sessions
            or spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None
        ):
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
            _batching_sessions.append(spark)
    try:
        yield
    finally:
        if should_override:
            with _batching_lock:
                _batching_sessions.remove(spark)
                if spark not in _batching_sessions:
                    spark.conf.unset(_ARROW_BATCH_BYTES_KEY)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet, enabling size estimates, column pruning and filter pushdown."""
    work_dir = new_work_dir(df.sparkSession)
    df.write.parquet(work_dir)
    return df.sparkSession.read.schema(df.schema).parquet(work_dir)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
