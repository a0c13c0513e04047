"""Partitioning and join helpers for handling data skew.

Hot key detection affects only how rows are partitioned, never the result.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import materialize

# Keys with fewer rows than this are never worth salting in a join.
HOT_KEY_ROWS = 10_000

# The hashes of this many keys take a few tens of megabytes on an executor.
MAX_BROADCAST_KEYS = 1_000_000

# A task can sort or join this many narrow rows in under 100 MB of memory.
ROWS_PER_TASK = 500_000

# A key is hot if its rows would fill more than a quarter of an average shuffle partition.
_PARTS_PER_PARTITION = 4

# Key sizes are estimated from a sample in which the smallest hot key has about this many rows.
_SAMPLED_ROWS_PER_HOT_KEY = 200

# Salt buckets much smaller than a partition distribute evenly under hash partitioning.
_SALTS_PER_PARTITION = 32


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` across all shuffle partitions before expensive per-row work.

    By default Spark sizes partitions by bytes, which does not reflect the downstream cost.
    """
    return df.repartition(_get_shuffle_partitions(df), *keys)


def compute_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Return a task count, as a multiple of the cores, giving at most `ROWS_PER_TASK` rows each."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(num_rows / (cores * ROWS_PER_TASK)), 1)


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> Column:
    """Detect hot keys in `df` and return a condition that matches their rows."""
    return F.xxhash64(*keys).isin(list(_find_hot_keys(df, keys, min_rows)))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join `df` to `keys_df` without shuffling it; a no-op with too many keys to broadcast."""
    hashes_df = keys_df.select(F.xxhash64(key).alias("_wanted")).distinct()
    collected_hashes = hashes_df.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_hashes) > MAX_BROADCAST_KEYS:
        return df
    broadcast_df = F.broadcast(df.sparkSession.createDataFrame(collected_hashes))
    return df.join(broadcast_df, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def pruned_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join on two or more `keys`, shuffling only the rows that could match.

    A row could match if its last key (e.g. date) is within the min/max range in `exclude_df` for
    its other keys (e.g. SKU). Ranges are aggregated per hash bucket to bound the broadcast size.
    """
    *group_keys, range_key = keys
    bucket = F.pmod(F.xxhash64(*group_keys), MAX_BROADCAST_KEYS)
    bounds = F.min(range_key).alias("_first"), F.max(range_key).alias("_last")
    ranges_df = F.broadcast(exclude_df.groupBy(bucket.alias("_slot")).agg(*bounds))
    in_range = (bucket == F.col("_slot")) & F.col(range_key).between(
        F.col("_first"), F.col("_last")
    )
    unmatched_df = df.join(ranges_df, in_range, "left_semi").join(
        exclude_df, list(keys), "left_anti"
    )
    return unmatched_df.unionByName(df.join(ranges_df, in_range, "left_anti"))


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "left",
    census: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join `facts_df` (inner, left, semi or anti) to `lookup_df`, which has one row per key.

    Fact rows with a hot key are salted by hashing the `salt_by` column, and only that key's lookup
    row is replicated, once per salt. Spark's built-in skew join handling doesn't apply when the
    lookup is the direct output of an aggregation.

    Hot keys are detected in `census`, a cheap-to-read DataFrame with roughly the key distribution
    of the facts. It defaults to the facts, which are then materialized to avoid recomputation.

    If `tasks` is set, the join uses at least that many partitions, regardless of session config.
    """
    if census is None:
        facts_df = census = materialize(facts_df)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, relative_size in _find_hot_keys(census, keys, HOT_KEY_ROWS).items():
        hashes_by_salt_count[
            2 ** round(math.log2(_SALTS_PER_PARTITION * relative_size))
        ].append(key_hash)
    if not hashes_by_salt_count:
        if tasks:
            facts_df, lookup_df = (
                df.repartition(tasks, *keys) for df in (facts_df, lookup_df)
            )
        return facts_df.join(lookup_df, list(keys), how)
    salt_count = F.coalesce(
        *[
            F.when(F.xxhash64(*keys).isin(hashes), count)
            for count, hashes in hashes_by_salt_count.items()
        ],
        F.lit(1),
    )
    salted_df = facts_df.withColumn("_salt", F.pmod(F.hash(salt_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    repartitioned_df = salted_df.repartition(
        max(tasks or 0, _get_shuffle_partitions(facts_df)), *keys, "_salt"
    )
    return repartitioned_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int
) -> dict[int, float]:
    """Map each hot key's hash to its estimated size relative to an average shuffle partition.

    By definition, there are fewer than `_PARTS_PER_PARTITION` hot keys per partition.
    """
    num_partitions = _get_shuffle_partitions(df)
    fraction = _SAMPLED_ROWS_PER_HOT_KEY / max(min_rows, _SAMPLED_ROWS_PER_HOT_KEY)
    hashes_df = df.sample(fraction, seed=0).select(F.xxhash64(*keys).alias("key"))
    counts_df = hashes_df.rollup("key").count()
    top_counts = dict(
        counts_df.orderBy(F.desc("count")).take(
            _PARTS_PER_PARTITION * num_partitions + 1
        )
    )
    avg_partition_rows = top_counts.pop(None, 0) / num_partitions
    threshold = max(min_rows * fraction, avg_partition_rows / _PARTS_PER_PARTITION)
    return {
        key: count / avg_partition_rows
        for key, count in top_counts.items()
        if count > threshold
    }


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
