"""Tables with atomic replace, append and upsert on plain Parquet or JSON files.

A table is a list of layers, one directory each. Every write adds a layer, and the newest layers are
compacted once their combined size reaches that of the preceding layer. Layer count and write
amplification therefore grow logarithmically with table size, and small writes do not rewrite a
large base layer.
"""

import math
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.errors import InputError
from shelfcast.operators.skew import pruned_anti_join
from shelfcast.sources import files
from shelfcast.sources.versions import VersionLog

TOMBSTONE_COLUMN = "_deleted"

# Approximate upper bound on the bytes a lookup scans per key in a large layer.
BUCKET_BYTES = 64 << 20

# Spark broadcasts the keys of changes up to this size. Larger changes may shuffle the base layer.
SMALL_CHANGE_BYTES = 1 << 20

_VERSION, _BUCKET = "_version", "_bucket"
_LAYERS_PER_COMPACTION = 8


class Table:
    """A versioned merge-on-read table stored at `location`.

    Appends and upserts write only the new rows. With a monotonically increasing `batch_id` they
    are idempotent, so a restarted stream can safely replay them. If `lookup_by` is set, large
    layers are bucketed by those columns to speed up `lookup`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: str = "parquet",
        lookup_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.versions = VersionLog(spark, location)
        self.file_format = file_format
        self.lookup_by = list(lookup_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.count() > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        metadata = self._notes()
        return _drop_internal_columns(self._merged(metadata["layers"], metadata))

    def lookup(self, lookup_df: DataFrame, whole_buckets: bool = False) -> DataFrame:
        """Return the rows matching `lookup_df` on `lookup_by`, scanning only their buckets.

        With `whole_buckets`, skip the semi join and return every row in those buckets.
        """
        metadata = self._notes()
        keys_df = lookup_df.select(*self.lookup_by).distinct()
        max_buckets = max(layer["buckets"] for layer in metadata["layers"])
        bucket_ids = None
        if max_buckets > 1:
            bucket_ids = [
                row[0]
                for row in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
        filter_df = None if whole_buckets else keys_df
        return _drop_internal_columns(
            self._merged(metadata["layers"], metadata, filter_df, bucket_ids)
        )

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot.

        A table written with `partition_by` does not support appends or upserts.
        """
        metadata = {"format": self.file_format, "partition_by": list(partition_by)}
        self._add_layer(df, metadata, below=[])
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append `df` to the table."""
        self._change(df, batch_id)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        batch_id: int | None = None,
    ) -> None:
        """Upsert `df`, which must be unique on `keys`. A true `TOMBSTONE_COLUMN` deletes the key.

        For each key, the row with the greatest `order_by` values takes precedence, with ties going
        to the latest write. Tombstones are retained, so a stale row cannot restore a deleted key.
        """
        versioned_df = df.withColumn(
            _VERSION, F.lit(self.versions.count() + 1).cast("long")
        )
        self._change(
            versioned_df, batch_id, keys=list(keys), newest_by=[*order_by, _VERSION]
        )

    def compact(self) -> None:
        """Compact all layers into one to avoid merging on read."""
        self._merge_from(0, self._notes())

    def superseded_folders(self) -> list[str]:
        """List directories the latest version no longer uses, for a retention job to expire."""
        *earlier, latest = self.versions.committed()
        referenced = {layer["name"] for layer in latest.notes["layers"]}
        return [
            self.versions.folder(old.name)
            for old in earlier
            if old.name not in referenced
        ]

    def _notes(self) -> dict:
        latest = self.versions.latest()
        if latest is None:
            raise InputError(f"No table has been stored at {self.versions.location}")
        return latest.notes

    def _change(self, df: DataFrame, batch_id: int | None, **merge_options) -> None:
        metadata = (
            self._notes()
            if self.exists()
            else {"format": self.file_format, "layers": []}
        )
        if batch_id is not None:
            if batch_id <= metadata.get("last_batch", -1):
                return
            metadata["last_batch"] = batch_id
        metadata = self._add_layer(df, metadata | merge_options, metadata["layers"])
        sizes = [layer["bytes"] for layer in metadata["layers"]]
        candidates = range(len(sizes) - _LAYERS_PER_COMPACTION + 1)
        merge_starts = [
            start for start in candidates if sizes[start] <= sum(sizes[start + 1 :])
        ]
        if merge_starts:
            self._merge_from(merge_starts[0], metadata)
        elif self.lookup_by and sizes[-1] > BUCKET_BYTES:
            self._merge_from(len(sizes) - 1, metadata)

    def _merge_from(self, start: int, metadata: dict) -> None:
        older_layers = metadata["layers"][:start]
        layers_to_merge = metadata["layers"][start:]
        size_ratio = sum(layer["bytes"] for layer in layers_to_merge) / BUCKET_BYTES
        # With power-of-two counts, a key's bucket in the largest layer determines it in all others.
        num_buckets = (
            2 ** math.ceil(math.log2(size_ratio))
            if self.lookup_by and size_ratio > 1
            else 1
        )
        self._add_layer(
            self._merged(layers_to_merge, metadata), metadata, older_layers, num_buckets
        )

    def _add_layer(
        self, df: DataFrame, metadata: dict, below: list, num_buckets: int = 1
    ) -> dict:
        metadata = metadata | {"schema": df.schema.jsonValue()}
        partition_cols = metadata.get("partition_by")
        if num_buckets > 1:
            df = df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET
            )
            partition_cols = [_BUCKET]
        with self.versions.writing(metadata) as layer_dir:
            df.write.save(layer_dir, metadata["format"], partitionBy=partition_cols)
            layer = {
                "name": posixpath.basename(layer_dir),
                "bytes": files.size_in_bytes(self.spark, layer_dir),
                "buckets": num_buckets,
                "may_be_newer": len(metadata.get("newest_by", ())) > 1,
            }
            metadata["layers"] = [*below, layer]
        return metadata

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.lookup_by), num_buckets)

    def _folders(self, layer: dict, bucket_ids: list[int] | None) -> list[str]:
        layer_dir = self.versions.folder(layer["name"])
        if bucket_ids is None or layer["buckets"] == 1:
            return [layer_dir]
        paths = {
            f"{layer_dir}/{_BUCKET}={bucket % layer['buckets']}"
            for bucket in bucket_ids
        }
        return [path for path in sorted(paths) if files.exists(self.spark, path)]

    def _merged(
        self,
        layers: list[dict],
        metadata: dict,
        keys_df: DataFrame | None = None,
        bucket_ids: list[int] | None = None,
    ) -> DataFrame:
        """Merge layers into the latest row per key, ranking only keys changed since the base."""
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.format(metadata["format"]).schema(schema)
        reader.option("recursiveFileLookup", not metadata.get("partition_by"))

        def read_layers(subset: list[dict]) -> DataFrame:
            df = reader.load(
                [path for layer in subset for path in self._folders(layer, bucket_ids)]
            )
            filtered_df = (
                df
                if keys_df is None
                else df.join(keys_df, keys_df.columns, "left_semi")
            )
            return filtered_df.select(*schema.names)

        if "keys" not in metadata or len(layers) == 1:
            return read_layers(layers)
        base_df = read_layers(layers[:1])
        changes_df = read_layers(layers[1:])
        keys = metadata["keys"]
        candidates_df = changes_df
        if layers[0]["may_be_newer"]:
            candidates_df = candidates_df.unionByName(
                base_df.join(changes_df, keys, "left_semi")
            )
        recency_window = Window.partitionBy(*keys).orderBy(
            *map(F.desc, metadata["newest_by"])
        )
        ranked_df = candidates_df.withColumn(
            "_rank", F.row_number().over(recency_window)
        )
        latest_df = ranked_df.filter("_rank = 1").drop("_rank")
        if (
            len(keys) > 1
            and sum(layer["bytes"] for layer in layers[1:]) > SMALL_CHANGE_BYTES
        ):
            return latest_df.unionByName(pruned_anti_join(base_df, changes_df, keys))
        return latest_df.unionByName(base_df.join(changes_df, keys, "left_anti"))


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    if TOMBSTONE_COLUMN in df.columns:
        df = df.filter(f"{TOMBSTONE_COLUMN} IS NOT TRUE")
    return df.drop(TOMBSTONE_COLUMN, _VERSION)
