"""Distributed connected components, and tiling to bound pairwise comparisons per task."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.corpus import index_array
from shelfcast.operators.skew import lookup_join
from shelfcast.session import materialize_as_parquet

EDGE_SCHEMA = "node long, parent long"
TILE_KEY = ["low_block", "high_block"]

_BATCHES_PER_CONTRACTION = 100


def split_into_tiles(
    df: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Split buckets that are too large to compare in a single task into tiles.

    Each bucket is hash-partitioned by `node` into blocks of about `block_rows` rows, and each pair
    of blocks forms a tile, identified by `TILE_KEY`. Rows are replicated to every tile that
    includes their `block`, so any two rows in a bucket share a tile.
    """
    block_counts = df.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_buckets = materialize_as_parquet(block_counts.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    return (
        df.join(oversized_buckets, list(bucket_cols), "left")
        .withColumn("block", F.pmod(F.xxhash64("node"), num_blocks))
        .withColumn("other", F.explode(index_array(num_blocks)))
        .withColumns(
            dict(
                zip(TILE_KEY, [F.least("block", "other"), F.greatest("block", "other")])
            )
        )
        .drop("blocks", "other")
    )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `root`, the smallest node in its component. Roots have no output row.

    `edges` point from a `node` to a smaller `parent`, with at most one per node in each
    `to_star_edges` batch. Each iteration contracts the edges within a partition to stars and then
    applies pointer jumping, as in the small-star and large-star operations of Kiveris et al.
    (2014). The edge count never grows, the iteration count is logarithmic in the longest path, and
    each iteration is materialized.
    """
    while True:
        adjacency = edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        forest = materialize_as_parquet(
            adjacency.mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(forest):
            return forest.withColumnRenamed("parent", "root")
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = lookup_join(
            forest, grandparents, ["parent"], "node", census=forest
        ).select("node", F.coalesce("grandparent", "parent").alias("parent"))


def with_component_ids(
    df: DataFrame, nodes: DataFrame, edges: DataFrame, id_col: str
) -> DataFrame:
    """Join the materialized `df` to `nodes` and add `leader`, the component's minimum `first`.

    Each node represents all rows with the same value, and `first` identifies the earliest of them.
    """
    node_roots = nodes.join(connected_components(edges), "node", "left")
    node_roots = materialize_as_parquet(
        node_roots.withColumn("root", F.coalesce("root", "node"))
    )
    leaders = node_roots.groupBy("root").agg(F.min("first").alias("leader"))
    labelled_nodes = lookup_join(
        node_roots, leaders, ["root"], "node", census=node_roots
    )
    return lookup_join(df, labelled_nodes, ["node"], id_col, census=df)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        nodes, parents = pa.Table.from_batches(chunk).columns
        src = nodes.to_numpy().repeat(pc.list_value_length(parents).to_numpy())
        star_edges = to_star_edges(src, pc.list_flatten(parents).to_numpy())
        yield pa.record_batch(list(star_edges), ["node", "parent"])


def _is_star_forest(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "node")
    )
    role_count = F.sum(1 - F.col("is_parent")) + F.max("is_parent")
    return (
        endpoints.groupBy("node")
        .agg(role_count.alias("roles"))
        .filter(F.col("roles") > 1)
        .isEmpty()
    )
