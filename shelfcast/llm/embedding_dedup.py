"""Near-duplicate vector detection using LSH collision counting (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors
collide in a projection if one falls within a window centred on the other. Similar vectors collide
in nearly all projections and dissimilar ones in few, so cosine similarity is computed only for
pairs whose collision count reaches a threshold derived from the target recall.

Collision counting is quadratic, so it runs within LSH buckets (cells). Vectors are bucketed by the
signs of additional random projections, using enough cells to keep each small and enough hash tables
(`deals`) to reach the target recall. Each pair is counted in the first table where it shares a cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import (
    TILE_KEY,
    to_star_edges,
    split_into_tiles,
    with_component_ids,
)
from shelfcast.operators.skew import lookup_join, repartition_by_keys
from shelfcast.session import materialize_as_parquet

# Target mean number of vectors per cell, and the size above which a cell is split into tiles.
CELL_ROWS = 512
BLOCK_ROWS = 2048

PROJECTIONS = 24

# Half-width of the collision window, as a multiple of the maximum match distance.
_WINDOW_DISTANCES = 2
_QUERIES_AT_ONCE = 256
_COMPONENTS_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class Calibration:
    """LSH parameters calibrated to find a pair at `min_cosine` with a given probability."""

    min_cosine: float
    seed: int
    sign_bits: int
    deals: int
    reach: float
    min_collisions: int

    @classmethod
    def for_recall(
        cls, recall: float, min_cosine: float, rows: int, seed: int
    ) -> "Calibration":
        """Calibrate by splitting the false-negative budget evenly between bucketing and counting."""
        miss_budget = (1 - recall) / 2
        sign_bits = math.ceil(math.log2(max(rows / CELL_ROWS, 1)))
        table_miss_prob = 1 - (1 - math.acos(min_cosine) / math.pi) ** sign_bits
        num_tables = (
            math.ceil(math.log(miss_budget, table_miss_prob)) if table_miss_prob else 1
        )
        collision_prob = math.erf(_WINDOW_DISTANCES / math.sqrt(2))
        collision_pmf = [
            math.comb(PROJECTIONS, k)
            * collision_prob**k
            * (1 - collision_prob) ** (PROJECTIONS - k)
            for k in range(PROJECTIONS)
        ]
        min_collisions = int(np.sum(np.cumsum(collision_pmf) <= miss_budget))
        half_width = _WINDOW_DISTANCES * math.sqrt(2 - 2 * min_cosine)
        return cls(min_cosine, seed, sign_bits, num_tables, half_width, min_collisions)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id in each hash table."""
        signs = self._project(vectors, self.deals * self.sign_bits, stream=0) > 0
        bits = signs.reshape(len(vectors), self.deals, self.sign_bits)
        return bits @ (1 << np.arange(self.sign_bits))

    def candidates(self, queries: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """Yield batches of index pairs for unit vectors that collide at least `min_collisions` times."""
        target_projections = self._project(targets, PROJECTIONS, stream=1).T
        query_projections = self._project(queries, PROJECTIONS, stream=1).T
        rank_dtype = np.min_scalar_type(len(targets))
        windows = []
        for projection, centres in zip(target_projections, query_projections):
            order = projection.argsort()
            window_start = projection.searchsorted(centres - self.reach, "left", order)
            width = (
                projection.searchsorted(centres + self.reach, "right", order)
                - window_start
            )
            windows.append(
                [
                    values.astype(rank_dtype)
                    for values in (order.argsort(), window_start, width)
                ]
            )
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            collisions = np.zeros((len(queries[batch]), len(targets)), np.uint8)
            for ranks, window_start, width in windows:
                # Unsigned ranks below the window wrap around, so one comparison checks both bounds.
                collisions += (
                    ranks - window_start[batch, None] < width[batch, None]
                ).view(np.uint8)
            query_idx, target_idx = np.divmod(
                np.flatnonzero(collisions >= self.min_collisions), len(targets)
            )
            yield query_idx + start, target_idx

    def _project(
        self, vectors: np.ndarray, num_projections: int, stream: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream])
        return vectors @ rng.standard_normal((vectors.shape[1], num_projections))


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, recall: float = 0.999, seed: int = 42
) -> DataFrame:
    """Match rows (`vec_id`, `embedding`) whose cosine similarity is at least `min_cosine`.

    Similarity is computed in double precision, and pairs below the threshold never match. Pairs at
    the threshold are found with probability `recall`, closer pairs with higher probability, and
    identical vectors always. Returns `vec_id`, `n_links` (number of direct matches), `component_id`
    (smallest id in the connected component) and `kept` (whether `vec_id` equals `component_id`).

    Vectors that are null, empty or all zero, or contain null or non-finite values, match nothing.
    Vectors of different lengths never match each other. Duplicate rows are collapsed into one, while
    rows that only share an id are evaluated separately. Rows with a null id match normally but are
    never kept. Other columns are ignored, and empty input produces empty output.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_valid = F.coalesce(
        is_finite & F.exists(embedding, lambda x: x != 0), F.lit(False)
    )
    distinct_rows = materialize_as_parquet(
        vectors.select(F.col("vec_id").cast("long"), embedding).distinct()
    )
    valid_rows = distinct_rows.filter(is_valid)
    distinct_embeddings = valid_rows.groupBy(embedding).agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    nodes = materialize_as_parquet(
        distinct_embeddings.withColumn("node", F.monotonically_increasing_id())
    )

    tile_matches = _find_neighbours(
        nodes, Calibration.for_recall(recall, min_cosine, nodes.count(), seed)
    )
    neighbour_counts = tile_matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    rows_with_nodes = lookup_join(
        valid_rows, nodes, ["embedding"], "vec_id", census=valid_rows
    )
    valid_results = with_component_ids(
        materialize_as_parquet(rows_with_nodes.select("vec_id", "node")),
        nodes.drop("embedding").join(neighbour_counts, "node", "left"),
        tile_matches.filter(F.col("parent") < F.col("node")),
        "vec_id",
    ).select("vec_id", F.zeroifnull("neighbours") + F.col("copies") - 1, "leader")
    invalid_results = distinct_rows.filter(~is_valid).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = valid_results.union(invalid_results).toDF(
        "vec_id", "n_links", "component_id"
    )
    is_representative = F.col("vec_id") == F.col("component_id")
    return result.withColumn("kept", F.coalesce(is_representative, F.lit(False)))


def _find_neighbours(nodes: DataFrame, calibration: Calibration) -> DataFrame:
    """Return the `neighbours` count and local root (`parent`) of each matched `node`, per tile."""

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["length"].unique():
                same_dim_batch = batch.filter(pc.equal(batch["length"], dim))
                cells = calibration.cells(
                    _scale_embeddings(same_dim_batch["embedding"])
                )
                cell_lists = pa.FixedSizeListArray.from_arrays(
                    cells.ravel(), calibration.deals
                )
                yield same_dim_batch.append_column(
                    "cells", cell_lists.cast(pa.list_(pa.int64()))
                )

    with_length = nodes.select(
        "node", "copies", "embedding", F.size("embedding").alias("length")
    )
    with_cells = with_length.mapInArrow(
        add_cells, f"{with_length.schema.toDDL()}, cells array<long>"
    )
    bucketed = materialize_as_parquet(with_cells).select(
        "*", F.posexplode("cells").alias("deal", "cell")
    )
    bucket_cols = ["length", "deal", "cell"]
    tiles = repartition_by_keys(
        split_into_tiles(bucketed, bucket_cols, BLOCK_ROWS), *bucket_cols, *TILE_KEY
    ).groupBy(*bucket_cols, *TILE_KEY)
    return materialize_as_parquet(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, calibration),
            "node long, neighbours long, parent long",
        )
    )


def _scale_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two so squaring cannot overflow."""
    matrix = np.asarray(pc.list_flatten(embeddings), np.float64).reshape(
        len(embeddings), -1
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _link_tile(tile: pa.Table, calibration: Calibration) -> pa.Table:
    tile = tile.sort_by("node")
    copy_counts = tile["copies"].to_numpy()
    nodes = tile["node"].to_numpy()
    neighbour_counts = np.zeros(len(tile), np.int64)
    parents = np.arange(len(tile))
    for left, right in _verified_pairs(tile, calibration):
        np.add.at(neighbour_counts, left, copy_counts[right])
        np.add.at(neighbour_counts, right, copy_counts[left])
        needs_merge = parents[left] != parents[right]
        children, roots = to_star_edges(
            parents[left[needs_merge]], parents[right[needs_merge]]
        )
        parents[children] = roots
        parents = parents[parents]
    columns = {"node": nodes, "neighbours": neighbour_counts, "parent": nodes[parents]}
    return pa.table(columns).filter(neighbour_counts > 0)


def _verified_pairs(tile: pa.Table, calibration: Calibration) -> Iterator[tuple]:
    """Yield batches of row indices for the matching pairs assigned to this tile, each pair once."""
    vectors = _scale_embeddings(tile["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = vectors / norms[:, None]
    table_idx, low_block, high_block = (
        tile[name][0].as_py() for name in ["deal", *TILE_KEY]
    )
    earlier_cells = (
        pc.list_flatten(tile["cells"]).to_numpy().reshape(len(tile), -1).T[:table_idx]
    )
    low_rows, high_rows = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    for query_idx, target_idx in calibration.candidates(
        unit_vectors[low_rows], unit_vectors[high_rows]
    ):
        pairs = np.stack([low_rows[query_idx], high_rows[target_idx]])
        if low_block == high_block:
            pairs = pairs[:, query_idx < target_idx]
        for cells in earlier_cells:
            pairs = pairs[:, cells[pairs[0]] != cells[pairs[1]]]
        num_batches = pairs.size * vectors.shape[1] // _COMPONENTS_AT_ONCE + 1
        for left, right in np.array_split(pairs, num_batches, axis=1):
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_match = (
                dot_products / (norms[left] * norms[right]) >= calibration.min_cosine
            )
            yield left[is_match], right[is_match]
