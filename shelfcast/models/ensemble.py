"""Additive regression tree ensembles, used for both trained and user-supplied models."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.models.base import Model
from shelfcast.models.trees import (
    LEAF,
    NODE,
    to_input_matrix,
    make_leaf,
    sum_leaf_values,
)
from shelfcast.sources.schemas import TREE_NODES

# The full model is sent to every task. This limit is 56 MB; trained models have < 100,000 nodes.
MAX_NODES = 2_000_000

# Models within these limits on tree count and nodes per tree are scored as a SQL expression.
# Larger models take longer for Spark to plan and compile than for Python to evaluate.
MAX_SQL_TREES = 64
MAX_SQL_TREE_NODES = 63

# Evaluates to zero. The lambda excludes the sum from whole-stage codegen, which would emit one
# method too large to JIT-compile. Spark emits many small methods instead, which run 10x faster.
_SQL_ZERO = "aggregate(array(), 0D, (total, nothing) -> total)"

# Combine Arrow batches, as one is too small to amortize the fixed cost of a tree traversal.
_BATCHES_AT_ONCE = 8


class TreeEnsemble(Model):
    """A model that scores each row by summing its leaf values across `trees`."""

    def __init__(
        self,
        feature_cols: Sequence[str],
        trees: Sequence[np.ndarray],
        metadata: dict | None = None,
    ):
        super().__init__(feature_cols, metadata)
        self.trees = list(trees)

    @classmethod
    def from_rows(cls, rows: DataFrame, metadata: dict) -> "TreeEnsemble":
        """Load a model from one row per tree, limiting the collect to the supported model size."""
        nodes = rows.select(
            "tree_id", F.posexplode_outer("nodes").alias("place", "node")
        )
        node_table = nodes.limit(MAX_NODES + 1).toArrow()
        if not len(node_table):
            raise ModelError("The model has no trees")
        if len(node_table) > MAX_NODES:
            raise ModelError(
                f"The model has too many nodes; at most {MAX_NODES} are supported"
            )
        sorted_nodes = node_table.sort_by(
            [("tree_id", "ascending"), ("place", "ascending")]
        )
        feature_cols = metadata["feature_cols"]
        return cls(
            feature_cols, _parse_trees(sorted_nodes, len(feature_cols)), metadata
        )

    def to_rows(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per tree, in the format `from_rows` expects."""
        nodes = np.concatenate(self.trees)
        is_leaf = nodes["feature_ix"] == LEAF
        fields = [
            pa.array(nodes[name], mask=~is_leaf if name == "leaf_value" else is_leaf)
            for name in NODE.names
        ]
        offsets = np.cumsum([0, *map(len, self.trees)], dtype=np.int32)
        trees = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, NODE.names)
        )
        table = pa.table({"tree_id": np.arange(len(self.trees)), "nodes": trees})
        return spark.createDataFrame(table, f"tree_id bigint, {TREE_NODES}")

    def score(self, rows: DataFrame) -> DataFrame:
        has_small_trees = all(len(tree) <= MAX_SQL_TREE_NODES for tree in self.trees)
        if has_small_trees and len(self.trees) <= MAX_SQL_TREES:
            return self._score_as_sql(rows)
        return self._score_on_arrays(rows)

    def _score_as_sql(self, rows: DataFrame) -> DataFrame:
        inputs = self.inputs()
        sql = " + ".join(
            [_SQL_ZERO, *[_tree_to_sql(tree, list(inputs)) for tree in self.trees]]
        )
        return (
            rows.withColumns(inputs)
            .withColumn("predicted_sales", F.expr(sql))
            .drop(*inputs)
        )

    def _score_on_arrays(self, rows: DataFrame) -> DataFrame:
        trees = self.trees

        @F.arrow_udf("double")
        def tree_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            while batch_group := list(islice(batches, _BATCHES_AT_ONCE)):
                yield pa.array(sum_leaf_values(trees, to_input_matrix(batch_group)))

        inputs = self.inputs().values() or [F.lit(0.0)]
        return rows.withColumn("predicted_sales", tree_score(F.array(*inputs)))

    def pack(self, rows: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Pack rows into blocks that can be scored repeatedly without per-value conversion.

        Each block holds its `inputs` as bytes, an array for each of `passthrough_cols`, and a
        `score` array initialized to 0.
        """
        inputs = F.array(*self.inputs().values())
        array_cols = [*passthrough_cols, "score"]

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            while batch_group := list(islice(batches, _BATCHES_AT_ONCE)):
                table = pa.Table.from_batches(batch_group)
                block = {"inputs": [to_input_matrix(table["inputs"].chunks).tobytes()]}
                for name in array_cols:
                    values = table[name].combine_chunks()
                    block[name] = pa.ListArray.from_arrays([0, len(values)], values)
                yield pa.record_batch(block)

        df = rows.select(
            inputs.alias("inputs"), *passthrough_cols, F.lit(0.0).alias("score")
        )
        ddl = ", ".join(
            f"{name} array<{dtype}>" for name, dtype in df.select(array_cols).dtypes
        )
        return df.mapInArrow(pack_batches, f"inputs binary, {ddl}")

    def add_score(self, blocks: DataFrame) -> DataFrame:
        """Add this model's raw predictions to the `score` column of blocks created by `pack`."""
        trees = self.trees
        n_features = len(self.feature_cols)

        @F.arrow_udf("array<double>")
        def update_scores(inputs: pa.Array, scores: pa.Array) -> pa.Array:
            matrices = (
                np.frombuffer(blob.as_buffer()).reshape(n_features, -1)
                for blob in inputs
            )
            deltas = (sum_leaf_values(trees, matrix) for matrix in matrices)
            return pa.array(
                [old.values.to_numpy() + delta for old, delta in zip(scores, deltas)]
            )

        return blocks.withColumn("score", update_scores("inputs", "score"))

    def scores_like(self, other: "TreeEnsemble") -> bool:
        """Return whether `other` has the same features, in the same order, and the same trees."""
        same_layout = self.feature_cols == other.feature_cols and len(
            self.trees
        ) == len(other.trees)
        return same_layout and all(map(np.array_equal, self.trees, other.trees))

    def split_counts(self) -> list[tuple[str, int]]:
        """Return the split count per feature, sorted by descending count and then by name."""
        features = np.concatenate(self.trees)["feature_ix"]
        counts = np.bincount(
            features[features != LEAF], minlength=len(self.feature_cols)
        )
        return sorted(
            zip(self.feature_cols, counts.tolist()),
            key=lambda pair: (-pair[1], pair[0]),
        )


def _tree_to_sql(tree: np.ndarray, inputs: list[str], node: int = 0) -> str:
    """Convert the subtree rooted at `node` to nested SQL conditionals that return a leaf value."""
    feature, threshold, left, right, value = tree[node].tolist()
    if feature == LEAF:
        return f"{value}D"
    left_sql = _tree_to_sql(tree, inputs, left)
    right_sql = _tree_to_sql(tree, inputs, right)
    return f"if({inputs[feature]} <= {threshold}D, {left_sql}, {right_sql})"


def _parse_trees(listed: pa.Table, features: int) -> list[np.ndarray]:
    """Parse a node table into one array per tree, raising `ModelError` for malformed trees."""
    fields = dict(zip(NODE.names, listed["node"].combine_chunks().flatten()))
    is_split = fields["feature_ix"].is_valid().to_numpy(zero_copy_only=False)
    nodes = np.array([make_leaf()], NODE).repeat(len(is_split))
    for name, field in fields.items():
        is_required = ~is_split if name == "leaf_value" else is_split
        if field.filter(is_required).null_count:
            raise ModelError("A tree node is neither a leaf nor a split")
        nodes[name][is_required] = field.filter(is_required).to_numpy()
    if not np.isfinite([nodes["threshold"], nodes["leaf_value"]]).all():
        raise ModelError("A tree holds a number that is not finite")
    if not np.isin(nodes["feature_ix"][is_split], range(features)).all():
        raise ModelError(f"A tree splits on an input beyond the model's {features}")

    trees = np.split(nodes, np.flatnonzero(np.diff(listed["tree_id"].to_numpy())) + 1)
    for tree in trees:
        splits = tree[tree["feature_ix"] != LEAF]
        children = [*splits["left_ix"].tolist(), *splits["right_ix"].tolist()]
        if not len(tree) or len(children) != len(
            set(children) & set(range(1, len(tree)))
        ):
            raise ModelError("Some nodes don't form a tree")
    return trees
