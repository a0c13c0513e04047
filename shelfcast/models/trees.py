"""Vectorized NumPy routines for regression trees, run inside Spark tasks.

A tree is an array of `NODE` records with the root first. `inputs` has shape (n_features, n_rows).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

LEAF = -1
NODE = np.dtype(
    [
        ("feature_ix", "i4"),
        ("threshold", "f8"),
        ("left_ix", "i4"),
        ("right_ix", "i4"),
        ("leaf_value", "f8"),
    ]
)
BINS = 255

# Sized so that the pairwise code counts of two bundles fit in one core's CPU cache.
_MAX_BUNDLE_CODES = 320

# Approximate number of trees at which quantizing the inputs breaks even.
_MIN_RANKED_TREES = 50


def make_leaf(value: float = 0.0) -> tuple:
    """Create a leaf node with the given value."""
    return LEAF, 0.0, LEAF, LEAF, value


def to_input_matrix(batches: Sequence[pa.ListArray]) -> np.ndarray:
    """Build `inputs` from an array<double> column, which Spark converts faster than wide rows."""
    parts = [
        np.asarray(rows.flatten()).reshape(len(rows), -1).T
        for rows in batches
        if len(rows)
    ]
    return np.concatenate(
        parts, axis=1, out=np.empty((len(parts[0]), sum(map(len, batches))))
    )


def reached_leaves(tree: np.ndarray, inputs: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf node index, taking the left branch when value <= threshold."""
    node_ids = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
    return _predict_leaf_labels(tree, inputs, node_ids).astype(np.intp)


def _predict_leaf_labels(
    tree: np.ndarray, inputs: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return the label of each row's leaf node."""
    nodes = tree.tolist()
    input_type = inputs[0].dtype.type
    preorder, stack, subtree_labels = [], [0], {}
    while stack:
        preorder.append(stack.pop())
        feature, _, left, right, _ = nodes[preorder[-1]]
        if feature != LEAF:
            stack += [left, right]
    for node in reversed(preorder):
        feature, threshold, left, right, _ = nodes[node]
        if feature == LEAF:
            subtree_labels[node] = labels[node]
        else:
            left_labels = subtree_labels.pop(left)
            right_labels = subtree_labels.pop(right)
            goes_left = (inputs[feature] <= input_type(threshold)).view(np.uint8)
            # A bitwise select avoids the per-row branch of `np.where`.
            subtree_labels[node] = right_labels ^ (
                (left_labels ^ right_labels) * goes_left
            )
    return np.broadcast_to(subtree_labels[0], len(inputs[0]))


def sum_leaf_values(
    trees: Sequence[np.ndarray], inputs: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros(len(inputs[0]))
    if len(trees) >= _MIN_RANKED_TREES:
        trees, inputs = _quantize_by_thresholds(trees, inputs)
    for tree in trees:
        total += tree["leaf_value"].take(reached_leaves(tree, inputs))
    return total


def _quantize_by_thresholds(
    trees: Sequence[np.ndarray], inputs: Sequence[np.ndarray]
) -> tuple:
    """Quantize trees and inputs by replacing each value with the number of thresholds below it.

    Decision paths are unchanged, but most splits compare one byte instead of eight.
    """
    nodes = np.concatenate(trees, dtype=NODE)
    ranks = []
    for feature, values in enumerate(inputs):
        uses_feature = nodes["feature_ix"] == feature
        thresholds, inverse = np.unique(
            nodes["threshold"][uses_feature], return_inverse=True
        )
        nodes["threshold"][uses_feature] = inverse
        ranks.append(
            thresholds.searchsorted(values).astype(np.min_scalar_type(len(thresholds)))
        )
    return np.split(nodes, np.cumsum([len(tree) for tree in trees[:-1]])), np.array(
        ranks
    )


def leaf_nodes(tree: np.ndarray) -> np.ndarray:
    """Return the indices of the leaf nodes."""
    return np.flatnonzero(tree["feature_ix"] == LEAF)


def leaf_cooccurrences(
    leaf_ids: Sequence[np.ndarray], sizes: Sequence[int], residual: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tree's per-leaf residual sums and leaf co-occurrence matrix.

    `leaf_ids` holds each sample's leaf index in each tree. The matrix has one row per leaf: the
    leaf's sample count, followed by its co-occurrence count with each leaf of the preceding trees.
    """
    paths, counts, sums = _aggregate_by_path(leaf_ids, residual)
    prev_bundles = []
    dtype = np.float32 if len(residual) <= 2**24 else np.float64
    for tree_ids, codes, indicator in _bundle_trees(paths, sizes):
        # Count samples per pair of bundle codes first, then roll those counts up to leaf pairs.
        # The counts are integers, so the floating-point matrix products stay exact.
        n_codes = indicator.shape[1]
        indicator = indicator.astype(dtype)
        weighted = indicator * np.bincount(codes, counts, n_codes)
        blocks = [weighted.sum(axis=1, keepdims=True)]
        for prev_codes, prev_indicator in prev_bundles:
            pairs = np.bincount(
                prev_codes * n_codes + codes, counts, prev_indicator.shape[1] * n_codes
            )
            blocks.append(
                indicator
                @ (prev_indicator @ pairs.astype(dtype).reshape(-1, n_codes)).T
            )
        matrix = np.hstack([*blocks, weighted @ indicator.T]).astype(np.int64)
        n_prev_cols = matrix.shape[1] - len(indicator)
        offset = 0
        for tree_id in tree_ids:
            cooccurrences = matrix[
                offset : offset + sizes[tree_id], : n_prev_cols + offset
            ]
            yield np.bincount(paths[tree_id], sums, sizes[tree_id]), cooccurrences
            offset += sizes[tree_id]
        prev_bundles.append((codes, indicator))


def _bundle_trees(paths: Sequence[np.ndarray], sizes: Sequence[int]) -> Iterator[tuple]:
    """Greedily bundle adjacent trees, up to `_MAX_BUNDLE_CODES` distinct leaf combinations.

    Yields the tree indices, a code for each path's leaf combination, and a leaf-by-code indicator
    matrix that is 1 where the code includes the leaf.
    """
    bundle = None
    for tree_id, (leaves, size) in enumerate(zip(paths, sizes)):
        if bundle:
            tree_ids, codes, indicator = bundle
            joint = codes * size + leaves
            seen = np.bincount(joint) > 0
            if seen.sum() <= _MAX_BUNDLE_CODES:
                prev_codes, new_leaves = np.divmod(np.flatnonzero(seen), size)
                indicator = np.vstack(
                    [indicator[:, prev_codes], np.eye(size)[:, new_leaves]]
                )
                bundle = (
                    [*tree_ids, tree_id],
                    (seen.cumsum(dtype="i4") - 1).take(joint),
                    indicator,
                )
                continue
            yield bundle
        bundle = [tree_id], leaves.astype("i4"), np.eye(size)
    yield bundle


def _aggregate_by_path(leaf_ids: Sequence[np.ndarray], residual: np.ndarray) -> tuple:
    """Group rows by their leaf in every tree; return leaf indices, row counts and residual sums."""
    # The hash only makes equal rows adjacent. A collision may split a group, which is harmless.
    hashes = np.zeros(len(residual), np.uint32)
    for leaves in leaf_ids:
        hashes *= 1_000_003
        hashes += leaves
    # Sorting packed (hash, row index) keys is several times faster than a stable `argsort`.
    sort_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    order = np.sort(sort_keys).astype(np.uint32).astype(np.intp)
    paths = [leaves.take(order) for leaves in leaf_ids]
    is_start = np.arange(len(order)) == 0
    for leaves in paths:
        is_start[1:] |= leaves[1:] != leaves[:-1]
    starts = np.flatnonzero(is_start)
    counts = np.diff(starts, append=len(order)).astype(float)
    return (
        [leaves.take(starts) for leaves in paths],
        counts,
        np.add.reduceat(residual[order], starts),
    )


def bin_edges(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the upper edges of `BINS` quantile bins, given sorted values and their row counts.

    Unused bins are padded with infinity.
    """
    if len(values) > BINS:
        quantile = (rows.cumsum() * BINS - 1) // rows.sum()
        values = values[np.diff(quantile, append=BINS) > 0]
    return np.append(values, [np.inf] * (BINS - len(values)))


def find_best_splits(
    rows: np.ndarray, sums: np.ndarray, min_leaf_rows: int
) -> list[tuple]:
    """Return each leaf's best split as (gain, last left bin, whether the left child is no larger).

    `rows` and `sums` are histograms of row counts and residuals, with shape (n_leaves, n_bins).
    Gain is the reduction in squared error, or 0 if no split has `min_leaf_rows` on both sides.
    """
    left_rows = rows.cumsum(axis=1)
    left_sums = sums.cumsum(axis=1)
    total_rows = left_rows[:, -1:]
    right_rows = total_rows - left_rows
    centered_sums = left_sums - left_rows * left_sums[:, -1:] / total_rows
    is_valid = np.minimum(left_rows, right_rows) >= max(min_leaf_rows, 1)
    gains = (
        is_valid * centered_sums**2 * total_rows / np.maximum(left_rows * right_rows, 1)
    )
    bins = gains.argmax(axis=1)
    best = np.arange(len(bins)), bins
    return list(
        zip(
            gains[best].tolist(),
            bins.tolist(),
            (left_rows <= right_rows)[best].tolist(),
        )
    )
