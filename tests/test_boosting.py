"""Tests for the tree learners: fitted results are correct and depend only on the input rows."""

import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfcast.models import trees
from shelfcast.models.ensemble import TreeEnsemble
from shelfcast.operators import splits
from shelfcast.operators.features import MODEL_INPUTS, add_features
from shelfcast.session import (
    materialize_as_parquet,
    small_batches,
    create_small_dataframe,
)
from shelfcast.sources import schemas
from tests.shops import LAST_DAY, make_clean_history


@pytest.fixture(scope="module")
def train_and_test(spark):
    history_df = create_small_dataframe(
        spark, make_clean_history(skus=25, days=400), schemas.DAYS
    )
    matrix_df = splits.build_model_matrix(
        add_features(history_df), splits.sku_codes(history_df), LAST_DAY
    )
    return splits.split_train_test(materialize_as_parquet(matrix_df))


def depth(tree: np.ndarray, node: int = 0) -> int:
    feature, _, left, right, _ = tree[node]
    return (
        0 if feature == trees.LEAF else 1 + max(depth(tree, left), depth(tree, right))
    )


def as_arrays(df) -> tuple[np.ndarray, np.ndarray]:
    pdf = df.toPandas()
    return pdf[MODEL_INPUTS].to_numpy(float).T, pdf["sales"].to_numpy(float)


def test_leaf_cooccurrences_match_brute_force():
    rng = np.random.default_rng(0)
    leaf_counts = [3, 1, 31, 300, 2]
    leaf_indices = [
        (rng.zipf(2, 5000) % size).astype(np.min_scalar_type(size))
        for size in leaf_counts
    ]
    residuals = rng.normal(size=5000)
    previous_one_hot = np.ones((5000, 1))
    actual = trees.leaf_cooccurrences(leaf_indices, leaf_counts, residuals)
    for leaves, size, (residual_sums, cooccurrences) in zip(
        leaf_indices, leaf_counts, actual, strict=True
    ):
        one_hot = np.eye(size)[leaves]
        assert residual_sums == pytest.approx(residuals @ one_hot)
        assert np.array_equal(cooccurrences, one_hot.T @ previous_one_hot)
        previous_one_hot = np.hstack([previous_one_hot, one_hot])


def test_leaf_cooccurrences_use_fewer_bincount_calls_than_tree_pairs(monkeypatch):
    leaf_indices = list(np.random.default_rng(0).integers(0, 4, (40, 3000), np.uint8))
    one_hot = np.hstack(
        [np.ones((3000, 1)), *[np.eye(4)[leaves] for leaves in leaf_indices]]
    )
    expected = one_hot.T @ one_hot
    bincount_spy = Mock(wraps=np.bincount)
    monkeypatch.setattr(np, "bincount", bincount_spy)
    actual = trees.leaf_cooccurrences(leaf_indices, [4] * 40, np.ones(3000))
    for offset, (_, cooccurrences) in zip(range(1, 161, 4), actual, strict=True):
        assert np.array_equal(cooccurrences, expected[offset : offset + 4, :offset])
    assert bincount_spy.call_count < 40 * 39 / 2 / 4


def test_small_batches_sends_large_rows_individually_until_last_context_exits(spark):
    large_rows_df = spark.range(3, numPartitions=1).select(
        F.repeat(F.col("id").cast("string"), 6_000_000)
    )

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    def collect_batch_sizes() -> list[int]:
        return [
            batch.rows
            for batch in large_rows_df.mapInArrow(count_rows, "rows long").collect()
        ]

    with small_batches(spark):
        with small_batches(spark):
            assert collect_batch_sizes() == [1, 1, 1]
        assert collect_batch_sizes() == [1, 1, 1]
    assert collect_batch_sizes() == [3]


def make_stumps(split_points: list[tuple[int, float]]) -> list[np.ndarray]:
    return [
        np.array(
            [(*split, 1, 2, 0.0), trees.make_leaf(i), trees.make_leaf(-1 / i)],
            trees.NODE,
        )
        for i, split in enumerate(split_points, 1)
    ]


@pytest.mark.parametrize(("thresholds", "width"), [(60, 1), (300, 2)])
def test_large_ensemble_rank_encodes_inputs_without_changing_scores(
    monkeypatch, thresholds, width
):
    model = make_stumps(
        [(feature, i / 2) for i in range(thresholds) for feature in (0, 2)]
    )
    values = np.append(np.arange(-2, 700) / 4, [np.nan, np.inf, -np.inf, -0.0])
    inputs = np.array([values, values, values[::-1]])
    expected = sum(
        tree["leaf_value"][trees.reached_leaves(tree, inputs)] for tree in model
    )
    traversal_spy = Mock(wraps=trees.reached_leaves)
    monkeypatch.setattr(trees, "reached_leaves", traversal_spy)
    assert np.array_equal(trees.sum_leaf_values(model, inputs), expected)
    assert {call.args[1].itemsize for call in traversal_spy.call_args_list} == {width}


def test_large_model_passes_features_to_udf_as_single_array(spark, capsys):
    model = TreeEnsemble(
        ["lag_1", "month"], make_stumps([(i % 2, i) for i in range(70)])
    )
    features_df = spark.range(25_000, numPartitions=1).selectExpr(
        "id % 90 lag_1", "nullif(id, 5) month"
    )
    scored_df = model.score(features_df)
    ids = np.arange(25_000.0)
    expected = trees.sum_leaf_values(model.trees, [ids % 90, ids * (ids != 5)])
    assert np.array_equal(scored_df.toPandas()["predicted_sales"], expected)
    scored_df.explain()
    assert "tree_score(array(" in capsys.readouterr().out
