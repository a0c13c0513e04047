"""Test collision-counting embedding deduplication against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from shelfcast.llm import embedding_dedup, queries
from shelfcast.llm.embedding_dedup import Calibration, find_similar_vectors
from tests.llm.corpora import (
    find_component_roots,
    create_df,
    sort_rows,
    collect_sorted_tuples,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force(rows):
    ids = [row[0] for row in rows]
    unit_vectors = l2_normalize(np.array([row[1] for row in rows]))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    roots = find_component_roots(
        (ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))
    )
    counts = adjacency.sum(axis=1).tolist()
    return sort_rows(
        (i, n, roots.get(i, i), i not in roots) for i, n in zip(ids, counts)
    )


@pytest.mark.parametrize("cell_rows, block_rows", [(512, 2048), (100, 60)])
def test_matches_brute_force_with_skewed_clusters(
    spark, monkeypatch, cell_rows, block_rows
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(80, 32))[[0] * 150 + rng.integers(1, 80, 300).tolist()]
    matrix = (centroids + 0.22 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.1, 9, (450, 1)
    )
    matrix = np.vstack([matrix, matrix[140:160], matrix[140:160]])
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    result_df = find_similar_vectors(
        create_df(spark, rows, VECTORS_SCHEMA), recall=1 - 1e-7
    )
    assert collect_sorted_tuples(result_df) == brute_force(rows)


def test_calibration_meets_target_recall_and_prunes_most_pairs():
    rng, num_pairs = np.random.default_rng(1), 2000
    vectors = l2_normalize(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    neighbours = 0.95 * vectors + np.sqrt(1 - 0.95**2) * orthogonal
    calibration = Calibration.for_recall(0.99, 0.95, rows=10**9, seed=42)
    query_ix, candidate_ix = np.hstack(
        list(map(np.stack, calibration.candidates(vectors, neighbours)))
    )
    shares_cell = (calibration.cells(vectors) == calibration.cells(neighbours)).any(
        axis=1
    )
    assert (
        shares_cell[candidate_ix[query_ix == candidate_ix]].sum() >= 0.985 * num_pairs
    )
    assert len(candidate_ix) - num_pairs < 0.001 * num_pairs**2


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, -float("inf")],
    ]
    rows = list(enumerate(invalid_vectors * 2))
    rows += [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (23, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
        (24, [1.0] * 5000),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 23, 23, 24]]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 21, 22, None)]
    assert collect_sorted_tuples(
        find_similar_vectors(create_df(spark, rows, VECTORS_SCHEMA))
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(create_df(spark, [], VECTORS_SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_shop):
    rows = collect_sorted_tuples(
        queries.table(spark, sample_shop, "embeddings"), "vec_id", "embedding"
    )
    result_df = queries.embedding_near_dedup(spark, sample_shop)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert collect_sorted_tuples(result_df) == brute_force(rows)
