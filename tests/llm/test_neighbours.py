import math

import numpy as np
import pytest

from tests.llm import plain
from tests.llm.corpora import create_corpus_df
from tests.support import assert_same_rows, collect_tuples
from vigilake.llm.neighbours import (
    build_vector_index,
    compute_pruning_thresholds,
    measure_recall,
    nearest_neighbours,
    scan_block,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_vectors(count: int, dims: int = 48) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, dims))
    return centroids[rng.integers(40, size=count)] + rng.normal(0, 0.6, (count, dims))


def test_recall_and_exact_scores_on_skewed_data(spark):
    matrix = generate_clustered_vectors(3000) * np.arange(1, 3001)[:, None]
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings = create_corpus_df(
        spark, list(vectors.items()), schema=EMBEDDINGS_SCHEMA
    )
    index = build_vector_index(embeddings, block_rows=100)
    queries = index.vectors.where("vec_id % 25 = 0")
    actual = collect_tuples(nearest_neighbours(index, queries))
    expected = plain.find_nearest_neighbours(vectors, list(range(0, 3000, 25)))

    expected_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    hits = [
        row[3] == pytest.approx(expected_scores.get(row[::2]), abs=1e-12)
        for row in actual
    ]
    assert len(actual) == len(expected) and np.mean(hits) >= 0.9
    assert measure_recall(index, queries) == pytest.approx(np.mean(hits))
    assert [
        neighbour_id
        for query_id, _, neighbour_id, _ in sorted(actual)
        if query_id == 75
    ] == [0, 3, 6, 9, 12]
    assert index.probes < len(index.centroids) / 2
    assert index.blocks.selectExpr("max(size(vec_ids))").first()[0] < 150


def test_pruning_drops_most_candidates_and_keeps_true_neighbours():
    vectors = generate_clustered_vectors(2000, 64).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    dim_blocks = np.hsplit(vectors, 4)
    distances = 2 - 2 * vectors[:100] @ vectors.T
    radii = np.sort(distances)[:, 5]
    thresholds = compute_pruning_thresholds(64, 16, 0.001)
    queries = [block[:100] for block in dim_blocks]
    first_block_candidates, _ = scan_block(
        queries[:1], dim_blocks[:1], radii, thresholds[:1], 2000
    )
    assert len(first_block_candidates) < 0.1 * distances.size
    assert len(scan_block(queries, dim_blocks, radii, thresholds, 5)[0]) >= 0.98 * 600


def test_pruning_thresholds_match_significance_level():
    squares = np.random.default_rng(2).normal(size=(100_000, 40)) ** 2
    partial_ratios = squares.cumsum(axis=1)[:, [15, 31]] / squares.sum(
        axis=1, keepdims=True
    )
    assert (partial_ratios > compute_pruning_thresholds(40, 16, 0.01)[:2]).mean(
        axis=0
    ) == pytest.approx(0.01, rel=0.15)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [0.0, 2.0], 2: [0.0, -1.0], 3: [3.0, 4.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, valid_vectors[1]),
        (3, [9.0, 9.0]),
    ]
    rows += [(4, [-(2.0**600), 0.0])]
    index = build_vector_index(
        create_corpus_df(spark, rows, "vector", "score", schema=EMBEDDINGS_SCHEMA)
    )
    expected = plain.find_nearest_neighbours(
        valid_vectors | {4: [-1.0, 0.0]}, [0, 1, 2, 3, 4]
    )
    assert_same_rows(nearest_neighbours(index, index.vectors), expected)


def test_handles_empty_input(spark):
    index = build_vector_index(create_corpus_df(spark, [], schema=EMBEDDINGS_SCHEMA))
    assert collect_tuples(nearest_neighbours(index, index.vectors)) == []
