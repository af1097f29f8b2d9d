import math

import numpy as np
import pytest

from claimtrail.llm import queries
from claimtrail.llm.centroids import CentroidGraph, fit_balanced_centroids
from claimtrail.llm.neighbours import (
    IndexSettings,
    _prune_duplicate_postings,
    build_index,
    search_index,
)
from claimtrail.llm.vectors import normalize_rows
from tests.llm import plain
from tests.llm.corpus import read_table_rows, add_conflicting_columns
from tests.support import create_df, get_executed_plan, collect_sorted_rows


def create_embeddings_df(spark, rows):
    return add_conflicting_columns(
        create_df(spark, list(rows), "vec_id long, embedding array<double>")
    )


def compute_recall(results: list[tuple], vectors: dict) -> float:
    ground_truth = plain.find_nearest_neighbours(
        vectors, [key for key in vectors if key % 50 == 0]
    )
    cosines = {
        (query_id, vec_id): cosine
        for query_id, neighbours in ground_truth.items()
        for vec_id, cosine in neighbours
    }
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in sorted(ground_truth) for rank in range(1, 6)
    ]
    score_errors = [
        score - cosines[query_id, vec_id]
        for query_id, _, vec_id, score in results
        if (query_id, vec_id) in cosines
    ]
    assert np.abs(score_errors).max() < 1e-12
    return len(score_errors) / len(cosines)


def test_centroids_stay_balanced_with_dense_cluster():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(
        np.vstack([rng.normal(size=(2000, 8)), 1 + 0.01 * rng.normal(size=(1000, 8))])
    )
    sizes = np.bincount(
        (vectors @ fit_balanced_centroids(vectors, 30).T).argmax(axis=1)
    )
    assert len(sizes) == 30 and sizes.max() < 200


def test_graph_search_finds_centroids_within_ratio_without_full_scan():
    rng = np.random.default_rng(2)
    graph = CentroidGraph(normalize_rows(rng.normal(size=(2000, 5))))
    for query in normalize_rows(rng.normal(size=(20, 5))):
        (visited, n_within_ratio), distances = graph.search(query, 3), graph.distances(
            query
        )
        assert (
            set(visited[:n_within_ratio])
            == set(np.flatnonzero(distances <= 3 * distances.min()))
            and len(visited) < 1000
        )


def test_only_boundary_vectors_are_replicated():
    _, assignment_mask = CentroidGraph(np.eye(3)).assign(
        normalize_rows(np.array([[1, 0.95, 0], [1, 0.1, 0]])), 3, 1.2
    )
    assert assignment_mask.tolist() == [[True, True, False], [True, False, False]]


def test_search_handles_clustered_vectors_with_duplicate_skew_and_small_blocks(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(20, 12))[rng.integers(20, size=1500)] + 0.3 * rng.normal(
        size=(1500, 12)
    )
    rows[::3] = rows[0]
    vectors = dict(enumerate(rows.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index = build_index(
        embeddings_df, IndexSettings(block_rows=64, sample_values=12 * 600)
    )
    results = collect_sorted_rows(
        search_index(index, embeddings_df.where("vec_id % 50 = 0"))
    )
    assert index.home_sizes.sum() == 1500 and compute_recall(results, vectors) >= 0.9
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 150] == [
        0,
        3,
        6,
        9,
        12,
    ]
    assert [vec_id for query_id, _, vec_id, _ in results if query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]
    assert _prune_duplicate_postings(
        index
    ).count() == 1000 + 6 and "WindowGroupLimit" in get_executed_plan(
        _prune_duplicate_postings(index)
    )


def test_search_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e200, 0.0]),
        (2, [0.0, 1e-200]),
        (2, [0.0, 1e-200]),
        (3, [0.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    results = collect_sorted_rows(
        search_index(
            build_index(embeddings_df),
            embeddings_df.where("vec_id = 0 OR vec_id >= 10"),
        )
    )
    assert results == [(0, 1, 2, 0.0), (0, 2, 3, 0.0), (0, 3, 1, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    result_df = search_index(
        build_index(create_embeddings_df(spark, rows)),
        create_embeddings_df(spark, rows),
    )
    assert result_df.isEmpty() and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_query_recall_is_at_least_90_percent(spark, test_data):
    source_dir = str(test_data / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(source_dir, "embeddings")
    }
    assert (
        compute_recall(
            collect_sorted_rows(queries.nearest_neighbours(spark, source_dir)), vectors
        )
        >= 0.9
    )
