"""Test approximate nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from routeloom.llm.neighbours import (
    IndexSettings,
    build_index,
    load_index,
    measure_recall,
    save_index,
    search,
    searching,
)
from routeloom.llm.neighbours.centroids import CentroidGraph, fit_balanced_centroids
from tests.llm.support import table, with_colliding_columns
from tests.support.comparing import collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SMALL_LIST_SETTINGS = IndexSettings(list_size=32)


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, pytest.approx(distances[vec_id]))
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return rows


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(20, 12))[rng.zipf(1.5, count) % 20] * 6 + rng.normal(
        size=(count, 12)
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(4_000),
        np.random.default_rng(0).normal(size=(4_000, 48)),
    ],
)
def test_reaches_90_percent_recall_probing_a_subset_of_lists(spark, vectors):
    embeddings = table(spark, enumerate(vectors), VECTORS_SCHEMA)
    index = build_index(embeddings, SMALL_LIST_SETTINGS)
    queries = embeddings.filter("vec_id % 40 = 0")
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_neighbours(
            vectors, range(0, 4_000, 40)
        )
    }
    actual = collect_sorted_tuples(search(index, queries))
    recall = len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) / len(ground_truth)
    assert len(actual) == len(ground_truth)
    assert 0.9 <= recall == pytest.approx(measure_recall(index, queries))
    assert all(
        score == pytest.approx(math.dist(vectors[query_id], vectors[vec_id]))
        for query_id, _, vec_id, score in actual
    )

    assert index.home_sizes.sum() == 4_000 < index.sizes.sum() <= 4 * 4_000
    probe_counts = [
        len(index.graph.value.select(query, index.ratio, index.home_sizes, 11))
        for query in vectors[::40]
    ]
    assert np.mean(probe_counts) < len(index.sizes) * 0.6


def test_list_sizes_are_balanced_for_skewed_clusters():
    vectors = generate_clustered_vectors(6_000)
    sizes = np.bincount(
        CentroidGraph(fit_balanced_centroids(vectors, 60)).assign(vectors, 1)[:, 0]
    )
    assert sizes.max() < 2.5 * sizes.mean()


def test_graph_search_finds_nearest_centroid_without_full_scan():
    points = np.random.default_rng(2).normal(size=(4_050, 6))
    graph = CentroidGraph(points[50:])
    for query in points[:50]:
        visited, _ = graph.walk(query, 1.1)
        assert visited[0] == np.linalg.norm(graph.centroids - query, axis=1).argmin()
        assert len(visited) < 1_000


def test_splits_duplicate_vectors_across_tiles_and_breaks_ties_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(searching, "TILE_VECTORS", 40)
    monkeypatch.setattr(searching, "TILE_QUERIES", 4)
    vectors = generate_clustered_vectors(900)
    vectors[::3] = vectors[0]
    embeddings = table(spark, enumerate(vectors), VECTORS_SCHEMA)
    neighbours_df = search(
        build_index(embeddings, SMALL_LIST_SETTINGS),
        embeddings.filter("vec_id % 30 = 0"),
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_neighbours(
        vectors, range(0, 900, 30)
    )


def test_probes_more_lists_until_there_are_enough_candidates(spark):
    vectors = generate_clustered_vectors(800)
    embeddings = table(spark, enumerate(vectors), VECTORS_SCHEMA)
    neighbours_df = search(
        build_index(embeddings, IndexSettings(list_size=16)), embeddings.limit(1), k=799
    )
    assert collect_sorted_tuples(neighbours_df) == brute_force_neighbours(
        vectors, range(1), 799
    )


def test_indexes_vectors_outside_training_sample(spark):
    index = build_index(
        table(spark, enumerate(generate_clustered_vectors(2_000)), VECTORS_SCHEMA),
        IndexSettings(16, sample_components=1_200),
    )
    assert len(index.sizes) <= 6
    assert index.home_sizes.sum() == 2_000


@pytest.mark.parametrize("count", [0, 600])
def test_reloaded_index_returns_same_results(spark, tmp_path, count):
    embeddings = table(
        spark, enumerate(generate_clustered_vectors(count)), VECTORS_SCHEMA
    )
    index = build_index(embeddings, SMALL_LIST_SETTINGS)
    queries = embeddings.filter("vec_id % 20 = 0")
    save_index(index, str(tmp_path))
    actual = collect_sorted_tuples(search(load_index(spark, str(tmp_path)), queries))
    assert len(actual) == count // 2
    assert actual == collect_sorted_tuples(search(index, queries))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, math.nan],
        [1, -math.inf],
        [1, 2, 3],
    ]
    rows = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [4, 4]),
        (2, [9, 9]),
        (3, [1, 1]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = with_colliding_columns(
        table(spark, rows, VECTORS_SCHEMA), "score", "query_id"
    )
    assert collect_sorted_tuples(
        search(build_index(embeddings), embeddings.filter("vec_id != 3"))
    ) == [
        *[(1, 1, 3, 1.0), (1, 2, 2, 5.0)],
        *[(2, 1, 3, math.sqrt(18)), (2, 2, 1, 5.0)],
    ]
    single_vector_df = embeddings.filter("vec_id = 3")
    assert search(build_index(single_vector_df), single_vector_df).isEmpty()
