"""Tests for the posting-list index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from daybook.llm.centroids import CentroidGraph, balanced_centroids, find_k_nearest
from daybook.llm.neighbours import IndexSettings, PostingIndex
from daybook.llm.queries import nearest_embeddings
from tests.llm.corpora import read_parquet_rows, table, with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result, points, query_ids):
    """Return recall@10, asserting that the returned neighbours have exact ranks and scores."""
    rows, hits = sorted(result.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, rank) for q in query_ids for rank in range(1, 11)
    ]
    for i, query_id in enumerate(query_ids):
        neighbours = rows[10 * i : 10 * i + 10]
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        distances[query_id] = np.inf
        expected = sorted((distances[row.vec_id], row.vec_id) for row in neighbours)
        assert [(row.score, row.vec_id) for row in neighbours] == expected
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / len(rows)


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 24))
    return centres[rng.integers(40, size=count)] + rng.normal(0, 0.5, (count, 24))


def test_query_meets_recall_target(spark, medium):
    rows = sorted(
        read_parquet_rows(medium, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_embeddings(spark, medium), points, range(0, len(rows), 100)
        )
        >= 0.9
    )


def test_sampled_index_probes_few_lists_and_handles_skew(spark):
    points = generate_clustered_vectors(9000)
    points[::3] = points[0]
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = PostingIndex(
        vectors, IndexSettings(3000, sample_rows_per_list=16, tile_rows=1000)
    )
    assert (
        index.postings.select("vec_id").distinct().count()
        == 9000
        < index.list_sizes.sum()
    )
    assert index.reach(10, 0.97)[0] < len(index.list_sizes) / 4
    neighbours = index.search(vectors.filter("vec_id % 50 = 0"))
    assert compute_recall(neighbours, points, range(0, 9000, 50)) > 0.95


def test_exhaustive_search_is_exact_with_ties_and_many_queries(spark):
    points = np.random.default_rng(1).integers(1, 4, (600, 5)).astype(float)
    vectors = table(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = PostingIndex(vectors, IndexSettings(sample_rows_per_list=8, tile_rows=250))
    assert compute_recall(index.search(vectors, recall=1), points, range(600)) == 1


def test_posting_lists_are_balanced_and_graph_finds_nearest_centroids():
    points = generate_clustered_vectors(8000)
    centroids = balanced_centroids(points, 16)
    sizes = np.bincount(find_k_nearest(points, centroids, 1)[0][:, 0])
    assert sizes.max() < 3 * sizes.mean()
    graph_neighbours = CentroidGraph(centroids).search(points[:200], 10)[0]
    assert (
        graph_neighbours == find_k_nearest(points[:200], centroids, 10)[0]
    ).mean() > 0.99


def test_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, 1.0, 1.0]]
    invalid_vectors += [[1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 4.0]),
        (2, [4.0, 4.0]),
        (2, [9.0, 9.0]),
        (3, [1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors = with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))
    neighbours = PostingIndex(vectors).search(
        vectors.filter("vec_id = 1 or vec_id >= 10")
    )
    assert sorted(neighbours.collect()) == [(1, 1, 3, 0.0), (1, 2, 2, 5.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_neighbours(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert PostingIndex(vectors).search(vectors).count() == 0
