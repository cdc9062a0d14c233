"""Tests for the vector index, using brute-force search as the reference."""

from collections import defaultdict

import numpy as np
import pytest

from matchlake.llm.centroids import NO_LIST, CentroidGraph, SearchParams
from matchlake.llm.neighbours import build_index, calibrate_search_params, search
from tests.llm.support import documents

SCHEMA = "vec_id bigint, embedding array<double>"
EXHAUSTIVE_SEARCH = SearchParams(width=10_000, ratio=np.inf)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    return centres[rng.zipf(1.5, count) % 30] + 0.25 * rng.normal(size=(count, 16))


def brute_force_top_k(vectors, query_id, k):
    scores = l2_normalize(vectors) @ l2_normalize(vectors[query_id])
    ranked_ids = np.argsort(-scores.round(12), kind="stable")
    return [
        (vec_id, scores[vec_id]) for vec_id in ranked_ids[ranked_ids != query_id][:k]
    ]


def group_by_query(results_df):
    neighbours = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours[row.query_id].append(
            (row.vec_id, pytest.approx(row.score, abs=1e-13))
        )
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_posting_lists_are_balanced_replicated_at_boundaries_and_pruned_by_ratio():
    vectors = l2_normalize(generate_clustered_vectors(6400)).astype(np.float32)
    graph = CentroidGraph.fit(vectors, 100, max_replicas=4, replica_ratio=1.3)
    list_ids = graph.lists_of(vectors)
    replica_counts = (list_ids != NO_LIST).sum(axis=1)
    assert np.bincount(list_ids[:, 0]).max() < 2 * 64 and (
        replica_counts.min(),
        replica_counts.max(),
    ) == (1, 4)
    assert (
        np.mean(
            [graph.search(vector, 8)[0][0] for vector in vectors[:200]]
            == list_ids[:200, 0]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                len(graph.probe(vector, SearchParams(100, 2.0)))
                for vector in vectors[:200]
            ]
        )
        < 25
    )


@pytest.mark.parametrize(
    "vectors",
    [
        generate_clustered_vectors(6000),
        np.random.default_rng(1).normal(size=(6000, 48)),
    ],
    ids=len,
)
def test_recall(spark, vectors):
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    search_params, sample_recall = calibrate_search_params(index, queries_df, 5)
    neighbours = group_by_query(search(index, queries_df, 5, search_params))
    hits = [
        pair in neighbours[query_id]
        for query_id in range(0, 6000, 10)
        for pair in brute_force_top_k(vectors, query_id, 5)
    ]
    assert np.mean(hits) > 0.94 and sample_recall == pytest.approx(
        np.mean(hits), abs=0.03
    )
    assert search_params.width < len(index.graph.centroids)


def test_exhaustive_search_is_exact_with_duplicates_ties_and_small_pages(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8))
    vectors[::3], vectors[1:40:3] = (
        vectors[0],
        vectors[1] * 2.0 ** np.arange(13)[:, None],
    )
    rows = [*enumerate(vectors.tolist()), (5, vectors[5].tolist())]
    vectors_df = documents(
        spark, rows, SCHEMA, clashing=["score", "rank", "shard", "lists", "query_id"]
    )
    neighbours = group_by_query(
        search(
            build_index(vectors_df, list_size=8),
            vectors_df.filter("vec_id < 60"),
            5,
            EXHAUSTIVE_SEARCH,
            page_rows=128,
        )
    )
    assert neighbours == {
        query_id: brute_force_top_k(vectors, query_id, 5) for query_id in range(60)
    }


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
    ]
    rows = [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (3, [-1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=4),
    ]
    vectors_df = documents(spark, rows, SCHEMA)
    index = build_index(vectors_df)
    neighbours = group_by_query(
        search(index, vectors_df, 5, calibrate_search_params(index, vectors_df, 5)[0])
    )
    assert neighbours == {
        1: [(2, 0.6), (3, -1)],
        2: [(1, 0.6), (3, -0.6)],
        3: [(2, -0.6), (1, -1)],
    }
    assert (
        search(
            index,
            vectors_df.limit(0),
            5,
            calibrate_search_params(index, vectors_df.limit(0), 5)[0],
        ).count()
        == 0
    )


def test_empty_index(spark):
    index = build_index(documents(spark, [], SCHEMA))
    query_df = documents(spark, [(1, [1.0, 2.0])], SCHEMA)
    assert (
        search(
            index, query_df, 5, calibrate_search_params(index, query_df, 5)[0]
        ).count()
        == 0
    )
