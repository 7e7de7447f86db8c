"""Tests for the k-NN graph index and approximate nearest neighbor search against brute force."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from citeweave.llm import neighbor_search, queries
from citeweave.llm.neighbor_search import Search
from citeweave.llm.nn_descent import Descent
from citeweave.sources.storage import create_small_table
from tests.support import collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def assert_recall(
    results: list[tuple], ids, vectors, query_ids, min_recall: float
) -> None:
    """Assert that scores are exact and sorted, and that recall@5 is at least ``min_recall``."""
    unit_vectors = dict(
        zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    neighbors_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in results:
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[vec_id], abs=1e-12
        )
        neighbors_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbors_by_query[query_id])
    assert sorted(neighbors_by_query) == sorted(query_ids)
    hits = []
    for query_id, neighbors in neighbors_by_query.items():
        true_neighbors = sorted(
            (-unit_vectors[query_id] @ unit_vectors[i], i) for i in ids if i != query_id
        )[:5]
        assert neighbors == sorted(neighbors) and len(neighbors) == len(true_neighbors)
        hits += [
            vec_id in {entry[1] for entry in neighbors} for _, vec_id in true_neighbors
        ]
    assert np.mean(hits) >= min_recall


def test_recall_on_sample_data(spark, large_sample):
    table = pq.read_table(f"{large_sample}/embeddings.parquet")
    ids = table["vec_id"].to_pylist()
    vectors = np.array(table["embedding"].to_pylist())
    results = collect_sorted(queries.nearest_embeddings(spark, large_sample))
    assert_recall(results, ids, vectors, [i for i in ids if i % 50 == 0], 0.95)


def test_sparse_graph_handles_duplicates_and_dense_cluster(spark, as_if_huge):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 8))
    vectors[::3] = vectors[0]
    vectors[1::5] = vectors[1] + rng.normal(0, 0.1, (300, 8))
    df = create_small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = neighbor_search.build_index(df, Descent(degree=8))
    results_df = neighbor_search.find_nearest_neighbors(
        index, df.filter("vec_id % 7 = 0"), 5, Search(beam=24)
    )
    assert_recall(
        collect_sorted(results_df), range(1500), vectors, range(0, 1500, 7), 0.95
    )


@pytest.mark.parametrize("degree, scanned", [(12, False), (2, True)])
def test_meets_recall_target_when_initial_beam_is_too_narrow(
    spark, caplog, degree, scanned
):
    """Search widens the beam for a sparse graph and falls back to a full scan for a disconnected one."""
    vectors = np.random.default_rng(1).normal(size=(13_000, 32))
    df = create_small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = neighbor_search.build_index(df, Descent(degree=degree))
    with caplog.at_level("INFO", neighbor_search.__name__):
        results_df = neighbor_search.find_nearest_neighbors(
            index, df.filter("vec_id % 200 = 0"), 5, Search(beam=24)
        )
    assert_recall(
        collect_sorted(results_df), range(13_000), vectors, range(0, 13_000, 200), 0.95
    )
    assert ("every row" in caplog.text) == scanned


def test_distinguishes_near_duplicate_vectors(spark):
    """One near-duplicate cluster fits within the beam width and the other exceeds it."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(900, 64))
    vectors[:100] = vectors[0] + rng.normal(0, 0.003, (100, 64))
    vectors[100:600] = vectors[100] + rng.normal(0, 0.003, (500, 64))
    df = create_small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = neighbor_search.build_index(df)
    results_df = neighbor_search.find_nearest_neighbors(
        index, df.filter("vec_id % 10 = 0"), 5
    )
    assert_recall(collect_sorted(results_df), range(900), vectors, range(0, 900, 10), 1)


def test_top_k_results_are_deduplicated_by_id(spark):
    angles = [
        (0, 0.0),
        *((1, n / 100) for n in range(1, 41)),
        *((n, n / 2) for n in range(2, 6)),
    ]
    rows = [(vec_id, [np.cos(angle), np.sin(angle)]) for vec_id, angle in angles]
    df = create_small_table(spark, rows, VECTOR_SCHEMA)
    index = neighbor_search.build_index(df)
    results_df = neighbor_search.find_nearest_neighbors(
        index, df.filter("vec_id = 0"), 3
    )
    assert collect_sorted(results_df.select("rank", "vec_id")) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_ignores_invalid_and_duplicate_rows(spark):
    valid_rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [2.0, 0.0]), (4, [-1.0, 1.0])]
    ignored_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [np.nan, 1.0]),
    ]
    ignored_rows += [
        (10, [-np.inf, 1.0]),
        (11, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
        valid_rows[0],
    ]
    df = create_small_table(spark, valid_rows + ignored_rows, VECTOR_SCHEMA).selectExpr(
        "*", "0 AS vertex", "0 AS score"
    )
    results = collect_sorted(
        neighbor_search.find_nearest_neighbors(neighbor_search.build_index(df), df, 5)
    )
    ids, vectors = zip(*valid_rows)
    assert_recall(results, ids, np.array(vectors), ids, 1)


def test_empty_table(spark):
    df = create_small_table(spark, [], VECTOR_SCHEMA)
    assert (
        neighbor_search.find_nearest_neighbors(
            neighbor_search.build_index(df), df, 5
        ).count()
        == 0
    )
