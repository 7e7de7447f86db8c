"""Test that graph embeddings are materialized only when needed and match a dense NumPy reference."""

import random

import numpy as np

from citeweave.operators import spectral
from citeweave.sources.storage import materialize, create_small_table
from tests.support import collect_sorted


def test_vectors_are_materialized_once_per_round(spark, as_if_huge, monkeypatch):
    materialized_columns = []
    monkeypatch.setattr(
        spectral,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    edges = [
        (n, dst) for n in range(1, 150) for dst in (0, random.Random(n).randrange(n))
    ]
    actual = collect_sorted(
        spectral.embed_graph(
            create_small_table(spark, edges, "src_id long, dst_id long"), 3
        )
    )
    assert sum("x0" in columns for columns in materialized_columns) == spectral.ROUNDS

    adjacency = np.zeros((150, 150))
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = 1
    scales = (adjacency.sum(0) + adjacency.sum(0).mean()) ** -0.5
    propagation_matrix = np.linalg.matrix_power(
        (adjacency + np.eye(150)) * np.outer(scales, scales), 4
    )
    init_exprs = (f"xxhash64(id, 'x{n}') / pow(2, 63)" for n in range(3))
    vectors = np.array(collect_sorted(spark.range(150).selectExpr("id", *init_exprs)))[
        :, 1:
    ]
    for _ in range(spectral.ROUNDS):
        vectors = propagation_matrix @ vectors
        eigenvalues, eigenvectors = np.linalg.eigh(vectors.T @ vectors)
        regularization = spectral.NOISE_FLOOR * eigenvalues.sum()
        vectors = vectors @ (
            eigenvectors / np.sqrt(eigenvalues + regularization) @ eigenvectors.T
        )
    expected = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert np.allclose([row[2] for row in actual], expected, rtol=0, atol=1e-9)
