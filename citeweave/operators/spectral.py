"""Spectral embeddings that give similar vectors to papers in the same region of the graph.

This is subspace iteration on the normalized adjacency matrix: random vectors are repeatedly
averaged over neighbors, leaving the directions that vary most slowly along edges. Degrees are
regularized by adding the mean degree, so that small isolated components do not dominate those
directions (Qin and Rohe, "Regularized spectral clustering under the degree-corrected stochastic
blockmodel", 2013).

Each step is one join and one aggregation over the edges. The vectors are kept in a DataFrame with
one column per dimension, which is materialized only when their small Gram matrix is collected.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.vectors import constant_array, dense_dot, sum_of_squares
from citeweave.operators.pairs import (
    symmetrize_pairs,
    join_ends,
    compute_degrees,
    to_undirected,
)
from citeweave.operators.skew import find_hot_keys, lookup, get_shuffle_partitions
from citeweave.sources.storage import materialize, release, scratch_scope

VECTOR_SIZE = 20
ROUNDS = 2
# Steps between orthogonalizations, which stop the dimensions from converging to one direction.
STEPS_PER_ROUND = 4
# Eigenvalues below this fraction of the trace may be rounding noise, so they are not amplified.
NOISE_FLOOR = 1e-6


def embed_graph(
    edges: DataFrame, size: int = VECTOR_SIZE, rounds: int = ROUNDS
) -> DataFrame:
    """Return the ``degree`` and a unit-length ``embedding`` for each ``paper_id`` with a neighbor.

    Edge direction, duplicate edges and self-loops are ignored. Initialization depends only on the
    ids, so the same edges produce the same vectors up to floating-point rounding.
    """
    dim_columns = [f"x{i}" for i in range(size)]
    with scratch_scope() as retain:
        links = materialize(to_undirected(edges))
        degrees = materialize(compute_degrees(links))
        weights = _compute_edge_weights(links, degrees)
        vectors = checkpoint = degrees.selectExpr(
            "paper_id", *_initial_embedding_exprs("paper_id", dim_columns)
        )
        for step in range(1, rounds * STEPS_PER_ROUND + 1):
            if step == 1:
                # Initial vectors depend only on the ids, so compute them after the shuffle.
                messages = _partition_by_destination(weights).selectExpr(
                    "*", *_initial_embedding_exprs("src_id", dim_columns)
                )
            else:
                messages = lookup(
                    weights, vectors.withColumnRenamed("paper_id", "src_id"), ["src_id"]
                )
            vectors = _aggregate_messages(messages, dim_columns)
            if step % STEPS_PER_ROUND == 0:
                checkpoint = _replace_checkpoint(checkpoint, vectors)
                vectors = _orthogonalize(checkpoint, dim_columns)

        l2_norm = F.sqrt(sum_of_squares(F.array(*dim_columns)))
        embedding = F.array(*(F.col(x) / F.col("length") for x in dim_columns)).alias(
            "embedding"
        )
        with_norms = degrees.join(vectors, "paper_id").withColumn("length", l2_norm)
        return retain(materialize(with_norms.select("paper_id", "degree", embedding)))


def _compute_edge_weights(links: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return the symmetrized edges plus self-loops, each with a degree-normalized ``weight``."""
    mean_degree = degrees.agg(F.avg("degree")).first()[0]
    scales = degrees.select(
        "paper_id", F.pow(F.col("degree") + mean_degree, -0.5).alias("scale")
    )
    directed_edges = symmetrize_pairs(links).union(
        degrees.select("paper_id", "paper_id")
    )
    with_scales = join_ends(directed_edges, scales, keys_from=links)
    return materialize(
        with_scales.selectExpr(
            *directed_edges.columns, "src_scale * dst_scale AS weight"
        )
    )


def _initial_embedding_exprs(paper_id: str, dim_columns: Sequence[str]) -> list[str]:
    return [f"xxhash64({paper_id}, '{x}') / pow(2, 63) AS {x}" for x in dim_columns]


def _partition_by_destination(weights: DataFrame) -> DataFrame:
    """Partition edges by ``dst_id``, or by ``src_id`` for hot destinations to avoid skew."""
    is_hot_dst = F.xxhash64("dst_id").isin(list(find_hot_keys(weights, ["dst_id"])))
    partition_key = F.when(is_hot_dst, F.col("src_id")).otherwise(F.col("dst_id"))
    return weights.repartition(
        get_shuffle_partitions(weights.sparkSession), partition_key
    )


def _aggregate_messages(messages: DataFrame, dim_columns: Sequence[str]) -> DataFrame:
    weighted_sums = (F.expr(f"sum(weight * {x}) AS {x}") for x in dim_columns)
    return messages.groupBy(F.col("dst_id").alias("paper_id")).agg(*weighted_sums)


def _orthogonalize(vectors: DataFrame, dim_columns: Sequence[str]) -> DataFrame:
    """Multiply the vectors by the inverse square root of their Gram matrix.

    This transform is unaffected by eigenvector sign flips caused by rounding.
    """
    gram_rows = (
        vectors.select("*", F.posexplode(F.array(*dim_columns)).alias("place", "value"))
        .groupBy("place")
        .agg(*(F.expr(f"sum(value * {x})") for x in dim_columns))
        .collect()
    )
    if not gram_rows:
        return vectors
    eigenvalues, eigenvectors = np.linalg.eigh(np.array(sorted(gram_rows))[:, 1:])
    inverse_sqrt = (
        eigenvectors
        / np.sqrt(eigenvalues + NOISE_FLOOR * eigenvalues.sum())
        @ eigenvectors.T
    )
    orthogonal_columns = (
        dense_dot(F.col("old"), constant_array(row)) for row in inverse_sqrt
    )
    packed = vectors.select("paper_id", F.array(*dim_columns).alias("old"))
    return packed.select("paper_id", *orthogonal_columns).toDF("paper_id", *dim_columns)


def _replace_checkpoint(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    checkpoint = materialize(new_df)
    release(old_df)
    return checkpoint
