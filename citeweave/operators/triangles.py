"""Exact triangle counting that handles skew from high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import (
    endpoint_columns,
    symmetrize_pairs,
    join_ends,
    compute_degrees,
    to_undirected,
)
from citeweave.operators.skew import repartition_if_small
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``degree``, ``triangles`` and ``closed_edges`` for each ``paper_id`` with a neighbor.

    Direction, duplicate edges and self-loops are ignored. Each edge is oriented toward its
    higher-degree endpoint, which bounds out-degree by ``sqrt(2m)`` for ``m`` edges and leaves hubs
    with few out-edges (Suri and Vassilvitskii, "Counting triangles and the curse of the last
    reducer", 2011). Each triangle is then found once, as a common out-neighbor of an edge's
    endpoints.
    """
    undirected_edges = materialize(to_undirected(edges))
    degrees = materialize(compute_degrees(undirected_edges))
    oriented_edges = materialize(
        join_ends(undirected_edges, degrees).selectExpr(
            "IF(src_degree <= dst_degree, src_id, dst_id) AS src_id",
            "IF(src_degree <= dst_degree, dst_id, src_id) AS dst_id",
        )
    )
    triangle_counts = (
        symmetrize_pairs(_count_triangles_per_edge(oriented_edges))
        .groupBy(F.col("src_id").alias("paper_id"))
        .agg(
            F.expr("sum(triangles) DIV 2 AS triangles"),
            F.count("*").alias("closed_edges"),
        )
    )
    return degrees.join(triangle_counts, "paper_id", "left").fillna(0)


def _count_triangles_per_edge(oriented_edges: DataFrame) -> DataFrame:
    """Return the edges that belong to at least one triangle, with their ``triangles`` count."""
    by_source = oriented_edges.groupBy(F.col("src_id").alias("paper_id"))
    out_neighbors = materialize(by_source.agg(F.collect_list("dst_id").alias("above")))
    apex = F.explode(F.array_intersect(*endpoint_columns("above"))).alias("apex")
    edges_expr = (
        "stack(3, src_id, dst_id, src_id, apex, dst_id, apex) AS (src_id, dst_id)"
    )
    triangles = join_ends(
        repartition_if_small(oriented_edges), out_neighbors, keys_from=oriented_edges
    ).select(*PAIR_KEYS, apex)
    return (
        triangles.selectExpr(edges_expr)
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("triangles"))
    )
