"""Connected components by iterative graph contraction, based on Boruvka's algorithm."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import symmetrize_pairs, join_ends
from citeweave.operators.skew import lookup
from citeweave.sources.storage import materialize, release, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``paper_id`` that has an edge, with its component's minimum id as ``group_id``.

    Each vertex points to its minimum neighbor, and each resulting tree is contracted to one vertex.
    This at least halves the vertex count and merges a hub with its leaves in one step, so the
    iteration count is logarithmic regardless of graph diameter. Edges are treated as undirected.
    """
    levels = []
    edges = edges.select("src_id", "dst_id")
    with scratch_scope() as retain:
        while not levels or not edges.isEmpty():
            levels.append(_find_tree_roots(edges))
            cross_tree_edges = join_ends(edges, levels[-1]).filter(
                "src_group_id != dst_group_id"
            )
            contracted = cross_tree_edges.selectExpr(
                "least(src_group_id, dst_group_id) AS src_id",
                "greatest(src_group_id, dst_group_id) AS dst_id",
            )
            prev_edges, edges = edges, materialize(contracted.distinct())
            release(prev_edges)
        return retain(materialize(flatten_levels(levels)))


def flatten_levels(levels: list[DataFrame]) -> DataFrame:
    """Map each ``paper_id`` to its top-level ``group_id``; each level groups the previous one."""
    groups = levels[-1]
    for level in reversed(levels[:-1]):
        parent_groups = groups.selectExpr("paper_id AS group_id", "group_id AS top_id")
        joined = lookup(level, parent_groups, ["group_id"], "left")
        groups = materialize(
            joined.selectExpr("paper_id", "coalesce(top_id, group_id) AS group_id")
        )
    return groups


def assign_group_ids(papers: DataFrame, groups: DataFrame, prefix: str) -> DataFrame:
    """Return every paper with ``<prefix>_id``, its group's minimum id, and ``<prefix>_size``.

    Papers missing from ``groups`` form singleton groups.
    """
    group_stats = groups.groupBy("group_id").agg(
        F.min("paper_id").alias("lowest"), F.count("*").alias("size")
    )
    members = lookup(groups, group_stats, ["group_id"])
    return papers.join(members, "paper_id", "left").selectExpr(
        "paper_id",
        f"coalesce(lowest, paper_id) AS {prefix}_id",
        f"coalesce(size, 1) AS {prefix}_size",
    )


def _find_tree_roots(edges: DataFrame) -> DataFrame:
    """Find the minimum id in each vertex's minimum-neighbor tree by pointer jumping.

    Every pointer chain ends in a two-vertex cycle, whose smaller id is the minimum of the tree.
    """
    min_neighbors = (
        symmetrize_pairs(edges).groupBy("src_id").agg(F.min("dst_id").alias("target"))
    )
    pointers = materialize(
        min_neighbors.selectExpr(
            "src_id AS paper_id", "target", "least(src_id, target) AS group_id"
        )
    )
    while True:
        next_hops = pointers.selectExpr(
            "paper_id AS target", "target AS next", "group_id AS lowest"
        )
        updated_pointers = materialize(
            lookup(pointers, next_hops, ["target"]).selectExpr(
                "paper_id",
                "next AS target",
                "least(group_id, lowest) AS group_id",
                "lowest < group_id AS improved",
            )
        )
        release(pointers)
        pointers = updated_pointers
        if pointers.filter("improved").isEmpty():
            return pointers.select("paper_id", "group_id")
