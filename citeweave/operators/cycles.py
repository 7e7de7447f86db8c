"""Strongly connected components (SCCs) using multi-pivot forward-backward search."""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.pairs import between_papers, join_ends
from citeweave.operators.skew import can_broadcast, lookup
from citeweave.session import ship_package
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import (
    materialize,
    prefilter_by_keys,
    release,
    scratch_scope,
)

# Sources and sinks are trimmed until an iteration retains more than this fraction of the edges.
TRIM_UNTIL = 0.8
PART_EDGES = 200_000


def strongly_connected_components(
    edges: DataFrame, part_edges: int = PART_EDGES
) -> DataFrame:
    """Return ``group_id`` and ``group_size`` for each ``paper_id`` in an SCC of two or more papers.

    A component contains mutually reachable papers and is identified by its minimum id.

    Papers are ordered by hash, and each gets two pivots: the first paper that can reach it and the
    first paper that it can reach. If these are equal, the paper is in that pivot's component. An
    edge between papers with different pivots cannot be on a cycle and is dropped, which partitions
    the remaining graph. A partition with at most ``part_edges`` edges is solved within one task,
    and larger ones are split again in the same way. The result is exact for any threshold.
    """
    ship_package(edges.sparkSession)
    assignments = []
    with scratch_scope() as retain:
        # XXH64 is a bijection on 64-bit integers, so it permutes the ids without collisions.
        remaining = _trim_sources_and_sinks(
            edges.select(*(F.xxhash64(key).alias(key) for key in PAIR_KEYS))
        )
        while not assignments or not remaining.isEmpty():
            pivots = _find_pivots(remaining)
            small_parts, large_parts = _parts(
                remaining, pivots.filter("upstream != downstream"), part_edges
            )
            assignments += [
                pivots.filter("upstream = downstream").selectExpr(
                    "paper_id", "upstream AS root"
                ),
                small_parts.groupBy("part").applyInArrow(
                    _run_kosaraju, "paper_id long, root long"
                ),
            ]
            prev_remaining, remaining = remaining, _trim_sources_and_sinks(
                large_parts.select(PAIR_KEYS)
            )
            release(prev_remaining)

        id_mapping = (
            edges.select("src_id")
            .distinct()
            .withColumn("paper_id", F.xxhash64("src_id"))
        )
        members = materialize(
            reduce(DataFrame.union, assignments).join(id_mapping, "paper_id")
        )
        groups = members.groupBy("root").agg(
            F.min("src_id").alias("group_id"), F.count("*").alias("group_size")
        )
        labeled = lookup(members, groups.filter("group_size > 1"), ["root"])
        return retain(
            materialize(
                labeled.selectExpr("src_id AS paper_id", "group_id", "group_size")
            )
        )


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Repeatedly drop the edges of source and sink vertices until few edges are being removed."""
    endpoints_expr = "stack(2, src_id, true, dst_id, false) AS (paper_id, leaves)"
    edges = materialize(edges)
    edge_count = edges.count()
    while edge_count:
        internal_vertices = materialize(
            edges.selectExpr(endpoints_expr)
            .groupBy("paper_id")
            .agg(F.expr("min(leaves) != max(leaves) AS passable"))
            .filter("passable")
        )
        prev_edges = edges
        edges = materialize(between_papers(edges, internal_vertices))
        release(prev_edges, internal_vertices)
        prev_count, edge_count = edge_count, edges.count()
        if edge_count > TRIM_UNTIL * prev_count:
            break
    return edges


def _find_pivots(edges: DataFrame) -> DataFrame:
    """Find the minimum id ``upstream`` and ``downstream`` of each ``paper_id``, including itself.

    Uses minimum-label propagation with pointer jumping: each paper takes the minimum label of its
    neighbors and of its current pivot, so labels traverse long paths in few iterations. Only
    changed labels need to be propagated again, so most iterations avoid shuffling most edges.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, src_id, dst_id, true, dst_id, src_id, false) AS (asked_id, paper_id, forward)"
    )
    initial_labels = bidirectional_edges.selectExpr(
        "forward",
        "stack(2, paper_id, least(asked_id, paper_id), asked_id, asked_id) AS (paper_id, lowest)",
    )
    label_keys = ["paper_id", "forward"]
    min_label = F.min("lowest").alias("lowest")
    labels = materialize(
        initial_labels.groupBy(label_keys).agg(min_label, F.lit(True).alias("improved"))
    )
    join_keys = ["asked_id", "forward"]
    improved = F.expr("min(lowest) < min(lowest) FILTER (WHERE known) AS improved")
    while not labels.filter("improved").isEmpty():
        all_edges = active_edges = bidirectional_edges.union(
            labels.select("lowest", *label_keys)
        )
        label_lookup = labels.selectExpr("paper_id AS asked_id", "forward", "lowest")
        if not can_broadcast(label_lookup):
            changed = labels.filter("improved")
            affected_edges = prefilter_by_keys(
                all_edges, changed.withColumnRenamed("paper_id", "asked_id"), join_keys
            )
            active_edges = affected_edges.union(changed.select("lowest", *label_keys))
        messages = lookup(active_edges, label_lookup, join_keys, "inner", all_edges)
        current_labels = labels.selectExpr(*label_keys, "lowest", "true AS known")
        candidates = current_labels.union(
            messages.selectExpr(*label_keys, "lowest", "false")
        )
        prev_labels = labels
        labels = materialize(candidates.groupBy(label_keys).agg(min_label, improved))
        release(prev_labels)
    pivots = materialize(
        labels.groupBy("paper_id").agg(
            F.expr("min(lowest) FILTER (WHERE forward) AS upstream"),
            F.expr("min(lowest) FILTER (WHERE NOT forward) AS downstream"),
        )
    )
    release(labels)
    return pivots


def _parts(
    edges: DataFrame, pivots: DataFrame, part_edges: int
) -> tuple[DataFrame, DataFrame]:
    """Partition edges with equal endpoint pivots by ``part``; return (small, large) partitions."""
    internal_edges = materialize(
        join_ends(edges, pivots)
        .filter("src_upstream = dst_upstream AND src_downstream = dst_downstream")
        .select(*PAIR_KEYS, F.xxhash64("src_upstream", "src_downstream").alias("part"))
    )
    large_parts = materialize(
        internal_edges.groupBy("part").count().filter(F.col("count") > part_edges)
    )
    return lookup(internal_edges, large_parts, ["part"], "anti"), lookup(
        internal_edges, large_parts, ["part"], "semi"
    )


def _run_kosaraju(edges: pa.Table) -> pa.Table:
    """Label each paper in a partition with the ``root`` of its SCC, using Kosaraju's algorithm."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(*(edges[key].to_pylist() for key in PAIR_KEYS)):
        successors[src].append(dst)
        predecessors[dst].append(src)

    visited = set()
    postorder = []
    stack = [(paper, False) for paper in successors]
    while stack:
        paper, expanded = stack.pop()
        if expanded:
            postorder.append(paper)
        elif paper not in visited:
            visited.add(paper)
            stack += [(paper, True), *((dst, False) for dst in successors[paper])]

    roots = {}
    stack = [(paper, paper) for paper in postorder]
    while stack:
        paper, root = stack.pop()
        if paper not in roots:
            roots[paper] = root
            stack += [(src, root) for src in predecessors[paper]]
    return pa.table({"paper_id": list(roots), "root": list(roots.values())})
