"""Centrality metrics for the citation graph. ``edges`` must be distinct and have no self-loops."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.skew import can_broadcast, find_hot_keys, lookup, salted_join
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize, release

DAMPING = 0.85
# PageRank runs in batches of this many iterations. Each batch is one materialized Spark query.
STEPS_PER_CHECKPOINT = 8
# HyperLogLog sketches have 2^11 registers, for a standard error of about 2.3%.
SKETCH_BITS = 11


def in_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` of each cited ``paper_id``."""
    return edges.groupBy(F.col("dst_id").alias("paper_id")).agg(
        F.count("*").alias("in_degree")
    )


def pagerank(
    papers: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 9e-4,
) -> DataFrame:
    """Compute every paper's ``pagerank`` with a relative error of at most ``tolerance``.

    Each paper starts with unit mass and propagates a damped fraction of the mass it receives to the
    papers it cites. PageRank is the accumulated mass, normalized to sum to 1; normalization also
    accounts for dangling nodes. Dropping a residual of at most ``x`` per paper causes a relative
    error of at most ``x``. Small residuals are therefore pruned within an error budget of
    ``tolerance``, which shrinks the active set to the few papers on cycles.
    """
    transitions = _build_transition_weights(papers, edges, damping)
    active_count = papers.count()
    # After this many batches, the total residual is below the tolerance for any graph.
    max_batches = (
        1 + math.log(tolerance / (active_count + 1), damping) / STEPS_PER_CHECKPOINT
    )
    stop_threshold = 0.9 * tolerance
    prune_threshold = 0.1 * tolerance / max_batches
    residuals = papers.selectExpr("paper_id", "1D AS latest")
    checkpoints = []
    while True:
        checkpoints.append(
            materialize(_propagate_mass(residuals, transitions, STEPS_PER_CHECKPOINT))
        )
        reached_count, max_residual = (
            checkpoints[-1].selectExpr("count(*)", "coalesce(max(latest), 0)").first()
        )
        if max_residual <= stop_threshold:
            break
        residuals = checkpoints[-1].filter(F.col("latest") > prune_threshold)
        if (
            reached_count < active_count / 4
            and (subgraph := _get_closed_subgraph(transitions, checkpoints[-1]))
            is not None
        ):
            release(transitions)
            transitions = subgraph
            active_count = reached_count

    per_paper = reduce(DataFrame.union, checkpoints).groupBy("paper_id")
    accumulated_mass = materialize(per_paper.agg(F.sum("earlier").alias("total")))
    release(transitions, *checkpoints)
    total_mass = accumulated_mass.agg(F.sum("total")).first()[0]
    return accumulated_mass.select(
        "paper_id", (F.col("total") / F.lit(total_mass)).alias("pagerank")
    )


def approximate_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return each cited paper's ``in_degree`` and approximate ``reach``.

    Reach is the number of other papers with a path of at most ``max_hops`` edges to it. Fixed-size
    HyperLogLog sketches are propagated along the edges, so a hub costs no more than any other
    paper (Boldi, Rosa and Vigna, "HyperANF", 2011).
    """
    # Include each paper in its own sketch so that it counts exactly once even if it is on a cycle.
    members = edges.selectExpr(
        "dst_id AS paper_id", "explode(array(src_id, dst_id)) AS member"
    )
    one_hop_sketches = materialize(
        members.groupBy("paper_id").agg(
            F.expr("count(*) DIV 2 AS in_degree"),
            F.hll_sketch_agg("member", SKETCH_BITS).alias("sketch"),
        )
    )
    sketches = one_hop_sketches
    for _ in range(max_hops - 1):
        src_sketches = sketches.selectExpr("paper_id AS src_id", "sketch")
        messages = lookup(edges, src_sketches, ["src_id"]).selectExpr(
            "dst_id", "0L", "sketch"
        )
        sketches = materialize(
            one_hop_sketches.union(messages)
            .groupBy("paper_id")
            .agg(
                F.sum("in_degree").alias("in_degree"),
                F.hll_union_agg("sketch").alias("sketch"),
            )
        )
    reach_expr = "greatest(hll_sketch_estimate(sketch) - 1, in_degree) AS reach"
    return sketches.selectExpr("paper_id", "in_degree", reach_expr)


def _build_transition_weights(
    papers: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges with their transition weight, ``share``, plus self-loops to accumulate mass."""
    out_degrees = materialize(edges.groupBy("src_id").count())
    weighted_edges = lookup(edges, out_degrees, ["src_id"]).select(
        *PAIR_KEYS, damping / F.col("count")
    )
    self_loops = papers.selectExpr(
        "paper_id AS src_id", "paper_id AS dst_id", "0D AS share"
    )
    return materialize(self_loops.union(weighted_edges))


def _propagate_mass(
    residuals: DataFrame, transitions: DataFrame, num_steps: int
) -> DataFrame:
    """Return residual (``latest``) and accumulated (``earlier``) mass after ``num_steps`` steps."""
    if can_broadcast(transitions):
        transitions = F.broadcast(transitions)
        hot_keys = {}
    else:
        hot_keys = find_hot_keys(transitions, ["src_id"])
    accumulated_mass = F.expr(
        "sum(IF(src_id = dst_id, earlier + latest, 0)) AS earlier"
    )
    residual_mass = F.expr("sum(share * latest) AS latest")
    state = residuals.selectExpr("paper_id", "0D AS earlier", "latest")
    for _ in range(num_steps):
        messages = salted_join(
            transitions,
            state.withColumnRenamed("paper_id", "src_id"),
            ["src_id"],
            hot_keys,
        )
        state = messages.groupBy(F.col("dst_id").alias("paper_id")).agg(
            accumulated_mass, residual_mass
        )
    return state


def _get_closed_subgraph(edges: DataFrame, papers: DataFrame) -> DataFrame | None:
    """Return the outgoing edges of ``papers``, or None if any of them points outside that set."""
    outgoing_edges = materialize(
        lookup(edges, papers.selectExpr("paper_id AS src_id"), ["src_id"])
    )
    external_edges = lookup(
        outgoing_edges, papers.selectExpr("paper_id AS dst_id"), ["dst_id"], "left_anti"
    )
    return outgoing_edges if external_edges.isEmpty() else None
