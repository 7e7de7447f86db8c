"""Community detection using a parallel Louvain method (Blondel et al., 2008)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.components import flatten_levels
from citeweave.operators.pairs import symmetrize_pairs, join_ends
from citeweave.operators.skew import lookup
from citeweave.sources.storage import materialize, release

NUM_SWEEPS = 4
MIN_GAIN = 0.1


def find_communities(
    edges: DataFrame, num_sweeps: int = NUM_SWEEPS, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return the community, as ``group_id``, of each ``paper_id`` that has an edge.

    Vertices move to the neighboring community with the highest modularity gain, then each community
    is contracted to one vertex. This repeats until a level's relative gain is at most ``min_gain``.
    Modularity penalizes a community's total degree, so hubs do not dominate. Edges are treated as
    undirected, and move order and tie-breaking use id hashes, so the result is deterministic.
    """
    weighted_edges = materialize(
        symmetrize_pairs(edges).distinct().withColumn("weight", F.lit(1).cast("long"))
    )
    total_weight = weighted_edges.count()
    levels, modularity = [], -1.0
    while True:
        degrees = weighted_edges.groupBy("src_id").agg(F.sum("weight").alias("degree"))
        singletons = degrees.selectExpr(
            "src_id AS paper_id", "src_id AS group_id", "degree"
        )
        groups = materialize(singletons)
        if not total_weight:
            return groups.drop("degree")
        for sweep in range(num_sweeps):
            reassigned = _reassign_communities(
                weighted_edges, groups, total_weight, len(levels) * num_sweeps + sweep
            )
            release(groups)
            groups = reassigned
        groups = groups.drop("degree")
        contracted = materialize(
            join_ends(weighted_edges, groups)
            .groupBy(
                F.col("src_group_id").alias("src_id"),
                F.col("dst_group_id").alias("dst_id"),
            )
            .agg(F.sum("weight").alias("weight"))
        )
        release(weighted_edges)
        weighted_edges = contracted
        prev_modularity = modularity
        modularity = _compute_modularity(weighted_edges, total_weight)
        if modularity > prev_modularity:
            levels.append(groups)
        if modularity - prev_modularity <= min_gain * abs(modularity):
            return flatten_levels(levels)


def _reassign_communities(
    weighted_edges: DataFrame, groups: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Move all vertices to their best community in one synchronous sweep.

    Two vertices that choose each other's community would oscillate forever. To prevent this,
    communities are ordered by hash, and sweeps alternate between allowing only descending and
    only ascending moves.
    """
    neighbors = groups.selectExpr("paper_id AS dst_id", "group_id AS option")
    neighbor_edges = lookup(
        weighted_edges.filter("src_id != dst_id"), neighbors, ["dst_id"]
    )
    candidates = (
        neighbor_edges.selectExpr("src_id AS paper_id", "option", "weight")
        .union(groups.selectExpr("paper_id", "group_id", "0L"))
        .groupBy("paper_id", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    group_degrees = groups.groupBy(F.col("group_id").alias("option")).agg(
        F.sum("degree").alias("total")
    )
    enriched = lookup(candidates, group_degrees, ["option"], keys_from=neighbor_edges)
    enriched = lookup(
        enriched,
        groups,
        ["paper_id"],
        keys_from=weighted_edges.selectExpr("src_id AS paper_id"),
    )

    seed, descending = sweep // 2, sweep % 2 == 0
    move_allowed = (
        f"(xxhash64({seed}, option) < xxhash64({seed}, group_id)) = {descending}"
    )
    gain = (
        f"weight - degree / {total_weight} * (total - IF(option = group_id, degree, 0))"
    )
    sort_key = f"struct({gain}, option = group_id, xxhash64(option))"
    return materialize(
        enriched.filter(f"option = group_id OR {move_allowed}")
        .groupBy("paper_id", "degree")
        .agg(F.expr(f"max_by(option, {sort_key}) AS group_id"))
    )


def _compute_modularity(group_edges: DataFrame, total_weight: int) -> float:
    """Compute modularity from exact integer sums, so convergence never depends on row order."""
    per_group = group_edges.groupBy("src_id").agg(
        F.expr("sum(IF(src_id = dst_id, weight, 0)) AS inside"),
        F.expr("CAST(sum(weight) AS DECIMAL(18)) AS degree"),
    )
    internal_weight, squared_degree_sum = per_group.selectExpr(
        "sum(inside)", "sum(degree * degree)"
    ).first()
    return internal_weight / total_weight - int(squared_degree_sum) / total_weight**2
