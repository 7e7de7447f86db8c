"""Nearest-neighbor graph construction with NN-descent (Dong, Charikar and Li, 2011), using Spark joins.

A neighbor of a neighbor is likely to be a neighbor. Starting from random neighbor lists, each pass
collects the quantized vectors of a vertex's forward and reverse neighbors into one bounded
*neighborhood*, compares its members pairwise (the local join), and keeps the closest candidates
seen so far for every vertex.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import flatten_list_array, sizes_to_offsets
from citeweave.llm.neighbor_lists import (
    NeighborEntries,
    bar,
    closeness,
    decode,
    compute_update_rate,
    improved,
)
from citeweave.llm.spans import joined
from citeweave.operators.ranking import top_k
from citeweave.operators.skew import lookup
from citeweave.sources.storage import release


@dataclass(frozen=True)
class Descent:
    """Neighbors per vertex, candidates proposed per neighborhood member, and stopping criteria.

    Iteration stops once a pass updates less than ``settled_share`` of the neighbor list entries.
    """

    degree: int = 32
    proposals: int = 4
    settled_share: float = 0.05
    max_passes: int = 100


def build_graph(neighbor_lists: DataFrame, config: Descent = Descent()) -> DataFrame:
    """Build each ``vertex``'s neighborhood (``members`` and ``codes``) from materialized empty lists."""
    degree = config.degree
    num_groups = max(1, neighbor_lists.count() // (2 * degree))
    # Two independent random groupings overlap, which makes the initial graph connected.
    group_ids = [
        2 * F.pmod(F.xxhash64("vertex", F.lit(seed)), F.lit(num_groups)) + seed
        for seed in (0, 1)
    ]
    memberships = neighbor_lists.select(
        F.explode(F.array(*group_ids)).alias("center"), *_member_columns(degree)
    )
    neighbor_lists = improved(
        neighbor_lists,
        _aggregate_members(memberships),
        partial(_local_join, count=degree // 2),
        degree,
    )

    local_join = partial(_local_join, count=config.proposals)
    for _ in range(config.max_passes):
        previous_lists = neighbor_lists
        neighbor_lists = improved(
            neighbor_lists,
            _build_neighborhoods(neighbor_lists, degree),
            local_join,
            degree,
        )
        release(previous_lists)
        if compute_update_rate(neighbor_lists) < config.settled_share:
            break
    return _build_neighborhoods(neighbor_lists, degree).drop("bars")


def _member_columns(degree: int) -> list:
    return [F.col("vertex").alias("member"), "code", bar(degree)]


def _build_neighborhoods(neighbor_lists: DataFrame, degree: int) -> DataFrame:
    """Combine each vertex's forward neighbors with a random sample of its reverse neighbors.

    Taking the closest reverse neighbors instead would disconnect tight clusters from the graph.
    """
    edges = neighbor_lists.selectExpr(
        "vertex AS center", "explode(neighbors) AS member"
    )
    forward = lookup(edges, neighbor_lists.select(*_member_columns(degree)), ["member"])
    reverse = neighbor_lists.select(*_member_columns(degree), "neighbors")
    reverse = reverse.select(
        F.explode("neighbors").alias("center"), "member", "code", "bar"
    )
    memberships = forward.withColumn("draw", F.lit(-1)).unionByName(
        reverse.withColumn("draw", F.shiftrightunsigned(F.hash("center", "member"), 1))
    )
    return _aggregate_members(
        top_k(memberships, ["center"], ["draw", "member"], 2 * degree)
    )


def _aggregate_members(memberships: DataFrame) -> DataFrame:
    member_structs = F.collect_list(F.struct("member", "bar", "code"))
    neighborhoods = memberships.groupBy("center").agg(
        member_structs["member"].alias("members"),
        member_structs["bar"].alias("bars"),
        joined(member_structs["code"]).alias("codes"),
    )
    return neighborhoods.withColumnRenamed("center", "vertex")


def _local_join(neighborhoods: pa.RecordBatch, count: int) -> NeighborEntries:
    """Return each member's ``count`` closest candidates in its neighborhood that improve its list."""
    members, group_idx = flatten_list_array(neighborhoods["members"])
    codes, inverse_norms = decode(neighborhoods["codes"], len(members))
    position = (
        np.arange(len(members)) - sizes_to_offsets(np.bincount(group_idx))[group_idx]
    )

    def pad_by_group(values: np.ndarray) -> np.ndarray:
        padded = np.zeros(
            (len(neighborhoods), position.max() + 1, *values.shape[1:]), values.dtype
        )
        padded[group_idx, position] = values
        return padded

    ids = pad_by_group(members)
    matrices = pad_by_group(codes)
    scales = pad_by_group(inverse_norms)
    weights = scales[:, :, None] * scales[:, None, :]
    similarity = closeness(matrices @ matrices.transpose(0, 2, 1) * weights)
    similarity[(weights == 0) | (ids[:, :, None] == ids[:, None, :])] = -1
    thresholds = np.sort(similarity, axis=2)[:, :, max(0, similarity.shape[2] - count)]
    thresholds = np.maximum(
        thresholds, pad_by_group(neighborhoods["bars"].flatten().to_numpy()) + 1
    )
    group, member, candidate = np.nonzero(similarity >= thresholds[:, :, None])
    return NeighborEntries(
        ids[group, member], ids[group, candidate], similarity[group, member, candidate]
    )
