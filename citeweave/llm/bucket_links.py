"""Find the remaining links between near-duplicate groups that share a MinHash bucket.

Shared boilerplate creates large buckets of unrelated documents. An exact overlap bound prunes these
first: a document can only link outside its group if enough of its shingles occur outside it. The
rest are compared in size-bounded tiles, which emit verified links rather than candidate pairs.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import flatten_list_array, sizes_to_offsets
from citeweave.llm.minhash import (
    LEFT,
    RIGHT,
    MinHashConfig,
    filter_half_keys,
    has_lsh_keys,
)
from citeweave.llm.tables import write_scratch_table
from citeweave.operators.skew import lookup

# Target number of hashes on each side of a tile.
TILE_HASHES = 500_000


def find_cross_group_links(members: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return enough ``src_id``-``dst_id`` group links to connect the groups with similar members.

    ``members`` must have the columns ``node``, ``group``, ``halves`` and ``shingles``.
    """
    candidates = write_scratch_table(
        _filter_by_overlap_bound(
            write_scratch_table(_filter_cross_group_candidates(members)), similarity
        )
    )
    tiles = _build_tiles(candidates).groupBy("half", "tile_row", "tile_column")
    links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, similarity), "src_id long, dst_id long"
    )
    return links.distinct()


def _filter_cross_group_candidates(members: DataFrame) -> DataFrame:
    """Keep members that may share an LSH key with another group, and only the shared half keys."""
    half_keys = members.select("node", "group", F.explode("halves").alias("half"))
    cross_group_flags = half_keys.groupBy("half").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    return (
        lookup(
            half_keys,
            cross_group_flags.where("mixed").select("half"),
            ["half"],
            "left_semi",
        )
        .groupBy("node")
        .agg(F.min("group").alias("group"), F.collect_list("half").alias("halves"))
        .where(has_lsh_keys())
        .join(members.select("node", "shingles"), "node")
    )


def _filter_by_overlap_bound(
    members: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Drop members whose group shares too few shingles with other groups to meet the threshold."""
    group_shingles = members.select(
        "group", F.explode("shingles").alias("shingle")
    ).distinct()
    shingle_counts = group_shingles.groupBy("shingle").agg(
        F.min("group").alias("group"), F.count("*").alias("n")
    )
    unshared = shingle_counts.where("n = 1").selectExpr("group", "-1 AS change")
    deltas = group_shingles.selectExpr("group", "1 AS change").unionByName(unshared)
    shared_counts = deltas.groupBy("group").agg(F.sum("change").alias("shared"))
    meets_bound = 100 * F.col("shared") >= similarity.min_percent * F.size(
        "shingles"
    ).cast("long")
    return lookup(members, shared_counts, ["group"]).where(meets_bound).drop("shared")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split each left half key's bucket into a tile grid covering all LSH tables with that prefix.

    Grid columns hold all members as targets; grid rows hold the members outside the largest group
    as probes. Half keys with identical members are deduplicated.
    """
    bucket_members = members.withColumn("rights", filter_half_keys(RIGHT))
    bucket_members = bucket_members.withColumn(
        "half", F.explode(filter_half_keys(LEFT))
    ).drop("halves")
    grids = write_scratch_table(
        bucket_members.groupBy("half", "group")
        .agg(
            F.sum(F.size("shingles") + F.size("rights")).alias("weight"),
            F.bit_xor(F.xxhash64("node")).alias("roster"),
        )
        .groupBy("half")
        .agg(
            F.max_by("group", "weight").alias("largest"),
            F.ceil((F.sum("weight") - F.max("weight")) / TILE_HASHES).alias("rows"),
            F.ceil(F.sum("weight") / TILE_HASHES).alias("columns"),
            F.bit_xor("roster").alias("roster"),
        )
        .where("rows > 0")
        .dropDuplicates(["roster"])
    )

    def index_range(size_col: str):
        return F.sequence(F.lit(0), F.col(size_col) - 1)

    def make_tile(row, column, is_probe: bool):
        return F.struct(
            row.alias("tile_row"),
            column.alias("tile_column"),
            F.lit(is_probe).alias("is_probe"),
        )

    node_row, node_column = (
        F.pmod(F.xxhash64("node"), name) for name in ("rows", "columns")
    )
    target_tiles = F.transform(
        index_range("rows"), lambda row: make_tile(row, node_column, False)
    )
    probe_tiles = F.transform(
        index_range("columns"), lambda column: make_tile(node_row, column, True)
    )
    tiles = F.when(F.expr("group = largest"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    members_with_grid = lookup(bucket_members, grids, ["half"])
    return members_with_grid.select(
        "half", "group", "rights", "shingles", F.inline(tiles)
    )


def _compare_tile(tile: pa.Table, similarity: MinHashConfig) -> pa.Table:
    """Compare each probe with all members of the tile, merging groups as links are found."""
    groups = tile["group"].to_numpy().copy()
    right_key_index = _SetIntersectionIndex(tile["rights"])
    shingle_index = _SetIntersectionIndex(tile["shingles"])
    links = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        is_candidate = (groups != groups[probe]) & (
            right_key_index.shared_with(probe) > 0
        )
        if is_candidate.any():
            sizes = shingle_index.sizes
            is_similar = similarity.linked(
                shingle_index.shared_with(probe), sizes[probe], sizes
            )
            matched_groups = np.unique(groups[is_candidate & is_similar])
            links += [(groups[probe], group) for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[probe]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 2).T), names=["src_id", "dst_id"]
    )


class _SetIntersectionIndex:
    """Computes one set's intersection size with every set in one pass. Sets must be non-empty."""

    def __init__(self, column: pa.ChunkedArray):
        values, parent_indices = flatten_list_array(column.combine_chunks())
        self.sizes = np.bincount(parent_indices)
        self._offsets = sizes_to_offsets(self.sizes)
        self._members = pd.factorize(values)[0]

    def shared_with(self, row: int) -> np.ndarray:
        in_set = np.zeros(len(self._members), bool)
        in_set[self._members[self._offsets[row] : self._offsets[row + 1]]] = True
        return np.add.reduceat(
            in_set[self._members], self._offsets[:-1], dtype=np.int64
        )
