"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential variate seeded by the key hash and its own path,
with its weight as the rate, and the child with the smallest draw is selected (the straw algorithm
of Weil et al., "CRUSH", 2006). Draws are independent of siblings, so changing weights only moves
rows into or out of the affected subtrees.

A tree may reserve positions for shards that are not yet in service. If the descent ends on one,
that region redraws and adds the result to its previous draw, while the other regions keep theirs.
A new shard, whether in a reserved position or a new region, therefore receives its proportional
share of rows without moving any others.

The shard depends only on the row's key; null or very long texts have no effect. Rows with equal
keys, including null, share a shard and get distinct slots. Other columns are passed through unless
an output column has the same name. Empty input produces an empty result.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import splitmix64
from citeweave.llm.tables import with_group_row_number
from citeweave.session import ship_package


class ShardTree:
    """Shard topology defined by ``weights[region][rack][position]``.

    Shards are numbered in row-major order, and only the first ``in_service`` receive rows. A weight
    of 0 marks a position that does not exist.
    """

    def __init__(self, weights, in_service: int | None = None):
        self.weights = np.array(weights, float)
        self.in_service = self.weights.size if in_service is None else in_service
        if (
            self.weights.ndim != 3
            or not (np.isfinite(self.weights) & (self.weights >= 0)).all()
        ):
            raise ValueError(
                "Give a weight of 0 or more for each region, rack and place."
            )
        if self.in_service < 1 or not self.weights.ravel()[: self.in_service].any():
            raise ValueError("At least one shard in service must have weight.")

    @classmethod
    def even(
        cls, n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
    ) -> "ShardTree":
        """Build a tree of equally weighted shards, using as many regions as needed."""
        n_regions = math.ceil(n_shards / (racks_per_region * shards_per_rack))
        return cls(np.ones((n_regions, racks_per_region, shards_per_rack)), n_shards)

    def locate(self, key_hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID for each 64-bit key hash."""
        rack_weights = self.weights.sum(axis=2)
        region_weights = self.weights.sum(axis=(1, 2))
        seeds, draws = _draw_child_variates(splitmix64(key_hashes), region_weights)
        shards = np.empty(len(key_hashes), np.int32)
        pending = np.arange(len(key_hashes))
        while len(pending):
            region = draws[pending].argmin(axis=1)
            rack_seeds, rack_draws = _draw_child_variates(
                seeds[pending, region], rack_weights[region]
            )
            rack = rack_draws.argmin(axis=1)
            _, shard_draws = _draw_child_variates(
                rack_seeds[range(len(rack)), rack], self.weights[region, rack]
            )
            path = region, rack, shard_draws.argmin(axis=1)
            shards[pending] = np.ravel_multi_index(path, self.weights.shape)

            is_reserved = shards[pending] >= self.in_service
            pending = pending[is_reserved]
            region = region[is_reserved]
            seeds[pending, region] = splitmix64(seeds[pending, region])
            draws[pending, region] += _exponential_variate(
                seeds[pending, region], region_weights[region]
            )
        return shards


def with_shard(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a shard ID column. Only the hash of the key, cast to string, leaves the JVM."""

    @F.arrow_udf("int")
    def locate(key_hashes: pa.Array) -> pa.Array:
        return pa.array(tree.locate(key_hashes.to_numpy()))

    ship_package(df.sparkSession)
    return df.withColumn(name, locate(F.xxhash64(F.col(key).cast("string"))))


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index in deterministic pseudorandom order.

    Slots are numbered per shard. The ``tie_break`` columns order rows with equal keys and
    distribute them across tasks.
    """
    return with_group_row_number(
        with_shard(df, tree, key), "shard", F.xxhash64(key, *tie_break), "slot"
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset as ``shard=S/part=P``, with sorted consecutive slots per part."""
    partitioned = sharded_df.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    partitioned = partitioned.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    partitioned.write.partitionBy("shard", "part").parquet(path)


def _draw_child_variates(
    parent_seeds: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seed and exponential variate for every child of each row's current node."""
    seeds = splitmix64(parent_seeds[:, None] ^ splitmix64(np.arange(weights.shape[-1])))
    return seeds, _exponential_variate(seeds, weights)


def _exponential_variate(seeds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return -np.log(((seeds >> 12) + 0.5) / 2**52) / weights
