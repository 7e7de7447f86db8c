"""Bounded nearest-neighbor lists and the merge step that updates them with proposed neighbors.

Vectors are quantized to int8 *codes*, one byte per component. *Closeness* is the cosine similarity
of two codes scaled to an integer, so it is deterministic regardless of where or in what order it is
computed.

A neighbor list table has one row per ``vertex``, with its ``code``, its ``neighbors`` and their
``closeness`` in descending order, and a ``fresh`` flag for each neighbor, set if the last merge
added it.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import (
    Batches,
    numpy_to_binary,
    flatten_list_array,
    map_partitions,
    sizes_to_offsets,
    slice_text_batches,
    binary_to_numpy,
    to_list_array,
)
from citeweave.llm.tables import write_scratch_table

NEIGHBOR_LIST_SCHEMA = "vertex long, code binary, neighbors array<long>, closeness array<int>, fresh array<boolean>"
CLOSENESS_BITS = 24
CLOSENESS_SHIFT = 1.01
CLOSENESS_SCALE = 2**CLOSENESS_BITS / (2 * CLOSENESS_SHIFT)
TIE_BREAK_BITS = 18
# Once a task has buffered this many proposals, it reduces them to the top k per vertex.
PROPOSALS_PER_BATCH = 1 << 19
CODE_BYTES_PER_BATCH = 1 << 18
ENTRIES_PER_BLOCK = 1 << 12


class NeighborEntries(NamedTuple):
    """Parallel arrays in which each index represents one ``neighbor`` of one ``vertex``."""

    vertex: np.ndarray
    neighbor: np.ndarray
    closeness: np.ndarray


def init_neighbor_lists(vectors: DataFrame) -> DataFrame:
    """Quantize each ``vector`` and create an empty neighbor list for its ``vertex``."""

    def quantize_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            codes = np.rint(_scale_to_int8_range(batch["vector"]))
            offsets = np.arange(len(batch) + 1) * codes.shape[1]
            packed_codes = numpy_to_binary(codes.astype(np.int8).ravel(), offsets)
            yield pa.record_batch({"vertex": batch["vertex"], "code": packed_codes})

    quantized = map_partitions(
        vectors.select("vertex", "vector"),
        quantize_partition,
        "vertex long, code binary",
    )
    element_types = {"neighbors": "long", "closeness": "int", "fresh": "boolean"}
    return quantized.withColumns(
        {
            name: F.array().cast(f"array<{dtype}>")
            for name, dtype in element_types.items()
        }
    )


def max_quantization_angle(vectors: DataFrame) -> float:
    """Return an upper bound on the angle between any ``vector`` and its quantized code."""

    def compute_max_angles(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            values = _scale_to_int8_range(batch["vector"])
            errors = np.linalg.norm(values - np.rint(values), axis=1)
            max_sine = (errors / np.linalg.norm(values, axis=1)).max()
            yield pa.record_batch({"angle": [np.arcsin(max_sine)]})

    angles = map_partitions(
        vectors.select("vector"), compute_max_angles, "angle double"
    )
    return angles.agg(F.max("angle")).first()[0] or 0.0


def min_candidate_closeness(
    reference_closeness: Column, angle_error: float, dimensions: int
) -> Column:
    """Return the lowest closeness at which a pair's true similarity could match the reference pair's.

    ``angle_error`` is an upper bound on how much quantization changes the angle of either pair.
    """
    tolerance = (dimensions + 8) * float(np.finfo(np.float32).eps)
    cosine = reference_closeness / CLOSENESS_SCALE - CLOSENESS_SHIFT - tolerance
    angle = (
        F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))) + 2 * angle_error
    )
    return F.floor(
        (F.cos(F.least(angle, F.pi())) - tolerance + CLOSENESS_SHIFT) * CLOSENESS_SCALE
    )


def bar(list_size: int) -> Column:
    """Return the closeness threshold a proposal must exceed to enter a list of ``list_size``."""
    return F.coalesce(F.get("closeness", list_size - 1), F.lit(-1)).alias("bar")


def compute_update_rate(neighbor_lists: DataFrame) -> float:
    """Return the fraction of neighbor entries added by the last merge."""
    num_fresh = F.size(F.array_remove("fresh", False))
    return (
        neighbor_lists.agg(
            F.try_divide(F.sum(num_fresh), F.sum(F.size("fresh")))
        ).first()[0]
        or 0.0
    )


def improved(
    neighbor_lists: DataFrame,
    df: DataFrame,
    propose: Callable[[pa.RecordBatch], NeighborEntries],
    list_size: int,
) -> DataFrame:
    """Merge proposals into the neighbor lists and materialize the top ``list_size`` per vertex.

    ``propose`` is applied to batches of ``df``, which must have a ``codes`` column. Proposals for a
    small block of vertices are packed into one row for the shuffle. Both the map and reduce sides
    aggregate incrementally, so a vertex can receive any number of proposals.
    """
    num_blocks = max(1, neighbor_lists.count() * list_size // ENTRIES_PER_BLOCK)

    def generate_proposals(batches: Batches) -> Batches:
        buffer, num_buffered = [], 0
        for chunk in slice_text_batches(batches, "codes", CODE_BYTES_PER_BATCH):
            buffer.append(propose(chunk))
            num_buffered += len(buffer[-1].vertex)
            if num_buffered >= PROPOSALS_PER_BATCH:
                yield _build_proposal_batch(buffer, list_size, num_blocks)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _build_proposal_batch(buffer, list_size, num_blocks)

    def merge_partition(batches: Batches) -> Batches:
        for _, chunks in groupby(_iter_blocks(batches), key=itemgetter(0)):
            merged = []
            for _, chunk in chunks:
                merged = [
                    _merge_neighbor_lists(
                        pa.concat_batches([*merged, chunk]), list_size
                    ).cast(chunk.schema)
                ]
            yield from merged

    existing = neighbor_lists.withColumn(
        "fresh", F.array_repeat(F.lit(False), F.size("neighbors"))
    )
    existing = existing.select(
        F.pmod("vertex", F.lit(num_blocks)), F.array(F.struct("*"))
    )
    proposals = map_partitions(
        df,
        generate_proposals,
        f"block long, lists array<struct<{NEIGHBOR_LIST_SCHEMA}>>",
    )
    existing_first = F.col("lists")[0]["code"].isNull()
    by_block = (
        proposals.union(existing)
        .repartition("block")
        .sortWithinPartitions("block", existing_first)
    )
    return write_scratch_table(
        map_partitions(by_block, merge_partition, NEIGHBOR_LIST_SCHEMA)
    )


def decode(codes: pa.Array, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``codes`` into a matrix of ``count`` rows and return it with each row's inverse L2 norm."""
    data, _ = binary_to_numpy(codes.cast(pa.binary()))
    matrix = data.view(np.int8).reshape(count, -1).astype(np.float32)
    return matrix, 1 / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def closeness(cosines: np.ndarray) -> np.ndarray:
    """Scale cosines to non-negative ``CLOSENESS_BITS``-bit integers, with a margin for rounding error."""
    return (
        (cosines + np.float32(CLOSENESS_SHIFT)) * np.float32(CLOSENESS_SCALE)
    ).astype(np.int32)


def _scale_to_int8_range(vectors: pa.ListArray) -> np.ndarray:
    values = flatten_list_array(vectors)[0].reshape(len(vectors), -1)
    return values / np.abs(values).max(axis=1, keepdims=True) * 127


def _build_proposal_batch(
    proposals: list[NeighborEntries], list_size: int, num_blocks: int
) -> pa.RecordBatch:
    entries = NeighborEntries(*map(np.concatenate, zip(*proposals)))
    vertex_idx, vertices = pd.factorize(entries.vertex)
    vertex_cols = {"vertex": vertices, "code": pa.nulls(len(vertices), pa.binary())}
    lists = _select_top_neighbors(
        vertex_cols,
        entries._replace(vertex=vertex_idx),
        np.ones(len(vertex_idx), bool),
        list_size,
    )
    block_ids, counts = np.unique(vertices % num_blocks, return_counts=True)
    sorted_lists = lists.take(np.argsort(vertices % num_blocks)).to_struct_array()
    return pa.record_batch(
        {
            "block": block_ids,
            "lists": to_list_array(sorted_lists, sizes_to_offsets(counts)),
        }
    )


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield the block id and unpacked neighbor lists for each run of rows in the same block."""
    for batch in filter(len, batches):
        block_ids = batch["block"].to_numpy()
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(block_ids)]
        ):
            lists = batch["lists"][start:stop].flatten()
            yield block_ids[start], pa.RecordBatch.from_struct_array(lists)


def _merge_neighbor_lists(batch: pa.RecordBatch, list_size: int) -> pa.RecordBatch:
    """Merge rows into one list per vertex. Existing lists hold the codes and must precede all proposals."""
    vertex_idx, vertices = pd.factorize(batch["vertex"].to_numpy())
    neighbors, row_idx = flatten_list_array(batch["neighbors"])
    entries = NeighborEntries(
        vertex_idx[row_idx], neighbors, batch["closeness"].flatten().to_numpy()
    )
    vertex_cols = {"vertex": vertices, "code": batch["code"].drop_null()}
    return _select_top_neighbors(
        vertex_cols,
        entries,
        batch["fresh"].flatten().to_numpy(zero_copy_only=False),
        list_size,
    )


def _select_top_neighbors(
    vertex_cols: dict, entries: NeighborEntries, fresh: np.ndarray, list_size: int
) -> pa.RecordBatch:
    """Select the closest distinct neighbors for each row of ``vertex_cols``, indexed by ``entries.vertex``."""
    vertex_idx, neighbors, scores = entries
    # A packed key sorts by vertex, then descending closeness, then neighbor, then existing before fresh.
    sort_key = vertex_idx << CLOSENESS_BITS | (1 << CLOSENESS_BITS) - 1 - scores
    order = np.argsort(
        (sort_key << TIE_BREAK_BITS | neighbors & (1 << TIE_BREAK_BITS) - 1) << 1
        | fresh
    )
    vertex_idx = vertex_idx[order]
    neighbors = neighbors[order]
    distinct = np.flatnonzero(
        (np.diff(vertex_idx, prepend=-1) | np.diff(neighbors, prepend=0)) != 0
    )
    counts = np.bincount(vertex_idx[distinct], minlength=len(vertex_cols["vertex"]))
    selected = distinct[
        np.arange(len(distinct)) - sizes_to_offsets(counts)[vertex_idx[distinct]]
        < list_size
    ]
    offsets = sizes_to_offsets(np.minimum(counts, list_size))
    columns = neighbors[selected], scores[order[selected]], fresh[order[selected]]
    names = "neighbors", "closeness", "fresh"
    return pa.record_batch(
        vertex_cols
        | {name: to_list_array(col, offsets) for name, col in zip(names, columns)}
    )
