"""Candidate pair generation for the Jaccard join, run inside each Spark task.

Input rows are sorted by ``cell``. Rows in a cell share a partial join key, which ends at index
``place`` of their ``prefix`` and needs ``missing`` more members. Keys are completed in chunks and
stored as integer ids with row indices, so sets are not copied per key.

A pair is pruned only if it cannot match or shares an earlier key. Spark verifies the rest.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small cells are batched into blocks of at least this many rows.
BLOCK_ROWS = 4096
# Number of keys or pairs processed at a time, chosen to fit in the CPU cache.
CHUNK_SIZE = 1 << 15
BITMAP_WORDS = 8
# Columns emitted for both sets of every candidate pair.
FIELDS = ("id", "members", "prefix")

Batches = Iterator[pa.RecordBatch]


class KeyIndex(NamedTuple):
    """Sorted key ids, each with its ``row`` index and the prefix index ``place`` where it ends."""

    key: np.ndarray
    row: np.ndarray
    place: np.ndarray


def candidates(
    batches: Batches, share: float, fields: Sequence[str] = FIELDS
) -> Batches:
    """Yield pairs with a common key whose overlap may exceed ``share`` times their combined size.

    The ``src`` of a pair is the smaller set, or the one whose ``is_dst`` is false.
    """
    for block in _iter_blocks(batches):
        for num_missing in pc.unique(block["missing"]).to_pylist():
            set_block = SetBlock(block.filter(pc.equal(block["missing"], num_missing)))
            for keys in set_block.complete(set_block.beginnings, num_missing):
                for src, dst in set_block.meetings(keys, share):
                    yield set_block.plausible(keys, src, dst, share, fields)


class SetBlock:
    """The rows of one or more cells, ordered by set size within a cell, with member bitmaps.

    Each member toggles one bit, so the Hamming distance between two bitmaps is a lower bound on
    the size of the sets' symmetric difference.
    """

    def __init__(self, batch: pa.RecordBatch):
        batch = batch.append_column("size", batch["members"].value_lengths())
        self.rows = batch.sort_by(
            [(name, "ascending") for name in ("cell", "is_dst", "size", "id")]
        )
        column_names = (
            "cell",
            "place",
            "size",
            "key_size",
            "src_places",
            "is_dst",
            "unsampled",
        )
        (
            cell,
            position,
            self.size,
            self.key_size,
            self.src_places,
            self.is_dst,
            self.unsampled,
        ) = (self.rows[name].to_numpy(zero_copy_only=False) for name in column_names)
        row_indices = np.arange(len(batch))
        self.beginnings = KeyIndex(_run_ids(cell), row_indices, position)

        # Rank members by descending frequency, so the most frequent ones get distinct bits.
        all_members = pa.concat_arrays(
            [self.rows[name].flatten() for name in ("members", "prefix")]
        )
        codes = all_members.dictionary_encode().indices.to_numpy()
        ranks = np.argsort(np.argsort(-np.bincount(codes)))
        members, self.prefix = np.split(ranks[codes], [self.size.sum()])
        self.width = len(ranks)
        self.prefix_size = self.rows["prefix"].value_lengths().to_numpy()
        self.prefix_start = np.cumsum(self.prefix_size) - self.prefix_size

        self.bitmaps = np.zeros((BITMAP_WORDS, len(batch)), np.uint64)
        word_indices = members // 64 % BITMAP_WORDS * len(batch) + np.repeat(
            row_indices, self.size
        )
        np.bitwise_xor.at(self.bitmaps.reshape(-1), word_indices, _bit_masks(members))
        folded_bitmaps = np.repeat(
            np.bitwise_xor.reduce(self.bitmaps), self.prefix_size
        )
        prefix_masks = _bit_masks(self.prefix)
        self.rest = folded_bitmaps ^ self._so_far(prefix_masks)
        self.frequent_so_far = self._so_far(prefix_masks * (self.prefix < 64))

    def complete(self, keys: KeyIndex, num_missing: int) -> Iterator[KeyIndex]:
        """Extend the partial keys with every combination of ``num_missing`` further members.

        All rows that share a key are yielded in the same chunk.
        """
        chunk_starts = np.unique(np.searchsorted(keys.key, keys.key[::CHUNK_SIZE]))
        for start, stop in pairwise([*chunk_starts, len(keys.key)]):
            key, row, position = (column[start:stop] for column in keys)
            key = key - key[0]
            if not num_missing:
                yield KeyIndex(key, row, position)
                continue
            num_extensions = self.prefix_size[row] - num_missing - position
            offset = position + 1 - (np.cumsum(num_extensions) - num_extensions)
            key, row, offset = (
                np.repeat(column, num_extensions) for column in (key, row, offset)
            )
            position = offset + np.arange(len(row))
            key = key * self.width + self.prefix[self.prefix_start[row] + position]
            order = np.argsort(key.astype(np.min_scalar_type(key.max())), kind="stable")
            extended_keys = KeyIndex(_run_ids(key[order]), row[order], position[order])
            yield from self.complete(extended_keys, num_missing - 1)

    def meetings(
        self, keys: KeyIndex, share: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of indices into ``keys`` that share a key and pass the suffix filter."""
        key, row, position = keys
        src = np.flatnonzero(position < self.src_places[row])
        dst = np.flatnonzero(self.is_dst[row])
        dst_starts = np.cumsum(self.is_dst[row])[src]
        dst_counts = (
            np.cumsum(np.bincount(key[dst], minlength=key[-1] + 1))[key[src]]
            - dst_starts
        )
        order = np.argsort(-dst_counts)[: np.count_nonzero(dst_counts)]
        src = src[order]
        dst_starts = dst_starts[order]
        dst_counts = dst_counts[order]

        # The suffixes of a matching pair differ in fewer members than the sum of their tolerances.
        size = self.size[row]
        suffix_bitmap = self.rest[self.prefix_start[row] + position]
        overlap_bound = (
            size - position - 1 + self.key_size[row] + 2 * self.unsampled[row]
        )
        tolerance = (overlap_bound - 2 * share * size + 1e-6 * size).astype(np.float32)
        src_suffix = suffix_bitmap[src]
        src_tolerance = tolerance[src]
        dst_suffix = suffix_bitmap[dst]
        dst_tolerance = tolerance[dst]

        # In step n, each src with more than n candidates is compared with its next candidate.
        active_counts = np.searchsorted(
            -dst_counts, -np.arange(dst_counts.max(initial=0))
        ).tolist()
        buffer, num_buffered = [], 0
        for step, count in enumerate(active_counts):
            starts = dst_starts[:count]
            hamming_distance = np.bitwise_count(
                src_suffix[:count] ^ dst_suffix[step:].take(starts)
            )
            passed = np.flatnonzero(
                hamming_distance
                < src_tolerance[:count] + dst_tolerance[step:].take(starts)
            )
            buffer.append((src[passed], dst[starts[passed] + step]))
            num_buffered += len(passed)
            if num_buffered >= CHUNK_SIZE or step == len(active_counts) - 1:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, num_buffered = [], 0

    def plausible(
        self,
        keys: KeyIndex,
        src: np.ndarray,
        dst: np.ndarray,
        share: float,
        fields: Sequence[str],
    ) -> pa.RecordBatch:
        """Return pairs that pass the full bitmap filter and may be on their first shared key."""
        src_rows, dst_rows = keys.row[src], keys.row[dst]
        hamming_distance = np.zeros(len(src_rows), np.int16)
        for word in self.bitmaps:
            hamming_distance += np.bitwise_count(
                word.take(src_rows) ^ word.take(dst_rows)
            )
        sizes = self.size[src_rows], self.size[dst_rows]
        total_size = np.add(*sizes)
        max_overlap = np.minimum(
            np.minimum(*sizes), (total_size - hamming_distance) // 2
        )
        passed = np.flatnonzero(max_overlap > share * total_size - 1e-6)

        pairs = np.stack([src[passed], dst[passed]])
        prefix_bitmaps = self.frequent_so_far[
            self.prefix_start[keys.row[pairs]] + keys.place[pairs]
        ]
        src, dst = pairs[
            :,
            np.bitwise_count(prefix_bitmaps[0] & prefix_bitmaps[1])
            <= self.key_size[src_rows[passed]],
        ]
        columns = {
            "key_size": self.key_size[keys.row[src]],
            "src_place": np.int32(keys.place[src]),
        }
        for endpoint, row in (("src", keys.row[src]), ("dst", keys.row[dst])):
            columns |= {
                f"{endpoint}_{name}": self.rows[name].take(row) for name in fields
            }
        return pa.record_batch(columns)

    def _so_far(self, masks: np.ndarray) -> np.ndarray:
        """Return the inclusive cumulative XOR of ``masks``, restarting at each row's prefix."""
        cumulative = np.bitwise_xor.accumulate(masks)
        return cumulative ^ np.repeat(
            (cumulative ^ masks)[self.prefix_start], self.prefix_size
        )


def _iter_blocks(batches: Batches) -> Batches:
    """Rebatch rows that are sorted by cell into blocks that never split a cell."""
    buffer = []
    for batch in filter(len, batches):
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        has_boundary = last_cell_start > 0 or (
            buffer and buffer[-1]["cell"][-1].as_py() != cells[0]
        )
        if has_boundary and sum(map(len, buffer)) + last_cell_start >= BLOCK_ROWS:
            yield pa.concat_batches([*buffer, batch[:last_cell_start]])
            buffer, batch = [], batch[last_cell_start:]
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _bit_masks(members: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (members & 63).astype(np.uint64)


def _run_ids(values: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[False, values[1:] != values[:-1]])
