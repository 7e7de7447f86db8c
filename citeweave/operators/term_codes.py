"""Compact binary encoding of hashed texts, and weighted sums over them, run inside Spark tasks.

A *code* is the delta encoding of a text's sorted hash buckets, so a repeated bucket has a delta of
0. Each delta is a variable-length octal number with one digit per nibble, whose high bit marks the
last digit. A leading zero nibble pads the code to a whole number of bytes.
"""

import numpy as np
import pyarrow as pa

LAST_DIGIT = 8
BUCKET_BITS = 32


def encode(texts: pa.Array) -> pa.Array:
    """Encode each sorted list of buckets as a binary code."""
    buckets = texts.flatten().to_numpy().astype(np.int64)
    row_indices = np.repeat(np.arange(len(texts)), texts.value_lengths().to_numpy())
    deltas = np.where(
        np.diff(row_indices, prepend=-1) > 0, buckets, np.diff(buckets, prepend=0)
    )
    num_digits = 1 + np.searchsorted(8 ** np.arange(1, 11), deltas, side="right")
    digits_per_row = np.bincount(row_indices, num_digits, len(texts)).astype(np.int64)
    offsets = np.r_[0, np.cumsum((digits_per_row + 1) // 2)]
    end_indices = np.cumsum(num_digits) - 1 + np.cumsum(digits_per_row % 2)[row_indices]

    digits = np.zeros(2 * offsets[-1], np.uint8)
    for position in range(num_digits.max(initial=0)):
        has_digit = num_digits > position
        digits[end_indices[has_digit] - position] = (
            deltas[has_digit] >> 3 * position
        ) & 7
    digits[end_indices] |= LAST_DIGIT
    buffers = map(pa.py_buffer, (offsets, digits[::2] << 4 | digits[1::2]))
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers]).cast(
        pa.binary()
    )


def used_buckets(codes: pa.Array) -> pa.Array:
    """Return the distinct buckets of each code."""
    row_indices, buckets = np.divmod(_decode(codes)[0], 1 << BUCKET_BITS)
    offsets = np.searchsorted(row_indices, np.arange(len(codes) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.astype(np.int32))


def squares(codes: pa.Array, *, weights: np.ndarray) -> pa.Array:
    """Return the weighted sum of squared bucket counts for each code."""
    keys, counts = _decode(codes)
    return _weighted_row_sums(keys, counts * counts, weights, len(codes))


def products(left: pa.Array, right: pa.Array, *, weights: np.ndarray) -> pa.Array:
    """Return the weighted dot product of the bucket counts for each pair of codes."""
    (left_keys, left_counts), (right_keys, right_counts) = _decode(left), _decode(right)
    _, left_indices, right_indices = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    return _weighted_row_sums(
        left_keys[left_indices],
        left_counts[left_indices] * right_counts[right_indices],
        weights,
        len(left),
    )


def squared_gaps(left: pa.Array, right: pa.Array, *, weights: np.ndarray) -> pa.Array:
    """Return the weighted sum of squared bucket count differences for each pair of codes."""
    (left_keys, left_counts), (right_keys, right_counts) = _decode(left), _decode(right)
    union_keys, inverse_indices = np.unique(
        np.r_[left_keys, right_keys], return_inverse=True
    )
    count_diffs = np.bincount(inverse_indices, np.r_[left_counts, -right_counts])
    return _weighted_row_sums(union_keys, count_diffs * count_diffs, weights, len(left))


def _decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode into sorted unique keys, each packing a row index and a bucket, and their counts."""
    _, offsets, data = (
        codes.cast(pa.large_binary()).take(np.arange(len(codes))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(codes) + 1)
    data = np.frombuffer(data, np.uint8, offsets[-1])
    digits = np.stack([data >> 4, data & 15], axis=1).ravel()
    end_indices = np.flatnonzero(digits >= LAST_DIGIT)
    num_digits = np.diff(end_indices, prepend=-1)
    deltas = (digits[end_indices] & 7).astype(np.int64)
    pending = np.flatnonzero(num_digits > 1)
    for position in range(1, num_digits.max(initial=0)):
        deltas[pending] |= (
            digits[end_indices[pending] - position].astype(np.int64) << 3 * position
        )
        pending = pending[num_digits[pending] > position + 1]

    row_bounds = np.searchsorted(end_indices, 2 * offsets)
    prefix_sums = np.r_[0, np.cumsum(deltas)]
    row_bases = (np.arange(len(codes)) << BUCKET_BITS) - prefix_sums[row_bounds[:-1]]
    keys = prefix_sums[1:] + np.repeat(row_bases, np.diff(row_bounds))
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
    return keys[run_starts], np.diff(run_starts, append=len(keys))


def _weighted_row_sums(
    keys: np.ndarray, values: np.ndarray, weights: np.ndarray, num_rows: int
) -> pa.Array:
    weighted = values * weights[keys & ((1 << BUCKET_BITS) - 1)]
    return pa.array(np.bincount(keys >> BUCKET_BITS, weighted, num_rows), pa.float64())
