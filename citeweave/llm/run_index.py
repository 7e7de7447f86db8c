"""Run-length Burrows-Wheeler transform (BWT) index for matching statistics on a block of strings.

The BWT lists the byte preceding each suffix, in sorted suffix order. Repeats produce long runs of
the same byte, so the index stores only the runs and values derived from the suffix array samples at
run boundaries (Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space",
2018; Boucher et al., "PHONI", 2021). Additional copies of a string only lengthen its runs.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from citeweave.llm.batches import sizes_to_offsets

# Two ranks and a position are packed into one 64-bit sort key, which limits the block size.
POSITION_BITS = 21
MAX_SYMBOLS = 1 << POSITION_BITS
# Terminators sort before all bytes: LAST_END ends the last string and END ends all the others.
LAST_END, END, FIRST_BYTE = 0, 1, 2


class RunIndex:
    """Index over the strings in ``data`` delimited by ``offsets``, with multiplicity ``copies``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray):
        text = np.insert(data.astype(np.int16) + FIRST_BYTE, offsets[1:], END)
        text[-1] = LAST_END
        suffix_array = build_suffix_array(text)
        bwt = text[suffix_array - 1]
        string_ids = np.repeat(np.arange(len(copies)), np.diff(offsets) + 1)[
            suffix_array
        ]
        row_offsets = sizes_to_offsets(copies[string_ids])
        run_bounds = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1], True])

        self.heads = bwt[run_bounds[:-1]]
        self.starts = row_offsets[run_bounds]
        self._offsets = offsets
        # Suffixes that start with a terminator sort first, one per string.
        self._end_rows = row_offsets[np.argsort(string_ids[: len(copies)])]

        # The LF mapping sends the runs of each byte, in order, to consecutive rows.
        order = np.argsort(self.heads, kind="stable")
        self._shift = np.empty(len(order), np.int64)
        self._shift[order] = (
            sizes_to_offsets(np.diff(self.starts)[order])[:-1] - self.starts[order]
        )

        # After LF mapping, a run's last row directly precedes the first row of its byte's next run.
        same_head = np.flatnonzero(np.diff(self.heads[order]) == 0)
        prev_run = order[same_head]
        next_run = order[same_head + 1]
        last_sample = suffix_array[run_bounds[prev_run + 1] - 1]
        first_sample = suffix_array[run_bounds[next_run]]
        self._above, self._below = np.zeros((2, len(order)), np.int32)
        self._above[next_run] = self._below[prev_run] = 1 + _common_prefix_lengths(
            text, last_sample, first_sample
        )

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest substring at each position that also occurs elsewhere.

        All strings are scanned right to left, each tracking its BWT row via the LF mapping. The
        longest common prefix (LCP) with the rows above and below grows by one while they are in
        the same run, and is read from the samples at run boundaries.
        """
        sizes = np.diff(self._offsets)
        order = np.argsort(-sizes)
        row = self._end_rows[order]
        end = self._offsets[1:][order]
        lcp_above = lcp_below = np.zeros(len(order), np.int32)
        lengths = np.empty(self._offsets[-1], np.int32)
        steps = np.arange(1, sizes.max() + 1)
        for step, n_active in enumerate(
            np.searchsorted(-sizes[order], -steps, "right").tolist(), 1
        ):
            row = row[:n_active]
            next_run = self.starts.searchsorted(row, "right")
            run = next_run - 1
            lcp_above = np.where(
                row == self.starts[run], self._above[run], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                row + 1 == self.starts[next_run],
                self._below[run],
                lcp_below[:n_active] + 1,
            )
            lengths[end[:n_active] - step] = np.minimum(
                np.maximum(lcp_above, lcp_below), step
            )
            row = row + self._shift[run]
        return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a text of 9-bit symbols by prefix doubling.

    The last symbol must be unique. Each pass sorts only the suffixes that are still tied.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols.")
    padded = np.pad(text, (0, 3)).astype(np.int64)
    key = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    suffix_array, rank = np.empty((2, len(text)), np.int32)
    rows = tied = np.arange(len(text))
    prefix_length = 4
    while len(rows):
        key <<= POSITION_BITS
        key |= tied
        key.sort()
        tied = key & (MAX_SYMBOLS - 1)
        key >>= POSITION_BITS
        is_group_start = np.ones(len(rows) + 1, bool)
        np.not_equal(key[1:], key[:-1], out=is_group_start[1:-1])
        new_ranks = np.maximum.accumulate(rows * is_group_start[:-1])
        rank[tied] = new_ranks
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, tied = rows[unresolved], tied[unresolved]
        key = new_ranks[unresolved] << POSITION_BITS | rank[prefix_length:][tied]
        prefix_length *= 2
    suffix_array[rank] = np.arange(len(text))
    return suffix_array.astype(np.int64)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing in doubling windows."""
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    offset = 0
    width = 16
    while len(pending):
        windows = sliding_window_view(np.pad(text[offset:], (0, width)), width)
        mismatches = windows[left[pending]] != windows[right[pending]]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset, width = offset + width, 2 * width
    return lengths
