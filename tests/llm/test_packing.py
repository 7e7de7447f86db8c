"""Tests for sequence packing: document splitting, bin-packing plans and sequence layout."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citeweave.llm import packing, queries
from citeweave.llm.chunks import resolve_tokenizer_path
from citeweave.llm.packing_plan import (
    PieceInventory,
    best_fit_decreasing,
    plan_sequences,
)
from tests.llm.corpus import (
    write_documents,
    documents,
    make_edge_case_rows,
    collect_dicts,
)
from tests.support import collect_sorted

TOKENIZER_FILE = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 9), max_size=12)
hypothesis_settings = settings(
    deadline=None, max_examples=200, derandomize=True, database=None
)


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    pieces = Counter()
    tokenizer.encode_special_tokens = True
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(0, end - capacity) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            pieces[
                doc_id,
                piece_index,
                end - len(piece_tokens),
                len(piece_tokens),
                checksum,
            ] += 1
    return pieces


def size(plan) -> int:
    return sum(count for _, count in plan)


@hypothesis_settings
@given(histograms)
def test_plan_places_every_piece_exactly_once(counts):
    placed_counts = Counter()
    for pattern, count in plan_sequences(counts, 40):
        assert sum(pattern) <= 40 and count > 0
        placed_counts.update(pattern * count)
    assert placed_counts == counts


@hypothesis_settings
@given(histograms)
def test_batched_best_fit_decreasing_matches_naive_implementation(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=40)
        if gap < 40:
            gaps.remove(gap)
        gaps.append(gap - length)
    plan = best_fit_decreasing(counts, 40)
    assert sorted(
        40 - sum(pattern) for pattern, count in plan for _ in range(count)
    ) == sorted(gaps)


@hypothesis_settings
@given(histograms)
def test_consuming_inventory_updates_subset_sum_counts(counts):
    inventory = PieceInventory(counts, 40)
    for length in list(counts)[::2]:
        inventory.consume((length,))
    assert np.array_equal(
        inventory.ways, PieceInventory(dict(list(counts.items())[1::2]), 40).ways
    )


def test_exact_fit_plan_uses_fewer_sequences_than_best_fit():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert size(plan_sequences(counts, 100)) == 9 * 10**9
    assert size(best_fit_decreasing(counts, 100)) == 11 * 10**9
    with pytest.raises(ValueError):
        plan_sequences({101: 1}, 100)


def test_layout_on_sample_and_edge_case_rows(spark, tiny, tmp_path):
    sample_table = pq.read_table(
        f"{tiny}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = make_edge_case_rows() + collect_sorted(sample_table)
    layout = collect_sorted(
        queries.packed_pieces(spark, write_documents(spark, tmp_path, rows))
    )
    assert Counter(row[:5] for row in layout) == expected_pieces(rows, 2048)

    sequence_lengths = defaultdict(int)
    for *_, length, _, sequence_id, offset in sorted(layout, key=lambda row: row[-1]):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_sequences_contain_piece_tokens_at_assigned_offsets(spark, as_if_huge):
    rows = make_edge_case_rows()[:10] + [(None, "copy", None)] * 200
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(documents(spark, rows), TOKENIZER_FILE, 64), 64
    )
    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(packing.build_sequences(packed_df))
    }
    actual = Counter()
    for row in collect_dicts(packed_df):
        piece_bytes = ids_by_sequence[row["sequence_id"]][4 * row["offset"] :][
            : 4 * row["length"]
        ]
        actual[
            row["doc_id"],
            row["piece"],
            row["start"],
            row["length"],
            zlib.crc32(piece_bytes),
        ] += 1
        assert row["rank"] == "extra"
    assert actual == expected_pieces(rows, 64)


def test_empty_table(spark):
    assert queries.build_packing_layout(documents(spark, [])).count() == 0
