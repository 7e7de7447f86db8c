"""Tests for the run-length index and exact substring deduplication against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from citeweave.llm import queries, repeats
from citeweave.llm.batches import PARENT_COLUMN, binary_to_numpy
from citeweave.llm.run_index import RunIndex
from tests.llm.corpus import (
    write_documents,
    documents,
    make_edge_case_rows,
    generate_text,
    collect_dicts,
)
from tests.support import collect_sorted

byte_strings = st.text("ab\x00", min_size=1, max_size=40).map(str.encode)
hypothesis_settings = settings(
    deadline=None, max_examples=300, derandomize=True, database=None
)


def sliding_windows(data: bytes, length: int) -> list[bytes]:
    return [data[i : i + length] for i in range(len(data) - length + 1)]


def expected_deduplicated_rows(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, original size in bytes, removed spans and remaining bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    window_counts = Counter(
        hash(window) for data in texts for window in sliding_windows(data, length)
    )
    result = []
    for row, data in zip(rows, texts):
        mask = bytearray(len(data))
        for i, window in enumerate(sliding_windows(data, length)):
            if window_counts[hash(window)] > 1:
                mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        result.append(
            (
                row[0],
                len(data),
                spans,
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return result


@hypothesis_settings
@given(st.lists(st.tuples(byte_strings, st.integers(1, 3)), min_size=1, max_size=5))
def test_matching_statistics(entries):
    texts, copy_counts = zip(*entries)
    substring_counts = Counter()
    for text, count in entries:
        substring_counts.update(
            [
                window
                for size in range(len(text) + 1)
                for window in sliding_windows(text, size)
            ]
            * count
        )
    expected = [
        max(
            size
            for size in range(len(text) - i + 1)
            if substring_counts[text[i : i + size]] > 1
        )
        for text in texts
        for i in range(len(text))
    ]
    index = RunIndex(*binary_to_numpy(pa.array(texts)), np.array(copy_counts))
    assert index.matching_statistics().tolist() == expected


def test_index_size_scales_with_distinct_content():
    text = generate_text(1, 300).encode()
    single_index, repeated_index = (
        RunIndex(*binary_to_numpy(pa.array([text] * n)), np.ones(n, int))
        for n in (1, 50)
    )
    assert len(repeated_index.heads) <= len(single_index.heads) + 3


@hypothesis_settings
@given(st.lists(byte_strings, max_size=4), st.integers(1, 8))
def test_duplicate_windows_map_to_distinct_pieces_with_same_core(texts, core_size):
    pieces = repeats.split_into_pieces(pa.array(texts, pa.binary()), 8, core_size)
    window_counts, core_by_window = Counter(), {}
    for text_index, start, end, core in zip(
        *(pieces[name] for name in (PARENT_COLUMN, "start", "end", "core"))
    ):
        windows = sliding_windows(texts[text_index][start:end], 8)
        assert len(set(windows)) == len(windows)
        assert all(
            core_by_window.setdefault(window, core) == core for window in windows
        )
        window_counts.update(windows)
    assert window_counts == Counter(
        window for text in texts for window in sliding_windows(text, 8)
    )


def test_report_on_sample_and_edge_case_rows(spark, tiny, tmp_path):
    sample_table = pq.read_table(
        f"{tiny}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    digits = "".join(map(str, range(100, 500)))
    rows = make_edge_case_rows() + collect_sorted(sample_table)
    rows += [(900, f"<{digits[:400]}>", None), (901, f"[{digits[:400]}]", None)]
    rows += [(902, f"<{digits[500:899]}>", None), (903, f"[{digits[500:899]}]", None)]
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining in expected_deduplicated_rows(rows, 400)
    )
    actual_df = queries.repeat_report(spark, write_documents(spark, tmp_path, rows))
    assert Counter(collect_sorted(actual_df)) == expected


def test_splitting_skewed_groups_finds_all_repeats(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_BYTES", 500)
    passage = generate_text(0, 12)
    rows = [
        (n, generate_text(n, 9) + passage + generate_text(500 + n, 9), None)
        for n in range(1, 150)
    ]
    rows += [(200 + n, generate_text(n, 3) + "ab" * (20 + n), None) for n in range(30)]
    actual = [
        (
            r["doc_id"],
            r["n_bytes"],
            tuple((s["start"], s["end"]) for s in r["spans"]),
            r["kept"],
        )
        for r in collect_dicts(
            repeats.compute_repeat_removals(documents(spark, rows), 48)
        )
    ]
    assert sorted(actual) == expected_deduplicated_rows(rows, 48)


def test_stripping_yields_valid_utf8_and_leaves_other_rows_unchanged(spark):
    rows = [
        (1, "aé 0123456789 éb", None),
        (2, "c© 0123456789 èd", None),
        (3, " 0123456789", None),
    ]
    rows += [(4, None, None), (5, "", None), (None, "clean é text", None)]
    docs_df = documents(spark, rows).selectExpr(
        "*", "CAST(length(text) AS long) AS n_chars"
    )
    stripped_df = repeats.strip_repeated_substrings(docs_df, 10)
    assert stripped_df.dtypes == docs_df.dtypes
    assert collect_sorted(stripped_df.select("doc_id", "text", "n_chars")) == [
        (1, "ab", 2),
        (2, "cd", 2),
        (4, None, None),
        (5, "", 0),
        (None, "clean é text", 12),
    ]


def test_empty_table(spark):
    assert repeats.compute_repeat_removals(documents(spark, [])).count() == 0
