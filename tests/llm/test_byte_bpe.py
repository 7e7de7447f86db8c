"""Tests for the backtracking BPE encoder: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import struct
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from citeweave.llm import byte_bpe, queries
from citeweave.llm.chunks import SPLIT_PATTERN, resolve_tokenizer_path
from tests.llm.corpus import write_documents, documents, make_edge_case_rows
from tests.support import collect_sorted

RANK_FILE = resolve_tokenizer_path(queries.MULTILINGUAL_RANKS)
EDGE_CASE_CHARS = "ab'sltre 1.\n\t\r\x1c\x85\xa0é語😀\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"


@cache
def merging() -> tiktoken.Encoding:
    with open(RANK_FILE, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(text: str | None) -> bytes:
    ids = merging().encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_exact_encoding(texts: list[str]) -> None:
    vocabulary = byte_bpe.load(RANK_FILE)
    text_bytes = pa.array(map(str.encode, texts), pa.binary())
    ids = vocabulary.encode(text_bytes)
    assert ids.to_pylist() == list(map(packed, texts))
    assert vocabulary.decode(ids) == text_bytes


@settings(deadline=None, max_examples=400, derandomize=True, database=None)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS) | st.text(st.characters(max_codepoint=0x52F)),
        max_size=6,
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(texts):
    assert_exact_encoding(texts)


def test_encoding_matches_tiktoken_on_concatenated_vocabulary_tokens():
    tokens = [
        token.decode(errors="ignore").strip() for token in merging().token_byte_values()
    ]
    assert_exact_encoding([a + b + a for a, b in zip(tokens, tokens[37:])])


def test_long_words_encode_in_linear_time():
    assert_exact_encoding(
        ["a" * 20_001, "ab" * 9_000, "." * 10_003, " " * 5_000, "0123456789" * 1_000]
    )
    vocabulary = byte_bpe.load(RANK_FILE)
    word = pa.array([b"theremin" * 125_000])
    assert vocabulary.decode(vocabulary.encode(word)) == word


def test_round_trip_on_sample_and_edge_case_rows(spark, tiny, tmp_path):
    sample_table = pq.read_table(
        f"{tiny}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = make_edge_case_rows() + collect_sorted(sample_table)
    expected = []
    for doc_id, text, _ in rows:
        checksums = (
            hashlib.sha256(data).hexdigest()
            for data in (packed(text), (text or "").encode())
        )
        expected.append((doc_id, len(packed(text)) // 4, *checksums))
    actual_df = queries.token_round_trip(spark, write_documents(spark, tmp_path, rows))
    assert Counter(collect_sorted(actual_df)) == Counter(expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_encoding_and_decoding_as_separate_steps(spark, rows):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, rows), RANK_FILE), RANK_FILE
    )
    actual = Counter(collect_sorted(decoded_df.select("doc_id", "decoded", "kept")))
    assert actual == Counter((row[0], (row[1] or "").encode(), "extra") for row in rows)


def test_rejects_unknown_token_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        byte_bpe.load(RANK_FILE).decode(pa.array([struct.pack("<I", 10**6)]))
    with pytest.raises(ValueError):
        byte_bpe.Vocabulary({b"a": 0})
