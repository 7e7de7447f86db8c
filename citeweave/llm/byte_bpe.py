"""Byte-level BPE using greedy longest match with backtracking instead of iterative merging.

Merging by rank yields the only tokenization in which every adjacent pair of tokens is *compatible*:
encoding just their bytes yields the same two tokens (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023). An Aho-Corasick automaton finds the longest token at each position, and the
encoder falls back to shorter ones until adjacent tokens are compatible. Dead-end positions are
never revisited, so encoding takes linear time even for a word of a million bytes.

Null text is treated as empty and yields no ids. Invalid UTF-8 is replaced with U+FFFD, and special
tokens are encoded as ordinary text. Rows are encoded independently, without deduplication, and keep
their other columns unless a result column has the same name. Empty input gives empty output. The
rank file must be readable at the same path on every executor.
"""

import base64
import math
import struct
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import numpy_to_binary, map_texts, binary_to_numpy
from citeweave.llm.chunks import ID_TYPE, SPLIT_PATTERN, ChunkEncoder

PAIR_CACHE_SIZE = 1 << 17


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``text`` with ``ids``, a binary column of packed little-endian uint32 token ids."""
    return map_texts(
        _sanitize_utf8(docs),
        lambda texts: {"ids": load(rank_file).encode(texts)},
        "ids binary",
    )


def decode(df: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``ids`` with ``decoded`` bytes. Null decodes to empty; unknown ids raise an error."""
    return map_texts(
        df,
        lambda ids: {"decoded": load(rank_file).decode(ids)},
        "decoded binary",
        "ids",
    )


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode in one pass, replacing ``text`` with ``ids`` and ``decoded``."""

    def kernel(texts: pa.BinaryArray) -> dict:
        vocabulary = load(rank_file)
        ids = vocabulary.encode(texts)
        return {"ids": ids, "decoded": vocabulary.decode(ids)}

    return map_texts(_sanitize_utf8(docs), kernel, "ids binary, decoded binary")


@lru_cache(maxsize=1)
def load(rank_file: str) -> "Vocabulary":
    """Load a vocabulary with one base64 token and its rank per line, cached per process."""
    with open(rank_file, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


class Vocabulary:
    """A ranked BPE vocabulary of all single bytes plus merges of earlier tokens.

    The automaton matches strings, so token bytes are decoded as Latin-1, one character per byte.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._ids = {
            tokens_by_rank[rank].decode("latin-1"): rank
            for rank in sorted(tokens_by_rank)
        }
        self._size = {token: len(token_str) for token_str, token in self._ids.items()}
        self._parts: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        reachable = self._recover_merges()

        self._automaton = ahocorasick.Automaton()
        self._shorter: dict[int, int | None] = {}
        for token_str, token in reachable.items():
            self._automaton.add_word(token_str, (len(token_str) - 1, token))
            prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()

        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._chunks = ChunkEncoder(
            lambda chunks: list(map(self._encode_chunk, chunks))
        )

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each UTF-8 text as packed token ids."""
        return self._chunks.encode(texts)

    def decode(self, ids: pa.BinaryArray) -> pa.BinaryArray:
        """Decode each sequence of packed token ids to bytes."""
        packed, offsets = binary_to_numpy(ids)
        tokens = self._bytes.take(packed.view(ID_TYPE).astype(np.int64))
        if tokens.null_count or (offsets % ID_TYPE.itemsize).any():
            raise ValueError("These are not ids of this vocabulary.")
        data, token_offsets = binary_to_numpy(tokens)
        return numpy_to_binary(data, token_offsets[offsets // ID_TYPE.itemsize])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the pre-tokenization pattern."""
        piece_str = piece.decode("latin-1")
        if piece_str in self._ids:
            return [self._ids[piece_str]]
        longest_match = [0] * (len(piece) + 1)
        for last_pos, (offset, token) in self._automaton.iter(piece_str):
            longest_match[last_pos - offset] = token

        token_len = self._size
        longest_prefix = self._shorter
        is_compatible = self._compatible
        tokens = []
        dead_ends = set()
        pos = 0
        token = longest_match[0]
        while pos < len(piece):
            end = pos + token_len[token]
            if end not in dead_ends and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif longest_prefix[token] is not None:
                token = longest_prefix[token]
            else:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= token_len[token]
        return tokens

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = []
        for piece in self._split(chunk.decode()):
            ids += self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _recover_merges(self) -> dict[str, int]:
        """Recover each token's merge pair and return the tokens reachable by merging."""
        reachable = {
            token_str: token
            for token_str, token in self._ids.items()
            if len(token_str) == 1
        }
        for token_str, token in self._ids.items():
            for split_pos in range(1, len(token_str)):
                pair = reachable.get(token_str[:split_pos]), reachable.get(
                    token_str[split_pos:]
                )
                if None not in pair and self._stay_apart(*pair):
                    reachable[token_str] = self._merged[pair] = token
                    self._parts[token] = pair
                    break
        return reachable

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge would cross their boundary.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have
        a merge that precedes the one just undone; equal ranks merge left to right.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if left in self._parts and (left > right or right not in self._parts):
                rank_limit, left = left, self._parts[left][1]
            elif right in self._parts:
                rank_limit = right + 1
                right = self._parts[right][0]
            else:
                return True
        return False


def _sanitize_utf8(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.make_valid_utf8("text"))
