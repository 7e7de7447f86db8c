"""Deduplicate and cache text chunks to avoid tokenizing them repeatedly.

Byte-level BPE pre-tokenizes text with ``SPLIT_PATTERN`` and never merges across matches. Most of
those boundaries can be detected from two adjacent bytes, so a whole batch is split with vectorized
operations. The resulting *chunks*, mostly single words, repeat so often that few need encoding.

Token ids are packed as little-endian unsigned 32-bit integers into one byte string per text.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from citeweave.llm.batches import build_byte_mask, numpy_to_binary, binary_to_numpy
from citeweave.llm.words import WHITE_SPACE

# Pre-tokenization pattern used by GPT-2 and related models.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_TYPE = np.dtype("<u4")
CHUNK_CACHE_SIZE = 340_000
MAX_CACHED_CHUNK_BYTES = 48

_WHITESPACE_MASK = build_byte_mask(WHITE_SPACE)
# Bytes that cannot start whitespace. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_NON_WHITESPACE_MASK = build_byte_mask(
    [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_LETTER_MASK = build_byte_mask(byte for byte in range(128) if chr(byte).isalpha())
_NON_LETTER_ASCII_MASK = build_byte_mask(range(128)) & ~_LETTER_MASK
# Indexed by a byte pair as little-endian uint16: whether to split before the pair, or within it.
_SPLIT_BEFORE_MASK = np.outer(_NON_WHITESPACE_MASK, _WHITESPACE_MASK).ravel()
_SPLIT_BETWEEN_MASK = np.outer(_NON_LETTER_ASCII_MASK, _LETTER_MASK).ravel()


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class ChunkEncoder:
    """Caching text encoder built on a function that maps a list of chunks to packed token ids."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_chunks = encode_chunks
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        data, offsets = binary_to_numpy(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = numpy_to_binary(data, boundaries).dictionary_encode()
        encoded_chunks = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = binary_to_numpy(
            pa.array(encoded_chunks, pa.binary()).take(chunks.indices)
        )
        return numpy_to_binary(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > CHUNK_CACHE_SIZE:
            self._known.clear()
        encoded = list(map(self._known.get, chunks))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        uncached = [chunks[i] for i in miss_indices]
        for i, chunk, ids in zip(
            miss_indices, uncached, self._encode_chunks(uncached), strict=True
        ):
            encoded[i] = ids
            if len(chunk) <= MAX_CACHED_CHUNK_BYTES:
                self._known[chunk] = ids
        return encoded


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Split before the last space preceding a word, after a run of letters, and between texts."""
    byte_pairs = data[1:].astype(np.intp) << 8 | data[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(byte_pairs)] = _SPLIT_BEFORE_MASK.take(byte_pairs)
    is_boundary[offsets - 1] = False
    is_boundary[1 : len(byte_pairs) + 1] |= _SPLIT_BETWEEN_MASK.take(byte_pairs)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
