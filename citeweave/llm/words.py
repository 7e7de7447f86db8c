"""Tokenize batches of texts on ASCII whitespace into dictionary-encoded word arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


class WordBatch(NamedTuple):
    """A batch's words in order: word ``i`` is ``vocabulary[ids[i]]``, from text ``owners[i]``."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.BinaryArray, lower: bool = False) -> WordBatch:
    """Split texts into words, lowercasing ASCII letters if ``lower`` is set."""
    strings = texts.view(pa.string())
    tokens_by_text = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower else strings
    )
    tokens = tokens_by_text.flatten()
    text_indices = pc.list_parent_indices(tokens_by_text).to_numpy()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    if not is_word.all():
        tokens = tokens.filter(is_word)
        text_indices = text_indices[is_word]
    encoded = tokens.view(pa.binary()).dictionary_encode()
    word_counts = np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, word_counts
    )


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words, given well-mixed 64-bit word hashes."""
    n_windows = max(0, len(hashes) - width + 1)
    window_hashes = hashes[:n_windows].copy()
    for shift in range(1, width):
        window_hashes *= np.uint64(0xD6E8FEB86659FD93)
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes
