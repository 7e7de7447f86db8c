"""Per-document word, symbol and repetition counts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from citeweave.llm.batches import build_byte_mask, splitmix64, binary_to_numpy
from citeweave.llm.words import (
    WHITE_SPACE,
    WordBatch,
    split_words,
    compute_window_hashes,
)

MEASURES_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long"
)
REPEAT_WINDOW = 3
SYMBOL_MASK = build_byte_mask(b"#*$%&|<>")
# Whitespace and UTF-8 continuation bytes never start a word character.
NON_WORD_CHAR_MASK = build_byte_mask([*WHITE_SPACE, *range(0x80, 0xC0)])


def measure(
    texts: pa.BinaryArray, words: WordBatch | None = None
) -> dict[str, np.ndarray]:
    """Compute the ``MEASURES_SCHEMA`` columns for each text.

    ``word_chars`` counts the code points in words, ``n_lines`` the non-blank lines, and
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once in the text.
    """
    words = words or split_words(texts)
    data, offsets = binary_to_numpy(texts)

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), offsets))

    n_lines, n_dup_lines = _count_lines(texts)
    return {
        "n_words": words.per_text,
        "word_chars": np.diff(offsets) - count_matching_bytes(NON_WORD_CHAR_MASK),
        "n_symbols": count_matching_bytes(SYMBOL_MASK),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
    }


def _count_lines(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    lines_by_text = pc.split_pattern(texts.view(pa.string()), "\n")
    lines = lines_by_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_nonblank]
    line_ids = lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    is_duplicate = pd.Index(text_indices << 32 | line_ids).duplicated()
    return (
        np.bincount(text_indices, minlength=len(texts)),
        np.bincount(text_indices[is_duplicate], minlength=len(texts)),
    )


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    # Word hashes include the text index, so n-grams from different texts, or spanning two texts,
    # never match.
    ngram_hashes = compute_window_hashes(
        splitmix64(words.owners << 32 | words.ids), REPEAT_WINDOW
    )
    is_repeated = pd.Index(ngram_hashes).duplicated(keep=False)
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shift : shift + len(is_repeated)] |= is_repeated
    return np.bincount(words.owners[is_covered], minlength=len(words.per_text))
