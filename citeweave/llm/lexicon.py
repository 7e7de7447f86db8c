"""Corpus-wide token counts and the mapping from tokens to the network's fixed set of symbols.

A text is tokenized into words, with ASCII letters lowercased, followed by one EOS token. The most
frequent tokens get dedicated symbols. Every other word maps to the symbol of its suffix bucket and
receives a share of that symbol's probability based on its count. This avoids truncating the
vocabulary, while the counts table, which grows with the corpus, stays in Spark.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import map_texts, splitmix64, binary_to_numpy
from citeweave.llm.gru import SYMBOLS
from citeweave.llm.words import split_words

# Words never contain a space, so the EOS token cannot collide with a word.
EOS_TOKEN = b" "
NUM_SUFFIX_BUCKETS = SYMBOLS // 2
SLICE_BYTES = 4 << 20
# Limits for ``get_most_frequent_tokens``: maximum token size and maximum candidates to rank.
COMMON_TOKEN_BYTES = 64
MAX_RANKED_TOKENS = 1 << 22


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded texts. Token ``i`` is ``vocabulary[ids[i]]``; text ``t`` has ``sizes[t]`` tokens."""

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    sizes: np.ndarray


def tokenize(texts: pa.BinaryArray) -> TokenizedBatch:
    """Split each text into lowercased words and append an EOS token."""
    words = split_words(texts, lower=True)
    token_ids = np.insert(words.ids, words.per_text.cumsum(), len(words.vocabulary))
    return TokenizedBatch(
        pa.concat_arrays([words.vocabulary, pa.array([EOS_TOKEN])]),
        token_ids,
        words.per_text + 1,
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Return each distinct ``token`` with its suffix bucket (``ending``) and ``count``."""

    def count_batch(texts: pa.BinaryArray) -> dict:
        vocabulary, token_ids, _ = tokenize(texts)
        return {
            "token": vocabulary,
            "ending": _hash_suffixes(vocabulary),
            "count": np.bincount(token_ids),
        }

    schema = "token binary, ending int, count long"
    partial_counts = map_texts(
        docs.select("text"), count_batch, schema, slice_bytes=SLICE_BYTES
    )
    return partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))


def get_most_frequent_tokens(counts: DataFrame, total: int, limit: int) -> pa.Table:
    """Return up to ``limit`` rows of ``counts``, most frequent first."""
    frequent = counts.filter(F.col("count") > total / MAX_RANKED_TOKENS)
    frequent = frequent.filter(F.length("token") <= COMMON_TOKEN_BYTES)
    return (
        frequent.orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


class SymbolTable:
    """Maps tokens to symbol ids, assigned in descending order of ``mass`` (smoothed count).

    A token's mass is its count plus one. A suffix bucket's mass is the total mass of its words, plus
    one for out-of-vocabulary words.
    """

    def __init__(self, common_tokens: pa.Table, mass_by_suffix: dict[int, int]):
        mass = np.zeros(SYMBOLS)
        mass[:NUM_SUFFIX_BUCKETS] = [
            mass_by_suffix.get(suffix, 0) + 1 for suffix in range(NUM_SUFFIX_BUCKETS)
        ]
        is_eos = pc.equal(common_tokens["token"], EOS_TOKEN)
        top_tokens = common_tokens.filter(is_eos).to_pylist() or [
            {"token": EOS_TOKEN, "ending": None, "count": 0}
        ]
        top_tokens += common_tokens.filter(pc.invert(is_eos))[
            : SYMBOLS - NUM_SUFFIX_BUCKETS - 1
        ].to_pylist()
        for slot, entry in enumerate(top_tokens, NUM_SUFFIX_BUCKETS):
            mass[slot] = entry["count"] + 1
            if entry["ending"] is not None:
                mass[entry["ending"]] -= mass[slot]
        order = np.argsort(-mass, kind="stable")
        self._tokens = pa.array([entry["token"] for entry in top_tokens], pa.binary())
        self._symbol_of_slot = np.argsort(order).astype(np.int16)
        self.mass = mass[order]
        self.end = int(self._symbol_of_slot[NUM_SUFFIX_BUCKETS])

    def of(self, tokens: pa.BinaryArray) -> np.ndarray:
        """Return the symbol id of each token."""
        indices = pc.index_in(tokens, self._tokens).fill_null(-1).to_numpy()
        return self._symbol_of_slot[
            np.where(indices >= 0, NUM_SUFFIX_BUCKETS + indices, _hash_suffixes(tokens))
        ]


def _hash_suffixes(tokens: pa.BinaryArray) -> np.ndarray:
    """Bucket tokens by their last two bytes, a good signal of language, inflection and punctuation."""
    data, offsets = binary_to_numpy(tokens)
    last_index = offsets[1:] - 1
    suffixes = (
        data[np.maximum(last_index - 1, offsets[:-1])].astype(np.int64) << 8
        | data[last_index]
    )
    return (splitmix64(suffixes) % NUM_SUFFIX_BUCKETS).astype(np.int32)
