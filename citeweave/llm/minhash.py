"""Shingle sets and their tensored MinHash keys.

Ordinary banding needs fresh min-hashes for every table. Here two small collections of *halves*,
each half a hash of a few min-hashes, are combined in all ways: ``m`` left and ``m`` right halves
make the keys of ``m * m`` tables (Christiani, "Fast locality-sensitive hashing frameworks", 2019).
The defaults get 400 tables of six min-hashes out of 120 min-hashes instead of 2,400.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import map_texts, sizes_to_offsets, splitmix64, to_list_array
from citeweave.llm.words import split_words, compute_window_hashes

LEFT, RIGHT = 0, 1


@dataclass(frozen=True)
class MinHashConfig:
    """Words per shingle, the least Jaccard similarity of a link, and the shape of the keys."""

    shingle_words: int = 5
    min_percent: int = 75
    halves_per_side: int = 20
    hashes_per_half: int = 3
    seed: int = 0

    def miss_chance(self, jaccard: float) -> float:
        """The chance that two sets share no key; by default 4 in 100,000 at the threshold."""
        no_half = (1 - jaccard**self.hashes_per_half) ** self.halves_per_side
        return 1 - (1 - no_half) ** 2

    def linked(self, shared, size, other_size):
        """Whether two sets with ``shared`` members are similar enough, for arrays or columns."""
        return 100 * shared >= self.min_percent * (size + other_size - shared)


def with_sketches(rows: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Replace ``text`` by ``n_shingles``, a ``digest`` of the set unless empty, and ``halves``."""

    def kernel(texts: pa.BinaryArray) -> dict:
        sets = compute_shingle_sets(texts, similarity.shingle_words)
        halves = _compute_half_keys(sets, similarity)
        return {
            "n_shingles": list(map(len, sets)),
            "digest": [
                xxhash.xxh3_128_digest(one) if len(one) else None for one in sets
            ],
            "halves": to_list_array(
                halves.ravel(), np.arange(len(sets) + 1) * halves.shape[1]
            ),
        }

    return map_texts(rows, kernel, "n_shingles long, digest binary, halves array<long>")


def with_shingles(rows: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Replace ``text`` by its whole set of ``shingles``."""
    return map_texts(
        rows,
        lambda texts: {
            "shingles": compute_shingle_sets(texts, similarity.shingle_words)
        },
        "shingles array<long>",
    )


def filter_half_keys(side: int) -> Column:
    """Those of ``halves`` that belong to one collection, which their lowest bit names."""
    return F.filter("halves", lambda half: half.bitwiseAND(1) == side)


def has_lsh_keys() -> Column:
    """Whether ``halves`` holds a half from each collection."""
    return (F.size(filter_half_keys(LEFT)) > 0) & (F.size(filter_half_keys(RIGHT)) > 0)


def explode_lsh_keys(rows: DataFrame) -> DataFrame:
    """Replace ``halves`` by one row for the ``key`` of each left half with each right half."""
    by_left = rows.withColumn("rights", filter_half_keys(RIGHT))
    by_left = by_left.withColumn("left", F.explode(filter_half_keys(LEFT)))
    paired = by_left.withColumn("right", F.explode("rights"))
    return paired.select(
        *rows.drop("halves").columns, F.xxhash64("left", "right").alias("key")
    )


def compute_shingle_sets(texts: pa.BinaryArray, width: int) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct runs of ``width`` lower-case words.

    A text with fewer words is one shingle, and one without words has none.
    """
    words = split_words(texts, lower=True)
    spellings = words.vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    # Zeros after each text fill up the one shingle of a short text.
    spaced = np.zeros(len(words.ids) + len(texts) * (width - 1), np.uint64)
    spaced[np.arange(len(words.ids)) + words.owners * (width - 1)] = hashes[words.ids]
    windows = compute_window_hashes(spaced, width).view(np.int64)
    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    sets = []
    for start, count in zip(
        sizes_to_offsets(words.per_text + width - 1).tolist(), counts.tolist()
    ):
        ordered = np.sort(windows[start : start + count])
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


def _compute_half_keys(sets: list[np.ndarray], similarity: MinHashConfig) -> np.ndarray:
    sizes = np.array(list(map(len, sets)))
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    members = (np.concatenate(sets) >> 32).astype(np.uint32)
    count = 2 * similarity.halves_per_side
    shape = count, similarity.hashes_per_half, 2
    permutations = np.random.default_rng(similarity.seed).integers(
        2**32, size=shape, dtype="u4"
    )
    halves = np.zeros((len(sets), count), np.uint64)
    for number, own in enumerate(permutations):
        half = np.full(len(starts), number << 32, np.uint64)
        for factor, shift in own:
            half = splitmix64(
                half + np.minimum.reduceat(members * (factor | 1) + shift, starts)
            )
        halves[sizes > 0, number] = half << 1 | np.uint64(number % 2)
    return halves.view(np.int64)
