"""Exact substring deduplication across a corpus, using run-length BWT indexes.

The corpus is too large to index in a single task, so it is partitioned into blocks such that all
occurrences of a substring land in the same block:

1. The *minimizer* (column ``core``) of a ``length``-byte window is the minimum hash of its k-mers.
   Equal windows have equal minimizers. Consecutive windows that share a minimizer form a *piece*.
2. Pieces with a unique minimizer contain no repeat and are filtered out. Identical pieces are
   deduplicated and their occurrences counted.
3. Pieces are grouped by minimizer. A ``RunIndex`` is built for each block of groups, and windows
   whose matching statistic is at least ``length`` are marked as repeated.
4. Groups too large for a block, such as a passage that appears in many contexts, are processed
   recursively with longer k-mers. At the last level a k-mer is a whole window, so each group is a
   single piece.

The result is exact, barring 128-bit hash collisions. Texts are treated as UTF-8 bytes, null texts
as empty, and matches never cross text boundaries. Every occurrence is removed, including the first,
even within a single text or in duplicate rows. IDs may be null or duplicated. Other columns are
ignored regardless of their names, and empty input produces an empty result.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.batches import (
    PARENT_COLUMN,
    Batches,
    map_partitions,
    map_texts,
    sizes_to_offsets,
    binary_to_numpy,
    to_utf8_bytes,
)
from citeweave.llm.run_index import MAX_SYMBOLS, RunIndex
from citeweave.llm.spans import (
    slice_byte_ranges,
    joined,
    merge_spans,
    slice_outside_spans,
)
from citeweave.llm.tables import (
    row_key,
    write_scratch_table,
    unwrap_with_text,
    wrap_in_doc_struct,
)
from citeweave.operators.skew import lookup
from citeweave.sources.storage import release, scratch_scope

# Target block size in bytes. A block's last group may exceed it by up to ``GROUP_BYTES``.
BLOCK_BYTES = 1 << 17
GROUP_BYTES = MAX_SYMBOLS // 2
WINDOWS_AT_ONCE = 1 << 15
HASH_BASE = 0x9E3779B97F4A7C15
BROKEN_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def compute_repeat_removals(docs: DataFrame, length: int = 400) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row."""
    keyed_docs = docs.select("doc_id", row_key(), to_utf8_bytes().alias("data"))
    data, spans = F.col("data"), F.col("spans")
    return keyed_docs.join(find_repeated_spans(docs, length), "row", "left").select(
        "doc_id",
        F.length(data).cast("long").alias("n_bytes"),
        F.coalesce(spans, F.array()).alias("spans"),
        F.when(spans.isNull(), data)
        .otherwise(joined(slice_outside_spans(data, spans)))
        .alias("kept"),
    )


def strip_repeated_substrings(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove repeated substrings from ``docs`` and drop documents that consist only of repeats.

    Characters split by a span boundary are also removed, as is any U+FFFD at either end of a
    remaining segment.
    """
    docs_with_spans = wrap_in_doc_struct(docs, row_key()).join(
        find_repeated_spans(docs, length), "row", "left"
    )
    spans = F.col("spans")
    segments = F.transform(
        slice_outside_spans(to_utf8_bytes("doc.text"), spans),
        lambda segment: F.btrim(
            F.make_valid_utf8(segment.cast("string")), F.lit(BROKEN_CHARACTER)
        ),
    )
    is_fully_repeated = spans[0]["end"] - spans[0]["start"] == F.octet_length(
        "doc.text"
    )
    docs_with_spans = docs_with_spans.filter(spans.isNull() | ~is_fully_repeated)
    return unwrap_with_text(
        docs_with_spans, F.when(spans.isNotNull(), F.array_join(segments, ""))
    )


def find_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Return the merged ``spans`` of repeats of at least ``length`` bytes per affected ``row``."""
    if not 1 <= length <= BLOCK_BYTES:
        raise ValueError(f"The length must be from 1 to {BLOCK_BYTES}.")
    kmer_sizes = sorted({max(1, length // 4), length - length // 12, length})
    texts = docs.select(
        row_key().alias("source"),
        F.lit(1).alias("copies"),
        to_utf8_bytes().alias("text"),
    )
    with scratch_scope() as retain:
        ranges = _find_repeated_ranges(texts, length, kmer_sizes)
        return retain(
            write_scratch_table(merge_spans(ranges.withColumnRenamed("source", "row")))
        )


def _find_repeated_ranges(
    texts: DataFrame, length: int, kmer_sizes: Sequence[int]
) -> DataFrame:
    """Return the repeated ``[start, end)`` ranges of each ``source``, counting its ``copies``."""
    pieces = write_scratch_table(
        map_texts(
            texts,
            lambda batch: split_into_pieces(batch, length, kmer_sizes[0]),
            "start int, end int, core long, digest binary",
        )
    )
    shared_minimizers = (
        pieces.groupBy("core").agg(F.sum("copies").alias("uses")).filter("uses > 1")
    )
    occurrences = write_scratch_table(
        lookup(pieces, shared_minimizers.select("core"), ["core"], "left_semi")
    )
    release(pieces)

    distinct_pieces = write_scratch_table(_deduplicate_pieces(occurrences, texts))
    group_sizes = distinct_pieces.groupBy("core").agg(
        F.sum(F.col("size") + 1).alias("weight")
    )
    skewed_keys = write_scratch_table(
        group_sizes.filter(F.col("weight") > GROUP_BYTES).select("core")
    )
    if len(kmer_sizes) == 1 or skewed_keys.isEmpty():
        ranges = _find_ranges_with_index(distinct_pieces, length)
    else:
        regular, skewed = (
            lookup(distinct_pieces, skewed_keys, ["core"], how)
            for how in ("anti", "semi")
        )
        skewed_ranges = _find_repeated_ranges(
            skewed.select("source", "copies", "text"), length, kmer_sizes[1:]
        )
        ranges = _find_ranges_with_index(regular, length).unionByName(skewed_ranges)

    piece_ranges = write_scratch_table(
        ranges.selectExpr("source AS digest", "start AS low", "end AS high")
    )
    release(distinct_pieces)
    matched = lookup(occurrences, piece_ranges, ["digest"])
    return matched.selectExpr("source", "start + low AS start", "start + high AS end")


def _deduplicate_pieces(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per piece, with its digest as ``source`` and its first occurrence's bytes."""
    distinct_pieces = occurrences.groupBy("core", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("source", "start", "end")).alias("first"),
    )
    slice_spec = F.struct("first.start", "first.end", "core", "digest", "copies")
    source_slices = distinct_pieces.groupBy("first.source").agg(
        F.sort_array(F.collect_list(slice_spec)).alias("cuts")
    )
    texts_with_slices = (
        texts.select("source", "text")
        .join(source_slices, "source")
        .dropDuplicates(["source"])
    )
    piece_bytes = slice_byte_ranges(
        F.col("text"), F.col("cuts.start"), F.col("cuts.end")
    ).alias("part")
    return texts_with_slices.select(
        F.inline(F.arrays_zip("cuts", piece_bytes))
    ).selectExpr(
        "cuts.core",
        "cuts.digest AS source",
        "cuts.copies",
        "length(part) AS size",
        "part AS text",
    )


def _find_ranges_with_index(pieces: DataFrame, length: int) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        for block in _rebatch_by_core(batches):
            data, offsets = binary_to_numpy(block["text"].cast(pa.binary()))
            index = RunIndex(data, offsets, block["copies"].to_numpy())
            is_repeated = np.r_[False, index.matching_statistics() >= length, False]
            run_start, run_end = np.flatnonzero(np.diff(is_repeated)).reshape(-1, 2).T
            piece_idx = np.searchsorted(offsets, run_start, "right") - 1
            start, end = (
                np.array([run_start, run_end - 1 + length]) - offsets[piece_idx]
            ).astype(np.int32)
            yield pa.record_batch(
                {"source": block["source"].take(piece_idx), "start": start, "end": end}
            )

    partitioned = pieces.repartition("core").sortWithinPartitions("core")
    return map_partitions(
        partitioned, process_partition, "source binary, start int, end int"
    )


def _rebatch_by_core(batches: Batches) -> Batches:
    """Rebatch rows sorted by ``core`` into blocks without splitting any group."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        minimizers = rows["core"].to_numpy()
        group_starts = np.flatnonzero(np.r_[True, minimizers[1:] != minimizers[:-1]])
        block_ids = (
            sizes_to_offsets(pc.binary_length(rows["text"]).to_numpy() + 1)[
                group_starts
            ]
            // BLOCK_BYTES
        )
        boundaries = group_starts[np.diff(block_ids, prepend=-1) > 0].tolist()
        yield from (rows[start:stop] for start, stop in pairwise(boundaries))
        remainder = [rows[boundaries[-1] :]]
    yield from remainder


def split_into_pieces(texts: pa.BinaryArray, length: int, kmer_size: int) -> dict:
    """Split texts into overlapping pieces so that each window belongs to exactly one piece."""
    data, offsets = binary_to_numpy(texts)
    starts = [np.empty(0, np.int64)]
    minimizers = [np.empty(0, np.uint64)]
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_AT_ONCE):
        chunk = data[chunk_start : chunk_start + WINDOWS_AT_ONCE + length - 1]
        min_hashes, changed = _compute_minimizers(chunk, length, kmer_size)
        piece_starts = np.flatnonzero(
            changed | is_text_start[chunk_start : chunk_start + len(changed)]
        )
        starts.append(chunk_start + piece_starts)
        minimizers.append(min_hashes[piece_starts])
    start = np.concatenate(starts)
    parent = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.r_[start, len(data)][1:] + length - 1, offsets[parent + 1])
    has_full_window = end - start >= length
    start, end, parent, view = (
        start[has_full_window],
        end[has_full_window],
        parent[has_full_window],
        memoryview(data),
    )
    return {
        PARENT_COLUMN: parent,
        "start": start - offsets[parent],
        "end": end - offsets[parent],
        "core": np.concatenate(minimizers)[has_full_window].view(np.int64),
        "digest": [
            xxhash.xxh3_128_digest(view[a:b])
            for a, b in zip(start.tolist(), end.tolist())
        ],
    }


def _compute_minimizers(
    data: np.ndarray, length: int, kmer_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimizer and whether its leftmost position changed from the previous."""
    powers, inverse_powers = _rolling_hash_powers(WINDOWS_AT_ONCE + length)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = (prefix_sums[kmer_size:] - prefix_sums[:-kmer_size]) * inverse_powers[
        : len(prefix_sums) - kmer_size
    ]
    min_hashes = hashes
    width = 1
    kmers_per_window = length - kmer_size + 1
    while width < kmers_per_window:
        shift = min(width, kmers_per_window - width)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        width += shift
    changed = (min_hashes[1:] != min_hashes[:-1]) | (
        hashes[: len(min_hashes) - 1] == min_hashes[:-1]
    )
    return min_hashes, np.r_[True, changed]


@lru_cache(maxsize=2)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return successive powers of the rolling hash base and of its inverse, modulo 2**64."""
    powers, inverse_powers = (
        np.full(count + 1, base, np.uint64).cumprod()
        for base in (HASH_BASE, pow(HASH_BASE, -1, 2**64))
    )
    return powers[1:], inverse_powers[:-1]
