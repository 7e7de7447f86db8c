"""Pack tokenized documents into few fixed-capacity sequences, splitting only oversized documents.

Spark computes a histogram of piece lengths, which has at most ``capacity`` entries, and
``packing_plan`` turns it into packing patterns. Spark then ranks the pieces of each length and joins
them to their slots, so the packing is global even though each task sees only its own partition.

A null or empty text becomes one piece containing only the end-of-sequence (EOS) id. Every input row
is packed, including duplicates and rows without an id; pieces of equal length are assigned to slots
in hash order. Other columns are passed through unless an output column has the same name. Empty
input gives an empty result. The tokenizer file must be readable at the same path on every executor.
"""

from collections import Counter
from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citeweave.llm.batches import (
    PARENT_COLUMN,
    numpy_to_binary,
    map_texts,
    sizes_to_offsets,
    binary_to_numpy,
)
from citeweave.llm.chunks import ID_TYPE, ChunkEncoder
from citeweave.llm.packing_plan import Plan, plan_sequences
from citeweave.llm.spans import joined
from citeweave.llm.tables import (
    with_group_row_number,
    write_scratch_table,
    wrap_in_doc_struct,
)
from citeweave.sources.storage import create_small_table

DEFAULT_SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Replace ``text`` with rows of ``piece``, ``start``, ``length`` and binary-packed ``ids``.

    Each document is encoded with a byte-level BPE tokenizer and terminated with ``eos_id``. Special
    token strings are treated as ordinary text. A document longer than ``capacity`` is split so that
    only its first piece can be shorter than ``capacity``.
    """

    def tokenize_batch(texts: pa.BinaryArray) -> dict:
        packed, offsets = binary_to_numpy(_load_encoder(tokenizer_file).encode(texts))
        offsets = offsets // ID_TYPE.itemsize
        ids = np.insert(packed.view(ID_TYPE), offsets[1:], eos_id)
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        parent_idx = np.repeat(np.arange(len(texts)), n_pieces)
        piece_idx = np.arange(len(parent_idx)) - sizes_to_offsets(n_pieces)[parent_idx]
        end = doc_lengths[parent_idx] - capacity * (
            n_pieces[parent_idx] - 1 - piece_idx
        )
        length = np.minimum(end, capacity)
        return {
            PARENT_COLUMN: parent_idx,
            "piece": piece_idx,
            "start": end - length,
            "length": length,
            "ids": numpy_to_binary(
                ids.view(np.uint8), sizes_to_offsets(length) * ID_TYPE.itemsize
            ),
        }

    sanitized_docs = docs.withColumn("text", F.make_valid_utf8("text"))
    return map_texts(
        sanitized_docs, tokenize_batch, "piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    The hash of ``order_by`` orders pieces of equal length and distributes them across tasks.
    """
    rows = write_scratch_table(
        wrap_in_doc_struct(pieces, "length", F.xxhash64(*order_by).alias("hash"))
    )
    plan = plan_sequences(dict(rows.groupBy("length").count().collect()), capacity)
    slots = create_small_table(
        rows.sparkSession,
        _compute_slot_rank_ranges(plan),
        "length long, first_rank long, last_rank long, first_sequence long, offset long",
    )
    assigned = (
        with_group_row_number(rows, "length", F.col("hash"), "rank")
        .join(F.broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
    )
    piece = F.col("doc").withField(
        "sequence_id", F.expr("first_sequence + rank - first_rank")
    )
    return assigned.select(
        piece.withField("offset", F.col("offset")).alias("doc")
    ).select("doc.*")


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        joined(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _compute_slot_rank_ranges(plan: Plan) -> list[tuple]:
    """Assign each slot of each pattern a range of ranks among the pieces of that slot's length."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        offset = 0
        for length in pattern:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_sequences - 1,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += n_sequences
            offset += length
        first_sequence += n_sequences
    return slots


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_file: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not is_plain_byte_level
        or tokenizer.normalizer
        or not all(token.special for token in added_tokens)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    # In a byte-level vocabulary, each character of a token represents one byte.
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        encoded = (
            tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False).ids
            for words in batched(map(bytes.decode, chunks), 64)
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        boundaries = np.searchsorted(
            sizes_to_offsets(token_byte_lengths[ids]),
            sizes_to_offsets(list(map(len, chunks))),
        )
        packed = ids.tobytes()
        return [
            packed[start:end]
            for start, end in pairwise((boundaries * ids.itemsize).tolist())
        ]

    return ChunkEncoder(encode_chunks)
