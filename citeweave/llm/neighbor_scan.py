"""Exact cosine nearest-neighbor search using a cross join of query blocks and vector blocks.

The cost is proportional to the product of the two table sizes. Work is done in bounded-size tiles.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from citeweave.llm.batches import Batches, flatten_list_array, map_partitions
from citeweave.llm.tables import write_scratch_table
from citeweave.operators.skew import get_shuffle_partitions

ROWS_PER_BLOCK = 1 << 10
VALUES_PER_BLOCK = 1 << 17
# Once a task has buffered this many pairs, it reduces them to the top k per query.
PAIRS_PER_BATCH = 1 << 18
# Upper bound on the floating-point difference between two summation orders of the same cosine.
SCORE_TOLERANCE = 1e-12

Block = tuple[np.ndarray, np.ndarray]


def pack_vector_blocks(df: DataFrame) -> DataFrame:
    """Pack ``vec_id`` and ``vector`` into materialized blocks of ``ids`` and L2-normalized ``vectors``."""

    def pack_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            block_size = min(
                ROWS_PER_BLOCK, max(1, VALUES_PER_BLOCK // len(batch["vector"][0]))
            )
            for start in range(0, len(batch), block_size):
                block = batch[start : start + block_size].sort_by("vec_id")
                values = flatten_list_array(block["vector"])[0].reshape(len(block), -1)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                values /= np.linalg.norm(values, axis=1, keepdims=True)
                ids = block["vec_id"].to_numpy()
                yield pa.record_batch(
                    {"ids": [ids.tobytes()], "vectors": [values.tobytes()]}
                )

    num_partitions = min(
        df.count() // ROWS_PER_BLOCK + 1, get_shuffle_partitions(df.sparkSession)
    )
    repartitioned = df.select("vec_id", "vector").repartition(num_partitions)
    return write_scratch_table(
        map_partitions(repartitioned, pack_partition, "ids binary, vectors binary")
    )


def brute_force_search(blocks: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``vec_id`` and ``score`` for a superset of each query's top ``k`` ids."""

    def search_partition(batches: Batches) -> Batches:
        buffer, num_buffered = [], 0
        for batch in batches:
            for tile in zip(*batch.columns):
                buffer.append(
                    _search_block(_unpack_block(*tile[:2]), _unpack_block(*tile[2:]), k)
                )
                num_buffered += len(buffer[-1])
                if num_buffered >= PAIRS_PER_BATCH:
                    yield _build_top_k_batch(buffer, k)
                    buffer, num_buffered = [], 0
        if num_buffered:
            yield _build_top_k_batch(buffer, k)

    query_blocks = pack_vector_blocks(queries).toDF("query_ids", "queries")
    tiles = blocks.crossJoin(query_blocks.hint("shuffle_replicate_nl"))
    return map_partitions(
        tiles, search_partition, "query_id long, vec_id long, score double"
    )


def _unpack_block(ids: pa.BinaryScalar, vectors: pa.BinaryScalar) -> Block:
    ids = np.frombuffer(ids.as_py(), np.int64)
    return ids, np.frombuffer(vectors.as_py()).reshape(len(ids), -1)


def _search_block(vector_block: Block, query_block: Block, k: int) -> pd.DataFrame:
    """Return each query's top ``k`` ids, excluding its own. ``vector_block`` must be sorted by id."""
    (ids, vectors), (query_ids, queries) = vector_block, query_block
    not_self = query_ids[:, None] != ids
    cosines = np.where(not_self, queries @ vectors.T, -np.inf)
    id_starts = np.unique(ids, return_index=True)[1]
    max_by_id = (
        cosines
        if len(id_starts) == len(ids)
        else np.maximum.reduceat(cosines, id_starts, axis=1)
    )
    kth = max(0, len(id_starts) - k)
    thresholds = np.partition(max_by_id, kth, axis=1)[:, [kth]]
    query_idx, row_idx = np.nonzero(
        not_self & (cosines >= thresholds - SCORE_TOLERANCE)
    )
    # Recompute scores per pair: matmul rounding varies with position and must not affect tie-breaking.
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), ROWS_PER_BLOCK):
        chunk = slice(start, start + ROWS_PER_BLOCK)
        scores[chunk] = (queries[query_idx[chunk]] * vectors[row_idx[chunk]]).sum(
            axis=1
        )
    pairs = pd.DataFrame(
        {"query_id": query_ids[query_idx], "vec_id": ids[row_idx], "score": scores}
    )
    return _top_k_per_query(pairs, k)


def _top_k_per_query(pairs: pd.DataFrame, k: int) -> pd.DataFrame:
    sorted_pairs = pairs.iloc[np.lexsort((pairs["vec_id"], -pairs["score"]))]
    return (
        sorted_pairs.drop_duplicates(["query_id", "vec_id"]).groupby("query_id").head(k)
    )


def _build_top_k_batch(partial_results: list[pd.DataFrame], k: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(
        _top_k_per_query(pd.concat(partial_results), k), preserve_index=False
    )
