"""Approximate nearest neighbor search by cosine similarity, using beam search on an NN-descent graph.

All queries traverse the graph together. Each keeps a *beam* of the closest vertices it has seen. A
hop joins the beam's new vertices to their neighborhoods, which are bucketed and never shuffled
again, and merges the members of those neighborhoods into the beam.

The traversal compares quantized vectors, so every vertex that quantization error could have pushed
out of a beam's top positions is reranked by exact score. With many near duplicates, that covers the
whole beam. The graph is built from the same quantized vectors and cannot distinguish them either,
so such a query falls back to brute-force search.

The required beam width depends on the size and distribution of the data, so recall is measured: a
bounded sample of the queries, the *probes*, is searched by brute force to get the ground truth. The
beam width is doubled until the probes reach the target recall. If no practical width does, all
queries fall back to brute-force search.

Rows are ignored if their id is null, or if their vector is null, is zero, differs from the most
common dimension, or has a null or non-finite component. Identical vectors share one vertex, so
duplicates add no cost, and ties are broken by the smaller id. An id with several rows counts once,
with its best score. Other columns are ignored regardless of name, and empty input gives an empty
result.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.batches import flatten_list_array
from citeweave.llm.neighbor_lists import (
    NeighborEntries,
    bar,
    closeness,
    decode,
    init_neighbor_lists,
    compute_update_rate,
    improved,
    min_candidate_closeness,
    max_quantization_angle,
)
from citeweave.llm.neighbor_scan import (
    SCORE_TOLERANCE,
    pack_vector_blocks,
    brute_force_search,
)
from citeweave.llm.nn_descent import Descent, build_graph
from citeweave.llm.tables import write_scratch_table
from citeweave.operators.ranking import top_k
from citeweave.operators.skew import lookup
from citeweave.sources.storage import (
    materialize_bucketed,
    release,
    scratch_scope,
    create_small_table,
)

log = logging.getLogger(__name__)

# Each query starts from a few of these random entry points, and from its own vector if indexed.
NUM_ENTRY_POINTS = 1024
ENTRY_POINTS_PER_QUERY = 2
# Minimum number of beam slots per requested neighbor.
BEAM_SLOTS_PER_NEIGHBOR = 4
# Beam search reads one neighborhood per beam slot. With fewer rows per slot, brute force is cheaper.
ROWS_PER_BEAM_SLOT = 64
# A beam is stored as a single row, so brute force is also used instead of beams wider than this.
MAX_BEAM_WIDTH = 1 << 14
HEADER_SCHEMA = "entry_points array<long>, dimensions int"


@dataclass(frozen=True)
class Search:
    """The initial ``beam`` width, the target ``recall``, and the number of ``probes`` to measure it.

    The search at a given width stops once at most ``settled_share`` of the beam entries are new.
    """

    beam: int = 192
    settled_share: float = 0.05
    max_hops: int = 32
    recall: float = 0.95
    probes: int = 400

    def __post_init__(self) -> None:
        if self.probes < 1:
            raise ValueError("Recall cannot be measured without probes.")


@dataclass(frozen=True)
class GraphIndex:
    """The indexed ``rows``, the ``graph`` over their distinct vectors, and its entry points."""

    rows: DataFrame
    graph: DataFrame
    entry_points: list[int]
    dimensions: int


def build_index(vectors: DataFrame, config: Descent = Descent()) -> GraphIndex:
    """Build a graph index over all rows with a valid ``vec_id`` and ``embedding``."""
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    rows = write_scratch_table(
        valid_vectors.filter(F.size("vector") == dimensions).dropDuplicates(
            ["vec_id", "vertex"]
        )
    )
    with scratch_scope() as keep:
        vertices = write_scratch_table(
            init_neighbor_lists(rows.dropDuplicates(["vertex"]))
        )
        entry_points = (
            vertices.select("vertex").orderBy("vertex").take(NUM_ENTRY_POINTS)
        )
        graph = keep(materialize_bucketed(build_graph(vertices, config), "vertex"))
    return GraphIndex(rows, graph, [row.vertex for row in entry_points], dimensions)


def save_index(index: GraphIndex, path: str) -> None:
    """Write an index to a new directory so that other Spark applications can reuse it."""
    index.rows.write.parquet(f"{path}/rows")
    index.graph.write.parquet(f"{path}/graph")
    header = create_small_table(
        index.rows.sparkSession, [(index.entry_points, index.dimensions)], HEADER_SCHEMA
    )
    header.write.parquet(f"{path}/header")


def load_index(spark: SparkSession, path: str) -> GraphIndex:
    """Load an index written by ``save_index``, bucketing its graph once for all searches.

    The header is written last, so a partially written index fails to load.
    """
    entry_points, dimensions = spark.read.parquet(f"{path}/header").first()
    graph = materialize_bucketed(spark.read.parquet(f"{path}/graph"), "vertex")
    return GraphIndex(
        spark.read.parquet(f"{path}/rows"), graph, entry_points, dimensions
    )


def find_nearest_neighbors(
    index: GraphIndex, queries: DataFrame, k: int, config: Search = Search()
) -> DataFrame:
    """Return each query's ``k`` nearest neighbors as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact cosine similarity. ``queries`` has the same columns as the indexed table.
    A query never matches its own id.
    """
    with scratch_scope() as keep:
        queries = write_scratch_table(
            _filter_valid_vectors(queries).filter(F.size("vector") == index.dimensions)
        )
        # Among rows sharing a vector only the k smallest ids can rank; keep one more for a self-match.
        candidates = write_scratch_table(
            top_k(index.rows, ["vertex"], ["vec_id"], k + 1).drop("place")
        )
        blocks = pack_vector_blocks(candidates)
        ground_truth = write_scratch_table(
            _rank_top_k(
                brute_force_search(
                    blocks, _sample_probe_queries(queries, config.probes), k
                ),
                k,
            )
        )
        quantization_error = max_quantization_angle(
            candidates
        ) + max_quantization_angle(queries)
        # Use k + 1 because the query's own vector may occupy one of the top beam slots.
        min_closeness = min_candidate_closeness(
            bar(k + 1), quantization_error, index.dimensions
        )

        beams = write_scratch_table(
            init_neighbor_lists(queries.dropDuplicates(["vertex"]))
        )
        for width in _iter_beam_widths(
            max(config.beam, BEAM_SLOTS_PER_NEIGHBOR * (k + 1)), candidates.count()
        ):
            beams = _run_beam_search(index, beams, width, config)
            results = write_scratch_table(
                _rerank_exact(
                    queries, _build_shortlists(beams, min_closeness), candidates, k
                )
            )
            recall = _compute_recall(results, ground_truth)
            log.info("Beams of %d reach a recall of %.3f", width, recall)
            if recall >= config.recall:
                resolved_ids = results.filter("rank = 1").selectExpr(
                    "query_id AS vec_id"
                )
                unresolved_queries = write_scratch_table(
                    queries.join(resolved_ids, "vec_id", "left_anti")
                )
                if unresolved_queries.isEmpty():
                    return keep(results)
                return keep(
                    write_scratch_table(
                        results.union(
                            _rank_top_k(
                                brute_force_search(blocks, unresolved_queries, k), k
                            )
                        )
                    )
                )
            release(results)
        log.info("Comparing all queries with every row")
        return keep(
            write_scratch_table(_rank_top_k(brute_force_search(blocks, queries, k), k))
        )


def _sample_probe_queries(queries: DataFrame, count: int) -> DataFrame:
    """Sample ``count`` query ids uniformly by hash and return all of their rows."""
    sampled_ids = (
        queries.select("vec_id").distinct().orderBy(F.xxhash64("vec_id")).limit(count)
    )
    return write_scratch_table(
        queries.join(F.broadcast(sampled_ids), "vec_id", "left_semi")
    )


def _iter_beam_widths(width: int, num_rows: int) -> Iterator[int]:
    """Yield ``width``, then keep doubling it while beam search beats a scan of ``num_rows`` rows."""
    yield width
    while (width := 2 * width) <= min(MAX_BEAM_WIDTH, num_rows // ROWS_PER_BEAM_SLOT):
        yield width


def _compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of probe results that are true neighbors. Tied scores count as hits."""
    min_scores = ground_truth.groupBy("query_id").agg(F.min("score").alias("least"))
    is_hit = (F.col("score") >= F.col("least") - SCORE_TOLERANCE).cast("int")
    probe_results = results.join(F.broadcast(min_scores), "query_id")
    return probe_results.agg(F.coalesce(F.avg(is_hit), F.lit(1.0))).first()[0]


def _build_shortlists(beams: DataFrame, min_closeness: Column) -> DataFrame:
    """Truncate each beam at ``min_closeness``, flagging it as ``crowded`` if no entry is dropped."""
    size = F.size(
        F.filter("closeness", lambda similarity: similarity >= F.col("least"))
    )
    return beams.withColumn("least", min_closeness).select(
        "vertex",
        F.slice("neighbors", 1, size).alias("shortlist"),
        (size == F.size("neighbors")).alias("crowded"),
    )


def _rerank_exact(
    queries: DataFrame, shortlists: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` by exact score for the queries whose shortlists are provably sufficient.

    A query qualifies if none of its beams is crowded and the first ``k + 1`` slots of each contain
    ``k`` ids other than its own, which no vertex beyond the shortlist can outscore.
    """
    shortlist_entries = lookup(
        queries, shortlists.filter("NOT crowded"), ["vertex"]
    ).select(
        F.col("vec_id").alias("query_id"),
        F.col("vertex").alias("beam"),
        F.col("vector").alias("query"),
        F.posexplode("shortlist").alias("place", "vertex"),
    )
    pairs = lookup(shortlist_entries, candidates, ["vertex"]).filter(
        "query_id != vec_id"
    )
    score = _cosine("query", "vector").alias("score")
    pairs = write_scratch_table(
        pairs.select("query_id", "beam", "place", "vec_id", score)
    )
    top_pairs_by_beam = pairs.filter(F.col("place") <= k).groupBy("query_id", "beam")
    sufficient_beams = top_pairs_by_beam.agg(
        F.count_distinct("vec_id").alias("ids")
    ).filter(F.col("ids") >= k)
    query_beams = queries.selectExpr("vec_id AS query_id", "vertex AS beam")
    insufficient_beams = query_beams.join(
        sufficient_beams, ["query_id", "beam"], "left_anti"
    )
    return _rank_top_k(pairs.join(insufficient_beams, "query_id", "left_anti"), k)


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = top_k(scored, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _run_beam_search(
    index: GraphIndex, beams: DataFrame, width: int, config: Search
) -> DataFrame:
    """Replace the materialized ``beams``, which are empty or narrower, with converged ones of ``width``."""
    entry_points = F.lit(np.array(index.entry_points or [0]))
    hashes = [F.hash("vertex", F.lit(seed)) for seed in range(ENTRY_POINTS_PER_QUERY)]
    start_vertices = F.array(
        "vertex",
        *(
            F.get(entry_points, F.pmod(hash_col, F.size(entry_points)))
            for hash_col in hashes
        ),
    )
    frontier = F.array_union(start_vertices, "neighbors")
    for _ in range(config.max_hops):
        query_frontiers = beams.select(
            "vertex", "code", bar(width), frontier.alias("ahead")
        )
        visits = query_frontiers.selectExpr(
            "vertex AS query", "code", "bar", "explode(ahead) AS vertex"
        )
        visited_neighborhoods = visits.join(index.graph.hint("merge"), "vertex")
        previous_beams = beams
        beams = improved(beams, visited_neighborhoods, _expand_neighborhoods, width)
        release(previous_beams)
        if compute_update_rate(beams) <= config.settled_share:
            break
        frontier = F.filter("neighbors", lambda _, position: F.col("fresh")[position])
    return beams


def _expand_neighborhoods(visits: pa.RecordBatch) -> NeighborEntries:
    """Return the members of each visited neighborhood that are close enough to enter the query's beam."""
    members, visit_idx = flatten_list_array(visits["members"])
    codes, scales = decode(visits["codes"], len(members))
    query_codes, query_scales = decode(visits["code"], len(visits))
    dot_products = np.einsum("ij,ij->i", codes, query_codes[visit_idx])
    similarity = closeness(dot_products * (scales * query_scales[visit_idx]))
    above_threshold = similarity > visits["bar"].to_numpy()[visit_idx]
    return NeighborEntries(
        visits["query"].to_numpy()[visit_idx[above_threshold]],
        members[above_threshold],
        similarity[above_threshold],
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return rows.filter(is_valid).withColumn("vertex", F.xxhash64("vector"))


def _cosine(left: str, right: str) -> Column:
    def dot(a: str, b: str) -> Column:
        return F.aggregate(
            F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
        )

    return F.try_divide(
        dot(left, right), F.sqrt(dot(left, left)) * F.sqrt(dot(right, right))
    )
