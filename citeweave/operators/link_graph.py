"""The undirected multigraph of known links and the pair features derived from it.

Adjacency lists are stored as rows rather than arrays, so even a paper cited by half of all
others can be partitioned across any number of tasks.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.sampling import pair_role
from citeweave.functions.scores import safe_divide
from citeweave.operators.pairs import join_ends
from citeweave.operators.skew import fanout_join, lookup
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize

STRUCTURE_FEATURES = ["common_neighbors", "in_degree_gap"]

_NEIGHBOR_BIT = "shiftleft(1L, pmod(hash(neighbor_id), 64))"
_SRC_HAS_FEWER_NEIGHBORS = "src_distinct_neighbors <= dst_distinct_neighbors"


def build_adjacency(links: DataFrame) -> DataFrame:
    """Return one row per paper and neighbor, with the number of links between them.

    ``multiplicity`` counts both directions and ``incoming`` only the links from the neighbor.
    A self-loop counts once in each direction.
    """
    symmetrize_expr = """inline(array(
        named_struct('paper_id', src_id, 'neighbor_id', dst_id, 'inward', false),
        named_struct('paper_id', dst_id, 'neighbor_id', src_id, 'inward', true)))"""
    return (
        links.selectExpr(symmetrize_expr)
        .groupBy("paper_id", "neighbor_id")
        .agg(F.count("*").alias("multiplicity"), F.count_if("inward").alias("incoming"))
    )


def aggregate_degrees(adjacency: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_adjacency`` into degree statistics per paper.

    ``loops`` is the paper's self-loop multiplicity, and ``mask`` is a Bloom filter of its neighbors.
    """
    return adjacency.groupBy("paper_id").agg(
        F.expr("sum(incoming) AS in_degree"),
        F.expr("sum(multiplicity - incoming) AS out_degree"),
        F.expr("count(*) AS distinct_neighbors"),
        F.expr("sum(IF(neighbor_id = paper_id, multiplicity, 0)) AS loops"),
        F.expr(f"bit_or({_NEIGHBOR_BIT}) AS mask"),
    )


@dataclass(frozen=True)
class LinkGraph:
    """The materialized adjacency and degree tables for a set of links."""

    neighbors: DataFrame
    degrees: DataFrame

    @classmethod
    def from_links(cls, links: DataFrame) -> Self:
        """Build a graph with one edge per row of ``links``, including duplicates."""
        adjacency = materialize(build_adjacency(links))
        return cls(adjacency, materialize(aggregate_degrees(adjacency)))

    @classmethod
    def from_labels(cls, pairs: DataFrame) -> Self:
        """Build a graph from the pairs with label 1."""
        return cls.from_links(pairs.filter("label = 1"))

    def features(self, pairs: DataFrame) -> DataFrame:
        """Compute ``common_neighbors`` and ``in_degree_gap`` per distinct pair on the full graph.

        Each common neighbor contributes the smaller of its two multiplicities.
        """
        pair_degrees = self._ends(pairs)
        common_neighbors = self._compare_lists(pair_degrees).filter("shared > 0")
        pair_totals = common_neighbors.groupBy(PAIR_KEYS).agg(
            F.sum("shared").alias("common")
        )
        return pair_degrees.join(pair_totals, PAIR_KEYS, "left").selectExpr(
            *PAIR_KEYS,
            "coalesce(common, 0) AS common_neighbors",
            "abs(src_lead) AS in_degree_gap",
        )

    def leak_free_features(self, pairs: DataFrame) -> DataFrame:
        """Compute ``features`` excluding any direct links between the two papers of each pair.

        This prevents a pair's label from leaking into its features. The result also includes
        ``distinct_common_neighbors``, the number of distinct papers adjacent to both.
        """
        pair_degrees = self._ends(pairs)
        is_not_endpoint = "neighbor_id NOT IN (src_id, dst_id)"
        pair_totals = (
            self._compare_lists(pair_degrees)
            .groupBy(PAIR_KEYS)
            .agg(
                F.expr(f"sum(shared) FILTER (WHERE {is_not_endpoint}) AS common"),
                F.expr(f"count_if({is_not_endpoint}) AS common_papers"),
                F.expr("sum(own_lead) AS own_lead"),
            )
        )
        return pair_degrees.join(pair_totals, PAIR_KEYS, "left").selectExpr(
            *PAIR_KEYS,
            "coalesce(common, 0) AS common_neighbors",
            "coalesce(common_papers, 0) AS distinct_common_neighbors",
            "abs(src_lead - coalesce(own_lead, 0)) AS in_degree_gap",
        )

    def with_features(self, pairs: DataFrame, *, leak_free: bool) -> DataFrame:
        """Join graph features onto ``pairs`` and materialize, dropping rows with a null id."""
        pair_features = (
            self.leak_free_features(pairs) if leak_free else self.features(pairs)
        )
        return materialize(lookup(pairs, pair_features, PAIR_KEYS))

    def neighborhood_scores(self, pairs: DataFrame) -> DataFrame:
        """Compute standard set-based link prediction scores per distinct pair of different papers."""
        pair_degrees = self._ends(pairs)
        common_neighbors = (
            self._compare_lists(pair_degrees)
            .filter("shared > 0")
            .select(*PAIR_KEYS, "neighbor_id")
        )
        neighbor_degrees = self.degrees.selectExpr(
            "paper_id AS neighbor_id", "distinct_neighbors"
        )
        pair_totals = (
            lookup(materialize(common_neighbors), neighbor_degrees, ["neighbor_id"])
            .groupBy(PAIR_KEYS)
            .agg(
                F.expr("count(*) AS common_neighbors"),
                F.expr("sum(1 / ln(distinct_neighbors)) AS adamic_adar"),
            )
        )
        union_size = F.expr(
            "src_distinct_neighbors + dst_distinct_neighbors - common_neighbors"
        )
        return (
            pair_degrees.join(pair_totals, PAIR_KEYS, "left")
            .fillna(0)
            .select(
                *PAIR_KEYS,
                "common_neighbors",
                safe_divide(F.col("common_neighbors"), union_size).alias(
                    "neighbor_jaccard"
                ),
                "adamic_adar",
                F.expr(
                    "src_distinct_neighbors * dst_distinct_neighbors AS degree_product"
                ),
            )
        )

    def _ends(self, pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs with endpoint degree statistics, using 0 for unlinked papers.

        ``src_lead`` is the source's in-degree minus the destination's.
        """
        distinct_pairs = pairs.select(PAIR_KEYS).dropna().distinct()
        joined = join_ends(
            distinct_pairs, self.degrees, "left", keys_from=pairs
        ).fillna(0)
        pair_degrees = joined.selectExpr(
            *PAIR_KEYS,
            "src_distinct_neighbors",
            "dst_distinct_neighbors",
            "src_in_degree - dst_in_degree AS src_lead",
            f"IF({_SRC_HAS_FEWER_NEIGHBORS}, dst_loops, src_loops) AS far_loops",
            f"IF({_SRC_HAS_FEWER_NEIGHBORS}, dst_mask, src_mask) AS far_mask",
        )
        return materialize(pair_degrees)

    def _compare_lists(self, pair_degrees: DataFrame) -> DataFrame:
        """Intersect each pair's adjacency lists, with the smaller multiplicity as ``shared``.

        Only the endpoint with fewer neighbors (``near_id``) is expanded, so the cost per pair is the
        smaller degree and a hub's list is only probed, with paper and neighbor as the join key. The
        Bloom filter of the other endpoint (``far_id``) prunes neighbors before that shuffle. If the
        endpoints are adjacent, ``own_lead`` is their direct links' contribution to ``src_lead``.
        """
        oriented = pair_degrees.selectExpr(
            f"{_SRC_HAS_FEWER_NEIGHBORS} AS src_is_near",
            f"IF({_SRC_HAS_FEWER_NEIGHBORS}, src_id, dst_id) AS near_id",
            f"IF({_SRC_HAS_FEWER_NEIGHBORS}, dst_id, src_id) AS far_id",
            "far_loops",
            "far_mask",
        )
        near_adjacency = self.neighbors.withColumnRenamed("paper_id", "near_id")
        is_direct_link = "neighbor_id = far_id"
        net_links_to_src = "IF(src_is_near, 1, -1) * (2 * incoming - multiplicity)"
        candidates = materialize(
            fanout_join(oriented, near_adjacency, ["near_id"])
            .filter(f"{is_direct_link} OR (far_mask & {_NEIGHBOR_BIT}) != 0")
            .selectExpr(
                "src_is_near",
                f"IF({is_direct_link}, least(multiplicity, far_loops), multiplicity) AS shared",
                "near_id",
                "far_id AS probe_id",
                "nullif(neighbor_id, far_id) AS neighbor_id",
                f"IF({is_direct_link}, {net_links_to_src}, NULL) AS own_lead",
            )
        )
        # Direct links need no lookup: far_loops already gives the far endpoint's self-loop multiplicity.
        direct_links = candidates.filter("own_lead IS NOT NULL").withColumn(
            "neighbor_id", F.col("probe_id")
        )
        probes = candidates.filter("own_lead IS NULL").drop("own_lead")
        far_adjacency = self.neighbors.selectExpr(
            "paper_id AS probe_id", "neighbor_id", "multiplicity"
        )
        # All papers that cite the same two hubs probe the same join key, making it a hot key.
        matched = lookup(probes, far_adjacency, ["probe_id", "neighbor_id"])
        common_neighbors = matched.withColumn(
            "shared", F.least("shared", "multiplicity")
        )
        return common_neighbors.unionByName(
            direct_links, allowMissingColumns=True
        ).selectExpr(
            "IF(src_is_near, near_id, probe_id) AS src_id",
            "IF(src_is_near, probe_id, near_id) AS dst_id",
            "neighbor_id",
            "shared",
            "own_lead",
        )


def split_with_graph_features(pairs: DataFrame, train_fraction: float) -> DataFrame:
    """Assign each labeled pair a ``pair_role`` and add leak-free graph features.

    The graph is built from training pairs only, so no feature depends on a test label.
    """
    split_pairs = pairs.withColumn("pair_role", pair_role(train_fraction))
    graph = LinkGraph.from_labels(split_pairs.filter("pair_role = 'train'"))
    return graph.with_features(split_pairs, leak_free=True)
