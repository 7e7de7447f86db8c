"""Citation graph analytics and structure-based link prediction plans."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.scores import safe_divide
from citeweave.operators import influence, paths, spectral
from citeweave.operators.communities import find_communities
from citeweave.operators.components import connected_components, assign_group_ids
from citeweave.operators.cycles import strongly_connected_components
from citeweave.operators.link_graph import LinkGraph
from citeweave.operators.links import same_cluster
from citeweave.operators.pairs import join_ends
from citeweave.operators.ranking import top_k
from citeweave.operators.skew import lookup
from citeweave.operators.triangles import count_triangles
from citeweave.operators.years import YearHistogram
from citeweave.plans import inputs
from citeweave.sources.catalog import PAIR_KEYS, read_papers, read_table
from citeweave.sources.storage import materialize, publish


def citation_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ground-truth citations by year gap to measure the recall of year-based rules."""
    paper_years = materialize(read_papers(spark, data_dir, "pub_year").dropna())
    is_same_cluster = same_cluster(YearHistogram.of(paper_years))
    citations = read_table(spark, data_dir, "citations").filter("src_id != dst_id")
    gap_counts = (
        join_ends(citations, paper_years.withColumnRenamed("pub_year", "year"))
        .distinct()
        .select(F.expr("bigint(src_year) - dst_year AS signed_gap"), is_same_cluster)
        .groupBy("signed_gap")
        .agg(
            F.count("*").alias("edges"),
            F.count_if("same_cluster").alias("same_cluster_edges"),
        )
    )
    # Unpartitioned windows are safe here: one row per year gap keeps the input small.
    cumulative_window = Window.orderBy("signed_gap")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("edges").over(cumulative_window) / F.sum("edges").over(
        total_window
    )
    return gap_counts.withColumn("cumulative_share", cumulative_share)


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper to its connected component.

    Graph features cannot predict links between different components.
    """
    components = connected_components(inputs.load_citation_edges(spark, data_dir))
    return assign_group_ids(read_papers(spark, data_dir), components, "component")


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find papers in citation cycles, which cannot be ordered from newer to older.

    Each row includes the id (lowest paper id), size, internal edge count and span of non-null
    publication years of the paper's strongly connected component.
    """
    edges = inputs.load_citation_edges(spark, data_dir)
    members = strongly_connected_components(edges)
    internal_edge_counts = (
        join_ends(edges, members.select("paper_id", "group_id"))
        .filter("src_group_id = dst_group_id")
        .groupBy(F.col("src_group_id").alias("group_id"))
        .agg(F.count("*").alias("group_edges"))
    )
    year_spans = (
        members.join(read_papers(spark, data_dir, "pub_year"), "paper_id")
        .groupBy("group_id")
        .agg(F.expr("bigint(max(pub_year)) - min(pub_year) AS year_span"))
    )
    members_with_stats = lookup(
        members,
        materialize(internal_edge_counts.join(year_spans, "group_id")),
        ["group_id"],
    )
    return members_with_stats.select(*members.columns, "group_edges", "year_span")


def citation_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles per paper, treating the graph as undirected.

    Only edges in a triangle can be predicted from a common neighbor. ``closed_edges`` counts the
    paper's edges that belong to a triangle, and ``clustering`` is its local clustering coefficient.
    """
    triangle_counts = count_triangles(inputs.load_citation_edges(spark, data_dir))
    papers = (
        read_papers(spark, data_dir).join(triangle_counts, "paper_id", "left").fillna(0)
    )
    neighbor_pairs = F.expr("degree / 2 * (degree - 1)")
    return papers.withColumn(
        "clustering", safe_divide(F.col("triangles"), neighbor_pairs)
    )


def graph_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = spectral.VECTOR_SIZE,
    rounds: int = spectral.ROUNDS,
) -> DataFrame:
    """Learn and write a unit-norm embedding for each paper, using only the positive pairs.

    High cosine similarity suggests a citation even without a common neighbor. Isolated papers get
    a zero vector.
    """
    vectors = spectral.embed_graph(
        inputs.load_positive_pairs(spark, data_dir), size, rounds
    )
    papers = (
        read_papers(spark, data_dir)
        .join(vectors, "paper_id", "left")
        .fillna({"degree": 0})
    )
    embedding = F.coalesce("embedding", F.array_repeat(F.lit(0.0), size))
    return publish(
        papers.withColumn("embedding", embedding), output_dir, "graph_embeddings"
    )


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper to a community: a group with far more internal citations than expected."""
    communities = find_communities(inputs.load_citation_edges(spark, data_dir))
    return assign_group_ids(read_papers(spark, data_dir), communities, "community")


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's in-degree and PageRank, which weights citations by the source's rank."""
    papers = materialize(read_papers(spark, data_dir))
    edges = inputs.load_citation_edges(spark, data_dir)
    ranks = influence.pagerank(papers, edges).join(
        influence.in_degrees(edges), "paper_id", "left"
    )
    return ranks.select("paper_id", "in_degree", "pagerank").fillna({"in_degree": 0})


def approx_citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other papers can reach each paper within three citation hops."""
    reach = influence.approximate_reach(inputs.load_citation_edges(spark, data_dir))
    return read_papers(spark, data_dir).join(reach, "paper_id", "left").fillna(0)


def most_cited_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most cited papers per year. These hubs dominate the graph features."""
    degrees = influence.in_degrees(inputs.load_citation_edges(spark, data_dir))
    papers_with_year = read_papers(spark, data_dir, "pub_year", "title").filter(
        "pub_year IS NOT NULL"
    )
    order_by = [F.desc("in_degree"), "paper_id"]
    top_papers = top_k(
        papers_with_year.join(degrees, "paper_id"), ["pub_year"], order_by, k
    )
    return top_papers.select("pub_year", "place", "paper_id", "in_degree", "title")


def two_hop_link_candidates(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Suggest the top ``k`` new references for each paper, ranked by two-hop path count."""
    return paths.find_two_hop_candidates(inputs.load_citation_edges(spark, data_dir), k)


def neighborhood_link_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighborhood-based link prediction scores for the requested pairs.

    These include Jaccard and Adamic-Adar, which both down-weight hubs.
    """
    graph = LinkGraph.from_links(
        inputs.load_positive_pairs(spark, data_dir).filter("src_id != dst_id")
    )
    return graph.neighborhood_scores(inputs.load_requested_pairs(spark, data_dir))


def request_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest indirect path length, up to four hops, for each requested pair.

    Paths follow only the edges of the labeled graph.
    """
    positive_pairs = inputs.load_positive_pairs(spark, data_dir).filter(
        "src_id != dst_id"
    )
    edges = materialize(positive_pairs.select(PAIR_KEYS).distinct())
    return paths.find_shortest_indirect_paths(
        inputs.load_requested_pairs(spark, data_dir), edges
    )
