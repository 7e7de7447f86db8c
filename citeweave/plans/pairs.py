"""Plans for building the labeled pair graph and creating deterministic splits and samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.sampling import draw, pair_role
from citeweave.operators.link_graph import aggregate_degrees, build_adjacency
from citeweave.operators.models import CONTENT_TRAIN_SHARE, split_by_role
from citeweave.operators.pairs import between_papers, join_ends, with_edge_status
from citeweave.operators.skew import lookup
from citeweave.plans import inputs
from citeweave.sources.catalog import (
    PAIR_KEYS,
    PAPER_FIELDS,
    read_citations,
    read_labeled_pairs,
    read_papers,
    read_table,
)
from citeweave.sources.storage import (
    materialize,
    resolve_output_dir,
    publish,
    write_table,
)


def pair_graph_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write papers as vertices and deduplicated labeled pairs as edges.

    Invalid pairs are quarantined with the rejection reason in ``status``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    vertices = write_table(
        read_papers(spark, data_dir, *PAPER_FIELDS), f"{output_path}/vertices"
    )
    pairs = read_table(spark, data_dir, "labeled_pairs")
    distinct_pairs = materialize(
        pairs.groupBy(pairs.columns).agg(F.count("*").alias("copies"))
    )
    pairs_with_status = materialize(with_edge_status(distinct_pairs, vertices))
    write_table(
        pairs_with_status.filter("status = 'valid'").drop("status"),
        f"{output_path}/edges",
    )
    write_table(
        pairs_with_status.filter("status != 'valid'"), f"{output_path}/quarantine/pairs"
    )
    return pairs_with_status


def paper_neighbors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the adjacency table of the positive pairs, with one row per paper and neighbor."""
    neighbors = build_adjacency(inputs.load_positive_pairs(spark, data_dir))
    return publish(neighbors.drop("incoming"), output_dir, "neighbors")


def paper_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in- and out-degree over the positive pairs for each paper in a labeled pair."""
    pairs = inputs.load_valid_pairs(spark, data_dir)
    paper_ids = pairs.select(
        F.explode(F.array(*PAIR_KEYS)).alias("paper_id")
    ).distinct()
    degrees = aggregate_degrees(build_adjacency(pairs.filter("label = 1"))).drop(
        "loops", "mask"
    )
    return paper_ids.join(degrees, "paper_id", "left").fillna(0)


def pair_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each labeled pair with both papers' metadata and degrees, for prototyping features."""
    degrees = aggregate_degrees(
        build_adjacency(inputs.load_positive_pairs(spark, data_dir))
    )
    papers = read_papers(spark, data_dir, "pub_year", "authors", "journal")
    vertices = papers.join(degrees, "paper_id", "left").selectExpr(
        "paper_id",
        "pub_year AS year",
        "authors",
        "journal",
        "coalesce(in_degree, 0) AS in_degree",
        "coalesce(in_degree + out_degree, 0) AS neighbors",
    )
    return join_ends(read_labeled_pairs(spark, data_dir), materialize(vertices))


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_share: float = CONTENT_TRAIN_SHARE,
) -> DataFrame:
    """Split the labeled pairs deterministically and write the ``train`` and ``test`` tables."""
    output_path = resolve_output_dir(spark, output_dir)
    pairs = read_labeled_pairs(spark, data_dir).withColumn(
        "pair_role", pair_role(train_share)
    )
    train_df, test_df = split_by_role(pairs)
    return write_table(train_df, f"{output_path}/train").union(
        write_table(test_df, f"{output_path}/test")
    )


def pair_trial_sample(
    spark: SparkSession, data_dir: str, rows: int = 5000
) -> DataFrame:
    """Return the first ``rows`` sorted labeled pairs as a deterministic sample for trial runs."""
    pairs = read_table(spark, data_dir, "labeled_pairs")
    return pairs.orderBy(*map(F.asc_nulls_last, pairs.columns)).limit(rows)


def paper_trial_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    share: float = 0.1,
) -> DataFrame:
    """Write a deterministic sample of papers and the citations among them as a small catalog."""
    output_path = resolve_output_dir(spark, output_dir)
    sampled_papers = read_papers(spark, data_dir, *PAPER_FIELDS).filter(
        draw("paper_id") < share
    )
    sampled_papers = write_table(sampled_papers, f"{output_path}/papers.parquet")
    outgoing_edges = read_citations(spark, data_dir).filter(draw("src_id") < share)
    outgoing_edges = materialize(
        lookup(
            outgoing_edges, sampled_papers.selectExpr("paper_id AS src_id"), ["src_id"]
        )
    )
    internal_edges = write_table(
        between_papers(outgoing_edges, sampled_papers),
        f"{output_path}/citations.parquet",
    )

    result = sampled_papers.select("paper_id", "pub_year")
    for count_col, edges in (
        ("citations_made", outgoing_edges),
        ("citations_kept", internal_edges),
    ):
        counts = edges.groupBy(F.col("src_id").alias("paper_id")).agg(
            F.count("*").alias(count_col)
        )
        result = result.join(counts, "paper_id", "left").fillna({count_col: 0})
    return result
