"""Cleaned and derived catalog datasets shared by multiple plans."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import features
from citeweave.operators.link_graph import LinkGraph
from citeweave.operators.pairs import between_papers, build_simple_edges
from citeweave.operators.profiles import PaperProfiles
from citeweave.session import run_concurrently
from citeweave.sources.catalog import (
    PAPER_FIELDS,
    read_labeled_pairs,
    read_papers,
    read_table,
)
from citeweave.sources.storage import materialize


def load_valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labeled pairs whose papers are both in the catalog, keeping duplicates and self-pairs."""
    pairs = read_labeled_pairs(spark, data_dir)
    return materialize(between_papers(pairs, read_papers(spark, data_dir)))


def load_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid pairs (see ``load_valid_pairs``) with label 1."""
    positive_pairs = read_labeled_pairs(spark, data_dir).filter("label = 1")
    return between_papers(positive_pairs, read_papers(spark, data_dir))


def build_labeled_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Build a graph with the positive pairs as edges."""
    return LinkGraph.from_links(load_positive_pairs(spark, data_dir))


def load_citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated ground-truth citations between catalog papers, excluding self-loops."""
    return build_simple_edges(
        read_table(spark, data_dir, "citations"), read_papers(spark, data_dir)
    )


def load_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated requested pairs of catalog papers, excluding self-pairs."""
    return build_simple_edges(
        read_table(spark, data_dir, "score_requests"), read_papers(spark, data_dir)
    )


def content_profiles(spark: SparkSession, data_dir: str) -> PaperProfiles:
    """Build content profiles for all papers."""
    return features.build_content_profiles(read_papers(spark, data_dir, *PAPER_FIELDS))


def build_graph_profiles(spark: SparkSession, data_dir: str) -> PaperProfiles:
    """Build the profiles used by the graph model for all papers."""
    return features.graph_profiles(read_papers(spark, data_dir, "pub_year", "abstract"))


def build_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content features for the valid pairs."""
    profiles = content_profiles(spark, data_dir)
    return features.with_content_features(read_labeled_pairs(spark, data_dir), profiles)


def build_complete_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content features, dropping rows with null features, which models cannot use."""
    return materialize(build_content_features(spark, data_dir)).filter(
        "year_gap IS NOT NULL"
    )


def build_graph_features(
    spark: SparkSession, data_dir: str, *, leak_free: bool
) -> DataFrame:
    """Compute graph features for the valid pairs, using the positive pairs as edges."""
    pairs = load_valid_pairs(spark, data_dir)
    return LinkGraph.from_labels(pairs).with_features(pairs, leak_free=leak_free)


def build_combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute content features and leak-free graph features for the valid pairs."""
    structural_features, profiles = run_concurrently(
        spark,
        lambda: build_graph_features(spark, data_dir, leak_free=True),
        lambda: content_profiles(spark, data_dir),
    )
    return features.with_content_features(structural_features, profiles)
