"""Feature engineering plans for labeled and requested paper pairs."""

from pyspark.sql import DataFrame, SparkSession

from citeweave.operators import features, scaling
from citeweave.operators.embeddings import embed_titles
from citeweave.operators.link_graph import STRUCTURE_FEATURES
from citeweave.operators.models import split_by_role
from citeweave.operators.pairs import union_with_roles
from citeweave.plans import inputs
from citeweave.session import run_concurrently
from citeweave.sources.catalog import (
    PAIR_KEYS,
    read_labeled_pairs,
    read_papers,
    read_requests,
)
from citeweave.sources.storage import (
    materialize,
    resolve_output_dir,
    publish,
    write_table,
)

ROLE_COLUMNS = ["pair_role", "request_id", *PAIR_KEYS, "label"]


def content_pair_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write text, author, journal and year similarity features for each labeled pair."""
    return publish(
        inputs.build_content_features(spark, data_dir), output_dir, "content_features"
    )


def graph_pair_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write text, embedding and graph features for each labeled pair.

    The graph features include the pair's own edges, so they are not leak-free.
    """
    structural_features, profiles, embeddings = run_concurrently(
        spark,
        lambda: inputs.build_graph_features(spark, data_dir, leak_free=False),
        lambda: inputs.build_graph_profiles(spark, data_dir),
        lambda: embed_titles(read_papers(spark, data_dir, "title")),
    )
    pair_features = features.with_graph_features(
        structural_features, profiles, embeddings
    )
    return publish(pair_features, output_dir, "graph_features")


def leak_free_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph features per labeled pair, excluding its own edges to avoid label leakage."""
    return inputs.build_graph_features(spark, data_dir, leak_free=True)


def train_and_score_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the same feature set for labeled (train) and requested (score) pairs.

    The graph is built from the labeled pairs only.
    """
    output_path = resolve_output_dir(spark, output_dir)
    train_df, score_df = split_by_role(_build_train_and_score_features(spark, data_dir))
    return write_table(train_df, f"{output_path}/train").union(
        write_table(score_df, f"{output_path}/score")
    )


def pair_cosine_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abstract and title cosine similarities (length-invariant) for each labeled pair."""
    return features.with_cosines(*_read_pairs_and_texts(spark, data_dir))


def pair_euclidean_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abstract and title Euclidean distances for each labeled pair."""
    return features.with_euclidean_distances(*_read_pairs_and_texts(spark, data_dir))


def pair_jaccard_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abstract and title Jaccard distances for each labeled pair."""
    return features.with_jaccard_distances(*_read_pairs_and_texts(spark, data_dir))


def pair_author_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared authors for each labeled pair, ignoring case and surrounding whitespace."""
    papers = read_papers(spark, data_dir, "authors")
    return features.with_author_overlap(read_labeled_pairs(spark, data_dir), papers)


def pair_prior_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations of each labeled pair's cited paper that predate the citing paper's year."""
    papers = materialize(read_papers(spark, data_dir, "pub_year", "journal"))
    pairs = inputs.load_valid_pairs(spark, data_dir)
    edges = inputs.load_citation_edges(spark, data_dir)
    return features.with_prior_citations(pairs, papers, edges)


def l1_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """L1-normalize each pair's content features and write them as columns and as a vector."""
    feature_cols = features.CONTENT_FEATURES
    scaled = scaling.l1_normalize(
        inputs.build_complete_content_features(spark, data_dir), feature_cols
    )
    assembled = scaling.build_assembler(feature_cols).transform(scaled)
    return publish(assembled, output_dir, "l1_scaled_features").drop("features")


def minmax_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the features of labeled and requested pairs.

    The feature ranges are computed from the labeled pairs only and written to the output directory.
    """
    pair_features = _build_train_and_score_features(spark, data_dir).filter(
        "year_gap IS NOT NULL"
    )
    feature_cols = [name for name in pair_features.columns if name not in ROLE_COLUMNS]
    ranges = publish(
        scaling.feature_ranges(split_by_role(pair_features)[0], feature_cols),
        output_dir,
        "feature_ranges",
    )
    return scaling.minmax_scale(pair_features, feature_cols, ranges)


def _read_pairs_and_texts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_labeled_pairs(spark, data_dir), read_papers(
        spark, data_dir, "title", "abstract"
    )


def _build_train_and_score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = union_with_roles(
        read_labeled_pairs(spark, data_dir), read_requests(spark, data_dir)
    )
    structural_features, profiles = run_concurrently(
        spark,
        lambda: inputs.build_labeled_graph(spark, data_dir).with_features(
            pairs, leak_free=False
        ),
        lambda: inputs.build_graph_profiles(spark, data_dir),
    )
    selected_features = structural_features.select(*ROLE_COLUMNS, *STRUCTURE_FEATURES)
    return materialize(features.with_graph_features(selected_features, profiles))
