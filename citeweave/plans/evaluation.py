"""Evaluation of features, baseline rules and labels that does not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions import scores
from citeweave.operators import evaluation, features
from citeweave.operators.link_graph import LinkGraph
from citeweave.operators.pairs import union_with_roles
from citeweave.operators.tfidf import WIDE_ABSTRACT
from citeweave.plans import inputs
from citeweave.plans.features import leak_free_graph_features
from citeweave.session import run_concurrently
from citeweave.sources.catalog import (
    PAIR_KEYS,
    read_labeled_pairs,
    read_papers,
    read_requests,
    read_table,
)
from citeweave.sources.storage import materialize, publish, create_small_table

# Each rule predicts a link where its condition holds.
BASELINE_RULES = {
    "shared_author": "shared_authors >= 1",
    "same_journal": "same_journal = 1",
    "close_years": "year_gap < 4",
    "common_neighbor": "common_neighbors >= 1",
}


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for the four baseline rules that a trained model should outperform."""
    papers = read_papers(spark, data_dir, "pub_year", "authors", "journal")
    features_df = features.with_metadata_features(
        leak_free_graph_features(spark, data_dir), papers
    )
    rule_exprs = ", ".join(
        f"'{name}', IF({rule}, 1, 0)" for name, rule in BASELINE_RULES.items()
    )
    predictions = features_df.selectExpr(
        "label", f"explode(map({rule_exprs})) AS (rule_name, prediction)"
    )
    all_rules = create_small_table(
        spark, [(name,) for name in BASELINE_RULES], "rule_name string"
    )
    return (
        all_rules.unionByName(predictions, allowMissingColumns=True)
        .groupBy("rule_name")
        .agg(*scores.outcome_counts())
        .select("*", scores.accuracy(), scores.positive_f1(), scores.weighted_f1())
    )


def rule_metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the common-neighbor rule by the citing paper's year and journal to locate errors."""
    prediction = F.expr(f"int({BASELINE_RULES['common_neighbor']})")
    predictions = leak_free_graph_features(spark, data_dir).withColumn(
        "prediction", prediction
    )
    counts_per_paper = predictions.groupBy(F.col("src_id").alias("paper_id")).agg(
        *scores.outcome_counts()
    )
    slice_expr = "stack(2, 'year', string(pub_year), 'journal', journal) AS (slice_kind, slice_value)"
    return (
        counts_per_paper.join(
            read_papers(spark, data_dir, "pub_year", "journal"), "paper_id"
        )
        .selectExpr(slice_expr, *scores.OUTCOMES)
        .groupBy("slice_kind", "slice_value")
        .agg(*(F.sum(outcome).alias(outcome) for outcome in scores.OUTCOMES))
        .select("*", scores.weighted_f1())
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature as a standalone predictor of citations."""
    return evaluation.compute_feature_auc(
        inputs.build_combined_features(spark, data_dir), features.COMBINED_FEATURES
    )


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature by label, to detect missing values and outliers before training."""
    features_df = inputs.build_combined_features(spark, data_dir)
    return evaluation.profile_features(features_df, features.COMBINED_FEATURES)


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training pairs and the scoring requests.

    Both sets are restricted to papers with a ``pub_year``, and the graph uses only labeled pairs.
    """

    def build_graph_features() -> DataFrame:
        labeled_pairs = inputs.load_valid_pairs(spark, data_dir)
        pairs = union_with_roles(
            labeled_pairs.select(PAIR_KEYS),
            read_requests(spark, data_dir).select(PAIR_KEYS),
        )
        return LinkGraph.from_labels(labeled_pairs).with_features(
            materialize(pairs), leak_free=True
        )

    pairs, profiles = run_concurrently(
        spark, build_graph_features, lambda: inputs.content_profiles(spark, data_dir)
    )
    features_df = materialize(features.with_content_features(pairs, profiles.dated()))
    return evaluation.compute_feature_drift(features_df, features.COMBINED_FEATURES)


def feature_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per content feature, as candidate tree splits."""
    return evaluation.compute_bin_edges(
        inputs.build_content_features(spark, data_dir), features.CONTENT_FEATURES
    )


def similarity_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at each threshold on the abstracts' cosine similarity."""
    pairs = read_labeled_pairs(spark, data_dir)
    papers = read_papers(spark, data_dir, "abstract")
    scored = features.with_cosines(pairs, papers, [WIDE_ABSTRACT])
    return evaluation.compute_precision_recall_curve(scored, "abstract_cosine")


def reference_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well common neighbors rank each paper's references among its labeled pairs."""
    pairs = inputs.load_valid_pairs(spark, data_dir)
    candidates = pairs.groupBy(PAIR_KEYS).agg(F.max("label").alias("label"))
    scored = candidates.join(
        LinkGraph.from_labels(pairs).leak_free_features(pairs), PAIR_KEYS
    )
    score_col = "common_neighbors"
    return evaluation.compute_ranking_metrics(
        scored.select(*PAIR_KEYS, "label", score_col), score_col
    )


def label_truth_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit labels against ground-truth citations; write pairs with wrong or conflicting labels."""
    citations = read_table(spark, data_dir, "citations").dropna()
    pairs = materialize(
        evaluation.reconcile_labels(read_labeled_pairs(spark, data_dir), citations)
    )
    is_disputed = """labeled_as = 'both' OR (labeled_as = 'link' AND truth != 'cited')
                  OR (labeled_as = 'no_link' AND truth = 'cited')"""
    publish(pairs.filter(is_disputed), output_dir, "disputed_pairs")
    return pairs.groupBy("labeled_as", "truth").agg(
        F.count("*").alias("pairs"), F.sum("labeled_rows").alias("labeled_rows")
    )
