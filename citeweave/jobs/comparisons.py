"""End-to-end jobs that compare pipeline variants on the same delivery.

Like the pipelines, they overwrite the results of any previous run in their output directory.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.jobs.ingest import Delivery
from citeweave.jobs.pipelines import GraphJob, SimilarityJob
from citeweave.operators import models
from citeweave.operators.evaluation import (
    compute_confusion_matrix,
    compute_link_metrics,
)
from citeweave.operators.features import GRAPH_FEATURES, METADATA_FEATURES
from citeweave.operators.scaling import scale_features
from citeweave.operators.years import YearHistogram
from citeweave.session import run_concurrently
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import materialize, write_table

MATCHERS = {
    "title_minhash": SimilarityJob("minhash"),
    "title_euclidean": SimilarityJob("title_euclidean"),
    "abstract_euclidean": SimilarityJob("abstract_euclidean"),
}


def compare_matchers(
    spark: SparkSession,
    paper_dir: str,
    citation_dir: str,
    output_dir: str,
    matchers: Sequence[str] = tuple(MATCHERS),
    crlf: bool = False,
) -> DataFrame:
    """Predict links with several matchers and evaluate each one and their union, ``'any'``."""
    if not matchers or set(matchers) - set(MATCHERS):
        raise ValueError(f"Choose one or more matchers from {list(MATCHERS)}.")
    delivery = Delivery.load(
        spark, output_dir, paper_dir, citation_dir=citation_dir, crlf=crlf
    )
    year_histogram = YearHistogram.of(delivery.papers)
    matcher_names = sorted(set(matchers))

    def run_matcher(name: str) -> DataFrame:
        links = MATCHERS[name].propose(delivery.papers, year_histogram)
        return links.select(F.lit(name).alias("matcher"), *PAIR_KEYS, "distance")

    link_dfs = run_concurrently(
        spark, *(partial(run_matcher, name) for name in matcher_names)
    )
    links = write_table(reduce(DataFrame.union, link_dfs), f"{output_dir}/links")
    links_by_matcher = {
        name: links.filter(F.col("matcher") == name) for name in matcher_names
    }
    metric_dfs = [
        compute_link_metrics(matcher_links, delivery.citations).select(
            F.lit(name).alias("matcher"), "*"
        )
        for name, matcher_links in (
            links_by_matcher | {"any": links.select(PAIR_KEYS).distinct()}
        ).items()
    ]
    return write_table(reduce(DataFrame.union, metric_dfs), f"{output_dir}/metrics")


def compare_graph_features(
    spark: SparkSession,
    paper_dir: str,
    pair_dir: str,
    output_dir: str,
    crlf: bool = False,
) -> DataFrame:
    """Compare the graph model's per-pair predictions with and without author and journal features.

    ``base_prediction`` excludes these features and ``prediction`` includes them. Both random
    forests are fit on the same training pairs, and their test F1 is written to ``metrics``.
    """
    job = GraphJob(holdout=True, metadata=True)
    all_features = GRAPH_FEATURES + METADATA_FEATURES
    delivery = Delivery.load(spark, output_dir, paper_dir, pair_dir, crlf=crlf)
    features_df = materialize(job.feature_rows(delivery, output_dir))
    variants = {"base_prediction": GRAPH_FEATURES, "prediction": all_features}
    train_df = models.split_by_role(features_df)[0]

    def fit(feature_cols: Sequence[str]):
        scaled_df = scale_features(train_df, feature_cols, job.scaler, train_df)
        return models.train(scaled_df, feature_cols, models.random_forest(job.trees))

    forests = run_concurrently(
        spark, *(partial(fit, feature_cols) for feature_cols in variants.values())
    )
    prediction_cols = []
    for (prediction_col, feature_cols), forest in zip(variants.items(), forests):
        input_df = features_df.withColumn("unscaled", F.struct(*all_features))
        scored_df = models.predict(
            forest, scale_features(input_df, feature_cols, job.scaler, train_df)
        )
        prediction = F.col("prediction").alias(prediction_col)
        features_df = scored_df.select(
            *PAIR_KEYS, "label", "pair_role", "unscaled.*", *prediction_cols, prediction
        )
        prediction_cols.append(prediction_col)

    predictions = write_table(features_df, f"{output_dir}/predictions")
    test_df = models.split_by_role(predictions)[1].unpivot(
        "label", prediction_cols, "model", "prediction"
    )
    write_table(compute_confusion_matrix(test_df, "model"), f"{output_dir}/metrics")
    return predictions
