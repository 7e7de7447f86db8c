"""Plans for training classifiers on the labeled pairs, evaluating them and running inference."""

from typing import get_args

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.sampling import pair_fold, pair_role
from citeweave.functions.scores import OUTCOMES, accuracy
from citeweave.jobs import scoring, suggestions
from citeweave.operators import features, models, scaling
from citeweave.operators.embeddings import embed_titles
from citeweave.operators.evaluation import compute_confusion_matrix
from citeweave.operators.features import (
    COMBINED_FEATURES,
    CONTENT_FEATURES,
    GRAPH_FEATURES,
)
from citeweave.operators.link_graph import STRUCTURE_FEATURES, split_with_graph_features
from citeweave.operators.links import find_title_candidates
from citeweave.operators.models import (
    CONTENT_TREES,
    GRAPH_TREES,
    Trial,
    split_by_role,
    random_forest,
)
from citeweave.operators.pairs import between_papers
from citeweave.operators.ranking import add_running_totals
from citeweave.operators.skew import lookup
from citeweave.operators.titles import TitleSets
from citeweave.plans import inputs
from citeweave.session import run_concurrently
from citeweave.sources.catalog import (
    PAIR_KEYS,
    read_citations,
    read_labeled_pairs,
    read_papers,
    read_table,
)
from citeweave.sources.storage import (
    materialize,
    resolve_output_dir,
    create_small_table,
    write_table,
)


def forest_pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content-based random forest predictions for both the train and test pairs."""
    return _fit_and_predict_content(spark, data_dir, random_forest(CONTENT_TREES))[1]


def decision_tree_pair_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree prediction and its leaf node for each labeled pair."""
    return _fit_and_predict_content(spark, data_dir, models.decision_tree())[1]


def linear_svm_pair_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the linear SVM margin per labeled pair and write the coefficients and test metrics."""
    output_path = resolve_output_dir(spark, output_dir)
    model, predictions = _fit_and_predict_content(spark, data_dir, models.linear_svm())
    svm = model.stages[-1]
    coefficients = [
        *zip(CONTENT_FEATURES, svm.coefficients.toArray()),
        ("intercept", svm.intercept),
    ]
    write_table(
        create_small_table(spark, coefficients, "term string, coefficient double"),
        f"{output_path}/coefficients",
    )
    write_table(
        compute_confusion_matrix(split_by_role(predictions)[1]).select("*", accuracy()),
        f"{output_path}/metrics",
    )
    return predictions


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two random forests, a decision tree and a linear SVM on content features.

    All classifiers use the same train/test split.
    """
    classifiers = {
        "forest_3": random_forest(3),
        "forest_10": random_forest(10),
        "decision_tree": models.decision_tree(),
        "linear_svm": models.linear_svm(),
    }
    splits = split_by_role(_split_content_features(spark, data_dir))
    trials = {
        (name,): Trial(classifier, CONTENT_FEATURES, *splits)
        for name, classifier in classifiers.items()
    }
    return models.run_trials(spark, trials, "model_name string").select("*", accuracy())


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a feature ablation of one random forest on content, graph and combined features."""
    structural_features, profiles = run_concurrently(
        spark,
        lambda: _split_graph_features(spark, data_dir),
        lambda: inputs.content_profiles(spark, data_dir),
    )
    splits = split_by_role(
        materialize(features.with_content_features(structural_features, profiles))
    )
    feature_sets = {
        "content": CONTENT_FEATURES,
        "graph": STRUCTURE_FEATURES,
        "both": COMBINED_FEATURES,
    }
    trials = {
        (name,): Trial(random_forest(GRAPH_TREES), feature_cols, *splits)
        for name, feature_cols in feature_sets.items()
    }
    return models.run_trials(spark, trials, "feature_set string")


def scaler_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the graph-based random forest with no scaling, row-wise L1 and min-max scaling."""
    structural_features, profiles, embeddings = run_concurrently(
        spark,
        lambda: _split_graph_features(spark, data_dir),
        lambda: inputs.build_graph_profiles(spark, data_dir),
        lambda: embed_titles(read_papers(spark, data_dir, "title")),
    )
    pair_features = materialize(
        features.with_graph_features(structural_features, profiles, embeddings)
    )
    trials = {
        (scaler,): Trial(
            random_forest(GRAPH_TREES),
            GRAPH_FEATURES,
            *split_by_role(
                scaling.scale_features(
                    pair_features,
                    GRAPH_FEATURES,
                    scaler,
                    split_by_role(pair_features)[0],
                )
            ),
        )
        for scaler in get_args(scaling.Scaler)
    }
    return models.run_trials(spark, trials, "scaler string")


def forest_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate two random forest sizes on content features.

    ``chosen`` marks the size with the higher mean weighted F1.
    """
    pair_features = inputs.build_complete_content_features(spark, data_dir).withColumn(
        "fold", pair_fold(folds)
    )
    trials = {
        (num_trees, fold): Trial(
            random_forest(num_trees),
            CONTENT_FEATURES,
            pair_features,
            pair_features.filter(f"fold = {fold}"),
            f"fold != {fold}",
        )
        for num_trees in (CONTENT_TREES, GRAPH_TREES)
        for fold in range(folds)
    }
    metrics = models.run_trials(spark, trials, "trees int, fold int").drop(
        "train_pairs"
    )
    mean_f1 = metrics.groupBy("trees").agg(
        F.round(F.avg("weighted_f1"), 12).alias("mean")
    )
    best_num_trees = mean_f1.orderBy(F.desc("mean"), "trees").first().trees
    return metrics.withColumn("chosen", F.col("trees") == best_num_trees)


def recent_years_backtest(
    spark: SparkSession, data_dir: str, years: int = 3
) -> DataFrame:
    """Backtest the content-based random forest on each recent year, training on prior years only."""
    citing_years = read_papers(spark, data_dir, "pub_year").toDF("src_id", "year")
    pair_features = materialize(
        lookup(
            inputs.build_complete_content_features(spark, data_dir),
            citing_years,
            ["src_id"],
        )
    )
    latest_years = (
        pair_features.select("year").distinct().orderBy(F.desc("year")).take(years + 1)
    )
    trials = {
        (year,): Trial(
            random_forest(CONTENT_TREES),
            CONTENT_FEATURES,
            pair_features.filter(f"year < {year}"),
            pair_features.filter(f"year = {year}"),
        )
        for (year,) in latest_years[:-1]
    }
    count_exprs = [
        "train_pairs",
        "pairs - train_pairs AS test_pairs",
        "tp + fn AS test_positives",
    ]
    metrics = models.run_trials(spark, trials, "test_year int")
    return metrics.selectExpr("test_year", *count_exprs, *OUTCOMES, "weighted_f1")


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring model's impurity-based feature importances in descending order."""
    model, _ = scoring.fit_catalog_model(spark, data_dir)
    importances = zip(
        COMBINED_FEATURES, model.forest.stages[-1].featureImportances.toArray()
    )
    rows = [
        (name, "content" if name in CONTENT_FEATURES else "graph", importance, rank)
        for rank, (name, importance) in enumerate(
            sorted(importances, key=lambda item: -item[1]), start=1
        )
    ]
    schema = "feature string, feature_set string, importance double, place int"
    return create_small_table(spark, rows, schema)


def score_requested_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the scoring model, then score all requests with the saved model."""
    output_path = resolve_output_dir(spark, output_dir)
    scoring.train_model(spark, data_dir, f"{output_path}/model", allow_empty=True)
    return scoring.score_requests(spark, data_dir, f"{output_path}/model", output_path)


def attach_true_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a ground-truth ``label`` to each scored request.

    The label is 1 if the pair appears in ``citations`` or ``citation_feed``, and 0 otherwise.
    """
    scored_requests = score_requested_pairs(spark, data_dir, output_dir).filter(
        "status = 'scored'"
    )
    citations, feed = (
        read_table(spark, data_dir, t) for t in ("citations", "citation_feed")
    )
    ground_truth = (
        citations.union(feed.select(PAIR_KEYS)).distinct().withColumn("label", F.lit(1))
    )
    return lookup(
        scored_requests.drop("status"), ground_truth, PAIR_KEYS, "left"
    ).fillna({"label": 0})


def rank_missing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unlabeled pairs with similar titles by predicted probability within each citing paper."""
    (model, profiles), candidates = run_concurrently(
        spark,
        lambda: scoring.fit_catalog_model(spark, data_dir),
        lambda: _find_unlabeled_title_links(spark, data_dir),
    )
    scored = model.score(candidates, profiles).select(
        *candidates.columns, "probability"
    )
    order_by = [F.desc("probability"), "dst_id"]
    ranked = add_running_totals(scored, ["src_id"], order_by, {"place": F.lit(1)})
    return ranked.withColumn("place", F.col("place").cast("int"))


def reference_suggestion_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = suggestions.DEFAULT_NUM_SUGGESTIONS,
) -> DataFrame:
    """Suggest references for each new paper from related catalog papers and their references.

    Writes the suggestions and their precision, measured against the citation feed.
    """
    papers = materialize(read_papers(spark, data_dir, "pub_year", "title", "authors"))
    new_papers = suggestions.get_new_papers(
        read_table(spark, data_dir, "paper_updates"), papers
    )
    (model, profiles), votes = run_concurrently(
        spark,
        lambda: scoring.fit_catalog_model(spark, data_dir, use_graph=False),
        lambda: suggestions.count_votes(
            new_papers, papers, read_citations(spark, data_dir)
        ),
    )
    ranked = suggestions.rank_candidates(votes, new_papers, model, profiles, k)
    feed = read_table(spark, data_dir, "citation_feed")
    return suggestions.publish_suggestions(
        ranked, feed, resolve_output_dir(spark, output_dir)
    )


def _split_content_features(spark: SparkSession, data_dir: str) -> DataFrame:
    pair_features = inputs.build_complete_content_features(spark, data_dir)
    return pair_features.withColumn("pair_role", pair_role(models.CONTENT_TRAIN_SHARE))


def _fit_and_predict_content(
    spark: SparkSession, data_dir: str, classifier: Estimator
) -> tuple[PipelineModel, DataFrame]:
    pair_features = _split_content_features(spark, data_dir)
    model = models.train(split_by_role(pair_features)[0], CONTENT_FEATURES, classifier)
    return model, models.predict(model, pair_features)


def _split_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    paper_years = read_papers(spark, data_dir, "pub_year").dropna()
    pairs = materialize(
        between_papers(read_labeled_pairs(spark, data_dir), paper_years)
    )
    return split_with_graph_features(pairs, models.GRAPH_TRAIN_SHARE)


def _find_unlabeled_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    candidates = find_title_candidates(
        TitleSets.of(read_papers(spark, data_dir, "pub_year", "title"))
    )
    labeled_pairs = (
        read_table(spark, data_dir, "labeled_pairs").select(PAIR_KEYS).distinct()
    )
    return materialize(
        candidates.select(*PAIR_KEYS, "distance").join(
            labeled_pairs, PAIR_KEYS, "left_anti"
        )
    )
