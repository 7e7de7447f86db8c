"""Test model quality on held-out pairs and the consistency of reported counts and metrics."""

from functools import cache, partial
from itertools import product

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from citeweave.functions.sampling import pair_role
from citeweave.jobs.scoring import LinkModel
from citeweave.operators.evaluation import compute_confusion_matrix
from citeweave.operators.features import COMBINED_FEATURES, CONTENT_FEATURES
from citeweave.operators.models import (
    decision_tree,
    linear_svm,
    predict,
    random_forest,
    train,
)
from citeweave.plans import evaluation, features, models, streams
from citeweave.plans.features_sql import CONTENT_PAIR_FEATURES
from citeweave.plans.similarity_sql import TITLE_LINK_CANDIDATES
from citeweave.sources.catalog import read_labeled_pairs
from citeweave.sources.storage import create_small_table
from tests.support import (
    assert_tables_equal,
    query,
    compute_concurrently,
    collect_sorted,
    write_catalog,
)

PLANS = (
    models.forest_cross_validation,
    models.score_requested_pairs,
    models.attach_true_labels,
    models.rank_missing_links,
    streams.stream_request_scores,
    models.scaler_comparison,
    models.feature_set_comparison,
    models.classifier_comparison,
    models.recent_years_backtest,
    models.forest_feature_importances,
    models.forest_pair_predictions,
    models.decision_tree_pair_predictions,
    evaluation.feature_bin_edges,
)
MIN_F1_SCORES = {
    models.classifier_comparison: {
        "forest_3": 0.7,
        "forest_10": 0.7,
        "decision_tree": 0.7,
        "linear_svm": 0.6,
    },
    models.feature_set_comparison: {"content": 0.7, "graph": 0.7, "both": 0.8},
    models.scaler_comparison: {"none": 0.75, "l1": 0.75, "minmax": 0.75},
}
DATED_PAIRS_SQL = f"FROM ({CONTENT_PAIR_FEATURES}) WHERE year_gap IS NOT NULL"
REQUEST_STATUS_SQL = """
    WITH catalog AS (SELECT DISTINCT * FROM papers)
    SELECT DISTINCT request_id, src_id, dst_id,
           CASE WHEN s.paper_id IS NULL OR d.paper_id IS NULL THEN 'unknown_paper'
                WHEN s.pub_year IS NULL OR d.pub_year IS NULL THEN 'no_year'
                ELSE 'scored' END AS status
    FROM score_requests
    LEFT JOIN catalog s ON s.paper_id = src_id LEFT JOIN catalog d ON d.paper_id = dst_id"""


@pytest.fixture(scope="module")
def run_plans(spark, tmp_path_factory):
    """Return a runner that caches all plan results and their report directory per catalog."""

    @cache
    def run(catalog_dir):
        output_dir = str(tmp_path_factory.mktemp("models"))
        tasks = {plan: partial(plan, spark, catalog_dir) for plan in PLANS}
        for plan in (models.linear_svm_pair_predictions, features.l1_scaled_features):
            tasks[plan] = partial(plan, spark, catalog_dir, output_dir)
        return compute_concurrently(tasks), output_dir

    return run


@pytest.fixture
def result(run_plans, data_dir):
    return lambda plan: run_plans(data_dir)[0][plan].result()


@pytest.fixture
def output(run_plans, data_dir):
    return run_plans(data_dir)[1]


@pytest.fixture
def on_sample(run_plans, sample):
    """Look up plan results on the sample catalog, as the edge-case catalog has random labels."""
    return lambda plan: run_plans(sample)[0][plan].result().to_pandas()


@pytest.fixture(scope="module")
def dated_rows(data_dir):
    return query(data_dir, DATED_PAIRS_SQL)


def confusion_matrix_total(metrics):
    return metrics.tp + metrics.fp + metrics.fn + metrics.tn


def compute_accuracy(data_dir, predictions) -> float:
    true_pairs_sql = "FROM citations UNION SELECT src_id, dst_id FROM citation_feed"
    true_pairs = set(collect_sorted(query(data_dir, true_pairs_sql)))
    return np.mean(
        [
            ((row.src_id, row.dst_id) in true_pairs) == row.prediction
            for row in predictions.itertuples()
        ]
    )


@pytest.mark.parametrize(
    ("plan", "evidence", "threshold"),
    [
        (models.forest_pair_predictions, "probability", 0.5),
        (models.decision_tree_pair_predictions, "probability", 0.5),
        (models.linear_svm_pair_predictions, "margin", 0),
    ],
)
def test_pair_predictions(result, dated_rows, plan, evidence, threshold):
    assert_tables_equal(result(plan).select(dated_rows.schema.names), dated_rows)
    predictions = result(plan).to_pandas()
    assert (predictions.prediction == (predictions[evidence] > threshold)).all()


def test_leaf_probability_equals_training_positive_rate(result):
    predictions = result(models.decision_tree_pair_predictions).to_pandas()
    positive_rates = (
        predictions[predictions.pair_role == "train"].groupby("leaf_id").label.mean()
    )
    assert len(positive_rates) <= 32
    assert list(predictions.probability) == pytest.approx(
        list(predictions.leaf_id.map(positive_rates))
    )


def test_reported_coefficients_reproduce_margins(spark, result, output):
    predictions = result(models.linear_svm_pair_predictions).to_pandas()
    coefficients = dict(collect_sorted(spark.read.parquet(f"{output}/coefficients")))
    margins = coefficients["intercept"] + sum(
        predictions[name] * coefficients[name] for name in CONTENT_FEATURES
    )
    assert list(predictions.margin) == pytest.approx(list(margins))
    held_out = predictions[predictions.pair_role == "test"]
    reported_accuracy = spark.read.parquet(f"{output}/metrics").first().accuracy
    assert reported_accuracy == pytest.approx(
        (held_out.prediction == held_out.label).mean()
    )


def test_scaled_features_are_also_stored_as_vector(spark, result, output):
    result(features.l1_scaled_features)
    for row in spark.read.parquet(f"{output}/l1_scaled_features").take(200):
        assert list(row.features.toArray()) == [row[name] for name in CONTENT_FEATURES]


@pytest.mark.parametrize("plan", MIN_F1_SCORES)
def test_comparisons_use_same_train_test_split(result, dated_rows, plan):
    metrics = result(plan).to_pandas()
    assert sorted(metrics.iloc[:, 0]) == sorted(MIN_F1_SCORES[plan])
    assert (
        set(metrics.pairs)
        == set(confusion_matrix_total(metrics) + metrics.train_pairs)
        == {dated_rows.num_rows}
    )
    assert metrics.train_pairs.nunique() == (metrics.tp + metrics.fn).nunique() == 1


def test_cross_validation_evaluates_every_pair_once(result, dated_rows):
    metrics = result(models.forest_cross_validation).to_pandas()
    assert confusion_matrix_total(metrics).groupby(
        metrics.trees
    ).sum().to_dict() == dict.fromkeys((3, 10), dated_rows.num_rows)
    assert (
        metrics.chosen
        == (metrics.trees == metrics.groupby("trees").weighted_f1.mean().idxmax())
    ).all()


def test_backtest_trains_on_earlier_years_only(result, data_dir):
    citing_years_sql = f"SELECT (SELECT max(pub_year) FROM papers WHERE paper_id = src_id) {DATED_PAIRS_SQL}"
    years = np.array(query(data_dir, citing_years_sql)[0])
    metrics = result(models.recent_years_backtest).to_pandas().sort_values("test_year")
    assert list(metrics.test_year) == list(np.unique(years)[-3:])
    assert list(metrics.train_pairs) == [
        (years < year).sum() for year in metrics.test_year
    ]
    assert list(metrics.test_pairs) == [
        (years == year).sum() for year in metrics.test_year
    ]
    assert (confusion_matrix_total(metrics) == metrics.test_pairs).all()


def test_feature_importances_sum_to_one_and_rank_descending(result):
    importances = (
        result(models.forest_feature_importances).to_pandas().sort_values("place")
    )
    assert set(importances.feature) == set(COMBINED_FEATURES)
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.importance.is_monotonic_decreasing
    )


def test_scoring_with_saved_model_returns_status_for_every_request(result, data_dir):
    expected = query(data_dir, REQUEST_STATUS_SQL)
    assert_tables_equal(
        result(models.score_requested_pairs).select(expected.schema.names), expected
    )
    scores = result(models.score_requested_pairs).to_pandas()
    assert (scores.probability.notna() == (scores.status == "scored")).all()


def test_true_labels_are_attached_once_to_each_scored_request(result, data_dir):
    scores = result(models.score_requested_pairs).to_pandas().dropna()
    labeled = result(models.attach_true_labels).to_pandas()
    assert sorted(labeled.request_id) == sorted(scores.request_id)
    assert (labeled.label == labeled.prediction).mean() == compute_accuracy(
        data_dir, scores
    )


def test_streamed_requests_include_content_features(result, data_dir):
    actual = result(streams.stream_request_scores).drop_columns(
        ["probability", "prediction"]
    )
    expected_sql = f"""
        WITH labeled_pairs AS (
            SELECT request_id, src_id, dst_id, 1 AS label FROM ({REQUEST_STATUS_SQL}))
        SELECT * EXCLUDE (label) {DATED_PAIRS_SQL}"""
    assert_tables_equal(actual, query(data_dir, expected_sql))


def test_missing_links_are_ranked(result, data_dir):
    unlabeled_sql = f"""SELECT src_id, dst_id, distance FROM ({TITLE_LINK_CANDIDATES})
                    ANTI JOIN labeled_pairs USING (src_id, dst_id)"""
    ranked = result(models.rank_missing_links)
    assert_tables_equal(
        ranked.select(["src_id", "dst_id", "distance"]), query(data_dir, unlabeled_sql)
    )
    links = ranked.to_pandas().sort_values(
        ["probability", "dst_id"], ascending=[False, True]
    )
    assert (links.place == links.groupby("src_id").cumcount() + 1).all()


def test_bin_edges_are_quantiles(result, data_dir):
    content_features = query(data_dir, CONTENT_PAIR_FEATURES).to_pandas()
    edges = collect_sorted(result(evaluation.feature_bin_edges))
    assert [e[:2] for e in edges] == sorted(product(CONTENT_FEATURES, range(1, 32)))
    for feature, edge_no, count, edge in edges:
        values = content_features[feature].dropna()
        assert count == len(values) and np.isclose(values, edge).any()
        assert (values < edge - 1e-9).sum() <= (edge_no / 32 + 0.001) * count + 1
        assert (values <= edge + 1e-9).sum() >= (edge_no / 32 - 0.001) * count - 1


@pytest.mark.parametrize(
    ("plan", "least_accuracy"),
    [
        (models.forest_pair_predictions, 0.72),
        (models.decision_tree_pair_predictions, 0.72),
        (models.linear_svm_pair_predictions, 0.62),
    ],
)
def test_held_out_accuracy(on_sample, plan, least_accuracy):
    predictions = on_sample(plan)
    held_out = predictions[predictions.pair_role == "test"]
    assert len(held_out) / len(predictions) == pytest.approx(0.6, abs=0.03)
    assert (held_out.prediction == held_out.label).mean() >= least_accuracy


@pytest.mark.parametrize("plan", MIN_F1_SCORES)
def test_comparisons_meet_min_held_out_f1(on_sample, plan):
    metrics = on_sample(plan)
    assert (metrics.weighted_f1 >= metrics.iloc[:, 0].map(MIN_F1_SCORES[plan])).all()


def test_combined_features_outperform_content_or_graph_alone(on_sample):
    metrics = on_sample(models.feature_set_comparison)
    assert metrics.feature_set[metrics.weighted_f1.idxmax()] == "both"


def test_cross_validation_and_backtest_meet_min_held_out_f1(on_sample):
    folds = on_sample(models.forest_cross_validation)
    assert (confusion_matrix_total(folds) / folds.pairs).between(0.18, 0.22).all()
    assert folds.weighted_f1.min() >= 0.7
    assert on_sample(models.recent_years_backtest).weighted_f1.min() >= 0.68


def test_request_scoring_meets_min_accuracy(on_sample, sample):
    assert (
        compute_accuracy(sample, on_sample(models.score_requested_pairs).dropna())
        >= 0.72
    )
    assert compute_accuracy(sample, on_sample(streams.stream_request_scores)) >= 0.7


def test_similar_titles_have_high_link_probability(on_sample):
    probability = on_sample(models.rank_missing_links).probability
    assert probability.mean() > 0.6 and probability.nunique() > 1


def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, awkward, tmp_path
):
    flipped_label = F.when(pair_role(0.4) == "test", 1 - F.col("label")).otherwise(
        F.col("label")
    )
    flipped_dir = write_catalog(
        tmp_path,
        papers=collect_sorted(query(awkward, "FROM papers")),
        labeled_pairs=collect_sorted(
            read_labeled_pairs(spark, awkward).withColumn("label", flipped_label)
        ),
    )
    original_df, flipped_df = (
        models.forest_pair_predictions(spark, path) for path in (awkward, flipped_dir)
    )
    assert collect_sorted(original_df.drop("label")) == collect_sorted(
        flipped_df.drop("label")
    )


@pytest.mark.parametrize(
    "classifier", [partial(random_forest, 3), decision_tree, linear_svm]
)
@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_training_on_single_class_or_empty_data(spark, classifier, labels, expected):
    schema = "src_id bigint, dst_id bigint, label int, x double"
    train_df = create_small_table(
        spark, [(n, n, label, 1.0 * n) for n, label in enumerate(labels)], schema
    )
    test_df = create_small_table(spark, [(7, 8, 0, 0.5)], schema)
    assert (
        predict(train(train_df, ["x"], classifier()), test_df).first().prediction
        == expected
    )


def test_forest_with_empty_bootstrap_samples_predicts_no_link(spark):
    df = create_small_table(
        spark, [(1, 2, 1, 0.5)], "src_id bigint, dst_id bigint, label int, x double"
    )
    assert predict(train(df, ["x"], random_forest(3)), df).first().probability == 0


def test_weighted_f1_matches_mllib(spark):
    df = spark.range(500).selectExpr(
        "double(id % 3 = 0) label", "double(id % 6 < 2) prediction"
    )
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    assert compute_confusion_matrix(df).first().weighted_f1 == pytest.approx(expected)


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinkModel.load(spark, str(tmp_path))
