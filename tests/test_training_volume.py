"""Check that training shuffles its input once and holds only a few copies of it at a time."""

import time

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler

from citeweave.operators import models
from citeweave.sources.storage import materialize
from tests.support import LARGE_SCALE_CONF, settings


def make_training_examples(spark, num_rows: int):
    columns = (
        "xxhash64(id) AS src_id",
        "id AS dst_id",
        "int(id % 2) AS label",
        "sin(id) AS x",
    )
    return materialize(spark.range(num_rows).selectExpr(*columns))


def test_training_rows_are_shuffled_once(spark, shuffled_bytes):
    models.train(
        make_training_examples(spark, 40_000), ["x"], models.linear_svm(iterations=1)
    )
    assert shuffled_bytes() < 35 * 40_000


def test_pre_reducing_hot_pair_duplicates_gives_same_forest(spark):
    train_df = make_training_examples(spark, 3000)
    train_df = materialize(
        train_df.union(
            train_df.filter("dst_id = 1").crossJoin(spark.range(500)).drop("id")
        )
    )

    def train_and_describe_trees() -> list[str]:
        forest = models.train(train_df, ["x"], models.random_forest(3)).stages[-1]
        return forest.toDebugString.splitlines()[1:]

    baseline_trees = train_and_describe_trees()
    with settings(spark, LARGE_SCALE_CONF):
        assert train_and_describe_trees() == baseline_trees


def test_large_training_sets_are_fitted_sequentially(spark, monkeypatch):
    monkeypatch.setattr(models, "ROWS_IN_TRAINING", 150, raising=False)
    active_fits, concurrent_fit_counts = [], []

    class SpyEstimator(Estimator):
        def _fit(self, _):
            active_fits.append(self)
            time.sleep(0.5)
            concurrent_fit_counts.append(len(active_fits))
            active_fits.remove(self)
            return VectorAssembler(inputCols=["x", "x"], outputCol="rawPrediction")

    train_dfs = [make_training_examples(spark, 100), make_training_examples(spark, 101)]
    trials = {
        (n,): models.Trial(SpyEstimator(), ["x"], train_dfs[n % 2], train_dfs[0])
        for n in range(4)
    }
    assert models.run_trials(spark, trials, "trial int").count() == 4
    assert concurrent_fit_counts == [1, 1, 1, 1]


def test_folds_share_one_shuffle(spark, shuffled_bytes):
    train_df = make_training_examples(spark, 40_000)
    svm = models.linear_svm(iterations=1)
    trials = {
        (n,): models.Trial(
            svm.copy(), ["x"], train_df, train_df.limit(0), f"dst_id % 5 != {n}"
        )
        for n in range(5)
    }
    results = models.run_trials(spark, trials, "fold int").collect()
    assert shuffled_bytes() < 45 * 40_000
    assert [row.train_pairs for row in results] == [32_000] * 5


def test_training_on_subset_of_shared_data_matches_standalone_training(spark):
    train_df = make_training_examples(spark, 4000)
    train_df = materialize(train_df.union(train_df.filter("dst_id < 300")))
    predicates = ["dst_id % 5 != 0", "dst_id % 5 != 1", "dst_id < 700", "dst_id < 0"]

    def describe_trees(model) -> list[str]:
        return model.stages[-1].toDebugString.splitlines()[1:]

    shared_models = models.train_classifiers(
        train_df, ["x"], [models.random_forest(3) for _ in predicates], predicates
    )
    standalone_models = [
        models.train(train_df.filter(predicate), ["x"], models.random_forest(3))
        for predicate in predicates
    ]
    assert list(map(describe_trees, shared_models)) == list(
        map(describe_trees, standalone_models)
    )


def test_fit_reads_materialized_feature_vectors(spark):
    materialized_columns = []

    class SpyEstimator(Estimator):
        def _fit(self, df):
            leaf_node = df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
            materialized_columns.extend(leaf_node.schema().fieldNames())
            return VectorAssembler()

    models.train(make_training_examples(spark, 100), ["x"], SpyEstimator())
    assert "features" in materialized_columns
