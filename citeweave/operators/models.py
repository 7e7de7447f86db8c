"""Training and inference for MLlib classifiers on pair features."""

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain
from typing import Literal, NamedTuple

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.scores import (
    OUTCOMES,
    outcome_counts,
    safe_divide,
    weighted_f1,
)
from citeweave.operators.scaling import build_assembler
from citeweave.operators.skew import find_hot_keys
from citeweave.session import MAX_CONCURRENT_STEPS, run_concurrently
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import create_small_table

log = logging.getLogger(__name__)

# Number of trees and training fraction for content-only models and models with graph features.
CONTENT_TREES = 3
CONTENT_TRAIN_SHARE = 0.4
GRAPH_TREES = 10
GRAPH_TRAIN_SHARE = 0.8

SEED = 18
TREE_SETTINGS = {
    "maxDepth": 5,
    "maxBins": 32,
    "impurity": "gini",
    "weightCol": "copies",
    # MLlib's probability column fails if no tree sampled a row, so predict() uses rawPrediction.
    "probabilityCol": "",
}

# Total row budget for concurrent fits, since MLlib keeps a copy of the training data for each fit.
ROWS_IN_TRAINING = 10_000_000

ClassifierKind = Literal["forest", "tree", "svm"]


def random_forest(trees: int, seed: int = SEED) -> Estimator:
    """Create a random forest of shallow trees. Predictions include a ``probability``."""
    return RandomForestClassifier(numTrees=trees, seed=seed, **TREE_SETTINGS)


def decision_tree(seed: int = SEED) -> Estimator:
    """Create an interpretable decision tree. Predictions include ``leaf_id`` and ``probability``."""
    return DecisionTreeClassifier(seed=seed, leafCol="leaf_id", **TREE_SETTINGS)


def linear_svm(penalty: float = 0.1, iterations: int = 10) -> Estimator:
    """Create a linear support vector machine. Predictions include a ``margin``."""
    return LinearSVC(regParam=penalty, maxIter=iterations, weightCol="copies")


def build_classifier(kind: ClassifierKind, trees: int) -> Estimator:
    """Create a classifier by name; ``trees`` applies only to the random forest."""
    factories = {
        "forest": partial(random_forest, trees),
        "tree": decision_tree,
        "svm": linear_svm,
    }
    if kind not in factories:
        raise ValueError(f"Unknown classifier {kind!r}; choose from {list(factories)}.")
    return factories[kind]()


def train(
    df: DataFrame, features: Sequence[str], classifier: Estimator
) -> PipelineModel:
    """Fit a classifier to predict ``label`` from the feature columns of materialized pairs."""
    return train_classifiers(df, features, [classifier])[0]


def train_classifiers(
    df: DataFrame,
    features: Sequence[str],
    classifiers: Sequence[Estimator],
    conditions: Sequence[str] | None = None,
) -> list[PipelineModel]:
    """Fit several classifiers, sharing the preparation of their training data.

    If ``conditions`` is given, each classifier trains only on the rows matching its SQL condition.

    Duplicates are collapsed into one weighted row. Rows are then partitioned and sorted by content
    alone, because MLlib's sampling depends on the layout: the same data yields the same model on
    any cluster. An empty training set logs a warning and yields a model that predicts no links.
    """
    conditions = conditions or ["true"] * len(classifiers)
    row_counts = _count_by_condition(df, conditions)
    indices_by_num_partitions = defaultdict(list)
    models = {}
    for index, row_count in enumerate(row_counts):
        # Partition count and partition size both scale with the square root of the row count.
        indices_by_num_partitions[math.ceil(math.sqrt(row_count) / 50)].append(index)
    for num_partitions, indices in indices_by_num_partitions.items():
        flags = {f"_teaches_{i}": F.expr(conditions[i]) for i in indices}
        # Persist to disk to leave executor memory for MLlib, which scans its own copy per tree level.
        examples = _build_training_examples(
            df, features, flags, num_partitions
        ).persist(StorageLevel.DISK_ONLY)
        try:
            fit_tasks = (
                partial(classifiers[i].fit, examples.filter(flag))
                for i, flag in zip(indices, flags)
            )
            concurrency = _max_concurrent_fits(max(row_counts[i] for i in indices))
            models.update(
                zip(
                    indices,
                    run_concurrently(df.sparkSession, *fit_tasks, at_once=concurrency),
                )
            )
        finally:
            examples.unpersist()
    return [
        PipelineModel([build_assembler(features), models[i]])
        for i in range(len(classifiers))
    ]


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the positive-class score (``probability`` or ``margin``) and a 0/1 ``prediction``."""
    transformed = model.transform(df)
    raw_scores = vector_to_array("rawPrediction")
    if isinstance(model.stages[-1], LinearSVCModel):
        score = raw_scores[1]
        score_name = "margin"
        threshold = 0.0
    else:
        score = safe_divide(raw_scores[1], raw_scores[0] + raw_scores[1])
        score_name = "probability"
        threshold = 0.5
    leaf_columns = (
        [F.col("leaf_id").cast("int")] if "leaf_id" in transformed.columns else []
    )
    scored = transformed.select(*df.columns, *leaf_columns, score.alias(score_name))
    return scored.withColumn("prediction", (F.col(score_name) > threshold).cast("int"))


class Trial(NamedTuple):
    """A classifier with its feature columns, training data and test data.

    Trials that train on overlapping subsets of one table should pass it as ``train_rows`` and select
    their subset with the SQL condition ``train_where``, so the table is prepared once for all of them.
    """

    classifier: Estimator
    features: Sequence[str]
    train_rows: DataFrame
    test_rows: DataFrame
    train_where: str = "true"


def split_by_role(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and non-training sets by ``pair_role``."""
    return df.filter("pair_role = 'train'"), df.filter("pair_role != 'train'")


def run_trials(
    spark: SparkSession, trials: Mapping[tuple, Trial], key_schema: str
) -> DataFrame:
    """Run each trial and return its key, ``pairs``, ``train_pairs``, confusion counts and F1."""
    keys_by_dataset = defaultdict(list)
    for key, trial in trials.items():
        keys_by_dataset[trial.train_rows, tuple(trial.features)].append(key)
    train_counts = {}
    for (train_df, _), keys in keys_by_dataset.items():
        train_counts.update(
            zip(
                keys,
                _count_by_condition(
                    train_df, [trials[key].train_where for key in keys]
                ),
            )
        )

    def evaluate(key: tuple, model: PipelineModel) -> tuple:
        outcomes = predict(model, trials[key].test_rows).agg(*outcome_counts()).first()
        return *key, train_counts[key] + sum(outcomes), train_counts[key], *outcomes

    def train_and_evaluate(
        train_df: DataFrame, features: tuple[str, ...]
    ) -> list[tuple]:
        keys = keys_by_dataset[train_df, features]
        classifiers = [trials[key].classifier for key in keys]
        conditions = [trials[key].train_where for key in keys]
        models = train_classifiers(train_df, features, classifiers, conditions)
        return run_concurrently(
            spark, *(partial(evaluate, *args) for args in zip(keys, models))
        )

    max_group_rows = max(
        (sum(train_counts[key] for key in keys) for keys in keys_by_dataset.values()),
        default=0,
    )
    tasks = (partial(train_and_evaluate, *dataset) for dataset in keys_by_dataset)
    results = list(
        chain(
            *run_concurrently(
                spark, *tasks, at_once=_max_concurrent_fits(max_group_rows)
            )
        )
    )
    count_schema = ", ".join(
        f"{name} bigint" for name in ("pairs", "train_pairs", *OUTCOMES)
    )
    return create_small_table(spark, results, f"{key_schema}, {count_schema}").select(
        "*", weighted_f1()
    )


def _count_by_condition(df: DataFrame, conditions: Sequence[str]) -> list[int]:
    """Count the rows matching each SQL condition."""
    return list(
        df.select([F.count_if(F.expr(condition)) for condition in conditions]).first()
        or ()
    )


def _build_training_examples(
    df: DataFrame,
    features: Sequence[str],
    flags: dict[str, Column],
    num_partitions: int,
) -> DataFrame:
    """Return ``label``, ``copies``, ``features`` and the ``flags`` for rows with any flag set.

    Feature vectors are assembled here so they are not rebuilt on every pass of every fit.
    """
    columns = [*PAIR_KEYS, "label", *features]
    if num_partitions:
        flagged = (
            df.withColumns(flags).filter(" OR ".join(flags)).select(*columns, *flags)
        )
        examples = _deduplicate_with_counts(
            flagged, num_partitions
        ).sortWithinPartitions(flagged.columns)
    else:
        log.warning(
            "There is no pair to learn from, so the model will predict no link."
        )
        placeholder_exprs = [
            *(f"0 AS {name}" for name in columns),
            *(f"true AS {name}" for name in flags),
        ]
        examples = df.sparkSession.range(1).selectExpr(
            *placeholder_exprs, "1 AS copies"
        )
    binary_label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    assembled = build_assembler(features).transform(
        examples.withMetadata("label", binary_label_metadata)
    )
    return assembled.select("label", "copies", "features", *flags)


def _deduplicate_with_counts(df: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate rows, recording their count as ``copies``, and partition by pair key.

    This takes one shuffle, unless hot keys require aggregating before repartitioning.
    """
    copies = F.count("*").alias("copies")
    if find_hot_keys(df, PAIR_KEYS):
        return (
            df.groupBy(df.columns).agg(copies).repartition(num_partitions, *PAIR_KEYS)
        )
    return df.repartition(num_partitions, *PAIR_KEYS).groupBy(df.columns).agg(copies)


def _max_concurrent_fits(rows_per_fit: int) -> int:
    return max(1, min(MAX_CONCURRENT_STEPS, ROWS_IN_TRAINING // max(1, rows_per_fit)))
