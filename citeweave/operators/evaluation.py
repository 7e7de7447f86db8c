"""Evaluation of features, scores and predictions against labels and ground-truth citations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.scores import link_scores, outcome_counts, weighted_f1
from citeweave.operators.ranking import add_running_totals
from citeweave.operators.scaling import feature_values
from citeweave.sources.catalog import PAIR_KEYS
from citeweave.sources.storage import create_small_table


def compute_confusion_matrix(predictions: DataFrame, *group: str) -> DataFrame:
    """Compute outcome counts and ``weighted_f1`` of ``prediction`` against ``label`` per group."""
    return predictions.groupBy(*group).agg(*outcome_counts()).select("*", weighted_f1())


def with_ground_truth(links: DataFrame, citations: DataFrame) -> DataFrame:
    """Add ``is_cited``: whether the directed link is in ``citations``, which must be distinct."""
    cited = citations.selectExpr(*PAIR_KEYS, "true AS is_cited")
    return links.join(cited, PAIR_KEYS, "left").fillna({"is_cited": False})


def compute_link_metrics(
    links: DataFrame, citations: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return one row with precision, recall and F1 of distinct links against distinct citations.

    Each link is weighted by the ``weight`` expression, which defaults to 1.
    """
    weight = F.lit(1) if weight is None else weight
    counts = with_ground_truth(links, citations).agg(
        F.lit(citations.count()).cast("long").alias("true_edges"),
        F.sum(weight).alias("predicted"),
        F.sum(F.when(F.col("is_cited"), weight)).alias("hits"),
    )
    return counts.fillna(0).select("*", *link_scores())


def compute_feature_auc(
    df: DataFrame, features: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Compute the exact ROC AUC of each individual feature from its rank sums.

    Values are rounded first, so that floating-point noise does not break ties.
    """
    feature_names_df = create_small_table(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    value_counts = (
        feature_values(df, features, "label")
        .unionByName(feature_names_df, allowMissingColumns=True)
        .groupBy("feature", F.round("value", decimals).alias("value"))
        .agg(
            F.expr("count_if(label = 1 AND value IS NOT NULL) AS positives"),
            F.expr("count_if(label = 0 AND value IS NOT NULL) AS negatives"),
        )
    )
    ranked = add_running_totals(
        value_counts, ["feature"], ["value"], {"not_above": F.col("negatives")}
    )
    u_statistic = F.expr("sum(positives * (not_above - negatives / 2))")
    num_comparisons = F.expr("double(sum(positives)) * sum(negatives)")
    return ranked.groupBy("feature").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(u_statistic, num_comparisons).alias("auc"),
    )


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Measure each feature's drift between rows whose ``pair_role`` is ``'train'`` and the rest.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance of the rounded values. If either split
    is empty, the distance and that split's mean are null.
    """
    spark = df.sparkSession
    is_train = F.col("pair_role") == "train"
    train_count, request_count = df.agg(
        F.count_if(is_train), F.count_if(~is_train)
    ).first()
    value_counts = (
        feature_values(df, features, "pair_role")
        .groupBy("feature", F.round("value", decimals).alias("value"))
        .agg(
            F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("request")
        )
    )
    running_totals = {
        "train_so_far": F.col("train"),
        "request_so_far": F.col("request"),
    }

    def divide_by_split_size(
        train_total: str, request_total: str
    ) -> tuple[Column, Column]:
        return (
            F.try_divide(F.expr(train_total), F.lit(train_count)),
            F.try_divide(F.expr(request_total), F.lit(request_count)),
        )

    train_mean, request_mean = divide_by_split_size(
        "sum(value * train)", "sum(value * request)"
    )
    train_cdf, request_cdf = divide_by_split_size(*running_totals)
    drift = (
        add_running_totals(value_counts, ["feature"], ["value"], running_totals)
        .groupBy("feature")
        .agg(
            train_mean.alias("train_mean"),
            request_mean.alias("request_mean"),
            F.max(F.abs(train_cdf - request_cdf)).alias("ks_distance"),
        )
    )
    split_sizes = [(name, train_count, request_count) for name in features]
    schema = "feature string, train_pairs bigint, request_pairs bigint"
    return create_small_table(spark, split_sizes, schema).join(drift, "feature", "left")


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute null and zero counts, min, max, mean and standard deviation per feature and label."""
    return (
        feature_values(df, features, "label")
        .groupBy("feature", "label")
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr("count_if(value IS NULL) AS null_pairs"),
            F.expr("count_if(value = 0) AS zero_pairs"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_pop(value) AS stddev_value"),
        )
    )


def compute_bin_edges(
    df: DataFrame, features: Sequence[str], num_bins: int = 32, accuracy: int = 10_000
) -> DataFrame:
    """Compute the inner edges of equal-frequency bins, with quantile error <= ``1 / accuracy``."""
    quantiles = [edge / num_bins for edge in range(1, num_bins)]
    return (
        feature_values(df, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("value_count"),
            F.percentile_approx("value", quantiles, accuracy).alias("edges"),
        )
        .selectExpr(
            "feature", "value_count", "posexplode(edges) AS (place, edge_value)"
        )
        .selectExpr("feature", "place + 1 AS edge_no", "value_count", "edge_value")
    )


def compute_precision_recall_curve(
    df: DataFrame, score_col: str, steps: int = 10_000
) -> DataFrame:
    """Compute link prediction precision, recall and F1 at each ``min_score`` threshold.

    Scores in [0, 1] are quantized to ``steps`` levels, which bounds the unpartitioned windows.
    """
    threshold = F.round(F.col(score_col) * steps).cast("int").alias("min_score")
    score_counts = df.groupBy(threshold).agg(
        F.count("*").alias("pairs"), F.sum("label").alias("links")
    )
    cumulative_window = Window.orderBy(F.desc("min_score"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return score_counts.select(
        "min_score",
        F.sum("pairs").over(cumulative_window).alias("predicted"),
        F.sum("links").over(cumulative_window).alias("hits"),
        F.sum("links").over(full_window).alias("true_edges"),
    ).select("min_score", "predicted", "hits", *link_scores())


def compute_ranking_metrics(
    candidates: DataFrame, score_col: str, top_k: int = 5
) -> DataFrame:
    """Compute hits@k, reciprocal rank and average precision per ``src_id`` with a positive label.

    ``candidates`` must have one row per pair. Ties are broken by ascending ``dst_id``.
    """
    running_totals = {"position": F.lit(1), "found": F.col("label")}
    ranked = add_running_totals(
        candidates, ["src_id"], [F.desc(score_col), "dst_id"], running_totals
    )
    return (
        ranked.groupBy("src_id")
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr("sum(label) AS relevant"),
            F.expr(f"count_if(label = 1 AND position <= {top_k}) AS hits_at_{top_k}"),
            F.expr("max(label / position) AS reciprocal_rank"),
            F.expr(
                "avg(found / position) FILTER (WHERE label = 1) AS average_precision"
            ),
        )
        .filter("relevant > 0")
    )


def reconcile_labels(labeled: DataFrame, citations: DataFrame) -> DataFrame:
    """Compare labels with ground-truth citations for each pair in either table.

    The inputs are unioned and aggregated once, so partial aggregation combines duplicate rows
    before the shuffle.
    """
    cited = citations.selectExpr(*PAIR_KEYS, "true AS cited")
    swapped = citations.selectExpr(
        "dst_id AS src_id", "src_id AS dst_id", "true AS swapped"
    )
    combined = labeled.unionByName(cited, allowMissingColumns=True)
    return (
        combined.unionByName(swapped, allowMissingColumns=True)
        .groupBy(PAIR_KEYS)
        .agg(
            F.expr("count(label) AS labeled_rows"),
            F.expr("sum(label) AS links"),
            F.expr("bool_or(cited) AS cited"),
            F.expr("bool_or(swapped) AS swapped"),
        )
        .filter("labeled_rows > 0 OR cited")
        .selectExpr(
            *PAIR_KEYS,
            """CASE WHEN labeled_rows = 0 THEN 'unlabeled' WHEN links = 0 THEN 'no_link'
                    WHEN links = labeled_rows THEN 'link' ELSE 'both' END AS labeled_as""",
            "CASE WHEN cited THEN 'cited' WHEN swapped THEN 'reversed' ELSE 'absent' END AS truth",
            "labeled_rows",
        )
    )
