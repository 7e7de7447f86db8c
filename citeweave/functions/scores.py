"""Evaluation metrics for link prediction. Undefined ratios default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each confusion matrix cell to its (label, prediction) values.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def outcome_counts() -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates of ``prediction`` against ``label``."""
    return [
        F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
        for name, (label, prediction) in OUTCOMES.items()
    ]


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix counts."""
    return safe_divide(F.expr("tp + tn"), F.expr("tp + fp + fn + tn")).alias("accuracy")


def positive_f1() -> Column:
    """Compute F1 for the positive class (label 1) from the confusion matrix counts."""
    return _class_f1("tp").alias("positive_f1")


def weighted_f1() -> Column:
    """Compute F1 weighted by class support from the confusion matrix counts."""
    weighted_sum = _class_f1("tp") * F.expr("tp + fn") + _class_f1("tn") * F.expr(
        "tn + fp"
    )
    return safe_divide(weighted_sum, F.expr("tp + fp + fn + tn")).alias("weighted_f1")


def link_scores() -> list[Column]:
    """Compute precision, recall and F1 from the ``predicted``, ``true_edges`` and ``hits`` counts."""
    return [
        safe_divide(F.col("hits"), F.col("predicted")).alias("link_precision"),
        safe_divide(F.col("hits"), F.col("true_edges")).alias("link_recall"),
        safe_divide(F.expr("2 * hits"), F.expr("predicted + true_edges")).alias("f1"),
    ]


def _class_f1(correct_col: str) -> Column:
    return safe_divide(
        F.expr(f"2 * {correct_col}"), F.expr(f"2 * {correct_col} + fp + fn")
    )
