"""Multiclass evaluation metrics, computed overall or per group.

Only :func:`count_confusion_pairs` reads individual tickets. All metrics derive from its counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

METRICS = (
    "weighted_false_positive_rate",
    "weighted_true_positive_rate",
    "weighted_f_measure",
    "weighted_precision",
    "weighted_recall",
    "accuracy",
    "accuracy_percent",
)

_PRECISION = "coalesce(try_divide(correct, predicted), 0D)"
_F_MEASURE = "try_divide(2 * correct, tickets + predicted)"


def count_confusion_pairs(predictions_df: DataFrame, *by: str) -> DataFrame:
    """Count ``tickets`` per group, true ``assignee`` and ``predicted_assignee``."""
    return predictions_df.groupBy(*by, "assignee", "predicted_assignee").agg(
        count("*").alias("tickets")
    )


def class_counts(confusion_df: DataFrame, *by: str) -> DataFrame:
    """Compute support (``tickets``), ``predicted`` and ``correct`` counts per group and class."""
    stack_expr = """stack(2,
        assignee, tickets, 0L, if(assignee = predicted_assignee, tickets, 0L),
        predicted_assignee, 0L, tickets, 0L
    ) AS (assignee, tickets, predicted, correct)"""
    return (
        confusion_df.selectExpr(*by, stack_expr)
        .groupBy(*by, "assignee")
        .agg(*(F.sum(name).alias(name) for name in ("tickets", "predicted", "correct")))
    )


def with_class_metrics(counts_df: DataFrame, *by: str) -> DataFrame:
    """Add precision, recall, false-positive rate and F-measure to :func:`class_counts` output."""
    return counts_df.withColumn(
        "total", F.sum("tickets").over(Window.partitionBy(*by))
    ).selectExpr(
        *counts_df.columns,
        f"{_PRECISION} AS class_precision",
        "try_divide(correct, tickets) AS class_recall",
        "try_divide(predicted - correct, total - tickets) AS false_positive_rate",
        f"{_F_MEASURE} AS f_measure",
    )


def compute_weighted_metrics(counts_df: DataFrame, *by: str) -> DataFrame:
    """Compute support-weighted :data:`METRICS` per group from :func:`class_counts` output.

    ``baseline_accuracy`` is the accuracy of always predicting the group's most frequent assignee.
    The false-positive rate is null if there is only one true class, and all metrics are null if
    there are no tickets.
    """
    agg_exprs = [
        "coalesce(sum(tickets), 0) AS total",
        "coalesce(sum(correct), 0) AS hits",
        "max(tickets) AS largest",
        f"sum(tickets * {_F_MEASURE}) AS f_measures",
        f"sum(tickets * {_PRECISION}) AS precisions",
        # Per-class false-positive rates need the group total, so collect their inputs for later.
        "collect_list(struct(tickets AS size, predicted - correct AS wrong)) AS classes",
    ]
    weighted_fpr_sum = "aggregate(classes, 0D, (sum, c) -> sum + c.size * try_divide(c.wrong, total - c.size))"
    return (
        counts_df.groupBy(*by)
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *by,
            "total AS tickets",
            "hits AS correct",
            f"try_divide({weighted_fpr_sum}, total) AS weighted_false_positive_rate",
            "try_divide(hits, total) AS weighted_true_positive_rate",
            "try_divide(f_measures, total) AS weighted_f_measure",
            "try_divide(precisions, total) AS weighted_precision",
            "try_divide(hits, total) AS weighted_recall",
            "try_divide(hits, total) AS accuracy",
            "100 * try_divide(hits, total) AS accuracy_percent",
            "try_divide(largest, total) AS baseline_accuracy",
        )
    )


def measure(predictions_df: DataFrame, *by: str) -> DataFrame:
    """Compute weighted metrics directly from ``assignee`` and ``predicted_assignee`` rows."""
    return compute_weighted_metrics(
        class_counts(count_confusion_pairs(predictions_df, *by), *by), *by
    )
