"""Compare evaluation metrics with Spark ML's evaluator, and approximations with exact values."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from deskroute.operators.metrics import measure
from deskroute.plans import cleaning, features, quality, quality_sql
from deskroute.plans.shared_sql import (
    DISTINCT_MESSAGES,
    TRAINING,
    TRAINING_TOKENS,
    cleaned,
    utc_date_trunc,
    words,
)
from deskroute.schemas import TEXT, make_schema
from tests.support import make_df, rows_of, run_sql


def test_metrics_match_spark_ml(spark):
    rng = random.Random(1)
    rows = [
        {"assignee": rng.choice("00123"), "predicted_assignee": rng.choice("00124")}
        for _ in range(200)
    ]
    predictions_df = make_df(
        spark, rows, make_schema(assignee=TEXT, predicted_assignee=TEXT)
    )
    numeric_df = predictions_df.selectExpr(
        "double(assignee) label", "double(predicted_assignee) prediction"
    )
    actual = measure(predictions_df).first()
    for name, metric in {
        "weighted_false_positive_rate": "weightedFalsePositiveRate",
        "weighted_true_positive_rate": "weightedTruePositiveRate",
        "weighted_f_measure": "f1",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "accuracy": "accuracy",
    }.items():
        expected = MulticlassClassificationEvaluator(metricName=metric).evaluate(
            numeric_df
        )
        assert actual[name] == pytest.approx(expected)


def test_confidence_intervals_approximate_row_level_bootstrap(spark, data_dir):
    outcomes = run_sql(quality_sql.ROUTING_OUTCOMES, data_dir)
    intervals = {
        row["metric"]: row for row in rows_of(quality.metric_intervals(spark, data_dir))
    }
    num_rows = outcomes.num_rows
    if not num_rows:
        assert not intervals
        return
    all_labels = (
        outcomes["assignee"].to_pylist() + outcomes["predicted_assignee"].to_pylist()
    )
    classes, encoded_labels = np.unique(all_labels, return_inverse=True)

    def compute_metrics(indices):
        y_true = encoded_labels[indices]
        y_pred = encoded_labels[num_rows + indices]
        support, n_pred, tp = (
            np.bincount(x, minlength=len(classes))
            for x in (y_true, y_pred, y_true[y_true == y_pred])
        )
        sums = (
            tp.sum(),
            support @ (tp / np.maximum(n_pred, 1)),
            support @ (2 * tp / np.maximum(support + n_pred, 1)),
        )
        return np.array(sums) / num_rows

    rng = np.random.default_rng(0)
    bootstrap_metrics = [
        compute_metrics(rng.integers(num_rows, size=num_rows)) for _ in range(4000)
    ]
    expected = zip(
        compute_metrics(np.arange(num_rows)),
        *np.percentile(bootstrap_metrics, [2.5, 97.5], 0),
        strict=True,
    )
    for name, (estimate, low, high) in zip(
        quality.INTERVAL_METRICS, expected, strict=True
    ):
        row, tolerance = intervals[name], (high - low) / 4 + 1 / num_rows
        assert (row["tickets"], row["estimate"]) == (num_rows, pytest.approx(estimate))
        assert row["lower_bound"] == pytest.approx(low, abs=tolerance)
        assert row["upper_bound"] == pytest.approx(high, abs=tolerance)
        assert 0 <= row["lower_bound"] <= row["upper_bound"] <= 1


def test_confidence_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """SELECT ticket.assignee AS name, list(probability ORDER BY probability) AS sorted
        FROM (SELECT DISTINCT * FROM past_routings)
        WHERE name IS NOT NULL AND probability BETWEEN 0 AND 1 GROUP BY name"""
    exact = {row["name"]: row["sorted"] for row in rows_of(run_sql(sql, data_dir))}
    rows = rows_of(quality.approx_confidence_quantiles(spark, data_dir))
    assert len(rows) == 5 * len(exact)
    for row in rows:
        sorted_values = exact[row["assignee"]]
        value = row["probability"]
        rank = len(sorted_values) * row["percent_level"] / 100
        tolerance = len(sorted_values) / 100 + 1
        assert row["messages"] == len(sorted_values) and value in sorted_values
        assert (
            bisect_left(sorted_values, value) + 1 - tolerance
            <= rank
            <= bisect_right(sorted_values, value) + tolerance
        )


def test_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    sql = f"""SELECT assignee, count(DISTINCT id) AS tickets, count(token) AS tokens,
            count(DISTINCT token) AS different
        FROM {TRAINING} LEFT JOIN {TRAINING_TOKENS} USING (id, assignee)
        GROUP BY ROLLUP (assignee) HAVING count(*) > 0"""
    exact = {row["assignee"]: row for row in rows_of(run_sql(sql, data_dir))}
    rows = rows_of(features.approx_vocabulary_size(spark, data_dir))
    assert len(rows) == len(exact)
    for row in rows:
        expected = exact[row["assignee"]]
        assert (row["tickets"], row["tokens"]) == (
            expected["tickets"],
            expected["tokens"],
        )
        assert row["distinct_tokens"] == pytest.approx(expected["different"], rel=0.05)


def test_frequent_words_are_included_and_rare_words_excluded(spark, data_dir):
    sql = f"""SELECT month, word, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY month)::INT AS total
        FROM (SELECT {utc_date_trunc("month", "received_at")} AS month, unnest({words("clean")}) AS word
            FROM {cleaned(DISTINCT_MESSAGES)}) GROUP BY month, word"""
    exact = {
        (row["month"], row["word"]): row for row in rows_of(run_sql(sql, data_dir))
    }
    rows = rows_of(cleaning.approx_frequent_words(spark, data_dir))
    actual = {(row["month_start"], row["word"]): row for row in rows}
    assert actual.keys() >= {
        key for key, row in exact.items() if row["n"] >= 0.005 * row["total"]
    }
    for key, row in actual.items():
        count = exact[key]["n"]
        total = exact[key]["total"]
        assert row["month_words"] == total and count >= 0.004 * total
        assert abs(row["occurrences"] - count) <= 0.001 * total
