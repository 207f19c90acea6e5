"""Compare the logistic regression models with brute-force results and Spark ML."""

import math
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from deskroute.models.corpus import Corpus
from deskroute.models.descent import Minimizer
from deskroute.models.linear import ONE_VS_REST, LinearModel, TableModel
from deskroute.models.logistic import OneVsRest, BinaryProblem
from deskroute.models.validation import TRAINING_SPLITS, fold_by_id
from deskroute.operators.cleaning import StopList
from deskroute.operators.features import Hashing
from deskroute.operators.routing import route
from deskroute.plans import inspection
from deskroute.plans.features import write_features
from deskroute.runtime import limits
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.tables import Tables
from tests.awkward import make_simple_corpus, ticket
from tests.support import assert_same_rows, make_df, rows_of, session_settings

SMALL_HASHING = Hashing(64)


def entropy(p: float) -> float:
    return -p * math.log(p) - (1 - p) * math.log(1 - p)


def test_minimizer_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    minimum = np.array([3.0, -2.0, 0.01])
    minimizer = Minimizer(np.zeros(3), max_iterations=50, tolerance=1e-12)
    while not minimizer.done:
        offset = minimizer.trial - minimum
        minimizer.report(1 + curvature @ offset**2, 2 * curvature * offset)
    np.testing.assert_allclose(minimizer.point, minimum, atol=1e-5)
    assert len(minimizer.losses) < 50


def test_loss_matches_brute_force_and_is_close_to_spark_ml(spark, sample, tmp_path):
    tables = Tables(spark, sample)
    problem = BinaryProblem("roads", TRAINING_SPLITS[0])
    with Corpus.hashed(
        tables.tokenized(), [SMALL_HASHING], fold_by_id()
    ).cached() as corpus:
        fit = dict(OneVsRest(SMALL_HASHING).regress(corpus, [problem]))[problem]
    features_df = write_features(
        tables.training_rows().filter(fold_by_id() != 0), str(tmp_path), SMALL_HASHING
    )
    features_df = features_df.selectExpr(
        "double(assignee = 'roads') AS label", "features"
    )
    losses = [
        np.logaddexp(
            0,
            (1 - 2 * row.label) * (row.features.dot(fit.coefficients) + fit.intercept),
        )
        for row in features_df.collect()
    ]
    assert fit.losses[-1] == pytest.approx(np.mean(losses))
    spark_ml_losses = (
        LogisticRegression(maxIter=10).fit(features_df).summary.objectiveHistory
    )
    assert fit.losses[0] == pytest.approx(spark_ml_losses[0])
    assert fit.losses[-1] <= spark_ml_losses[-1] * 1.02


def test_confidence_is_numerically_stable_for_extreme_margins(spark):
    def predict(margins):
        class_counts = dict.fromkeys("abc", 1)
        model = LinearModel(
            ONE_VS_REST,
            Hashing(2),
            class_counts,
            np.ones(2),
            np.array(margins),
            np.zeros((3, 2)),
        )
        row = route(
            make_df(spark, [ticket(1, "leak")], TICKET_SCHEMA), model, StopList()
        ).first()
        return row.assignee, pytest.approx(row.probability)

    assert predict([0.0, math.log(3), -math.log(3)]) == ("b", 0.5)
    assert predict([900.0, 2000.0, -900.0]) == ("b", 0.5)
    assert predict([-3000.0, -2000.0, -2000.0]) == ("b", 0.5)


def test_convergence_report(spark, sample):
    rows = rows_of(inspection.one_vs_rest_convergence(spark, sample))
    total = sum(row["tickets"] for row in rows)
    assert total == Tables(spark, sample).training_rows().count()
    for row in rows:
        losses = row["losses"]
        assert (
            row["first_loss"]
            == losses[0]
            == pytest.approx(entropy(row["tickets"] / total))
        )
        assert 0 <= row["last_loss"] == losses[-1] < losses[0]
        assert all(current <= previous for previous, current in pairwise(losses))
        assert row["iterations"] == len(losses) - 1 <= 10
        assert row["iterations"] == 10 or losses[-2] - losses[-1] <= 1e-6


def test_binary_regression_beats_the_base_rate(spark, sample):
    rows = rows_of(inspection.binary_logistic_regression(spark, sample))
    assert all(row["predicted"] == (row["probability"] > 0.5) for row in rows)
    likelihoods = [
        r["probability"] if r["is_target"] else 1 - r["probability"] for r in rows
    ]
    base_rate = np.mean([row["is_target"] for row in rows])
    assert -np.mean(np.log(likelihoods)) <= 0.8 * entropy(base_rate)


def test_single_class_model_always_predicts_that_class(spark, data_dirs):
    data_dir = data_dirs["one_class_one_fold"]
    rows = rows_of(inspection.binary_logistic_regression(spark, data_dir))
    assert [row["predicted"] for row in rows] == [True, True]
    assert inspection.one_vs_rest_convergence(spark, data_dir).isEmpty()


def test_oversized_model_is_fitted_in_batches_with_same_predictions(spark):
    training_df = make_df(spark, make_simple_corpus(), TICKET_SCHEMA)
    learner = OneVsRest(SMALL_HASHING, max_iterations=2)
    with session_settings(spark, {limits.MAX_MODEL_WEIGHTS.setting: 100}):
        table_model = learner.fit(training_df)
    assert isinstance(table_model, TableModel)
    expected = route(training_df, learner.fit(training_df), StopList())
    assert_same_rows(route(training_df, table_model, StopList()), expected)
