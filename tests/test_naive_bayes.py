"""Compare Naive Bayes with Spark ML, and the table-backed model with the in-memory model."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, classification
from pyspark.ml.feature import IDF, HashingTF, StringIndexer, Tokenizer

from deskroute.models.linear import LinearModel, TableModel
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.operators.cleaning import StopList
from deskroute.operators.features import Hashing
from deskroute.operators.routing import route
from deskroute.plans import (
    dispatch,
    dispatch_sql,
    evaluation,
    evaluation_sql,
    routing,
    routing_sql,
)
from deskroute.runtime import limits
from deskroute.schemas import TICKET_SCHEMA
from deskroute.sources.tables import Tables
from tests.awkward import ticket
from tests.support import assert_matches_sql, make_df, rows_of, session_settings


def test_parameters_match_spark_ml(spark, sample):
    training_df = Tables(spark, sample).training_rows()
    stages = [
        StringIndexer(inputCol="assignee", outputCol="label"),
        Tokenizer(inputCol="description", outputCol="tokens"),
        HashingTF(numFeatures=500, inputCol="tokens", outputCol="terms"),
        IDF(inputCol="terms", outputCol="features"),
        classification.NaiveBayes(smoothing=0.3),
    ]
    indexer, _, _, idf_model, spark_ml_model = (
        Pipeline(stages=stages).fit(training_df).stages
    )
    model = NaiveBayes(Hashing(500), smoothing=0.3).fit(training_df)
    assert model.assignees == indexer.labels
    np.testing.assert_allclose(model.idf, idf_model.idf.toArray())
    np.testing.assert_allclose(model.intercepts, spark_ml_model.pi.toArray())
    np.testing.assert_allclose(model.coefficients, spark_ml_model.theta.toArray())


def test_tie_between_symmetric_classes_resolves_to_lower_label(spark):
    water_words = ["leak", "pipe", "tap", "meter", "drip"]
    parks_words = ["tree", "lawn", "bench", "pond", "bush"]
    corpus = [
        ticket(1, " ".join(water_words), "water"),
        ticket(2, " ".join(parks_words), "parks"),
    ]
    ambiguous_tickets = [
        ticket(n, " ".join(water_words[:n] + parks_words[-n:] + ["new"] * n))
        for n in range(1, 6)
    ]
    model = NaiveBayes().fit(make_df(spark, corpus, TICKET_SCHEMA))
    routed_rows = rows_of(
        route(make_df(spark, ambiguous_tickets, TICKET_SCHEMA), model, StopList())
    )
    assert {(row["assignee"], row["probability"]) for row in routed_rows} == {
        ("parks", 0.5)
    }


def test_fit_and_route_handle_nulls_and_extra_columns(spark):
    rows = [ticket(1, "leak", "water"), ticket(2, None, "water"), ticket(3, "tree")]
    raw_df = make_df(spark, rows, TICKET_SCHEMA).selectExpr(
        "*", "id AS tokens", "-id AS choice"
    )
    expected = [
        {**row, "assignee": "water", "probability": 1.0} for row in rows_of(raw_df)
    ]
    assert rows_of(route(raw_df, NaiveBayes().fit(raw_df), StopList())) == expected


def test_smoothing_must_be_positive():
    with pytest.raises(ValueError):
        NaiveBayes(smoothing=0)


@pytest.mark.parametrize("limit", [limits.MAX_COUNT_CELLS, limits.MAX_MODEL_WEIGHTS])
def test_oversized_model_falls_back_to_table_model(spark, awkward, limit):
    training_df = Tables(spark, awkward).training_rows()
    learner = NaiveBayes(Hashing(50))
    assert isinstance(learner.fit(training_df), LinearModel)
    with session_settings(spark, {limit.setting: 10}):
        assert isinstance(learner.fit(training_df), TableModel)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (routing.load_model_and_route, routing_sql.LOAD_MODEL_AND_ROUTE),
        (evaluation.out_of_fold_predictions, evaluation_sql.OUT_OF_FOLD_PREDICTIONS),
        (dispatch.explain_routing, dispatch_sql.EXPLAIN_ROUTING),
    ],
    ids=["stored", "folds", "explained"],
)
def test_results_match_sql_when_broadcast_limits_are_exceeded(spark, awkward, job, sql):
    low_limits = {
        limits.MAX_COUNT_CELLS.setting: 10,
        limits.MAX_INLINE_STOP_WORDS.setting: 2,
    }
    with session_settings(spark, low_limits):
        assert_matches_sql(job(spark, awkward), sql, awkward)
