"""Batch jobs for routing a ticket backlog."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskroute.errors import EmptyCorpus
from deskroute.models.base import Model
from deskroute.models.corpus import EVERYTHING, Corpus, Split
from deskroute.models.naive_bayes import NaiveBayes
from deskroute.models.tree_growth import DecisionTree, RandomForest
from deskroute.models.validation import fold_by_id
from deskroute.operators.cleaning import StopList
from deskroute.operators.routing import Backlog, flatten, nest_ticket_columns, route
from deskroute.plans.builds import build
from deskroute.plans.evaluation import NAIVE_BAYES_GRID
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables
from deskroute.sources.versioned_table import replace_table

logger = logging.getLogger(__name__)

ROUTING_RESULT_COLUMNS = ("message_id", "id", "assignee", "probability")


def fit_default_model(tables: Tables) -> Model | None:
    """Fit Naive Bayes on all training rows, or return None if there are none."""
    return NaiveBayes().fit(tables.training_rows())


def route_backlog(
    tickets: DataFrame, model: Model | None, stop_list: StopList, output_path: str
) -> DataFrame:
    """Route tickets and write them to ``output_path`` as nested records of ticket and probability.

    Requires no shuffle. A rerun overwrites the table.
    """
    return replace_table(
        nest_ticket_columns(route(tickets, model, stop_list)), output_path
    )


def route_shared_backlog(backlog: Backlog, model: Model, output_path: str) -> DataFrame:
    """Like :func:`route_backlog`, but for a backlog shared by several models."""
    return replace_table(nest_ticket_columns(backlog.route(model)), output_path)


def route_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an assignee and probability for each incoming ticket with the default model."""
    tables = Tables(spark, data_dir)
    output_path = new_scratch_dir(spark, "routed")
    model = fit_default_model(tables)
    return flatten(
        route_backlog(tables.incoming(), model, tables.stop_list(), output_path)
    )


def create_serving_store(spark: SparkSession, model: Model | None) -> ModelStore:
    """Create a model store, then save and publish the model if one is given."""
    store = ModelStore(spark, new_scratch_dir(spark, "models"))
    if model:
        store.publish(store.save(model.algorithm, model))
    return store


def route_with_served_model(tables: Tables, store: ModelStore) -> DataFrame:
    """Route incoming tickets with the store's active model and return the written predictions."""
    output_path = new_scratch_dir(tables.spark, "routed")
    routed = route_backlog(
        tables.incoming(), store.load_served(), tables.stop_list(), output_path
    )
    return flatten(routed).select(*ROUTING_RESULT_COLUMNS)


def route_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a decision tree, then route the incoming tickets with it."""
    tables = Tables(spark, data_dir)
    store = create_serving_store(spark, DecisionTree().fit(tables.training_rows()))
    return route_with_served_model(tables, store)


def route_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload a random forest, then route the incoming tickets with it."""
    tables = Tables(spark, data_dir)
    store = create_serving_store(spark, RandomForest().fit(tables.training_rows()))
    return route_with_served_model(tables, store)


def route_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune Naive Bayes, refit and publish the best model, and route tickets with it."""
    tables = Tables(spark, data_dir)
    store = ModelStore(spark, new_scratch_dir(spark, "models"))
    learner = NaiveBayes()
    try:
        default_index = NAIVE_BAYES_GRID.index(learner)
        result = build(
            tables.labeled,
            store,
            NAIVE_BAYES_GRID,
            fold=fold_by_id(),
            untuned=default_index,
        )
    except EmptyCorpus as error:
        logger.warning("nothing was built: %s", error)
    else:
        store.publish(result.saved)
        learner = result.learner
    return route_with_served_model(tables, store).withColumns(
        {"width": lit(learner.hashing.width), "smoothing": lit(learner.smoothing)}
    )


def load_model_and_route(
    spark: SparkSession,
    data_dir: str,
    older_until: datetime = datetime(2024, 1, 1, tzinfo=UTC),
    requests: tuple[str, ...] = (NaiveBayes.algorithm, "missing-model"),
) -> DataFrame:
    """Serve stored models by name, without retraining.

    Saves an older and a current model under the same name, then requests each name in ``requests``.
    A name resolves to its latest saved version; an unknown name leaves the active model unchanged.
    """
    tables = Tables(spark, data_dir)
    learner = NaiveBayes()
    store = ModelStore(spark, new_scratch_dir(spark, "models"))
    corpus = Corpus.hashed(tables.tokenized(), part=col("created_at") >= older_until)
    models = learner.fit_each(
        corpus, {"older": Split(frozenset([0])), "current": EVERYTHING}
    )
    for model in models.values():
        store.save(learner.algorithm, model)
    for name in requests:
        store.serve(name)
    served = store.served()
    model_name = lit(served.name if served else None).cast("string").alias("model_name")
    routed = route_with_served_model(tables, store)
    return routed.select("message_id", "id", model_name, "assignee", "probability")
