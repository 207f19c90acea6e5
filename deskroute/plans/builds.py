"""Model build pipeline: read labelled tickets, cross-validate, refit, save, evaluate and publish."""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from deskroute.errors import EmptyCorpus
from deskroute.models.algorithms import DEFAULT_ALGORITHM, get_learner
from deskroute.models.base import Learner, Model
from deskroute.models.corpus import EVERYTHING, Corpus
from deskroute.models.linear import NAIVE_BAYES, ONE_VS_REST
from deskroute.models.tree_growth import DECISION_TREE, RANDOM_FOREST
from deskroute.models.validation import (
    TRAINING_SPLITS,
    best_candidate,
    fold_scores,
    held_out_counts,
    mean_score,
    random_fold,
)
from deskroute.operators.cleaning import StopList, with_clean_tokens
from deskroute.operators.features import training_rows, with_tokens
from deskroute.operators.metrics import METRICS, measure
from deskroute.operators.routing import prediction_columns, predict
from deskroute.runtime.sizing import create_local_df, repartition_if_small
from deskroute.runtime.workspace import new_scratch_dir
from deskroute.schemas import DOUBLE, LONG, TEXT, make_schema
from deskroute.sources.build_log import BuildLog, SessionLog, read_build_log
from deskroute.sources.model_store import ModelStore, SavedModelRef
from deskroute.sources.tables import Tables

logger = logging.getLogger(__name__)

DEFAULT_SESSION_ID = 10_000

BUILD_REPORT_SCHEMA = make_schema(
    algorithm=TEXT,
    training_rows=LONG,
    classes=LONG,
    **dict.fromkeys(METRICS, DOUBLE),
    cv_f_measure=DOUBLE,
)

# Reads the labelled table. Called on every build so a long-running service sees current data.
SourceReader = Callable[[], DataFrame]


@dataclass(frozen=True)
class Build:
    """A saved model with its training metrics (``measures``) and cross-validation score."""

    model: Model
    saved: SavedModelRef
    learner: Learner
    measures: dict[str, float | None]
    cv_f_measure: float | None

    def report(self) -> dict:
        """Return a build summary matching :data:`BUILD_REPORT_SCHEMA`."""
        class_sizes = self.model.class_sizes
        return {
            "algorithm": self.model.algorithm,
            "training_rows": sum(class_sizes.values()),
            "classes": len(class_sizes),
            **self.measures,
            "cv_f_measure": self.cv_f_measure,
        }


class SharedCorpus:
    """Caches hashed rows and their counts for reuse across builds within a ``with`` block.

    ``version`` must return a different value whenever the labelled table changes, which
    invalidates the cache.
    """

    def __init__(self, version: Callable[[], object]):
        self.version = version
        self._corpus: Corpus | None = None
        self._made_from: tuple | None = None

    def __enter__(self) -> "SharedCorpus":
        return self

    def __exit__(self, *_) -> None:
        self._release()

    def reuse(self, corpus: Corpus, cache_key: tuple) -> Corpus:
        """Return the cached corpus if ``cache_key`` matches; otherwise cache and return ``corpus``."""
        if cache_key != self._made_from:
            self._release()
            corpus.rows.persist()
            self._corpus, self._made_from = corpus, cache_key
        return self._corpus

    def _release(self) -> None:
        if self._corpus is not None:
            self._corpus.rows.unpersist()
        self._corpus = self._made_from = None


def build(
    read_source: SourceReader,
    store: ModelStore,
    grid: Sequence[Learner],
    log: BuildLog | None = None,
    fold: Column | None = None,
    untuned: int = 0,
    stop_list: StopList | None = None,
    shared: SharedCorpus | None = None,
) -> Build:
    """Cross-validate the learners in ``grid`` and save the best, refitted on all training rows.

    The model is saved under its algorithm's name but not published. Folds are random unless
    ``fold`` is given. If the corpus is too small to hold out a fold, ``grid[untuned]`` is used.
    Training uses the raw descriptions unless a ``stop_list`` is given, in which case they are
    cleaned as in routing.

    The text is read and hashed once, and the final model is trained in the same passes as the fold
    models. Pass ``shared`` to reuse the hashed corpus across builds of an unchanged table.
    """
    log = log or BuildLog()
    log.stage("initialize")
    hashings = [learner.hashing for learner in grid]
    log.stage("read")
    version = shared.version() if shared else None
    labeled_df = read_source()
    log.stage("collect")
    training_df = training_rows(repartition_if_small(labeled_df))
    log.stage("load")
    if training_rows(labeled_df).isEmpty():
        raise EmptyCorpus("the labelled table has no row with an assignee")
    log.stage("extract_features")
    fold_expr = random_fold(training_df) if fold is None else fold
    tokenized_df = (
        with_clean_tokens(training_df, stop_list)
        if stop_list
        else with_tokens(training_df)
    )
    corpus = Corpus.hashed(tokenized_df, hashings, fold_expr)
    if shared:
        corpus = shared.reuse(
            corpus, (read_source, version, set(hashings), str(fold), stop_list)
        )
    with nullcontext() if shared else corpus.cached():
        corpus.count_together(hashings)
        log.stage("build")
        fitted_models = [
            learner.fit_each(corpus, {**TRAINING_SPLITS, "all": EVERYTHING})
            for learner in grid
        ]
        refitted_models = [models.pop("all") for models in fitted_models]
        log.stage("cross_validate")
        scores = fold_scores(held_out_counts(corpus.rows, fitted_models))
        best_index = best_candidate(scores, default=untuned)
        model = refitted_models[best_index]
        log.stage("store")
        cv_results = [
            {**asdict(learner), "fold_scores": scores.get(i, [])}
            for i, learner in enumerate(grid)
        ]
        model_ref = store.save(
            model.algorithm,
            model,
            {"setting": asdict(grid[best_index]), "grid": cv_results},
        )
        log.stage("analyze")
        predictions_df = predict(corpus.rows, model).select(
            "assignee", *prediction_columns()
        )
        metrics = measure(predictions_df).select(*METRICS).first().asDict()
    result = Build(
        model,
        model_ref,
        grid[best_index],
        metrics,
        mean_score(scores.get(best_index, [])),
    )
    store.file_report(model_ref, result.report())
    log.results(metrics)
    return result


def retrain(
    read_source: SourceReader,
    store: ModelStore,
    algorithm: str = DEFAULT_ALGORITHM,
    log: BuildLog | None = None,
    stop_list: StopList | None = None,
    shared: SharedCorpus | None = None,
) -> Build:
    """Build a model with the given algorithm and publish it once it is fully saved."""
    grid = [get_learner(algorithm)]
    result = build(read_source, store, grid, log, stop_list=stop_list, shared=shared)
    store.publish(result.saved)
    return result


def _retrain_from(
    tables: Tables, algorithm: str, log: BuildLog | None = None
) -> Build | None:
    """Retrain into a new model store. Log a warning and return None if the corpus is empty."""
    store = ModelStore(tables.spark, new_scratch_dir(tables.spark, "models"))
    try:
        return retrain(tables.labeled, store, algorithm, log)
    except EmptyCorpus as error:
        logger.warning("nothing was built: %s", error)
        return None


def _training_predictions(tables: Tables, algorithm: str) -> DataFrame:
    result = _retrain_from(tables, algorithm)
    scored_df = predict(
        with_tokens(tables.training_rows()), result.model if result else None
    )
    return scored_df.select("id", "assignee", *prediction_columns())


def retrain_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain naive Bayes; return one row of counts, training metrics and cross-validation score."""
    result = _retrain_from(Tables(spark, data_dir), NAIVE_BAYES)
    return create_local_df(
        spark, [tuple(result.report().values())] if result else [], BUILD_REPORT_SCHEMA
    )


def retrain_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a decision tree; return its prediction and leaf probability per training row."""
    return _training_predictions(Tables(spark, data_dir), DECISION_TREE)


def retrain_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a random forest; return its prediction and vote share per training row."""
    return _training_predictions(Tables(spark, data_dir), RANDOM_FOREST)


def retrain_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish a one-vs-rest classifier; return its prediction per training row."""
    return _training_predictions(Tables(spark, data_dir), ONE_VS_REST).drop(
        "probability"
    )


def manual_build_log(
    spark: SparkSession, data_dir: str, session_id: int = DEFAULT_SESSION_ID
) -> DataFrame:
    """Run the default build for a user session and return that session's build log."""
    log_dir = new_scratch_dir(spark, "build-log")
    _retrain_from(
        Tables(spark, data_dir),
        DEFAULT_ALGORITHM,
        SessionLog(spark, log_dir, session_id),
    )
    return read_build_log(spark, log_dir, session_id)
