"""Model import and export between this library and native Spark ML, without retraining."""

import logging
from functools import reduce

from pyspark.ml.classification import OneVsRestModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_max, col, lit

from deskroute.errors import DeskrouteError, EmptyCorpus
from deskroute.functions.arrays import let
from deskroute.models.algorithms import ALGORITHMS
from deskroute.models.linear import ONE_VS_REST, normalized_sigmoid
from deskroute.operators.cleaning import as_tokens, with_clean_words
from deskroute.operators.routing import Backlog, flatten, predict
from deskroute.plans.builds import SharedCorpus, retrain
from deskroute.plans.routing import ROUTING_RESULT_COLUMNS, route_shared_backlog
from deskroute.runtime.sizing import collect_distinct_values, create_local_df
from deskroute.runtime.workspace import materialize, new_scratch_dir
from deskroute.schemas import DOUBLE, LONG, TEXT, make_schema
from deskroute.sources.exported_models import (
    PREDICTION_LABEL_COLUMN,
    export_stored_model,
)
from deskroute.sources.legacy_models import import_model, extract_archive
from deskroute.sources.model_store import ModelStore
from deskroute.sources.tables import Tables

logger = logging.getLogger(__name__)

_ROUTING_FIELDS = {
    "message_id": LONG,
    "id": LONG,
    "assignee": TEXT,
    "probability": DOUBLE,
}
_LEGACY_ROUTING_SCHEMA = make_schema(model_id=LONG, **_ROUTING_FIELDS)
_EXPORT_COMPARISON_SCHEMA = make_schema(
    algorithm=TEXT, **_ROUTING_FIELDS, own_assignee=TEXT, own_probability=DOUBLE
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_LARGEST_COMPILED_METHOD = 8000


def load_legacy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the incoming tickets with each zipped model saved by the legacy system.

    Archives are collected to the driver one at a time. Unreadable or incomplete archives are
    logged and skipped.
    """
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "migration")
    archives_df = tables.read("legacy_models")
    backlog = Backlog(tables.incoming(), tables.stop_list())
    routed_dfs = [create_local_df(spark, [], _LEGACY_ROUTING_SCHEMA)]
    for model_id in collect_distinct_values(archives_df, "model_id"):
        try:
            archive = archives_df.filter(col("model_id") == model_id).first().archive
            extract_archive(spark, archive, f"{scratch_dir}/models/{model_id}")
            model = import_model(spark, f"{scratch_dir}/models/{model_id}")
        except DeskrouteError as error:
            logger.warning("model %d is left out: %s", model_id, error)
            continue
        routed_df = route_shared_backlog(
            backlog, model, f"{scratch_dir}/routed/{model_id}"
        )
        routed_dfs.append(
            flatten(routed_df).select(
                lit(model_id).cast("long"), *ROUTING_RESULT_COLUMNS
            )
        )
    return reduce(DataFrame.union, routed_dfs)


def score_with_exported_model(cleaned_df: DataFrame, model_dir: str) -> DataFrame:
    """Score cleaned descriptions with native Spark ML, adding ``assignee`` and ``probability``."""
    pipeline = CrossValidatorModel.load(model_dir).bestModel
    columns = cleaned_df.columns
    # Transform on the JVM because PySpark's one-vs-rest calls a Python UDF per row and class.
    scored_df = DataFrame(
        pipeline._to_java().transform(cleaned_df._jdf), cleaned_df.sparkSession
    )
    probability = array_max(vector_to_array("probability"))
    if any(isinstance(stage, OneVsRestModel) for stage in pipeline.stages):
        margins = vector_to_array("rawPrediction")
        probability = let(
            margins, lambda scores: normalized_sigmoid(array_max(scores), scores)
        )
    return scored_df.select(*columns, PREDICTION_LABEL_COLUMN, probability).toDF(
        *columns, "assignee", "probability"
    )


def export_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export all four algorithms, then compare exported and original predictions."""
    tables = Tables(spark, data_dir)
    scratch_dir = new_scratch_dir(spark, "export")
    store = ModelStore(spark, f"{scratch_dir}/models")
    try:
        with SharedCorpus(tables.labeled_version) as shared_corpus:
            builds = (
                retrain(tables.labeled, store, name, shared=shared_corpus)
                for name in ALGORITHMS
            )
            models = [build.model for build in builds]
    except EmptyCorpus as error:
        logger.warning("nothing was exported: %s", error)
        return create_local_df(spark, [], _EXPORT_COMPARISON_SCHEMA)
    cleaned_df = with_clean_words(tables.incoming(), tables.stop_list()).select(
        "message_id",
        "id",
        array_join("words", " ").alias("description"),
        as_tokens(col("words")).alias("tokens"),
    )
    for model in models:
        cleaned_df = model.hashing.apply(cleaned_df)
    cleaned_df = materialize(cleaned_df.drop("tokens"), "cleaned")
    comparison_dfs = [create_local_df(spark, [], _EXPORT_COMPARISON_SCHEMA)]
    for model in models:
        export_dir = export_stored_model(
            store, model.algorithm, f"{scratch_dir}/exported"
        )
        scored_df = score_with_exported_model(
            predict(cleaned_df, model, "own"), export_dir
        )
        result_df = scored_df.select(
            lit(model.algorithm), *ROUTING_RESULT_COLUMNS, "own.*"
        ).toDF(*_EXPORT_COMPARISON_SCHEMA.names)
        comparison_dfs.append(
            _materialize_without_codegen(result_df)
            if model.algorithm == ONE_VS_REST
            else result_df
        )
    return reduce(DataFrame.union, comparison_dfs)


def _materialize_without_codegen(scored_df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, skipping whole-stage codegen for methods too large to JIT-compile.

    Spark ML's one-vs-rest hits this limit because it adds one step per assignee to the plan.
    """
    conf = scored_df.sparkSession.conf
    original_limit = conf.get(_METHOD_LIMIT_SETTING)
    conf.set(_METHOD_LIMIT_SETTING, _LARGEST_COMPILED_METHOD)
    try:
        return materialize(scored_df, "scored")
    finally:
        conf.set(_METHOD_LIMIT_SETTING, original_limit)
