"""Export stored models in Spark ML format, loadable with ``CrossValidatorModel.load``.

Spark ML has no public API for creating a fitted stage from existing parameters, so the stages are
built with their JVM constructors and then saved with Spark's native writer.
"""

import math
from dataclasses import dataclass

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer, classification
from pyspark.ml.common import _py2java
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    IndexToString,
    StringIndexer,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import SparkSession

from deskroute.errors import DeskrouteError
from deskroute.models.base import Model
from deskroute.models.linear import NAIVE_BAYES, LinearModel, TableModel
from deskroute.models.tree_growth import DECISION_TREE
from deskroute.models.trees import TreeModel
from deskroute.models.validation import FOLDS, mean_score
from deskroute.runtime.files import Location, unique_name
from deskroute.sources.model_store import ModelStore

PREDICTION_LABEL_COLUMN = "prediction_label"


def export_stored_model(store: ModelStore, name: str, target: str) -> str:
    """Export the latest version of a model unchanged to ``target/name`` and return that path.

    The pipeline takes a cleaned ``description`` and adds the assignee as ``prediction_label``. It
    is written to a staging directory and moved into place once complete. Any existing export is
    backed up under ``target/_previous`` and restored if the move fails.
    """
    model_ref = store.find(name)
    root = Location(store.spark, target)
    notes = store.describe(model_ref)["notes"]
    scores = [
        mean_score(candidate["fold_scores"]) for candidate in notes.get("grid", [])
    ]
    best_score = max((score for score in scores if score is not None), default=math.nan)
    staging_dir = root / "_drafts" / unique_name(name)
    export_dir = root / name
    _to_spark_ml(
        store.spark, store.load(model_ref), best_score
    )._to_java().write().save(staging_dir.path)

    backup_dir = root / "_previous" / unique_name(name)
    try:
        if export_dir.exists():
            export_dir.move_to(backup_dir)
        staging_dir.move_to(export_dir)
    finally:
        if backup_dir.exists() and not export_dir.exists():
            backup_dir.move_to(export_dir)
    return export_dir.path


def _to_spark_ml(
    spark: SparkSession, model: Model, score: float
) -> CrossValidatorModel:
    if model.hashing.legacy:
        raise DeskrouteError(
            "this Spark cannot save a model that uses the hash of Spark 2"
        )
    model = model.in_memory() if isinstance(model, TableModel) else model
    jvm = _Jvm(spark)
    build_stages = _tree_stages if isinstance(model, TreeModel) else _linear_stages
    idf, estimator, classifier = build_stages(jvm, model)

    indexer_params = {
        "inputCol": "assignee",
        "outputCol": "label",
        "handleInvalid": "keep",
    }
    tokenizer = Tokenizer(inputCol="description", outputCol="words")
    hashing_tf = HashingTF(
        numFeatures=model.hashing.width, inputCol="words", outputCol="raw_features"
    )
    idf_estimator = IDF(inputCol="raw_features", outputCol="features")
    label_converter = IndexToString(
        inputCol="prediction", outputCol=PREDICTION_LABEL_COLUMN, labels=model.assignees
    )
    unfitted_stages = [
        StringIndexer(**indexer_params),
        tokenizer,
        hashing_tf,
        idf_estimator,
        estimator,
        label_converter,
    ]

    idf_model = _idf_stage(jvm, idf, sum(model.class_sizes.values()))
    idf_model.setInputCol("raw_features").setOutputCol("features")
    indexer = StringIndexerModel.from_labels(model.assignees, **indexer_params)
    best_model = PipelineModel(
        [indexer, tokenizer, hashing_tf, idf_model, classifier, label_converter]
    )
    return CrossValidatorModel(best_model, [score])._set(
        estimator=Pipeline(stages=unfitted_stages),
        estimatorParamMaps=[{hashing_tf.numFeatures: model.hashing.width}],
        evaluator=MulticlassClassificationEvaluator(),
        numFolds=FOLDS,
        seed=0,
    )


@dataclass(frozen=True)
class _Jvm:
    spark: SparkSession

    def new(self, class_name: str, *args) -> JavaObject:
        """Instantiate a JVM class, named relative to ``org.apache.spark``."""
        return self._class(class_name)(*map(self._convert, args))

    def stage(self, class_name: str, *args) -> JavaObject:
        uid = unique_name(class_name).replace("-", "_")
        return self.new(f"ml.classification.{class_name}", uid, *args)

    def doubles(self, values: np.ndarray) -> JavaObject:
        return self._convert(DenseVector(values)).toArray()

    def longs(self, values: np.ndarray) -> JavaObject:
        long_buffer = self.spark._jvm.java.nio.LongBuffer.allocate(len(values))
        byte_buffer = self.spark._jvm.java.nio.ByteBuffer.wrap(
            values.astype(">i8").tobytes()
        )
        return long_buffer.put(byte_buffer.asLongBuffer()).array()

    def array(self, class_name: str, elements: list[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(
            self._class(class_name), len(elements)
        )
        array[:] = elements
        return array

    def _class(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.spark.{class_name}")

    def _convert(self, value):
        return _py2java(self.spark.sparkContext, value)


def _idf_stage(jvm: _Jvm, idf: np.ndarray, num_docs: int) -> IDFModel:
    doc_freq = np.maximum(np.rint((num_docs + 1) * np.exp(-idf)) - 1, 0)
    idf_vector = jvm.new("mllib.linalg.DenseVector", jvm.doubles(idf))
    mllib_model = jvm.new(
        "mllib.feature.IDFModel", idf_vector, jvm.longs(doc_freq), num_docs
    )
    return IDFModel(jvm.new("ml.feature.IDFModel", IDF().uid, mllib_model))


def _linear_stages(
    jvm: _Jvm, model: LinearModel
) -> tuple[np.ndarray, Estimator, Transformer]:
    if model.algorithm == NAIVE_BAYES:
        theta = DenseMatrix(
            *model.coefficients.shape, model.coefficients.ravel(order="F")
        )
        model_args = DenseVector(model.intercepts), theta, DenseMatrix(0, 0, [])
        fitted = classification.NaiveBayesModel(
            jvm.stage("NaiveBayesModel", *model_args)
        )
        return model.idf, classification.NaiveBayes(), fitted
    java_models = [
        jvm.stage("LogisticRegressionModel", DenseVector(row), float(intercept))
        for row, intercept in zip(model.coefficients, model.intercepts, strict=True)
    ]
    base_classifier = classification.LogisticRegression(maxIter=10)
    binary_models = [
        classification.LogisticRegressionModel(java_model) for java_model in java_models
    ]
    fitted = classification.OneVsRestModel(binary_models)
    return (
        model.idf,
        classification.OneVsRest(classifier=base_classifier),
        fitted._set(classifier=base_classifier),
    )


def _tree_stages(
    jvm: _Jvm, model: TreeModel
) -> tuple[np.ndarray, Estimator, Transformer]:
    num_classes = len(model.class_sizes)
    num_features = model.hashing.width

    def build_subtree(node_index: int) -> JavaObject:
        node = model.nodes[node_index]
        class_counts = np.array(
            [node.tickets.get(label, 0) for label in range(num_classes)]
        )
        impurity_stats = jvm.new(
            "mllib.tree.impurity.GiniCalculator", jvm.doubles(class_counts), node.size
        )
        node_args = float(node.majority), node.impurity
        if node.left is None:
            return jvm.new("ml.tree.LeafNode", *node_args, impurity_stats)
        child_indices = node.left, node.left + 1
        weighted_impurity = sum(
            model.nodes[i].impurity * model.nodes[i].size for i in child_indices
        )
        gain = node.impurity - weighted_impurity / node.size
        split = jvm.new("ml.tree.ContinuousSplit", node.bucket, node.threshold)
        left, right = map(build_subtree, child_indices)
        return jvm.new(
            "ml.tree.InternalNode", *node_args, gain, left, right, split, impurity_stats
        )

    tree_class = "DecisionTreeClassificationModel"
    trees = [
        jvm.stage(tree_class, build_subtree(root), num_features, num_classes)
        for root in range(model.trees)
    ]
    if model.algorithm == DECISION_TREE:
        fitted = classification.DecisionTreeClassificationModel(trees[0])
        return model.idf, classification.DecisionTreeClassifier(), fitted
    tree_array = jvm.array(f"ml.classification.{tree_class}", trees)
    forest = jvm.stage(
        "RandomForestClassificationModel", tree_array, num_features, num_classes
    )
    fitted = classification.RandomForestClassificationModel(forest)._set(
        numTrees=model.trees
    )
    return (
        model.idf,
        classification.RandomForestClassifier(numTrees=model.trees),
        fitted,
    )
