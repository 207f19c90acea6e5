"""Import routing models saved with Spark ML 2.0 or later.

A supported model is a pipeline of label indexer, tokenizer, HashingTF, IDF and one classifier,
saved standalone or as the best model of a cross-validation. No retraining is needed, and the
imported model can be stored, released and served like any other.
"""

import io
import json
import math
import zipfile
import zlib
from collections import deque

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    NaiveBayesModel,
    OneVsRestModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import (
    HashingTF,
    IDFModel,
    IndexToString,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deskroute.errors import DeskrouteError, ModelNotFound
from deskroute.models.base import Model
from deskroute.models.linear import (
    NAIVE_BAYES,
    ONE_VS_REST,
    LinearModel,
    TableModel,
    fits_in_memory,
)
from deskroute.models.tree_growth import DECISION_TREE, RANDOM_FOREST
from deskroute.models.trees import Node, TreeModel
from deskroute.operators.features import Hashing
from deskroute.runtime.files import Location
from deskroute.runtime.workspace import materialize

_FEATURE_STAGES = [StringIndexerModel, Tokenizer, HashingTF, IDFModel]
_TREE_ALGORITHMS = {
    DecisionTreeClassificationModel: DECISION_TREE,
    RandomForestClassificationModel: RANDOM_FOREST,
}


def extract_archive(spark: SparkSession, archive: bytes, folder: str) -> None:
    """Extract a ZIP archive into a new directory, rejecting path traversal."""
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            for name in dict.fromkeys(zip_file.namelist()):
                if ".." in name.split("/") or ":" in name:
                    raise DeskrouteError(
                        f"the archive has a file outside its folder: {name}"
                    )
                if not name.endswith(("/", ".crc")):
                    Location(spark, f"{folder}/{name}").write_new(zip_file.read(name))
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        ValueError,
        RuntimeError,
    ) as error:
        raise DeskrouteError(f"the archive cannot be read: {error}") from error


def import_model(spark: SparkSession, folder: str) -> Model:
    """Import a model from a Spark ML directory. Class sizes were not saved, so they are set to 0.

    A linear model too large to send to every task is converted to a :class:`TableModel`. Raises
    :class:`DeskrouteError` if the directory is missing, incomplete or unreadable.
    """
    try:
        model = _read_pipeline(spark, folder)
    except (PySparkException, Py4JJavaError, ValueError, KeyError, TypeError) as error:
        reason = str(getattr(error, "java_exception", error)).partition("\n")[0]
        raise DeskrouteError(
            f"{folder} is incomplete or unreadable: {reason}"
        ) from error
    if isinstance(model, LinearModel) and not fits_in_memory(
        spark, [model.weights_per_task]
    ):
        weights_df = materialize(model.table_rows(spark), "model")
        return TableModel(model.algorithm, model.hashing, model.class_sizes, weights_df)
    return model


def _read_pipeline(spark: SparkSession, folder: str) -> Model:
    root = Location(spark, folder)
    pipeline_dir = root / "bestModel" if (root / "bestModel").exists() else root
    if not (pipeline_dir / "metadata").exists():
        raise ModelNotFound(f"{folder} holds no Spark ML model")
    stages = PipelineModel.load(pipeline_dir.path).stages
    label_converter = (
        stages.pop() if stages and isinstance(stages[-1], IndexToString) else None
    )
    if [type(stage) for stage in stages[:-1]] != _FEATURE_STAGES or stages[
        2
    ].getBinary():
        raise DeskrouteError(f"{folder} is not a pipeline over hashed TF-IDF")
    indexer, _, hashing_tf, idf_model, classifier = stages

    metadata = (
        spark.read.text(_stage_file_path(pipeline_dir, hashing_tf, "metadata"))
        .first()
        .value
    )
    spark_major_version = int(json.loads(metadata)["sparkVersion"].split(".")[0])
    hashing = Hashing(hashing_tf.getNumFeatures(), legacy=spark_major_version < 3)
    labels = (
        label_converter.getLabels()
        if label_converter and label_converter.isSet("labels")
        else None
    )
    class_sizes = dict.fromkeys(labels or indexer.labels, 0)
    idf = idf_model.idf.toArray()

    if (
        isinstance(classifier, NaiveBayesModel)
        and classifier.getModelType() == "multinomial"
    ):
        priors = classifier.pi.toArray()
        likelihoods = classifier.theta.toArray()
        return LinearModel(NAIVE_BAYES, hashing, class_sizes, idf, priors, likelihoods)
    if isinstance(classifier, OneVsRestModel):
        intercepts = np.array([model.intercept for model in classifier.models])
        coefficients = np.stack(
            [model.coefficients.toArray() for model in classifier.models]
        )
        return LinearModel(
            ONE_VS_REST, hashing, class_sizes, idf, intercepts, coefficients
        )
    if type(classifier) in _TREE_ALGORITHMS:
        nodes = _convert_tree_nodes(
            spark.read.parquet(_stage_file_path(pipeline_dir, classifier, "data")), idf
        )
        return TreeModel(
            _TREE_ALGORITHMS[type(classifier)], hashing, class_sizes, nodes, idf
        )
    raise DeskrouteError(f"the classifier {classifier} cannot be imported")


def _stage_file_path(pipeline_dir: Location, stage: Transformer, name: str) -> str:
    stages_dir = pipeline_dir / "stages"
    folder = next(
        entry for entry in stages_dir.names() if entry.endswith(f"_{stage.uid}")
    )
    return f"{stages_dir.path}/{folder}/{name}"


def _convert_tree_nodes(nodes_df: DataFrame, idf: np.ndarray) -> list[Node]:
    """Return the tree nodes in breadth-first order, converting TF-IDF thresholds to term counts."""
    if "treeID" in nodes_df.columns:
        nodes_df = nodes_df.select("treeID", "nodeData.*")
    else:
        nodes_df = nodes_df.withColumn("treeID", lit(0))
    rows = {(row["treeID"], row["id"]): row for row in nodes_df.toArrow().to_pylist()}
    queue = deque((rows[key], 0) for key in sorted(rows) if key[1] == 0)
    nodes: list[Node] = []
    while queue:
        row, depth = queue.popleft()
        node = Node(
            depth, {label: int(n) for label, n in enumerate(row["impurityStats"]) if n}
        )
        nodes.append(node)
        if row["leftChild"] >= 0:
            node.left, node.bucket = (
                len(nodes) + len(queue),
                row["split"]["featureIndex"],
            )
            node.idf = float(idf[node.bucket])
            (threshold,) = row["split"]["leftCategoriesOrThreshold"]
            node.at_least = _min_count_above(threshold, node.idf)
            for child_id in (row["leftChild"], row["rightChild"]):
                queue.append((rows[row["treeID"], child_id], depth + 1))
    return nodes


def _min_count_above(threshold: float, idf: float) -> int:
    if idf == 0:
        return 0 if threshold < 0 else 2**31 - 1
    count = math.floor(threshold / idf)
    while count * idf <= threshold:
        count += 1
    return count
