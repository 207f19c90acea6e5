"""Models that score an assignee by an intercept plus a weighted sum of TF-IDF values."""

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    rint,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    try_add,
    unwrap_udt,
    zip_with,
)

from deskroute.functions.arrays import constant_array, first_position, let, sum_of
from deskroute.models.base import Model
from deskroute.operators.features import TICKET_BUCKET, Hashing, explode_terms
from deskroute.runtime import limits
from deskroute.runtime.sizing import collect_bounded
from deskroute.runtime.workspace import materialize

NAIVE_BAYES = "naive-bayes"
ONE_VS_REST = "one-vs-rest"

# Weights are quantized to multiples of this step (about 1e-12) for scoring. Their sums are then
# exact for tickets of typical length, so ties are preserved regardless of summation order.
WEIGHT_STEP = 2.0**-40

# Parameters are stored in chunks of this many values per row, regardless of the model's shape.
_NUMBERS_PER_ROW = 65_536


def fits_in_memory(spark: SparkSession, weight_counts: Sequence[int]) -> bool:
    """Return whether models of these sizes fit both the total and the per-task weight limit."""
    total_fits = sum(weight_counts) <= limits.MAX_MODEL_WEIGHTS.of(spark)
    return total_fits and max(weight_counts, default=0) <= limits.MAX_TASK_WEIGHTS.of(
        spark
    )


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + e^value)`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def _normalized_probability(
    score: Column, scores: Column, log_weight: Callable[[Column], Column]
) -> Column:
    return let(
        log_weight(score),
        lambda offset: 1 / sum_of(scores, lambda x: exp(log_weight(x) - offset)),
    )


def normalized_sigmoid(margin: Column, margins: Column) -> Column:
    """Return the sigmoid of ``margin`` divided by the sum of the sigmoids of all ``margins``."""
    return _normalized_probability(margin, margins, lambda value: -softplus(-value))


def _affine_map(weights: np.ndarray, intercepts: np.ndarray) -> NaiveBayesModel:
    """Build a JVM transformer whose raw prediction is ``weights @ features + intercepts``.

    Spark ML has no transformer for an arbitrary matrix, but its multinomial Naive Bayes model
    computes exactly this expression, so the weights and intercepts are wrapped in one.
    """
    java_model = NaiveBayesModel._new_java_obj(
        "org.apache.spark.ml.classification.NaiveBayesModel",
        "affine_map",
        DenseVector(intercepts),
        DenseMatrix(*weights.shape, weights.ravel(order="F")),
        DenseMatrix(0, 0, []),
    )
    return NaiveBayesModel(java_model).setProbabilityCol("").setPredictionCol("")


class ScoringModel(Model):
    """A model that predicts the highest-scoring assignee, breaking ties by lowest label."""

    @abstractmethod
    def scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array column of all assignees' scores, indexed by label."""

    @property
    @abstractmethod
    def base_scores(self) -> np.ndarray:
        """The scores of a ticket without tokens."""

    def probability_of(self, score: Column, scores: Column) -> Column:
        """Convert ``score`` to a probability normalized over all ``scores``.

        Naive Bayes scores are log-probabilities up to a constant. One-vs-rest scores are the
        margins of separate regressions; normalizing their probabilities gives a confidence that
        ranks well but is not calibrated.
        """
        if self.algorithm == ONE_VS_REST:
            return normalized_sigmoid(score, scores)
        return _normalized_probability(score, scores, lambda value: value)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        def select_best(scores: Column) -> Column:
            top = array_max(scores)
            return self.choice(
                first_position(scores, top), self.probability_of(top, scores)
            )

        return self.scores(df, output_col).withColumn(
            output_col, let(col(output_col), select_best)
        )

    def candidates(self, df: DataFrame, k: int, output_col: str) -> DataFrame:
        """Add the top ``k`` as an array of ``label``, ``assignee`` and ``probability`` structs."""

        def select_top_k(scores: Column) -> Column:
            ranked = sort_array(
                transform(
                    scores, lambda s, i: struct((-s).alias("cost"), i.alias("label"))
                )
            )
            return transform(
                F.slice(ranked, 1, k),
                lambda candidate: self.choice(
                    candidate.label, self.probability_of(-candidate.cost, scores)
                ).withField("label", candidate.label),
            )

        return self.scores(df, output_col).withColumn(
            output_col, let(col(output_col), select_top_k)
        )


@dataclass(frozen=True, eq=False)
class LinearModel(ScoringModel):
    """An in-memory model small enough to serialize with each task, so scoring needs no shuffle.

    ``coefficients`` has one row per label and one column per bucket.
    """

    idf: np.ndarray
    intercepts: np.ndarray
    coefficients: np.ndarray

    @property
    def weights_per_task(self) -> int:
        return self.coefficients.size

    @property
    def base_scores(self) -> np.ndarray:
        return _quantize_weights(self.intercepts)

    def scores(self, df: DataFrame, output_col: str) -> DataFrame:
        transformer = _affine_map(
            _quantize_weights(self.coefficients * self.idf), self.base_scores
        )
        transformer.setFeaturesCol(self.hashing.column).setRawPredictionCol(output_col)
        scored_df = transformer.transform(self.hashing.apply(df))
        return scored_df.withColumn(output_col, vector_to_array(output_col))

    def table_rows(self, spark: SparkSession, first_label: int = 0) -> DataFrame:
        """Return the model as :class:`TableModel` rows, with labels starting at ``first_label``."""
        matrix = np.column_stack([self.intercepts, self.coefficients])
        labels, col_indices = np.indices(matrix.shape, np.int32).reshape(2, -1)
        data = {
            "label": labels + first_label,
            "bucket": col_indices + TICKET_BUCKET,
            "idf": np.append(1.0, self.idf)[col_indices],
            "coefficient": matrix.ravel(),
        }
        return spark.createDataFrame(pa.table(data))

    def parameters(self, spark: SparkSession) -> DataFrame:
        arrays = {
            "idf": self.idf,
            "intercepts": self.intercepts,
            "coefficients": self.coefficients,
        }
        chunks = [
            (name, start, array.ravel()[start : start + _NUMBERS_PER_ROW])
            for name, array in arrays.items()
            for start in range(0, array.size, _NUMBERS_PER_ROW)
        ]
        columns = [list(column) for column in zip(*chunks, strict=True)]
        return spark.createDataFrame(
            pa.table(columns, names=["array", "start", "numbers"])
        )

    @classmethod
    def restore(
        cls,
        algorithm: str,
        hashing: Hashing,
        class_sizes: dict[str, int],
        params_df: DataFrame,
    ) -> "LinearModel":
        chunks = (
            collect_bounded(params_df, "pieces of a model")
            .to_pandas()
            .sort_values("start")
        )
        arrays = {
            name: np.concatenate([*rows.numbers])
            for name, rows in chunks.groupby("array")
        }
        matrix = arrays["coefficients"].reshape(len(class_sizes), hashing.width)
        return cls(
            algorithm, hashing, class_sizes, arrays["idf"], arrays["intercepts"], matrix
        )


@dataclass(frozen=True, eq=False)
class TableModel(ScoringModel):
    """A model too large for one task, stored as a DataFrame and joined to tickets for scoring.

    ``table`` has ``label``, ``bucket``, ``idf`` and ``coefficient`` for every label and bucket;
    the intercepts are the coefficients of :data:`TICKET_BUCKET`.
    """

    table: DataFrame

    row_wise: ClassVar[bool] = False

    @property
    def weights_per_task(self) -> int:
        return 0

    @cached_property
    def base_scores(self) -> np.ndarray:
        intercepts_df = self.table.where(col("bucket") == TICKET_BUCKET)
        return _quantize_weights(
            collect_bounded(intercepts_df, "assignees")
            .sort_by("label")["coefficient"]
            .to_numpy()
        )

    @cached_property
    def _weights_by_bucket(self) -> DataFrame:
        """One row per bucket, materialized so Spark can handle join skew from frequent terms."""
        weight = rint(col("coefficient") * col("idf") / WEIGHT_STEP) * WEIGHT_STEP
        by_label = sort_array(collect_list(struct("label", weight.alias("weight"))))
        by_bucket = self.table.where(col("bucket") != TICKET_BUCKET).groupBy("bucket")
        return materialize(
            by_bucket.agg(by_label["weight"].alias("weights")), "weights"
        )

    def in_memory(self) -> LinearModel:
        """Collect the whole model to the driver, for formats that require in-memory arrays."""
        sorted_table = self.table.toArrow().sort_by(
            [("label", "ascending"), ("bucket", "ascending")]
        )
        matrix = (
            sorted_table["coefficient"].to_numpy().reshape(len(self.class_sizes), -1)
        )
        arrays = (
            sorted_table["idf"].to_numpy()[1 : matrix.shape[1]],
            matrix[:, 0],
            matrix[:, 1:],
        )
        return LinearModel(self.algorithm, self.hashing, self.class_sizes, *arrays)

    def scores(self, df: DataFrame, output_col: str) -> DataFrame:
        features_col = self.hashing.column
        keyed_df = self.hashing.apply(df).withColumn(
            "text_key", sha2(to_json(unwrap_udt(col(features_col))), 256)
        )
        deduped_df = keyed_df.select("text_key", features_col).dropDuplicates(
            ["text_key"]
        )
        scores_df = (
            explode_terms(deduped_df, features_col, "text_key")
            .join(self._weights_by_bucket, "bucket")
            .select("text_key", "value", posexplode("weights").alias("label", "weight"))
            .groupBy("text_key", "label")
            .agg(F.sum(col("value") * col("weight")).alias("score"))
            .groupBy("text_key")
            .agg(
                sort_array(collect_list(struct("label", "score")))["score"].alias(
                    output_col
                )
            )
        )
        # Materialize the scores so Spark can handle join skew from heavily duplicated texts.
        joined_df = keyed_df.join(
            materialize(scores_df, "scores"), "text_key", "left"
        ).drop("text_key")
        base = constant_array(self.base_scores, "double")
        return joined_df.withColumn(
            output_col, coalesce(zip_with(base, output_col, try_add), base)
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        return self.table

    @classmethod
    def restore(
        cls,
        algorithm: str,
        hashing: Hashing,
        class_sizes: dict[str, int],
        params_df: DataFrame,
    ) -> "TableModel":
        return cls(algorithm, hashing, class_sizes, params_df)


def _quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / WEIGHT_STEP) * WEIGHT_STEP
