"""Multinomial Naive Bayes over hashed TF-IDF, the default classifier.

An assignee's total TF-IDF in a bucket is its total term count there times the bucket's IDF. The
whole model can therefore be derived from additive counts: one pass over the corpus yields the IDF
and the models for every fold and smoothing value, and new tickets can be added incrementally.

With N tickets, K assignees, width W and smoothing a, an assignee with n tickets, weight S in a
bucket and weight T in all buckets has

    log_prior = ln((n + a) / (N + aK))        log_likelihood = ln((S + a) / (T + aW))
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, posexplode

from deskroute.functions.arrays import constant_array
from deskroute.models.base import Learner
from deskroute.models.corpus import EVERYTHING, Corpus, Split, TermCounts
from deskroute.models.linear import (
    NAIVE_BAYES,
    LinearModel,
    ScoringModel,
    TableModel,
    fits_in_memory,
)
from deskroute.operators.features import TICKET_BUCKET, roll_up_counts
from deskroute.runtime.sizing import create_local_df
from deskroute.runtime.workspace import materialize
from deskroute.schemas import DOUBLE, INT, TEXT, make_schema


@dataclass(frozen=True)
class NaiveBayes(Learner):
    smoothing: float = 1.0

    algorithm: ClassVar[str] = NAIVE_BAYES
    single_pass: ClassVar[bool] = True

    def __post_init__(self) -> None:
        if self.smoothing <= 0:
            raise ValueError(
                "smoothing must be positive, or one unseen word rules a class out"
            )

    def fit_splits(self, corpus: Corpus, splits: Sequence[Split]) -> list[ScoringModel]:
        return self.from_counts(corpus.counts(self.hashing), splits)

    def from_counts(
        self, counts: TermCounts, splits: Sequence[Split]
    ) -> list[ScoringModel]:
        """Build one model per split, in memory if they all fit and as tables otherwise."""
        weight_counts = [
            self.hashing.width * len(counts.class_sizes(split)) for split in splits
        ]
        in_memory = counts.cells is not None and fits_in_memory(
            counts.spark, weight_counts
        )
        build_model = self._in_memory if in_memory else self._as_table
        return [build_model(counts, split) for split in splits]

    def parameter_table(
        self, counts: TermCounts, split: Split = EVERYTHING
    ) -> DataFrame:
        """Return the parameters as one row per assignee and bucket, including unused buckets."""
        sizes = counts.class_sizes(split)
        width = self.hashing.width
        classes_df = create_local_df(
            counts.spark,
            zip(
                sizes, range(len(sizes)), self._log_priors(sizes).tolist(), strict=True
            ),
            make_schema(assignee=TEXT, label=INT, log_prior=DOUBLE),
        )
        buckets = posexplode(constant_array(counts.idf(split), "double")).alias(
            "bucket", "idf"
        )
        counts_df = roll_up_counts(
            counts.table.where(split.holds(col("part"))), "assignee"
        )
        weight = col("term_count") * col("idf")
        class_weight = F.sum(weight).over(Window.partitionBy("assignee"))
        likelihood = (weight + self.smoothing) / (class_weight + self.smoothing * width)
        return (
            classes_df.select("*", buckets)
            .join(counts_df.drop("doc_freq"), ["assignee", "bucket"], "left")
            .fillna(0, "term_count")
            .withColumn("log_likelihood", log(likelihood))
        )

    def _log_priors(self, class_sizes: dict[str, int]) -> np.ndarray:
        smoothed = np.array(list(class_sizes.values()), dtype=float) + self.smoothing
        return np.log(smoothed / smoothed.sum())

    def _in_memory(self, counts: TermCounts, split: Split) -> LinearModel:
        sizes = counts.class_sizes(split)
        idf = counts.idf(split)
        width = self.hashing.width
        cells = split.select(counts.cells)
        cells = cells[cells["bucket"] != TICKET_BUCKET]
        flat_indices = (
            pd.Index(sizes).get_indexer(cells["assignee"]) * width + cells["bucket"]
        )
        term_counts = np.bincount(flat_indices, cells["term_count"], len(sizes) * width)
        smoothed = term_counts.reshape(len(sizes), width) * idf + self.smoothing
        # Sum in sorted order so classes with the same weights get identical floating-point totals.
        totals = np.sort(smoothed, axis=1).sum(axis=1, keepdims=True)
        log_priors = self._log_priors(sizes)
        log_likelihoods = np.log(smoothed / totals)
        return LinearModel(
            self.algorithm, self.hashing, sizes, idf, log_priors, log_likelihoods
        )

    def _as_table(self, counts: TermCounts, split: Split) -> TableModel:
        params_df = self.parameter_table(counts, split)
        likelihoods_df = params_df.select(
            "label", "bucket", "idf", col("log_likelihood").alias("coefficient")
        )
        priors_df = params_df.where(col("bucket") == 0).select(
            "label", lit(TICKET_BUCKET), lit(1.0), "log_prior"
        )
        model_df = materialize(likelihoods_df.union(priors_df), "model")
        return TableModel(
            self.algorithm, self.hashing, counts.class_sizes(split), model_df
        )
