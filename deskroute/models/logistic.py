"""One-vs-rest logistic regression, with all assignees trained in shared passes over the corpus.

Spark ML's ``OneVsRest`` fits each assignee and fold separately, so a cross-validated build with K
assignees scans the corpus about 50 * K times. Here a single aggregation per iteration computes the
loss and gradient of every regression in every fold, which reduces that to about 15 scans.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskroute.models import kernels
from deskroute.models.base import Learner
from deskroute.models.corpus import EVERYTHING, Corpus, Split
from deskroute.models.descent import Minimizer
from deskroute.models.linear import (
    ONE_VS_REST,
    LinearModel,
    ScoringModel,
    TableModel,
    fits_in_memory,
)
from deskroute.runtime import limits
from deskroute.runtime.sizing import collect_bounded
from deskroute.runtime.workspace import new_scratch_dir

# Keeps the initial intercept finite when all tickets belong to a single assignee.
_MAX_CLASS_PRIOR = 1 - 1e-12

# Approximate number of feature-length vectors that one regression holds during training.
_VECTORS_PER_FIT = 20


@dataclass(frozen=True)
class BinaryProblem:
    """Binary classification of ``assignee`` versus the rest, over the tickets in ``split``."""

    assignee: str
    split: Split = EVERYTHING


class FittedRegression(NamedTuple):
    """A fitted binary regression. ``losses`` holds the initial and per-iteration mean log loss."""

    intercept: float
    coefficients: np.ndarray
    losses: list[float]


class _FitState:
    """One regression's training state, initialized to zero weights and a log-odds intercept."""

    def __init__(
        self, learner: "OneVsRest", positives: int, tickets: int, idf: np.ndarray
    ):
        prior = min(positives / tickets, _MAX_CLASS_PRIOR)
        initial_params = np.concatenate(
            [[math.log(prior / (1 - prior))], np.zeros_like(idf)]
        )
        self.descent = Minimizer(
            initial_params, learner.max_iterations, learner.tolerance
        )
        self._tickets, self._idf = tickets, idf

    def result(self) -> FittedRegression:
        return FittedRegression(
            self.descent.point[0], self.descent.point[1:], self.descent.losses
        )

    def trial(self) -> tuple[float, np.ndarray]:
        """Return the intercept and IDF-scaled weights to evaluate next."""
        return self.descent.trial[0], self.descent.trial[1:] * self._idf

    def report(self, sums: np.ndarray) -> None:
        """Update the optimizer from the trial's loss and gradient, summed over the corpus."""
        means = sums / self._tickets
        self.descent.report(
            means[0], np.concatenate([means[1:2], means[2:] * self._idf])
        )


@dataclass(frozen=True)
class OneVsRest(Learner):
    """Unregularized logistic regressions with intercepts, predicting by the largest margin."""

    max_iterations: int = 10
    tolerance: float = 1e-6

    algorithm: ClassVar[str] = ONE_VS_REST

    def fit_splits(self, corpus: Corpus, splits: Sequence[Split]) -> list[ScoringModel]:
        counts = corpus.counts(self.hashing)
        split_problems = [
            [BinaryProblem(name, split) for name in counts.class_sizes(split)]
            for split in splits
        ]
        if not fits_in_memory(
            corpus.spark,
            [len(problems) * self.hashing.width for problems in split_problems],
        ):
            return [self._as_table(corpus, problems) for problems in split_problems]
        fits = dict(self.regress(corpus, list(chain.from_iterable(split_problems))))
        return [
            self.combine(corpus, {p: fits[p] for p in problems})
            for problems in split_problems
        ]

    def combine(
        self, corpus: Corpus, fits: dict[BinaryProblem, FittedRegression]
    ) -> LinearModel:
        """Combine regressions fitted on one split into a model whose scores are their margins."""
        counts = corpus.counts(self.hashing)
        split = next(iter(fits)).split
        sizes = counts.class_sizes(split)
        return LinearModel(
            self.algorithm,
            self.hashing,
            {problem.assignee: sizes[problem.assignee] for problem in fits},
            counts.idf(split),
            np.array([fit.intercept for fit in fits.values()]),
            np.stack([fit.coefficients for fit in fits.values()]),
        )

    def regress(
        self, corpus: Corpus, problems: Sequence[BinaryProblem]
    ) -> Iterator[tuple[BinaryProblem, FittedRegression]]:
        """Fit one regression per binary problem, in batches sized to fit in memory."""
        for batch in batched(problems, self._group_size(corpus)):
            yield from zip(batch, self._fit_together(corpus, batch), strict=True)

    def _group_size(self, corpus: Corpus) -> int:
        weights_per_fit = _VECTORS_PER_FIT * self.hashing.width
        return max(limits.MAX_MODEL_WEIGHTS.of(corpus.spark) // weights_per_fit, 1)

    def _as_table(
        self, corpus: Corpus, problems: Sequence[BinaryProblem]
    ) -> TableModel:
        """Fit one split's model, writing each batch of regressions to Parquet before the next."""
        batch_size = self._group_size(corpus)
        model_dir = new_scratch_dir(corpus.spark, "model")
        for index, fits in enumerate(
            batched(self.regress(corpus, problems), batch_size)
        ):
            batch_df = self.combine(corpus, dict(fits)).table_rows(
                corpus.spark, index * batch_size
            )
            batch_df.write.mode("append").parquet(model_dir)
        sizes = corpus.counts(self.hashing).class_sizes(problems[0].split)
        return TableModel(
            self.algorithm, self.hashing, sizes, corpus.spark.read.parquet(model_dir)
        )

    def _fit_together(
        self, corpus: Corpus, problems: Sequence[BinaryProblem]
    ) -> list[FittedRegression]:
        """Fit a batch of regressions, evaluating all unfinished ones in each corpus pass."""
        counts = corpus.counts(self.hashing)
        splits = {problem.split for problem in problems}
        labels = {name: label for label, name in enumerate(counts.class_sizes())}
        sizes = {split: counts.class_sizes(split) for split in splits}
        parts = {split: counts.parts(split) for split in splits}
        idf = {split: counts.idf(split) for split in splits}
        states = [
            _FitState(
                self,
                sizes[p.split][p.assignee],
                sum(sizes[p.split].values()),
                idf[p.split],
            )
            for p in problems
        ]
        train_df = corpus.numbered(self.hashing)
        while trials := [
            kernels.RegressionTrial(
                index, labels[problem.assignee], parts[problem.split], *state.trial()
            )
            for index, (problem, state) in enumerate(zip(problems, states, strict=True))
            if not state.descent.done
        ]:
            for index, sums in _evaluate_trials(train_df, trials).items():
                states[index].report(sums)
        return [state.result() for state in states]


def _evaluate_trials(
    df: DataFrame, trials: list[kernels.RegressionTrial]
) -> dict[int, np.ndarray]:
    """Compute the summed loss and gradient of every trial in a single pass over ``df``."""
    trials_bc = df.sparkSession.sparkContext.broadcast(
        [tuple(trial) for trial in trials]
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernels.sum_log_losses(
            batches, [kernels.RegressionTrial(*fields) for fields in trials_bc.value]
        )

    total = vector_to_array(Summarizer.sum(array_to_vector(col("sums"))))
    partial_df = df.mapInArrow(sum_partition, "question int, sums array<double>")
    try:
        summed = collect_bounded(
            partial_df.groupBy("question").agg(total.alias("sums")), "regressions"
        )
    finally:
        trials_bc.destroy()
    return dict(
        zip(summed["question"].to_pylist(), summed["sums"].to_numpy(), strict=True)
    )
