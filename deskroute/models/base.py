"""Base classes for classifiers and their learners."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from deskroute.functions.arrays import constant_array, first_position
from deskroute.models.corpus import EVERYTHING, Corpus, Split
from deskroute.operators.features import Hashing, training_rows, with_tokens


@dataclass(frozen=True, eq=False)
class Model(ABC):
    """A fitted classifier. ``class_sizes`` counts training tickets per assignee, in label order."""

    algorithm: str
    hashing: Hashing
    class_sizes: dict[str, int]

    # Whether each row is scored independently, as required for streaming.
    row_wise: ClassVar[bool] = True

    @property
    def assignees(self) -> list[str]:
        return list(self.class_sizes)

    def label_of(self, assignee: Column) -> Column:
        """Return the label index for an assignee, or -1 if it was not seen in training."""
        return first_position(constant_array(self.assignees, "string"), assignee)

    def assignee_of(self, label: Column) -> Column:
        """Return the assignee for a label index."""
        return constant_array(self.assignees, "string")[label]

    def choice(self, label: Column, probability: Column) -> Column:
        return struct(
            self.assignee_of(label).alias("assignee"), probability.alias("probability")
        )

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct column with the predicted ``assignee`` and its ``probability``.

        ``df`` must contain either ``tokens`` or term counts computed with this model's hashing.
        """

    @property
    @abstractmethod
    def weights_per_task(self) -> int:
        """The number of weights sent to each task during scoring."""

    @abstractmethod
    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame for storage."""

    @classmethod
    @abstractmethod
    def restore(
        cls,
        algorithm: str,
        hashing: Hashing,
        class_sizes: dict[str, int],
        parameters: DataFrame,
    ) -> "Model":
        """Rebuild a model from the output of :meth:`parameters`."""


@dataclass(frozen=True)
class Learner(ABC):
    """A training algorithm and its hyperparameters."""

    hashing: Hashing = Hashing()

    algorithm: ClassVar[str]
    single_pass: ClassVar[bool] = False

    @abstractmethod
    def fit_splits(self, corpus: Corpus, splits: Sequence[Split]) -> list[Model]:
        """Fit one model per split, sharing passes over the corpus. Splits must be non-empty."""

    def fit_each(self, corpus: Corpus, splits: dict) -> dict:
        """Fit a model for each named split, skipping empty splits."""
        counts = corpus.counts(self.hashing)
        usable = [
            split
            for split in dict.fromkeys(splits.values())
            if counts.class_sizes(split)
        ]
        models = (
            dict(zip(usable, self.fit_splits(corpus, usable), strict=True))
            if usable
            else {}
        )
        return {key: models[split] for key, split in splits.items() if split in models}

    def fit_corpus(self, corpus: Corpus) -> Model | None:
        """Fit a model on the whole corpus, or return None if it is empty."""
        return self.fit_each(corpus, {"all": EVERYTHING}).get("all")

    def fit(self, labeled_df: DataFrame) -> Model | None:
        """Fit a model on the rows that have an ``assignee``, or return None if there are none."""
        corpus = Corpus.hashed(with_tokens(training_rows(labeled_df)), [self.hashing])
        if self.single_pass:
            return self.fit_corpus(corpus)
        with corpus.cached():
            return self.fit_corpus(corpus)
