"""Document toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over their word pairs. With
Nystroem landmarks, a sentence's margin is a bias plus one score per word, and a task computes that
score once per distinct word. ``toxicity_training`` fits the model.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from deskroute.llm.arrays import owners, row_sums
from deskroute.llm.sentences import split_sentences
from deskroute.llm.string_kernel import SubsequenceKernel
from deskroute.llm.texts import WordCache, map_texts

THRESHOLD = 0.3


@dataclass(frozen=True)
class SentenceSVM:
    """A sentence-level SVM with one coefficient per landmark and a bias."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float

    def evidence(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that aggregates sentence margins into one feature row per text.

        The features are the maximum margin, clipped to [-1, 1], and ``log1p`` of the toxic and total
        sentence counts. A sentence near the decision boundary counts as partially toxic.
        """
        word_score_cache = WordCache(self._word_terms)

        def extract_features(texts: pa.Array) -> np.ndarray:
            sentences = split_sentences(texts)
            word_scores = np.asarray(word_score_cache(sentences.vocabulary))[
                sentences.ids
            ]
            margins = self.bias + row_sums(word_scores, sentences.offsets)
            text_offsets = np.searchsorted(sentences.offsets, sentences.text_offsets)
            max_margins = np.full(len(texts), -1.0)
            np.maximum.at(max_margins, owners(text_offsets), np.minimum(margins, 1))
            toxic_counts = row_sums(np.clip(margins + 0.5, 0, 1), text_offsets)
            return np.column_stack(
                [max_margins, np.log1p(toxic_counts), np.log1p(np.diff(text_offsets))]
            )

        return extract_features

    def _word_terms(self, words: pa.Array) -> pa.Array:
        """Score each word, rounding so the result does not depend on the rest of the batch."""
        return pa.array(self.kernel.expansion(words, self.coefficients).round(6))


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence SVM plus a logistic regression that maps its features to a document probability."""

    machine: SentenceSVM
    slopes: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Score toxicity from 0 to 1, based only on the full text. Null is treated as empty."""
        extract_features = self.machine.evidence()

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (extract_features(texts) * self.slopes).sum(axis=1) + self.intercept
                )
            )

        return map_texts(predict_proba, text, "double")

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving duplicates and all columns."""
        return documents.filter(self.score() < threshold)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
