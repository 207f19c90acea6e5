"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-gram models are fitted on hashed unigrams and bigrams: one on the target corpus and one
on the raw corpus. A document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the log weights and taking the top k samples k documents without
replacement, in proportion to their weights. The raw corpus text is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from deskroute.llm.arrays import splitmix64, row_sums
from deskroute.llm.texts import (
    Texts,
    build_byte_class_table,
    map_texts,
    split_words,
    sanitize_text,
    slice_text_batches,
)
from deskroute.runtime.workspace import materialize

# Tokens are alphanumeric runs, or runs of other non-whitespace characters. Case is preserved.
_TOKEN_KINDS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]", rb"\S")

_QUANTILE_ERROR = 1e-4


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    def log_weight(
        self, text: Column | str = "text", passage_tokens: int = 128
    ) -> Column:
        """Return the log importance weight of each text, or null if it has no tokens.

        Texts longer than ``passage_tokens`` are normalized to that length using their mean log
        ratio, since document length would otherwise dominate the ranking.
        """

        def compute_log_weights(texts: pa.Array) -> pa.Array:
            unigrams, bigrams, offsets = _hashed_ngrams(texts, len(self.log_ratios))
            totals = row_sums(
                self.log_ratios[unigrams] + self.log_ratios[bigrams], offsets
            )
            n_tokens = np.diff(offsets)
            return pa.array(
                totals / np.maximum(n_tokens / passage_tokens, 1), mask=n_tokens == 0
            )

        return map_texts(compute_log_weights, text, "double")


@dataclass(frozen=True)
class Selection:
    """A corpus sample: the documents whose sampling key is at least ``least_key``."""

    model: ImportanceModel
    seed: int
    least_key: float
    weights: DataFrame

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` for each corpus row."""
        is_selected = coalesce(col("sampling_key") >= self.least_key, lit(False))
        return self.weights.withColumn("kept", is_selected)

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows with all columns. Recomputing weights is cheaper than a join."""
        sampling_key = self.model.log_weight() + _gumbel_noise(self.seed)
        return documents.filter(sampling_key >= self.least_key)


def fit_importance(
    target: DataFrame, raw: DataFrame, n_buckets: int = 2**16, prior_count: float = 50.0
) -> ImportanceModel:
    """Fit the target and raw n-gram models on each table's ``text``, including duplicate rows.

    Additive smoothing limits the influence of rare n-grams: ``prior_count`` is added to each bucket
    of the smaller corpus, and a proportional count to the larger. If either corpus has no tokens,
    all weights are 1.
    """
    counts = [_count_ngrams(df, n_buckets) for df in (target, raw)]
    min_total = min(count.sum() for count in counts)
    if not min_total:
        return ImportanceModel(np.zeros(n_buckets))
    target_logp, raw_logp = (
        np.log(n / n.sum() + prior_count / min_total) for n in counts
    )
    return ImportanceModel(target_logp - raw_logp)


def resample(
    documents: DataFrame,
    model: ImportanceModel,
    k: int | None = None,
    min_log_weight: float = -15.0,
    seed: int = 0,
) -> Selection:
    """Sample ``k`` documents using Gumbel top-k.

    ``k`` defaults to the number of documents with a log weight of at least ``min_log_weight``, so
    a clean corpus is retained in full and no sampling fraction has to be guessed. Null and blank
    texts are never sampled. The noise is a hash of the seed and ``doc_id`` (even if null), so task
    retries are deterministic. All rows tied with the k-th key, such as duplicates, are selected.
    """
    weights = documents.select("doc_id", model.log_weight().alias("log_weight"))
    weights = weights.withColumn(
        "sampling_key", col("log_weight") + _gumbel_noise(seed)
    )
    weights = materialize(weights, "importance-weights")
    if k is None:
        k = weights.filter(col("log_weight") >= min_log_weight).count()
    return Selection(model, seed, kth_largest(weights, "sampling_key", k), weights)


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest non-null value, or the minimum if there are fewer than ``k``.

    Returns infinity if there are no values or ``k`` is not positive. A quantile sketch brackets
    the result and exact counts narrow the range by a factor of thousands per pass, which avoids
    sorting or collecting the values.
    """
    value = col(column)
    df = df.select(column).dropna()
    count = df.count()
    k = min(k, count)
    while k > 0:
        probs = np.clip(
            1 - k / count + np.array([-2, 2]) * _QUANTILE_ERROR + [0, 1 / count], 0, 1
        )
        low, high = df.approxQuantile(column, probs.tolist(), _QUANTILE_ERROR)
        ranges = [value > high, value == high, (value > low) & (value < high)]
        ranges += [(value == low) & (value < high), value < low]
        sizes = df.select(*map(count_if, ranges)).first()
        for cond, count, result in zip(
            ranges, sizes, (None, high, None, low, None), strict=True
        ):
            if k <= count:
                if result is not None:
                    return result
                df = df.filter(cond)
                break
            k -= count
    return float("inf")


def _gumbel_noise(seed: int) -> Column:
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12)
    return -log(-log((bits + 0.5) / 2**52))


def _hashed_ngrams(
    texts: pa.Array, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets of each token and of the bigram ending at it, plus the text offsets.

    All bigrams of two identical tokens share one bucket. Token repetition then becomes a single
    frequent feature instead of many rare ones that would be lost to hash collisions.
    """
    words = split_words(texts, _TOKEN_KINDS)
    tokens = Texts.of(words.vocabulary).hashes()[words.ids]
    previous = np.roll(tokens, 1)
    previous[words.offsets[words.offsets < len(tokens)]] = 0
    bigrams = splitmix64(np.where(tokens == previous, 0, 3 * previous + tokens))
    return (
        (tokens % n_buckets).view(np.int64),
        (bigrams % n_buckets).view(np.int64),
        words.offsets,
    )


def _count_ngrams(documents: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams by bucket, pre-aggregating to shuffle at most one row per task and bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in slice_text_batches(batches):
            for ngrams in _hashed_ngrams(batch["text"], n_buckets)[:2]:
                counts += np.bincount(ngrams, minlength=n_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = documents.select(sanitize_text().alias("text")).mapInArrow(
        count_partition, "bucket long, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(n_buckets, np.int64)
    totals[np.asarray(bucket_counts["bucket"])] = np.asarray(bucket_counts["n"])
    return totals
