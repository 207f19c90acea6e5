"""Fit the toxicity model to labelled texts, which may be single sentences or whole documents.

Every sentence in a clean text is clean, but few in a toxic text are toxic. Counts over all labelled
texts identify the word stems that correlate with the label, and the sentences containing a toxic
text's most predictive words (cues) become positive examples. The cues become landmarks, as do the
clean words most similar to them, whose sentences serve as hard negatives.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    min_by,
    xxhash64,
)

from deskroute.llm.arrays import (
    smallest_k_per_row,
    unpack_list_array,
    owners,
    row_sums,
    run_starts,
)
from deskroute.llm.sentences import Sentences, split_sentences
from deskroute.llm.string_kernel import SubsequenceKernel
from deskroute.llm.texts import WordCache, sanitize_text, slice_text_batches
from deskroute.llm.toxicity import SentenceSVM, ToxicityModel, sigmoid
from deskroute.runtime.workspace import materialize

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 9, 40)
_MAX_PREDICTIVE_STEMS = 4096
_PRIOR_TEXTS = 8

_SENTENCES_PER_TOXIC_TEXT = 2
_SENTENCES_PER_BATCH = 512

_SENTENCE_SCHEMA = "cue string, strength double, words array<string>"


def train_toxicity(
    labelled: DataFrame,
    max_landmarks: int = 512,
    max_sentences: int = 6000,
    max_texts: int = 100_000,
    cost: float = 1.0,
) -> ToxicityModel:
    """Train on ``text`` and a 0/1 ``label``; rows with any other label are ignored.

    The SVM is fitted on at most ``max_sentences`` per label and calibrated on at most
    ``max_texts``, which bounds the data collected to the driver. Texts are deduplicated, keeping
    the highest label. If no word correlates with the label, there are no landmarks and the score
    depends only on length.
    """
    texts = labelled.filter(col("label").isin(0, 1)).groupBy(
        sanitize_text().alias("text")
    )
    texts = materialize(
        texts.agg(F.max("label").cast("int").alias("label")), "toxicity-texts"
    )
    toxic = _select_toxic_sentences(
        texts.filter("label = 1"), _select_predictive_stems(texts), max_sentences
    )
    cues = [
        cue
        for cue, _ in Counter(toxic["cue"].to_pylist()).most_common(max_landmarks // 2)
    ]
    clean = _select_hard_negatives(
        texts.filter("label = 0"), SubsequenceKernel(cues), max_sentences
    )
    kernel = SubsequenceKernel(
        list(dict.fromkeys(cues + clean["cue"].to_pylist()))[:max_landmarks]
    )
    return _calibrate(_fit_svm(kernel, toxic, clean, cost), texts, max_texts)


def _select_predictive_stems(texts: DataFrame) -> pa.Table:
    """Return the top word prefixes by excess toxic rate (``share``), smoothed for rare prefixes."""

    def count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sentences = split_sentences(batch["text"])
            pair_keys = np.sort(owners(sentences.text_offsets) << 32 | sentences.ids)
            text_idx, word_ids = np.divmod(pair_keys[run_starts(pair_keys)], 1 << 32)
            toxic_counts = np.bincount(
                word_ids, np.asarray(batch["label"])[text_idx]
            ).astype(np.int64)
            vocabulary = sentences.vocabulary.cast(pa.string())
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "toxic": toxic_counts,
                    "texts": np.bincount(word_ids),
                }
            )

    word_counts = texts.mapInArrow(count_texts, "word string, toxic long, texts long")
    padded = concat("word", lit(" "))
    stems = array_distinct(
        array(*(left(padded, lit(length)) for length in _STEM_LENGTHS))
    )
    base_rate = texts.agg(avg("label")).first()[0] or 0.0
    excess_rate = (F.sum("toxic") - base_rate * F.sum("texts")) / (
        F.sum("texts") + _PRIOR_TEXTS
    )
    by_stem = (
        word_counts.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(excess_rate.alias("share"))
    )
    ranked = by_stem.filter("share > 0").orderBy(desc("share"), "stem")
    return ranked.limit(_MAX_PREDICTIVE_STEMS).toArrow()


def _select_toxic_sentences(texts: DataFrame, stems: pa.Table, limit: int) -> pa.Table:
    """Sample sentences with a strong ``cue``. Texts with only weak cues are assumed mislabelled."""
    known_stems = stems["stem"].combine_chunks()
    stem_scores = np.append(stems["share"], 0)

    def select_strongest_cues(sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        padded = pc.binary_join_element_wise(
            sentences.vocabulary.cast(pa.string()), " ", ""
        )
        stem_indices = (
            pc.index_in(pc.utf8_slice_codeunits(padded, 0, n), known_stems)
            for n in _STEM_LENGTHS
        )
        scores = np.max(
            [stem_scores[idx.fill_null(-1)] for idx in stem_indices], axis=0
        )[sentences.ids]
        text_idx = owners(sentences.text_offsets)
        return smallest_k_per_row(text_idx, -scores, _SENTENCES_PER_TOXIC_TEXT), scores

    cue_sentences = _extract_cue_sentences(texts, select_strongest_cues).distinct()
    sample = cue_sentences.orderBy(xxhash64("cue", "words")).limit(limit).toArrow()
    strength = np.asarray(sample["strength"])
    return sample.filter(2 * strength >= np.median(strength)) if len(sample) else sample


def _select_hard_negatives(
    texts: DataFrame, cue_kernel: SubsequenceKernel, limit: int
) -> pa.Table:
    """Return one sentence for each clean word most similar to the toxic cues, most similar first."""
    ones = np.ones(len(cue_kernel.landmarks))
    similarity_cache = WordCache(
        lambda words: pa.array(cue_kernel.expansion(words, ones).round(9))
    )

    def select_most_similar(sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        similarity = np.asarray(similarity_cache(sentences.vocabulary))[sentences.ids]
        return smallest_k_per_row(owners(sentences.offsets), -similarity, 1), similarity

    example = min_by("words", xxhash64("words")).alias("words")
    by_cue = _extract_cue_sentences(texts, select_most_similar).groupBy("cue")
    ranked = by_cue.agg(F.max("strength").alias("strength"), example)
    return ranked.orderBy(desc("strength"), "cue").limit(limit).toArrow()


def _extract_cue_sentences(texts: DataFrame, select_cues: Callable) -> DataFrame:
    """Extract the sentence containing each word ``select_cues`` picks with positive strength."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            sentences = split_sentences(batch["text"])
            cue_idx, strength = select_cues(sentences)
            cue_idx = cue_idx[strength[cue_idx] > 0]
            cues = sentences.vocabulary.take(sentences.ids[cue_idx]).cast(pa.string())
            columns = {
                "cue": cues,
                "strength": strength[cue_idx],
                "words": sentences.holding(cue_idx),
            }
            yield pa.record_batch(columns)

    max_length = max(_STEM_LENGTHS)
    cue_sentences = texts.mapInArrow(extract, _SENTENCE_SCHEMA).filter(
        F.length("cue").between(1, max_length)
    )
    return cue_sentences.withColumn(
        "words", F.filter("words", lambda word: F.length(word) <= max_length)
    )


def _fit_svm(
    kernel: SubsequenceKernel, toxic: pa.Table, clean: pa.Table, cost: float
) -> SentenceSVM:
    """Minimize the squared hinge loss over Nystroem features using Newton's method in the primal."""
    if not len(toxic):
        return SentenceSVM(kernel, np.zeros(0), -1.0)
    sentences = [
        *toxic["words"].to_pylist(),
        *_augment_with_typos(toxic),
        *clean["words"].to_pylist(),
        [],
    ]
    labels = np.where(
        np.arange(len(sentences)) < len(sentences) - len(clean) - 1, 1.0, -1.0
    )
    projection = kernel.nystroem_map()
    features = np.ones((len(sentences), projection.shape[1] + 1), np.float32)
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        chunk = slice(start, start + _SENTENCES_PER_BATCH)
        words, offsets = unpack_list_array(
            pa.array(sentences[chunk], pa.list_(pa.string()))
        )
        words = pa.array(words, pa.string()).dictionary_encode()
        kernel_values = np.concatenate(
            list(kernel.blocks(words.dictionary)), dtype=np.float32
        )
        features[chunk, :-1] = (
            row_sums(kernel_values[words.indices], offsets) @ projection
        )

    def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, ...]:
        slack = np.maximum(1 - labels * margins, 0)
        return cost * slack**2, -2 * cost * labels * slack, 2 * cost * (slack > 0)

    weights = _minimize_newton(features, squared_hinge)
    return SentenceSVM(kernel, projection @ weights[:-1], float(weights[-1]))


def _augment_with_typos(toxic: pa.Table) -> Iterator[list[str]]:
    """Yield a copy of each toxic sentence with a random letter inserted into its cue."""
    rng = np.random.default_rng(0)
    for cue, words in zip(
        toxic["cue"].to_pylist(), toxic["words"].to_pylist(), strict=True
    ):
        position, letter = rng.integers(1, max(len(cue), 2)), chr(
            ord("a") + rng.integers(26)
        )
        yield [
            cue[:position] + letter + cue[position:] if word == cue else word
            for word in words
        ]


def _calibrate(svm: SentenceSVM, texts: DataFrame, limit: int) -> ToxicityModel:
    extract_features = svm.evidence()

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            features = pa.array(extract_features(batch["text"]).tolist())
            yield batch.drop_columns("text").append_column("evidence", features)

    hashed_texts = texts.select("text", "label", xxhash64("text").alias("draw"))
    featurized = hashed_texts.mapInArrow(
        featurize, "label int, draw long, evidence array<double>"
    )
    sample = featurized.orderBy("draw").limit(limit).toArrow()
    # Add empty texts as negatives: they are known to be clean regardless of the training labels.
    empty_features = svm.evidence()(pa.array([""] * _PRIOR_TEXTS))
    features = np.array([*sample["evidence"].to_pylist(), *empty_features])
    labels = np.append(sample["label"], np.zeros(len(empty_features)))

    def log_loss(logits: np.ndarray) -> tuple[np.ndarray, ...]:
        probs = sigmoid(logits)
        return (
            np.logaddexp(0, logits) - labels * logits,
            probs - labels,
            probs * (1 - probs),
        )

    weights = _minimize_newton(
        np.column_stack([features, np.ones(len(features))]), log_loss
    )
    return ToxicityModel(svm, weights[:-1], float(weights[-1]))


def _minimize_newton(
    features: np.ndarray, loss: Callable, max_iter: int = 50
) -> np.ndarray:
    """Find the weights minimizing half their squared norm plus the loss of ``features @ weights``.

    ``loss`` returns the per-row loss and its first and second derivatives.
    """

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + loss(features @ weights)[0].sum()

    weights = np.zeros(features.shape[1], features.dtype)
    for _ in range(max_iter):
        _, gradient, curvature = (
            part.astype(features.dtype) for part in loss(features @ weights)
        )
        scaled_features = features[curvature > 0]
        scaled_features *= np.sqrt(curvature[curvature > 0, None])
        hessian = np.eye(len(weights)) + scaled_features.T @ scaled_features
        step = np.linalg.solve(hessian, weights + gradient @ features).astype(
            features.dtype
        )
        candidate = min(
            (weights - step / 2**halvings for halvings in range(4)), key=objective
        )
        if objective(candidate) > (1 - 1e-6) * objective(weights):
            break
        weights = candidate
    return weights.astype(np.float64)
