"""Three-fold cross-validation of any number of candidates, using shared scoring passes.

Each fold's model, including its IDF, is trained only on the other two folds.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, posexplode, xxhash64

from deskroute.models.base import Model
from deskroute.models.corpus import Split, row_key
from deskroute.operators.metrics import (
    class_counts,
    count_confusion_pairs,
    compute_weighted_metrics,
)
from deskroute.operators.routing import predict_by_selector
from deskroute.runtime import limits
from deskroute.runtime.sizing import collect_rows
from deskroute.runtime.workspace import materialize

FOLDS = 3
TRAINING_SPLITS = {
    fold: Split(frozenset(range(FOLDS)) - {fold}, ties_by_corpus=True)
    for fold in range(FOLDS)
}

# Mean scores are rounded to this many decimal places before comparison.
_SCORE_DECIMALS = 9

FoldModels = Mapping[int, Model]


def fold_by_id() -> Column:
    """Assign folds by ticket ID modulo the fold count, so they are easy to reproduce."""
    return pmod("id", lit(FOLDS))


def random_fold(df: DataFrame, seed: int = 0) -> Column:
    """Assign random, unstratified folds that are stable across repartitioning and retries."""
    return pmod(xxhash64(lit(seed), row_key(df)), lit(FOLDS))


def held_out_counts(df: DataFrame, candidates: Sequence[FoldModels]) -> DataFrame:
    """Return class counts per ``candidate`` index and ``fold``, reading folds from ``part``."""
    passes = _divide_into_passes(
        candidates, limits.MAX_TASK_WEIGHTS.of(df.sparkSession)
    )
    if len(passes) <= 1:
        return _evaluate_candidates(df, candidates)
    count_dfs = (
        materialize(_evaluate_candidates(df, batch), "held-out") for batch in passes
    )
    return reduce(DataFrame.unionByName, count_dfs)


def _divide_into_passes(
    candidates: Sequence[FoldModels], weights_per_pass: int
) -> list[list[dict[int, Model]]]:
    """Batch the models into scoring passes in fold order, preserving candidate indices."""
    passes, remaining_capacity = [], -1
    for fold, (index, models) in product(range(FOLDS), enumerate(candidates)):
        if fold in models:
            if models[fold].weights_per_task > remaining_capacity:
                passes.append([{} for _ in candidates])
                remaining_capacity = weights_per_pass
            passes[-1][index][fold] = models[fold]
            remaining_capacity -= models[fold].weights_per_task
    return passes


def _evaluate_candidates(df: DataFrame, candidates: Sequence[FoldModels]) -> DataFrame:
    prediction_cols = [f"choice_of_{index}" for index in range(len(candidates))]
    for models, prediction_col in zip(candidates, prediction_cols, strict=True):
        df = predict_by_selector(df, "part", models, prediction_col)
    predictions = array(
        *(f"{prediction_col}.assignee" for prediction_col in prediction_cols)
    )
    pairs_df = df.select(
        col("part").alias("fold"),
        "assignee",
        posexplode(predictions).alias("candidate", "predicted_assignee"),
    ).dropna(subset="predicted_assignee")
    return class_counts(
        count_confusion_pairs(pairs_df, "candidate", "fold"), "candidate", "fold"
    )


def fold_scores(counts_df: DataFrame) -> dict[int, list[float]]:
    """Return each candidate's weighted F-measures, one per scored fold."""
    metrics_df = compute_weighted_metrics(counts_df, "candidate", "fold")
    rows = collect_rows(
        metrics_df.select("candidate", "fold", "weighted_f_measure"), "fold scores"
    )
    scores: dict[int, list[float]] = {}
    for row in sorted(rows, key=lambda row: (row["candidate"], row["fold"])):
        scores.setdefault(row["candidate"], []).append(row["weighted_f_measure"])
    return scores


def mean_score(scores: Sequence[float]) -> float | None:
    return sum(scores) / len(scores) if scores else None


def best_candidate(scores: Mapping[int, Sequence[float]], default: int = 0) -> int:
    """Return the first candidate with the highest mean score, or ``default`` if there are none."""
    return max(
        sorted(scores),
        key=lambda candidate: round(mean_score(scores[candidate]), _SCORE_DECIMALS),
        default=default,
    )
