import math
import random

import numpy as np
import pytest

from deskroute.llm.quality import ImportanceModel, fit_importance, kth_largest, resample
from tests.llm.corpus import documents, generate_text, table, with_clashing_columns
from tests.support import get_formatted_plan


def junk(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 120).split()
    variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join([words[seed % 7] * 3] * 120),
    )
    return variants[seed % 3]


@pytest.fixture(scope="module")
def raw_texts() -> list[str]:
    return [generate_text(seed, 20 + seed) for seed in range(300)] + [
        junk(seed) for seed in range(60)
    ]


@pytest.fixture(scope="module")
def model(spark, raw_texts) -> ImportanceModel:
    target_df = documents(
        spark, (generate_text(seed, 200) for seed in range(1000, 1200))
    )
    return fit_importance(target_df, documents(spark, raw_texts))


def test_keeps_unseen_clean_text_and_drops_corrupted_text(spark, model, raw_texts):
    input_df = with_clashing_columns(documents(spark, raw_texts))
    selection = resample(input_df, model)
    selected_df = selection.keep(input_df)
    assert (
        selected_df.columns == input_df.columns
        and "Exchange" not in get_formatted_plan(selected_df)
    )
    assert sorted(row.doc_id for row in selected_df.collect()) == list(range(300))
    assert selection.decisions().where("kept <> (doc_id < 300)").count() == 0


def test_selects_exactly_top_k_sampling_keys_regardless_of_partitioning(
    spark, model, raw_texts
):
    input_df = documents(spark, raw_texts)
    decisions = resample(input_df, model, k=77).decisions().toPandas()
    top_ids = set(decisions.nlargest(77, "sampling_key")["doc_id"])
    assert set(decisions[decisions["kept"]]["doc_id"]) == top_ids
    resampled_df = resample(input_df.repartition(3), model, k=77).keep(
        input_df.repartition(5)
    )
    assert {row.doc_id for row in resampled_df.collect()} == top_ids


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    # Each token contributes two n-grams, so the longer text has three times the weight.
    model = ImportanceModel(np.full(16, math.log(3) / 2))
    input_df = documents(spark, ["one", "one two"] * 10_000)
    sampled_df = resample(input_df, model, k=800).decisions().where("kept")
    assert sampled_df.where("doc_id % 2 = 1").count() == pytest.approx(600, abs=45)


def test_handles_edge_case_rows_and_scores_long_text_without_truncation(spark, model):
    clean = generate_text(1, 100)
    corrupted = generate_text(2, 100_000) + " " + " ".join(map(junk, range(1000)))
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, clean),
        (3, clean),
        (None, clean),
        (4, corrupted),
    ]
    input_df = table(
        spark, [*rows, (5, generate_text(2, 100_000))], "doc_id long, text string"
    )
    decisions = resample(input_df, model).decisions().collect()
    assert sorted((row.doc_id for row in decisions if row.kept), key=str) == [
        3,
        3,
        5,
        None,
    ]
    assert sorted(row.doc_id for row in decisions if row.log_weight is None) == [
        0,
        1,
        2,
    ]


def test_empty_target_keeps_all_rows_and_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    input_df = documents(spark, [generate_text(0, 50), junk(0)])
    neutral_model = fit_importance(empty_df, input_df)
    assert resample(input_df, neutral_model).keep(input_df).count() == 2
    assert resample(empty_df, neutral_model).decisions().collect() == []


@pytest.mark.parametrize("k", [0, 1, 9_000, 25_000, 40_000, 10**6])
def test_kth_largest_is_exact_with_ties(spark, k):
    rng = random.Random(0)
    values = [rng.gauss(0, 1) for _ in range(25_000)] + [0.0] * 15_000
    df = table(spark, [(value,) for value in [*values, None]], "x double")
    ranked = [math.inf, *sorted(values, reverse=True)]
    assert kth_largest(df, "x", k) == ranked[min(k, len(values))]
