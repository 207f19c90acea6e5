import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from deskroute.llm.sentences import split_sentences
from deskroute.llm.string_kernel import DECAY, MAX_SKIPPED, SubsequenceKernel
from deskroute.llm.toxicity import THRESHOLD
from deskroute.llm.toxicity_training import train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

LABELLED_SCHEMA = "text string, label int"

# Synthetic insults used as test data.
INSULTS = ["grumbox", "snarfling", "dweezle", "plonkhead", "yerch"]


def generate_toxic_text(seed: int, insults: list[str], num_words: int = 60) -> str:
    rng = random.Random(seed)
    tokens = generate_text(seed, num_words).split()
    for _ in range(1 + seed % 3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(insults))
    return " ".join(tokens)


def scores(spark, model, texts) -> np.ndarray:
    return np.array(
        [row[0] for row in documents(spark, texts).select(model.score()).collect()]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(generate_text(seed, 10 + seed % 200), 0) for seed in range(500)]
    rows += [
        (generate_toxic_text(seed, INSULTS, 10 + seed % 200), 1)
        for seed in range(600, 800)
    ]
    rows += [
        (generate_text(900, 50), 1),
        (None, 1),
        ("", 0),
        (generate_text(901, 50), None),
        *rows[:50],
    ]
    return train_toxicity(table(spark, rows, LABELLED_SCHEMA))


def test_kernel_matches_reference_implementation():
    def extract_features(word: str) -> Counter:
        padded, counts = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED:
                counts[padded[i], padded[j], padded[k]] += DECAY ** (k - i - 2)
        return counts

    def dot(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[key]
            for key, weight in extract_features(left).items()
        )

    landmarks = ["banana", "grumbox", "é"]
    words = ["bandana", "gruumbox", "é", "日本語", "aaaa"]
    expected = [
        [
            (dot(w, landmark) ** 2 / dot(w, w) / dot(landmark, landmark)) ** 2
            for landmark in landmarks
        ]
        for w in words
    ]
    kernel = SubsequenceKernel(landmarks)
    actual = np.concatenate(list(kernel.blocks(pa.array([*words, ""]))))
    assert actual == pytest.approx(np.array([*expected, [0, 0, 0]]))
    gram = np.concatenate(list(kernel.blocks(pa.array(landmarks))))
    embeddings = gram @ kernel.nystroem_map()
    assert embeddings @ embeddings.T == pytest.approx(gram)


def test_split_sentences_normalizes_words():
    sentences = split_sentences(
        pa.array(["You F.o.o.l! So so, f o o l\nÉa", "", "x y"])
    )
    words = sentences.holding(sentences.offsets[:-1]).to_pylist()
    assert words == [["you", "fool"], ["so", "fool"], ["éa"], ["xy"]]
    assert sentences.text_offsets.tolist() == [0, 5, 5, 6]


def test_classifies_unseen_texts(spark, model):
    clean_scores = scores(
        spark, model, [generate_text(seed, 80) for seed in range(2000, 2200)]
    )
    toxic_scores = scores(
        spark, model, [generate_toxic_text(seed, INSULTS) for seed in range(3000, 3200)]
    )
    assert (clean_scores < THRESHOLD).all() and (
        toxic_scores >= THRESHOLD
    ).mean() >= 0.99


@pytest.mark.parametrize(
    "disguises",
    [
        ["G.R.U.M.B.O.X", "snarf*ling", "d-w-e-e-z-l-e", "plonk_head", "ye1rch"],
        ["g r u m b o x", "s n a r f l i n g", "y e r c h"],
        ["gruumbox", "snarxfling", "dweeezle", "plonkhtead", "snarfliiing", "plonkhad"],
    ],
    ids=["marks", "gaps", "letters"],
)
def test_detects_obfuscated_insults(spark, model, disguises):
    toxic_scores = scores(
        spark,
        model,
        [generate_toxic_text(seed, disguises) for seed in range(4000, 4100)],
    )
    assert (toxic_scores >= THRESHOLD).mean() >= 0.9


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(1, 150_000)
    clean, toxic, single_token = scores(
        spark, model, [long_text, f"{long_text} grumbox. Yerch!", "ba" * 200_000]
    )
    assert max(clean, single_token) < THRESHOLD <= toxic


def test_drop_toxic_preserves_columns_duplicates_and_edge_case_rows(spark, model):
    input_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_toxic_text(2, INSULTS)])
    )
    filtered_df = model.drop_toxic(input_df.union(input_df))
    assert filtered_df.columns == input_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*range(len(EDGE_CASE_TEXTS))] * 2
    )
    assert model.drop_toxic(documents(spark, [])).collect() == []


def test_scores_are_independent_of_row_order(spark, model):
    texts = [generate_toxic_text(seed, INSULTS) for seed in range(40)]
    assert (
        scores(spark, model, texts).tolist()
        == scores(spark, model, texts[::-1]).tolist()[::-1]
    )


@pytest.mark.parametrize(
    "rows", [[], [("ba de", 0)]], ids=["no_labels", "no_toxic_labels"]
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, rows):
    degenerate_model = train_toxicity(table(spark, rows, LABELLED_SCHEMA))
    assert (
        scores(spark, degenerate_model, [None, "grumbox", generate_text(0, 500)])
        < THRESHOLD
    ).all()
