from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from deskroute.llm.minhash import BBitMinHash, drop_near_duplicates, near_duplicates
from deskroute.llm.salting import MAX_ROWS_PER_KEY
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    generate_text,
    table,
    with_clashing_columns,
    replace_random_words,
)
from tests.support import session_settings


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(texts: list) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    components = reference_connected_components(range(len(texts)), edges)
    return [
        (i, len(shingle_sets[i]), components[i], components[i] == i)
        for i in range(len(texts))
    ]


def make_varied_texts() -> list:
    unique_words = [f"w{i}" for i in range(300)]
    base = generate_text(1, 200)
    shared_prefix = generate_text(2, 100)
    return [
        *EDGE_CASE_TEXTS * 2,
        *("ONE two", "one\tTWO", "one two three", "É", "é"),
        # Jaccard similarity at the threshold (75/100 shingles), then just below it (74/99).
        *(" ".join(unique_words[:104]), " ".join(unique_words[:79])),
        *(" ".join(unique_words[150:253]), " ".join(unique_words[150:228])),
        *(replace_random_words(base, 1 + seed % 7, seed) for seed in range(60)),
        *(
            f"{shared_prefix} {generate_text(seed, 5 + seed % 30)}"
            for seed in range(100, 160)
        ),
        *(
            " ".join(generate_text(3, 400).split()[start : start + 100])
            for start in range(0, 200, 10)
        ),
        *[generate_text(4, 30)] * 50,
        generate_text(5, 60_000),
        generate_text(5, 60_000) + " and one more",
    ]


@pytest.mark.parametrize(
    "method",
    [BBitMinHash(), BBitMinHash(block_signatures=8, block_shingles=2000)],
    ids=["whole_groups", "split_groups"],
)
def test_duplicate_clusters_match_brute_force(spark, method):
    texts = make_varied_texts()
    result_df = near_duplicates(with_clashing_columns(documents(spark, texts)), method)
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(texts)


def test_salting_hot_keys_does_not_change_clusters(spark):
    texts = make_varied_texts()
    method = BBitMinHash(block_signatures=8, block_shingles=2000)
    with session_settings(spark, {MAX_ROWS_PER_KEY.setting: 5}):
        actual = near_duplicates(documents(spark, texts), method).collect()
    assert sorted(map(tuple, actual)) == brute_force_dedup(texts)


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_are_corrected_for_random_collisions(bits):
    method = BBitMinHash(bands=100, band_rows=10, bits=bits)
    base = generate_text(0, 1000)
    texts = [
        base,
        *(replace_random_words(base, n, n) for n in (0, 10, 40, 150)),
        generate_text(1, 1000),
    ]
    (sketches,) = method.sketch([pa.record_batch({"text": texts})])
    assert len(sketches["signature"][0].as_py()) == 128 * bits
    estimates = method.estimator(sketches["signature"])(
        np.zeros(5, int), np.arange(1, 6)
    )
    base_shingles = shingles(base)
    exact = [
        len(base_shingles & shingles(text)) / len(base_shingles | shingles(text))
        for text in texts[1:]
    ]
    assert estimates == pytest.approx(exact, abs=0.1)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (7, text),
        (7, text),
        (9, text + " more"),
        (3, None),
        (4, ""),
        (5, ""),
        (None, text),
    ]
    input_df = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    input_df = input_df.select(*reversed(input_df.columns))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    actual = deduplicated_df.select("doc_id", "kept").collect()
    assert sorted(actual, key=str) == [
        (doc_id, "mine") for doc_id in (3, 4, 5, 7, None)
    ]


def test_duplicate_ids_keep_one_row_per_distinct_text(spark):
    first = generate_text(0, 50)
    second = generate_text(1, 50)
    rows = [(1, first), (1, second), (2, None), (None, first), (None, second)]
    input_df = table(
        spark, [*rows, *rows, (3, first), (3, first)], "doc_id long, text string"
    )
    assert Counter(map(tuple, drop_near_duplicates(input_df).collect())) == Counter(
        rows
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
