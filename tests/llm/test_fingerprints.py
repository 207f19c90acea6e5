import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from deskroute.llm.arrays import splitmix64
from deskroute.llm.fingerprints import (
    compare,
    edit_distance,
    fingerprint,
    fingerprints_of,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    replace_random_words,
)

BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def compute_fingerprints(*texts: str) -> list[str]:
    return fingerprints_of(pa.array(texts)).to_pylist()


def reference_signature(text: str, threshold: int) -> str:
    def hash64(value: int) -> int:
        return int(splitmix64(np.array([value % 2**64], np.uint64))[0])

    data = text.encode()
    window = 0
    chunk_hash = 0
    signature = ""
    for position, byte in enumerate(data, 1):
        window = window >> 8 | byte << 48
        chunk_hash += hash64(window)
        if position == len(data) or (
            hash64(window) < threshold and len(signature) < 127
        ):
            signature = signature + BASE64[hash64(chunk_hash) % 64]
            chunk_hash = 0
    return signature


def test_signatures_match_bytewise_reference():
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "",
        generate_text(0, 30),
        generate_text(1, 500),
        "ba de " * 400,
        "a" * 900,
    ]
    for text, actual in zip(texts, compute_fingerprints(*texts), strict=True):
        block_size, fine, coarse, _ = actual.split(":")
        threshold = (2**64 - 1) // int(block_size)
        assert fine == reference_signature(text, threshold)
        assert coarse == reference_signature(text, threshold // 2)


@settings(database=None, deadline=None)
@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                prev_row[j - 1]
                if left_char == right_char
                else 1 + min(prev_row[j], row[-1])
            )
    assert edit_distance(left, right) == row[-1]


def test_similarity_decreases_with_edit_size():
    text = generate_text(0, 3000)
    edits = [
        f"new start {text}",
        replace_random_words(text, 10, 0),
        text[:7000] + generate_text(1, 1500),
    ]
    original, *edited, unrelated = compute_fingerprints(
        text, *edits, generate_text(2, 3000)
    )
    prefix_score, small_edit_score, large_edit_score = (
        compare(original, other) for other in edited
    )
    assert 1 > prefix_score > 0.95 > small_edit_score > large_edit_score > 0.25
    assert compare(original, unrelated) == 0
    assert compare(edited[2], original) == large_edit_score


def test_only_adjacent_block_sizes_are_compared():
    text = generate_text(0, 8000)
    whole, half, eighth = compute_fingerprints(
        text, text[: len(text) // 2], text[: len(text) // 8]
    )
    assert int(whole.split(":")[0]) == 2 * int(half.split(":")[0])
    assert compare(whole, half) > 0.5 and compare(whole, eighth) == 0


def test_fingerprint_column_handles_edge_case_duplicate_and_long_texts(spark):
    long_text = generate_text(0, 1000) * 1000
    texts = [*EDGE_CASE_TEXTS, "y", long_text, long_text + "!"]
    df = with_clashing_columns(documents(spark, texts * 2)).withColumn(
        "f", fingerprint("text")
    )
    null_col = lit(None).cast("string")
    rows = df.select(
        "f", fingerprint_similarity("f", "f"), fingerprint_similarity("f", null_col)
    ).collect()
    assert [row[0] for row in rows] == [
        compute_fingerprints(text or "")[0] for text in texts
    ] * 2
    assert len({row[0] for row in rows}) == len(texts) - 1
    assert {row[1:] for row in rows} == {(1.0, None)}
    assert documents(spark, []).select(fingerprint("text")).collect() == []
