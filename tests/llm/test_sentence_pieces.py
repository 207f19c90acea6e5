from collections.abc import Iterator

import pytest
from sentencepiece import SentencePieceProcessor

from deskroute.llm.piece_lattice import SCORE_UNIT, Vocabulary
from deskroute.llm.queries import PIECE_MODEL, resolve_tokenizer_path
from deskroute.llm.sentence_pieces import decode, encode, segmentations
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_formatted_plan


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


def all_segmentations(
    text: str, processor: SentencePieceProcessor
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        head = (processor.piece_to_id(text[:end]),)
        if processor.is_unknown(head[0]):
            if end > 1:
                continue
            head = tuple(
                processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
            )
        yield from (head + rest for rest in all_segmentations(text[end:], processor))


@pytest.mark.parametrize("n_best", [1, 4, 30])
def test_n_best_segmentations_match_exhaustive_search(
    spark, vocabulary, processor, n_best
):
    texts = ["the cat sat", "ab ab ab ab", "7", "a\n\tb  c", "né 𝔘 Ａ", "aaaaaaaa"]
    texts += ["it is, so.", "\n"]
    actual = segmentations(
        encode(documents(spark, texts), vocabulary, n_best)
    ).toPandas()
    for doc_id, text in enumerate(texts):
        candidates = all_segmentations(f" {text}".replace(" ", "▁"), processor)
        scores = {
            ids: vocabulary.scores[list(ids)].sum() * SCORE_UNIT for ids in candidates
        }
        ranked = actual[actual["doc_id"] == doc_id].sort_values("rank")
        paths = [tuple(ids) for ids in ranked["ids"]]
        assert list(ranked["score"]) == sorted(scores.values(), reverse=True)[:n_best]
        assert [scores[path] for path in paths] == list(ranked["score"])
        assert len(set(paths)) == len(paths)


def test_segmentations_round_trip_for_edge_case_and_long_texts(
    spark, vocabulary, processor
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> <0x41> <unk>",
        generate_text(0, 100_000),
        "ab" * 20_000,
        " " * 300,
    ]
    input_df = with_clashing_columns(documents(spark, texts))
    encoded_df = encode(input_df.union(input_df), vocabulary)
    assert "Exchange" not in get_formatted_plan(encoded_df)
    assert [row.round_trip for row in encoded_df.collect()] == [True] * 2 * len(texts)
    for row in (
        segmentations(encoded_df)
        .withColumn("text", decode("ids", vocabulary))
        .collect()
    ):
        assert row.text == processor.decode(row.ids) == (texts[row.doc_id] or "")


def test_best_segmentation_is_at_most_one_token_longer_than_sentencepiece(
    spark, vocabulary, processor
):
    text = "The committee postponed its decision until further measurements were available."
    (row,) = encode(documents(spark, [text]), vocabulary).collect()
    assert len(row.ids) <= len(processor.encode(text)) + 1


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, processor):
    word_id = processor.piece_to_id("▁word")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    rows = [
        (None,),
        ([],),
        ([1, word_id, None, -5, 10**6, word_id, 2],),
        ([invalid_byte_id],),
    ]
    decoded = (
        table(spark, rows, "ids array<int>").select(decode("ids", vocabulary)).collect()
    )
    assert [row[0] for row in decoded] == [None, "", "word word", "\ufffd"]


def test_empty_table_has_no_segmentations(spark, vocabulary):
    assert segmentations(encode(documents(spark, []), vocabulary)).collect() == []
