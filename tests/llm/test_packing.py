import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskroute.llm.packing import (
    split_into_pieces,
    pack_sequences,
    assign_pieces_to_sequences,
)
from deskroute.llm.queries import (
    PACKING_TOKENIZER,
    piece_layout,
    resolve_tokenizer_path,
)
from deskroute.llm.tokenizing import tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def reference_token_ids(
    texts: list, tokenizer_name: str = PACKING_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    parts = [
        *"aZJsT17 \n.,!'<|>)*éİΣ😀\u00a0\u0301\u030c\u0308\x1c\x85",
        "'re",
        "'LL",
        "word",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b",
        "A <|ENDOFTEXT|> 7",
        generate_text(0, 20_000),
        "ab" * 5000,
    ]
    actual = tokenize(
        documents(spark, texts).coalesce(2), resolve_tokenizer_path(name), 2
    ).collect()
    assert [unpack_token_ids(row.ids) for row in actual] == reference_token_ids(
        texts, name
    )


def test_each_token_is_in_exactly_one_piece_and_sequences_are_nearly_full(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(0, 300)] * 150,
        *(generate_text(n, n * n % 1500) for n in range(300)),
    ]
    texts.append(generate_text(1, 40_000))
    input_df = with_clashing_columns(documents(spark, texts))
    pieces = piece_layout(input_df).toPandas()
    for ids, (_, doc_pieces) in zip(
        reference_token_ids(texts), pieces.groupby("doc_id"), strict=True
    ):
        doc_pieces = doc_pieces.sort_values("start")
        assert [*doc_pieces["start"], len(ids)] == [0, *doc_pieces["length"].cumsum()]
        assert set(doc_pieces["doc_tokens"]) == {len(ids)}
        parts = np.split(np.array(ids, "<u4"), doc_pieces["start"][1:])
        assert list(doc_pieces["ids_crc32"]) == [
            zlib.crc32(part.tobytes()) for part in parts
        ]
    sequences = pieces.sort_values("offset").groupby("sequence_id")["length"]
    assert (sequences.cumsum() - pieces["length"] - pieces["offset"] == 0).all()
    assert list(sequences.groups) == list(range(sequences.ngroups))
    assert sequences.sum().max() <= 4096 and sequences.sum().mean() > 0.97 * 4096


def test_size_class_packs_fixed_count_per_sequence_regardless_of_partitioning(spark):
    lengths = [26 + i % 8 for i in range(301)] + [51] * 5 + [1] * 7
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    pieces_df = table(spark, rows, "doc_id long, start long, length long")
    assignments = sorted(assign_pieces_to_sequences(pieces_df, 100, lanes=16).collect())
    assert assignments == sorted(
        assign_pieces_to_sequences(pieces_df.repartition(3), 100, lanes=16).collect()
    )
    counts = np.bincount([row.sequence_id for row in assignments])
    assert counts.tolist() == [1] * 5 + [3] * 100 + [1 + 7]


def test_packing_round_trips_all_rows_including_duplicates(spark):
    rows = [
        (1, generate_text(1, 90)),
        (1, generate_text(1, 90)),
        (None, generate_text(2, 9)),
        (3, None),
        (4, "a b c"),
    ]
    input_df = table(spark, rows, "doc_id long, text string")
    tokens_df = tokenize(input_df, resolve_tokenizer_path(PACKING_TOKENIZER), 2)
    actual = []
    for row in pack_sequences(
        split_into_pieces(tokens_df, 64), 64, pad_id=300
    ).collect():
        ids = unpack_token_ids(row.ids)
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert ids[row.n_tokens :] == [300] * padding
        for piece in row.pieces:
            piece_tokens = ids[piece.offset :][: piece.length]
            actual += [
                (piece.doc_id, *pair) for pair in enumerate(piece_tokens, piece.start)
            ]
    expected = zip(rows, reference_token_ids([text for _, text in rows]), strict=True)
    expected = [(row[0], *pair) for row, ids in expected for pair in enumerate(ids)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_pieces(spark):
    assert piece_layout(documents(spark, [])).collect() == []
