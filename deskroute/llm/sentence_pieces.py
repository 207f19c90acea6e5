"""SentencePiece n-best encoding and decoding of whole documents.

A document's lattice splits into independent segments, roughly its words, and each distinct segment
is encoded once per task. The n best segmentations can differ from the best one only in the n - 1
segments with the smallest regret (score gap to the second-best path), so A* searches only those.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    posexplode,
    reverse,
    size,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskroute.llm.arrays import (
    smallest_k_per_row,
    to_list_array,
    unpack_list_array,
    owners,
    row_sums,
)
from deskroute.llm.piece_lattice import NO_PATH, SCORE_UNIT, Lattice, Vocabulary
from deskroute.llm.texts import (
    Texts,
    WordCache,
    Words,
    select_id_and_text,
    slice_text_batches,
)

_SCHEMA = """doc_id long, ids array<int>, score double, alternatives array<struct<
    score double, edits array<struct<position int, removed int, ids array<int>>>>>,
    round_trip boolean"""

# A lattice needs on the order of 100 bytes of memory per byte of an uncached segment.
_SLICE_BYTES = 2**21


def encode(documents: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Encode documents into their n best segmentations in a single scan.

    Returns ``doc_id``, ``ids``, ``score``, ``alternatives`` and ``round_trip`` for each row.
    ``ids`` is the segmentation with the highest ``score``, the sum of its piece scores; ties favor
    longer pieces towards the end. ``alternatives`` holds up to ``n_best - 1`` next-best
    segmentations, stored as edits to the best one; use ``segmentations`` to expand them.
    ``round_trip`` is true if ``ids`` decode to the exact input, as they do with byte fallback.

    Texts are not normalized. A null or empty text has no ids, score 0 and no alternatives.
    Duplicate rows and rows with a null ``doc_id`` are encoded as usual. Other columns are ignored.
    """
    schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(lambda segments: _encode_segments(vocabulary, segments))
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            segments = _split_segments(vocabulary, batch["text"])
            encodings = cache(segments.vocabulary).take(segments.ids)
            ids, scores, alternatives = _assemble_encodings(
                vocabulary, segments, encodings, n_best
            )
            exact = pc.equal(
                _decode_ids(vocabulary, ids), batch["text"].cast(pa.large_binary())
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, scores, alternatives, exact], arrow_schema
            )

    return select_id_and_text(documents).mapInArrow(encode_partition, schema)


def segmentations(encoded: DataFrame) -> DataFrame:
    """Return ``doc_id``, 1-based ``rank``, ``score`` and the full ``ids`` of each segmentation."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        tail = F.slice(ids, edit.position + edit.removed + 1, size(ids))
        return concat(F.slice(ids, 1, edit.position), edit.ids, tail)

    no_edits = array().cast(
        encoded.schema["alternatives"].dataType.elementType["edits"].dataType
    )
    ranked = concat(array(struct("score", no_edits.alias("edits"))), "alternatives")
    return encoded.select(
        "doc_id", "ids", posexplode(ranked).alias("place", "path")
    ).select(
        "doc_id",
        (col("place") + 1).alias("rank"),
        "path.score",
        aggregate(reverse("path.edits"), "ids", apply_edit).alias("ids"),
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Byte pieces that form invalid
    UTF-8 decode to U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = _decode_ids(vocabulary, id_lists).cast(pa.binary())
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return make_valid_utf8(arrow_udf(decode_batch, "binary")(ids).cast("string"))


def _split_segments(vocabulary: Vocabulary, column: pa.Array) -> Words:
    prefixed = pc.binary_join_element_wise(
        vocabulary.prefix, column.cast(pa.binary()), b""
    )
    texts = Texts.of(pc.if_else(pc.equal(column, ""), b"", prefixed))
    return texts.cut(vocabulary.safe_cuts(texts.data))


def _encode_segments(vocabulary: Vocabulary, segments: pa.Array) -> pa.StructArray:
    lattice = Lattice(vocabulary, Texts.of(segments))
    path, offsets, regrets = lattice.best_paths()
    ids = to_list_array(offsets, lattice.ids[path].astype(np.int32))
    scores = np.diff(lattice.forward[lattice.offsets])
    return pa.record_batch(
        {"ids": ids, "score": scores, "regret": regrets}
    ).to_struct_array()


def _assemble_encodings(
    vocabulary: Vocabulary, segments: Words, encodings: pa.StructArray, n_best: int
) -> tuple[pa.Array, np.ndarray, list]:
    """Combine segment encodings into each text's best ids, score and alternatives."""
    ids, id_offsets = unpack_list_array(encodings.field("ids"))
    totals = row_sums(np.asarray(encodings.field("score")), segments.offsets)
    regrets = np.asarray(encodings.field("regret"))
    text_index = owners(segments.offsets)
    candidates = smallest_k_per_row(text_index, regrets, n_best - 1)
    candidates = np.sort(candidates[regrets[candidates] < NO_PATH])
    text_starts = id_offsets[segments.offsets]
    positions = id_offsets[candidates] - text_starts[text_index[candidates]]
    alternatives = _iter_alternatives(
        vocabulary, segments, candidates, positions, totals, n_best
    )
    return to_list_array(text_starts, ids), totals * SCORE_UNIT, list(alternatives)


def _iter_alternatives(
    vocabulary: Vocabulary,
    segments: Words,
    candidates: np.ndarray,
    positions: np.ndarray,
    totals: np.ndarray,
    n_best: int,
) -> Iterator[list[tuple]]:
    """Yield each text's alternatives, given its candidate segments and their token positions."""
    lattice = Lattice(
        vocabulary, Texts.of(segments.vocabulary.take(segments.ids[candidates]))
    )
    segment_by_edge = memoryview(owners(lattice.offsets)[lattice.starts])
    ids, positions = memoryview(lattice.ids), positions.tolist()

    def split_path(edges: list[int]) -> list[tuple[int, list[int]]]:
        runs = groupby(edges, segment_by_edge.__getitem__)
        return [
            (positions[segment], [ids[edge] for edge in run]) for segment, run in runs
        ]

    bounds = lattice.offsets[np.searchsorted(candidates, segments.offsets)]
    for total, ((top, best), *others) in zip(
        totals, lattice.n_best(bounds, n_best), strict=True
    ):
        base = dict(split_path(best))
        yield [
            (
                (total - top + score) * SCORE_UNIT,
                [
                    (pos, len(base[pos]), new)
                    for pos, new in split_path(edges)
                    if new != base[pos]
                ],
            )
            for score, edges in others
        ]


def _decode_ids(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids, offsets = unpack_list_array(id_lists)
    valid_indices = np.flatnonzero((ids >= 0) & (ids < len(vocabulary.surfaces)))
    if len(valid_indices) < len(ids):
        ids = ids[valid_indices].astype(np.int64)
        offsets = np.searchsorted(valid_indices, offsets)
    pieces = Texts.of(vocabulary.surfaces.take(ids))
    decoded = Texts(pieces.data, pieces.offsets[offsets]).to_arrow()
    unprefixed = pc.binary_replace_slice(decoded, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(decoded, vocabulary.prefix), unprefixed, decoded)
