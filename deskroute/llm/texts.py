"""Task-side helpers for text columns: contiguous byte buffers and dictionary-encoded words."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from deskroute.llm.arrays import chunk_slices, splitmix64, concat_ranges, row_sums

# Bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 4 * 2**20

_MAX_CACHED_WORDS = 600_000


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``target_bytes`` of ``text``."""
    for batch in batches:
        for rows in chunk_slices(
            np.asarray(pc.binary_length(batch["text"])), target_bytes
        ):
            yield batch[rows]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a sanitized text column as an Arrow UDF, one slice of rows at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = chunk_slices(np.asarray(pc.binary_length(texts)), SLICE_BYTES)
        return pa.concat_arrays([func(texts[rows]) for rows in slices])

    return arrow_udf(apply_in_slices, return_type)(sanitize_text(text))


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0 if none match."""
    matches_per_byte = (
        (
            byte_class
            for byte_class, pattern in enumerate(patterns, 1)
            if re.match(pattern, bytes([byte]))
        )
        for byte in range(256)
    )
    return bytes(next(matches, 0) for matches in matches_per_byte)


NOT_WHITESPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    ``ids`` index into ``vocabulary``, the distinct words. The last three fields hold the start and
    end of each word and the start of each text, as byte offsets into the concatenated texts.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    start_bytes: np.ndarray
    end_bytes: np.ndarray
    text_bytes: np.ndarray


class Texts(NamedTuple):
    """A batch of texts stored as a contiguous byte buffer with offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: bytes = b"", after: bytes = b"") -> "Texts":
        """Build from an array without nulls, wrapping each text in ``before`` and ``after``."""
        texts = texts.cast(pa.large_binary())
        if before or after:
            prefix, suffix, separator = pa.array(
                [before, after, b""], pa.large_binary()
            )
            texts = pc.binary_join_element_wise(prefix, texts, suffix, separator)
        if not len(texts):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def kinds(self, class_table: bytes) -> np.ndarray:
        """Classify each byte using a table from ``build_byte_class_table``."""
        return np.frombuffer(bytearray(self.data).translate(class_table), np.uint8)

    def words(self, byte_classes: np.ndarray) -> Words:
        """Split the texts into maximal runs of one byte class, dropping runs of class 0."""
        return self.cut(byte_classes[1:] != byte_classes[:-1], byte_classes)

    def cut(
        self, split_after: np.ndarray, byte_classes: np.ndarray | None = None
    ) -> Words:
        """Split the texts after each byte where ``split_after`` is true."""
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        word_idx = (
            np.arange(len(bounds) - 1)
            if byte_classes is None
            else np.flatnonzero(byte_classes[bounds[:-1]] > 0)
        )
        encoded = Texts(self.data, bounds).to_arrow().take(word_idx).dictionary_encode()
        starts = bounds[word_idx]
        offsets = np.searchsorted(starts, self.offsets)
        ids = np.asarray(encoded.indices)
        return Words(
            ids, encoded.dictionary, offsets, starts, bounds[word_idx + 1], self.offsets
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text."""
        positional_codes = concat_ranges(0, np.diff(self.offsets)) * 256 + self.data
        return splitmix64(row_sums(splitmix64(positional_codes), self.offsets))


def split_words(column: pa.Array, class_table: bytes) -> Words:
    """Split a text column into words using a table from ``build_byte_class_table``."""
    texts = Texts.of(column)
    return texts.words(texts.kinds(class_table))


class WordCache:
    """Memoizes an expensive per-word function within a task. The cache is reset when full."""

    def __init__(self, func: Callable[[pa.Array], pa.Array]):
        self._function = func
        self._words = self._values = None

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            self._words is None
            or len(self._words) > _MAX_CACHED_WORDS
            or self._is_heavy()
        ):
            self._words, self._values = words, self._function(words)
            return self._values
        cache_idx = np.array(pc.index_in(words, self._words).fill_null(-1))
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._values = pa.concat_arrays(
            [self._values, self._function(words.take(misses))]
        )
        return self._values.take(cache_idx)

    def _is_heavy(self) -> bool:
        return self._words.nbytes > 4 * SLICE_BYTES
