"""Encode documents as token ids using a ``tokenizers`` file."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deskroute.llm.arrays import to_list_array, unpack_list_array
from deskroute.llm.texts import (
    NOT_WHITESPACE,
    Texts,
    WordCache,
    build_byte_class_table,
    select_id_and_text,
    slice_text_batches,
)

ID_BYTES = 4
_ID_LISTS = pa.list_(pa.uint32())

_FIRST_COMBINING_BYTE = 0xCC
_LETTER, _MARK = 1, 2
_LETTERS_AND_MARKS = build_byte_class_table(rb"[a-z]", rb"[.,;:!?#$%&*)]")

# Lowercase letters of the Latin, Greek and Cyrillic alphabets.
_LOWERCASE_LETTERS = [
    letter for letter in map(chr, range(0x530)) if category(letter) == "Ll"
]

# Detects whether a tokenizer is sensitive to case, whitespace type or a word's context.
_PROBE_TEXT = "It's  New York,\tnew\nyork.\r\n (See: A.B; x*y?) 1 2 12 9% É é! größe a#b c$ R&D ... end "


def tokenize(documents: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Return ``doc_id`` and ``ids``: token ids plus ``eos_id``, packed as little-endian uint32.

    No other special tokens are added, so a null or empty text yields only ``eos_id``. The tokenizer
    file only needs to be readable on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _CachingEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in slice_text_batches(batches):
            ids, offsets = unpack_list_array(encoder.encode(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id).astype("<u4", copy=False)
            packed = Texts(
                ids.view(np.uint8), (offsets + np.arange(len(offsets))) * ID_BYTES
            )
            encoded = packed.to_arrow().cast(pa.binary())
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": encoded})

    return select_id_and_text(documents).mapInArrow(encode, "doc_id long, ids binary")


class _CachingEncoder:
    """Wraps a tokenizer, caching token ids per distinct word when that gives identical output.

    This holds for tokenizers that lowercase, drop whitespace and split punctuation from words. With
    any other tokenizer, or if a text contains an added token, the text is encoded whole.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._spellings = {
            ord(c): form for c in _LOWERCASE_LETTERS if (form := self._model_form(c))
        }
        self._plain_letters = frozenset(map(chr, self._spellings))
        self._cached_ids = WordCache(self._word_ids)
        probe = pa.array([_PROBE_TEXT])
        self._by_word = self._wordwise(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_word:
            return self._whole(texts)
        lowercase_bytes = Texts.of(texts).data.tobytes().lower()
        added_tokens = [
            token for token in self._added if token.encode().lower() in lowercase_bytes
        ]
        if not added_tokens:
            return self._wordwise(texts)
        has_added_token = np.any(
            [pc.match_substring(texts, t, ignore_case=True) for t in added_tokens],
            axis=0,
        )
        parts = [
            self._wordwise(texts.filter(~has_added_token)),
            self._whole(texts.filter(has_added_token)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(has_added_token, kind="stable"))
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), _ID_LISTS, size=len(texts))

    def _wordwise(self, column: pa.Array) -> pa.Array:
        original = Texts.of(column)
        texts = original._replace(
            data=np.frombuffer(bytearray(original.data).lower(), np.uint8)
        )
        # Preserve case before a combining mark: uppercase and lowercase can compose differently.
        before_combining = np.flatnonzero(original.data[1:] >= _FIRST_COMBINING_BYTE)
        texts.data[before_combining] = original.data[before_combining]
        non_space = texts.kinds(NOT_WHITESPACE)
        byte_classes = texts.kinds(_LETTERS_AND_MARKS)
        before_punctuation = (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _MARK
        )
        words = texts.cut(
            (non_space[1:] != non_space[:-1]) | before_punctuation, non_space
        )
        ids, offsets = unpack_list_array(
            self._cached_ids(words.vocabulary).take(words.ids)
        )
        return to_list_array(offsets[words.offsets], ids)

    def _model_form(self, letter: str) -> str | None:
        """Return the pre-tokenized form of a letter that the normalizer leaves unchanged."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or normalizer is None
            or normalizer.normalize_str(letter) != letter
        ):
            return None
        return "".join(form for form, _ in pre_tokenizer.pre_tokenize_str(letter))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Encode words, passing those with only lowercase letters straight to the model (3x faster)."""
        model_tokenize = self._tokenizer.model.tokenize
        is_plain = self._plain_letters.issuperset

        def encode_word(word: str) -> list[int]:
            if is_plain(word):
                return [
                    token.id
                    for token in model_tokenize(word.translate(self._spellings))
                ]
            return self._ids(word)

        word_strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        return pa.array(map(encode_word, word_strings), _ID_LISTS, size=len(words))
