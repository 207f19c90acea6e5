"""Split texts into sentences of lowercase words, normalizing common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskroute.llm.arrays import to_list_array, concat_ranges, run_offsets
from deskroute.llm.texts import NOT_WHITESPACE, Texts, build_byte_class_table

# Longer sentences are split into chunks so that length cannot dilute a single word's signal.
SENTENCE_WORDS = 24

_ASCII_LETTER, _OTHER_LETTER = 1, 2
_LETTERS = build_byte_class_table(rb"[A-Za-z]", rb"[0-9\x80-\xFF]")


class Sentences(NamedTuple):
    """Dictionary-encoded words. ``offsets`` delimit sentences; ``text_offsets`` delimit texts."""

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    text_offsets: np.ndarray

    def holding(self, positions: np.ndarray) -> pa.Array:
        """Return the words of the sentence containing each word position."""
        sentences = to_list_array(self.offsets, self.ids).take(
            self.sentence_at(positions)
        )
        words = self.vocabulary.take(sentences.flatten()).cast(pa.string())
        return to_list_array(np.asarray(sentences.offsets), words)

    def sentence_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def split_sentences(column: pa.Array) -> Sentences:
    """Split texts at ``.``, ``!``, ``?`` and line breaks, deduplicating words in each sentence.

    Words are split on whitespace and stripped of non-letters, so ``f.o.o.l`` and ``fo*ol`` become
    ``fool``. Single letters separated by single spaces, as in ``f o o l``, merge into one word.
    """
    texts = Texts.of(column, before=b"\n", after=b"\n")
    in_word = texts.kinds(NOT_WHITESPACE)
    letters = texts.kinds(_LETTERS)
    is_isolated = (
        (letters[1:-1] == _ASCII_LETTER) & (in_word[:-2] == 0) & (letters[2:] == 0)
    )
    in_word[2:-2] |= is_isolated[:-2] & (texts.data[2:-2] == ord(" ")) & is_isolated[2:]
    words = texts.words(in_word)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.large_string()))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    normalized = pc.replace_with_mask(
        lowercased, has_non_alpha, stripped
    ).dictionary_encode()

    is_end = np.isin(texts.data[words.end_bytes - 1], list(b".!?"))
    is_start = np.append(
        True, is_end | np.isin(texts.data[words.end_bytes], list(b"\r\n"))
    )
    is_start[words.offsets] = True
    position_in_sentence = concat_ranges(0, np.diff(np.flatnonzero(is_start)))
    sentence = np.cumsum(position_in_sentence % SENTENCE_WORDS == 0)
    ids = np.asarray(normalized.indices)[words.ids]
    keep = np.sort(np.unique(sentence << 32 | ids, return_index=True)[1])
    text_offsets = np.searchsorted(keep, words.offsets)
    return Sentences(
        ids[keep], normalized.dictionary, run_offsets(sentence[keep]), text_offsets
    )
