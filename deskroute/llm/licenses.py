"""Licence detection: locate exact matches of each template's required text in documents."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskroute.llm.arrays import to_list_array, concat_ranges, row_sums
from deskroute.llm.license_markup import WORD, Template
from deskroute.llm.texts import (
    Words,
    build_byte_class_table,
    select_id_and_text,
    split_words,
    slice_text_batches,
)

_WORD_BYTES = build_byte_class_table(WORD.encode())

_SCHEMA = """doc_id long, n_words long, coverage double, matches array<struct<
    template string, label string, first_word long, n_words long,
    start_byte long, end_byte long>>"""


def scan_licenses(documents: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``coverage`` and ``matches`` for each row, without a shuffle.

    Words are runs of digits, letters and non-ASCII characters. Each match has a ``template``, a
    ``label`` and a span in both zero-based word offsets and UTF-8 bytes. Matches are sorted by
    start position, then template order, and may overlap. ``coverage`` is the fraction of words
    inside a match: close to 1 for a licence file, close to 0 for a text that just has a notice.

    Null or empty text yields no words, no matches and a coverage of 0. Duplicate rows and null ids
    are scanned normally. Other columns are ignored.
    """
    scanner = _LicenseScanner(templates)

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(pc.ascii_lower(batch["text"]), _WORD_BYTES)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **scanner.describe(words)}
            )

    return select_id_and_text(documents).mapInArrow(scan_batches, _SCHEMA)


class _LicenseScanner:
    """Runs every template automaton using a shared vocabulary of all template words."""

    def __init__(self, templates: Sequence[Template]):
        self._templates = templates
        vocabulary = sorted(set().union(*(template.words for template in templates)))
        self._numbers = {word: word_id for word_id, word in enumerate(vocabulary)}
        self._known = pa.array(vocabulary, pa.large_binary())
        self._begins = np.zeros((len(templates), len(vocabulary) + 1), bool)
        for first_word_mask, template in zip(self._begins, templates, strict=True):
            first_word_mask[
                [self._numbers[word] for word in template.first_words()]
            ] = True

    def describe(self, words: Words) -> dict[str, pa.Array]:
        template_indices, starts, ends = self._matches(words)
        covered = np.zeros(len(words.ids), np.int64)
        covered[concat_ranges(starts, ends - starts)] = 1
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        fields = {
            "template": pa.array([t.name for t in self._templates], pa.string()).take(
                template_indices
            ),
            "label": pa.array([t.label for t in self._templates], pa.string()).take(
                template_indices
            ),
            "first_word": starts - words.offsets[text_indices],
            "n_words": ends - starts,
            "start_byte": words.start_bytes[starts] - words.text_bytes[text_indices],
            "end_byte": words.end_bytes[ends - 1] - words.text_bytes[text_indices],
        }
        matches = pa.record_batch(fields).to_struct_array()
        word_counts = np.diff(words.offsets)
        return {
            "n_words": pa.array(word_counts),
            "coverage": pa.array(
                row_sums(covered, words.offsets) / np.maximum(word_counts, 1)
            ),
            "matches": to_list_array(np.searchsorted(starts, words.offsets), matches),
        }

    def _matches(self, words: Words) -> np.ndarray:
        """Return matches as three rows (template index, start word, end word), sorted by start."""
        vocab_ids = pc.index_in(words.vocabulary, self._known).fill_null(
            len(self._known)
        )
        word_ids = np.asarray(vocab_ids)[words.ids]
        starts = np.flatnonzero(self._begins.any(axis=0)[word_ids])
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
        threads = np.column_stack([starts, starts, text_ends])
        first_word_ids = word_ids[starts]
        matches = [np.zeros((0, 3), np.int64)]
        for index, template in enumerate(self._templates):
            spans = template.run(
                word_ids, self._numbers, threads[self._begins[index][first_word_ids]]
            )
            matches.append(np.column_stack([np.full(len(spans), index), spans[:, :2]]))
        matches = np.concatenate(matches)
        return matches[np.argsort(matches[:, 1], kind="stable")].T.copy()
