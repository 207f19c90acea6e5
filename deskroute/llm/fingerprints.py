"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, 2006).

Text is split wherever the rolling hash of a seven-byte window falls below a threshold, and each
chunk is hashed to one signature character, so an edit only changes nearby characters. The block
size (the mean chunk length) grows with the text length. The fingerprint format is
``block size:signature:signature at twice the block size:checksum of the text``.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from deskroute.llm.arrays import splitmix64, owners, concat_ranges
from deskroute.llm.texts import Texts, map_texts

_WINDOW = 7
_MIN_BLOCK_SIZE = 3

# Minimum, target and maximum chunk counts. The initial block size aims for at most the target and
# is halved while the count is below the minimum. If repetitive text would exceed the maximum, the
# last chunk holds the remainder.
_FEW_PIECES = 16
_USUAL_PIECES = 64
_MOST_PIECES = 128

# Similarity between signatures with no common substring of this length is treated as coincidental.
_MIN_COMMON_SUBSTRING = 4

# The Base64 alphabet.
_BASE64_ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

_LONG_REPEAT = re.compile(r"(.)\1{3,}")


def fingerprint(text: Column | str) -> Column:
    """Compute a fingerprint over all UTF-8 bytes of each text.

    Null is treated as an empty string and yields empty signatures. The result depends only on the
    text, so identical texts have identical fingerprints.
    """
    return map_texts(fingerprints_of, text, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprint columns with ``compare``, returning null if either value is null."""

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array(
            [None if None in pair else compare(*pair) for pair in pairs], pa.float64()
        )

    return arrow_udf(compare_batch, "double")(left, right)


def fingerprints_of(texts: pa.Array) -> pa.Array:
    lengths = np.asarray(pc.binary_length(texts))
    block_sizes = _MIN_BLOCK_SIZE << np.arange(32)
    return _compute_fingerprints(
        texts, block_sizes[np.searchsorted(block_sizes * _USUAL_PIECES, lengths)]
    )


def compare(left: str, right: str) -> float:
    """Return a similarity in [0, 1]: 1 - signature edit distance / combined signature length.

    Identical fingerprints score 1. Otherwise the result is the best score across their shared
    block sizes, or 0 if they have none in common.
    """
    if left == right:
        return 1.0
    left_sigs = _signatures_by_block_size(left)
    right_sigs = _signatures_by_block_size(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs
        ),
        default=0.0,
    )


def edit_distance(left: str, right: str) -> int:
    """Return the insertion/deletion distance, using a bit-parallel longest common subsequence."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()


def _signatures_by_block_size(fingerprint_str: str) -> dict[int, str]:
    block_size, fine, coarse, _ = fingerprint_str.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _signature_similarity(left: str, right: str) -> float:
    left, right = _LONG_REPEAT.sub(r"\1\1\1", left), _LONG_REPEAT.sub(r"\1\1\1", right)
    starts = range(len(left) - _MIN_COMMON_SUBSTRING + 1)
    if not any(
        left[start : start + _MIN_COMMON_SUBSTRING] in right for start in starts
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def _compute_fingerprints(texts: pa.Array, block_sizes: np.ndarray) -> pa.Array:
    # Prefix each text with zeros so its rolling windows never overlap the previous text.
    data, offsets = Texts.of(texts, before=bytes(_WINDOW))
    text_starts = offsets[:-1]
    text_ends = offsets[1:] - _WINDOW
    windows = np.ndarray(len(data) - _WINDOW, "<u8", data, strides=(1,))
    rolling_hashes = splitmix64(windows >> 8)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(rolling_hashes)])

    thresholds = np.iinfo(np.uint64).max // block_sizes.astype(np.uint64)
    triggers = np.flatnonzero(
        rolling_hashes < np.repeat(thresholds, np.diff(offsets))[: len(rolling_hashes)]
    )
    text_indices = np.searchsorted(offsets, triggers, "right") - 1

    def build_signatures(trigger_mask: np.ndarray) -> pa.Array:
        chunk_ends = (
            triggers[trigger_mask & (triggers + 1 < text_ends[text_indices])] + 1
        )
        chunk_ends = chunk_ends[
            concat_ranges(0, np.diff(np.searchsorted(chunk_ends, offsets)))
            < _MOST_PIECES - 1
        ]
        chunk_ends = np.sort(
            np.concatenate([chunk_ends, text_ends[text_ends > text_starts]])
        )
        signature_offsets = np.searchsorted(chunk_ends, offsets)
        chunk_starts = np.maximum(
            np.append(0, chunk_ends)[:-1], text_starts[owners(signature_offsets)]
        )
        chars = np.frombuffer(_BASE64_ALPHABET, np.uint8)[
            splitmix64(prefix_sums[chunk_ends] - prefix_sums[chunk_starts]) % 64
        ]
        return Texts(chars, signature_offsets).to_arrow().cast(pa.string())

    fine = build_signatures(np.ones(len(triggers), bool))
    coarse = build_signatures(rolling_hashes[triggers] < thresholds[text_indices] // 2)
    checksums = splitmix64(prefix_sums[text_ends] - prefix_sums[text_starts]) >> 32
    size_strings, checksum_strings = (
        pa.array(values).cast(pa.string()) for values in (block_sizes, checksums)
    )
    fingerprints = pc.binary_join_element_wise(
        size_strings, fine, coarse, checksum_strings, ":"
    )
    too_coarse = (np.asarray(pc.binary_length(fine)) < _FEW_PIECES) & (
        block_sizes > _MIN_BLOCK_SIZE
    )
    if not too_coarse.any():
        return fingerprints
    recomputed = _compute_fingerprints(
        texts.filter(too_coarse), block_sizes[too_coarse] // 2
    )
    return pc.replace_with_mask(fingerprints, pa.array(too_coarse), recomputed)
