"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words and landmark words.

Two words are similar if they share three-character subsequences, contiguous or not. An occurrence's
weight decays with each skipped character, so a word with insertions or deletions stays close to its
original spelling. The start and end markers of a word count as characters.

The kernel value is the cosine similarity of the weighted counts, raised to the fourth power. This
is still a valid kernel, and it suppresses the background similarity between unrelated words.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskroute.llm.arrays import (
    chunk_slices,
    splitmix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    row_sums,
    run_offsets,
)
from deskroute.llm.texts import Texts

DECAY = 0.7
MAX_SKIPPED = 3

# Offsets of a subsequence's second and third characters, relative to the first.
_SUBSEQUENCE_OFFSETS = list(combinations(range(1, 3 + MAX_SKIPPED), 2))

_CODE_BITS, _SCREEN_BITS, _SKIP_BITS = 44, 20, 2
_BYTES_PER_BATCH = 4096


class SubsequenceKernel:
    """An inverted index from subsequences to the landmarks that contain them."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        rows, codes, weights = _extract_subsequences(pa.array(landmarks, pa.string()))
        order = np.argsort(codes, kind="stable")
        self._offsets = run_offsets(codes[order])
        self._codes = np.append(codes[order][self._offsets[:-1]], 1 << _CODE_BITS)
        self._rows = rows[order]
        self._weights = weights[order]
        self._screen = np.zeros(1 << _SCREEN_BITS, bool)
        self._screen[codes >> _CODE_BITS - _SCREEN_BITS] = True

    def blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the words-by-landmarks kernel matrix in blocks of a few hundred rows."""
        num_landmarks = len(self.landmarks)
        yield np.zeros((0, num_landmarks))
        for chunk in chunk_slices(
            np.asarray(pc.binary_length(words)) + 2, _BYTES_PER_BATCH
        ):
            rows, codes, weights = _extract_subsequences(words[chunk])
            hits = np.flatnonzero(self._screen[codes >> _CODE_BITS - _SCREEN_BITS])
            code_idx = np.searchsorted(self._codes, codes[hits])
            is_match = self._codes[code_idx] == codes[hits]
            hits = hits[is_match]
            code_idx = code_idx[is_match]
            counts = self._offsets[code_idx + 1] - self._offsets[code_idx]
            postings = concat_ranges(self._offsets[code_idx], counts)
            flat_idx = (
                np.repeat(rows[hits] * num_landmarks, counts) + self._rows[postings]
            )
            products = np.repeat(weights[hits], counts) * self._weights[postings]
            cosines = np.bincount(
                flat_idx, products, (chunk.stop - chunk.start) * num_landmarks
            )
            yield np.square(np.square(cosines)).reshape(
                chunk.stop - chunk.start, num_landmarks
            )

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Return each word's coefficient-weighted sum of kernel values over the landmarks."""
        return np.concatenate([block @ coefficients for block in self.blocks(words)])

    def nystroem_map(self) -> np.ndarray:
        """Return the matrix that projects kernel values into the Nystroem feature space."""
        gram = np.concatenate(list(self.blocks(pa.array(self.landmarks, pa.string()))))
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
            eigenvalues[eigenvalues > 1e-8]
        )


def _extract_subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, hash code and L2-normalized weight of each word's distinct subsequences."""
    padded_text = Texts.of(words, before=b"^", after=b"$").data.tobytes().decode()
    codepoints = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    word_idx = owners(lengths_to_offsets(np.asarray(pc.utf8_length(words)) + 2))
    first, second, third = (
        (splitmix64(codepoints, position) >> 64 - _CODE_BITS).view(np.int64)
        << _SKIP_BITS
        for position in range(3)
    )
    first |= word_idx << _CODE_BITS + _SKIP_BITS
    keys = [np.zeros(0, np.int64)]
    for middle, last in _SUBSEQUENCE_OFFSETS:
        stop = max(len(codepoints) - last, 0)
        packed_keys = (
            first[:stop] ^ second[middle : middle + stop] ^ third[last:] | last - 2
        )
        keys.append(packed_keys[word_idx[:stop] == word_idx[last:]])
    keys = np.sort(np.concatenate(keys))
    runs = run_offsets(keys >> _SKIP_BITS)
    weights = row_sums(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[keys & (1 << _SKIP_BITS) - 1], runs
    )
    distinct_keys = keys[runs[:-1]] >> _SKIP_BITS
    rows = distinct_keys >> _CODE_BITS
    codes = distinct_keys & (1 << _CODE_BITS) - 1
    return rows, codes, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
