"""Lattice of all segmentations of a text under a SentencePiece vocabulary.

Nodes are byte positions and edges are pieces. A forward Viterbi pass computes the best score up to
each node. A backward A* search uses that score as an exact heuristic for the remaining path, so
complete paths are found in descending score order (Soong and Huang, 1991).
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from deskroute.llm.arrays import lengths_to_offsets, owners, concat_ranges, run_offsets
from deskroute.llm.texts import Texts

# Scores are quantized to multiples of this unit, so sums and ties are exact in any order.
SCORE_UNIT = 2.0**-16

NO_PATH = 2**60

_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces indexed by id, with a byte trie stored as sorted ``node * 256 + byte`` keys."""

    surfaces: pa.Array
    scores: np.ndarray
    prefix: bytes
    fallback_ids: np.ndarray
    trie_keys: np.ndarray
    trie_children: np.ndarray
    piece_at_node: np.ndarray
    adjacent_in_a_piece: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load the vocabulary from a SentencePiece model file.

        Unigram scores are already log probabilities and are used as is. A BPE model only has
        integer merge ranks, which are converted to log probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_file)
        fallback_ids = np.full(256, model.unk_id())
        trie_pieces = {}
        surfaces = []
        for piece_id in range(len(model)):
            surface = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode()
            if model.is_byte(piece_id):
                surface = bytes([int(surface[1:-1], 16)])
                fallback_ids[surface[0]] = piece_id
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surface = model.decode([piece_id]).encode()
            elif not model.is_unused(piece_id):
                trie_pieces[piece_id] = surface
            surfaces.append(surface)
        scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
        if (scores == scores.round()).all():
            scores[fallback_ids] = -np.inf
            ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
            scores = -np.log(ranks * (1 / ranks).sum())
        prefix = (
            b" " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else b""
        )
        quantized_scores = np.round(scores / SCORE_UNIT).astype(np.int64)
        surfaces = pa.array(surfaces, pa.large_binary())
        return cls(
            surfaces, quantized_scores, prefix, fallback_ids, *_build_trie(trie_pieces)
        )

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Flag bytes that are safe to split after, as no piece or character spans the boundary."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return ~self.adjacent_in_a_piece[byte_pairs] & (data[1:] & 0xC0 != 0x80)

    def edges(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every piece match, sorted by end and then by start.

        Out-of-vocabulary characters fall back to byte pieces, or else one unknown piece per byte.
        """
        data = texts.data
        char_index = np.cumsum(data & 0xC0 != 0x80)
        in_vocab = np.zeros(len(data) + 1, bool)
        start = np.arange(len(data))
        limit = texts.offsets[1:][owners(texts.offsets)]
        node, matches = np.zeros(len(data), np.int64), []
        for length in count(1):
            key = node * 256 + data[start + length - 1]
            key_index = np.searchsorted(self.trie_keys, key)
            node = np.where(
                self.trie_keys[key_index] == key, self.trie_children[key_index], 0
            )
            hits = np.flatnonzero(self.piece_at_node[node] >= 0)
            first = start[hits]
            matches.append((first, first + length, self.piece_at_node[node[hits]]))
            in_vocab[
                char_index[first[char_index[first] == char_index[first + length - 1]]]
            ] = True
            active = np.flatnonzero((node > 0) & (start + length < limit))
            if not len(active):
                break
            start = start[active]
            limit = limit[active]
            node = node[active]
        unknown = np.flatnonzero(~in_vocab[char_index])
        matches.append((unknown, unknown + 1, self.fallback_ids[data[unknown]]))
        starts, ends, ids = map(
            np.concatenate, zip(*matches[-2::-1], matches[-1], strict=True)
        )
        order = np.argsort(ends, kind="stable")
        return starts[order], ends[order], ids[order]


class Lattice:
    """Concatenated lattices for a batch of non-empty segments, with their Viterbi scores."""

    def __init__(self, vocabulary: Vocabulary, segments: Texts):
        self.offsets = segments.offsets
        self.starts, self.ends, self.ids = vocabulary.edges(segments)
        self.scores = vocabulary.scores[self.ids]
        self.entering = np.searchsorted(self.ends, np.arange(len(segments.data) + 2))
        self.forward = self._viterbi()

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's best-path edges, their offsets, and each segment's regret.

        Regret is the score gap to the second-best path, which has exactly one sidetrack edge off
        the best path. Ties are broken in favor of the longer last piece.
        """
        loss = self.forward[self.ends] - self.forward[self.starts] - self.scores
        best_edge = np.full(len(self.forward), len(loss))
        np.minimum.at(best_edge, self.ends[loss == 0], np.flatnonzero(loss == 0))
        on_path = np.zeros(len(self.forward), bool)
        first, node = self.offsets[:-1], self.offsets[1:]
        while len(node):
            on_path[node] = True
            node = self.starts[best_edge[node]]
            first, node = first[node > first], node[node > first]
        path = best_edge[on_path]
        loss[path] = NO_PATH
        regret = np.full(len(self.offsets) - 1, NO_PATH)
        sidetracks = on_path[self.ends]
        np.minimum.at(
            regret, owners(self.offsets)[self.starts[sidetracks]], loss[sidetracks]
        )
        return path, np.searchsorted(self.starts[path], self.offsets), regret

    def n_best(self, bounds: np.ndarray, n: int) -> list[list[tuple[int, list[int]]]]:
        """Return the top ``n`` ``(score, edges)`` paths between consecutive bounds, best first."""
        arrays = self.entering, self.starts, self.scores, self.forward
        entering, starts, scores, forward = map(memoryview, arrays)
        results, tie_breaker = [], count()
        for first, last in pairwise(bounds.tolist()):
            completed, queue = [], [(0, last, 0, 0, None)]
            while queue:
                _, node, _, score, path = queue.pop(0)
                if node == first:
                    completed.append((score, _backtrack(path)))
                else:
                    for edge in range(entering[node], entering[node + 1]):
                        start = starts[edge]
                        new_score = score + scores[edge]
                        estimate = forward[start] + new_score
                        queue.append(
                            (
                                -estimate,
                                start,
                                next(tie_breaker),
                                new_score,
                                (edge, path),
                            )
                        )
                    queue.sort()
                # The heuristic is exact, so entries outside the top n can safely be pruned.
                del queue[n - len(completed) :]
            results.append(completed)
        return results

    def _viterbi(self) -> np.ndarray:
        """Score all segments in lockstep, byte by byte, then accumulate totals across segments."""
        lengths = np.diff(self.offsets)
        depth = np.append(0, concat_ranges(1, lengths))
        starts_mid_segment = depth[self.ends] > self.ends - self.starts
        order = np.argsort(depth[self.ends], kind="stable")
        sources = (self.starts * starts_mid_segment)[order]
        targets = self.ends[order]
        scores = self.scores[order]
        forward = np.append(0, np.full(len(depth) - 1, -NO_PATH))
        for low, high in pairwise(run_offsets(depth[targets]).tolist()):
            np.maximum.at(
                forward,
                targets[low:high],
                forward[sources[low:high]] + scores[low:high],
            )
        forward[1:] += np.repeat(
            lengths_to_offsets(forward[self.offsets[1:]])[:-1], lengths
        )
        return forward


def _backtrack(path: tuple | None) -> list[int]:
    edges = []
    while path:
        edge, path = path
        edges.append(edge)
    return edges


def _build_trie(pieces: dict[int, bytes]) -> tuple[np.ndarray, ...]:
    children = {}
    terminal_nodes = []
    byte_pairs = set()
    for surface in pieces.values():
        node = 0
        for byte in surface:
            node = children.setdefault(node * 256 + byte, len(children) + 1)
        terminal_nodes.append(node)
        byte_pairs.update(first * 256 + second for first, second in pairwise(surface))
    piece_at_node = np.full(len(children) + 1, -1)
    piece_at_node[terminal_nodes] = list(pieces)
    keys, nodes = np.array(sorted([*children.items(), (NO_PATH, 0)])).T.copy()
    return keys, nodes, piece_at_node, np.isin(np.arange(256 * 256), list(byte_pairs))
