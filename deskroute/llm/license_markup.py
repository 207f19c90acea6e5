"""Compile licence templates in SPDX markup to word-level automata.

``<<beginOptional>>...<<endOptional>>`` marks an optional region and can be nested.
``<<var;match="...">>`` marks a replaceable region; other attributes are ignored. Its pattern is
either an alternation such as ``a b|c`` or a word wildcard: ``.*``, ``.+``, or ``.{2,9}`` for two to
nine words. All other text is required. Matching ignores ASCII case, punctuation and whitespace.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from deskroute.llm.arrays import smallest_k_per_row, concat_ranges

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_UNBOUNDED = 2**40
_WILDCARD_BOUNDS = {".*": (0, _UNBOUNDED), ".+": (1, _UNBOUNDED)}


class Arc(NamedTuple):
    """A forward transition that consumes ``word``, or ``least`` to ``most`` arbitrary words."""

    target: int
    word: bytes | None = None
    least: int = 0
    most: int = 0


@dataclass(frozen=True)
class Template:
    """An acyclic NFA. ``arcs`` is indexed by state, and the last state is the accepting state."""

    name: str
    label: str
    arcs: list[list[Arc]]

    @property
    def words(self) -> set[bytes]:
        return {arc.word for arcs in self.arcs for arc in arcs if arc.word}

    def first_words(self, state: int = 0) -> set[bytes]:
        """Return the words that can start a match."""
        if not self.arcs[state] or any(arc.most for arc in self.arcs[state]):
            raise ValueError(f"template {self.name} must begin with wording")
        first_sets = (
            {a.word} if a.word else self.first_words(a.target) for a in self.arcs[state]
        )
        return set().union(*first_sets)

    def run(
        self, word_ids: np.ndarray, word_to_id: dict[bytes, int], threads: np.ndarray
    ) -> np.ndarray:
        """Return the longest match, if any, from each start position across a batch of texts.

        ``word_ids`` holds the texts' words encoded with ``word_to_id``. Each NFA thread is a row of
        (start, position, text end). Threads that reach the same state and position are merged,
        keeping the earliest start, so the work per state is linear in the text length.
        """
        pending = {0: [threads]}
        while pending:
            state = min(pending)
            threads = np.concatenate(pending.pop(state))
            # Distinguish the end of one text from the start of the next, which share an offset.
            position_keys = 2 * threads[:, 1] + (threads[:, 1] < threads[:, 2])
            threads = threads[smallest_k_per_row(position_keys, threads[:, 0], 1)]
            if not self.arcs[state]:
                return threads[smallest_k_per_row(threads[:, 0], -threads[:, 1], 1)]
            for arc in self.arcs[state]:
                if arc.word:
                    next_threads = threads[threads[:, 1] < threads[:, 2]]
                    next_threads = next_threads[
                        word_ids[next_threads[:, 1]] == word_to_id[arc.word]
                    ] + (0, 1, 0)
                else:
                    next_threads = _skip_words(threads, arc.least, arc.most)
                if len(next_threads):
                    pending.setdefault(arc.target, []).append(next_threads)
        return threads[:0]


def compile_template(name: str, label: str, markup: str) -> Template:
    """Compile SPDX markup into a ``Template``.

    Raises ValueError if the markup is unsupported or unbalanced, or can start with any word.
    """
    arcs: list[list[Arc]] = [[]]
    optional_stack = []

    def append_arc(**arc_kwargs) -> None:
        arcs[-1].append(Arc(len(arcs), **arc_kwargs))
        arcs.append([])

    def append_literal(text: str) -> None:
        for word in re.findall(f"{WORD}+".encode(), text.encode().lower()):
            append_arc(word=word)

    def append_alternation(alternatives: list[str]) -> None:
        branch_arcs, branch_ends = arcs[-1], []
        for alternative in alternatives:
            branch_arcs.append(Arc(len(arcs)))
            arcs.append([])
            append_literal(alternative)
            branch_ends.append(arcs[-1])
        for branch_end in branch_ends:
            branch_end.append(Arc(len(arcs)))
        arcs.append([])

    for index, part in enumerate(re.split(r"<<(.*?)>>", markup, flags=re.DOTALL)):
        var_match = re.fullmatch(r'var;.*match="([^"]*)".*', part, re.DOTALL)
        if index % 2 == 0:
            append_literal(part)
        elif part == "beginOptional":
            optional_stack.append(arcs[-1])
        elif part == "endOptional" and optional_stack:
            optional_stack.pop().append(Arc(len(arcs)))
            append_arc()
        elif var_match and (bounds := _parse_repeat_bounds(var_match[1])):
            append_arc(least=bounds[0], most=bounds[1])
        elif var_match and not re.search(r"[\\()\[\]{}*+?]", var_match[1]):
            append_alternation(var_match[1].split("|"))
        else:
            raise ValueError(f"template {name} cannot have <<{part}>> there")
    if optional_stack:
        raise ValueError(f"template {name} leaves an optional region open")
    template = Template(name, label, arcs)
    template.first_words()
    return template


def _parse_repeat_bounds(pattern: str) -> tuple[int, int] | None:
    match = re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern)
    return (int(match[1]), int(match[2])) if match else _WILDCARD_BOUNDS.get(pattern)


def _skip_words(threads: np.ndarray, min_words: int, max_words: int) -> np.ndarray:
    """Advance threads by every allowed word count, keeping the nearest thread per position."""
    threads = threads[threads[:, 1] + min_words <= threads[:, 2]]
    min_pos = threads[:, 1] + min_words
    max_pos = np.minimum(threads[:, 1] + max_words, threads[:, 2])
    with_successor = np.flatnonzero(threads[:-1, 2] == threads[1:, 2])
    max_pos[with_successor] = np.minimum(
        max_pos[with_successor], min_pos[with_successor + 1] - 1
    )
    next_threads = np.repeat(threads, max_pos - min_pos + 1, axis=0)
    next_threads[:, 1] = concat_ranges(min_pos, max_pos - min_pos + 1)
    return next_threads
