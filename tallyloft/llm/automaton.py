"""Deterministic finite automata (DFAs) over bytes, compiled from regular expressions.

Patterns are parsed with Python's regex parser and converted to an NFA with one state per byte
position (Glushkov's construction). The NFA is determinized by subset construction and minimized
with Moore's algorithm. Sets of positions are stored as integer bitmasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = b"\xff"
LANE_BYTES = 512
MAX_PATTERNS = 64
MAX_STATES = 200_000


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0 and transition table ``transitions[state, byte]``.

    Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def matching(cls, pattern: str) -> Automaton:
        """Build a DFA that accepts when the input read so far fully matches ``pattern``."""
        return _minimize_dfa(
            *_determinize(_PositionNfa([pattern], backwards=False), anywhere=False)
        )

    @classmethod
    def finding_starts(cls, patterns: Sequence[str]) -> Automaton:
        """Build a DFA that scans a text in reverse and accepts wherever a match starts."""
        return _minimize_dfa(
            *_determinize(_PositionNfa(patterns, backwards=True), anywhere=True)
        )

    def trace(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The input is split into lanes that run speculatively from the start state, all advancing in
        one vectorized step. Each lane is then replayed from its actual initial state until it
        converges with the speculative run.
        """
        lanes = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        table = self.transitions.ravel()
        speculative = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            current = speculative[step] = table.take(current << 8 | column)
        trace = speculative.T.ravel()[: len(data)]

        states = memoryview(trace)
        transitions = memoryview(table)
        content = memoryview(data)
        for lane_start in range(LANE_BYTES, len(data), LANE_BYTES):
            state = states[lane_start - 1]
            for offset in range(lane_start, min(lane_start + LANE_BYTES, len(data))):
                state = transitions[state << 8 | content[offset]]
                if state == states[offset]:
                    break
                states[offset] = state
        return trace

    def longest_match(self, content: bytes | memoryview) -> int:
        """Return the byte length of the longest matching prefix of ``content``, or 0 if none."""
        transitions = memoryview(self.transitions)
        accepts = memoryview(self.accepts)
        state = 0
        dead_state = transitions[0, SEPARATOR[0]]
        longest = 0
        for length, byte in enumerate(content, 1):
            state = transitions[state, byte]
            if state == dead_state:
                break
            if accepts[state]:
                longest = length
        return longest


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _PositionNfa:
    """A Glushkov NFA: the accepted bytes and follow set of each position. 0 is the start state."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"an automaton takes at most {MAX_PATTERNS} patterns")
        self.backwards = backwards
        self.takes = [[False] * 256]
        self.follows = [0]
        self.finals = []
        for pattern in patterns:
            parsed = _parser.parse(pattern.encode())
            fragment = self._sequence(parsed, parsed.state.flags)
            if fragment.optional:
                raise ValueError(f"{pattern!r} matches the empty text")
            self.follows[0] |= fragment.first
            self.finals.append(fragment.last)

    def _sequence(self, items, flags: int) -> _Fragment:
        parts = [self._item(opcode, value, flags) for opcode, value in items]
        return reduce(
            self._chain, reversed(parts) if self.backwards else parts, _Fragment()
        )

    def _item(self, opcode, value, flags: int) -> _Fragment:
        if opcode in (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY):
            return self._position(
                _parser.SubPattern(_parser.State(), [(opcode, value)]), flags
            )
        if opcode is _parser.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return self._sequence(items, (flags | add_flags) & ~del_flags)
        if opcode is _parser.BRANCH:
            branches = [self._sequence(items, flags) for items in value[1]]
            return _Fragment(*(reduce(or_, field) for field in zip(*branches)))
        if opcode is _parser.MAX_REPEAT:
            return self._repeat(*value, flags)
        raise ValueError(f"an automaton cannot express {opcode}")

    def _position(self, byte_pattern, flags: int) -> _Fragment:
        regex = _compiler.compile(byte_pattern, flags & (re.IGNORECASE | re.DOTALL))
        candidates = (bytes([byte]) for byte in range(256))
        self.takes.append(
            [byte != SEPARATOR and bool(regex.match(byte)) for byte in candidates]
        )
        self.follows.append(0)
        position_mask = 1 << len(self.follows) - 1
        return _Fragment(False, position_mask, position_mask)

    def _repeat(self, n_min: int, n_max: int, items, flags: int) -> _Fragment:
        if n_max is _parser.MAXREPEAT:
            tail = self._sequence(items, flags)
            self._chain(tail, tail)
            tail, n_min = tail._replace(optional=tail.optional or not n_min), max(
                n_min - 1, 0
            )
        else:
            tail = _Fragment()
            for _ in range(n_max - n_min):
                tail = self._chain(self._sequence(items, flags), tail)._replace(
                    optional=True
                )
        return reduce(
            self._chain, [*(self._sequence(items, flags) for _ in range(n_min)), tail]
        )

    def _chain(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        for position in _iter_set_bits(head.last):
            self.follows[position] |= tail.first
        first = head.first | (tail.first if head.optional else 0)
        last = tail.last | (head.last if tail.optional else 0)
        return _Fragment(head.optional and tail.optional, first, last)


def _determinize(
    nfa: _PositionNfa, anywhere: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert ``nfa`` to a DFA by subset construction.

    Returns the transitions by byte equivalence class, the accept masks, and each byte's class.
    """
    class_rows, byte_classes = np.unique(
        np.array(nfa.takes).T, axis=0, return_inverse=True
    )
    masks = [
        sum(1 << position for position in np.flatnonzero(row).tolist())
        for row in class_rows
    ]
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (nfa.follows[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & mask | anywhere for mask in masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; count fewer repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(
            1 << pattern for pattern, finals in enumerate(nfa.finals) if subset & finals
        )
        for subset in subsets
    ]
    return np.array(transitions), np.array(accepts, np.uint64), byte_classes.ravel()


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray, byte_classes: np.ndarray
) -> Automaton:
    first_ids = []
    groups = np.unique(accepts, return_inverse=True)[1]
    while True:
        signatures = np.column_stack([groups, groups[transitions]])
        prev_count = len(first_ids)
        _, first_ids, groups = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        groups = groups.ravel()
        if len(first_ids) == prev_count:
            break
    states = np.sort(first_ids)
    renumbered = np.searchsorted(states, first_ids)[groups].astype(np.int32)
    return Automaton(
        renumbered[transitions[states]].take(byte_classes, axis=1), accepts[states]
    )


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1
