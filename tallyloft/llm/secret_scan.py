"""Detect passwords, keys and tokens in text using a single automaton for all rules.

The automaton is compiled once and sent to the tasks as two arrays. It scans each byte once,
regardless of the number of rules, and marks where each rule's matches start. Only the matches
themselves are scanned a second time, to find their end positions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import tasks
from tallyloft.llm.automaton import SEPARATOR, Automaton
from tallyloft.llm.words import joined_bytes

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds non-overlapping, leftmost-longest matches of ``pattern``.

    A match is then dropped if it is shorter than ``least_bytes``, or if ``confirm`` is given and
    does not match it in full. Patterns operate on UTF-8 bytes. They support character classes,
    groups, alternation, greedy quantifiers and ``(?i)``, but not anchors, lookarounds or
    backreferences.
    """

    kind: str
    pattern: str
    least_bytes: int = 0
    confirm: str | None = None


_ASSIGNMENT_PREFIX = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_VALUE_CHAR_CLASS = r"[A-Za-z0-9+/_.=-]"

BASE_RULES = (
    Rule(
        "assign",
        f"{_ASSIGNMENT_PREFIX}{_VALUE_CHAR_CLASS}+",
        confirm=f"{_ASSIGNMENT_PREFIX}{_VALUE_CHAR_CLASS}{{8,}}",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least_bytes=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Credentials identifiable by their published formats.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", least_bytes=40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", least_bytes=20),
    Rule("google", r"AIza[A-Za-z0-9_-]+", least_bytes=39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", least_bytes=32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


def with_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    output_col: str = "secrets",
) -> DataFrame:
    """Add ``output_col`` to ``docs``, listing the ``kind``, ``start`` and ``end`` of each secret.

    Positions are zero-based code point offsets into ``text``, end exclusive. Spans are sorted by
    start and then by rule order; spans of different kinds may overlap.

    Null or empty text has no spans, and long texts are never truncated. Every row is kept and
    scanned independently, regardless of its id. An existing column of the same name is replaced.
    """
    scanner = _get_scanner(tuple(rules))
    spans_udf = tasks.make_text_udf(docs.sparkSession, scanner.spans, SPANS_TYPE)
    return docs.withColumn(output_col, spans_udf(F.col("text").cast("string")))


class Scanner:
    """A compiled set of secret detection rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._starts = Automaton.finding_starts([rule.pattern for rule in rules])
        patterns = {
            text for rule in rules for text in (rule.pattern, rule.confirm) if text
        }
        self._matching = {pattern: Automaton.matching(pattern) for pattern in patterns}

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return a list of secret spans for each text."""
        data, bounds = joined_bytes(texts, SEPARATOR)
        matches = np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3)
        starts, rule_indices, ends = matches.T
        text_starts = bounds[np.searchsorted(bounds, starts, side="right") - 1]
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            skipped = np.searchsorted(
                continuation_offsets, byte_offsets
            ) - np.searchsorted(continuation_offsets, text_starts)
            return byte_offsets - text_starts - skipped

        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        spans = pa.StructArray.from_arrays(
            [kinds, to_char_offsets(starts), to_char_offsets(ends)],
            ["kind", "start", "end"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, bounds).astype(np.int32), spans
        )

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the start byte offset, rule index and end byte offset of every match."""
        states = self._starts.trace(data[::-1])[::-1]
        candidate_starts = np.flatnonzero((self._starts.accepts != 0).take(states))
        rule_masks = self._starts.accepts[states[candidate_starts]]
        content = memoryview(data)
        for rule_index, rule in enumerate(self._rules):
            starts = candidate_starts[rule_masks >> np.uint64(rule_index) & 1 == 1]
            while len(starts):
                start = int(starts[0])
                end = start + self._matching[rule.pattern].longest_match(
                    content[start:]
                )
                if self._passes(rule, content[start:end]):
                    yield start, rule_index, end
                starts = starts[np.searchsorted(starts, end) :]

    def _passes(self, rule: Rule, match: memoryview) -> bool:
        if len(match) < rule.least_bytes:
            return False
        return not rule.confirm or self._matching[rule.confirm].longest_match(
            match
        ) == len(match)


_get_scanner = lru_cache(maxsize=8)(Scanner)
