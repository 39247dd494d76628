"""Secret scanning tests. All passwords, keys and tokens here are fake."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloft.llm import queries
from tallyloft.llm.automaton import LANE_BYTES, Automaton
from tallyloft.llm.secret_scan import BASE_RULES, FORMAT_RULES, Scanner, with_secrets
from tests.support import assert_rows, collect_tuples

BASE_PATTERNS = [
    (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        8,
    ),
    (r"(AKIA[A-Z0-9]+)", 16),
    (r"([0-9a-f]+)", 32),
]
KINDS = ["assign", "access", "hex"]
FRAGMENTS = [*"\"' :=\né🎁x", "token", "Secret", "API_key", "passwd", "token=", "AKIA"]
FRAGMENTS += ["0123456789", "abcdef", "0" * 16]
SCANNER = Scanner(BASE_RULES + FORMAT_RULES)

fast_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def base_spans(text):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, min_length) in enumerate(BASE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (KINDS[rule_index], start, end) for start, rule_index, end in sorted(matches)
    ]


def scan_spans(*texts):
    spans = SCANNER.spans(pa.array(texts, pa.string())).to_pylist()
    return [[tuple(span.values()) for span in doc_spans] for doc_spans in spans]


@fast_settings
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20), min_size=1))
def test_scanner_matches_per_rule_regexes(fragments):
    texts = list(map("".join, fragments)) * 9
    assert scan_spans(*texts) == list(map(base_spans, texts))


def test_discarded_match_still_consumes_input():
    assert scan_spans("token=secret = abcdefghij") == [[]]


@pytest.mark.parametrize(
    "pattern",
    [
        "(a|bc)*b",
        "a{2,4}b?",
        "(?i)A[^a]+",
        "(ab|a)(c|bcd)",
        r"\w{3,}",
        "(a?b?){2}c",
        ".b",
    ],
)
def test_automaton_matches_python_re(pattern):
    matcher = Automaton.matching(pattern)
    start_finder = Automaton.finding_starts([pattern])

    @fast_settings
    @given(st.text("abcd \n", max_size=10))
    def check(text):
        ends = [
            end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
        ]
        assert matcher.longest_match(text.encode()) == max(ends, default=0)
        accepted = start_finder.accepts[
            start_finder.trace(np.frombuffer(text.encode()[::-1], np.uint8))
        ]
        expected_starts = [bool(re.match(pattern, text[i:])) for i in range(len(text))]
        assert accepted[::-1].tolist() == expected_starts

    check()


def test_automaton_is_minimal():
    assert len(Automaton.matching("(a|b)*abb").accepts) == 5
    assert len(Automaton.matching("ax+|bx+|cxx*").accepts) == 4


@pytest.mark.parametrize("pattern", ["a*", "^a", r"(a)\1", "a(?=b)", "a+?"])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError):
        Automaton.matching(pattern)


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("private_key", "-----BEGIN MADE UP PRIVATE KEY-----"),
        ("github", "ghp_" + "X" * 36),
        ("slack", "xoxb-" + "made-up-" * 3),
        ("google", "AIza" + "X" * 35),
        ("stripe", "sk_live_" + "X" * 24),
        ("jwt", "eyJmade.eyJup.token"),
        ("url_password", "://user:made-up@"),
    ],
)
def test_detects_known_secret_formats(kind, secret):
    assert scan_spans(f"é {secret} é") == [[(kind, 2, 2 + len(secret))]]


def test_sample_matches_reference_regexes(spark, sample_dir, sample_texts):
    expected = []
    for doc_id, text in sample_texts.items():
        spans = base_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.secret_scan(spark, sample_dir), expected)


def test_edge_case_rows(documents):
    long_text = (
        "é " * 1_000_000 + "token" + " " * 3 * LANE_BYTES + "= " + "x" * 5 * LANE_BYTES
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "f" * 16),
        (3, "f" * 16),
        (None, "f" * 32),
        (4, long_text),
    ]
    docs_df = documents(rows).withColumnRenamed("lang", "secrets").coalesce(1)
    result_df = with_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for (doc_spans,) in collect_tuples(result_df.select("secrets"))
    ]
    assert spans == [
        [],
        [],
        [],
        [],
        [("hex", 0, 32)],
        [("assign", 2_000_000, len(long_text))],
    ]
    assert_rows(with_secrets(documents([])), [])
