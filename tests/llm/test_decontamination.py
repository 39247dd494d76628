"""Benchmark decontamination tests. All benchmark questions here are synthetic."""

import random
import re
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from tallyloft.llm import decontamination, queries
from tallyloft.llm.decontamination import contamination_report, find_leaks
from tallyloft.llm.templates import NAME, NUMBER, UNIT, WORD, Tokens
from tests.llm import prose
from tests.support import assert_rows, collect_tuples

ITEM_SCHEMA = "item_id BIGINT, text STRING"
TEMPLATE = (
    "{0} walks {2} {4} to the market every morning, while {1} only has to walk {3} {4}. "
    "How much farther does {5} walk than {1} in the course of a whole working week?"
)
QUESTION = TEMPLATE.format("Maria", "John", "12", "7", "miles", "Maria")
TABLE = "Add 1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"

CASES = {
    "verbatim": (f"Ünrelated 🎁 start {QUESTION} and more", False),
    "in capitals": (QUESTION.upper(), False),
    "without capitals or punctuation": (
        re.sub(r"[,.? ]+", "\n", QUESTION.lower()),
        False,
    ),
    "an excerpt": (" ".join(QUESTION.split()[4:18]), False),
    "with a word put in": (QUESTION.replace("How much", "How very much"), False),
    "other numbers": (
        TEMPLATE.format("Maria", "John", "1,200.5", "nine", "miles", "Maria"),
        True,
    ),
    "other names and units": (
        TEMPLATE.format("Zoë", "Li", "3", "2", "km", "Zoë"),
        True,
    ),
    "the same table": (TABLE, False),
    "a name that changes midway": (
        TEMPLATE.format("Ann", "Bo", "3", "2", "km", "Cy"),
        None,
    ),
    "two people who became one": (
        TEMPLATE.format("Ann", "Ann", "3", "2", "km", "Ann"),
        None,
    ),
    "a common phrase": (
        "It rained in the course of a whole working week, they say.",
        None,
    ),
    "another table": ("Sum 9 8 7 6 5 4 3 2 1 20 21 22 23 24 25", None),
}


def test_assigns_token_types():
    tokens = Tokens.of(["If Zoë runs 3.5km, or two Miles, a second TIME 4", "miles"])
    kinds = [
        WORD,
        NAME,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        WORD,
        NUMBER,
        WORD,
    ]
    assert tokens.kinds.tolist() == kinds
    assert tokens.values[7] == tokens.values[-1]


@pytest.mark.parametrize("filter_bits", [decontamination.MOST_FILTER_BITS, 64])
def test_detects_leaks_without_false_positives(
    documents, frame, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MOST_FILTER_BITS", filter_bits)
    docs_df = documents(enumerate(text for text, _ in CASES.values()))
    leaks = (
        find_leaks(docs_df, frame(ITEM_SCHEMA, [(7, QUESTION), (8, TABLE)]))
        .toArrow()
        .to_pylist()
    )
    leaks_by_case = {list(CASES)[leak["doc_id"]]: leak for leak in leaks}
    assert len(leaks_by_case) == len(leaks)
    assert {name: leak["reparameterised"] for name, leak in leaks_by_case.items()} == {
        name: expected for name, (_, expected) in CASES.items() if expected is not None
    }
    verbatim = leaks_by_case["verbatim"]
    assert CASES["verbatim"][0][verbatim["start"] : verbatim["end"]] == QUESTION.rstrip(
        "?"
    )
    assert (verbatim["item_id"], verbatim["coverage"]) == (7, 1.0)


def test_detects_reparameterised_questions_with_many_slots(documents, frame):
    format_walk = "{} walks {} miles, {} walks {} miles and {} walks {} miles. How far in total?".format

    def format_mean(numbers):
        return (
            f"What is the arithmetic mean of the values {' '.join(map(str, numbers))}"
        )

    items = [
        format_walk("Maria", 12, "John", 7, "Ann", 3),
        format_mean(range(14)),
        TABLE,
    ]
    texts = [
        format_walk("Zoë", 5, "Li", 9, "Omar", 4),
        format_mean(range(50, 64)),
        format_mean(range(50, 90)),
        f"{format_mean(range(50, 64))} {format_mean(range(70, 84))}",
        format_walk("Zoë", 5, "Zoë", 9, "Omar", 4),
        f"Add {' '.join(map(str, range(50, 65)))}",
    ]
    leaks_df = find_leaks(
        documents(enumerate(texts)), frame(ITEM_SCHEMA, enumerate(items))
    )
    assert_rows(
        leaks_df.select("doc_id", "item_id", "coverage", "reparameterised"),
        [(0, 0, 1.0, True), *((doc_id, 1, 1.0, True) for doc_id in (1, 2, 3, 3))],
    )


def test_items_shorter_than_window_require_full_match(documents, frame):
    items = [
        "Who wrote Hamlet?",
        "Photosynthesis",
        "Is 91 a prime or not?",
        "Yes",
        QUESTION,
    ]
    texts = [
        "Quiz: WHO wrote  hamlet, and when?",
        "photosynthesis",
        f"Is 57 a prime or not? {QUESTION}",
        "Yes, but who wrote",
        "Hamlet? Who wrote Ulysses? Who wrote wrote Hamlet?",
    ]
    leaks_df = find_leaks(
        documents(enumerate(texts)), frame(ITEM_SCHEMA, enumerate(items))
    )
    short_leaks = [
        (0, 0, 6, 23, 1.0, False),
        (1, 1, 0, 14, 1.0, False),
        (2, 2, 0, 20, 1.0, True),
    ]
    assert_rows(leaks_df, [*short_leaks, (2, 4, 22, len(texts[2]) - 1, 1.0, False)])


def test_detects_embedded_items_in_scripts_without_spaces(documents, frame):
    format_question = "小明有{}个苹果，他给了妹妹{}个，请问他还剩下多少个苹果".format
    items = [
        format_question(12, 5),
        "日本で一番高い山の名前は何ですか",
        "ภูเขาที่สูงที่สุดชื่ออะไร",
        "谁写了红楼梦",
    ]
    texts = [
        *(f"前文{item}后文" for item in items),
        format_question(30, 8),
        "小明有一个妹妹，他们都喜欢苹果",
    ]
    leaks_df = find_leaks(
        documents(enumerate(texts)), frame(ITEM_SCHEMA, enumerate(items))
    )
    verbatim_leaks = [
        (n, n, 2, 2 + len(item), 1.0, False) for n, item in enumerate(items)
    ]
    assert_rows(leaks_df, [*verbatim_leaks, (4, 0, 0, len(texts[4]), 1.0, True)])


def test_shared_boilerplate_is_reported_once_without_missing_leaks(
    documents, frame, monkeypatch
):
    instruction = (
        "read the passage below with care and choose the one best answer from the list"
    )
    phrase = "which of the following statements is most likely true"

    def generate_words(seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.sample(ascii_lowercase, 6)) for _ in range(5))

    items = [
        *((n, f"{instruction} {generate_words(n)}") for n in range(100)),
        *((n, f"{generate_words(n)} {phrase}") for n in range(100, 200)),
        *(
            (n, TEMPLATE.format("Ida", "John", n, 2 * n, "miles", "Ida"))
            for n in range(200, 300)
        ),
    ]
    texts = [
        *[
            instruction,
            items[40][1],
            phrase,
            items[150][1],
            f"{generate_words(150)} and so on",
        ],
        *(text for text, _ in CASES.values()),
    ]
    docs_df = documents(enumerate(texts))
    benchmark_df = frame(ITEM_SCHEMA, items)
    leaks = collect_tuples(find_leaks(docs_df, benchmark_df))
    monkeypatch.setattr(decontamination, "STOCK_ITEMS", len(items))
    all_pairs = collect_tuples(find_leaks(docs_df, benchmark_df))

    def max_coverage_by_doc(rows):
        return {leak[0]: leak[4] for leak in sorted(rows, key=lambda leak: leak[4])}

    assert max_coverage_by_doc(leaks) == max_coverage_by_doc(all_pairs)
    assert sorted(leak[:2] for leak in leaks if leak[0] < 5) == [
        (0, 0),
        (1, 0),
        (1, 40),
        (3, 150),
    ]
    assert len(leaks) < 2 * len(texts) < len(all_pairs) / 10


def test_sample_matches_brute_force_ngram_overlap(spark, sample_dir, sample_texts):
    def ngrams(text):
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    item_ngrams = set().union(*map(ngrams, items))
    expected = [
        (doc_id, not item_ngrams.isdisjoint(ngrams(text)))
        for doc_id, text in sample_texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    report_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_rows(report_df.select("doc_id", "contaminated"), expected)


def test_edge_case_rows(documents, frame, cluttered):
    variant = CASES["other names and units"][0]
    docs_df = documents(
        [
            *[
                (1, None),
                (2, ""),
                (3, "too short"),
                (4, f"{prose.text(100_000, 1)} {QUESTION}"),
            ],
            *[
                (5, f"{QUESTION} {variant}"),
                (6, QUESTION),
                (6, QUESTION),
                (None, QUESTION),
            ],
        ]
    )
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, QUESTION),
        (5, QUESTION),
        (4, QUESTION),
    ]
    report_df = contamination_report(
        docs_df, find_leaks(docs_df, cluttered(frame(ITEM_SCHEMA, items)))
    )
    clean = [(doc_id, False, 0, 0.0) for doc_id in (1, 2, 3)]
    assert_rows(
        report_df,
        [*clean, (4, True, 1, 1.0), (5, True, 2, 1.0), *[(6, True, 1, 1.0)] * 2],
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_input_has_no_leaks(documents, frame, docs, items):
    assert_rows(find_leaks(documents(docs), frame(ITEM_SCHEMA, items)), [])
