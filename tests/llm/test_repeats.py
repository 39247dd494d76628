"""Tests for substring and suffix-array deduplication, two implementations of one contract."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyloft.llm import count_min, queries, shards
from tallyloft.llm.blocks import BlockedCorpus
from tallyloft.llm.repeated_windows import remove_repeated_windows
from tallyloft.llm.suffix_array import remove_repeated_passages
from tallyloft.llm.words import Words
from tests.llm import brute_force, prose
from tests.support import assert_rows, final_plan, collect_tuples

each_removal_method = pytest.mark.parametrize(
    "remove", [remove_repeated_windows, remove_repeated_passages]
)


def summarize_results(deduped_df):
    rows = sorted(collect_tuples(deduped_df))
    return [
        (doc_id, *counts, " ".join(brute_force.words(text)))
        for doc_id, text, *counts, _ in rows
    ]


@pytest.mark.parametrize(
    ("query", "width"),
    [(queries.substring_dedup, 13), (queries.suffix_array_dedup, 50)],
)
def test_sample_matches_brute_force(spark, sample_dir, sample_texts, query, width):
    expected = [
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in brute_force.remove_repeats(sample_texts, width)
    ]
    assert_rows(query(spark, sample_dir).drop("n_spans"), expected)


@each_removal_method
@pytest.mark.parametrize(
    ("width", "vocabulary", "receivers"), [(1, 3000, 2), (13, 2, 100), (50, 1000, 4)]
)
def test_removes_overlapping_excerpts_across_blocks_with_and_without_relays(
    documents, settings, monkeypatch, remove, width, vocabulary, receivers
):
    monkeypatch.setattr(shards, "MOST_RECEIVERS", receivers)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(width)
    shared_words = prose.words(150, "shared", vocabulary)
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 200):
        start = rng.randrange(100)
        excerpt = shared_words[start : start + width + rng.randint(-2, 8)]
        filler = prose.words(30, doc_id, vocabulary)
        texts[doc_id] = " ".join(
            filler[: doc_id % 20] + excerpt + filler[20:] + ["la"] * (doc_id % 7 * 10)
        )
    deduped_df = remove(documents(texts.items()), width, block_bytes=5_000)
    assert summarize_results(deduped_df) == brute_force.remove_repeats(texts, width)


@each_removal_method
def test_edge_case_rows(documents, remove):
    long_text = prose.text(200_000, "long")
    rows = [
        *[(1, None), (2, ""), (3, "a b c d a b c d"), (4, "a b c")],
        *[
            (5, " x\n\na  b\tc d y\na b c d "),
            (6, "A b c d"),
            (7, long_text),
            (8, f"{long_text} end"),
        ],
        *[(9, "a"), (9, "p q r s"), (9, "p q r s"), (None, "a b c d")],
    ]
    actual = sorted(collect_tuples(remove(documents(rows), 4)))
    assert [
        (*row[:4], [tuple(span.values()) for span in row[4]]) for row in actual
    ] == [
        (1, "", 0, 0, []),
        (2, "", 0, 0, []),
        (3, "a b c d a b c d", 8, 0, []),
        (4, "a b c", 3, 0, []),
        (5, " x\n\ny\n", 10, 8, [(1, 5), (6, 10)]),
        (6, "A b c d", 4, 0, []),
        (7, long_text, 200_000, 0, []),
        (8, "end", 200_001, 200_000, [(0, 200_000)]),
        (9, "p q r s", 4, 0, []),
    ]


@each_removal_method
@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 0, 0, "")])]
)
def test_empty_input_or_null_text(documents, remove, rows, expected):
    assert summarize_results(remove(documents(rows))) == expected


@pytest.mark.parametrize("receivers", [100, 3])
def test_count_min_never_underestimates_and_rarely_overestimates(
    documents, monkeypatch, receivers
):
    monkeypatch.setattr(shards, "MOST_RECEIVERS", receivers)
    texts = {n: f"{prose.text(300, n, 10**6)}{' the' * 300}" for n in range(100)}

    def hash_words(block):
        return Words.of(block.texts).hashes()

    def lookup_estimates(block, estimates):
        magnitudes = count_min.lookup_magnitudes(hash_words(block), estimates).astype(
            np.int64
        )
        return pa.table(
            {"hash": hash_words(block).view(np.int64), "magnitude": magnitudes}
        )

    corpus = BlockedCorpus.of(documents(texts.items()), block_bytes=30_000)
    estimates = count_min.estimate_counts(corpus, hash_words)
    rows = collect_tuples(
        corpus.apply_with(estimates, lookup_estimates, "hash BIGINT, magnitude BIGINT")
    )
    counts = Counter(key for key, _ in rows)
    assert len(set(rows)) == len(counts)
    assert all(
        magnitude >= min(counts[key], 255).bit_length() for key, magnitude in rows
    )
    assert (
        np.mean([magnitude > 1 for key, magnitude in rows if counts[key] == 1]) < 0.02
    )


def test_three_passes_reuse_one_text_shuffle(spark, sample_dir):
    assert final_plan(queries.substring_dedup(spark, sample_dir)).count("FileScan") == 1
