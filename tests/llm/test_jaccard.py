import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyloft.llm import jaccard, queries
from tallyloft.llm.jaccard import near_duplicate_groups
from tallyloft.llm.parity import Segments, ShingleSets
from tests.llm import brute_force, prose
from tests.support import assert_rows


def generate_near_duplicates(seed):
    """Generate texts of many lengths, with variants straddling the threshold and band boundaries."""
    rng, texts = random.Random(seed), []
    for length in (7, 9, 12, 30, 36, 40, 66, 70, 131, 140, 270, 520):
        original = prose.words(length, rng.random())
        texts += [
            prose.apply_random_edits(original, rng.randint(0, length // 14), n)
            for n in range(12)
        ]
        texts += [
            " ".join(original[: length - step * length // 12]) for step in range(5)
        ]
    rng.shuffle(texts)
    return texts


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    degrees = Counter(
        doc_id for link in brute_force.jaccard_links(sample_texts) for doc_id in link
    )
    expected = [
        (*row, degrees[row[0]]) for row in brute_force.jaccard_groups(sample_texts)
    ]
    assert degrees
    assert_rows(queries.jaccard_join(spark, sample_dir), expected)


def test_finds_all_links_with_small_blocks_and_cells(documents):
    boilerplate = prose.text(40, "boilerplate")
    prefixed_texts = [f"{boilerplate} {prose.text(n % 15, n)}" for n in range(60)]
    texts = dict(enumerate(generate_near_duplicates(1) + prefixed_texts))
    docs_df = documents(texts.items())
    result_df = near_duplicate_groups(
        docs_df, block_bytes=20_000, cell_sets=3, count_links=True
    )
    degrees = Counter(
        doc_id for link in brute_force.jaccard_links(texts) for doc_id in link
    )
    assert_rows(
        result_df,
        [(*row, degrees[row[0]]) for row in brute_force.jaccard_groups(texts)],
    )


@pytest.mark.parametrize("percent", [51, 75, 90, 100])
def test_similar_sets_share_a_join_key_and_pass_the_hamming_bound(percent):
    texts = generate_near_duplicates(percent)
    sets = ShingleSets.of(pa.array(texts), 5)
    segments = Segments.of(sets, percent)
    sketches = sets.bit_sketches
    counts = Counter(segments.signatures.tolist())
    magnitudes = np.array(
        [counts[sig].bit_length() for sig in segments.signatures.tolist()]
    )
    set_indices, signatures = segments.rarest_shared(magnitudes)
    join_keys = [
        set(signatures[set_indices == index].tolist()) for index in range(len(texts))
    ]
    exact = list(map(brute_force.shingles, texts))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(exact[i] & exact[j])
        distance = len(exact[i] ^ exact[j])
        assert np.bitwise_count(sketches[i] ^ sketches[j]).sum() <= distance
        if 100 * overlap >= percent * (overlap + distance):
            assert join_keys[i] & join_keys[j]


def test_large_near_duplicate_cluster_is_connected_without_replication(
    documents, monkeypatch
):
    replica_counts = []
    original_visits = jaccard._visits

    def spy_visits(*args):
        df = original_visits(*args)
        replica_counts.append(df.filter("NOT at_home").count())
        return df

    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    original = prose.words(200, "original")
    docs_df = documents(
        (n, prose.apply_random_edits(original, 2, n)) for n in range(1500)
    )
    group_sizes_df = (
        near_duplicate_groups(docs_df, cell_sets=50).groupBy("component_id").count()
    )
    assert_rows(group_sizes_df, [(0, 1500)])
    assert replica_counts == [0]


@pytest.fixture
def visitors(monkeypatch):
    """Record how many rows each ``jaccard._visits`` call replicates outside their home cell."""
    replica_counts = []
    original_visits = jaccard._visits

    def spy_visits(*args):
        df = original_visits(*args)
        replica_counts.append(df.filter("NOT at_home").count())
        return df

    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    return replica_counts


def test_counts_links_of_close_duplicates_without_replication(documents, visitors):
    original = prose.words(200, "original")
    docs_df = documents(
        (n, prose.apply_random_edits(original, 2, n % 500)) for n in range(600)
    )
    result_df = near_duplicate_groups(docs_df, cell_sets=50, count_links=True)
    assert_rows(result_df.groupBy("component_id", "n_links").count(), [(0, 599, 600)])
    assert visitors == [0, 0]


def test_near_duplicates_overlapping_earlier_documents_stay_in_one_cluster(
    documents, visitors
):
    body = prose.text(100, "body")
    suffixes = [prose.text(12, f"ending {n}") for n in range(150)]
    prefixes = [prose.text(100, n) for n in range(len(suffixes))]
    overlapping = [f"{prefix} {suffix}" for prefix, suffix in zip(prefixes, suffixes)]
    texts = dict(
        enumerate(
            overlapping + prefixes * 3 + [f"{body} {suffix}" for suffix in suffixes]
        )
    )
    result_df = near_duplicate_groups(documents(texts.items()), count_links=True)
    degrees = Counter(
        doc_id for link in brute_force.jaccard_links(texts) for doc_id in link
    )
    assert_rows(
        result_df,
        [(*row, degrees[row[0]]) for row in brute_force.jaccard_groups(texts)],
    )
    assert max(visitors) <= 2 * len(suffixes)


@pytest.mark.parametrize("percent", [51, 75, 90, 100])
def test_sets_near_centre_are_pairwise_similar(percent):
    original = prose.words(120, "original")
    texts = [prose.apply_random_edits(original, n % 12, n) for n in range(120)]
    sets = ShingleSets.of(pa.array(texts), 5)
    exact = list(map(brute_force.shingles, texts))
    core = set(np.flatnonzero(sets.near_centre(np.arange(5), percent)))
    assert 1 < len(core) < len(texts)
    for n, left in enumerate(exact):
        is_similar = [
            100 * len(left & right) >= percent * len(left | right) for right in exact
        ]
        similar = np.flatnonzero(is_similar).tolist()
        assert sets.similar_among(n, np.arange(len(texts)), percent).tolist() == similar
        assert n not in core or core <= set(similar)


def test_edge_case_rows(documents):
    short_words = prose.words(8, "eight")
    long_words = prose.words(150_000, "long")
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \n")],
        *[
            (5, "Two WORDS"),
            (6, "two\twords "),
            (7, "two words more"),
            (8, "É"),
            (9, "é"),
        ],
        *[
            (10, " ".join(short_words)),
            (11, " ".join(short_words[:7])),
            (12, " ".join(short_words[:6])),
        ],
        *[(13, " ".join(long_words)), (-14, " ".join(long_words[9:]))],
        *[(15, "a"), (15, "two words"), (15, "two words"), (None, "two words")],
    ]
    assert_rows(
        near_duplicate_groups(documents(rows)),
        [
            *[(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4)],
            *[(5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8), (9, 1, 9)],
            *[(10, 4, 10), (11, 3, 10), (12, 2, 12)],
            *[(13, 149_996, -14), (-14, 149_987, -14), (15, 1, 5)],
        ],
    )


@pytest.mark.parametrize(("rows", "expected"), [([], []), ([(1, None)], [(1, 0, 1)])])
def test_empty_input_or_null_text(documents, rows, expected):
    assert_rows(near_duplicate_groups(documents(rows)), expected)
