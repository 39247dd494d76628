from collections import Counter
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyloft.llm import cores, queries, tasks
from tallyloft.llm.embedding_dedup import SearchConfig, near_duplicate_vectors
from tallyloft.llm.multi_index import MultiIndex, l2_normalize
from tests.llm import brute_force
from tests.support import assert_rows, collect_tuples

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def random_unit_vectors(count, seed, length=64):
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, length)))


def rotate_vectors(vectors, cosines):
    orthogonal = random_unit_vectors(
        len(vectors), seed=len(vectors), length=vectors.shape[1]
    )
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def brute_force_dedup_rows(vectors):
    links = brute_force.cosine_links(np.asarray(vectors, np.float32))
    degrees = Counter(vec_id for link in links for vec_id in link)
    groups = brute_force.components(range(len(vectors)), links)
    return [
        (vec_id, degrees[vec_id], group, vec_id == group)
        for vec_id, group in groups.items()
    ]


def test_cells_are_probed_in_distance_order():
    vectors = random_unit_vectors(200, seed=1, length=7)
    index = MultiIndex.fit(vectors, centroids=5)
    centroids = np.array(
        [[*left, *right] for left in index.first for right in index.second]
    )
    by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    assert np.array_equal(index.nearest_cells(vectors, 99), by_distance)
    assert np.array_equal(index.home_cells(vectors), by_distance[:, 0])


def test_near_duplicate_skew_does_not_inflate_probe_count():
    uniform = random_unit_vectors(3_000, seed=4)
    skewed = uniform.copy()
    skewed[::3] = rotate_vectors(
        np.tile(uniform[1], (1_000, 1)), np.full(1_000, 0.9999)
    )
    uniform_probes, skewed_probes = (
        MultiIndex.fit(x, 40).probes_for(x, 0.9, 0.98) for x in (uniform, skewed)
    )
    assert skewed_probes <= 1.2 * uniform_probes


def test_finds_pairs_just_above_threshold_and_none_below(frame):
    originals = random_unit_vectors(2_500, seed=2)
    vectors = np.vstack(
        [originals, rotate_vectors(originals, np.linspace(0.89, 0.92, len(originals)))]
    )
    config = SearchConfig(sample_rows=1_500, tile_rows=300)
    result_df = near_duplicate_vectors(
        frame(VECTOR_SCHEMA, enumerate(vectors.tolist())), config
    )
    actual = np.array(
        [n_links for _, n_links, _, _ in sorted(collect_tuples(result_df))]
    )
    exact = np.array([n_links for _, n_links, _, _ in brute_force_dedup_rows(vectors)])
    assert (actual <= exact).all()
    assert actual.sum() / exact.sum() >= 0.95


def test_recall_holds_with_few_training_vectors_per_centroid(frame):
    originals = random_unit_vectors(20_000, seed=9)
    vectors = np.vstack(
        [originals, rotate_vectors(originals, np.full(len(originals), 0.9001))]
    )
    # This table gets 51 centroids per subspace, so the sample has 20 vectors per centroid.
    config = SearchConfig(sample_rows=1_020)
    result_df = near_duplicate_vectors(
        frame(VECTOR_SCHEMA, enumerate(vectors.tolist())), config
    )
    actual = np.array(
        [n_links for _, n_links, _, _ in sorted(collect_tuples(result_df))]
    )[:4_000]
    batches = np.split(vectors[: len(actual)], 20)
    exact = np.concatenate(
        [(batch @ vectors.T >= 0.9).sum(axis=1) - 1 for batch in batches]
    )
    assert (actual <= exact).all()
    assert actual.sum() / exact.sum() >= 0.97


@pytest.mark.parametrize("most_cores", [cores.MOST_CORES, 0])
def test_skewed_cell_is_fully_searched_across_tiles(frame, monkeypatch, most_cores):
    monkeypatch.setattr(cores, "MOST_CORES", most_cores)
    originals = random_unit_vectors(400, seed=3)
    near_duplicates = rotate_vectors(
        np.tile(originals[7], (300, 1)), np.full(300, 0.9999)
    )
    vectors = np.vstack(
        [originals, near_duplicates, near_duplicates[:50], 2 * originals[:20]]
    )
    df = frame(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    assert_rows(
        near_duplicate_vectors(df, SearchConfig(tile_rows=32)),
        brute_force_dedup_rows(vectors),
    )


def test_links_within_between_and_around_cores_are_counted_once(frame):
    centre = random_unit_vectors(1, seed=5)
    nearby_centre = rotate_vectors(centre, np.array([0.89]))
    vectors = np.vstack(
        [
            rotate_vectors(np.tile(centre, (200, 1)), np.linspace(0.97, 0.9999, 200)),
            rotate_vectors(np.tile(nearby_centre, (150, 1)), np.full(150, 0.999)),
            rotate_vectors(np.tile(centre, (100, 1)), np.linspace(0.75, 0.97, 100)),
            random_unit_vectors(300, seed=6),
        ]
    )
    vectors = np.random.default_rng(7).permutation(np.vstack([vectors, vectors[::9]]))
    assert len(cores.Cores.fit(vectors, 0.9)) == 2
    df = frame(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    exhaustive_config = SearchConfig(recall=1, tile_rows=64)
    assert_rows(
        near_duplicate_vectors(df, exhaustive_config), brute_force_dedup_rows(vectors)
    )


def test_near_duplicate_cluster_is_shuffled_once(frame, monkeypatch):
    input_counts = []
    map_partitions = tasks.map_partitions

    def spy_map_partitions(df, *args):
        input_counts.append(df.count())
        return map_partitions(df, *args)

    monkeypatch.setattr(tasks, "map_partitions", spy_map_partitions)
    cluster = rotate_vectors(
        np.tile(random_unit_vectors(1, seed=8), (3_000, 1)), np.full(3_000, 0.99)
    )
    result_df = near_duplicate_vectors(
        frame(VECTOR_SCHEMA, enumerate(cluster.tolist())), SearchConfig(tile_rows=32)
    )
    assert_rows(result_df, [(vec_id, 2_999, 0, vec_id == 0) for vec_id in range(3_000)])
    assert set(input_counts) == {3_000}


def test_sample_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_dedup_rows(table["embedding"].to_pylist())
    assert_rows(queries.embedding_dedup(spark, sample_dir), expected)


def test_edge_case_rows(frame, cluttered):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    chain = [(20, [1.0, 0.0]), (21, [3e38, 1e38]), (-22, [4e-38, 3e-38])]
    other_rows = [
        (23, [-1.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [2.0]),
        (25, [5.0]),
        (None, [1.0, 0.0]),
    ]
    df = cluttered(
        frame(VECTOR_SCHEMA, [*enumerate(invalid_vectors), *chain, *other_rows])
    )
    assert_rows(
        near_duplicate_vectors(df),
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
            *[(20, 1, -22, False), (21, 2, -22, False), (-22, 1, -22, True)],
            *[(23, 0, 23, True), (24, 1, 24, True), (25, 1, 24, False)],
        ],
    )


def test_empty_input(frame):
    assert_rows(near_duplicate_vectors(frame(VECTOR_SCHEMA, [])), [])


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SearchConfig(threshold=1.5)
