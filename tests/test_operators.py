import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloft.errors import LoadError
from tallyloft.operators import kmeans
from tallyloft.operators.components import connected_components
from tallyloft.operators.conform import conform_to_schema, filter_within_length_limits
from tallyloft.operators.joins import lookup_join
from tallyloft.operators.kmeans import with_clusters
from tallyloft.operators.latest import keep_latest, merge_latest
from tallyloft.operators.pairs import count_co_occurrences
from tallyloft.operators.quantiles import weighted_quantiles
from tallyloft.operators.rows import union_distinct
from tallyloft.operators.sequence import number_rows, with_previous
from tests.brute_force import components_by_search, nulls_last, rank_error
from tests.support import assert_rows, collect_tuples

VERSIONED_SCHEMA = "key INT, version INT, value STRING"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_lookup_join_is_null_safe(frame):
    df = frame("key STRING", [("a",), ("",), (None,), ("b",)])
    lookup_df = frame("key STRING, value INT", [("a", 1), (None, 2)])
    assert_rows(lookup_join(df, lookup_df, "key"), [("a", 1), (None, 2)])
    assert_rows(
        lookup_join(df, lookup_df, "key", "left"),
        [("a", 1), ("", None), (None, 2), ("b", None)],
    )


def test_union_distinct_matches_columns_by_position(frame):
    first_df = frame("a INT, b INT", [(1, None)] * 2)
    second_df = frame("b INT, a INT", [(1, None), (2, 3)])
    union_df = union_distinct([first_df, second_df])
    assert union_df.columns == ["a", "b"]
    assert_rows(union_df, [(1, None), (2, 3)])


def test_merge_latest_resolves_conflicts(frame):
    cases = {
        "newer wins": ([(1, 10, "a")], [(1, 11, "b")], (1, 11, "b")),
        "older loses": ([(2, 10, "a")], [(2, 9, "b")], (2, 10, "a")),
        "incoming wins a tie": (
            [(3, 10, "z")],
            [(3, 10, "b"), (3, 10, None)],
            (3, 10, "b"),
        ),
        "stored repeats collapse": ([(4, 1, "z"), (4, 2, None)], [], (4, 2, None)),
        "a new key is added": ([], [(5, 1, "a")], (5, 1, "a")),
        "a null version is oldest": ([(6, 1, "a")], [(6, None, "b")], (6, 1, "a")),
        "null is one key": ([(None, 1, "a")], [(None, 2, "b")], (None, 2, "b")),
    }
    existing, incoming, expected = zip(*cases.values())
    merged_df = merge_latest(
        frame(VERSIONED_SCHEMA, sum(existing, [])),
        frame(VERSIONED_SCHEMA, sum(incoming, [])),
        ["key"],
        ["version"],
    )
    assert_rows(merged_df, expected)


def test_keep_latest_preserves_column_order_and_handles_special_names(frame):
    df = frame(VERSIONED_SCHEMA, [(1, 1, "k"), (2, 0, "k")]).toDF(
        "a.b", "order", "the key"
    )
    assert_rows(keep_latest(df, ["the key"], ["order"]), [(1, 1, "k")])


def test_number_rows_matches_per_group_sort(frame, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(3)
    groups = [7] * 6 + [None, None, 1, 2, 9]
    rows = [
        (
            rng.choice(groups),
            rng.choice([None, *range(40)]),
            rng.choice([None, "a", "b"]),
        )
        for _ in range(600)
    ]
    rows += [(7, 5, "a")] * 300 + [(None, None, None)] * 12
    sort_keys_by_group = defaultdict(list)
    for group, *sort_key in rows:
        sort_keys_by_group[group].append(sort_key)
    expected = [
        (group, *sort_key, row_number, len(sort_keys) + 1 - row_number)
        for group, sort_keys in sort_keys_by_group.items()
        for row_number, sort_key in enumerate(sorted(sort_keys, key=nulls_last), 1)
    ]
    df = frame("team INT, time INT, tag STRING", rows)
    for copies_per_run in (7, 1000):
        numbered_df = number_rows(df, "team", ["time", "tag"], copies_per_run)
        assert_rows(numbered_df, expected)


def test_with_previous_lags_values_and_nulls_across_partitions(frame, settings):
    settings(NO_COALESCE_CONF)
    rng = random.Random(4)
    rows = [
        (rng.choice([7, 7, 7, 7, None, 1, 9]), time, rng.choice([None, time]))
        for time in range(500)
    ]
    previous_by_group, expected = {}, []
    for group, time, value in rows:
        expected.append((group, time, value, previous_by_group.get(group)))
        previous_by_group[group] = value
    df = frame("team INT, time INT, value INT", rng.sample(rows, len(rows)))
    assert_rows(with_previous(df, "team", ["time"], F.col("value"), "before"), expected)


def _graphs():
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(-150, 150), 300)
    return {
        "sorted chain": list(zip(range(200), range(1, 201))),
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "hub with the greatest id": [(999, leaf) for leaf in range(300)]
        + [(1000, 1001)],
        "sparse": [(rng.randrange(400), rng.randrange(400)) for _ in range(300)],
        "nothing but loops and nulls": [(1, 1), (2, None), (None, None)],
    }


@pytest.mark.parametrize("shape", _graphs())
def test_connected_components_match_graph_search(frame, settings, shape):
    settings(NO_COALESCE_CONF)
    edges = _graphs()[shape]
    components_df = connected_components(frame("one BIGINT, other BIGINT", edges * 2))
    assert_rows(components_df, components_by_search(edges).items())


@pytest.mark.parametrize("members_per_block", [4, 1000])
def test_co_occurrences_count_each_pair_once_per_group(frame, members_per_block):
    rng = random.Random(6)
    rows = [("crowd", member) for member in range(30)] * 2
    rows += [
        (rng.choice([None, *"abcdefgh"]), rng.choice([None, *range(35)]))
        for _ in range(60)
    ]
    groups = defaultdict(set)
    for group, member in rows:
        if None not in (group, member):
            groups[group].add(member)
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    result_df = count_co_occurrences(
        frame("team STRING, who INT", rows), "team", "who", members_per_block
    )
    assert_rows(result_df, [(*pair, count) for pair, count in pair_counts.items()])


def test_weighted_quantiles_have_bounded_rank_error_with_large_weights(frame):
    rng = random.Random(7)
    groups = {
        "even": [(rng.randrange(10**6), rng.randrange(1, 9)) for _ in range(20_000)],
        "lopsided": [
            (rng.randrange(10**6), 2 ** rng.randrange(40)) for _ in range(3000)
        ],
        None: [(5, 1)],
    }
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    probabilities = {"low": 0.0, "middle": 0.5, "high": 0.99, "top": 1.0}
    df = frame("team STRING, value BIGINT, weight BIGINT", rows)
    actual = collect_tuples(
        weighted_quantiles(df, "team", "value", F.col("weight"), probabilities)
    )
    assert {row[0] for row in actual} == set(groups)
    for name, total_weight, *estimates in actual:
        assert total_weight == sum(weight for _, weight in groups[name])
        for probability, estimate in zip(probabilities.values(), estimates):
            assert (
                rank_error(groups[name], estimate, probability)
                <= 0.0015 * total_weight + 1
            )


@pytest.mark.parametrize(
    "expected",
    [
        [
            (100 * cluster + offset, cluster)
            for cluster in range(3)
            for offset in range(5)
        ],
        [(7, 0)] * 50 + [(8, 1)],
        [(1, 0), (2, 0), (50, 1), (51, 1), (10**9, 2)],
    ],
    ids=["well apart", "too few points", "two clusters in one grid cell"],
)
def test_kmeans_assigns_expected_clusters(frame, expected):
    df = frame("x BIGINT", [(x,) for x, _ in expected])
    assert_rows(with_clusters(df, [F.col("x"), F.lit(1)], 3, "cluster"), expected)


def test_conform_matches_columns_ignoring_case_and_order(frame):
    batch_df = frame(
        "Extra INT, FLAG STRING, Amount STRING", [(0, "true", "12"), (0, None, None)]
    )
    conformed_df = conform_to_schema(
        batch_df, StructType.fromDDL("amount BIGINT, flag BOOLEAN, note STRING")
    )
    assert conformed_df.dtypes == [
        ("amount", "bigint"),
        ("flag", "boolean"),
        ("note", "string"),
    ]
    assert_rows(conformed_df, [(12, True, None), (None, None, None)])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_raises_on_invalid_cast(frame, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(PySparkException, match="no valid bigint"):
        conform_to_schema(
            frame("amount STRING", [("ten",)]), StructType.fromDDL("amount BIGINT")
        ).collect()


def test_conform_rejects_ambiguous_column(frame):
    with pytest.raises(LoadError):
        conform_to_schema(
            frame("a INT, b INT", []).toDF("id", "ID"), StructType.fromDDL("id INT")
        )


def test_length_limits_count_code_points_and_trailing_spaces(frame):
    df = frame("word STRING", [("🎁🎁",), ("ab ",), (None,)])
    assert_rows(
        filter_within_length_limits(df, StructType.fromDDL("WORD VARCHAR(2)")),
        [("🎁🎁",), (None,)],
    )


@pytest.mark.parametrize("amount", [2**53 + 1, 2**63 - 2])
def test_weighted_quantiles_preserve_values_beyond_double_precision(frame, amount):
    df = frame("team INT, value BIGINT", [(None, amount)])
    result_df = weighted_quantiles(df, "team", "value", F.lit(1), {"p50": 0.5})
    assert_rows(result_df, [(None, 1, amount)])


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MOST_ITERATIONS", 1)
    with pytest.raises(ArithmeticError):
        with_clusters(spark.range(100), [F.col("id")], 3, "cluster")


@pytest.mark.parametrize(
    ("value", "kind", "fits"),
    [
        ("12.9D", "BIGINT", False),
        ("12.0D", "BIGINT", True),
        ("1.005BD", "DECIMAL(5,2)", False),
        ("'1.005'", "DECIMAL(5,2)", False),
        ("0.1D", "DECIMAL(5,2)", True),
        ("0.1D", "FLOAT", True),
        ("9007199254740993L", "DOUBLE", False),
        ("TIMESTAMP_NTZ '2024-01-15 09:00:00'", "DATE", False),
        ("'2024-01-15 09:00:00'", "DATE", False),
        ("'2024-01-15'", "DATE", True),
    ],
)
def test_conform_raises_on_lossy_cast(spark, value, kind, fits):
    conformed_df = conform_to_schema(
        spark.sql(f"SELECT {value} AS value"), StructType.fromDDL(f"value {kind}")
    )
    if fits:
        assert conformed_df.first().value is not None
    else:
        with pytest.raises(PySparkException, match="no valid"):
            conformed_df.collect()
