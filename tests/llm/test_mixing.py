import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallyloft.llm import queries
from tallyloft.llm.mixing import MixPlan
from tests.support import assert_rows, final_plan, collect_tuples


def make_corpus(documents, **sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return documents(
        (n, "w " * size, "en", source) for n, (source, size) in enumerate(rows)
    )


def test_sample_sources_are_within_half_a_document_of_target(
    spark, sample_dir, sample_docs
):
    mixed_df = queries.source_mixing(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow|RDD", final_plan(mixed_df))
    source_by_id = {doc["doc_id"]: doc["source"] for doc in sample_docs}
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[source_by_id.pop(row.doc_id)].append(row)
    assert not source_by_id
    for rows in rows_by_source.values():
        target, epochs = rows[0].target, rows[0].target // rows[0].source_size
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(
            row.taken in (epochs * row.size, (epochs + 1) * row.size) for row in rows
        )


def test_redistributes_excess_from_capped_sources(documents):
    docs_df = make_corpus(
        documents, a=[5, 5], b=[10] * 10, c=[10] * 89, unlisted=[1000]
    )
    mix = MixPlan.plan(docs_df, {"a": 5, "b": 2, "c": 1}, share=0.5)
    sampled_words = F.sum(F.col("size") * F.col("copies"))
    assert_rows(
        mix.decisions().groupBy("source", "target").agg(sampled_words),
        [("a", 30.0, 30), ("b", 300.0, 300), ("c", 670.0, 670), ("unlisted", 0.0, 0)],
    )


def test_allocates_weighted_targets_for_many_sources_across_partitions(
    documents, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {f"host{n:04}": 1 + 3_000 // (1 + n * 37 % 1_000) for n in range(1_000)}
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            name for name, weight in weights.items() if weight * scale > 3 * sizes[name]
        ]
        if not capped:
            break
        targets[capped[0]] = 3.0 * sizes[capped[0]]
        del weights[capped[0]]
    targets |= {name: weight * scale for name, weight in weights.items()}

    docs_df = make_corpus(documents, **{name: [size] for name, size in sizes.items()})
    assert_rows(
        MixPlan.plan(docs_df, (5, 2, 1)).decisions().select("source", "target"),
        targets.items(),
    )


def test_caps_copies_when_budget_exceeds_source_capacity(documents):
    mix = MixPlan.plan(make_corpus(documents, a=[2, 3], b=[7]), (5, 2), share=10)
    assert_rows(mix.decisions().select("size", "copies"), [(2, 3), (3, 3), (7, 3)])


def test_sampling_is_proportional_to_size_and_selects_lowest_ranks(documents):
    docs_df = make_corpus(documents, hot=[1] * 4000 + [3] * 4000 + [100] * 10)
    mix = MixPlan.plan(docs_df, [1], share=9_000 / 17_000, size_power=1)
    sampling_rates = dict(
        collect_tuples(mix.decisions().groupBy("size").agg(F.avg("copies")))
    )
    assert sampling_rates == pytest.approx({1: 0.2, 3: 0.6, 100: 1.0}, abs=0.02)

    ranks_df = mix.sizes.join(mix.rules, "source").select(
        "doc_id", mix.rank.alias("rank")
    )
    copies_by_rank = collect_tuples(
        mix.decisions().join(ranks_df, "doc_id").orderBy("rank").select("copies")
    )
    assert copies_by_rank == sorted(copies_by_rank, reverse=True)

    repartitioned_mix = MixPlan.plan(
        docs_df.repartition(5), [1], share=9_000 / 17_000, size_power=1
    )
    assert_rows(repartitioned_mix.decisions(), collect_tuples(mix.decisions()))


def test_edge_case_rows(documents):
    long_text = "word " * 150_000
    rows = [
        *[(1, "a b", None, "B"), (1, "a b", None, "B"), (None, "c", None, "B")],
        *[
            (2, None, None, "B"),
            (3, " ", None, "a"),
            (4, long_text, None, "é"),
            (5, long_text, None, None),
        ],
    ]
    docs_df = documents(rows)
    mix = MixPlan.plan(docs_df, (5, 2, 1))
    remaining_budget = 300_005 - 15
    assert_rows(
        mix.decisions().drop("source"),
        [
            *[
                (1, 2, 5, 15.0, 3),
                (1, 2, 5, 15.0, 3),
                (None, 1, 5, 15.0, 3),
                (2, 0, 5, 15.0, 3),
            ],
            *[(3, 0, 0, 0.0, 0), (4, 150_000, 150_000, remaining_budget / 6, 0)],
            (5, 150_000, 150_000, remaining_budget * 5 / 6, 2),
        ],
    )
    mixed_df = mix.apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[0] for row in collect_tuples(mixed_df)) == {
        1: 6,
        None: 3,
        2: 3,
        5: 2,
    }


def test_empty_input(documents):
    assert_rows(MixPlan.plan(documents([]), [1]).decisions(), [])
