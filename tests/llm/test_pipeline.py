from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyloft.storage import materialize
from tests.llm import brute_force
from tests.support import collect_tuples


def run_materialized_stages(spark, docs_df, data_dir):
    """Run and materialize each stage, returning the doc_id counts of each stage's output."""
    input_dtypes, stage_counts = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        stage_counts.append(
            Counter(doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id")))
        )
    return stage_counts


@pytest.fixture(scope="module")
def items(sample_dir):
    return pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, sample_texts, items, monkeypatch, tmp_path
):
    inputs = []

    def spy_on_stage(stage):
        def run(spark, docs_df, data_dir, **options):
            inputs.append(
                Counter(
                    doc_id for (doc_id,) in collect_tuples(docs_df.select("doc_id"))
                )
            )
            return stage(spark, docs_df, data_dir, **options)

        return run

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    records = sorted(
        collect_tuples(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    )
    raw, identified, deduped, decontaminated, mixed = inputs

    assert list(tmp_path.glob("records/*.tokens"))
    assert raw.keys() == sample_texts.keys()
    assert len(identified) > 0.99 * len(raw)
    groups = brute_force.jaccard_groups(
        {doc_id: sample_texts[doc_id] for doc_id in identified}
    )
    assert deduped == Counter({group for _, _, group in groups})
    contaminated = {
        doc_id
        for doc_id in deduped
        if any(item in sample_texts[doc_id] for item in items)
    }
    assert contaminated and contaminated <= deduped.keys() - decontaminated.keys()
    assert len(deduped) - len(decontaminated) < 1.2 * len(contaminated)
    assert mixed.keys() < decontaminated.keys() and 1 < max(mixed.values()) <= 3
    assert Counter(record[0] for record in records) == mixed
    assert all(prev[1] + prev[2] == curr[1] for prev, curr in zip(records, records[1:]))


def test_edge_case_rows(spark, documents, sample_dir, items):
    short_text = "the and of to in that it was"
    long_text = "the other thing and " * 50_000
    rows = [
        *[(1, None, "en", "a"), (2, "", None, "a"), (3, "404", "en", "a")],
        *[
            (4, short_text, "en", None),
            (4, short_text, "en", None),
            (5, short_text.upper(), None, None),
        ],
        *[
            (None, "no id", "en", "a"),
            (6, items[0], "en", "a"),
            (7, long_text, None, "a"),
        ],
    ]
    assert run_materialized_stages(spark, documents(rows), sample_dir) == [
        {4: 2, 5: 1, None: 1, 6: 1, 7: 1},
        {4: 1, 6: 1, 7: 1},
        {4: 1, 7: 1},
        {4: 3, 7: 1},
        {4: 3, 7: 1},
    ]


def test_empty_input(spark, documents, sample_dir):
    assert run_materialized_stages(spark, documents([]), sample_dir) == [{}] * 5
