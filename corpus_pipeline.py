"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All but the last return input rows with their columns unchanged. Every stage accepts empty input,
null values and extra columns; its docstring describes how edge cases are handled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm.decontamination import find_leaks
from tallyloft.llm.jaccard import without_near_duplicates
from tallyloft.llm.language import LanguageModel
from tallyloft.llm.mixing import MixPlan
from tallyloft.llm.queries import SOURCE_WEIGHTS, write_and_summarize_tokens
from tallyloft.operators.rows import filter_not_null
from tallyloft.sources.datasets import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or is ambiguous between two languages.

    The model is fitted on the labelled rows. If there are none, any text with a letter is kept.
    """
    return docs.filter(~LanguageModel.fit(docs).guess(spark, F.col("text"))["rejected"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group (smallest id). Keep blank texts; drop null ids."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every id contaminated by a benchmark item. Keep blank texts; drop null ids."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    # Materialize for size statistics: if the ids are small enough to broadcast, no text is shuffled.
    leaked_ids = storage.materialize(leaks.select("doc_id").distinct(), "leaking")
    return filter_not_null(docs, "doc_id").join(
        leaked_ids, docs["doc_id"] == leaked_ids["doc_id"], "anti"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources, including null, to word-count weights that cycle through 5, 2 and 1."""
    return MixPlan.plan(docs, SOURCE_WEIGHTS).apply(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a token record per row with an id, including duplicates, then read back a summary.

    Null text is treated as empty. Files are written to ``folder``, which defaults to a new
    ``corpus-tokens-*`` directory in the cluster's shared storage.
    """
    folder = folder or storage.new_folder(storage.shared_root(spark), "corpus-tokens")
    return write_and_summarize_tokens(docs, folder)


STAGES = [
    ("language_id", keep_identified),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession, data_dir: str, token_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each result is checkpointed as Parquet in shared storage, so executor loss does not rerun a stage,
    and is deleted once the next stage completes. Token files go to ``token_folder``, if given.
    """
    *selection_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in [
        *selection_stages,
        (final_name, partial(final_stage, folder=token_folder)),
    ]:
        folder = storage.work_folder(spark, name)
        docs = storage.write_and_reread(stage(spark, docs, data_dir), folder)
        if previous_folder:
            storage.discard(spark, previous_folder)
        previous_folder = folder
    return docs
