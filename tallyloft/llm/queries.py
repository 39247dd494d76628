"""Queries that run each operator on a full table in ``data_dir``, reducing long outputs to digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm.decontamination import contamination_report, find_leaks
from tallyloft.llm.embedding_dedup import near_duplicate_vectors
from tallyloft.llm.jaccard import near_duplicate_groups
from tallyloft.llm.language import LanguageModel
from tallyloft.llm.mixing import MixPlan
from tallyloft.llm.repeated_windows import remove_repeated_windows
from tallyloft.llm.secret_scan import BASE_RULES, with_secrets
from tallyloft.llm.suffix_array import remove_repeated_passages
from tallyloft.llm.token_records import read_token_records, write_token_records
from tallyloft.llm.warc import read_archives, write_archives
from tallyloft.llm.words import normalize_whitespace
from tallyloft.sources.datasets import read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "byte_bpe_50k.json"


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and near-duplicate group (5-word shingles, Jaccard 0.75)."""
    return near_duplicate_groups(_read_documents(spark, data_dir), count_links=True)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word windows found in earlier documents."""
    return _summarize_deduplicated_text(
        remove_repeated_windows(_read_documents(spark, data_dir))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages of 50+ words found in earlier documents."""
    return _summarize_deduplicated_text(
        remove_repeated_passages(_read_documents(spark, data_dir))
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, verbatim or with different parameters."""
    docs = _read_documents(spark, data_dir)
    return contamination_report(
        docs, find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read each record back through the index."""
    folder = storage.work_folder(spark, "warc")
    index = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back each document's token ids, returning their offset, count and checksum."""
    return write_and_summarize_tokens(
        _read_documents(spark, data_dir), storage.work_folder(spark, "tokens")
    )


def write_and_summarize_tokens(
    docs: DataFrame, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the token ids of ``docs`` to ``folder``, read them back and summarize each record.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    index = write_token_records(docs, folder, tokenizer_path)
    return read_token_records(index, folder, packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per base rule and the spans of all its secrets."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return with_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine similarity 0.9, its group, and whether to keep it."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with sources weighted 5, 2 and 1 in turn."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    decisions = MixPlan.plan(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS
    ).decisions()
    return decisions.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the documents out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    prediction = LanguageModel.fit(docs.filter(~held_out)).guess(spark, F.col("text"))
    return (
        docs.select("doc_id", held_out.alias("held_out"), prediction.alias("guess"))
        .select("doc_id", "held_out", "guess.lang", "guess.score", "guess.ambiguous")
        .withColumnRenamed("lang", "lang_pred")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _summarize_deduplicated_text(deduplicated: DataFrame) -> DataFrame:
    text_digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    span_count = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", text_digest, span_count
    )
