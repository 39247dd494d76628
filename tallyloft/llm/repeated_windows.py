"""Substring deduplication: remove every word window that occurs in an earlier document.

Most windows occur once, and grouping them all would shuffle several times the corpus size. Instead:

1. Each block builds a sketch of its windows, and the sketches are merged (:mod:`count_min`).
2. Only windows with an estimated count above one are grouped, to find the first document that
   contains each. The sketch never underestimates, so no duplicate is missed.
3. Each block removes the words of the windows that first occur in an earlier document.

Windows are grouped by a 96-bit fingerprint, in addition to the bits that determine their shard.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft.llm import arrays, count_min
from tallyloft.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tallyloft.llm.shards import Entries, ShardQuery, Shards, answers
from tallyloft.llm.words import DEDUPLICATED_TEXT_COLUMNS, Words


def remove_repeated_windows(
    docs: DataFrame, window_size: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every run of ``window_size`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed``
    ranges of word positions (zero-based, end exclusive). Windows are matched against the original
    input, and repeats within a single document are kept.

    Null text is treated as empty, and text shorter than the window is kept whole. Long texts are
    never truncated. Rows with a null id are dropped; rows that share an id are deduplicated to the
    one with the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    if window_size < 1:
        raise ValueError("a window has at least one word")
    corpus = BlockedCorpus.of(docs, block_bytes)
    query = ShardQuery(
        fields={"addresses": np.uint32, "checks": np.uint64, "values": np.int64},
        answer=_has_earlier_holder,
        merge=arrays.group_minima,
        refine=lambda seen_earlier, doc_ids, min_doc_ids: (seen_earlier > 0)
        | (doc_ids > min_doc_ids),
    )
    shards = Shards.of(corpus, query)

    def hash_windows(block: Block) -> np.ndarray:
        words = Words.of(block.texts)
        return arrays.window_hashes(words.hashes(), window_size)[
            words.windows(window_size)[0]
        ]

    def build_messages(block: Block, side_input: pa.Table) -> pa.Table:
        candidates = _CandidateWindows.of(
            block, Words.of(block.texts), window_size, side_input
        )
        fingerprints = {"addresses": candidates.hashes, "checks": candidates.checks}
        return shards.messages(
            block, candidates.hashes, **fingerprints, values=candidates.first_holders
        )

    def deduplicate_block(block: Block, side_input: pa.Table) -> pa.Table:
        words = Words.of(block.texts)
        candidates = _CandidateWindows.of(
            block, words, window_size, side_input.filter(~pc.field("exact"))
        )
        seen_earlier = answers(side_input.filter(pc.field("exact"))).astype(bool)
        is_duplicate = seen_earlier[candidates.groups] | (
            candidates.holders > candidates.first_holders[candidates.groups]
        )
        return words.shortened(
            block.ids,
            candidates.starts[is_duplicate],
            candidates.starts[is_duplicate] + window_size,
        )

    estimates = count_min.estimate_counts(corpus, hash_windows)
    messages = corpus.apply_with(estimates, build_messages, shards.message_columns)
    replies = shards.replies(messages).withColumn("exact", F.lit(True))
    side_input = replies.unionByName(estimates.withColumn("exact", F.lit(False)))
    return corpus.apply_with(side_input, deduplicate_block, DEDUPLICATED_TEXT_COLUMNS)


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's potentially duplicated windows, grouped by fingerprint.

    ``starts``, ``holders`` and ``groups`` have an entry per window; the others have one per group.
    """

    starts: np.ndarray
    holders: np.ndarray
    groups: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray
    first_holders: np.ndarray

    @classmethod
    def of(
        cls, block: Block, words: Words, window_size: int, estimates: pa.Table
    ) -> _CandidateWindows:
        starts, text_indices = words.windows(window_size)
        hashes = arrays.window_hashes(words.hashes(), window_size)[starts]
        is_candidate = count_min.lookup_magnitudes(hashes, estimates) > 1
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
        doc_ids = block.ids[text_indices[is_candidate]]
        check_hashes = arrays.window_hashes(words.hashes(seed=1), window_size)[starts]
        unique_indices, groups = arrays.factorize_keys(hashes, check_hashes)
        min_doc_ids = arrays.group_minima(doc_ids, groups)
        return cls(
            starts,
            doc_ids,
            groups,
            hashes[unique_indices],
            check_hashes[unique_indices],
            min_doc_ids,
        )


def _has_earlier_holder(entries: Entries) -> np.ndarray:
    _, groups = arrays.factorize_keys(entries["checks"], entries["addresses"])
    return entries["values"] > arrays.group_minima(entries["values"], groups)[groups]
