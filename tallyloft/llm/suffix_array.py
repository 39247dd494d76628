"""Deduplication of long passages with a sparse suffix array.

1. Select the minimiser of every ``min_words``-word window: the short n-gram, or seed, with the
   smallest hash. Identical windows select the same offset; about 1 position in 20 is selected.
2. Keep the suffixes at those positions, unless their seed is unique in the corpus. Each stores
   only the left and right context covered by the windows that selected it.
3. Range-partition and sort the suffixes. Comparing neighbours gives the longest common prefix (LCP)
   lengths, and thus the intervals of suffixes sharing a prefix of any length. Repeat for the left
   context.
4. Extend each match left and right for as long as a full window matches an earlier document.
   Matches of consecutive seeds overlap, so they merge into complete passages.

Range partitioning spreads a frequent seed over many tasks. Unresolved matches at the boundaries of
a sorted batch are resolved in a single aggregation, so none are missed. Outside the seed, words
are compared by 32-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloft import storage
from tallyloft.llm import arrays, count_min, tasks
from tallyloft.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from tallyloft.llm.words import DEDUPLICATED_TEXT_COLUMNS, Words
from tallyloft.operators.joins import lookup_join

_SUFFIX_COLUMNS = "seed BIGINT, suffix BINARY, before BINARY, block BIGINT, doc_id BIGINT, position BIGINT"
_MATCH_COLUMNS = (
    "block BIGINT, doc_id BIGINT, start BIGINT, end BIGINT, undecided BINARY"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed`` word
    ranges (zero-based, end exclusive). Words are compared without normalization, ignoring the
    whitespace between them. Repeats within a single document are kept.

    Null text is treated as empty, texts shorter than ``min_words`` are unchanged, and long texts
    are never truncated. Rows with a null id are dropped; duplicate ids keep the maximum text. Other
    columns are ignored, and empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _matches(batch, min_words)

    corpus = BlockedCorpus.of(docs, block_bytes)
    estimates = count_min.estimate_counts(
        corpus, lambda block: _Minimisers.of(Words.of(block.texts), min_words).seeds
    )
    suffixes = corpus.apply_with(
        estimates,
        lambda block, counts: _sparse_suffixes(block, counts, min_words),
        _SUFFIX_COLUMNS,
    )
    sort_keys = ["seed", "suffix", "doc_id", "position"]
    sorted_df = suffixes.repartitionByRange(
        corpus.partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    matches = storage.materialize(
        tasks.map_partitions(sorted_df, find_matches, _MATCH_COLUMNS), "matches"
    )
    return corpus.apply_with(
        _resolve_repeats(matches), _remove_repeats, DEDUPLICATED_TEXT_COLUMNS
    )


@dataclass(frozen=True)
class _Minimisers:
    """Minimiser positions, with their text indices and the word ranges their windows cover."""

    word_hashes: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Words, min_words: int) -> _Minimisers:
        seed_words = max(min_words // 4, 1)
        word_hashes = words.hashes()
        seeds = arrays.window_hashes(word_hashes, seed_words)
        # Store the position in the low 32 bits so that ties resolve to the leftmost seed.
        sort_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        starts, text_indices = words.windows(min_words)
        min_keys = arrays.window_minima(sort_keys, min_words - seed_words + 1)[starts]
        min_positions = min_keys.astype(np.uint32).astype(np.int64)
        run_starts = np.flatnonzero(arrays.run_start_mask(min_positions))
        ends = (
            starts[run_starts]
            + np.diff(run_starts, append=len(min_positions))
            - 1
            + min_words
        )
        positions = min_positions[run_starts]
        return cls(
            word_hashes,
            seeds[positions],
            positions,
            text_indices[run_starts],
            starts[run_starts],
            ends,
        )


def _sparse_suffixes(block: Block, estimates: pa.Table, min_words: int) -> pa.Table:
    words = Words.of(block.texts)
    minimisers = _Minimisers.of(words, min_words)
    is_candidate = count_min.lookup_magnitudes(minimisers.seeds, estimates) > 1
    positions = minimisers.places[is_candidate]
    text_indices = minimisers.texts[is_candidate]
    hashes = minimisers.word_hashes.astype(np.uint32)
    columns = {
        "seed": minimisers.seeds[is_candidate].view(np.int64),
        "suffix": tasks.pack_arrays(
            hashes[pos:end]
            for pos, end in zip(positions, minimisers.ends[is_candidate])
        ),
        "before": tasks.pack_arrays(
            hashes[start:pos][::-1]
            for start, pos in zip(minimisers.starts[is_candidate], positions)
        ),
        "block": np.full(len(positions), block.number),
        "doc_id": block.ids[text_indices],
        "position": positions - words.bounds[text_indices],
    }
    return pa.table(columns)


@dataclass(frozen=True)
class _SuffixContext:
    """The left or right context of each suffix, with LCP lengths between sorted neighbours."""

    words: np.ndarray
    lengths: np.ndarray
    ranks: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, suffixes: pa.RecordBatch, column: str, width: int) -> _SuffixContext:
        lengths = pc.binary_length(suffixes[column]).to_numpy() // 4
        is_valid = np.arange(width + 1) < lengths[:, None]
        words = np.zeros(is_valid.shape, np.uint32)
        words[is_valid] = tasks.unpack_arrays(suffixes[column], np.uint32)

        order = pc.sort_indices(
            suffixes, [("seed", "ascending"), (column, "ascending")]
        ).to_numpy()
        current, previous = order[1:], order[:-1]
        is_equal = (
            (words[current] == words[previous]) & is_valid[current] & is_valid[previous]
        )
        return cls(
            words, lengths, np.argsort(order), np.append(0, is_equal.argmin(axis=1))
        )

    def intervals(self, length: int) -> np.ndarray:
        """Return an interval id per context, shared when the nearest ``length`` words match."""
        return np.cumsum(self.common < length)[self.ranks]


def _matches(suffixes: pa.RecordBatch, min_words: int) -> Iterator[pa.RecordBatch]:
    """Yield repeats in sorted suffixes, plus windows that may first occur in another batch."""
    seeds, doc_ids, blocks, positions = (
        suffixes[name].to_numpy() for name in ("seed", "doc_id", "block", "position")
    )

    def build_match_batch(
        rows: np.ndarray, left, right, unresolved_digests: list
    ) -> pa.RecordBatch:
        columns = {
            "block": blocks[rows],
            "doc_id": doc_ids[rows],
            "start": positions[rows] - left,
            "end": positions[rows] + right,
            "undecided": pa.array(unresolved_digests, pa.binary()),
        }
        return pa.record_batch(columns)

    before = _SuffixContext.of(suffixes, "before", min_words)
    after = _SuffixContext.of(suffixes, "suffix", min_words)
    is_boundary_seed = (seeds == seeds[0]) | (seeds == seeds[-1])
    left_extent = np.zeros_like(positions)
    right_extent = np.zeros_like(positions)
    for left in range(before.lengths.max() + 1):
        right = min_words - left
        rows = np.flatnonzero((before.lengths >= left) & (after.lengths >= right))
        group_keys = (
            after.intervals(right)[rows] * (len(doc_ids) + 1)
            + before.intervals(left)[rows]
        )
        _, groups = arrays.factorize_keys(group_keys)
        is_repeat = doc_ids[rows] > arrays.group_minima(doc_ids[rows], groups)[groups]
        repeats = rows[is_repeat]
        left_extent[repeats] = left
        right_extent[repeats] = np.maximum(right_extent[repeats], right)

        unresolved = rows[~is_repeat & is_boundary_seed[rows]]
        if len(unresolved):
            windows = np.hstack(
                [before.words[unresolved, :left], after.words[unresolved, :right]]
            )
            yield build_match_batch(
                unresolved,
                left,
                right,
                [xxhash.xxh3_128_digest(w, left) for w in windows],
            )

    repeats = np.flatnonzero(right_extent)
    yield build_match_batch(
        repeats, left_extent[repeats], right_extent[repeats], [None] * len(repeats)
    )


def _resolve_repeats(matches: DataFrame) -> DataFrame:
    unresolved = matches.filter(F.col("undecided").isNotNull())
    doc_id_ranges = unresolved.groupBy("undecided").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_windows = doc_id_ranges.filter(F.col("first") < F.col("last"))
    repeats = lookup_join(unresolved, shared_windows, "undecided").filter(
        F.col("doc_id") > F.col("first")
    )
    columns = ["block", "doc_id", "start", "end"]
    return (
        matches.filter(F.col("undecided").isNull())
        .select(columns)
        .union(repeats.select(columns))
    )


def _remove_repeats(block: Block, repeats: pa.Table) -> pa.Table:
    words = Words.of(block.texts)
    doc_offsets = words.bounds[np.searchsorted(block.ids, repeats["doc_id"].to_numpy())]
    starts, ends = (doc_offsets + repeats[name].to_numpy() for name in ("start", "end"))
    return words.shortened(block.ids, starts, ends)
