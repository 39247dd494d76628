"""Vectorized word splitting for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloft.llm import arrays

DEDUPLICATED_TEXT_COLUMNS = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace in ``text`` to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s(?:\s+|(?<! ))", " "))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def joined_bytes(texts: pa.Array, separator: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets.

    Each text is followed by ``separator``. Nulls are treated as empty.
    """
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + len(separator)
    return np.frombuffer(
        separator.join([*parts, b""]), np.uint8
    ), arrays.counts_to_offsets(lengths)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at ``bounds[t]``.
    """

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, byte_bounds = joined_bytes(texts, b" ")
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.span_hashes(self.data, self.starts, self.ends, seed)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each ``width``-word window in a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.bounds[:-1], window_counts
        ), arrays.counts_to_group_ids(window_counts)

    def shortened(
        self, doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Remove the given word ranges and return a table of :data:`DEDUPLICATED_TEXT_COLUMNS`.

        Ranges may overlap. Each word is removed with its trailing whitespace; all other formatting
        is preserved.
        """
        n_bins = len(self.starts) + 1
        coverage = np.cumsum(
            np.bincount(starts, minlength=n_bins) - np.bincount(ends, minlength=n_bins)
        )
        removed = np.flatnonzero(coverage)
        text_indices = np.searchsorted(self.bounds, removed, side="right") - 1
        run_starts = np.flatnonzero(
            arrays.run_start_mask(removed - np.arange(len(removed)), text_indices)
        )
        span_starts = removed[run_starts]
        span_text_indices = text_indices[run_starts]
        span_ends = span_starts + np.diff(run_starts, append=len(removed))

        separators = self.byte_bounds[1:] - 1
        byte_starts = self.starts[span_starts]
        byte_ends = np.minimum(
            np.append(self.starts, len(self.data))[span_ends],
            separators[span_text_indices],
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[separators] = False
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
            keep_mask[start:end] = False
        lengths = separators - self.byte_bounds[:-1]
        np.subtract.at(lengths, span_text_indices, byte_ends - byte_starts)

        offsets = pa.py_buffer(arrays.counts_to_offsets(lengths).astype(np.int32))
        spans = pa.StructArray.from_arrays(
            [
                span_starts - self.bounds[span_text_indices],
                span_ends - self.bounds[span_text_indices],
            ],
            ["start", "end"],
        )
        span_offsets = arrays.counts_to_offsets(
            np.bincount(span_text_indices, minlength=len(doc_ids))
        )
        columns = {
            "doc_id": doc_ids,
            "text": pa.StringArray.from_buffers(
                len(doc_ids), offsets, pa.py_buffer(self.data[keep_mask])
            ),
            "n_words": self.counts,
            "n_removed": np.bincount(text_indices, minlength=len(doc_ids)),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
        return pa.table(columns)
