"""Shingle sets and their parity sketches.

Each shingle is XOR-ed into one bucket of a sketch, so shingles that two sets share cancel out. The
Hamming distance between two sketches, the number of buckets that differ, is thus a lower bound on
the size of the sets' symmetric difference. There are two bucket widths. For join keys, a bucket is
a 64-bit segment that takes the full shingle hash, so unrelated sets practically never collide. For
fast candidate pruning, a bucket is a single bit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloft.llm import arrays
from tallyloft.llm.words import Words

MIN_BAND = 5
SEGMENTS_PER_DIFFERENCE = 2
SPARE_SEGMENTS = 32
BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class ShingleSets:
    """Packed shingle sets: set ``t`` is the sorted, distinct ``hashes[bounds[t]:bounds[t + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build sets of ``width``-word shingles from ASCII-lowercased texts.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_counts = words.counts
        padded_offsets = words.bounds + (width - 1) * np.arange(len(words.bounds))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        hashes = arrays.window_hashes(padded, width)[
            arrays.concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        for start, end in pairwise(arrays.counts_to_offsets(shingle_counts).tolist()):
            hashes[start:end].sort()
        set_ids = arrays.counts_to_group_ids(shingle_counts)
        distinct = arrays.run_start_mask(hashes, set_ids)
        sizes = np.bincount(set_ids[distinct], minlength=len(word_counts))
        return cls(hashes[distinct], arrays.counts_to_offsets(sizes))

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.hashes[self.bounds[set_id] : self.bounds[set_id + 1]]

    def are_similar(self, set_id: int, other_id: int, percent: int) -> bool:
        """Return whether the Jaccard similarity is at least ``percent``, using integer arithmetic."""
        overlap = len(np.intersect1d(self[set_id], self[other_id], assume_unique=True))
        return 100 * overlap >= percent * (
            len(self[set_id]) + len(self[other_id]) - overlap
        )

    def similar_among(
        self, set_id: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the ``candidates`` that :meth:`are_similar` to ``set_id``. Each must be non-empty."""
        if not len(candidates):
            return candidates
        overlap = self._shared(
            self._codes[self.bounds[set_id] : self.bounds[set_id + 1]], candidates
        )
        return candidates[
            100 * overlap
            >= percent * (self.sizes[set_id] + self.sizes[candidates] - overlap)
        ]

    def near_centre(self, sample_ids: np.ndarray, percent: int) -> np.ndarray:
        """Return a mask of the sets close enough to a common centre to be pairwise similar.

        The centre contains the shingles found in a majority of the sets ``sample_ids``. By the
        triangle inequality, two sets differ by at most the sum of their distances from it, so each
        is limited to its share of the difference allowed for a similar pair. No set may be empty.
        """
        if not len(sample_ids):
            return np.zeros(len(self.sizes), bool)
        centre = np.flatnonzero(
            2 * np.bincount(self._codes_of(sample_ids)) > len(sample_ids)
        )
        distances = (
            self.sizes
            + len(centre)
            - 2 * self._shared(centre, np.arange(len(self.sizes)))
        )
        return distances * (100 + percent) <= self.sizes * (100 - percent)

    def within_reach(
        self, set_id: int, candidates: np.ndarray, percent: int
    ) -> np.ndarray:
        """Prune ``candidates`` by Hamming distance to ``set_id`` and return the rest, nearest first."""
        differing_bits = self.bit_sketches[candidates] ^ self.bit_sketches[set_id]
        distances = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
        combined_sizes = self.sizes[candidates] + self.sizes[set_id]
        within_bound = distances * (100 + percent) <= combined_sizes * (100 - percent)
        return candidates[within_bound][np.argsort(distances[within_bound])]

    @cached_property
    def bit_sketches(self) -> np.ndarray:
        """Parity bitmaps with one row of 64-bit words per set. Each shingle flips one bit."""
        sizes = self.sizes
        width = BITS_PER_SHINGLE * len(self.hashes) // (64 * len(sizes)) + 1
        sketches = np.zeros(len(sizes) * width, np.uint64)
        word_indices = arrays.counts_to_group_ids(sizes) * width + arrays.hash_buckets(
            self.hashes, width
        )
        run_starts = np.flatnonzero(arrays.run_start_mask(word_indices))
        sketches[word_indices[run_starts]] = np.bitwise_xor.reduceat(
            np.uint64(1) << (self.hashes & 63), run_starts
        )
        return sketches.reshape(len(sizes), width)

    @cached_property
    def _codes(self) -> np.ndarray:
        """``hashes`` dictionary-encoded as consecutive integers starting at zero."""
        return np.unique(self.hashes, return_inverse=True)[1]

    def _codes_of(self, set_ids: np.ndarray) -> np.ndarray:
        return self._codes[
            arrays.concat_ranges(self.bounds[set_ids], self.sizes[set_ids])
        ]

    def _shared(self, codes: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of the shingle ``codes`` occur in each set in ``set_ids``."""
        code_mask = np.zeros(len(self.hashes), bool)
        code_mask[codes] = True
        starts = arrays.counts_to_offsets(self.sizes[set_ids])[:-1]
        return np.add.reduceat(
            code_mask[self._codes_of(set_ids)], starts, dtype=np.int64
        )


@dataclass(frozen=True)
class Segments:
    """Sketch segments used as join keys, each hashed to a signature of its band, bucket and bits.

    Band ``b`` holds the sets of up to ``2 ** b`` shingles that are too large for the band below. A
    set that could be similar to one in the band below is sketched for that band too. Sketch ``s``
    belongs to set ``owners[s]``, and differs from that of a similar set in fewer than ``needed[s]``
    segments. ``signatures[i]`` is a segment of sketch ``sketches[i]``.
    """

    signatures: np.ndarray
    sketches: np.ndarray
    owners: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, sets: ShingleSets, percent: int) -> Segments:
        sizes = sets.sizes
        primary_band = _size_band(sizes)
        min_band = _size_band(-(-sizes * percent // 100))
        non_empty_ids = np.flatnonzero(sizes)
        boundary_ids = np.flatnonzero(min_band < primary_band)
        set_ids = np.concatenate([non_empty_ids, boundary_ids])
        bands = np.concatenate([primary_band[non_empty_ids], min_band[boundary_ids]])
        prefix_lengths = (
            _max_symmetric_difference(np.minimum(sizes[set_ids], 1 << bands), percent)
            + 1
        )
        widths = (
            SEGMENTS_PER_DIFFERENCE * _max_symmetric_difference(1 << bands, percent)
            + SPARE_SEGMENTS
        )

        hashes = sets.hashes[arrays.concat_ranges(sets.bounds[set_ids], sizes[set_ids])]
        sketch_ids = arrays.counts_to_group_ids(sizes[set_ids])
        buckets = arrays.hash_buckets(hashes, widths[sketch_ids])
        run_starts = np.flatnonzero(arrays.run_start_mask(buckets, sketch_ids))
        sketch_ids = sketch_ids[run_starts]
        buckets = buckets[run_starts]
        parts = [(sketch_ids, buckets, np.bitwise_xor.reduceat(hashes, run_starts))]

        # Empty segments match across unrelated sets, so only use them to pad a short prefix.
        bounds = np.searchsorted(sketch_ids, np.arange(len(set_ids) + 1))
        for sketch_id in np.flatnonzero(np.diff(bounds) < prefix_lengths):
            occupied = buckets[bounds[sketch_id] : bounds[sketch_id + 1]]
            empty = np.setdiff1d(np.arange(widths[sketch_id]), occupied)
            empty = empty[: prefix_lengths[sketch_id] - len(occupied)]
            parts.append(
                (np.full(len(empty), sketch_id), empty, np.zeros(len(empty), np.uint64))
            )
        sketch_ids, buckets, bits = map(np.concatenate, zip(*parts))
        bucket_hashes = arrays.mix64(
            (buckets << 8 | bands[sketch_ids]).astype(np.uint64)
        )
        return cls(
            arrays.mix64(bits + bucket_hashes), sketch_ids, set_ids, prefix_lengths
        )

    def rarest_shared(self, magnitudes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply prefix filtering and return the set ids and signatures to join on, sorted by set.

        ``magnitudes`` gives the magnitude of each signature's count. By the pigeonhole principle,
        two similar sets share one of their first ``needed`` segments under any global ordering.
        Sorting the rarest first keeps boilerplate out of the join. Signatures that occur only once
        cannot match and are dropped.
        """
        singleton_counts = np.bincount(
            self.sketches[magnitudes == 1], minlength=len(self.owners)
        )
        remaining = self.needed - singleton_counts
        shared = np.flatnonzero((magnitudes > 1) & (remaining[self.sketches] > 0))
        signatures = self.signatures[shared]
        sketch_ids = self.sketches[shared]
        order = np.lexsort((signatures, magnitudes[shared], sketch_ids))
        signatures = signatures[order]
        sketch_ids = sketch_ids[order]
        in_prefix = (
            np.arange(len(order)) - np.searchsorted(sketch_ids, sketch_ids)
            < remaining[sketch_ids]
        )
        set_ids = self.owners[sketch_ids[in_prefix]]
        set_order = np.argsort(set_ids, kind="stable")
        return set_ids[set_order], signatures[in_prefix][set_order]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(np.maximum(sizes - 1, 0))[1], MIN_BAND).astype(np.int64)


def _max_symmetric_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the largest symmetric difference between a set of each size and a similar set."""
    return sizes * (100 - percent) // percent
