"""Dense clusters of near-duplicate unit vectors, linked without pairwise comparison.

A core is a ball whose angular radius is half the link threshold angle. By the triangle
inequality, any two vectors in a core are linked, and a vector more than 1.5 times the threshold
angle from its centre links with none of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyloft.llm.multi_index import CALIBRATION_QUERIES, row_chunks, l2_normalize

MIN_CORE_SAMPLES = 32
MOST_CORES = 64
# Well above the rounding error of a cosine, so both bounds also hold in floating point.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cores:
    """Core ``centres``, largest core first, for a link threshold of ``angle`` radians."""

    centres: np.ndarray
    angle: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> Cores:
        """Fit cores to the largest clusters in ``sample``. Others use the regular search."""
        seeds = sample[:CALIBRATION_QUERIES]
        chunks = row_chunks(len(seeds), len(sample))
        degrees = np.concatenate(
            [(seeds[rows] @ sample.T >= threshold).sum(1) for rows in chunks]
        )
        is_unassigned = np.ones(len(sample), bool)
        means = []
        for seed in np.argsort(-degrees, kind="stable"):
            if degrees[seed] < MIN_CORE_SAMPLES or len(means) == MOST_CORES:
                break
            if is_unassigned[seed]:
                is_neighbour = is_unassigned & (sample @ seeds[seed] >= threshold)
                is_unassigned &= ~is_neighbour
                means.append(sample[is_neighbour].mean(axis=0))
        cores = cls(
            l2_normalize(np.reshape(means, (-1, sample.shape[1]))), math.acos(threshold)
        )
        core_sizes = np.bincount(cores.holding(sample), minlength=len(cores) + 1)[:-1]
        return cls(cores.centres[core_sizes >= MIN_CORE_SAMPLES], cores.angle)

    def __len__(self) -> int:
        return len(self.centres)

    def holding(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first core containing each vector, or ``len(self)`` if none."""
        inside = vectors @ self.centres.T >= math.cos(self.angle / 2) + _TOLERANCE
        return np.where(inside, np.arange(len(self)), len(self)).min(
            axis=1, initial=len(self)
        )

    def within_reach(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return paired vector and core indices where the vector may link with a core member."""
        return np.nonzero(
            vectors @ self.centres.T >= math.cos(1.5 * self.angle) - _TOLERANCE
        )
