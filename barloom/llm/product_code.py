"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. Each
direction concatenates two codewords, one for each half of the dimensions. W codewords per half
therefore give W squared filters, and a vector's matching filters are found from 2 W inner products.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from barloom.llm.vectors import normalize_rows

CODE_WIDTH = 64
FILTERS_PER_VIEW = 4
# Expected number of vectors passing a filter by chance. The codebook grows with the row count to
# keep this constant.
CHANCE_OCCUPANCY = 1 / 16
MIN_WORDS, MAX_WORDS = 64, 16_384

_TRIAL_PAIRS = 256
_TRIAL_VIEWS = 8


def _cap_threshold(fraction: float) -> float:
    """Return the inner product threshold of a cap that covers ``fraction`` of the unit sphere."""
    heights = np.linspace(1, -1, 100_001)
    area = np.cumsum((1 - heights**2) ** ((CODE_WIDTH - 3) / 2))
    return float(heights[np.searchsorted(area, fraction * area[-1])])


def _random_views(count: int, width: int, rng: np.random.Generator) -> np.ndarray:
    shape = (count, max(width, CODE_WIDTH), min(width, CODE_WIDTH))
    projections = np.linalg.qr(rng.normal(size=shape)).Q.astype(np.float32)
    return projections if width >= CODE_WIDTH else projections.transpose(0, 2, 1)


@dataclass(frozen=True)
class ProductCode:
    """A product code applied to several ``views``, random projections into the code space."""

    words: np.ndarray
    threshold: float
    views: np.ndarray

    @classmethod
    def design(
        cls, rows: int, width: int, cosine: float, miss_rate: float, seed: int = 0
    ) -> ProductCode:
        """Build a code for ``rows`` vectors that misses about ``miss_rate`` of pairs at ``cosine``.

        More similar pairs are missed less often. The collision probability per view does not
        depend on the data, so it is estimated from random pairs.
        """
        rng = np.random.default_rng(seed)
        size = math.ceil(math.sqrt(rows * FILTERS_PER_VIEW / CHANCE_OCCUPANCY))
        size = min(max(size, MIN_WORDS), MAX_WORDS)
        codewords = normalize_rows(
            rng.normal(size=(2, size, CODE_WIDTH // 2))
        ) / math.sqrt(2)
        threshold = _cap_threshold(FILTERS_PER_VIEW / size**2)

        trial_width = max(width, 2)
        trial_code = cls(
            codewords.astype(np.float32),
            threshold,
            _random_views(_TRIAL_VIEWS, trial_width, rng),
        )
        planes = np.linalg.qr(rng.normal(size=(_TRIAL_PAIRS, trial_width, 2))).Q
        left_hits, right_hits = (
            set(zip(*trial_code.decode(planes @ direction)))
            for direction in ([1, 0], [cosine, math.sqrt(1 - cosine**2)])
        )
        collisions = {
            (pair, filter_id // size**2) for pair, filter_id in left_hits & right_hits
        }
        collision_rate = max(len(collisions), 1) / (_TRIAL_PAIRS * _TRIAL_VIEWS + 1)
        view_count = math.ceil(math.log(miss_rate) / math.log(1 - collision_rate))
        return replace(trial_code, views=_random_views(view_count, width, rng))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all matches, sorted by row and then filter."""
        size = self.words.shape[1]
        rows = []
        filter_ids = []
        vectors = normalize_rows(vectors).astype(np.float32)
        for view_index, view in enumerate(self.views):
            halves = np.split(normalize_rows(vectors @ view), 2, axis=1)
            first_scores, second_scores = (
                half @ codewords.T for half, codewords in zip(halves, self.words)
            )
            # Prune first-half codewords that fail even with the best second-half codeword.
            min_score = self.threshold - second_scores.max(axis=1, keepdims=True)
            row, first_id = np.divmod(np.flatnonzero(first_scores >= min_score), size)
            min_score = self.threshold - first_scores[row, first_id, None]
            candidate, second_id = np.divmod(
                np.flatnonzero(second_scores[row] >= min_score), size
            )
            rows.append(row[candidate])
            filter_ids.append(
                (view_index * size + first_id[candidate]) * size + second_id
            )
        order = np.concatenate(rows).argsort(kind="stable")
        return np.concatenate(rows)[order], np.concatenate(filter_ids)[order]
