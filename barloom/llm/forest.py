"""Vectorized union-find that reduces a task's edges to a forest with the same components."""

from __future__ import annotations

import numpy as np


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along the edges between rows ``left`` and ``right``.

    Return each row's new root, which is the smallest row index in its component.
    """
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
