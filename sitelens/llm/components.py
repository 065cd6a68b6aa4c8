"""Components among a few nodes, from a table of which ones are linked."""

from __future__ import annotations

import numpy as np


def reachable_roots(near: np.ndarray, ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every id the smallest one that links lead to; ``near[i, j]`` links rows ``left[i]`` and ``right[j]``.

    All three may have a first axis for several groups without common rows.
    """
    root = ids.copy()
    highest = np.iinfo(root.dtype).max
    while near.any():
        before = root.copy()
        root[left] = np.minimum(root[left], np.where(near, root[right][..., None, :], highest).min(axis=-1))
        root[right] = np.minimum(root[right], np.where(near, root[left][..., None], highest).min(axis=-2))
        if np.array_equal(before, root):
            break
    return root
