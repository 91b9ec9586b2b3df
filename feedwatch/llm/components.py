"""Components of small graphs that one task holds as a matrix."""

from __future__ import annotations

import numpy as np


def roots(links: np.ndarray) -> np.ndarray:
    """For a square boolean matrix of links: the smallest row that each row can reach."""
    label = np.arange(len(links))
    linked = links | links.T | np.eye(len(links), dtype=bool)
    while True:
        lower = np.where(linked, label, len(label)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower
