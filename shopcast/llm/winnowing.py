"""Minimizers: the smallest hashes of sliding windows, equal wherever equal words stand."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from shopcast.llm.ngram_model import MIX, scrambled


def gram_hashes(keys: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive ``keys``."""
    hashes = scrambled(keys[:max(0, len(keys) - size + 1)], size)
    for i in range(1, size):
        hashes = scrambled(hashes * MIX[1] + keys[i:i + len(hashes)], size)
    return hashes


def sliding(pick: Callable, values: np.ndarray, window: int) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over each ``window`` consecutive values."""
    size = 1
    while 2 * size <= window:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = window - size
    return pick(values[:-rest], values[rest:]) if rest else values


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of a window that they are in. All ties count."""
    if len(hashes) < window:
        return np.empty(0, dtype=np.int64)
    lowest = np.pad(sliding(np.minimum, hashes, window), window - 1)
    return np.flatnonzero(sliding(np.maximum, lowest, window) == hashes)
