"""Rabin-Karp hashes of words and of runs of words, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from trailframe.llm.tokens import BLANK, string_buffers

BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = BYTE_VALUES.copy()
FOLDED[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]
BASES = (np.uint64(0x9E3779B97F4A7C13), np.uint64(0xC2B2AE3D27D4EB4B))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def rolling_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Rabin-Karp hashes of ``values[start:end]``, modulo 2**64, from one running sum over all values."""
    inverse = np.uint64(pow(int(base), -1, 2**64))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:], dtype=np.uint64)
    return mixed((total[ends] - total[starts]) * powers(inverse, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of all texts starts and ends in their bytes; no word goes on into the next text."""
    blank = BLANK[data]
    fresh, last = np.ones(len(data), bool), np.ones(len(data), bool)
    fresh[1:] = blank[:-1]
    fresh[offsets[:-1][offsets[:-1] < len(data)]] = True
    last[:-1] = blank[1:]
    last[offsets[1:][offsets[1:] > 0] - 1] = True
    return np.flatnonzero(fresh & ~blank), np.flatnonzero(last & ~blank) + 1


def word_hashes(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and how many words come before each text, with the total last.

    With ``fold_case``, A-Z count as a-z.
    """
    data, offsets = string_buffers(texts)
    starts, ends = word_places(data, offsets)
    hashes = rolling_hashes((FOLDED if fold_case else BYTE_VALUES)[data], starts, ends, BASES[0])
    return hashes, np.searchsorted(starts, offsets)
