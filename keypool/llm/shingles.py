"""Hashes of word shingles, computed for whole batches of texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
MIX = np.uint64(0xD6E8FEB86659FD93)
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTES = np.random.default_rng(5).integers(1, 2**63, 256).astype(np.uint64)
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]  # case of A-Z doesn't count


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.full(size, np.uint64(b)) for b in (BASE, pow(BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of ``BASE`` and of its inverse, modulo 2**64."""
    return _powers(1 << max(20, size.bit_length()))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles.

    Words are split at ASCII white space.  A text with fewer words has one
    shingle of them all; one without words has none.
    """
    coded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" " + b" ".join(coded) + b" ", np.uint8)
    up, down = powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * up[: len(data)], dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(SPACES[data].view(np.int8)))
    begins, ends = edges[::2] + 1, edges[1::2] + 1
    words = mixed((sums[ends] - sums[begins]) * down[begins])
    at = np.searchsorted(begins, np.cumsum([1, *(len(c) + 1 for c in coded)]))
    factors = mixed(np.arange(1, size + 1).astype(np.uint64) * MIX) | np.uint64(1)
    found = []
    for start, stop in zip(at[:-1], at[1:]):
        own, wide = words[start:stop], min(size, stop - start)
        hashes = sum(own[i : len(own) - wide + 1 + i] * factors[i] for i in range(wide)) if wide else own
        found.append(np.unique(mixed(hashes)))
    return found
