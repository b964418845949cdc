"""Simulated triangles of one segment as NumPy matrices, with a column per replicate.

Cells come ordered by development period and origins by age.  Every draw is keyed by the
identity of its cell (:mod:`runoff.functions.draws`), so results do not depend on how
replicates are divided among tasks.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from runoff.functions.draws import odp

# Ship these steps inside the tasks that use them, as the samplers are.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_P1, _P2, _P3 = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_START = np.uint64(0x27D4EB2F165667C5 + 4)


def keyed(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """``keys`` continued by 32-bit ``numbers``: their XXH64 hash with the key as seed, as ``xxhash64`` chains columns."""
    with np.errstate(over="ignore"):
        h = (keys + _START) ^ (numbers.astype(np.uint32).astype(np.uint64) * _P1)
        h = (h << np.uint64(23) | h >> np.uint64(41)) * _P2 + _P3
        h = (h ^ h >> np.uint64(33)) * _P2
        h = (h ^ h >> np.uint64(29)) * _P3
        return h ^ h >> np.uint64(32)


def origin_keys(key: int, replicates: np.ndarray, origins: np.ndarray) -> np.ndarray:
    """One key per origin and replicate."""
    return keyed(keyed(np.array([key], np.int64).view(np.uint64), replicates), origins[:, None])


def resampled(key: int, replicates: np.ndarray, origin: np.ndarray, dev: np.ndarray, fitted: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """Pseudo increments ``m + r sqrt(|m|)`` of every cell, with ``r`` drawn from ``pool``."""
    origins, own = np.unique(origin, return_inverse=True)
    drawn = keyed(origin_keys(key, replicates, origins)[own], dev[:, None]).view(np.int64) % len(pool)
    return fitted[:, None] + pool[drawn] * np.sqrt(np.abs(fitted))[:, None]


def projected(pseudo: np.ndarray, origin: np.ndarray, dev: np.ndarray, valuation: int, next_period: bool) -> tuple[np.ndarray, ...]:
    """Refit every replicate and project its origins.

    Returns four matrices with a row per origin: the latest pseudo amount, the mean of the
    projected increments, the sum of the positive ones and the magnitude of the negative ones.
    """
    x = np.nan_to_num(pseudo, nan=0.0, posinf=np.inf, neginf=-np.inf)
    origins, own = np.unique(origin, return_inverse=True)
    last = valuation - origins
    steps, n = int(last.max()) + 1, x.shape[1]
    paid, size = np.zeros((2, len(origins), n))
    numerator, denominator, magnitude = np.zeros((3, steps, n))
    edges = np.searchsorted(dev, np.arange(steps + 1))
    for j in range(steps):
        cells = slice(edges[j], edges[j + 1])
        paid[own[cells]] += x[cells]
        size[own[cells]] += np.abs(x[cells])
        if j:
            numerator[j - 1] = paid[: np.count_nonzero(last >= j)].sum(axis=0)
        going_on = np.count_nonzero(last > j)
        denominator[j], magnitude[j] = paid[:going_on].sum(axis=0), size[:going_on].sum(axis=0)
    factors = np.ones((steps, n))
    np.divide(numerator, denominator, out=factors, where=np.abs(denominator) > 1e-12 * magnitude)

    # Per unit of latest paid: positive and negative parts of the increments from each period on.
    up, down, growth = np.maximum(factors - 1, 0), np.maximum(1 - factors, 0), factors.copy()
    if not next_period:
        for j in range(steps - 2, -1, -1):
            f, rising = factors[j], factors[j] >= 0
            up[j] += np.abs(f) * np.where(rising, up[j + 1], down[j + 1])
            down[j] += np.abs(f) * np.where(rising, down[j + 1], up[j + 1])
            growth[j] *= growth[j + 1]
    up, down, growth, rising = up[last], down[last], growth[last], paid >= 0
    amount = np.abs(paid)
    return paid, paid * (growth - 1), amount * np.where(rising, up, down), amount * np.where(rising, down, up)


def with_noise(key: int, replicates: np.ndarray, origins: np.ndarray, positive: np.ndarray, negative: np.ndarray, phi: float) -> np.ndarray:
    """Over-dispersed Poisson draws around the positive means, less those around the negative ones."""
    keys = origin_keys(key, replicates, origins)
    draws = [odp(keyed(keys, np.array([tag])).view(np.int64).ravel(), m.ravel(), np.broadcast_to(phi, m.size)) for tag, m in ((1, positive), (2, negative))]
    return (draws[0] - draws[1]).reshape(positive.shape)
