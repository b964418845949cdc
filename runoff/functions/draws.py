"""Repeatable random draws for the bootstrap.

Spark's ``rand(seed)`` depends on how rows are partitioned, so a rerun after a lost
executor or with another partition count would change results.  Here every draw is a
pure function of a 64-bit key that Spark computes from the row's identity
(``xxhash64`` of seed, segment, replicate, origin, ...):

* resampling uses ``pmod(key, pool_size)`` directly in Spark;
* process noise needs gamma and Poisson variates, which Spark lacks, so
  :data:`odp_draw` is an Arrow-batched pandas UDF.  It turns each key into a private
  stream of uniforms (a SplitMix64 counter) and runs vectorised NumPy samplers:
  Marsaglia and Tsang (2000) for the gamma, inversion for small Poisson means and
  Hoermann's PTRS (1993) for large ones.

Over-dispersed Poisson noise with mean ``m`` and variance ``phi * m``:

* ``phi > 1``: negative binomial with size ``m / (phi - 1)`` and probability
  ``1 / phi``, drawn as Poisson of a gamma with that shape and scale ``phi - 1``;
* ``0 < phi <= 1``: ``phi * Poisson(m / phi)``;
* ``phi`` or ``m`` zero or NULL: no noise (the draw is ``m``).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship these samplers inside the UDF itself, so executors need NumPy and pandas but
# not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
# Counter of the uniforms that correct gamma variates of shapes below 1; attempts leave it out.
_BOOST = 48

# log(k!) for k = 0..9; Stirling's series is used from 10 on.
_LOG_FACTORIAL = np.array([0.0, 0.0, np.log(2.0), np.log(6.0), np.log(24.0), np.log(120.0),
                           np.log(720.0), np.log(5040.0), np.log(40320.0), np.log(362880.0)])


def uniforms(keys: np.ndarray, stream: int) -> np.ndarray:
    """Uniform variates in (0, 1), one per key, for counter ``stream``."""
    with np.errstate(over="ignore"):
        z = keys.astype(np.uint64) + np.uint64(stream + 1) * _GOLDEN
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) * (1.0 / 9007199254740992.0)


def _normals(keys: np.ndarray, stream: int) -> np.ndarray:
    u1, u2 = uniforms(keys, stream), uniforms(keys, stream + 1)
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def _log_factorial(k: np.ndarray) -> np.ndarray:
    k = np.asarray(k, dtype=np.float64)
    small = k < 10
    out = np.empty_like(k)
    out[small] = _LOG_FACTORIAL[k[small].astype(np.int64)]
    n = k[~small]
    out[~small] = (n + 0.5) * np.log(n + 1.0) - (n + 1.0) + 0.5 * np.log(2 * np.pi) + 1.0 / (12.0 * (n + 1.0)) \
        - 1.0 / (360.0 * (n + 1.0) ** 3)
    return out


def _gamma_streams(stream: int) -> Iterator[int]:
    """The first of the three counters of each attempt at a gamma variate."""
    return (stream + first for first in chain(range(0, _BOOST, 3), count(_BOOST + 1, 3)))


def gamma(keys: np.ndarray, shape: np.ndarray, stream: int = 0) -> np.ndarray:
    """Gamma variates with unit scale (Marsaglia and Tsang)."""
    shape = np.asarray(shape, dtype=np.float64)
    boost = shape < 1.0
    a = np.where(boost, shape + 1.0, shape)
    d = a - 1.0 / 3.0
    c = 1.0 / np.sqrt(9.0 * d)
    out = d.copy()
    left = np.flatnonzero(np.isfinite(d) & (d > 0))  # elsewhere no variate exists
    for first in _gamma_streams(stream):
        if not len(left):
            break
        own, dl = keys[left], d[left]
        z = _normals(own, first)
        u = uniforms(own, first + 2)
        v = (1.0 + c[left] * z) ** 3
        with np.errstate(invalid="ignore", divide="ignore"):
            ok = (v > 0) & (np.log(u) < 0.5 * z * z + dl - dl * v + dl * np.log(np.where(v > 0, v, 1.0)))
        out[left[ok]] = (dl * v)[ok]
        left = left[~ok]
    if boost.any():
        u = uniforms(keys, stream + _BOOST)
        with np.errstate(divide="ignore"):
            out = np.where(boost, out * u ** (1.0 / np.where(boost, shape, 1.0)), out)
    return out


def poisson(keys: np.ndarray, lam: np.ndarray, stream: int = 0) -> np.ndarray:
    """Poisson variates: inversion below a mean of 10, PTRS above."""
    lam = np.asarray(lam, dtype=np.float64)
    out = np.zeros(lam.shape, dtype=np.float64)
    small = lam < 10.0
    if small.any():
        ls, ks = lam[small], keys[small]
        u = uniforms(ks, stream)
        k = np.zeros(ls.shape)
        p = np.exp(-ls)
        cdf = p.copy()
        for i in range(1, 80):
            more = u > cdf
            if not more.any():
                break
            k[more] += 1
            p = p * ls / i
            cdf = cdf + p
        out[small] = k
    large = ~small
    if large.any():
        lam_large, keys_large = lam[large], keys[large]
        res = np.round(lam_large)
        left = np.flatnonzero(np.isfinite(lam_large))  # elsewhere no variate exists
        for t in count():
            if not len(left):
                break
            lb, kb = lam_large[left], keys_large[left]
            b = 0.931 + 2.53 * np.sqrt(lb)
            a = -0.059 + 0.02483 * b
            uu = uniforms(kb, stream + 1 + 2 * t) - 0.5
            vv = uniforms(kb, stream + 2 + 2 * t)
            us = 0.5 - np.abs(uu)
            k = np.floor((2.0 * a / us + b) * uu + lb + 0.43)
            ok = (us >= 0.07) & (vv <= 0.9277 - 3.6224 / (b - 2.0))
            # Only the draws that the quick test leaves open need the exact one.
            slow = np.flatnonzero(~ok & (k >= 0) & ~((us < 0.013) & (vv > us)))
            ls, bs, ks, ss = lb[slow], b[slow], k[slow], us[slow]
            inv_alpha = 1.1239 + 1.1328 / (bs - 3.4)
            with np.errstate(divide="ignore", invalid="ignore"):
                ok[slow] = np.log(vv[slow]) + np.log(inv_alpha) - np.log(a[slow] / (ss * ss) + bs) <= -ls + ks * np.log(ls) - _log_factorial(ks)
            res[left[ok]] = k[ok]
            left = left[~ok]
        out[large] = res
    return out


def odp(keys: np.ndarray, mean: np.ndarray, phi: np.ndarray) -> np.ndarray:
    """Over-dispersed Poisson draws with the given means (>= 0) and scale ``phi``."""
    mean = np.asarray(mean, dtype=np.float64)
    phi = np.asarray(phi, dtype=np.float64)
    keys = np.asarray(keys).astype(np.int64)
    out = mean.copy()
    with np.errstate(invalid="ignore"):
        live = np.isfinite(mean) & np.isfinite(phi) & (mean > 0)
        nb = live & (phi > 1.0)
        ps = live & (phi > 0.0) & (phi <= 1.0)
    if nb.any():
        scale = phi[nb] - 1.0
        g = gamma(keys[nb], mean[nb] / scale, stream=0) * scale
        out[nb] = poisson(keys[nb], g, stream=1000)
    if ps.any():
        out[ps] = phi[ps] * poisson(keys[ps], mean[ps] / phi[ps], stream=2000)
    return out


@F.pandas_udf(DoubleType())
def odp_draw(key: pd.Series, mean: pd.Series, phi: pd.Series) -> pd.Series:
    """Spark column function: one over-dispersed Poisson draw per row, keyed by ``key``."""
    return pd.Series(odp(key.to_numpy(), mean.to_numpy(dtype=np.float64, na_value=np.nan),
                         phi.to_numpy(dtype=np.float64, na_value=np.nan)))
