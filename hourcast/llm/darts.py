"""Weighted MinHash signatures by throwing darts.

Every element owns a fixed random pattern of darts on the plane weight x rank,
on average one dart per unit of area.  A dart also names one of the k
coordinates of the signature.  A set with weights keeps the darts that land below the
weight of their element, and each coordinate takes the dart of lowest rank.
Two sets agree in a coordinate with the probability of their weighted Jaccard
similarity.  Only darts below a rank limit are looked at, about k * (ln k + 4)
for a set of any size; sets that leave a coordinate empty are thrown again
with twice the limit.
"""

from __future__ import annotations

import numpy as np

from hourcast.llm.wordhash import mix

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: 2^64 times the probability of at most 0, 1, 2, ... darts in a cell of area 1.
_AT_MOST = (np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)])) * 2.0**64 * (1 - 2**-52)).astype(np.uint64)


def signatures(elements: np.ndarray, weights: np.ndarray, ends: np.ndarray, k: int) -> np.ndarray:
    """One row of k 64-bit values per set; set i owns ``elements[ends[i-1]:ends[i]]``, each element once.

    Weights are positive.  An empty set gets the highest value everywhere.
    """
    sets = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    out = np.full((len(ends), k), _EMPTY, np.uint64)
    total = np.bincount(sets, weights, len(ends))
    limit = k * (np.log(k) + 4) / np.maximum(total, 1e-300)
    open_ = total > 0
    while open_.any():
        out[open_] = _EMPTY
        use = open_[sets]
        _throw(elements[use], weights[use], sets[use], limit, out, k)
        open_ &= (out == _EMPTY).any(axis=1)
        limit = limit * 2
    return out


def _expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts[i]`` copies of i: i, and the number of the copy from 0."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _throw(elements, weights, sets, limit, out, k) -> None:
    """Lower ``out`` to the darts of these elements that land within weight and rank limit.

    The plane is cut into cells of area 1: weights (0, 1], (1, 2], (2, 4], ...
    and, for a band of width w, ranks in slabs of height 1 / w.
    """
    bands = 1 + np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64)
    e, band = _expand(bands)
    low = np.where(band > 0, 2.0 ** (band - 1), 0)
    width = np.where(band > 0, low, 1)
    c, slab = _expand(np.ceil(limit[sets[e]] * width).astype(np.int64))
    cell = mix(elements[e[c]] + mix((band[c] << 48 | slab).astype(np.uint64)))
    d, copy = _expand(np.searchsorted(_AT_MOST, cell, "right"))
    dart = mix(cell[d] + (copy + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    at, owner = c[d], e[c[d]]
    weight = low[at] + width[at] * ((dart & np.uint64(0xFFFFF)) + 0.5) / 2**20
    rank = (slab[d] + (dart >> np.uint64(32)) / 2.0**32) / width[at]
    hit = (weight <= weights[owner]) & (rank < limit[sets[owner]])
    place = mix(dart[hit])
    value = rank[hit].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | place >> np.uint64(32)
    np.minimum.at(out.reshape(-1), sets[owner[hit]] * k + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % k, value)
