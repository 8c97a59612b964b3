"""Hashes of the words of many texts at once, as NumPy arrays over Arrow's text buffer.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  Hashes are
64 bits wide and depend on the word's bytes alone, so they agree between
tasks, machines and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all bits of the result are usable."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Word hashes of all texts in order; text i owns ``hashes[ends[i-1]:ends[i]]``."""

    hashes: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the n + 1 offsets of the texts; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def portions(batch: pa.RecordBatch, text: str, rows: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in parts of at most ``rows`` rows and ``size`` bytes of text, or one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        fits = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
        last = min(max(fits, first + 1), first + rows)
        yield batch.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, lower: bool = False, block: int = 1 << 21) -> Words:
    """Hash every word of every text; ``lower`` folds A-Z.  Memory beyond the hashes is bounded by ``block`` bytes or one word."""
    raw, at = text_bytes(texts)
    hashes, counts, first = [], [], 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + block, "right")) - 1)
        if at[last] - at[first] <= block:
            h, n = _hash_block(raw[at[first]:at[last]], at[first:last + 1] - at[first], lower)
        else:
            h, n = _hash_long(raw[at[first]:at[last]], lower, block)
        hashes.append(h)
        counts.append(n)
        first = last
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return Words(np.concatenate(hashes), np.cumsum(np.concatenate(counts)))


def _hash_long(raw: np.ndarray, lower: bool, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one long text, in parts that end at white space."""
    found, begin = [], 0
    while begin < len(raw):
        end = begin + block
        while end < len(raw) and not _SPACE[raw[end:end + block]].any():
            end += block
        end = min(end, len(raw))
        end += int(np.argmax(_SPACE[raw[end:end + block]])) if end < len(raw) else 0
        found.append(_hash_block(raw[begin:end], np.array([0, end - begin]), lower)[0])
        begin = end
    hashes = np.concatenate(found)
    return hashes, np.array([len(hashes)])


def _hash_block(raw: np.ndarray, at: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one block and the number of words of each text.

    The hash of a word is the difference of two prefix sums of
    value(byte) * base^position, brought back to position 0.
    """
    n = len(raw)
    inside = ~_SPACE[raw]
    opens, closes = inside.copy(), np.zeros(n + 1, bool)
    opens[1:] &= ~inside[:-1]
    closes[1:n] = inside[:-1] & ~inside[1:]
    closes[n:] = inside[n - 1:] if n else False
    edge = at[1:-1]
    edge = edge[(edge > 0) & (edge < n)]
    opens[edge] = inside[edge]
    closes[edge] |= inside[edge - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    powers = np.full(n + 1, _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_VALUES[_LOWER] if lower else _VALUES)[raw] * powers[:-1], out=sums[1:])
    back = np.full(n + 1, _BASE_INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[end] - sums[start]) * back[start] + (end - start).astype(np.uint64)), np.diff(np.searchsorted(start, at))


def hash_shingles(words: Words, size: int) -> Words:
    """Hashes of the runs of ``size`` words of each text; a shorter text with words has one run, all its words."""
    begins = np.concatenate([[0], words.ends[:-1]]).astype(np.int64) if len(words.ends) else words.ends
    n = words.ends - begins
    total = len(words.hashes)
    acc = np.zeros(total, np.uint64)
    for k in range(size):
        acc[:total - k] = (acc[:total - k] + words.hashes[k:]) * (_STEP + np.uint64(2 * k))
    runs = np.where(n >= size, n - size + 1, np.minimum(n, 0))
    keep = np.zeros(total + 1, np.int64)
    np.add.at(keep, begins, np.where(runs > 0, 1, 0))
    np.add.at(keep, begins + np.maximum(runs, 0), np.where(runs > 0, -1, 0))
    out = mix(acc[np.cumsum(keep[:-1]) > 0])
    ends = np.cumsum(runs)
    short = np.flatnonzero((n > 0) & (n < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            more = n[short] > k
            whole[more] = (whole[more] ^ words.hashes[begins[short[more]] + k]) * _STEP + np.uint64(1)
        out = np.insert(out, ends[short], mix(whole))
        runs[short] = 1
        ends = np.cumsum(runs)
    return Words(out, ends)


def to_planes(numbers: np.ndarray) -> bytes:
    """Integers as bytes with all first bytes together, then all second bytes and so on; small or sorted numbers then compress well."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)
