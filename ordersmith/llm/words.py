"""Vectorised 64-bit hashes of words, word shingles and word sets.

Texts arrive as Arrow string arrays. Words are the maximal runs of bytes other
than a space or \\t..\\r, with A-Z lower-cased, so UTF-8 never has to be
decoded. All arithmetic is modulo 2**64; two different words, shingles or sets
share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # text hashed at once; keeps the temporaries in the cache

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
_GAP = np.zeros(256, bool)
_GAP[[32, *range(9, 14)]] = True
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1); kept for texts of ordinary length."""
    kept = _powers.get(str(base))
    if kept is None or len(kept) < n:
        kept = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = np.cumprod(kept)
        if n <= 4 * SLICE_BYTES:
            _powers[str(base)] = kept
    return kept[:n]


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` bytes of text; a longer text comes alone."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
        yield start, stop
        start = stop


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One array of 32-bit offsets with nulls as empty texts."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.string()).fill_null("")


def word_hashes(texts: pa.Array, breaks: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    """Hashes of all words in order and, for text i, its words' range [first[i], first[i+1]).

    With ``breaks``, a byte that separates lines, the third value is the line of
    each word in its text, from 0.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    low, high = int(ends[0]), int(ends[-1])
    if low == high:
        none = np.zeros(0, np.uint64)
        return none, np.zeros(len(texts) + 1, np.int64), None if breaks is None else none.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[low:high]
    ends = ends - low
    solid = ~_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = solid[:-1]
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = solid[1:]
    stops = np.flatnonzero(solid & (~after | edge[1:])) + 1
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * _power(_UNBASE, len(data))[starts])
    first = np.searchsorted(starts, ends)
    if breaks is None:
        return hashes, first, None
    at = np.flatnonzero(data == breaks)
    return hashes, first, np.searchsorted(at, starts) - np.repeat(np.searchsorted(at, ends[:-1]), np.diff(first))


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of each text, with their ranges.

    A text of fewer words gives one shingle of all its words; a text without
    words gives none.
    """
    counts = np.diff(first)
    shifts = np.repeat(np.arange(len(counts)) * (width - 1), counts)
    padded = np.zeros(len(words) + (width - 1) * (len(counts) + 1), np.uint64)
    padded[np.arange(len(words)) + shifts] = words
    total = len(padded) - width + 1
    sums = padded[:total] * _PLACE[0]
    for k in range(1, width):
        sums += padded[k : total + k] * _PLACE[k]
    made = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    at = np.concatenate([[0], np.cumsum(made)])
    begins = first[:-1] + np.arange(len(counts)) * (width - 1)
    index = np.arange(at[-1]) + np.repeat(begins - at[:-1], made)
    return mix(sums[index]), at


def distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each range, with the new ranges."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][np.diff(first) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]


def set_keys(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each range of distinct hashes: equal sets have equal keys, an empty one 0."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ _PLACE[9]))])
    return np.where(np.diff(first) > 0, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)), 0)
