"""Word positions and 64-bit rolling hashes of whole text columns, computed with numpy on Arrow buffers.

A word is a run of bytes other than space and the control characters 9 to 13; these bytes never occur
inside a longer UTF-8 character, so texts need no decoding. All functions take a batch of texts and
work on slices of bounded size, so that a batch of long texts does not multiply in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 256 << 10  # text bytes looked at together; one longer text makes a slice of its own

_RNG = np.random.default_rng(20240229)
_BYTE_VALUES = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWERED]
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """The first `count` powers of `base`, modulo 2**64; those of a usual slice are kept."""
    kept = _powers_of.get(int(base))
    if kept is None or len(kept) < count:
        kept = np.full(max(count, SLICE_BYTES + 1), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if count <= 16 * SLICE_BYTES:
            _powers_of[int(base)] = kept
    return kept[:count]


@dataclass
class Words:
    """The words of consecutive texts: `hashes`, byte ranges in `data`, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # words of text i are bounds[i]:bounds[i + 1]


def split_words(texts: pa.Array, lower: bool, size: int = SLICE_BYTES) -> Iterator[tuple[int, Words]]:
    """Yield (index of the first text, its slice's words) over the whole column; null texts have no words."""
    if not pa.types.is_large_binary(texts.type):
        texts = texts.cast(pa.binary()).cast(pa.large_binary())
    texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, _slice_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lower)
        first = last


def _slice_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_GAP[data]
    change = inside[1:] != inside[:-1]
    cut = np.zeros(len(data) + 1, bool)  # neighbouring texts touch in the buffer
    cut[offsets] = True
    both = cut & inside[1:] & inside[:-1]
    starts = np.flatnonzero((change & inside[1:]) | both)
    ends = np.flatnonzero((change & inside[:-1]) | both)
    values = (_LOWERED_VALUES if lower else _BYTE_VALUES)[data]
    values *= _powers(_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data) + 1)[starts]
    return Words(data, starts, ends, mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of `size` neighbouring words, by position of its first word."""
    count = max(0, len(hashes) - size + 1)
    powers = _powers(_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    return mix((sums[size:size + count] - sums[:count]) * _powers(_BASE_INVERSE, max(count, 1))[:count])
