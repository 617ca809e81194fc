"""Words of whole texts as numbers, a slice of an Arrow column at a time.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Every word gets a 64-bit hash of its bytes that is the same in every process,
computed for a whole slice at once: a random number for each byte value,
weighted by powers of an odd constant, summed between the word's ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19  # of text handled at once; a longer text is a slice of its own

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_CODE = np.random.default_rng(20_011).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all of its bits."""
    x = (x ^ (x >> np.uint64(33))) * _MIX
    return x ^ (x >> np.uint64(29))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, row after the last, the bytes, row offsets into them).
    A null text is an empty one.  No text is cut.
    """
    if not len(texts):
        return
    texts = texts.fill_null("") if texts.null_count else texts
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield row, last, raw[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


@dataclass
class Words:
    """The words of a slice; row i holds words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    rows: np.ndarray


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hash every word of a slice given by ``text_slices``."""
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    solid = ~_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True  # a text starts anew, whatever ends the one before it
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | fresh[1:-1]
    ends = solid
    ends[:-1] &= ~solid[1:] | fresh[1:-1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    codes = _BYTE_CODE[_LOWER[data]]
    codes *= power[: len(data)]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes, out=total[1:])
    hashes = mix((total[last + 1] - total[first]) * inverse[first])
    return Words(hashes, np.searchsorted(first, offsets))


_PLACE = np.random.default_rng(20_012).integers(1, 2**63, 64, np.uint64) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """Each row's distinct shingles of ``size`` words as sorted 64-bit hashes.

    A row with fewer words has one shingle, its whole sequence; a row without
    words has none.
    """
    hashes = words.hashes
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size if len(runs) else 0):
        runs += hashes[i : i + len(runs)] * _PLACE[i]
    runs = mix(runs)
    for begin, end in zip(words.rows[:-1].tolist(), words.rows[1:].tolist()):
        if end - begin >= size:
            yield np.unique(runs[begin : end - size + 1])
        elif end > begin:
            short = hashes[begin:end]
            yield mix(np.sum(short * _PLACE[: len(short)], keepdims=True, dtype=np.uint64) + np.uint64(len(short)))
        else:
            yield np.zeros(0, np.uint64)
