"""Words, shingles and windows of Arrow text columns as 64-bit hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything here works on whole Arrow
batches with numpy, so no Python code runs per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes looked at in one go; numpy needs about 40 bytes of memory for each.
SLICE_BYTES = 1 << 20
BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
WORD_BASE = np.uint64(0xD1B54A32D192ED03)

SPACE = np.zeros(256, bool)
SPACE[[0x20, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0 .. base ** (count - 1), modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


@lru_cache(maxsize=2)
def _byte_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BYTE_BASE), -1, 1 << 64))
    return powers(BYTE_BASE, count), powers(inverse, count)


def _hash_slice(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    size = max(SLICE_BYTES, 1 << int(len(data)).bit_length())
    up, down = _byte_powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of a text column.

    hashes holds one value per word, starts and ends its byte range in data,
    and first the number of the first word of each row (one entry more than
    rows). A null text has no words. gaps marks the bytes between words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, gaps: np.ndarray = SPACE):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        data = np.frombuffer(raw, np.uint8)[low:high] if raw is not None and high > low else np.zeros(0, np.uint8)
        bounds = offsets - low if len(texts) else np.zeros(1, np.int64)
        self.data = LOWER[data] if lower else data
        inside = ~gaps[data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        edges = bounds[(bounds > 0) & (bounds < len(data))]
        begins[edges] = inside[edges]
        finishes[edges - 1] = inside[edges - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hashed(self.data)

    def hashed(self, data: np.ndarray) -> np.ndarray:
        """One value per word, from other bytes in the places of this text's own."""
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(self.starts):
            left = int(self.starts[at])
            upto = max(at + 1, int(np.searchsorted(self.ends, left + SLICE_BYTES, "right")))
            right = int(self.ends[upto - 1])
            out[at:upto] = _hash_slice(data[left:right], self.starts[at:upto] - left, self.ends[at:upto] - left)
            at = upto
        return out


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of length consecutive hashes, in order."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(length) if length <= 8 else ():
        out = out * WORD_BASE + hashes[k : k + count]
    if length > 8:
        inverse = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers(WORD_BASE, len(hashes)), out=total[1:])
        out = (total[length:] - total[:-length]) * powers(inverse, count)
    return mix(out)


def release_memory() -> None:
    """Give freed memory back to the machine; else a worker keeps the most it ever needed, also while it waits."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES // 2) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about size text bytes, one row at least."""
    total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = int(total[at - 1]) if at else 0
        upto = max(at + 1, int(np.searchsorted(total, done + size, "right")))
        yield batch.slice(at, upto - at)
        at = upto
    release_memory()
