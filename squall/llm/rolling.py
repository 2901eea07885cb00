"""Vectorised hashes of substrings and words over many texts at once.

Texts are joined into one byte array, so a whole batch is hashed by a few
numpy passes.  ``pieces`` cuts a stream of record batches into slices of a
few megabytes first, which bounds a task's memory whatever the batch size; a
single text longer than the slice is one slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Zero-copy slices of the batches whose ``column`` holds about ``limit`` bytes each."""
    for batch in batches:
        ends = np.cumsum(byte_lengths(batch.column(column)))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def byte_lengths(column: pa.Array) -> np.ndarray:
    lengths = pa.compute.binary_length(column)
    return pa.compute.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64)


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and the offset of each (one more than there are texts); null reads as empty."""
    offsets = np.concatenate([[0], np.cumsum(byte_lengths(texts))])
    filled = pa.compute.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    data = b"".join(v.as_buffer() for v in filled) if len(filled) < 2 else None
    if data is None:
        filled = filled.cast(pa.large_binary())
        raw = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset : filled.offset + len(filled) + 1]
        buffer = filled.buffers()[2]
        data = b"" if buffer is None else memoryview(buffer)[int(raw[0]) : int(raw[-1])]
    return np.frombuffer(data, np.uint8), offsets


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64))


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length``-byte string, by its start.

    Built by doubling: the hash of 2n bytes combines two hashes of n bytes.
    """
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, span, out, done = _byte_codes()[data], 1, None, 0
    while True:
        if length & span:
            out = part if out is None else out[: len(part) - done] * np.uint64(_BASE) + part[done:]
            done += span
        if done == length:
            return mixed(out[:n])
        step = np.uint64(pow(_BASE, span, 1 << 64) | 1)
        part = part[:-span] * step + (part[span:] ^ np.uint64(span))
        span *= 2


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes, and the first word of each text (one more than there are texts).

    ``is_word`` says of each of the 256 byte values whether words hold it.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = is_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(data)]
    starts[cuts] = inside[cuts]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside[:-1] & (~inside[1:] | starts[1:])
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from differences of running sums."""
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * up[: len(data)], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of every ``k`` consecutive words, by the first; texts are not told apart here."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = words[:n].copy()
    for i in range(1, k):
        out *= np.uint64(_BASE)
        out += words[i : i + n]
    return mixed(out)
