"""Vectorised text handling inside tasks: Arrow string columns as byte arrays, words as
spans of bytes, and 64-bit hashes of words and of runs of words.

Hashes are polynomial over random byte codes modulo 2^64 and then mixed, so equal texts
have equal hashes on every machine and different texts collide with a chance of 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
HASHED_BYTES = 1 << 18  # bytes that word_hashes sums up at once

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = np.ones((2, 1), np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        _powers = np.ones((2, max(n * 5 // 4, 4096)), np.uint64)
        for row, base in zip(_powers, (_BASE, _INVERSE)):
            row[1:] = base
            np.cumprod(row, out=row)
    return _powers[0, :n], _powers[1, :n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all its bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xCA5A826395121157)
    h ^= h >> np.uint64(32)
    return h


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as one byte array and the offsets of its n + 1 bounds.
    NULL is empty."""
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches of about ``limit`` bytes of text, with the text's bytes and
    bounds. A longer text has a slice to itself."""
    for batch in batches:
        data, bounds = column_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield (batch.slice(at, end - at), data[bounds[at]:bounds[end]],
                   bounds[at:end + 1] - bounds[at])
            at = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (n + 1
    values). Words do not cross texts."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~BLANK[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span, from running sums over all bytes, so spans may lie in any way."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, inverse = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hashes that :func:`span_hashes` gives, for spans that follow one another. They are worked out
    a stretch at a time, so that the running sums take little memory however long ``data`` is."""
    out, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        first = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, first + HASHED_BYTES, "right")))
        out[at:end] = span_hashes(data[first:ends[end - 1]], starts[at:end] - first, ends[at:end] - first)
        at = end
    return out


def shingle_hashes(words: np.ndarray, before: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and the n + 1 bounds of the texts'
    runs. ``words`` holds word hashes and ``before`` the texts' bounds in it."""
    count = np.maximum(np.diff(before) - n + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(count)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    run = words[:len(words) - n + 1].copy()
    for i in range(1, n):
        run *= _BASE
        run += words[i:len(words) - n + 1 + i]
    keep = np.zeros(len(run) + 1, np.int64)
    np.add.at(keep, before[:-1][count > 0], 1)
    np.add.at(keep, (before[:-1] + count)[count > 0], -1)
    return mix(run[np.cumsum(keep[:-1]) > 0]), bounds


def byte_codes(data: np.ndarray) -> np.ndarray:
    """The random 64-bit code of each byte."""
    return _CODES[data]
