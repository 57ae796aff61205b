"""Vectorised views of text columns inside tasks.

Python tasks see documents as Arrow batches. These helpers look at the UTF-8
bytes of a whole batch at once: they find words, hash them and hash windows of
consecutive values, so that no per-word Python runs on the hot path."""

from __future__ import annotations

import contextlib
import ctypes
import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time, so that memory does not depend on batch size.
SLICE_BYTES = 4 << 20
CHUNK = 1 << 16

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = 0xD6E8FEB86659FD93  # odd multiplier of hashes of a few values, modulo 2**64
# Spans of bytes are hashed as polynomials modulo two primes, each with its own base.
_MODULI = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 1_812_433_253))


def _powers(base: int, prime: int) -> np.ndarray:
    """The first CHUNK powers of ``base``."""
    steps = np.ones(1, np.uint64)
    while len(steps) < CHUNK:
        steps = np.concatenate([steps, steps * np.uint64(pow(base, len(steps), prime)) % np.uint64(prime)])
    return steps


_TABLES = [(prime, base, _powers(base, prime), _powers(pow(base, -1, prime), prime)) for prime, base in _MODULI]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_HASHES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array and the bounds of its values
    (``len + 1`` offsets into the bytes). A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    column = column.fill_null(b"" if "binary" in str(column.type) else "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of text, or
    one document. No document is cut."""
    for batch in batches:
        _, bounds = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def hand_back_memory() -> None:
    """Return freed memory to the system. Python workers outlive their tasks, and
    several of them share an executor with the JVM."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only the GNU library needs to be asked
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of bytes other than ``[\\x20\\x09-\\x0D]``, and
    the index of each document's first word. Words never cross documents."""
    inside = ~SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    ends = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of about 62 bits of each span of bytes; equal spans have equal hashes.
    Spans are ordered and do not overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        s, e = starts[i:j] - base, ends[i:j] - base
        for prime, step, powers, inverses in _TABLES:
            p, total = np.uint64(prime), np.zeros(j - i, np.uint64)
            for k in range(0, int(e[-1]), CHUNK):  # more than one piece only for a span longer than that
                part = data[base + k:base + min(k + CHUNK, int(e[-1]))] + np.uint64(1)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * powers[:len(part)])])
                found = (sums[np.minimum(e - k, len(part))] - sums[np.maximum(s - k, 0)]) % p
                total = (total + found * np.uint64(pow(step, k, prime))) % p
            out[i:j] = (out[i:j] << np.uint64(32)) | (total * inverses[s] % p)
        i = j
    return mix(out)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values (``len - width + 1`` of
    them), built by doubling."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    done, result = 0, None
    power, size = values, 1
    while True:
        if width & size:
            if result is None:
                done, result = size, power
            else:
                n = len(values) - (done + size) + 1
                result = result[:n] * np.uint64(pow(_STEP, size, 1 << 64)) + power[done:done + n]
                done += size
        if done == width:
            return mix(result)
        n = len(power) - size
        power = power[:n] * np.uint64(pow(_STEP, size, 1 << 64)) + power[size:size + n]
        size *= 2


def gather(lengths: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Indices that lay out the variable-length items ``chosen`` end to end,
    where item ``i`` takes ``lengths[i]`` places from ``offsets[i]``."""
    sizes = lengths[chosen]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(offsets[chosen] - (ends - sizes), sizes) + np.arange(total)
