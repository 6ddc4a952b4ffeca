"""Arrow text columns as flat byte arrays, and hashes of their words.

A column of texts is one contiguous byte buffer with offsets, so counting,
hashing and windowing over a whole batch are array operations.  Words are the
maximal runs of bytes other than the six ASCII white-space characters.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once: temporary arrays take about 40 times as much.
CHUNK_BYTES = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20160101))
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES[_SPACE] = 0

# Hash codes of bytes; a byte of code 0 separates words.
EXACT = _BYTE_CODES
LOWER = EXACT.copy()  # A-Z as a-z
LOWER[65:91] = EXACT[97:123]
LETTERS = LOWER.copy()  # only letters and bytes beyond ASCII make words
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0

STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
POWERS = np.cumprod(np.full(2 * CHUNK_BYTES, STEP, dtype=np.uint64))
INVERSES = np.cumprod(np.full(2 * CHUNK_BYTES, pow(STEP, -1, 2**64), dtype=np.uint64))


# The C library's way to return freed memory; not every one has it.
_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: 0)


def returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; after the last, freed memory goes back to the system.

    Worker processes wait for their next task with what they have ever taken,
    which adds up over the steps of a long job.
    """
    try:
        yield from batches
    finally:
        pa.default_memory_pool().release_unused()
        _trim(0)


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its n + 1 offsets; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def spans(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows that hold at most ``limit`` bytes, or one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(end, rows)
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins and ends; no word crosses a row's end."""
    ink = np.append(codes[data] != 0, False)
    joined = ink[1:] & ink[:-1]  # position i and i + 1 belong to one word
    seams = offsets[1:-1] - 1
    joined[seams[(seams >= 0) & (seams < len(data))]] = False
    ends = np.flatnonzero(ink[:-1] & ~joined) + 1
    ink[1:-1] &= ~joined[:-1]
    return np.flatnonzero(ink[:-1]), ends


def gather(begins: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ranges ``begins[i] ... begins[i] + sizes[i]`` one after another, and their n + 1 offsets."""
    ends = np.append(0, np.cumsum(sizes))
    return np.repeat(begins - ends[:-1], sizes) + np.arange(ends[-1]), ends


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = EXACT) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each row's words begin among them (n + 1 values).

    ``codes`` says which bytes make words and which count as the same.
    """
    starts, _ = word_spans(data, offsets, codes)
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = starts[done]
        until = int(np.searchsorted(starts, first + CHUNK_BYTES))
        end = starts[until] if until < len(starts) else len(data)
        if end - first > len(POWERS):  # one huge word, or a long blank: hash its pieces
            until = done + 1
            total, scale = 0, 1
            end = starts[until] if until < len(starts) else len(data)
            for at in range(first, end, CHUNK_BYTES):
                piece = codes[data[at : min(end, at + CHUNK_BYTES)]]
                total += scale * int((piece * POWERS[: len(piece)]).sum(dtype=np.uint64))
                scale = scale * int(POWERS[CHUNK_BYTES - 1]) % 2**64
            out[done] = total * pow(STEP, -1, 2**64) % 2**64
        else:
            local = starts[done:until] - first
            sums = np.add.reduceat(codes[data[first:end]] * POWERS[: end - first], local)
            out[done:until] = sums * INVERSES[local]
        done = until
    return mix(out), np.searchsorted(starts, offsets)
