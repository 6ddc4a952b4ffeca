"""Array primitives for finding long repeated strings: anchors, string hashes and suffix sorting."""

from __future__ import annotations

import numpy as np

from carteira.llm import text as tx

_BYTES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0xD6E8FEB86659FD93

# Starts in one run; longer runs come from texts that repeat a few words over and over.
LONGEST_RUN = 1024


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position on; positions too near the end are left out.

    Hashes of strings twice as long come from two halves, so the cost grows with the logarithm of the length.
    """
    power, size, done = _BYTES[data], 1, 0
    out = None
    while True:
        if length & size:
            if out is None:
                out = power
            else:
                n = len(data) - done - size + 1
                out = out[:n] * np.uint64(pow(_FACTOR, size, 2**64)) + power[done : done + n]
            done += size
        if done == length:
            return tx.mix(out)
        n = len(power) - size
        power = power[:n] * np.uint64(pow(_FACTOR, size, 2**64)) + power[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def runs(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Start positions of ``length``-byte strings, in runs that equal strings can only share by key.

    The key of a start is the least hash of the ``anchor``-byte strings inside
    its ``length`` bytes, so starts of equal strings have equal keys.
    Neighbouring starts with one key form a run of at most ``LONGEST_RUN``.
    Returns, for each run, its row, first start in the row, number of starts,
    key, a digest of all bytes that its strings cover, and whether the key's
    string occurs more than once among them, so that starts of the run may
    equal each other.
    """
    parts = []
    for i, j in tx.spans(offsets, tx.CHUNK_BYTES):
        # A row of more than the chunk size is cut into slices of starts.
        for at in range(int(offsets[i]), max(int(offsets[j]), int(offsets[i]) + 1), tx.CHUNK_BYTES) if j == i + 1 else [int(offsets[i])]:
            stop = min(int(offsets[j]), at + tx.CHUNK_BYTES + length - 1) if j == i + 1 else int(offsets[j])
            piece = data[at:stop]
            if len(piece) < length:
                continue
            bounds = np.clip(offsets[i : j + 1] - at, 0, len(piece))
            hashes = string_hashes(piece, anchor)
            least = sliding_min(hashes, length - anchor + 1)
            count = len(least)
            room = np.zeros(count + 1, dtype=np.int64)
            begins, ends = bounds[:-1], bounds[1:] - length + 1
            fits = ends > begins
            np.add.at(room, begins[fits], 1)
            np.add.at(room, ends[fits], -1)
            inside = np.cumsum(room[:-1]) > 0
            breaks = np.append(True, (least[1:] != least[:-1]) | ~inside[:-1])
            breaks[begins[fits]] = True
            first = np.flatnonzero(breaks & inside)
            stops = np.append(np.flatnonzero(breaks | ~inside), count)
            sizes = stops[np.searchsorted(stops, first, side="right")] - first
            part = -(-sizes // LONGEST_RUN)
            step, ends = tx.gather(np.zeros(len(part), np.int64), part)
            rest = np.repeat(sizes, part) - step * LONGEST_RUN
            first, sizes = np.repeat(first, part) + step * LONGEST_RUN, np.minimum(rest, LONGEST_RUN)
            inner, ends = tx.gather(first, sizes + length - anchor)
            again = hashes[inner] == np.repeat(least[first], np.diff(ends))
            again = np.add.reduceat(again, ends[:-1], dtype=np.int64) > 1 if len(first) else np.zeros(0, bool)
            sums = np.append(np.uint64(0), np.cumsum(_BYTES[piece] * tx.POWERS[: len(piece)], dtype=np.uint64))
            digests = tx.mix((sums[first + sizes + length - 1] - sums[first]) * tx.INVERSES[first] + sizes.astype(np.uint64))
            rows = np.searchsorted(bounds, first, side="right") - 1
            parts.append((rows + i, first + at - offsets[i + rows], sizes, least[first], digests, again))
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    return tuple(np.concatenate(column) for column in zip(*parts))


def two_stage_sort(data: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` bytes or more.

    Only suffixes smaller than their successors are sorted directly.  Each
    other suffix is placed when a scan over the sorted buckets of first bytes
    meets its successor, a whole bucket at a time.
    """
    count = len(data)
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    after = change[np.searchsorted(change, np.arange(count))]  # where the run of equal bytes ends
    rising = np.append(data, 0)[after + 1] > data
    rising[after == count - 1] = False  # the end is smaller than anything
    raw, direct = data.tobytes(), np.flatnonzero(rising)
    keys = [raw[i : i + depth] for i in direct.tolist()]
    direct = direct[np.array(sorted(range(len(keys)), key=keys.__getitem__), dtype=np.int64)]
    bounds = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([count - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):  # runs of this byte, one more byte each time
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[data[wave] == byte]
        bucket.append(direct[bounds[byte] : bounds[byte + 1]])
        whole = np.concatenate(bucket)
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            first = data[before]
            by_byte = np.argsort(first, kind="stable")
            cuts = np.flatnonzero(np.diff(first[by_byte])) + 1
            for part in np.split(before[by_byte], cuts):
                waiting[data[part[0]]].append(part)
    return np.concatenate(order)


def common_prefixes(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Bytes that each suffix in ``order`` shares with the next one, up to ``limit``."""
    padded = np.append(data, np.zeros(limit + 8, np.uint8))
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    shared = np.full(max(len(order) - 1, 0), limit)
    left = np.arange(len(shared))
    for at in range(0, limit, 8):
        a, b = words[order[left] + at], words[order[left + 1] + at]
        differ = a != b
        if differ.any():
            gone = a[differ] ^ b[differ]
            low = gone & (~gone + np.uint64(1))  # its lowest set bit, in the first byte that differs
            shared[left[differ]] = np.minimum(at + np.log2(low.astype(np.float64)).astype(np.int64) // 8, limit)
            left = left[~differ]
        if not len(left):
            break
    return shared
