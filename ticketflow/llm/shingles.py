"""Sets of word shingles, as sorted 63-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; long texts are read in overlapping parts of this size.
PART = 1 << 20

_STEP = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


@lru_cache(4)
def _known_powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]), dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _known_powers(base, max(2 * PART, 1 << n.bit_length()))[:n]


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word of the texts, joined by one space and with one before the first."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).lower(), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash is a difference of running sums, moved to position 0.
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(data.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, len(data)))])
    back = _powers(pow(_STEP, -1, 1 << 64), len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)), starts


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """The hashes of all runs of n words."""
    step = _powers(_STEP, n)
    runs = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n):
        runs += words[i : i + len(runs)] * step[i]
    return mixed(runs) >> np.uint64(1)


def _short(words: np.ndarray) -> np.ndarray:
    """A text of fewer words is one shingle, apart from any of full length; a text without words has none."""
    whole = (words * _powers(_STEP, len(words))).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(words))
    return (mixed(whole) >> np.uint64(1))[: len(words)]


def _slice_sets(texts: list[bytes], n: int) -> Iterator[np.ndarray]:
    words, starts = _word_hashes(texts)
    runs = _runs(words, n)
    bounds = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(runs[a : b - n + 1]) if b - a >= n else _short(words[a:b])


def _long_set(text: memoryview, n: int, part: int) -> np.ndarray:
    """The set of one long text. Every part starts with the last n - 1 words of the one before."""
    found, at, size = [], 0, part
    while True:
        words, starts = _word_hashes([bytes(text[at : at + size])])
        if at + size >= len(text):
            found.append(np.unique(_runs(words, n)) if at or len(words) >= n else _short(words))
            return np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        words = words[:-1]  # the last one may go on
        if len(words) < n:
            size *= 2
            continue
        found.append(np.unique(_runs(words, n)))
        if len(found) > 16:
            found = [np.unique(np.concatenate(found))]
        at, size = at + int(starts[len(words) - n + 1]) - 1, part


def shingle_sets(texts: Iterable[pa.StringScalar], n: int, part: int = PART) -> Iterator[np.ndarray]:
    """The sorted set of hashes of the distinct runs of n words of every text.

    Words are runs without ASCII white space, with A to Z lower-cased. A text of
    fewer than n words is one shingle; null and texts without words have none.
    """
    waiting, size = [], 0
    for text in texts:
        data = memoryview(text.as_buffer() if text.is_valid else b"")
        if size + len(data) > part:
            yield from _slice_sets(waiting, n)
            waiting, size = [], 0
        if len(data) > part:
            yield _long_set(data, n, part)
        else:
            waiting.append(bytes(data))
            size += len(data)
    yield from _slice_sets(waiting, n)


def set_column(sets: list[np.ndarray]) -> pa.ListArray:
    """Sets as a column of array<long>."""
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *sets]).astype(np.int64))
