"""Distinct word shingles of texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32  # A-Z only
_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13, 0xFF])
_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 258, dtype=np.uint64) * 2 + 1
_BYTES, _STEP, _NEXT = _RANDOM[:256], _RANDOM[256], _RANDOM[257]
_BLOCK_CHARS = 2_000_000


_PLACES = np.zeros(0, np.uint64)


def place_weights(longest: int) -> np.ndarray:
    """A random odd number for each place in a word.  Powers of one number would give some long words, such as
    the Thue-Morse sequence and its inverse, the same hash."""
    global _PLACES
    if len(_PLACES) < longest:
        size = 1 << int(max(longest, 1024) - 1).bit_length()
        _PLACES = np.random.Generator(np.random.PCG64(29)).integers(0, 2**64, size, dtype=np.uint64) | np.uint64(1)
    return _PLACES


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _STEP
    x = (x ^ x >> np.uint64(29)) * _NEXT
    return x ^ x >> np.uint64(32)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z lower-cased and cut at ASCII white space, and each text's number of words."""
    data = _LOWER[np.frombuffer(b"\xff" + b"\xff".join(t.encode("utf-8", "replace") for t in texts), np.uint8)]
    space = _SPACE[data]
    first = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    text_of = np.searchsorted(np.flatnonzero(data == 0xFF), first) - 1
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    # Each byte's weight depends on its place after the last space, so spaces can be summed as zeros.
    mixed = np.where(space, np.uint64(0), _BYTES[data])
    length = np.diff(np.append(first, len(data)))
    place = np.arange(len(data) - first[0], dtype=np.int64) - np.repeat(first - first[0], length)
    sums = np.add.reduceat(mixed[first[0]:] * place_weights(int(length.max()))[place], first - first[0])
    return _mix(sums), np.bincount(text_of, minlength=len(texts))


def shingle_sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of ``words`` words of each text; a shorter text is one shingle as a whole,
    and a text without words has none."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= _BLOCK_CHARS:
            yield from _sets(block, words)
            block, size = [], 0
    if block:
        yield from _sets(block, words)


def _sets(texts: list[str], words: int) -> Iterator[np.ndarray]:
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = hashes[:max(0, len(hashes) - words + 1)].copy()
    for i in range(1, words):
        rolled = rolled * _NEXT + hashes[i:i + len(rolled)]
    rolled = _mix(rolled)
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= words:
            yield np.unique(rolled[end - count:end - words + 1])
        elif count:
            whole = np.uint64(count)
            for h in hashes[end - count:end]:
                whole = np.uint64(int(whole) * int(_NEXT) + int(h) & 0xFFFFFFFFFFFFFFFF)
            yield _mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)
