"""Numpy hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

BLOCK_BYTES = 1 << 22
# Hashing a part of a text takes several numbers for each of its bytes, so parts are small; they also fit a core's cache.
PART_BYTES = 1 << 18
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(5).integers(1, 2 ** 64, 256, np.uint64)
_STEP, _JOIN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _block_words(data: np.ndarray, heads: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    inside = np.flatnonzero(~_WHITE[data])
    if not len(inside):
        return inside, _no_words(heads)
    first = np.flatnonzero(np.diff(inside, prepend=-2) != 1)
    lengths = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP))
    values = _BYTE[data[inside]] * powers[place]
    hashes = mixed(np.add.reduceat(values, first))
    if heads:
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))
        ends = [np.where(lengths >= n, first + n, first) for n in heads]
        hashes = np.column_stack((hashes, *[mixed(sums[end] - sums[first]) for end in ends]))
    return inside[first], hashes


def _no_words(heads: Sequence[int]) -> np.ndarray:
    return np.zeros((0, 1 + len(heads)) if heads else 0, np.uint64)


def word_hashes(text: bytes, heads: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Byte offset and hash of each word; the text is hashed in parts that end at white space, so memory stays small.

    With ``heads``, the hashes have a further column for each number of first bytes; it is 0 for shorter words.
    """
    found, begin, white = [], 0, re.compile(rb"[\x20\x09-\x0D]")
    while begin < len(text):
        gap = white.search(text, begin + PART_BYTES)
        end = gap.start() if gap else len(text)
        starts, hashes = _block_words(np.frombuffer(text, np.uint8, end - begin, begin), heads)
        found.append((starts + begin, hashes))
        begin = end
    if not found:
        return np.zeros(0, np.int64), _no_words(heads)
    return tuple(map(np.concatenate, zip(*found)))


def text_blocks(texts: Iterable[str | None], heads: Sequence[int] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks of a few MB: number of texts, then each word's text number (from 0) and hash."""
    waiting, size = [], 0

    def block() -> tuple[int, np.ndarray, np.ndarray]:
        begins = np.cumsum([0] + [len(x) + 1 for x in waiting])
        starts, hashes = word_hashes(b"\n".join(waiting), heads)
        return len(waiting), np.searchsorted(begins, starts, "right") - 1, hashes

    for text in texts:
        waiting.append(text.encode() if isinstance(text, str) else b"")
        size += len(waiting[-1])
        if size >= BLOCK_BYTES:
            yield block()
            waiting, size = [], 0
    if waiting:
        yield block()


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the run of ``length`` words that starts at each word, put together from runs of 1, 2, 4 ... words."""
    if len(words) < length:
        return words[:0]
    result, taken, part, size = None, 0, words, 1
    while True:
        if length & size:
            tail = part[taken:taken + len(words) - length + 1]
            result = tail if result is None else mixed(result[:len(tail)] * _JOIN + tail)
            taken += size
        size *= 2
        if size > length:
            return result
        part = mixed(part[:-(size // 2)] * _STEP + part[size // 2:])


def lowest(values: np.ndarray, length: int) -> np.ndarray:
    """The smallest of each ``length`` consecutive values."""
    size = 1
    while size * 2 <= length:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:len(values) - (length - size)], values[length - size:]) if length > size else values
