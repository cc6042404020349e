"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays."""

from __future__ import annotations

import functools

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    base = 0x5851F42D4C957F2D
    steps = np.empty((2, size), np.uint64)
    steps[0], steps[1] = base, pow(base, -1, 1 << 64)
    steps[:, 0] = 1
    up, down = np.cumprod(steps, axis=1, dtype=np.uint64)
    return up, down


def _running_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of byte codes times rising powers, and the inverse powers that undo a start."""
    up, down = _powers(1 << max(10, len(values).bit_length()))
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes[values] * up[: len(values)], dtype=np.uint64)])
    return sums, down


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` bytes; none if there are fewer bytes."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums, down = _running_sums(values)
    return mix((sums[length:] - sums[:-length]) * down[: len(values) - length + 1])


def word_hashes(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and ``len + 1`` word offsets per text.

    Words are runs of anything but ASCII white space.  A word's hash is a polynomial in its bytes,
    taken as the difference of two running sums.
    """
    size = len(values)
    space = (values == 32) | ((values >= 9) & (values <= 13))
    inner = ~space
    starts = inner.copy()
    starts[1:] &= space[:-1]
    ends = inner.copy()
    ends[:-1] &= space[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    starts[edges] = inner[edges]
    ends[edges - 1] = inner[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    sums, down = _running_sums(values)
    hashes = mix((sums[last + 1] - sums[first]) * down[first])
    return hashes, np.searchsorted(first, offsets)


def shingle_hashes(values: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` words, and the text each belongs to.

    A text of fewer words has one shingle, all its words; a text without words has none.
    """
    hashes, bounds = word_hashes(values, offsets)
    counts = np.diff(bounds)
    whole = np.maximum(counts - words + 1, np.minimum(counts, 1))
    text = np.repeat(np.arange(len(counts)), whole)
    begin = np.concatenate([[0], np.cumsum(whole)[:-1]])
    at = np.arange(len(text)) - begin[text] + bounds[:-1][text]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    end = bounds[1:][text]
    total = np.zeros(len(text), np.uint64)
    for k in range(words):
        total = mix(total + np.where(at + k < end, padded[at + k], np.uint64(0)) + _ODD)
    return total, text


def text_order(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The order of hashes by text, then by hash."""
    order = np.argsort(hashes)
    # Text numbers of 16 bits are sorted in linear time.
    small = np.uint16 if text.max(initial=0) < 1 << 16 else np.int64
    return order[np.argsort(text[order].astype(small), kind="stable")]


def counted_shingles(values: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles per text with their number of occurrences: hashes, texts, counts."""
    hashes, text = shingle_hashes(values, offsets, words)
    order = text_order(hashes, text)
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return hashes[at], text[at], np.diff(np.append(at, len(hashes)))
