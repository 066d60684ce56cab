"""Word and shingle hashes of a text, computed over its UTF-8 bytes with numpy.

Words are the runs of bytes between white space (``[\\x20\\x09-\\x0D]``), with A-Z lower-cased. These bytes never
occur inside a multi-byte character, so working on bytes gives the same words as working on characters.
"""

from __future__ import annotations

import numpy as np

#: Bytes handled at once, so that a very long text needs no more memory than a short one.
BLOCK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(longest: int) -> np.ndarray:
    global _powers
    if len(_powers) < longest:
        steps = np.full(max(longest, 64), _MULTIPLIER, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def _hash_block(data: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    word = ~space
    starts = np.flatnonzero(word[1:] & space[:-1]) + 1
    if len(word) and word[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    ends = np.flatnonzero(space[1:] & word[:-1]) + 1
    if word[-1]:
        ends = np.append(ends, len(data))
    lengths = ends - starts
    letters = _LOWER[data[word]].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(letters)) - np.repeat(firsts, lengths)
    sums = np.add.reduceat(letters * _power_table(int(lengths.max()))[places], firsts)
    return mix(sums + lengths.astype(np.uint64))


def hash_words(data: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text given as an array of bytes."""
    if len(data) <= BLOCK_BYTES:
        return _hash_block(data)
    parts, start = [], 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data):
            # Cut at white space; a word longer than a block stays whole.
            spaces = np.flatnonzero(_SPACE[data[start:end]])
            if len(spaces):
                end = start + int(spaces[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, len(data))
        parts.append(_hash_block(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words; with fewer words, of the whole text as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = mix(runs * np.uint64(_MULTIPLIER) + words[i : len(words) - size + 1 + i])
    return np.unique(runs)
