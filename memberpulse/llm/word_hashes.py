"""Hashes of words and word sequences for whole Arrow columns at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of a column without nulls, and the row it stands in.

    Words are what ASCII white space separates. Each byte is multiplied by a
    number that the seed gives for its place in the word, and the products are
    added. With a seed that nobody knows beforehand, no two words can be made to
    collide, and any two do so about once in 2^57 seeds.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    solid = ~_SPACE[data]
    starts = np.flatnonzero(solid & (border[:-1] | np.r_[True, ~solid[:-1]]))
    ends = np.flatnonzero(solid & (border[1:] | np.r_[~solid[1:], True])) + 1
    lengths = ends - starts
    factors = mixed(np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))
    upto = np.cumsum(lengths)
    letters = data[solid].astype(np.uint64) + np.uint64(1)
    letters *= factors[np.arange(len(letters)) - np.repeat(upto - lengths, lengths)]
    hashes = mixed(np.add.reduceat(letters, upto - lengths)) if len(letters) else np.empty(0, np.uint64)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of `length` consecutive word hashes."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + count]
    return mixed(total)
