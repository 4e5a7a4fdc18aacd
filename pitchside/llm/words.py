"""Word and shingle hashes of a batch of texts, computed in whole arrays.

A word is a run of ASCII letters and digits and of all characters beyond ASCII;
ASCII letters count as lower case.  Hashes depend on the word alone, so they agree
between tasks and runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_FOLD = np.zeros(256, np.uint8)
for _range in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
    _FOLD[_range] = _range
_FOLD[ord("A"):ord("Z") + 1] = _FOLD[ord("a"):ord("z") + 1]
_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(0, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _power(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(2 * n, _ODD)]), dtype=np.uint64)
    return _powers


class Words(NamedTuple):
    hash: np.ndarray  #: one per word, in order of the texts
    text: np.ndarray  #: place of the word's text in the batch
    start: np.ndarray  #: byte at which the word starts in ``data``
    end: np.ndarray
    data: np.ndarray  #: UTF-8 bytes of all texts
    first_byte: np.ndarray  #: of each text in ``data``, and the end of the last


def hash_words(column: pa.Array) -> Words:
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    if column.null_count:  # the bytes of a null are not defined
        data = data.copy()
        for i in np.flatnonzero(column.is_null().to_numpy(zero_copy_only=False)):
            data[offsets[i] - offsets[0]:offsets[i + 1] - offsets[0]] = 32
    offsets = offsets - offsets[0]
    folded = _FOLD[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = folded != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[:-1][offsets[:-1] < offsets[1:]]  # words end where their text ends
    begins[edge] |= inside[edge]
    edge = edge[edge > 0] - 1
    ends[edge] |= inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none, data, offsets)
    size = end - start
    at = np.flatnonzero(inside[:-1])
    first = np.cumsum(size) - size
    place = np.arange(len(at)) - np.repeat(first, size)
    value = np.add.reduceat(_LETTER[folded[at]] * _power(int(size.max()))[place], first)
    return Words(mix(value), np.searchsorted(offsets, start, side="right") - 1, start, end, data, offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the text of each and the place of its
    first word.  A text with fewer words gives one shorter run."""
    n = len(words.hash)
    total = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        factor = mix(np.array([i + 1], np.uint64) * _ODD)[0] | np.uint64(1)
        same = np.zeros(n, bool)
        same[:n - i] = words.text[i:] == words.text[:n - i]
        total[:n - i] += np.where(same[:n - i], words.hash[i:] * factor, np.uint64(0))
    whole = np.zeros(n, bool)
    if n >= size:
        whole[:n - size + 1] = words.text[size - 1:] == words.text[:n - size + 1]
    if n:
        first = np.concatenate([[True], words.text[1:] != words.text[:-1]])
        whole |= first  # true already unless the text is shorter
    place = np.flatnonzero(whole)
    return mix(total[place]), words.text[place], place
