"""Hashes of the words of many texts at once, in numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and carriage
return.  Letters A-Z count as a-z; every other byte counts as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in runs of about this many bytes, which bounds memory and stays in cache.
BLOCK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: First bytes of the characters of scripts that put no blanks between words, such as Chinese, Japanese and Thai
#: (and of some that do).  Punctuation and symbols, which begin with 0xE2, are none.
_UNSPACED = np.arange(256) >= 0xE0
_UNSPACED[0xE2] = False
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


#: Powers for rolling hashes: the bytes ``a`` to ``b`` hash to ``(sum[b] - sum[a]) * ROLL_DOWN[a]``,
#: where ``sum`` adds up the bytes times ``ROLL_UP``.
ROLL_UP = powers(_BASE, BLOCK_BYTES)
ROLL_DOWN = powers(pow(_BASE, -1, 1 << 64), BLOCK_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a run of texts: text ``i`` has words ``first[i]`` to ``first[i + 1] - 1``.

    ``hashes`` has a row for each size asked for, or is one row of whole words.
    """

    hashes: np.ndarray
    first: np.ndarray


def _block(data: np.ndarray, cuts: np.ndarray, heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in ``data``; words end at ``cuts`` too."""
    solid = np.empty(len(data) + 2, dtype=bool)
    solid[0] = solid[-1] = False
    np.logical_not(_SPACE[data], out=solid[1:-1])
    opens, closes = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    opens[inner[solid[inner + 1]]] = True
    closes[inner[solid[inner]] - 1] = True
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    if heads:
        begins = np.flatnonzero(opens | _UNSPACED[data])
        starts, ends = begins, ends[np.searchsorted(ends, begins)]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * ROLL_UP[: len(data)], out=total[1:])
    stops = ends + 1
    if heads:
        stops = np.minimum(stops, starts + np.array(heads)[:, None])
    return mix((total[stops] - total[starts]) * ROLL_DOWN[starts] + (stops - starts).astype(np.uint64)), starts


def _long_word_safe_cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of one long text, cut at white space; a word longer than a block is cut inside."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            blanks = np.flatnonzero(_SPACE[data[at:end]])
            end = at + int(blanks[-1]) + 1 if len(blanks) else end
        yield at, end
        at = end


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text starts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:][: len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), offsets


def text_runs(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of at most ``limit`` bytes together, or one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, min(end, n)
        at = end


def words_of(column: pa.Array, heads: tuple[int, ...] = ()) -> Iterator[tuple[int, Words]]:
    """Word hashes of whole texts, in runs: the index of the run's first text, and its words.

    With ``heads``, only that many first bytes of each word are hashed, one row for each number.  In
    scripts without blanks every character then starts a word, so the heads are runs of characters.
    """
    data, offsets = text_buffers(column)
    for low, high in text_runs(offsets):
        part = data[offsets[low]: offsets[high]]
        cuts = offsets[low: high + 1] - offsets[low]
        if len(part) <= BLOCK_BYTES:
            hashes, starts = _block(part, cuts, heads)
            yield low, Words(hashes, np.searchsorted(starts, cuts))
        else:
            none = np.zeros(0, dtype=np.int64)
            hashes = np.concatenate([_block(part[a:b], none, heads)[0]
                                     for a, b in _long_word_safe_cuts(part)], axis=-1)
            yield low, Words(hashes, np.array([0, hashes.shape[-1]]))


def shingles(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words, in order; fewer words give one for all of them."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for j in range(1, size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[j: n + j]
        out ^= out >> np.uint64(32)
    return mix(out + np.uint64(size))
