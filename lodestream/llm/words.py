"""Words of many texts as 64-bit hashes, computed without a loop over words.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Arrow hands over a column of texts as one
byte buffer, so the words of a whole batch are hashed with a few passes over
that buffer: with ``S`` the running sum of ``value[byte] * r**position``
(modulo 2**64, ``r`` odd), the hash of bytes ``a..b`` is
``(S[b] - S[a]) * r**-a``, which does not depend on where the word stands.

Texts are worked on in blocks of a megabyte. Where a block ends inside a word, the
sums of its parts are joined, so memory stays a small multiple of the block plus
16 bytes per word, however long a word is.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_RATIO = 0x5851F42D4C957F2D

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _MIX2
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _MIX)
    if fold:
        values = values.copy()
        values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``r**i`` and ``r**-i`` for i below ``n``, modulo 2**64."""
    inverse = pow(_RATIO, -1, 1 << 64)
    out = []
    for base in (_RATIO, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def character_sums(points: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """``value[character] * r**at`` of each character, their running sum from 0 on, and ``r**-1``.

    The difference of two sums names the characters between them and their places.
    Multiplied by ``r**-1`` it names the same characters one place further to the left.
    """
    power, inverse = _powers(1 << max(10, int(at.max(initial=0) + 1).bit_length()))
    values = mix((points.astype(np.uint64) + np.uint64(1)) * _MIX) * power[at]
    return values, np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)]), inverse[1]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0 or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def hashed_spans(
    data: np.ndarray, offsets: np.ndarray, fold: bool = True, gap: np.ndarray = SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every longest run without separators.

    ``gap`` marks the separating bytes; ``fold`` treats A-Z as a-z. The fourth
    array has one more entry than there are texts: text ``i`` has the spans
    ``first[i] .. first[i + 1] - 1``.
    """
    values, hashes, starts, ends = _byte_values(fold), [], [], []
    index = np.int32 if len(data) < 1 << 31 else np.int64
    for lo in range(0, len(data), BLOCK):
        part = data[lo : lo + BLOCK]
        n = len(part)
        power, inverse = _powers(1 << max(12, (n - 1).bit_length()))
        inside = ~gap[part]
        edge = np.zeros(n + 1, bool)
        edge[offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, lo + n, side="right")] - lo] = True
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1] | edge[1:n]
        closes[:-1] &= ~inside[1:] | edge[1:n]
        a, b = np.flatnonzero(opens), np.flatnonzero(closes)
        total = np.concatenate([[np.uint64(0)], np.cumsum(values[part] * power[:n], dtype=np.uint64)])
        found, a, b = (total[b + 1] - total[a]) * inverse[a], (a + lo).astype(index), (b + lo + 1).astype(index)
        if len(a) and ends and a[0] == lo == ends[-1][-1] and not edge[0]:  # the last word goes on
            shift = np.uint64(pow(_RATIO, int(lo - starts[-1][-1]), 1 << 64))
            hashes[-1][-1:] += found[:1] * shift
            ends[-1][-1] = b[0]
            found, a, b = found[1:], a[1:], b[1:]
        if len(a):
            hashes.append(found)
            starts.append(a)
            ends.append(b)
    if not hashes:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, np.zeros(len(offsets), np.int64)
    start = np.concatenate(starts)
    return mix(np.concatenate(hashes)), start, np.concatenate(ends), np.searchsorted(start, offsets).astype(np.int64)


def hashed_words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the index of its first word."""
    hashes, _, _, first = hashed_spans(data, offsets, fold)
    return hashes, first


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text.

    Returns the hashes, the index of each run's first word, and per text the
    index of its first run. Texts with fewer words have no run.
    """
    n = len(hashes) - size + 1
    counts = np.maximum(np.diff(first) - size + 1, 0)
    runs = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    if n <= 0 or runs[-1] == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), runs
    at = np.arange(runs[-1]) + np.repeat(first[:-1] - runs[:-1], counts)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _MIX + hashes[k : n + k]
    return mix(total)[at], at, runs
