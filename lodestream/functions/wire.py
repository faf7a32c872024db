"""Reads plainly written Protobuf messages of a whole Arrow batch at once.

A message is plain when its fields are int64 or string, stand in the order of their
numbers, and are written as the ``protobuf`` runtime writes them: no zero or empty
field, no number longer than needed. Almost all records are. The others (also
negative numbers, unknown fields, damaged bytes) are only named here; their caller
parses them one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# A number of up to 63 bits takes 9 bytes at most, so reading one never passes this padding.
LONGEST = 9


def flat_bytes(records: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a binary column, padded, with the start and end of each record."""
    records = records.cast(pa.large_binary())
    _, offsets, data = records.buffers()
    if len(records) == 0:
        return np.zeros(LONGEST + 1, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    places = np.frombuffer(offsets, np.int64)[records.offset : records.offset + len(records) + 1]
    low, high = places[0], places[-1]
    used = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    return np.concatenate([used, np.zeros(LONGEST + 1, np.uint8)]), places[:-1] - low, places[1:] - low


def cut(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    """The pieces of ``data`` with these starts and sizes, as a binary column."""
    ends = np.cumsum(size)
    total = int(ends[-1]) if len(ends) else 0
    taken = data[np.repeat(start - (ends - size), size) + np.arange(total)]
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(taken)])


def _numbers(data: np.ndarray, at: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Varints at ``at`` where ``present``: values, sizes, and whether each is plain."""
    value, size, more = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64), present
    last = np.ones(len(at), np.uint8)
    for i in range(LONGEST):
        byte = data[at + i]
        value |= np.where(more, (byte & 0x7F).astype(np.int64) << (7 * i), 0)
        size += more
        last = np.where(more, byte, last)
        more = more & (byte > 0x7F)
        if not more.any():
            break
    return value, size, ~more & (last != 0)


def _is_text(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """False for pieces that may not be UTF-8."""
    pieces = cut(data, start, size)
    try:
        pieces.cast(pa.large_string())
        return np.ones(len(size), bool)
    except pa.ArrowInvalid:
        taken = np.frombuffer(pieces.buffers()[2], np.uint8)
        high = np.concatenate([[0], np.cumsum(taken > 0x7F)])
        ends = np.cumsum(size)
        return high[ends] == high[ends - size]


def read_plain(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, fields: Sequence[tuple[int, bool]]
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Which messages are plain, and for each field the place and the number or size found there.

    ``fields`` gives number (below 16) and whether it is a string, in ascending
    order. An absent field has the number or size 0.
    """
    at, plain, found = start, np.ones(len(start), bool), []
    for number, text in fields:
        here = plain & (at < end) & (data[at] == (number << 3 | (2 if text else 0)))
        value, size, good = _numbers(data, at + 1, here)
        begin = at + 1 + size
        good &= begin <= end
        if text:
            good &= value <= end - begin
        here_good = here & good
        value = np.where(here_good, value, 0)
        if text:
            here_good &= _is_text(data, begin, value)
            value = np.where(here_good, value, 0)
        plain &= ~here | here_good
        at = np.where(here_good, begin + (value if text else 0), at)
        found.append((begin, value))
    return plain & (at == end), found
