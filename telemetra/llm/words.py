"""Word hashes of whole text columns, computed on the UTF-8 bytes with numpy.

A word is a run of ASCII letters and digits and of any characters beyond ASCII;
ASCII capitals count as small letters. With another table of letters it is a run of
anything but white space. Each word becomes a 64-bit hash, so later steps compare
numbers instead of strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 21

FOLDED = np.zeros(256, np.uint8)
FOLDED[0x30:0x3A] = np.arange(0x30, 0x3A)
FOLDED[0x41:0x5B] = FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
FOLDED[0x80:] = np.arange(0x80, 0x100)

#: Letters of words that end at ASCII white space only, with capitals as they are.
VISIBLE = np.arange(1, 257, dtype=np.uint16)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = 0

BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, BLOCK_BYTES), base, np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if count <= BLOCK_BYTES:
            _powers[base] = known
    return known[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: the first row, the bytes, and where each text starts and ends.

    A null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    bounds = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, "right")) - 1)
        stop = min(stop, len(texts))
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


def hashed_words(data: np.ndarray, bounds: np.ndarray,
                 letters: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash and first byte, and for each text the number of words before it (and in all).

    ``letters`` numbers the bytes that words consist of; all others have 0.
    """
    letters = letters[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters != 0
    edges = bounds[1:-1]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    at = edges[edges < len(data)]
    first[at] = inside[1:-1][at]
    at = edges[edges > 0] - 1
    last[at] = inside[1:-1][at]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters * powers(BASE, len(data)), out=total[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(data))
    hashes = mix((total[stops] - total[starts]) * back[starts])
    return hashes, starts, np.searchsorted(starts, bounds)
