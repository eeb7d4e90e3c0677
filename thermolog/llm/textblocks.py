"""Words and hashed features of many texts at once, from Arrow string columns.

The bytes of a batch are read in blocks of bounded size, so memory doesn't
depend on how long a text is. A text longer than a block is read in consecutive
blocks, cut at white space where there is any; n-grams across such a cut are
not counted. Letters fold to lower case within ASCII and Latin-1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACE, LETTER, DIGIT, MARK = range(4)
#: Odd numbers that hashes are made with.
BASE, SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def _byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, np.uint8)
    classes[[9, 10, 11, 12, 13, 32]] = SPACE
    classes[48:58] = DIGIT
    classes[65:91] = classes[97:123] = LETTER
    classes[128:] = LETTER
    return classes


CLASSES = _byte_classes()


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, starts, data): pieces of texts laid end to end in ``data``.

    ``rows[i]`` is the row of the piece that begins at ``starts[i]``. Null and
    empty texts have no piece.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, values = texts.buffers()
    if not len(texts) or values is None:
        return
    bounds = np.frombuffer(ends, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(values, np.uint8)
    row = 0
    while row < len(texts):
        if bounds[row + 1] - bounds[row] > limit:
            at, end = bounds[row], bounds[row + 1]
            while at < end:
                stop = min(at + limit, end)
                if stop < end:
                    spaces = np.flatnonzero(CLASSES[data[at:stop]] == SPACE)
                    stop = at + spaces[-1] + 1 if len(spaces) else stop
                yield np.array([row]), np.array([0]), data[at:stop]
                at = stop
            row += 1
            continue
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        last = min(last, len(texts))
        rows = np.arange(row, last)
        rows = rows[bounds[rows + 1] > bounds[rows]]
        if len(rows):
            yield rows, bounds[rows] - bounds[row], data[bounds[row]:bounds[last]]
        row = last


def fold_case(data: np.ndarray) -> np.ndarray:
    """Lower-case ASCII letters and the accented capitals of Latin-1, in UTF-8."""
    out = data.copy()
    out[(data >= 65) & (data <= 90)] |= 0x20
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capitals = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E)]
    out[capitals] += 0x20
    return out


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, and a random value for each byte."""
    factors = np.full(BLOCK_BYTES + 1, BASE, np.uint64)
    inverse = np.full(BLOCK_BYTES + 1, pow(BASE, -1, 1 << 64), np.uint64)
    factors[0] = inverse[0] = 1
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    return np.cumprod(factors), np.cumprod(inverse), values


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all their bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(SPREAD)
    return keys ^ (keys >> np.uint64(32))


def joined(first: int, length: int, rest: int) -> int:
    """The hash of a run from those of its first ``length`` bytes and of the rest."""

    def sum_of(key: int) -> int:
        key = (key ^ key >> 32) * pow(SPREAD, -1, 1 << 64) % (1 << 64)
        return key ^ key >> 32

    total = (sum_of(first) + sum_of(rest) * pow(BASE, length, 1 << 64)) % (1 << 64)
    return int(mix(np.array([total], np.uint64))[0])


def tokens(data: np.ndarray, starts: np.ndarray, classes: np.ndarray = CLASSES):
    """Runs of bytes of one class that isn't white space: (start, end, hash).

    The hash depends on the bytes of the run alone. Runs end where a text ends.
    """
    kinds = classes[data]
    change = np.empty(len(data), bool)
    change[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:])
    change[starts] = True
    begins = np.flatnonzero(change)
    ends = np.append(begins[1:], len(data))
    real = kinds[begins] != SPACE
    begins, ends = begins[real], ends[real]
    powers, inverse, values = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    return begins, ends, mix((sums[ends] - sums[begins]) * inverse[begins])


def row_sums(values: np.ndarray, rows: np.ndarray, firsts: np.ndarray, out: np.ndarray) -> None:
    """Add to ``out[rows[i]]`` the values from ``firsts[i]`` up to the next first.

    ``firsts`` rises; pieces without values are those whose first equals the next.
    """
    has = np.append(firsts[1:], len(values)) > firsts
    if has.any():
        np.add.at(out, rows[has], np.add.reduceat(values, firsts[has], axis=0))
