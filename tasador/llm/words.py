"""Words and word n-grams of Arrow text columns, hashed with numpy.

A whole column chunk is handled at once: its UTF-8 bytes are one array, words
are runs of word bytes, and a word's 64-bit hash comes from running sums, so
no Python code runs per word. ASCII letters count as lower case.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
CHUNK_BYTES = 1 << 20

#: Bytes of words split at white space (space, \t, \n, \v, \f, \r).
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALPHANUMERIC[first:last + 1] = True


def _letter_values() -> np.ndarray:
    values = np.random.default_rng(20240).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
    values[0x41:0x5B] = values[0x61:0x7B]
    return values


LETTERS = _letter_values()


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values that spreads every bit."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    steps = np.full(length, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, length: int) -> np.ndarray:
    """base**0 .. base**(length-1) modulo 2**64."""
    return _powers(base, max(2 * CHUNK_BYTES, 1 << (length - 1).bit_length()))[:length]


def spans_hashed(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), from the running sums of :func:`running_sums`."""
    return mixed((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start])


def running_sums(data: np.ndarray, letters: np.ndarray = LETTERS) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * powers(BASE, len(data) or 1)[:len(data)], out=sums[1:])
    return sums


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of successive row ranges.

    A range holds ``limit`` bytes at most, or a single longer text. NULL
    counts as an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


@dataclass
class Words:
    """Words of some texts: where each starts and ends, and its hash.

    ``first[r]:first[r + 1]`` are the words of text r.
    """

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = SPACED) -> Words:
    """Words of the texts whose bytes are ``data[offsets[r]:offsets[r + 1]]``."""
    inside = letters[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, spans_hashed(running_sums(data), start, end), np.searchsorted(start, offsets))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of n successive hashes."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[i:i + count]
    return mixed(out)
