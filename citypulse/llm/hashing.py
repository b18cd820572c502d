"""Word splitting and hashing of many texts at once, on the bytes of an Arrow text column.

A word's hash is a polynomial over its bytes, taken from one running sum per chunk of text, so
no Python object is made for a word. Words are equal when their 64-bit hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text that is split into words at once. Each byte takes about 30 bytes of working memory.
CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of words that are separated by white space only.
SPACED = ~_SPACE
#: Bytes of words made of ASCII letters, digits and any non-ASCII characters.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: Each byte with A-Z as a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUE = mix(LOWER.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D))


def _first_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    rows = []
    for base in (BASE, BASE_INVERSE):
        row = np.full(n, base, np.uint64)
        row[:1] = 1
        rows.append(np.cumprod(row))
    return rows[0], rows[1]


_chunk_powers = lru_cache(maxsize=1)(_first_powers)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse, modulo 2**64. Only those of one chunk
    are remembered, not those that a very long text takes."""
    up, down = _chunk_powers(CHUNK_BYTES) if n <= CHUNK_BYTES else _first_powers(n)
    return up[:n], down[:n]


class Words(NamedTuple):
    """The words of some consecutive texts, in order."""

    first_text: int
    n_texts: int
    data: np.ndarray  # the texts' bytes
    begin: np.ndarray  # position of each word's first byte in data
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray  # index of each word's text, from 0
    offsets: np.ndarray  # where each text begins in the word arrays; one more at the end
    at: np.ndarray  # where each text begins in data; one more at the end


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n + 1 offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `limit` bytes each; a longer text is a range of its own."""
    n, first = len(offsets) - 1, 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(n, max(last, first + 1))
        yield first, last
        first = last


def words(column, word_bytes: np.ndarray = SPACED) -> Iterator[Words]:
    """The words of a text column, or of its bytes and offsets, chunk by chunk, A-Z hashed as a-z."""
    data, offsets = column if isinstance(column, tuple) else text_bytes(column)
    for first, last in text_chunks(offsets):
        at = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        inside = word_bytes[part]
        starts, stops = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = at[:-1][at[:-1] < at[1:]]
        starts[edges] = inside[edges]
        edges = at[1:][at[:-1] < at[1:]] - 1
        stops[edges] = inside[edges]
        begin, end = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        up, down = _powers(len(part))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[part] * up, out=total[1:])
        hashes = mix((total[end] - total[begin]) * down[begin])
        starts_at = np.searchsorted(begin, at)
        text = np.repeat(np.arange(last - first), np.diff(starts_at))
        yield Words(first, last - first, part, begin, end, hashes, text, starts_at, at)


def hash_word(word: str | bytes) -> int:
    """The hash that `words` gives this one word."""
    raw = word.encode() if isinstance(word, str) else word
    return int(next(words(pa.array([raw.decode()]), np.ones(256, bool))).hash[0])


class Vocabulary(NamedTuple):
    """The distinct words of some texts, lower-cased, and where each text has which."""

    data: np.ndarray
    begin: np.ndarray  # position of each distinct word's first byte in data
    end: np.ndarray
    hash: np.ndarray  # in ascending order
    index: np.ndarray  # for every word of the texts, the distinct word it is
    offsets: np.ndarray  # where each text begins in index; one more at the end


def vocabulary(column, word_bytes: np.ndarray = SPACED) -> Vocabulary:
    data, offsets = column if isinstance(column, tuple) else text_bytes(column)
    begin, end, hashes, sizes, at = [], [], [], [np.zeros(1, np.int64)], 0
    for found in words((data, offsets), word_bytes):
        begin.append(found.begin + at)
        end.append(found.end + at)
        hashes.append(found.hash)
        sizes.append(np.diff(found.offsets))
        at += len(found.data)
    empty = [np.zeros(0, np.int64)]
    hashes, first, index = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_index=True,
                                     return_inverse=True)
    lower = LOWER[data]
    return Vocabulary(lower, np.concatenate(begin or empty)[first], np.concatenate(end or empty)[first], hashes,
                      index, np.cumsum(np.concatenate(sizes)))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of `values` (one row per word) over each text; 0 for a text without words."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[:-1][full])
    return out


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct `size`-word shingles of each text, sorted within it, and each text's offset.

    A text with fewer words, but not none, has its whole word sequence as its one shingle.
    """
    n = len(found.hash)
    total, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    for k in range(size):
        same = np.zeros(n, bool)
        same[:n - k] = found.text[:n - k] == found.text[k:] if k < n else False
        term = np.zeros(n, np.uint64)
        term[same] = found.hash[np.flatnonzero(same) + k]
        total = total * np.uint64(BASE) + term
        whole = same
    short = np.zeros(n, bool)
    lengths = np.diff(found.offsets)
    short[found.offsets[:-1][(lengths > 0) & (lengths < size)]] = True
    keep = whole | short
    values, text = mix(total[keep]), found.text[keep]
    offsets = np.searchsorted(text, np.arange(found.n_texts + 1))
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a > 1:
            values[a:b].sort()
    distinct = np.ones(len(values), bool)
    distinct[1:] = (values[1:] != values[:-1]) | (text[1:] != text[:-1])
    values, text = values[distinct], text[distinct]
    return values, np.searchsorted(text, np.arange(found.n_texts + 1))
