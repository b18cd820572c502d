"""Document fingerprints: threshold-scaled sketches of a text's byte shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so sketches can be
merged, and the share of one text that another contains can be estimated from hashes alone,
however different their lengths are. Short texts keep a larger power-of-two fraction, written in
front of their hashes; two sketches are compared at the smaller fraction of the two.
"""

from __future__ import annotations

import base64
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citypulse.llm.common import map_arrow, with_columns
from citypulse.llm.hashing import mix, text_bytes, text_chunks

SHINGLE_BYTES = 8
#: Long texts keep one hash in 2**5; texts with few different shingles keep a larger fraction, so that
#: about 64 hashes are left, or all of them.
SMALLEST_FRACTION_BITS, WANTED_HASHES = 5, 64


def _sketches(column) -> list[str]:
    data, offsets = text_bytes(column)
    out = []
    for first, last in text_chunks(offsets):
        at = offsets[first:last + 1] - offsets[first]
        part = np.append(data[offsets[first]:offsets[last]], np.zeros(SHINGLE_BYTES, np.uint8)).astype(np.uint64)
        n = int(at[-1])
        shingles = np.zeros(n, np.uint64)
        for k in range(SHINGLE_BYTES):
            shingles |= part[k:n + k] << np.uint64(8 * k)
        hashes = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            # A text shorter than a shingle is one shingle of its own bytes, its length mixed in.
            if 0 < b - a < SHINGLE_BYTES:
                own = int.from_bytes(data[offsets[first] + a:offsets[first] + b].tobytes(), "little") | (b - a) << 56
                kept = (mix(np.array([own], np.uint64)) >> np.uint64(32)).astype(np.uint32)
            else:
                kept = hashes[a:max(a, b - SHINGLE_BYTES + 1)]
            out.append(_write(*_thinned(kept)))
    return out


def _thinned(hashes: np.ndarray) -> tuple[int, np.ndarray]:
    """The distinct hashes below the smallest fraction that leaves enough of them, and its bits."""
    bits = min(SMALLEST_FRACTION_BITS, max(0, (len(hashes) // WANTED_HASHES).bit_length() - 1))
    while True:
        kept = np.unique(hashes[hashes < (1 << 32 - bits)])
        if not bits or 2 * len(kept) >= WANTED_HASHES:
            return bits, kept
        bits -= 1


def _write(bits: int, hashes: np.ndarray) -> str:
    return f"{bits}:{base64.b64encode(hashes.astype('<u4').tobytes()).decode()}"


def _read(sketch: str) -> tuple[int, np.ndarray]:
    bits, _, hashes = sketch.partition(":")
    return int(bits), np.frombuffer(base64.b64decode(hashes), "<u4")


def _alike(first: str | None, second: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of both sketches at the smaller of their fractions."""
    (bits_a, a), (bits_b, b) = _read(first or "0:"), _read(second or "0:")
    limit = 1 << 32 - max(bits_a, bits_b)
    return a[a < limit], b[b < limit]


def similarity(first: str | None, second: str | None) -> float:
    """Estimated Jaccard similarity of two texts; 1 for equal sketches, two empty texts included."""
    if (first or "0:") == (second or "0:"):
        return 1.0
    a, b = _alike(first, second)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def containment(first: str | None, second: str | None) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first.

    If no hash of the first is below the second's fraction, nothing is known to be shared: 0.
    """
    a, b = _alike(first, second)
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else float(not len(_read(first or "0:")[1]))


def merge(*sketches: str) -> str:
    """The sketch of all the texts together, at the smallest of their fractions."""
    parts = [_read(s) for s in sketches]
    bits = max((b for b, _ in parts), default=0)
    hashes = reduce(np.union1d, (h for _, h in parts), np.zeros(0, np.uint32))
    return _write(bits, hashes[hashes < (1 << 32 - bits)])


def _with(df: DataFrame, keep: list[str], added: dict[str, object], kind: str) -> DataFrame:
    schema = with_columns(df.select(*keep), ", ".join(f"`{name}` {kind}" for name in added))
    return map_arrow(df, lambda t: {c: t[c] for c in keep} | {n: f(t) for n, f in added.items()}, schema)


def fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """`df` without its text columns, with a sketch for each: `columns` maps new names to texts.

    Equal texts have equal sketches; a null text has that of an empty one. Rows keep all other
    columns, repeated rows included; a new name must not be that of a column that stays.
    """
    keep = [c for c in df.columns if c not in columns.values()]
    return _with(df, keep, {new: lambda t, c=text: pa.array(_sketches(t[c]), pa.string())
                            for new, text in columns.items()}, "string")


def with_similarity(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """`df` with a similarity column for each of `pairs`: new name to two sketch columns."""
    return _with(df, df.columns, {new: lambda t, a=a, b=b: [similarity(x, y) for x, y in zip(
        t[a].to_pylist(), t[b].to_pylist())] for new, (a, b) in pairs.items()}, "double")
