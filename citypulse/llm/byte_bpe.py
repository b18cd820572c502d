"""Byte-level BPE encoding and decoding by the ranks of a public vocabulary.

Every match of the split pattern is merged by itself: a segment tree over its byte positions holds
the rank of the pair that starts at each live position, its root the lowest one. A merge takes the
leftmost position with that rank and updates the leaves of the merged token and its live
neighbours, each in logarithmic time. The trees of all new pieces of a batch are worked on
together, one merge per piece and step.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from citypulse.llm.common import bound_batches, map_arrow, ship_package, with_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a worker remembers; beyond that it keeps only those that it met again just now.
REMEMBERED = 60_000
#: Text or tokens that are worked on at once. Each byte of text takes about 25 bytes of working memory.
SLICE_BYTES = 1 << 20
NONE = np.int32(2**31 - 1)
#: White space other than blanks and line breaks; NUL marks the cuts in texts without any.
_OTHER_SPACE = re.compile(r"[^\S \n]|\0").search


def read_ranks(path: str) -> bytes:
    """The content of a rank file: lines of a base64 token and its rank."""
    with open(path, "rb") as file:
        return file.read()


def _parse(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class ByteBpe:
    def __init__(self, ranks: bytes):
        self.ranks = _parse(ranks)
        if missing := [b for b in range(256) if bytes([b]) not in self.ranks]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pair_keys = np.array(sorted(pairs) or [-1], np.int64)
        self.pair_ranks = np.array([pairs.get(int(k), NONE) for k in self.pair_keys], np.int32)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(SPLIT_PATTERN).findall
        # By string: its token ids, as the bytes of their int32 values, which join quickly.
        self.known: dict[str, bytes] = {}

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self.pair_keys, key).clip(max=len(self.pair_keys) - 1)
        return np.where((self.pair_keys[place] == key) & (right >= 0), self.pair_ranks[place], NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The tokens of pieces of at most `width` bytes, a power of two."""
        n = len(pieces)
        size = np.array([len(p) for p in pieces])
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        place = np.arange(width)
        # One column more on the right stands for "no neighbour".
        token = np.full((n, width + 1), -1, np.int32)
        token[:, :width] = np.where(place < size[:, None], self.single[raw], -1)
        after = np.broadcast_to(np.minimum(np.arange(1, width + 2), width), (n, width + 1)).astype(np.int32)
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).astype(np.int32)
        tree = np.full((n, 2 * width), NONE, np.int32)
        tree[:, width:] = self._pair_rank(token[:, :width].ravel(), token[:, 1:].ravel()).reshape(n, width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NONE)
        while len(live):
            lowest, node = tree[live, 1], np.ones(len(live), np.int64)
            while node[0] < width:  # down to the leftmost leaf with the lowest rank
                node *= 2
                node += tree[live, node] != lowest
            at = node - width
            gone = after[live, at]
            right = after[live, gone]
            left = before[live, at]
            token[live, at] = lowest  # a token's id is its rank
            token[live, gone] = -1
            after[live, at] = right
            before[live, right] = at
            self._update(tree, live, gone, np.full(len(live), NONE), width)
            self._update(tree, live, at, self._pair_rank(lowest, token[live, right]), width)
            some = left >= 0
            rows, left = live[some], left[some]
            self._update(tree, rows, left, self._pair_rank(token[rows, left], lowest[some]), width)
            live = live[tree[live, 1] != NONE]
        kept = token >= 0
        flat, ends = token[kept].tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, leaf: np.ndarray, rank: np.ndarray, width: int) -> None:
        node = leaf.astype(np.int64) + width
        tree[rows, node] = rank
        level = width
        while level > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            level //= 2

    def _learn(self, pieces: Iterable[str]) -> None:
        """Remembers the tokens of pieces not met before."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if (whole := self.ranks.get(raw)) is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for k in range(0, len(group), step):
                some = group[k:k + step]
                self.known.update(zip(some, self._merge([p.encode() for p in some], width)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts, one after the other, and where each text begins and ends."""
        split_texts = [self._cut(text or "") for text in texts]
        every = set().union(*split_texts)
        new = every.difference(self.known)
        whole = {part for part in new if part[1:].isalpha() and (part[0] == " " or part[0].isalpha())}
        split = {part: self.split(part) for part in new - whole}
        self._learn(whole.union(chain.from_iterable(split.values())).difference(self.known))
        for part, pieces in split.items():
            if len(pieces) > 1:
                self.known[part] = b"".join(map(self.known.__getitem__, pieces))
        ids = [b"".join(map(self.known.__getitem__, parts)) for parts in split_texts]
        if len(self.known) > REMEMBERED:
            self.known = {part: self.known[part] for part in every.difference(new)}
        return np.frombuffer(b"".join(ids), np.int32), np.cumsum([0, *map(len, ids)]) // 4

    def _cut(self, text: str) -> list[str]:
        """Parts of a text that the pattern never matches across, to be looked up whole.

        If every blank and line break stands alone between other characters, a part ends before
        each blank and around each line break; any other text is split by the pattern itself.
        """
        if not text:
            return []
        if (text[0] in " \n" or text[-1] in " \n" or "  " in text or "\n\n" in text or " \n" in text
                or "\n " in text or _OTHER_SPACE(text)):
            return self.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")


class TokenBytes:
    """The bytes of every token id."""

    def __init__(self, ranks: bytes):
        tokens = {rank: token for token, rank in _parse(ranks).items()}
        every = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array(list(map(len, every)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(every), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes behind `ids`, and the byte offsets of the texts that `offsets` delimits."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.lengths)):
            raise ValueError("an id is not in the vocabulary")
        size = self.lengths[ids]
        ends = np.cumsum(size)
        place = np.arange(int(ends[-1]) if len(ids) else 0) + np.repeat(self.starts[ids] - (ends - size), size)
        return self.bytes[place], np.append(0, ends)[offsets]


@lru_cache(maxsize=2)
def _bpe(ranks: bytes) -> ByteBpe:
    return ByteBpe(ranks)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> TokenBytes:
    return TokenBytes(ranks)


def encode(df: DataFrame, ranks: bytes, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """`df` with the token ids of each whole text in `ids_column` (array<int>).

    Each match of the split pattern is encoded separately and without special tokens, so their
    strings are ordinary text. A null or empty text has no tokens. Rows and other columns stay; a
    column that is already called `ids_column` is replaced.
    """
    ship_package(df.sparkSession)
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    df = df.drop(ids_column)

    def run(t: pa.Table) -> dict:
        ids, offsets = _bpe(shared.value).encode(t[text_column].to_pylist())
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
        return {c: t[c] for c in t.column_names} | {ids_column: lists}

    return map_arrow(df, run, with_columns(df, f"`{ids_column}` array<int>"), finish=lambda: _bpe(shared.value).known.clear(), slice_bytes=SLICE_BYTES)


def decode(df: DataFrame, ranks: bytes, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """`df` with the bytes of each row's token ids in `bytes_column` (binary).

    Null or empty ids give no bytes; an id outside the vocabulary is an error.
    """
    ship_package(df.sparkSession)
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    df = df.drop(bytes_column)

    def run(t: pa.Table) -> dict:
        lists = t[ids_column].combine_chunks()
        lists = lists if isinstance(lists, pa.ListArray) else lists.chunk(0)
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        data, at = _token_bytes(shared.value).decode(pc.list_flatten(lists).to_numpy(), np.cumsum([0, *sizes]))
        texts = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(sizes), [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)])
        return {c: t[c] for c in t.column_names} | {bytes_column: texts.cast(pa.binary())}

    return map_arrow(df, run, with_columns(df, f"`{bytes_column}` binary"), slice_bytes=SLICE_BYTES)
