"""Near duplicates by SimHash: fingerprints that differ in few bits, found by deletion variants.

A fingerprint has 64 bits, cut into two halves. If two of them differ in at most two bits, then
either one half is the same in both, or each half differs in exactly one bit. The index has one
key for each half as it is, and one for each way to leave a bit out of the first half, so both
cases meet under an equal key; every meeting is then verified on all 64 bits. A part of the other
half that must be equal too is added to each key, which bounds the rows under one key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import map_arrow, ship_package, stored
from citypulse.operators.components import connected_components
from citypulse.llm.hashing import BASE, LOWER, SPACED, Words, mix, sums, words

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 17
#: Fingerprints under one key from which on neighbours are looked up instead of comparing all.
LOOKUP = 1 << 15

_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
#: Bits of a half, cut into three parts and into two.
_THIRDS = [np.uint64(0x7FF << 21), np.uint64(0x7FF << 10), np.uint64(0x3FF)]
_HALVES = [np.uint64(0xFFFF0000), np.uint64(0xFFFF)]


def _shingle_hashes(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each `size`-word shingle, repeats included, and where each text's begin."""
    lengths = found.end - found.begin
    to = np.cumsum(lengths + 1) - 1
    start = to - lengths
    spaced = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
    inside = LOWER[found.data[SPACED[found.data]]]
    spaced[np.arange(len(inside)) + np.repeat(np.arange(len(lengths)), lengths)] = inside
    count = np.diff(found.offsets)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(n)])
    first = np.arange(offsets[-1]) - np.repeat(offsets[:-1], n) + np.repeat(found.offsets[:-1], n)
    last = first + np.repeat(np.minimum(count, size), n) - 1
    raw = spaced.tobytes()
    hashes = np.fromiter((xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in
                          zip(start[first].tolist(), to[last].tolist())), np.uint64, len(first))
    return hashes, offsets


def _majority(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One fingerprint a text: each bit is 1 if it is set in over half of the text's hashes."""
    total = np.zeros((len(offsets) - 1, 64), np.int64)
    for at in range(0, len(hashes), BLOCK):
        part = np.clip(offsets, at, at + BLOCK) - at
        bits = np.unpackbits(hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        texts = slice(int(np.searchsorted(part, 0, "right")) - 1, int(np.searchsorted(part, part[-1])) + 1)
        total[texts] += sums(bits, part[texts.start:texts.stop + 1]).astype(np.int64)[:len(total[texts])]
    set_bits = 2 * total > np.diff(offsets)[:, None]
    return np.packbits(set_bits, axis=1).view(">u8").astype(np.uint64).reshape(-1)


def _describe(size: int):
    def run(rows: pa.Table) -> dict:
        made = [_majority(*_shingle_hashes(found, size)) for found in words(rows["text"])]
        made = np.concatenate([*made, np.zeros(0, np.uint64)])
        return {"id": rows["id"], "fingerprint": made.view(np.int64)}

    return run


def _keys(rows: pa.Table) -> dict:
    """The index keys of each fingerprint."""
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    halves = prints >> _HALF, prints & _LOW
    parts = [(own, other & third) for own, other in (halves, halves[::-1]) for third in _THIRDS]
    parts += [(halves[0] & ~np.uint64(1 << bit), halves[1] & half) for bit in range(32) for half in _HALVES]
    keys = [mix((own << _HALF | other) + np.uint64((k + 1) * BASE & (1 << 64) - 1)) for k, (own, other) in enumerate(parts)]
    return {"key": np.concatenate(keys).view(np.int64), "fingerprint": np.tile(prints, len(keys)).view(np.int64)}


def _at_most_two(x: np.ndarray) -> np.ndarray:
    """Whether at most two bits of each value are set."""
    one = np.uint64(1)
    x = x & (x - np.minimum(x, one))
    return (x & (x - np.minimum(x, one))) == 0


def _neighbours(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the distinct `prints` that differ in one or two bits, by flipping bits."""
    prints = np.unique(prints)
    varying = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [1 << k for k in range(64) if varying >> k & 1]
    one, two = [], []
    for flip in {a | b for a in bits for b in bits}:
        other = prints ^ np.uint64(flip)
        at = np.minimum(np.searchsorted(prints, other), len(prints) - 1)
        hit = (prints[at] == other) & (prints < other)
        one.append(prints[hit])
        two.append(other[hit])
    return np.concatenate(one), np.concatenate(two)


def linked_pairs(keys: np.ndarray, prints: np.ndarray, lookup: int = LOOKUP) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that share a key and differ in at most two bits; `keys` are sorted."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    one, two = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for group in np.flatnonzero(sizes > lookup):
        a, b = _neighbours(prints[edges[group]:edges[group + 1]])
        one.append(a)
        two.append(b)
    rest = np.repeat(np.where(sizes > lookup, 0, edges[1:]), sizes)  # where each row's group ends
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < rest[at]]):
        near = at[_at_most_two(prints[at] ^ prints[at + step])]
        one.append(prints[near])
        two.append(prints[near + step])
        step += 1
    return np.concatenate(one), np.concatenate(two)


def _links(batches):
    """Linked pairs from rows sorted by key; the rows of an unfinished key wait for the next batch."""
    def pairs(keys, prints):
        a, b = linked_pairs(keys, prints)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key, print_ = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
        waiting.append((key, print_))
        if key[0] == key[-1] == waiting[0][0][0]:
            continue  # all of it is one key so far
        keys, prints = (np.concatenate(column) for column in zip(*waiting))
        done = int(np.searchsorted(keys, keys[-1]))
        yield pairs(keys[:done], prints[:done])
        waiting = [(keys[done:], prints[done:])]
    if waiting:
        yield pairs(*(np.concatenate(column) for column in zip(*waiting)))


def simhash_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = 3) -> DataFrame:
    """One row per row of `docs`: id, fingerprint (16 hexadecimal digits) and component_id.

    A fingerprint's bit is 1 if it is set in over half of the XXH64 values (seed 42) of the text's
    `shingle_words`-word shingles, repeats included. Words are separated by white space and
    compared with A-Z as a-z; a text with fewer words has its whole sequence as its one shingle,
    and one without words, or a null text, has the fingerprint zero. Texts whose fingerprints
    differ in at most two bits are linked; component_id is the smallest id reachable over links,
    null where no row in reach has an id. Repeated rows and ids are kept. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(map_arrow(docs, _describe(shingle_words), "id long, fingerprint long"), "simhashes")
    classes = stored(described.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-simhashes")
    keyed = map_arrow(classes.select("fingerprint"), _keys, "key long, fingerprint long")
    links = stored(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long")
                   .distinct(), "simhash-links")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = (classes.join(groups, "fingerprint", "left")
               .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.select("fingerprint", "component").join(firsts, "component").drop("component")
    return described.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
