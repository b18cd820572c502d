"""Phrase collocations: word sequences that occur together more often than their parts would.

Counts of one-, two- and three-word phrases are kept as streams in two orders. In prefix order
(sorted from the first word on) a phrase lies right behind the phrases that it begins with; in
suffix order (from the last word back) behind those that it ends with. Merge joins that read two
such streams in lockstep give each phrase the counts of its left and right parts and of its
extensions, without any hash table.

Most phrases are rare, so a first pass only counts hashes of phrases, which travel packed by the
thousand. It leaves a filter of fixed size, and the second pass counts the text of those phrases that
may be frequent, sorted and compressed. The filter only saves work: what passes it wrongly is dropped
by its exact count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.common import map_arrow, release_memory, slices, stored
from citypulse.llm.hashing import BASE, LOWER, Words, mix, text_bytes, words

_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD_BYTES = ~(_BREAKS | np.isin(np.arange(256), [0x20, 0x09]))
FILTER_BITS = 26
#: Hashes with the same last bits, this many at most, are counted together.
BUCKET_BITS = 12
LONGEST = 3
#: Counted phrases travel in this many compressed packs for each language.
PACKS = 256
#: Counted phrases that a task holds before it sums them.
HELD_BYTES = 32 << 20


def _phrases(found: Words, lang: np.ndarray):
    """For 1 to 3 words: where each phrase's first word is, and the hash of language and phrase."""
    n = len(found.hash)
    breaks = np.concatenate([[0], np.cumsum(_BREAKS[found.data])])
    joined = np.zeros(n, bool)  # whether the next word follows in the same piece
    joined[:-1] = (found.text[1:] == found.text[:-1]) & (breaks[found.begin[1:]] == breaks[found.end[:-1]])
    at, total = np.arange(n), lang[found.text]
    for size in range(1, LONGEST + 1):
        total = total * np.uint64(BASE) + found.hash[at + size - 1]
        yield size, at, mix(total)
        go_on = joined[at + size - 1]
        at, total = at[go_on], total[go_on]


def _languages(rows: pa.Table) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The language column of one slice of rows, and a hash of each row's."""
    names = rows["lang"].chunk(0).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(name) for name in names.dictionary.to_pylist()], np.uint64)
    return names, hashes[names.indices.to_numpy()]


def _bucket_and_rest(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each hash's bucket and 24 more of its bits, and how many of these are places of the filter."""
    split = min(BUCKET_BITS, bits - 3)
    return hashes & np.uint64((1 << split) - 1), hashes >> np.uint64(split) & np.uint64(0xFFFFFF), bits - split


def _pack(values: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One row from each of `starts` on: the steps between its ascending 24-bit values, then their counts,
    all lowest bytes first. Higher bytes are nearly all zero, so they compress to almost nothing."""
    sizes = np.diff(np.append(starts, len(values)))
    steps = np.diff(values, prepend=values[:1])
    steps[starts] = values[starts]
    size = np.repeat(sizes, sizes)
    place = np.arange(len(values)) + np.repeat(6 * starts, sizes)
    out = np.empty(7 * len(values), np.uint8)
    for column, width in ((steps, 3), (counts.astype(np.uint64), 4)):
        for byte in range(width):
            out[place] = (column >> np.uint64(8 * byte)).astype(np.uint8)
            place += size
    offsets = (7 * np.append(starts, len(values))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(out)])


def _unpack(row: bytes) -> tuple[np.ndarray, np.ndarray]:
    part = np.frombuffer(row, np.uint8).reshape(7, -1).astype(np.uint32)
    return (np.cumsum(part[0] | part[1] << 8 | part[2] << 16, dtype=np.uint32),
            part[3] | part[4] << 8 | part[5] << 16 | part[6] << 24)


def _count_hashes(bits: int):
    """How often each hash of a phrase occurs in these rows: one row per bucket."""
    def run(rows: pa.Table) -> dict:
        _, lang = _languages(rows)
        keys = [np.zeros(0, np.uint64)]
        for found in words(rows["text"], _WORD_BYTES):
            for _, _, hashes in _phrases(found, lang[found.first_text:]):
                bucket, rest, _ = _bucket_and_rest(hashes, bits)
                keys.append(bucket << np.uint64(32) | rest)
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        bucket = (keys >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[:len(bucket)])
        return {"bucket": bucket[starts], "hashes": _pack(keys & np.uint64(0xFFFFFF), counts, starts)}

    return run


def _frequent_places(least: int, bits: int):
    """The filter's bits of each bucket, from rows sorted by bucket."""
    def places(packed: list[bytes]) -> bytes:
        hashes, counts = (np.concatenate(c) for c in zip(*map(_unpack, packed)))
        values, index = np.unique(hashes, return_inverse=True)
        often = values[np.bincount(index, counts) >= least]
        width = _bucket_and_rest(np.zeros(0, np.uint64), bits)[2]
        filled = np.zeros(1 << width, bool)
        filled[often & np.uint32((1 << width) - 1)] = True
        return np.packbits(filled, bitorder="little").tobytes()

    def run(batches):
        last, packed = None, []
        for batch in batches:
            for part in slices(batch):
                for bucket, row in zip(part["bucket"].to_pylist(), part["hashes"].to_pylist()):
                    if packed and bucket != last:
                        yield pa.RecordBatch.from_pydict({"bucket": [last], "places": [places(packed)]})
                        packed = []
                    last = bucket
                    packed.append(row)
        if packed:
            yield pa.RecordBatch.from_pydict({"bucket": [last], "places": [places(packed)]})
        release_memory()

    return run


def _may_be_frequent(docs: DataFrame, least: int, bits: int) -> np.ndarray:
    """Bytes of a bit set with a place for each hash that occurs `least` times."""
    filled = (map_arrow(docs, _count_hashes(bits), "bucket long, hashes binary")
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_frequent_places(least, bits), "bucket long, places binary").toArrow())
    size = 1 << _bucket_and_rest(np.zeros(0, np.uint64), bits)[2] - 3
    out = np.zeros((1 << bits - 3) // size * size, np.uint8).reshape(-1, size)
    for bucket, places in zip(filled["bucket"].to_pylist(), filled["places"].to_pylist()):
        out[bucket] = np.frombuffer(places, np.uint8)
    return out.ravel()


def _words_of(found: Words) -> pa.Array:
    """All words as text, A-Z as a-z."""
    offsets = np.concatenate([[0], np.cumsum(found.end - found.begin)]).astype(np.int64)
    data = LOWER[found.data[_WORD_BYTES[found.data]]]
    return pa.LargeStringArray.from_buffers(len(found.hash), pa.py_buffer(offsets), pa.py_buffer(data))


def _count_phrases(frequent, bits: int):
    """Counts of these rows' phrases, each ended by a line break; a line break alone counts all words."""
    def passes(hashes: np.ndarray) -> np.ndarray:
        bucket, rest, width = _bucket_and_rest(hashes, bits)
        place = bucket << np.uint64(width) | rest & np.uint64((1 << width) - 1)
        return (frequent.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    blank, nothing, line_break = (pa.scalar(text, pa.large_string()) for text in (" ", "", "\n"))

    def run(rows: pa.Table) -> pa.Table:
        names, lang = _languages(rows)
        parts = []
        for found in words(rows["text"], _WORD_BYTES):
            text = _words_of(found)
            own = names.slice(found.first_text, found.n_texts)
            n_words = np.bincount(own.indices.to_numpy(), np.diff(found.offsets), len(names.dictionary)).astype(np.int64)
            parts.append(_counts(names.dictionary, np.zeros(len(n_words)), pa.array(["\n"] * len(n_words), pa.large_string()), n_words))
            for size, at, hashes in _phrases(found, lang[found.first_text:]):
                good = passes(hashes)
                hashes, first, counts = np.unique(hashes[good], return_index=True, return_counts=True)
                at = at[good][first]
                # Phrases that begin with the same two words are packed together.
                start = found.hash[at] if size == 1 else mix(found.hash[at] * np.uint64(BASE) + found.hash[at + 1])
                phrase = pc.binary_join_element_wise(*[text.take(pa.array(at + k)) for k in range(size)], blank)
                parts.append(_counts(own.dictionary.take(own.indices.take(pa.array(found.text[at]))), start % np.uint64(PACKS),
                                     pc.binary_join_element_wise(phrase, nothing, line_break), counts))
        return pa.concat_tables(parts)

    return run


def _counts(lang: pa.Array, pack: np.ndarray, phrase: pa.Array, n: np.ndarray) -> pa.Table:
    return pa.table({"lang": lang.cast(pa.large_string()), "pack": pack.astype(np.int32),
                     "phrase": phrase.cast(pa.large_string()), "n": n})


def _sums(parts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "pack", "phrase"]
    return pa.concat_tables(parts).group_by(keys).aggregate([("n", "sum")]).select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _pack_phrases(counts: pa.Table):
    """One row for each language and pack: its counts, lowest bytes first, and its sorted phrases, compressed."""
    counts = counts.sort_by([("pack", "ascending"), ("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
    lang, pack = counts["lang"].combine_chunks().dictionary_encode(), counts["pack"].to_numpy()
    data, ends = text_bytes(counts["phrase"])
    n, key = counts["n"].to_numpy(), pack * np.int64(len(lang.dictionary)) + lang.indices.to_numpy()
    cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
    codec, packed = pa.Codec("zstd"), []
    for a, b in zip(cuts[:-1], cuts[1:]):
        raw = n[a:b].view(np.uint8).reshape(-1, 8).T.tobytes() + data[ends[a]:ends[b]].tobytes()
        packed.append((b - a, len(raw), codec.compress(raw, asbytes=True)))
    rows, size, content = zip(*packed)
    yield from pa.table({"lang": lang.take(pa.array(cuts[:-1])).cast(pa.string()), "pack": pack[cuts[:-1]],
                         "phrases": pa.array(rows, pa.int64()), "size": pa.array(size, pa.int64()),
                         "content": pa.array(content, pa.binary())}).to_batches()


def _unpack_phrases(lang: str, pack: int, rows: int, size: int, content: bytes) -> pa.Table:
    raw = np.frombuffer(pa.Codec("zstd").decompress(content, size), np.uint8)
    n = np.ascontiguousarray(raw[:8 * rows].reshape(8, rows).T).view(np.int64).ravel()
    ends = np.append(0, np.flatnonzero(raw[8 * rows:] == ord("\n")) + 1)
    phrase = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(ends), pa.py_buffer(raw[8 * rows:]))
    return _counts(pa.repeat(lang, rows), np.full(rows, pack), phrase, n)


def _packed_counts(count):
    """Counts the phrases of a task's rows; what it holds is summed and sent whenever it grows too large."""
    def run(batches):
        parts = []
        for batch in batches:
            for part in slices(batch):
                parts.append(count(pa.Table.from_batches([part])))
                if sum(p.nbytes for p in parts) > HELD_BYTES:
                    parts = [_sums(parts)]
                    if parts[0].nbytes > HELD_BYTES // 2:
                        yield from _pack_phrases(parts.pop())
        if parts:
            yield from _pack_phrases(_sums(parts))
        release_memory()

    return run


def _summed_packs(batches):
    """The counted phrases of each language and pack, from rows sorted by these."""
    def result(parts: list[pa.Table]):
        out = _sums(parts)
        yield from pa.table({"lang": out["lang"].cast(pa.string()), "n": out["n"],
                             "phrase": pc.utf8_rtrim(out["phrase"], "\n").cast(pa.string())}).to_batches()

    last, parts, held = None, [], 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("lang", "pack", "phrases", "size", "content"))):
            if parts and row[:2] != last:
                yield from result(parts)
                parts, held = [], 0
            last = row[:2]
            parts.append(_unpack_phrases(*row))
            held += parts[-1].nbytes
            if held > HELD_BYTES and held > 2 * parts[0].nbytes:
                parts = [_sums(parts)]
                held = parts[0].nbytes
    if parts:
        yield from result(parts)
    release_memory()


def _possible_phrases(docs: DataFrame, least: int, bits: int) -> DataFrame:
    """(lang, w1, w2, w3, n): counts of all phrases that occur `least` times and of few others."""
    frequent = docs.sparkSession.sparkContext.broadcast(_may_be_frequent(docs, least, bits))
    packed = docs.mapInArrow(_packed_counts(_count_phrases(frequent, bits)),
                             "lang string, pack int, phrases long, size long, content binary")
    counts = (packed.repartition("lang", "pack").sortWithinPartitions("lang", "pack")
              .mapInArrow(_summed_packs, "lang string, n long, phrase string"))
    each = F.split(F.nullif("phrase", F.lit("")), " ")
    return counts.select("lang", *[F.get(each, F.lit(k)).alias(f"w{k + 1}") for k in range(LONGEST)], "n")


def count_phrases(docs: DataFrame, least: int, filter_bits: int = FILTER_BITS) -> DataFrame:
    """(lang, w1, w2, w3, n): every phrase of 1 to 3 words that occurs at least `least` times, the
    words that it lacks null, and a row without any words that counts all of the language's."""
    return _possible_phrases(docs, least, filter_bits).where((F.col("n") >= least) | F.col("w1").isNull())


def _lockstep(longer: DataFrame, shorter: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
    """`longer` with the count of the phrase of `shorter` that its words `keys` make, as `name`."""
    part = shorter.select("lang", *[F.col(own).alias(key) for key, own in keys.items()], F.col("n").alias(name))
    return longer.join(part.hint("merge"), ["lang", *keys])


def _score(l: Column, r: Column) -> Column:
    """floor(1000000 * n * n / (l * r)) in exact decimals; a part is as frequent as the whole, so
    the result is at most a million."""
    n, l, r = (c.cast("decimal(15,0)") for c in (F.col("n"), l, r))
    return F.call_function("div", n * n * F.lit(1_000_000).cast("decimal(7,0)"), l * r)


def _weakest_cut(cuts: list[tuple[str, str]]) -> Column:
    """The lowest-scoring cut, the first of equals."""
    return F.array_min(F.array(*[F.struct(_score(F.col(l), F.col(r)).alias("score"), F.lit(k).alias("cut"),
                                          F.col(l).alias("l"), F.col(r).alias("r")) for k, (l, r) in enumerate(cuts, 1)]))


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", least: int = 10,
                 top: int = 2000, covered_percent: int = 50, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Each language's `top` phrases of two or three words, best first.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all words
    of the language) and score = floor(1000000 * a * a / (l * r)), at the cut that scores lowest.
    Phrases lie within pieces between `. , ; : ! ?` and line ends, overlaps count, and A-Z count as
    a-z. A phrase needs `least` occurrences. It is left out if a longer one that contains it has
    `covered_percent` % of them. Equal scores are ranked by a, then by the phrase's bytes.
    Null languages are `und`, null texts are empty, repeated rows count each time, and an empty
    table gives an empty result. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    counts = stored(count_phrases(docs, least, filter_bits), "phrase-counts")
    n_words = [F.col(f"w{k}").isNotNull().cast("int") for k in range(1, LONGEST + 1)]
    of_size = [counts.where(sum(n_words[1:], n_words[0]) == size) for size in range(LONGEST + 1)]
    total, one, two, three = of_size

    # Prefix order, then suffix order: the parts of each phrase.
    three = _lockstep(_lockstep(three, two.drop("w3"), {"w1": "w1", "w2": "w2"}, "l2"), one, {"w1": "w1"}, "l1")
    three = _lockstep(_lockstep(three, two.drop("w3"), {"w2": "w1", "w3": "w2"}, "r1"), one, {"w3": "w1"}, "r2")
    two = _lockstep(_lockstep(two.drop("w3"), one, {"w1": "w1"}, "l1"), one, {"w2": "w1"}, "r1")
    # The most frequent extension by a word behind, and by a word before.
    behind = three.groupBy("lang", "w1", "w2").agg(F.max("n").alias("behind"))
    before = three.groupBy("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2")).agg(F.max("n").alias("before"))
    two = (two.join(behind.hint("merge"), ["lang", "w1", "w2"], "left")
           .join(before.hint("merge"), ["lang", "w1", "w2"], "left")
           .where(100 * F.coalesce(F.greatest("behind", "before"), F.lit(0)) < covered_percent * F.col("n")))

    found = two.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "n", _weakest_cut([("l1", "r1")]).alias("cut")) \
        .unionByName(three.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "n",
                                  _weakest_cut([("l1", "r1"), ("l2", "r2")]).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return found.join(total.select("lang", F.col("n").alias("words")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r",
        F.col("words").alias("n"), "cut.score")
