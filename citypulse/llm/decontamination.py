"""Benchmark decontamination with a generalised suffix automaton of the benchmark's items.

The automaton holds every run of words that occurs in some item. Documents are streamed through
it word by word; it tracks the longest run ending at each word that an item contains, and so
finds every window of an item inside a document in one pass, whatever the number of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import map_arrow, release_memory, ship_package, slices, stored
from citypulse.llm.hashing import ALPHANUMERIC, words

#: Text bytes of the items that one automaton holds; more items take more passes over the documents.
ITEM_BLOCK_BYTES = 8 << 20


class ItemAutomaton:
    """Suffix automaton over the word hashes of several items.

    States are numbered; `step[s]` maps a word to the next state, `link[s]` leads to the state of
    the longest suffix that occurs in more places, `longest[s]` is the length of the longest run.
    """

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.step: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        ends: dict[int, set[str]] = {}
        short: dict[int, set[tuple[int, str]]] = {}
        for name, sequence in items:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        for name, sequence in items:
            state, length = 0, 0
            for position, word in enumerate(sequence, 1):
                state, length = self.step[state][word], length + 1
                if position >= window:
                    while self.longest[self.link[state]] >= window:
                        state = self.link[state]
                    length = min(length, self.longest[state])
                    ends.setdefault(state, set()).add(name)
            if 0 < len(sequence) < window:
                short.setdefault(state, set()).add((len(sequence), name))
        self.items_at = ends
        self.short_at = short
        self.shortest = min([window, *(len(s) for _, s in items if s)])
        self.vocabulary = np.unique(np.array([w for _, s in items for w in s], np.uint64))

    def _extend(self, last: int, word: int) -> int:
        """Appends `word` to the item whose words so far lead to state `last`."""
        step, link, longest = self.step, self.link, self.longest
        if (known := step[last].get(word)) is not None and longest[known] == longest[last] + 1:
            return known
        new = None
        if known is None:
            new = self._add({}, longest[last] + 1)
            at = last
            while at != -1 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at == -1:
                link[new] = 0
                return new
            known = step[at][word]
        else:
            at = last
        if longest[known] != longest[at] + 1:
            copy = self._add(dict(step[known]), longest[at] + 1)
            link[copy], link[known] = link[known], copy
            while at != -1 and step[at].get(word) == known:
                step[at][word] = copy
                at = link[at]
            known = copy
        if new is None:
            return known
        link[new] = known
        return new

    def _add(self, step: dict[int, int], longest: int) -> int:
        self.step.append(step)
        self.link.append(0)
        self.longest.append(longest)
        return len(self.step) - 1

    def occurrences(self, sequence: list[int]) -> list[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of every item window inside `sequence`."""
        found, state, length = [], 0, 0
        for position, word in enumerate(sequence, 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.longest[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            at = state
            while at > 0:
                if self.longest[self.link[at]] < self.window <= length and self.window <= self.longest[at]:
                    found.append((position - self.window, position, self.items_at[at]))
                for size, name in self.short_at.get(at, ()):
                    if size <= length:
                        found.append((position - size, position, {name}))
                at = self.link[at]
        return found


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> ItemAutomaton:
    texts = pa.array([text for _, text in items], pa.large_string())
    sequences = [found.hash[a:b].tolist() for found in words(texts, ALPHANUMERIC)
                 for a, b in zip(found.offsets[:-1], found.offsets[1:])]
    return ItemAutomaton([(name, s) for (name, _), s in zip(items, sequences)], window)


def _scan(shared, window: int):
    """Per document: its word count, and the spans and items of the windows it holds."""
    def run(batches):
        automaton = _automaton(shared.value, window)
        known = automaton.vocabulary
        for batch in (part for whole in batches for part in slices(whole)):
            out = {"n_words": [], "spans": [], "items": []}
            for found in words(batch["text"], ALPHANUMERIC):
                if len(known):
                    place = np.searchsorted(known, found.hash).clip(max=len(known) - 1)
                    inside = known[place] == found.hash
                else:
                    inside = np.zeros(len(found.hash), bool)
                # Only runs of benchmark words can hold a window: find those that are long enough.
                breaks = np.ones(len(inside) + 1, bool)
                breaks[1:-1] = (inside[1:] != inside[:-1]) | (found.text[1:] != found.text[:-1])
                edges = np.flatnonzero(breaks)
                long = inside[edges[:-1]] & (np.diff(edges) >= automaton.shortest) if len(inside) else []
                spans: dict[int, list] = {}
                items: dict[int, set] = {}
                for a, b in zip(edges[:-1][long].tolist(), edges[1:][long].tolist()):
                    for first, last, names in automaton.occurrences(found.hash[a:b].tolist()):
                        doc = int(found.text[a])
                        items.setdefault(doc, set()).update(names)
                        own = spans.setdefault(doc, [])
                        begin, end = a + first, a + last
                        while own and own[-1][1] >= begin:
                            begin = min(begin, own.pop()[0])
                        own.append((begin, end))
                for doc in range(found.n_texts):
                    start, at = int(found.offsets[doc]), int(found.at[doc])
                    out["n_words"].append(int(found.offsets[doc + 1]) - start)
                    out["spans"].append([{"first_word": a - start, "end_word": b - start,
                                          "first_byte": int(found.begin[a]) - at, "end_byte": int(found.end[b - 1]) - at}
                                         for a, b in spans.get(doc, ())])
                    out["items"].append(sorted(items.get(doc, ())))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(out["n_words"], pa.int64()), pa.array(out["spans"], _SPANS_ARROW),
                 pa.array(out["items"], pa.list_(pa.string()))], ["id", "n_words", "spans", "items"])
        release_memory()

    return run


_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPANS_ARROW = pa.list_(pa.struct([(f, pa.int64()) for f in _FIELDS]))
_SPANS = f"array<struct<{','.join(f'{f}:bigint' for f in _FIELDS)}>>"


def _item_blocks(items: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in blocks of bounded size, fetched one after the other; at least one block."""
    block, size, any_yet = [], 0, False
    for row in items.toLocalIterator():
        block.append((row.id, row.text))
        size += len(row.text)
        if size >= ITEM_BLOCK_BYTES:
            yield tuple(block)
            block, size, any_yet = [], 0, True
    if block or not any_yet:
        yield tuple(block)


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", window: int = 13, percent: int = 5) -> DataFrame:
    """Per row of `docs`: id, n_words, spans, items, n_hit and contaminated.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z compared as a-z. A
    window is `window` consecutive words of one item; an item of fewer words is one window. A
    word of a document is hit if it lies inside an occurrence of any window; `spans` holds the
    merged runs of hit words with their byte ranges, `items` the ids (as text) of the items whose
    windows occur. A document is contaminated if at least `percent` % of its words are hit. Null
    texts, on either side, have no words. Rows that repeat an id, or have none, each get their own
    result. Columns of `docs` beside id and text are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    listed = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("id"),
                          F.coalesce("text", F.lit("")).alias("text"))
    blocks = [spark.sparkContext.broadcast(block) for block in _item_blocks(listed)]
    if len(blocks) > 1:  # several results for each row: its number tells which belong together
        texts = stored(texts.select(F.struct(F.monotonically_increasing_id().alias("row"), "id").alias("id"), "text"), "texts")
    id_type = texts.schema["id"].dataType.simpleString()
    passes = [texts.mapInArrow(_scan(block, window), f"id {id_type}, n_words long, spans {_SPANS}, items array<string>")
              for block in blocks]
    found = passes[0] if len(passes) == 1 else _merge_passes(passes).withColumn("id", F.col("id.id"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    return (found.withColumn("n_hit", n_hit)
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
            .withColumnRenamed("id", id_column))


def _merge_spans(rows: pa.Table) -> dict:
    merged = []
    for spans in rows["spans"].to_pylist():
        own = []
        for span in sorted(spans, key=lambda x: (x["first_word"], x["end_word"])):
            if own and own[-1]["end_word"] >= span["first_word"]:
                if span["end_word"] > own[-1]["end_word"]:
                    own[-1] |= {"end_word": span["end_word"], "end_byte": span["end_byte"]}
            else:
                own.append(span)
        merged.append(own)
    return {"id": rows["id"], "n_words": rows["n_words"], "spans": pa.array(merged, _SPANS_ARROW),
            "items": rows["items"]}


def _merge_passes(passes: list[DataFrame]) -> DataFrame:
    """One row per document from the results of several item blocks, overlapping spans joined."""
    every = passes[0]
    for found in passes[1:]:
        every = every.union(found.where(F.size("spans") > 0))
    every = every.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return map_arrow(every, _merge_spans, every.schema)


def _with_row_hash(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a hash of each row's values, under a name that no column has."""
    row = "row_hash"
    while row in docs.columns:
        row += "_"
    return docs.withColumn(row, F.xxhash64(*docs.columns)), row


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """`docs` without its contaminated documents; all other rows and columns stay as they are."""
    keyed, row = _with_row_hash(docs)
    found = find_contamination(keyed, items, row, **options)
    bad = stored(found.where("contaminated").select(row).distinct(), "contaminated-rows")
    return keyed.join(bad, row, "left_anti").drop(row)


def remove_passages(docs: DataFrame, items: DataFrame, text_column: str = "text", longest: int = 0,
                    coverage: int = 100, **options) -> DataFrame:
    """`docs` without the benchmark passages in their texts; all rows and other columns stay.

    A passage is a merged run of words in item windows, as `find_contamination` finds them. It goes
    if it has more than `longest` words, or if such passages make up over `coverage` % of the
    document's words; the text around it stays as it is. Null and empty texts stay too.
    """
    keyed, row = _with_row_hash(docs)
    found = find_contamination(keyed, items, row, text_column, **options)
    too_much = 100 * F.col("n_hit") > coverage * F.col("n_words")
    cut = F.filter("spans", lambda s: too_much | (s["end_word"] - s["first_word"] > longest))
    spans = row + "_spans"
    cuts = stored(found.select(row, cut.alias(spans)).where(F.size(spans) > 0).dropDuplicates([row]), "passages")
    raw = F.encode(F.col(text_column), "UTF-8")

    def piece(start: Column, end: Column) -> Column:
        return F.substring(raw, start.cast("int") + 1, (end - start).cast("int"))

    # What lies before each passage, from the end of the one before it, then what follows the last.
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end_byte"]))
    starts = F.concat(F.transform(spans, lambda s: s["first_byte"]), F.array(F.octet_length(raw).cast("long")))
    kept = F.aggregate(F.zip_with(ends, starts, piece), F.lit(b""), lambda text, part: F.concat(text, part))
    text = F.when(F.col(spans).isNull(), F.col(text_column)).otherwise(F.decode(kept, "UTF-8"))
    return keyed.join(cuts, row, "left").withColumn(text_column, text).select(*docs.columns)
