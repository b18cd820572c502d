"""Near-duplicate documents: a chosen-path set similarity join on word shingles.

Documents with equal shingle sets are one class first. Every class then walks down several
independent random trees: at each node it follows a few branches, each named by the class's
minwise shingle under that branch's hash. Similar sets choose the same branches, so they meet in
some leaf; unlike sets part after a few levels. Leaves are compared exhaustively on short
signatures, and every candidate pair is confirmed on the full shingle sets of the whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import map_arrow, stored
from citypulse.operators.components import connected_components
from citypulse.llm.hashing import BASE, mix, shingles, words

#: With 4 trees of 2 branches a level, a pair of similarity 0.8 meets in at least one tree with
#: probability 0.9999 (each tree: 0.94, as of a branching process with 1.6 shared children).
TREES, BRANCHES, LEVELS = 4, 2, 3
SIGNATURE = TREES * sum(BRANCHES ** k for k in range(1, LEVELS + 1))
#: About how many members of a leaf, or shingles of a cluster, one task holds; larger ones are spread
#: over such blocks.
BLOCK, BLOCK_SHINGLES = 2000, 2_000_000
#: Share of equal signature values from which a pair becomes a candidate. At a similarity of 0.8
#: the share of 56 values stays above this but for one pair in a million.
CANDIDATE = 0.5
#: About how many pairs of signatures are compared at once.
PAIRS = 1 << 17
#: Size of the filter that finds the texts to compare. What passes it wrongly is dropped by a join.
FILTER_BITS = 24

_FACTORS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def _describe(k: int):
    def run(rows: pa.Table) -> dict:
        out = {"id": rows["id"], "n_shingles": [], "k1": [], "k2": [], "signature": []}
        for found in words(rows["text"]):
            values, at = shingles(found, k)
            n = np.diff(at)
            full = np.flatnonzero(n)
            k1, k2 = np.zeros((2, found.n_texts), np.uint64)
            signature = np.zeros((found.n_texts, SIGNATURE), np.uint32)
            if len(full):
                starts = at[:-1][full]
                k1[full] = np.add.reduceat(mix(values), starts)
                k2[full] = np.add.reduceat(mix(values ^ np.uint64(BASE)), starts)
                for j, factor in enumerate(_FACTORS):
                    signature[full, j] = np.minimum.reduceat(values * factor, starts) >> np.uint64(24)
            out["n_shingles"].append(n.astype(np.int64))
            out["k1"].append(k1.view(np.int64))
            out["k2"].append(k2.view(np.int64))
            out["signature"] += [row.tobytes() for row in signature]
        return out | {c: np.concatenate(out[c]) for c in ("n_shingles", "k1", "k2")} | {
            "signature": pa.array(out["signature"], pa.binary())}

    return run


def _leaves(rows: pa.Table) -> dict:
    """The leaves of all trees that each class reaches: one row for each."""
    signature = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(rows.num_rows, SIGNATURE)
    signature, nodes, position = signature.astype(np.uint64), [], 0
    for tree in range(TREES):
        level = [np.full(rows.num_rows, tree + 1, np.uint64)]
        for _ in range(LEVELS):
            children = []
            for parent in level:
                for _ in range(BRANCHES):
                    children.append(mix(parent * np.uint64(BASE) + signature[:, position] + np.uint64(position << 40)))
                    position += 1
            level = children
        nodes += level
    return {"node": np.concatenate(nodes).view(np.int64), "id": np.tile(rows["id"].to_numpy(), len(nodes))}


def _visits(batches, read):
    """(probes, members) of each block, read from rows sorted by node, block, probe and id."""
    key, members = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        node, block, probe = (batch[c].to_numpy() for c in ("node", "block", "probe"))
        new = (node[1:] != node[:-1]) | (block[1:] != block[:-1]) | (probe[1:] != probe[:-1])
        cuts = np.flatnonzero(np.concatenate([[True], new, [True]]))
        for start, end in zip(cuts[:-1], cuts[1:]):
            if key != (node[start], block[start]):
                key, members = (node[start], block[start]), []
            part = read(batch.slice(start, end - start))
            if not probe[start]:
                members.append(part)
            elif members:
                yield part, members


def _pairs(found):
    """Record batches of the (ids, other ids, likeness) in `found`, many of them together."""
    waiting, size = [], 0
    for one, two, same in found:
        waiting.append((np.minimum(one, two), np.maximum(one, two), same.astype(np.int64)))
        size += len(one) + 1
        if size > 1 << 16:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], ["a", "b", "same"])
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*waiting)], ["a", "b", "same"])


def _likest(row: np.ndarray, group: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Where the likest pair of each row and group is."""
    order = np.lexsort((-same.astype(np.int64), group, row))
    row, group = row[order], group[order]
    return order[np.append(True, (row[1:] != row[:-1]) | (group[1:] != group[:-1]))[:len(row)]]


def _look_alikes(batches):
    """Pairs of a probe and a member of its block that share enough signature values, from rows sorted
    by node, block, probe and id: their rows, their places in these, and how many values they share.

    All blocks of a batch are compared at once, since most are small. Members come before the
    probes of their block, so those of the last block are carried over to the next batch.
    """
    carried = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if carried is None else pa.concat_tables([carried, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        node, block, probe = (rows[c].to_numpy() for c in ("node", "block", "probe"))
        signs = np.frombuffer(b"".join(rows["content"].to_pylist()), np.uint8).reshape(rows.num_rows, SIGNATURE)
        starts = np.flatnonzero(np.append(True, (node[1:] != node[:-1]) | (block[1:] != block[:-1])))
        members = np.add.reduceat(probe == 0, starts)
        own = np.flatnonzero(probe)
        group = np.searchsorted(starts, own, "right") - 1
        first, count = starts[group], members[group]
        ends = np.cumsum(count)
        at = 0
        while at < len(own):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] - count[at] + PAIRS, "right")))
            n = count[at:to]
            one = np.repeat(own[at:to], n)
            other = np.arange(len(one)) + np.repeat(first[at:to] - (np.cumsum(n) - n), n)
            same = (signs[one] == signs[other]).sum(1, dtype=np.uint8)
            near = np.flatnonzero(same >= CANDIDATE * SIGNATURE)
            yield rows, one[near], other[near], same[near]
            at = to
        carried = rows.slice(starts[-1], members[-1])


def _likest_predecessors(batches):
    """Pairs each class of a leaf with the likest one of those with smaller ids, if it looks alike."""
    def compare():
        for rows, own, other, same in _look_alikes(batches):
            ids = rows["id"].to_numpy()
            before = ids[other] < ids[own]
            own, other, same = own[before], other[before], same[before]
            best = _likest(own, np.zeros(len(own)), same)
            yield ids[other[best]], ids[own[best]], same[best]

    return _pairs(compare())


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same: each node with the smallest one that it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = at[:len(a)], at[len(a):]
    least, before = np.arange(len(nodes)), None
    while before is None or (least != before).any():
        before = least.copy()
        both = np.minimum(least[one], least[two])
        np.minimum.at(least, one, both)
        np.minimum.at(least, two, both)
        least = least[least]
    moved = np.flatnonzero(least != np.arange(len(nodes)))
    return nodes[least[moved]], nodes[moved]


def _similar_components(batches):
    """Links components that have look-alikes in each other in some leaf, no more than connect them."""
    def compare():
        for rows, own, other, _ in _look_alikes(batches):
            groups = rows["component"].to_numpy()
            a, b = groups[own], groups[other]
            a, b = _spanning(a[a != b], b[a != b])
            yield a, b, np.zeros(len(a))

    return _pairs(compare())


def _linked(k: int, percent: int):
    """Pairs each probe with the likest linked member of every other component, by full shingle sets."""
    def read(rows: pa.RecordBatch):
        sets = [v[a:b] for found in words(rows["content"]) for v, at in [shingles(found, k)] for a, b in zip(at[:-1], at[1:])]
        return rows["id"].to_numpy(), rows["component"].to_numpy(), sets

    def compare(batches):
        last = None
        for (own_ids, own_groups, own_sets), members in _visits(batches, read):
            if members is not last:
                last = members
                ids, groups = (np.concatenate([m[c] for m in members]) for c in (0, 1))
                sets = [one for m in members for one in m[2]]
                sizes = np.array([len(one) for one in sets])
                values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(values, kind="stable")
                values, owner = values[order], owner[order]
            for own, group, one in zip(own_ids, own_groups, own_sets):
                start, end = np.searchsorted(values, one), np.searchsorted(values, one, "right")
                count = end - start
                at = np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)
                both = np.bincount(owner[at], minlength=len(ids))
                other = np.flatnonzero((both > 0) & (100 * both >= percent * (len(one) + sizes - both)) & (groups != group))
                best = other[_likest(np.zeros(len(other)), groups[other], both[other])]
                yield ids[best], np.full(len(best), own), both[best]

    return lambda batches: _pairs(compare(batches))


def _rows_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Those of `rows` whose id may be among `ids`, found without moving any row: so a join with few of
    many texts does not shuffle all of them."""
    def marked(df: DataFrame) -> DataFrame:
        place = F.xxhash64("id").bitwiseAND((1 << FILTER_BITS) - 1)
        return df.withColumn("place", F.shiftright(place, 6)).withColumn(
            "mark", F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int")))

    known = marked(ids.select("id")).groupBy("place").agg(F.bit_or("mark").alias("marks"))
    return marked(rows).join(F.broadcast(known), "place").where(F.col("marks").bitwiseAND(F.col("mark")) != 0).select(*rows.columns)


def _compared(leaves: DataFrame, contents: DataFrame, groups: DataFrame | None, compare, block: int) -> DataFrame:
    """Pairs (a, b), a < b, that `compare` finds among classes of different components in a leaf.

    In each leaf the rows outside its largest component are compared with all rows, so a group that
    is linked already costs nothing. The members of a large leaf are spread over blocks, of a total
    `weight` of about `block`, and each such row visits all of them; before there are components,
    it visits its own block.
    """
    rows = leaves.withColumn("component", F.col("id")) if groups is None else leaves.join(
        groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = (rows.groupBy("node", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("weight")).groupBy("node")
             .agg(F.sum("weight").alias("size"), F.count("*").alias("components"),
                  F.max_by("component", F.struct("n", -F.col("component"))).alias("largest"))
             .where("components > 1").select("node", "largest", F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id", "node"), F.col("blocks")).cast("int")
    visited = F.array(own) if groups is None else F.sequence(F.lit(0), F.col("blocks") - 1)
    visits = F.concat(F.array(F.struct(own.alias("block"), F.lit(0).alias("probe"))), F.when(
        F.col("component") != F.col("largest"), F.transform(visited, lambda block: F.struct(
            block.alias("block"), F.lit(1).alias("probe")))).otherwise(F.array()))
    return _in_blocks(rows.join(sizes, "node").join(contents, "id")
                      .select("node", "id", "component", "content", F.explode(visits).alias("visit"))
                      .select("node", "visit.block", "visit.probe", "id", "component", "content"), compare)


def _in_blocks(rows: DataFrame, compare) -> DataFrame:
    return (rows.repartition("node", "block").sortWithinPartitions("node", "block", "probe", "id")
            .mapInArrow(compare, "a long, b long, same long"))


def _confirmed(pairs: DataFrame, contents: DataFrame, compare) -> DataFrame:
    """The pairs (a, b) that `compare` finds linked. Each text travels once, to the block of its `a`;
    an `a` of very many pairs has several blocks."""
    heads = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int")
    rows = pairs.join(heads, "a").select(F.col("a").alias("node"), block.alias("block"), F.lit(1).alias("probe"),
                                         F.col("b").alias("id"))
    rows = rows.union(heads.select("a", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), F.lit(0), "a"))
    return _in_blocks(rows.withColumn("component", F.col("id")).join(_rows_of(contents, rows), "id"), compare)


def _components(classes: DataFrame, docs: DataFrame, k: int, percent: int) -> DataFrame:
    """(node, component) of the classes that are linked with others.

    First each class is checked against its likest predecessor, which joins most of every group.
    Components that still have look-alikes in each other then form clusters. A class is in one
    cluster at most, where its full set is compared with those of all other components. So in the
    end every pair of look-alikes that share a leaf is in one component or was refused on full sets.
    """
    signs = classes.select("id", "signature")
    leaves = map_arrow(signs, _leaves, "node long, id long").repartition("node")  # one shuffle serves both uses
    shared = leaves.groupBy("node").count().where("count > 1").select("node")
    leaves = stored(leaves.join(shared, "node").withColumn("weight", F.lit(1)), "similar-leaves")
    short = stored(map_arrow(signs, lambda t: {"id": t["id"], "content": pa.array(
        [np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in t["signature"].to_pylist()], pa.binary())},
        "id long, content binary"), "short-signatures")

    texts, linked = docs.withColumnRenamed("text", "content"), _linked(k, percent)
    found = _compared(leaves, short, None, _likest_predecessors, BLOCK)
    pairs = stored(found.groupBy("b").agg(F.max_by("a", F.struct("same", -F.col("a"))).alias("a")).select("a", "b"),
                   "similar-pairs")
    links = stored(_confirmed(pairs, texts, linked).select("a", "b"), "first-links")
    groups = connected_components(links)

    similar = stored(_compared(leaves, short, groups, _similar_components, BLOCK).select("a", "b").distinct(), "similar-components")
    clusters = connected_components(similar).toDF("component", "cluster")
    members = (classes.select("id", F.col("n_shingles").alias("weight"))
               .join(groups.withColumnRenamed("node", "id"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")).join(clusters, "component")
               .select(F.col("cluster").alias("node"), "id", "weight"))
    members = stored(members, "similar-clusters")
    late = stored(_compared(members, _rows_of(texts, members), groups, linked, BLOCK_SHINGLES).select("a", "b").distinct(), "late-links")
    return groups if late.isEmpty() else connected_components(late.union(groups))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: id, n_shingles, component_id and kept.

    Two documents are linked if the Jaccard similarity of their sets of distinct
    `shingle_words`-word shingles is at least `percent` %; component_id is the smallest id
    reachable over links, kept is true for the document with that id. Words are separated by
    white space and compared with A-Z as a-z. A text with fewer words has its whole sequence as
    its one shingle; a text without words, or a null text, has none and links with nothing.
    Rows that repeat an id keep one row each and get the same component. Rows with a null id
    come back with n_shingles, a null component and kept = true. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = stored(map_arrow(docs, _describe(shingle_words),
                                 "id long, n_shingles long, k1 long, k2 long, signature binary"), "shingle-sets")
    sets = ["k1", "k2", "n_shingles"]
    classes = stored(described.where("id is not null and n_shingles > 0").groupBy(*sets)
                     .agg(F.min_by("signature", "id").alias("signature"), F.min("id").alias("id")), "set-classes")
    groups = _components(classes, docs, shingle_words, percent)
    named = (classes.join(groups, F.col("id") == F.col("node"), "left")
             .select(*sets, F.coalesce("component", "id").alias("component_id")))
    out = described.select("id", *sets).join(named, sets, "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """`docs` with one document of each group of near duplicates, that with the smallest id.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    groups = stored(near_duplicates(docs, id_column, **options).select(id_column, "kept"), "duplicate-groups")
    others = stored(groups.where("not kept").select(id_column).distinct(), "duplicate-ids")
    left = docs.join(others, id_column, "left_anti").select(*docs.columns)
    repeated = groups.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1")
    if repeated.isEmpty():
        return left
    named = F.col(id_column).isNotNull()
    return left.where(named).dropDuplicates([id_column]).unionByName(left.where(~named))
