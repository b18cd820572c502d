"""A trie of conversation prefixes, with totals over every subtree, built by halving its height.

A trie of height 2h is an upper trie of height h and, below each of its deepest prefixes, a lower
trie of height h. Cutting every part in halves again ends at single turns. All parts of one height
are handled by one Spark job: going up from single turns, each prefix of a lower part is named by
the cut prefix above it and its own name, and then the totals of the lower tries are grafted onto
the path above their cut. So the number of jobs grows with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.llm.common import ship_package, stored

#: Name of the root.
_ROOT = b""
_WORDS = r"[^\x20\x09-\x0D]+"


def _name(*parts: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _named_prefixes(turns: DataFrame, heights: list[int]) -> DataFrame:
    """Each turn with `node`, the name of the conversation up to it, and `parent`, that before it.

    One pass over each conversation in order: at every height, the turns below a cut take the name
    that the turn at the cut has by then.
    """
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    role = F.encode("role", "UTF-8")
    own = _name(F.encode(F.octet_length(role).cast("string"), "UTF-8"), F.lit(b":"), role, F.encode("text", "UTF-8"))
    turns = turns.select("conv_id", "depth", own.alias("node"), F.regexp_count("text", F.lit(_WORDS)).alias("words"))
    for h in heights:
        at = F.col("depth") % (2 * h)
        turns = turns.withColumn("cut", F.last(F.when(at == h, F.col("node")), ignorenulls=True).over(so_far))
        below = (at > h) | (at == 0)
        turns = turns.withColumn("node", F.when(below, _name("cut", "node")).otherwise(F.col("node")))
    return turns.withColumn("parent", F.lag("node", 1).over(in_order)).drop("cut") \
        .withColumn("parent", F.coalesce("parent", F.lit(_ROOT)))


def _with_subtree_totals(nodes: DataFrame, paths: DataFrame, heights: list[int], totals: list[str]) -> DataFrame:
    """`nodes` (from depth 1) with each of `totals` summed over the node's subtree.

    At each height, the totals of the lower tries below a cut are added to all nodes on the path
    from the top of the upper trie down to the cut.
    """
    for h in heights:
        below = nodes.where((F.col("depth") > h) & ((F.col("depth") - 1) % (2 * h) == h))
        grafts = below.groupBy("parent").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                             *[F.sum(t).alias(t) for t in totals])
        part = F.floor((F.col("depth") - 1) / h)
        above = (grafts.withColumn("part", part - 1).drop("depth")
                 .join(paths.select("conv_id", part.alias("part"), "node"), ["conv_id", "part"])
                 .groupBy("node").agg(*[F.sum(t).alias(f"more_{t}") for t in totals]))
        nodes = nodes.join(above, "node", "left")
        nodes = stored(nodes.select(*[c for c in nodes.columns if c not in totals and not c.startswith("more_")], *[
            (F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in totals]), "grafted-totals")
    return nodes


def _digests(batches):
    """SHA-256 of each node's comma-joined ids, from rows sorted by node and id."""
    node, digest, done = None, None, []

    def ready(done):
        return pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done])],
                                          ["node", "ends_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch["node"].dictionary_encode()
        index, ids = names.indices.to_numpy(), batch["conv_id"].to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1], [True]]))
        for a, b in zip(edges[:-1], edges[1:]):
            name = names.dictionary[int(index[a])].as_py()
            text = ",".join(map(str, ids[a:b].tolist())).encode()
            if name == node:
                digest.update(b"," + text)
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(text)
        if len(done) > 10_000:
            yield ready(done)
            done = []
    if digest is not None:
        yield ready([*done, (node, digest.hexdigest())])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): turns numbered from 1 in the order of `turn`, null first, then
    of role and text; a null role or text becomes empty."""
    filled = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return filled.select("conv_id", F.row_number().over(in_order).alias("depth"), "role", "text")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, from the root, which has no turns.

    `turns` has conv_id, depth (1, 2, ... within a conversation), role and text, none of them null;
    `conv_ids` has the integer conv_id of every conversation, also of those without turns. Repeated
    ids count once. Columns, about the conversations that begin so: conv_id (the smallest), depth,
    parent_conv_id (that of the beginning one turn shorter), n_convs, n_children, n_leaves (endings
    without continuation in the subtree), saved_tokens (words that need not be processed again when
    the subtree's prefixes are shared) and ends_sha256 (of the ids that end here, ascending, joined
    by commas). No conversations give no rows. Other columns are ignored.

    The ids that end at one node are hashed as a stream in one task, since a hash has an order; only
    the ids pass through it.
    """
    ship_package(turns.sparkSession)
    deepest = turns.agg(F.max("depth")).first()[0] or 0
    heights = [1 << k for k in range(max(0, deepest - 1).bit_length())]
    prefixes = stored(_named_prefixes(turns, heights), "named-prefixes")

    nodes = prefixes.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"))
    children = nodes.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = stored(nodes.select("node", "parent", "depth", "conv_id", "n_convs", "n_children",
                                (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "prefix-nodes")
    nodes = _with_subtree_totals(nodes, prefixes, heights, ["n_leaves", "saved_tokens"])

    all_ids = conv_ids.select("conv_id").distinct()
    top = nodes.where("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
                                       F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    top = top.withColumn("n_leaves", F.coalesce("n_leaves", F.lit(1)))
    whole = all_ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = whole.withColumn("node", F.lit(_ROOT)).join(top.withColumn("node", F.lit(_ROOT)), "node").select(
        "node", F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs", "n_children",
        "n_leaves", "saved_tokens")
    nodes = nodes.select(*root.columns).unionByName(root)

    last = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = all_ids.join(last, "conv_id", "left").select(F.coalesce("node", F.lit(_ROOT)).alias("node"), F.col("conv_id").cast("long"))
    ends = (ends.repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(_digests, "node binary, ends_sha256 string"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(ends, "node", "left").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv_id").cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
