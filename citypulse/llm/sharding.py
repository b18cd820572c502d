"""Shards of bounded size by extendible hashing.

A directory is indexed by the leading bits of each row's hash. It begins as one bucket; only a
bucket over the byte limit is split on one more bit, until every shard fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.llm.common import stored

#: Bits by which cells are finer than shards would be if all were full, and bits of each later round.
SPARE_BITS, ROUND_BITS = 4, 10


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")


def _directory(rows: DataFrame, known: int, bits: int, limit: int) -> DataFrame:
    """For each cell (the first `bits` bits): depth and bytes of the shard that holds it.

    Depth is null for a cell that is still over the limit. Buckets at `known` bits are known to be
    too large, or are the root.
    """
    cells = rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    up = cells.withColumn("depth", F.explode(F.sequence(F.lit(known), F.lit(bits))))
    up = up.withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
    sizes = up.groupBy("depth", "bucket").agg(F.sum("n_bytes").alias("shard_bytes"))
    fitting = up.drop("n_bytes").join(sizes.where(F.col("shard_bytes") <= limit), ["depth", "bucket"])
    shallowest = fitting.groupBy("cell").agg(F.min(F.struct("depth", "shard_bytes")).alias("leaf"))
    return cells.join(shallowest, "cell", "left").select("cell", "leaf.depth", "leaf.shard_bytes")


def extendible_shards(rows: DataFrame, id_column: str, size: Column, limit_bytes: int) -> DataFrame:
    """One row per row of `rows`: id, n_bytes, shard, depth and shard_bytes.

    `shard` is the bucket's hash prefix in bits (empty for a single shard), `shard_bytes` what all
    its rows have by `size` (null counts as 0). All columns enter the hash, so rows that share an
    id spread over shards; wholly equal rows have equal hashes and are dealt out by count, as
    `PREFIX+n`. Only a single row over the limit makes a shard over the limit.
    """
    rows = stored(rows.select(F.col(id_column).alias("id"), F.coalesce(size.cast("long"), F.lit(0)).alias("n_bytes"),
                              F.xxhash64(*rows.columns).alias("hash")), "shard-sizes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    known, bits, done = 0, min(64, max(0, (total // limit_bytes).bit_length()) + SPARE_BITS), []
    while True:
        found = stored(_directory(rows, known, bits, limit_bytes), "shard-directory")
        placed = rows.withColumn("cell", _prefix(bits)).join(found, "cell")
        text = F.lpad(F.bin("hash"), 64, "0")
        done.append(placed.where("depth is not null").select(
            "id", "n_bytes", F.substring(text, F.lit(1), F.col("depth")).alias("shard"), "depth", "shard_bytes"))
        if found.where("depth is null").isEmpty():
            break
        rows = stored(placed.where("depth is null").select("id", "n_bytes", "hash"), "oversized-cells")
        if bits == 64:
            done.append(_equal_rows(rows, limit_bytes))
            break
        known, bits = bits, min(64, bits + ROUND_BITS)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("id", id_column)


def _equal_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Shards for rows with equal hashes: as many to a shard as fit, at least one."""
    counted = rows.groupBy("id", "n_bytes", "hash").agg(F.count("*").alias("n"))
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))))
    shards = counted.withColumn("each", each).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / F.col("each")) - 1)))
    here = F.least("each", F.expr("n - part * each"))
    return (shards.withColumn("here", here).repartition("hash", "id", "part")
            .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("here"))))
            .select("id", "n_bytes", F.concat(F.lpad(F.bin("hash"), 64, "0"), F.lit("+"), "part").alias("shard"),
                    F.lit(64).alias("depth"), (F.col("here") * F.col("n_bytes")).alias("shard_bytes")))


def write_shards(docs: DataFrame, shards: DataFrame, id_column: str, path: str) -> None:
    """Writes `docs` as one Parquet folder `shard=...` for each shard; ids must be unique."""
    placed = docs.join(shards.select(id_column, F.concat(F.lit("s"), "shard").alias("shard")), id_column)
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
