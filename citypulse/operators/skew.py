"""Attaching per-key results back to rows when one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"


def attach_per_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "inner",
                   buckets: int = 32, spread_by: list[str] | None = None) -> DataFrame:
    """Joins `per_key` (at most one row per key) onto `rows`, spreading each key over `buckets`.

    Every row gets a salt from a hash of `spread_by` (all of its columns by default), and each
    per-key row is copied once per salt. A key with a third of all rows is then joined by
    `buckets` tasks instead of one, whatever plan the optimizer picks; the copied side grows
    only by `buckets` rows per key. Rows with a NULL key never match, as in a plain join.
    """
    spread = spread_by or rows.columns
    salted = rows.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets)).cast("int"))
    copies = per_key.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, [*keys, SALT], how).drop(SALT)
