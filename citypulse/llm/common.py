"""Small helpers shared by the operators: table access, stored intermediates, hold-out rows."""

from __future__ import annotations

import ctypes
import os
import tempfile
import zipfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.sinks.files import stored

__all__ = ["bound_batches", "id_remainder", "map_arrow", "release_memory", "ship_package", "slices", "stored", "table", "with_columns"]

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends this package to the session's Python workers, once per application.

    The tasks' functions import it; `--py-files` or an installed copy would do as well.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = Path(__file__).resolve().parents[1]
    path = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{root.name}.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(path)
    _SHIPPED.add(context.applicationId)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def id_remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id's decimal text modulo `modulus`: a stable split of rows into folds."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % modulus


#: Most bytes that a function is given at once, unless one row has more.
SLICE_BYTES = 8 << 20


def slices(batch, limit: int = SLICE_BYTES):
    """An Arrow batch in consecutive parts of at most `limit` bytes, or of one row."""
    if batch.num_rows > 1 and batch.nbytes > limit:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half), limit)
        yield from slices(batch.slice(half), limit)
    elif batch.num_rows:
        yield batch


#: Most bytes of rows that Spark sends to a Python worker at once, unless one row has more.
BATCH_BYTES = 7 << 20


def bound_batches(spark: SparkSession) -> None:
    """Bounds the bytes of the batches that Python workers get, unless the session already does.

    By default a batch has 10,000 rows of any size, and the JVM holds several copies of it for each
    core outside its heap. The setting is read when a query runs, so it stays in the session.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(BATCH_BYTES))


def release_memory() -> None:
    """Gives freed memory back to the system. Python workers stay between tasks, several for each
    core, and would otherwise keep the largest amount that any of them ever used."""
    import pyarrow as pa

    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def map_arrow(df: DataFrame, function: Callable, schema: str, finish: Callable | None = None,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """`function(table)` over the rows, a slice of `slice_bytes` at a time; it returns a dict of columns.

    `finish()` is called when a task ends, to free what the function remembers: a worker lives on.
    """
    import pyarrow as pa

    ship_package(df.sparkSession)

    def run(batches):
        for batch in batches:
            for part in slices(batch, slice_bytes):
                yield from pa.table(function(pa.Table.from_batches([part]))).to_batches()
        if finish:
            finish()
        release_memory()

    return df.mapInArrow(run, schema)


def with_columns(df: DataFrame, added: str) -> str:
    """The schema of `df` with more columns, as text."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields), added])
