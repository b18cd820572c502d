"""File sinks: streaming appends, partitioned and partition-replacing writes, compaction, exports."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citypulse.functions.time import utc_date
from citypulse.session import new_run_dir
from citypulse.sinks import fs

_OWNER_PREFIX = "_citypulse_checkpoint_"


def _owner_marker(checkpoint: str) -> str:
    return _OWNER_PREFIX + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:20]


def claim_sink(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Ties a streaming sink folder to one checkpoint, refusing any other.

    A file sink keeps its own log of committed batches. Starting a fresh checkpoint on a folder
    that another checkpoint already wrote makes the new query's batch numbers collide with the
    old log, and its rows are silently dropped. So a new checkpoint on existing output is an
    error, and so is a second checkpoint on a claimed folder.
    """
    marker = _owner_marker(checkpoint)
    names = fs.list_names(spark, output)
    owners = [n for n in names if n.startswith(_OWNER_PREFIX)]
    if owners and marker not in owners:
        raise ValueError(f"sink {output} belongs to another checkpoint; refusing {checkpoint}")
    has_commits = bool(fs.list_names(spark, f"{checkpoint}/commits"))
    if "_spark_metadata" in names and not has_commits and not owners:
        raise ValueError(f"sink {output} already holds streamed output; a new checkpoint "
                         f"{checkpoint} on it would lose rows")
    if "_spark_metadata" in names and not has_commits and marker in owners:
        raise ValueError(f"checkpoint {checkpoint} was emptied while its sink {output} kept data")
    if not owners:
        fs.mkdirs(spark, output)
        fs.touch(spark, f"{output}/{marker}")


def start_append_stream(df: DataFrame, path: str, checkpoint: str, *, fmt: str = "parquet",
                        trigger: dict | None = None, query_name: str | None = None,
                        options: dict[str, str] | None = None,
                        partition_by: list[str] | None = None) -> StreamingQuery:
    """Appends a stream to a path table with its own checkpoint (exactly once for file sinks)."""
    claim_sink(df.sparkSession, path, checkpoint)
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """`df` written once into the shared working folder and read back, which cuts its lineage.

    A lost executor then costs a re-read instead of a recomputation, and several readers share
    one computation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_event_date(df: DataFrame, ts: str = "timestamp", name: str = "event_date") -> DataFrame:
    """Adds the UTC date of `ts` (NULL when `ts` is NULL)."""
    return df.withColumn(name, utc_date(F.col(ts)))


def _clustered(df: DataFrame, by: str, order_by: str | None) -> DataFrame:
    """Rows range-partitioned by (`by`, `order_by`): each task writes files for one or two
    partition values, and a value holding a large share of the rows (a busy day) is split over
    many tasks by time instead of landing in one. Files also come out clustered by time, which
    keeps their min/max statistics narrow for later filters."""
    # A row hash last, so rows tied on the leading keys (NULL times, say) still spread out.
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [F.col(by)] + ([F.col(order_by)] if order_by else []) + [spread]
    return df.repartitionByRange(*keys)


def write_partitioned(df: DataFrame, path: str, by: str = "event_date", mode: str = "error",
                      fmt: str = "parquet", order_by: str | None = "timestamp") -> None:
    """Writes one folder per value of `by`; NULL values go to Spark's default partition."""
    _clustered(df, by, order_by).write.format(fmt).mode(mode).partitionBy(by).save(path)


def overwrite_partitions(df: DataFrame, path: str, by: str = "event_date", fmt: str = "parquet",
                         order_by: str | None = "timestamp") -> None:
    """Replaces exactly the partitions whose values occur in `df`; other folders are untouched."""
    (_clustered(df, by, order_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(by).save(path))


def compact(spark: SparkSession, src: str, dst: str, target_bytes: int = 128 * 1024 * 1024,
            fmt: str = "parquet") -> int:
    """Rewrites the table at `src` as a snapshot at `dst` in files of about `target_bytes`.

    The source is only read: a live streaming sink and its checkpoint are left as they are, and
    only the files its log committed are read. Returns the number of files written. Files are
    merged without a shuffle (`coalesce`), since row order inside a table carries no meaning.
    """
    df = spark.read.format(fmt).load(src)
    # Spark's own statistics of the listed files; no request per file.
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_files = max(1, math.ceil(size / target_bytes))
    df.coalesce(n_files).write.format(fmt).mode("error").save(dst)
    return n_files


def export_files(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Exports a result for a BI tool, replacing any earlier export in `path`.

    CSV gets a header line, commas, UTF-8 and empty fields for NULL; doubles are written in
    their shortest exact form, so they read back unchanged.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("encoding", "UTF-8").option("sep", ",")
    writer.save(path)


def export_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
                properties: dict[str, str] | None = None) -> None:
    """Loads a result into a relational table in one write; `overwrite` replaces the table."""
    df.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})
