"""Stored tables: a folder of tables named `<name>.parquet`, or any path Spark can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str, suffix: str = ".parquet") -> str:
    """Location of table `name` inside `tables_dir`."""
    return f"{tables_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of one stored table. Column pruning and filters reach the scan."""
    return spark.read.format(fmt).load(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams a stored table: the rows present now, then each file appended later.

    A file stream needs its schema up front; it is never inferred from data. When `path` is a
    streaming sink's folder, only files the sink committed are read.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, pattern = stream_location(spark, path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream watches a folder. A table stored as one file is streamed by watching its
    folder for files of that name."""
    from citypulse.sinks import fs

    if fs.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return folder or "/", name
    return path, None
