"""The warehouse catalog: a database of external tables over stored folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citypulse.feeds import ddl

DEFAULT_DATABASE = "process_data"


def create_database(spark: SparkSession, database: str = DEFAULT_DATABASE,
                    location: str | None = None) -> None:
    """Creates the warehouse database if it is missing."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Storage location of a registered table, None if it is not registered."""
    if not spark.catalog.tableExists(f"`{database}`.`{table}`"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`").collect()
    for row in rows:
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _same_location(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        p = p.rstrip("/")
        return p[len("file:"):] if p.startswith("file:") else p
    return norm(a).lstrip("/") == norm(b).lstrip("/")


def register_table(spark: SparkSession, database: str, table: str, schema: StructType,
                   location: str, fmt: str = "parquet", repoint: bool = False) -> str:
    """Registers `location` as the external table `database.table` with an explicit schema.

    Registering again with the same location changes nothing. A table already registered at
    another location is an error, unless `repoint` moves it (used when a job publishes a new
    snapshot). The table is refreshed so readers see every committed file.
    """
    name = f"`{database}`.`{table}`"
    current = table_location(spark, database, table)
    if current is None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING {fmt} "
                  f"LOCATION '{location}'")
    elif not _same_location(current, location):
        if not repoint:
            raise ValueError(f"{database}.{table} is registered at {current}, not {location}")
        if spark.table(name).schema == schema:
            # One catalog change: readers see the old files or the new ones, never a mix.
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            # An external table: dropping the entry leaves its files in place.
            spark.sql(f"DROP TABLE {name}")
            spark.sql(f"CREATE TABLE {name} ({ddl(schema)}) USING {fmt} LOCATION '{location}'")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def widened(schema: StructType, other: StructType, table: str) -> StructType:
    """`schema` with the columns that only `other` has behind it; a changed type is refused."""
    have = {f.name: f.dataType for f in schema.fields}
    for f in other.fields:
        if f.name in have and have[f.name] != f.dataType:
            raise ValueError(f"column {f.name} of {table} is {have[f.name].simpleString()}; "
                             f"refusing to change it to {f.dataType.simpleString()}")
    return StructType([*schema.fields, *(f for f in other.fields if f.name not in have)])


def add_columns(spark: SparkSession, database: str, table: str, wider: StructType) -> list[str]:
    """Widens a registered table to `wider`, adding only new columns.

    Columns keep their order and types; a changed type of an existing column is refused.
    Rows stored before read NULL in the added columns. Returns the added column names.
    """
    current = spark.table(f"`{database}`.`{table}`").schema
    added = widened(current, wider, f"{database}.{table}").fields[len(current.fields):]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE `{database}`.`{table}` ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(f"{database}.{table}")
    return [f.name for f in added]


def list_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> list[str]:
    """Names of the permanent tables of `database`, lower case."""
    return sorted(t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary)


def read_registered(spark: SparkSession, database: str, table: str) -> DataFrame:
    return spark.table(f"`{database}`.`{table}`")
