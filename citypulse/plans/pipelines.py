"""Ingest, promotion, catalog and storage jobs over a folder of tables.

Each job writes under a fresh run folder inside the session's working root (the shared
`spark.checkpoint.dir` on a cluster), registers what it stores in the `process_data` database,
and returns what it stored, read back through the catalog or the files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citypulse.feeds import FEED_ORDER, FEEDS, VEHICLE_SCHEMA
from citypulse.operators import incidents, ticks, traffic, vehicles, zones
from citypulse.operators.messages import decode_payloads
from citypulse.reference_sql import date_sql, lat_sql, lon_sql, zone_sql
from citypulse.session import new_run_dir, utc_job
from citypulse.sinks import catalog
from citypulse.sinks.catalog import DEFAULT_DATABASE, create_database, register_table
from citypulse.sinks.files import export_files, export_jdbc, overwrite_partitions, with_event_date, write_partitioned
from citypulse.sources.tables import read_table, table_path
from citypulse.sources.topics import TopicSource
from citypulse.streaming.ingest import FeedLayout, ingest_feed, promote_tables, run_feeds


def _topic_source(tables_dir: str) -> TopicSource:
    return TopicSource(path=table_path(tables_dir, "feed_messages"))


def ingest(spark: SparkSession, tables_dir: str, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Both hops for one feed over the messages in `tables_dir`; returns the warehouse table."""
    layout = FeedLayout(new_run_dir(spark, f"ingest-{table}"))
    return ingest_feed(spark, table, _topic_source(tables_dir), layout, database, repoint=True)


@utc_job
def ingest_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle topic through both hops into process_data.vehicle."""
    return ingest(spark, tables_dir, "vehicle")


@utc_job
def ingest_gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GPS topic through both hops into process_data.gps."""
    return ingest(spark, tables_dir, "gps")


@utc_job
def ingest_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera topic through both hops into process_data.traffic."""
    return ingest(spark, tables_dir, "traffic")


@utc_job
def ingest_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather topic through both hops into process_data.weather."""
    return ingest(spark, tables_dir, "weather")


@utc_job
def ingest_emergency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident topic through both hops into process_data.emergency."""
    return ingest(spark, tables_dir, "emergency")


def _landing_report(spark: SparkSession, database: str, label: str) -> DataFrame:
    parts = []
    for table in FEED_ORDER:
        df = spark.table(f"`{database}`.`{table}`")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count("id").alias("n_with_id"),
            F.count_if(F.col("timestamp").isNull()).alias("n_null_timestamp"),
            F.min("timestamp").alias("min_timestamp"),
            F.max("timestamp").alias("max_timestamp")).select(F.lit(table).alias(label), "*"))
    return reduce(DataFrame.unionByName, parts)


@utc_job
def run_all_feeds(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """All five feeds through both hops in one application; what landed per feed."""
    layout = FeedLayout(new_run_dir(spark, "all-feeds"))
    run_feeds(spark, _topic_source(tables_dir), layout, FEED_ORDER, database, until_drained=True, repoint=True)
    return _landing_report(spark, database, "feed")


@utc_job
def promote_raw_to_warehouse(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Hop 2 over the given raw tables: stream each into its registered warehouse table."""
    layout = FeedLayout(new_run_dir(spark, "promote"))
    schemas: dict[str, StructType] = {}
    for table in FEED_ORDER:
        src = read_table(spark, tables_dir, table)
        src.write.mode("error").parquet(layout.raw_path(table))
        schemas[table] = src.schema
    promote_tables(spark, layout, schemas, database, repoint=True)
    parts = []
    for table in FEED_ORDER:
        df = spark.table(f"`{database}`.`{table}`")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_distinct_id"),
            F.count_if(F.col("id").isNull()).alias("n_null_id"),
            F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"))
            .select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


@utc_job
def warehouse_schema_merge(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Appends vehicle rows, then the wider vehicle_ext batch, to the vehicle warehouse table.

    The warehouse hop streams the raw folder into the table. When a batch with added columns
    lands in the raw folder, the hop restarts on the same checkpoints with the wider schema (a
    running stream's schema is fixed), the registered table gains the columns, and older files
    stay in place, reading NULL in the new columns. A changed type is refused.
    """
    layout = FeedLayout(new_run_dir(spark, "schema-merge"))
    vehicle = read_table(spark, tables_dir, "vehicle")
    wider = read_table(spark, tables_dir, "vehicle_ext")
    return append_with_new_columns(spark, layout, "vehicle", [vehicle, wider], database)


def append_with_new_columns(spark: SparkSession, layout: FeedLayout, table: str, batches: list[DataFrame],
                            database: str = DEFAULT_DATABASE) -> DataFrame:
    """Lands each batch in the raw folder and promotes it, widening the table as batches widen."""
    schema: StructType | None = None
    for batch in batches:
        if schema is None:
            schema = batch.schema
            batch.write.mode("append").parquet(layout.raw_path(table))
            promote_tables(spark, layout, {table: schema}, database, repoint=True)
            continue
        schema = catalog.widened(schema, batch.schema, table)
        batch.write.mode("append").parquet(layout.raw_path(table))  # only once its types are known to fit
        promote_tables(spark, layout, {table: schema}, database, repoint=True)
    return spark.table(f"`{database}`.`{table}`")


def register_feed_tables(spark: SparkSession, tables_dir: str, root: str,
                         database: str = DEFAULT_DATABASE) -> dict[str, str]:
    """Stores a copy of each feed table under `root` and registers it as an external table."""
    create_database(spark, database)
    names = {}
    for table in FEED_ORDER:
        target = f"{root}/{table}"
        df = read_table(spark, tables_dir, table)
        df.write.mode("error").parquet(target)
        names[table] = register_table(spark, database, table, df.schema, target, repoint=True)
    return names


@utc_job
def catalog_table_inventory(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Registers the five feed tables and lists them with their sizes through the catalog and SQL."""
    root = new_run_dir(spark, "inventory")
    register_feed_tables(spark, tables_dir, root, database)
    # Registering again at the same locations changes nothing.
    for table in FEED_ORDER:
        register_table(spark, database, table, spark.table(f"`{database}`.`{table}`").schema, f"{root}/{table}")
    listed = set(catalog.list_tables(spark, database))
    parts = [spark.sql(f"SELECT '{t}' AS table_name, CAST({len(spark.table(f'`{database}`.`{t}`').columns)} AS INT) "
                       f"AS n_columns, count(*) AS n_rows FROM `{database}`.`{t}`")
             for t in FEED_ORDER if t in listed]
    return reduce(DataFrame.unionByName, parts)


@utc_job
def catalog_sql_query(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Registers vehicle as `process_data.vehicle` and answers "when was each vehicle last seen"
    in SQL through that name."""
    create_database(spark, database)
    schema = read_table(spark, tables_dir, "vehicle").schema
    register_table(spark, database, "vehicle", schema, table_path(tables_dir, "vehicle"), repoint=True)
    return spark.sql(vehicles.VEHICLE_LAST_SEEN_SQL.format(table=f"`{database}`.`vehicle`"))


@utc_job
def vehicle_positions_silver(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Cleaned vehicle readings, one row per record id, stored and registered as a silver table.

    Redeliveries are identical rows, so any copy serves; `dropDuplicates` keeps one per id with
    a map-side combine before the shuffle.
    """
    from citypulse.functions.geo import with_position, with_zone

    root = new_run_dir(spark, "silver")
    v = read_table(spark, tables_dir, "vehicle").where(F.col("id").isNotNull()) \
        .select("id", "vehicle_id", "timestamp", "location", "speed").dropDuplicates(["id"])
    silver = with_zone(with_position(v)).select("id", "vehicle_id", "timestamp", "lat", "lon", "zone_lat",
                                                "zone_lon", "speed")
    silver.write.mode("error").parquet(f"{root}/vehicle_positions")
    create_database(spark, database)
    register_table(spark, database, "vehicle_positions", silver.schema, f"{root}/vehicle_positions", repoint=True)
    return spark.table(f"`{database}`.`vehicle_positions`")


# Sums that are stored beside the marts; two marts are derived from them, now and on every refresh.
MART_SUMS = {
    "speeds": lambda t: zones.vehicle_speeds_by_zone(t["vehicle"]),
    "conditions": lambda t: ticks.hourly_conditions(t["vehicle"], t["weather"], t["emergency"]),
}

MART_BUILDERS = {
    "avg_speed_by_zone": lambda t: zones.avg_speed_from_vehicles(t["speeds"]),
    "trip_paths": lambda t: vehicles.trip_paths(t["vehicle"]),
    "incident_trend": lambda t: incidents.incident_trend(t["emergency"]),
    "weather_traffic_summary": lambda t: ticks.conditions_from_hours(t["conditions"]),
    "traffic_density_hourly": lambda t: traffic.traffic_density_hourly(t["traffic"]),
}


@utc_job
def build_gold_marts(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE,
                     root: str | None = None) -> DataFrame:
    """Builds the five dashboard marts and stores each as a registered table, replacing earlier
    versions: each run writes new folders and then points the tables at them."""
    root = root or new_run_dir(spark, "gold")
    tables = {n: read_table(spark, tables_dir, n) for n in ["vehicle", "traffic", "weather", "emergency"]}
    create_database(spark, database)
    for name, build in MART_SUMS.items():
        build(tables).write.mode("overwrite").parquet(f"{root}/{name}")
        tables[name] = spark.read.parquet(f"{root}/{name}")
    parts = []
    for mart, build in MART_BUILDERS.items():
        df = build(tables)
        path = f"{root}/{mart}"
        df.write.mode("overwrite").parquet(path)
        register_table(spark, database, mart, df.schema, path, repoint=True)
        parts.append(spark.table(f"`{database}`.`{mart}`").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(mart).alias("mart"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


@utc_job
def export_marts_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports the speed-by-zone mart as CSV with a header and reads it back typed."""
    mart = zones.avg_speed_by_zone(read_table(spark, tables_dir, "vehicle"))
    path = f"{new_run_dir(spark, 'export')}/avg_speed_by_zone"
    export_files(mart, path, "csv")
    return spark.read.schema(mart.schema).option("header", "true").csv(path)


@utc_job
def export_jdbc_mart(spark: SparkSession, tables_dir: str, url: str | None = None,
                     table: str = "weather_traffic_summary", mode: str = "overwrite") -> DataFrame:
    """Loads the driving-conditions mart into a relational table and reads it back.

    Without `url` an embedded in-memory Derby database private to this process is used.
    """
    mart = ticks.weather_traffic_summary(*[read_table(spark, tables_dir, n)
                                           for n in ["vehicle", "weather", "emergency"]])
    props = {}
    if url is None:
        url = f"jdbc:derby:memory:{new_run_dir(spark, 'mart').rsplit('/', 1)[-1]};create=true"
        props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    export_jdbc(mart, url, table, mode, props)
    back = spark.read.jdbc(url, table, properties=props)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in mart.schema.fields])


@utc_job
def write_partitioned_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle readings stored partitioned by UTC event date, read back."""
    path = f"{new_run_dir(spark, 'by-date')}/vehicle"
    write_partitioned(with_event_date(read_table(spark, tables_dir, "vehicle")), path, "event_date")
    return spark.read.parquet(path)


@utc_job
def overwrite_day_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocesses days: vehicle_ext replaces exactly the date partitions it contains."""
    path = f"{new_run_dir(spark, 'reprocess')}/vehicle"
    write_partitioned(with_event_date(read_table(spark, tables_dir, "vehicle")), path, "event_date")
    fresh = read_table(spark, tables_dir, "vehicle_ext").select(*VEHICLE_SCHEMA.fieldNames())
    overwrite_partitions(with_event_date(fresh), path, "event_date")
    return spark.read.parquet(path)


@utc_job
def upsert_warehouse_by_id(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Merges newly decoded vehicle messages into the warehouse vehicle table by record id.

    Per id, the message with the latest arrival (then partition, then offset) wins; it replaces
    every target row with that id or is inserted. The merged table is written as a new version
    and the registered table is pointed at it in one catalog change, so readers see either the
    old or the new version. Rerunning with the same source gives the same table.
    """
    root = new_run_dir(spark, "upsert")
    create_database(spark, database)
    target_v0 = f"{root}/v0"
    read_table(spark, tables_dir, "vehicle").write.mode("error").parquet(target_v0)
    register_table(spark, database, "vehicle", VEHICLE_SCHEMA, target_v0, repoint=True)
    messages = read_table(spark, tables_dir, "feed_messages").where(F.col("topic") == "vehicle_data")
    source = decode_payloads(messages, VEHICLE_SCHEMA, keep=["timestamp", "partition", "offset"])
    source = source.toDF("arrival", "partition", "offset", *VEHICLE_SCHEMA.fieldNames())
    merged = merge_by_id(spark.table(f"`{database}`.`vehicle`"), source)
    target_v1 = f"{root}/v1"
    merged.write.mode("error").parquet(target_v1)
    register_table(spark, database, "vehicle", VEHICLE_SCHEMA, target_v1, repoint=True)
    return spark.table(f"`{database}`.`vehicle`")


def merge_by_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target rows whose id is not in `source` (and NULL-id rows), plus one winning source row per
    id: latest `arrival`, then higher `partition`, then higher `offset`."""
    cols = VEHICLE_SCHEMA.fieldNames()
    winners = (source.where(F.col("id").isNotNull())
               .groupBy("id")
               .agg(F.max(F.struct("arrival", "partition", "offset", *[F.col(c).alias(c) for c in cols if c != "id"]))
                    .alias("w"))
               .select("id", *[F.col(f"w.{c}").alias(c) for c in cols if c != "id"])
               .select(*cols))
    # Rows without an id always stay; they bypass the join, where NULL would be one hot key.
    no_id = target.where(F.col("id").isNull())
    kept = target.where(F.col("id").isNotNull()).join(winners.select("id"), "id", "left_anti")
    return no_id.select(*cols).unionByName(kept.select(*cols)).unionByName(winners)


# Reference SQL (DuckDB) of the jobs whose stored result can be stated from the input tables.
_VEHICLE_COLS = ", ".join(VEHICLE_SCHEMA.fieldNames())

VEHICLE_ROWS_SQL = "SELECT * FROM vehicle"

VEHICLE_BY_DATE_SQL = f"SELECT *, {date_sql('timestamp')} AS event_date FROM vehicle"

REPROCESSED_DAYS_SQL = f"""
WITH v AS (SELECT *, {date_sql("timestamp")} AS event_date FROM vehicle),
x AS (SELECT {_VEHICLE_COLS}, {date_sql("timestamp")} AS event_date FROM vehicle_ext)
SELECT * FROM v
WHERE (event_date IS NOT NULL AND event_date NOT IN (SELECT event_date FROM x WHERE event_date IS NOT NULL))
   OR (event_date IS NULL AND NOT EXISTS (SELECT 1 FROM x WHERE event_date IS NULL))
UNION ALL SELECT * FROM x
"""

WIDENED_VEHICLE_SQL = """
SELECT *, CAST(NULL AS INTEGER) AS batteryLevel, CAST(NULL AS DOUBLE) AS odometerKm FROM vehicle
UNION ALL SELECT * FROM vehicle_ext
"""

PROMOTED_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_distinct_id, "
    f"count(*) FILTER (WHERE id IS NULL) AS n_null_id, min(timestamp) AS min_timestamp, "
    f"max(timestamp) AS max_timestamp FROM {t}" for t in FEED_ORDER)

TABLE_INVENTORY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({len(FEEDS[t].columns)} AS INTEGER) AS n_columns, count(*) AS n_rows "
    f"FROM {t}" for t in FEED_ORDER)

VEHICLE_POSITIONS_SILVER_SQL = f"""
SELECT DISTINCT id, vehicle_id, timestamp, lat, lon, {zone_sql("lat")} AS zone_lat, {zone_sql("lon")} AS zone_lon, speed
FROM (SELECT *, {lat_sql("location")} AS lat, {lon_sql("location")} AS lon FROM vehicle WHERE id IS NOT NULL)
"""


def gold_marts_sql(mart_sql: dict[str, str]) -> str:
    """Row counts of the five marts, given each mart's own reference statement."""
    return " UNION ALL ".join(f"SELECT '{m}' AS mart, count(*) AS n_rows FROM ({mart_sql[m]})" for m in MART_BUILDERS)
