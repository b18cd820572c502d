"""Streaming jobs and publishing jobs over a folder of tables.

Streaming jobs read a feed table as a stream (everything present arrives in the first trigger),
run until what is available has been processed, and return their output table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.feeds import ENVELOPE_SCHEMA, FEED_ORDER, FEEDS
from citypulse.operators import journeys, quality
from citypulse.operators.messages import decode_payloads, json_encode_keyed
from citypulse.session import new_run_dir, utc_job
from citypulse.sinks.catalog import DEFAULT_DATABASE, create_database
from citypulse.sinks.files import start_append_stream, stored
from citypulse.sinks.topics import publish
from citypulse.sources.tables import read_table, read_table_stream, table_path
from citypulse.sources.topics import TopicSource
from citypulse.streaming import jobs


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    schema = read_table(spark, tables_dir, name).schema
    return read_table_stream(spark, table_path(tables_dir, name), schema)


@utc_job
def traffic_density_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly camera density on the traffic stream, each hour appended once the 2-minute watermark passes it."""
    root = new_run_dir(spark, "density-stream")
    q = jobs.traffic_density_stream(_stream(spark, tables_dir, "traffic"), f"{root}/out", f"{root}/checkpoint")
    jobs.run_bounded(q)
    return spark.read.parquet(f"{root}/out")


@utc_job
def stream_dedup_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle stream with redelivered records dropped by id, state bounded by the watermark, in a silver table."""
    root = new_run_dir(spark, "dedup-stream")
    q = start_append_stream(jobs.dedup_within_watermark(_stream(spark, tables_dir, "vehicle")),
                            f"{root}/silver", f"{root}/checkpoint", trigger={"availableNow": True})
    jobs.run_bounded(q)
    return spark.read.parquet(f"{root}/silver")


@utc_job
def stream_join_vehicle_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle and weather streams joined tick by tick, with watermarks bounding the join state."""
    root = new_run_dir(spark, "join-stream")
    joined = jobs.join_vehicle_weather(_stream(spark, tables_dir, "vehicle"), _stream(spark, tables_dir, "weather"))
    q = start_append_stream(joined, f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True})
    jobs.run_bounded(q)
    return spark.read.parquet(f"{root}/out")


@utc_job
def incident_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live incident counts per 10-minute window and type, emitted in update mode."""
    root = new_run_dir(spark, "incident-stream")
    table = jobs.ChangelogTable(f"{root}/changes", ["window_start", "type"])
    jobs.run_bounded(jobs.incident_counts_stream(_stream(spark, tables_dir, "emergency"), table,
                                                 f"{root}/checkpoint"))
    return table.current(spark)


@utc_job
def overdue_incident_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An alert for every incident that is still unresolved five minutes after it was first reported."""
    root = new_run_dir(spark, "overdue-incidents")
    jobs.run_bounded(jobs.overdue_incident_alerts(_stream(spark, tables_dir, "emergency"), f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out")


@utc_job
def avg_speed_by_zone_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed per zone kept up to date on the vehicle stream, exact distinct vehicles."""
    root = new_run_dir(spark, "zone-stream")
    table = jobs.ChangelogTable(f"{root}/changes", ["zone_lat", "zone_lon", "vehicle_id"])
    jobs.run_bounded(jobs.zone_vehicle_stream(_stream(spark, tables_dir, "vehicle"), table, f"{root}/checkpoint"))
    return jobs.zone_speed_mart(table.current(spark))


@utc_job
def vehicle_latest_state(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Current-state table per vehicle, upserted from the vehicle stream batch by batch."""
    root = new_run_dir(spark, "latest-state")
    create_database(spark, database)
    state = jobs.LatestStateTable(spark, root, database, "vehicle_latest_state")
    schema = read_table(spark, tables_dir, "vehicle").schema
    stream = read_table_stream(spark, table_path(tables_dir, "vehicle"), schema)
    jobs.run_bounded(jobs.latest_state_stream(stream, state, f"{root}/checkpoint"))
    return state.current()


@utc_job
def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest with validation: messages without a usable record go to a quarantine table, the
    rest land decoded in their raw tables; each micro-batch writes both sides idempotently."""
    root = new_run_dir(spark, "quarantine")
    source = TopicSource(path=table_path(tables_dir, "feed_messages"))
    q = quarantine_stream(spark, source, root)
    jobs.run_bounded(q)
    return read_quarantine(spark, root)


QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string, raw_value string"


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of a validating ingest rooted at `root`."""
    return spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/quarantine")


def read_validated(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The raw table `table` of a validating ingest rooted at `root`."""
    return spark.read.schema(FEEDS[table].schema).option("recursiveFileLookup", "true").parquet(f"{root}/raw/{table}")


def quarantine_stream(spark: SparkSession, source: TopicSource, root: str, trigger: dict | None = None,
                      max_files_per_trigger: int = 256):
    """Starts the validating ingest of the five feed topics into `root`.

    Each micro-batch is cached while it is routed to the quarantine and the five raw tables, so
    its size is bounded by `max_files_per_trigger`.
    """
    from citypulse.sources.tables import stream_location

    folder, pattern = stream_location(spark, source.path)
    reader = (spark.readStream.schema(ENVELOPE_SCHEMA).format(source.fmt)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    messages = reader.load(folder).where(F.col("topic").isin(*quality.FEED_TOPICS))

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = quality.with_key_fields(batch).withColumn("reason", quality.reject_reason())
        checked.persist()
        try:
            bad = checked.where(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "reason",
                F.when(F.col("value").isNotNull(), F.make_valid_utf8(F.col("value").cast("string"))).alias("raw_value"))
            bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch-{batch_id:010d}")
            good = checked.where(F.col("reason").isNull())
            for table in FEED_ORDER:
                feed = FEEDS[table]
                rows = decode_payloads(good.where(F.col("topic") == feed.topic), feed.schema)
                rows.write.mode("overwrite").parquet(f"{root}/raw/{table}/batch-{batch_id:010d}")
        finally:
            checked.unpersist()

    writer = (messages.writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(route)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


@utc_job
def json_encode_keyed_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle rows as keyed JSON messages in the topic format."""
    return json_encode_keyed(read_table(spark, tables_dir, "vehicle"), FEEDS["vehicle"].schema)


@utc_job
def publish_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes every row of the five feed tables to '<table>_data' and reads the topics back."""
    target = TopicSource(path=f"{new_run_dir(spark, 'publish')}/topics")
    parts = []
    for table in FEED_ORDER:
        msgs = json_encode_keyed(read_table(spark, tables_dir, table), FEEDS[table].schema)
        parts.append(msgs.select(F.lit(FEEDS[table].topic).alias("topic"), "key", "value"))
    publish(reduce(DataFrame.unionByName, parts), target)
    back = spark.read.schema(ENVELOPE_SCHEMA).parquet(target.path)
    return back.select("topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                       "partition", "offset")


@utc_job
def feed_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilds every journey step and writes the five feed tables it fans out into; returns the
    long form `topic, vehicle_id, step, timestamp, location, speed`."""
    root = new_run_dir(spark, "fan-out")
    rebuilt = stored(journeys.rebuild_steps(read_table(spark, tables_dir, "journey_steps")), "rebuilt-steps")
    for table in FEED_ORDER:
        journeys.feed_records(rebuilt, table).drop("step").write.mode("error").parquet(f"{root}/{table}")
    return journeys.feed_fan_out(rebuilt)


@utc_job
def replay_journeys_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replays recorded journeys as the five live feeds up to arrival, publishes them, and
    summarises each topic from the published messages."""
    target = TopicSource(path=f"{new_run_dir(spark, 'replay')}/topics")
    kept = stored(journeys.trip_until_arrival(journeys.rebuild_steps(read_table(spark, tables_dir, "journey_steps"))),
                  "replayed-steps")
    parts = []
    for table in FEED_ORDER:
        recs = journeys.feed_records(kept, table).drop("step")
        parts.append(json_encode_keyed(recs, FEEDS[table].schema)
                     .select(F.lit(FEEDS[table].topic).alias("topic"), "key", "value"))
    publish(reduce(DataFrame.unionByName, parts), target)
    back = spark.read.schema(ENVELOPE_SCHEMA).parquet(target.path)
    summary = []
    for table in FEED_ORDER:
        feed = FEEDS[table]
        decoded = decode_payloads(back.where(F.col("topic") == feed.topic), feed.schema)
        summary.append(decoded.agg(
            F.count(F.lit(1)).alias("n_messages"), F.countDistinct("vehicle_id").alias("n_vehicles"),
            F.min("timestamp").alias("first_event_time"), F.max("timestamp").alias("last_event_time"))
            .select(F.lit(feed.topic).alias("topic"), "*"))
    return reduce(DataFrame.unionByName, summary)


# Reference SQL (DuckDB) of the streaming jobs' final results, all input read in one trigger.
DEDUPLICATED_VEHICLE_SQL = "SELECT DISTINCT * FROM vehicle WHERE id IS NOT NULL"

VEHICLE_WEATHER_TICKS_SQL = """
SELECT v.vehicle_id, v.timestamp, v.id AS vehicle_row_id, v.speed, w.id AS weather_row_id, w.temperature,
       w.weatherCondition
FROM vehicle v JOIN weather w ON v.vehicle_id = w.vehicle_id AND v.timestamp = w.timestamp
"""

INCIDENT_COUNTS_SQL = """
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, type, count(*) AS n_incidents,
       count(*) FILTER (WHERE status = 'Active') AS n_active
FROM (SELECT type, status, time_bucket(INTERVAL 10 MINUTE, timezone('UTC', timestamp)) AS ws FROM emergency
      WHERE type IS NOT NULL AND type <> 'None' AND timestamp IS NOT NULL)
GROUP BY 1, 2, 3
"""
