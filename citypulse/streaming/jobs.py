"""Stateful streaming jobs on the feed tables.

Each job takes a stream of feed rows (for example `sources.read_table_stream` over a raw table)
and a folder for its output and checkpoint. `run_bounded` drives a job over what is available
now and stops, which is how a scheduled run or a test uses them; the same query objects run
continuously with a processing-time trigger.

State is kept bounded: every aggregation is keyed by an event-time window behind a 2-minute
watermark, or by a bounded key (zone x vehicle), and exact distinct counts are computed by
chaining two aggregations instead of keeping sets of ids in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from citypulse.functions.geo import positioned_rows, with_zone
from citypulse.functions.text import is_real_incident
from citypulse.operators.vehicles import latest_reading, merge_latest, state_rows
from citypulse.sinks import fs
from citypulse.sinks.catalog import register_table
from citypulse.sinks.files import claim_sink, start_append_stream
from citypulse.streaming.ingest import WATERMARK_DELAY


def run_bounded(query: StreamingQuery) -> None:
    """Waits for an availableNow query to finish and raises if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def traffic_density_stream(traffic: DataFrame, out_path: str, checkpoint: str,
                           trigger: dict | None = None, length: str = "1 hour") -> StreamingQuery:
    """Hourly sightings and exact distinct vehicles per camera, appended once each hour closes.

    Stage one counts per (hour, camera, vehicle); stage two folds those into (hour, camera).
    Both stages are windowed behind the watermark, so state holds only open hours, and no set of
    vehicle ids is ever kept.
    """
    per_vehicle = (traffic.where(F.col("timestamp").isNotNull() & F.col("camera_id").isNotNull())
                   .withWatermark("timestamp", WATERMARK_DELAY)
                   .groupBy(F.window("timestamp", length).alias("w"), "camera_id", "vehicle_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_camera = (per_vehicle.groupBy(F.window(F.window_time("w"), length).alias("window"), "camera_id")
                  .agg(F.sum("n").alias("n_sightings"), F.count("vehicle_id").alias("n_vehicles"))
                  .select(F.col("window.start").alias("hour"), "camera_id",
                          F.col("n_sightings").cast("bigint").alias("n_sightings"), "n_vehicles"))
    return start_append_stream(per_camera, out_path, checkpoint, trigger=trigger or {"availableNow": True})


def dedup_within_watermark(vehicle: DataFrame) -> DataFrame:
    """Redelivered records dropped by id; state for an id expires with the 2-minute watermark."""
    return (vehicle.where(F.col("id").isNotNull())
            .withWatermark("timestamp", WATERMARK_DELAY)
            .dropDuplicatesWithinWatermark(["id"]))


def join_vehicle_weather(vehicle: DataFrame, weather: DataFrame) -> DataFrame:
    """Stream-stream inner join of ticks; the event time is a join key, so both sides' state is
    dropped once the watermarks pass it."""
    v = (vehicle.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
         .withWatermark("timestamp", WATERMARK_DELAY)
         .select("vehicle_id", "timestamp", F.col("id").alias("vehicle_row_id"), "speed"))
    w = (weather.where(F.col("vehicle_id").isNotNull() & F.col("timestamp").isNotNull())
         .withWatermark("timestamp", WATERMARK_DELAY)
         .select(F.col("vehicle_id").alias("w_vehicle_id"), F.col("timestamp").alias("w_timestamp"),
                 F.col("id").alias("weather_row_id"), "temperature", "weatherCondition"))
    joined = v.join(w, (F.col("vehicle_id") == F.col("w_vehicle_id"))
                    & (F.col("timestamp") == F.col("w_timestamp")), "inner")
    return joined.select("vehicle_id", "timestamp", "vehicle_row_id", "speed", "weather_row_id",
                         "temperature", "weatherCondition")


class ChangelogTable:
    """A keyed table maintained from an update-mode stream.

    Each micro-batch's changed rows are written to their own folder `batch_id=<n>` (a rerun of
    the same batch overwrites it, so retries are idempotent). The current table is the row of
    the latest batch for each key; without any batch it is empty.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys
        self.schema: StructType | None = None

    def maintain(self, changes: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Starts storing the changes that `changes` emits; the folder belongs to one checkpoint."""
        claim_sink(changes.sparkSession, self.path, checkpoint)
        self.schema = changes.schema
        return (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(self.write_batch).trigger(**(trigger or {"availableNow": True})).start())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path))

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row per key, as one aggregation combined map-side."""
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(StructType([*self.schema.fields, StructField("batch_id", LongType())]))
        changes = reader.parquet(self.path)
        cols = [c for c in changes.columns if c != "batch_id"]
        values = [c for c in cols if c not in self.keys]
        latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in values])).alias("__latest")
        return changes.groupBy(*self.keys).agg(latest).select(
            *[F.col(c) if c in self.keys else F.col(f"__latest.{c}").alias(c) for c in cols])


def incident_counts_stream(emergency: DataFrame, table: ChangelogTable, checkpoint: str,
                           trigger: dict | None = None, length: str = "10 minutes") -> StreamingQuery:
    """Live incident counts per 10-minute window and type, emitted in update mode."""
    counts = (emergency.where(is_real_incident(F.col("type")) & F.col("timestamp").isNotNull())
              .withWatermark("timestamp", WATERMARK_DELAY)
              .groupBy(F.window("timestamp", length).alias("w"), "type")
              .agg(F.count(F.lit(1)).alias("n_incidents"), F.count_if(F.col("status") == "Active").alias("n_active"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "type",
                      "n_incidents", "n_active"))
    return table.maintain(counts, checkpoint, trigger)


def overdue_incident_alerts(emergency: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                            limit_minutes: int = 5, groups: int = 4096) -> StreamingQuery:
    """Appends one alert per incident that has no Resolved report from its first Active report until
    `limit_minutes` later, once the watermark passes that time.

    State holds a small entry per incident, in `groups` rows: calling Python for each incident by
    itself would take far longer than the work on its reports. An entry stays after the decision,
    without report times, so that later reports of the incident never raise a second alert. A
    checkpoint belongs to one number of groups.
    """
    limit = limit_minutes * 60_000_000
    # One expression that needs the event time, so that it stays above the watermark, which follows
    # all reports and not only those of real incidents.
    wanted = F.coalesce(is_real_incident(F.col("type")) & F.col("incidentId").isNotNull() & F.col("timestamp").isNotNull()
                        & F.col("status").isin("Active", "Resolved"), F.lit(False))
    reports = (emergency.withWatermark("timestamp", WATERMARK_DELAY).where(wanted)
               .select(F.pmod(F.xxhash64("incidentId"), F.lit(groups)).alias("group"), "incidentId", "timestamp",
                       F.unix_micros("timestamp").alias("at"), "status", "id", "type", "vehicle_id", "location"))
    columns = ["incidentId", "at", "status", "id", "type", "vehicle_id", "location"]

    def follow(key, batches, state):
        import pandas as pd

        decided, pending = state.get if state.exists else ([], [])
        decided = set(decided)
        # By incident: its first Active report and the times of its Resolved ones.
        pending = {incident: (opened and tuple(opened), set(resolved)) for incident, opened, resolved in pending}
        for batch in batches:
            for incident, at, status, *texts in zip(*[batch[c].tolist() for c in columns]):
                if incident in decided:
                    continue
                opened, resolved = pending.get(incident, (None, set()))
                if status == "Resolved":
                    resolved.add(at)
                else:
                    texts = [None if pd.isna(v) else v for v in texts]
                    report = (at, texts[0] is None, *texts)
                    if opened is None or (report[:2], report[2] or "") < (opened[:2], opened[2] or ""):
                        opened = report
                pending[incident] = opened, resolved
        now, next_due, waiting, alerts = state.getCurrentWatermarkMs(), None, [], []
        for incident, (opened, resolved) in pending.items():
            # In milliseconds, rounded up: when the watermark has passed all that counts.
            due = -(-(opened[0] + limit if opened else max(resolved)) // 1000)
            if due > now:
                waiting.append((incident, opened, sorted(resolved)))
                next_due = min(due, next_due or due)
            elif opened:
                decided.add(incident)
                if not any(opened[0] <= at <= opened[0] + limit for at in resolved):
                    alerts.append((incident, *opened[3:], opened[0]))
        if decided or waiting:
            state.update((sorted(decided), waiting))
            if waiting:
                state.setTimeoutTimestamp(max(next_due - 1, now + 1))
        elif state.exists:
            state.remove()
        if alerts:
            yield pd.DataFrame(alerts, columns=["incidentId", "type", "vehicle_id", "location", "at"])

    alerts = reports.groupBy("group").applyInPandasWithState(
        follow, "incidentId string, type string, vehicle_id string, location string, at long",
        "decided array<string>, pending array<struct<incidentId: string, opened: struct<at: long, no_id: boolean, id: string, "
        "type: string, vehicle_id: string, location: string>, resolved: array<long>>>", "append", "EventTimeTimeout")
    return start_append_stream(
        alerts.select("incidentId", "type", "vehicle_id", "location", F.timestamp_micros("at").alias("opened_at"),
                      F.timestamp_micros(F.col("at") + limit).alias("due_at")),
        out_path, checkpoint, trigger=trigger or {"availableNow": True})


def zone_vehicle_stream(vehicle: DataFrame, table: ChangelogTable, checkpoint: str,
                        trigger: dict | None = None, cell_deg: float = 0.1) -> StreamingQuery:
    """Running per-(zone, vehicle) totals in update mode; `zone_speed_mart` folds them into the
    average-speed-by-zone mart with exact distinct vehicle counts."""
    rows = with_zone(positioned_rows(vehicle.select("vehicle_id", "location", "speed")), cell_deg=cell_deg)
    totals = rows.groupBy("zone_lat", "zone_lon", "vehicle_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.sum("speed").alias("speed_sum"),
        F.count("speed").alias("speed_n"))
    return table.maintain(totals, checkpoint, trigger)


def zone_speed_mart(zone_vehicle: DataFrame) -> DataFrame:
    """The average-speed-by-zone mart from current per-(zone, vehicle) totals."""
    return zone_vehicle.groupBy("zone_lat", "zone_lon").agg(
        F.sum("n_readings").cast("bigint").alias("n_readings"),
        F.count("vehicle_id").alias("n_vehicles"),
        F.try_divide(F.sum("speed_sum"), F.sum("speed_n")).alias("avg_speed"))


class LatestStateTable:
    """One current-state row per vehicle, upserted from each micro-batch.

    Each batch merges into the previous version and writes a new version folder; the catalog
    table is then pointed at it, so readers switch atomically from one complete version to the
    next. Reading the previous version from files also keeps each batch's lineage short.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, table: str):
        self.spark, self.root, self.database, self.table = spark, root, database, table
        self.state_schema = None

    def _version(self, batch_id: int) -> str:
        return f"{self.root}/state/v{batch_id:010d}"

    def _version_before(self, batch_id: int) -> str | None:
        """The newest complete version written by an earlier batch (a retried batch ignores its
        own partial output)."""
        names = sorted(n for n in fs.list_names(self.spark, f"{self.root}/state")
                       if n.startswith("v") and int(n[1:]) < batch_id)
        done = [n for n in names if "_SUCCESS" in fs.list_names(self.spark, f"{self.root}/state/{n}")]
        return f"{self.root}/state/{done[-1]}" if done else None

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        incoming = latest_reading(batch)
        previous = self._version_before(batch_id)
        if previous:
            merged = merge_latest(spark.read.schema(incoming.schema).parquet(previous), incoming)
        else:
            merged = incoming
        target = self._version(batch_id)
        merged.write.mode("overwrite").parquet(target)
        register_table(spark, self.database, f"{self.table}_raw_state", merged.schema, target, repoint=True)

    def current(self) -> DataFrame:
        # Micro-batches re-point the table from the stream's own session; refresh this session's
        # cached relation so it reads the latest version.
        name = f"{self.database}.{self.table}_raw_state"
        self.spark.catalog.refreshTable(name)
        return state_rows(self.spark.table(f"`{self.database}`.`{self.table}_raw_state`"))


def latest_state_stream(vehicle: DataFrame, state: LatestStateTable, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Maintains `state` from a stream of vehicle readings."""
    claim_sink(vehicle.sparkSession, f"{state.root}/state", checkpoint)
    return (vehicle.writeStream.option("checkpointLocation", checkpoint).foreachBatch(state.upsert)
            .trigger(**(trigger or {"availableNow": True})).start())
