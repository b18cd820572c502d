"""Keeps the five dashboard marts up to date while messages arrive, without building them anew.

Each micro-batch of messages lands its decoded rows, then brings every mart that they can change up
to date:

- speed by zone: sums per zone and vehicle are stored for each batch; zones with new readings are
  put together from them;
- trip paths and camera density: vehicle-days and camera-hours with new rows are computed again;
- incident trend: the stored counts and the new ones are added up;
- driving conditions: sums are stored for each hour; hours with new rows are computed again.

All that a batch writes is in a folder of its own and counts once the batch is noted as finished. A
batch that fails leaves the marts as they were and is repeated by the next run; one that ended but
was not committed by the stream is not applied again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.feeds import feed_for_table
from citypulse.functions.time import MICROS_PER_DAY, utc_date, utc_hour
from citypulse.operators import incidents, ticks, traffic, vehicles, zones
from citypulse.operators.messages import decode_payloads
from citypulse.plans.pipelines import MART_BUILDERS, build_gold_marts
from citypulse.session import new_run_dir, utc_job
from citypulse.sinks import fs
from citypulse.sinks.catalog import DEFAULT_DATABASE, register_table
from citypulse.sources.tables import read_table, table_path
from citypulse.sources.topics import TopicSource, read_topic_stream

TABLES = ["vehicle", "traffic", "weather", "emergency"]
ARRIVAL = ["timestamp", "partition", "offset"]
LANDED_TYPE = "struct<timestamp:timestamp,partition:int,offset:bigint>"

# The column of each mart that counts the rows it covers.
COVERED = {"avg_speed_by_zone": "n_readings", "trip_paths": "n_points", "incident_trend": "n_incidents",
           "weather_traffic_summary": "n_readings", "traffic_density_hourly": "n_sightings"}


class GoldMarts:
    """The marts that `build_gold_marts` stored under `root`, and the feed tables they come from.

    `tables` holds the rows that the marts were built from. Rows of later messages are kept under
    `root`; `table` gives both.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame], database: str = DEFAULT_DATABASE):
        self.spark, self.root, self.tables, self.database = spark, root, tables, database

    def _finished(self) -> dict[int, str]:
        """Folder of each finished batch, in order."""
        names = fs.list_names(self.spark, f"{self.root}/finished")
        return {int(n.split("-")[0]): f"{self.root}/batches/{n}" for n in sorted(names)}

    def table(self, name: str, *more: str) -> DataFrame:
        """All rows of a feed table, with when they landed; `more`: batch folders not finished yet."""
        schema = feed_for_table(name).schema
        old = self.tables[name].select(*schema.fieldNames(), F.lit(None).cast(LANDED_TYPE).alias(ticks.LANDED))
        paths = [f"{folder}/landed/{name}" for folder in [*self._finished().values(), *more]]
        return old.unionByName(self.spark.read.schema(old.schema).parquet(*paths)) if paths else old

    def _path(self, name: str) -> str:
        """The newest version of a stored result."""
        folders = reversed([self.root, *self._finished().values()])
        return next(f"{f}/{name}" for f in folders if f == self.root or fs.exists(self.spark, f"{f}/{name}"))

    def mart(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def apply(self, messages: DataFrame, batch: int) -> None:
        """Takes one batch of messages; applying a finished batch again changes nothing."""
        if batch not in self._finished():
            name = f"{batch:09d}-{uuid.uuid4().hex[:12]}"
            folder = f"{self.root}/batches/{name}"
            self._land(messages, folder)
            self._update(folder)
            fs.mkdirs(self.spark, f"{self.root}/finished")
            fs.touch(self.spark, f"{self.root}/finished/{name}")
        self._publish()

    def _land(self, messages: DataFrame, folder: str) -> None:
        messages.persist()
        for table in TABLES:
            feed = feed_for_table(table)
            arrival = F.struct(*ARRIVAL).cast(LANDED_TYPE).alias(ticks.LANDED)
            own = messages.where(F.col("topic") == feed.topic).select("value", arrival)
            rows = decode_payloads(own, feed.schema, keep=[ticks.LANDED])
            rows.select(*feed.schema.fieldNames(), ticks.LANDED).write.parquet(f"{folder}/landed/{table}")
        messages.unpersist()

    def _update(self, folder: str) -> None:
        new = {t: self.spark.read.parquet(f"{folder}/landed/{t}") for t in TABLES}
        every = {t: self.table(t, folder) for t in TABLES}

        zones.vehicle_speeds_by_zone(new["vehicle"]).write.parquet(f"{folder}/speeds")
        zone = ["zone_lat", "zone_lon"]
        changed = self.spark.read.parquet(f"{folder}/speeds").select(*zone).distinct()
        speeds = self.spark.read.parquet(*[f"{f}/speeds" for f in [self.root, *self._finished().values(), folder]])
        if not changed.isEmpty():
            self._replace("avg_speed_by_zone", folder, changed, zones.avg_speed_from_vehicles(
                speeds.join(changed, zone, "left_semi")))

        self._recompute("trip_paths", folder, new["vehicle"], every["vehicle"], vehicles.trip_paths,
                        {"vehicle_id": F.col("vehicle_id"), "trip_date": utc_date(F.col("timestamp"))})
        self._recompute("traffic_density_hourly", folder, new["traffic"], every["traffic"], traffic.traffic_density_hourly,
                        {"hour": utc_hour(F.col("timestamp")), "camera_id": F.col("camera_id")})

        counts = incidents.incident_counts(new["emergency"])
        if not counts.isEmpty():
            old = self.mart("incident_trend").where("n_incidents > 0").select(*counts.columns)
            summed = [F.sum(c).alias(c) for c in ("n_incidents", "n_active", "n_resolved")]
            incidents.trend_from_counts(old.unionByName(counts).groupBy("type", "hour").agg(*summed)).write.parquet(
                f"{folder}/incident_trend")

        hour = {"hour": utc_hour(F.col("timestamp"))}
        feeds = ["vehicle", "weather", "emergency"]
        hours = reduce(DataFrame.unionByName, [_keys(new[t].where("vehicle_id IS NOT NULL"), hour) for t in feeds]).distinct()
        if not hours.isEmpty():
            self._replace("conditions", folder, hours, ticks.hourly_conditions(*[_with_keys(every[t], hours, hour) for t in feeds]))
            ticks.conditions_from_hours(self.spark.read.parquet(f"{folder}/conditions")).write.parquet(
                f"{folder}/weather_traffic_summary")

    def _recompute(self, mart: str, folder: str, new: DataFrame, every: DataFrame, build, keys: dict[str, Column]) -> None:
        """Builds the rows of a mart again whose keys occur among the new rows."""
        changed = _keys(new, keys).distinct()
        if not changed.isEmpty():
            self._replace(mart, folder, changed, build(_with_keys(every, changed, keys)))

    def _replace(self, name: str, folder: str, changed: DataFrame, rows: DataFrame) -> None:
        """Stores a new version of a result: `rows` in place of those with the keys in `changed`."""
        old = self.mart(name)
        kept = old.join(changed, changed.columns, "left_anti")
        kept.select(*old.columns).unionByName(rows).write.parquet(f"{folder}/{name}")

    def _publish(self) -> None:
        """Points the registered tables at the newest versions; others stay as they are."""
        for mart in MART_BUILDERS:
            register_table(self.spark, self.database, mart, self.mart(mart).schema, self._path(mart), repoint=True)


def _keys(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The keys of the rows that have all of them."""
    found = rows.where(F.col("timestamp").isNotNull()).select(*[key.alias(name) for name, key in keys.items()])
    return found.dropna()


def _with_keys(rows: DataFrame, wanted: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows with one of the wanted keys. Their range of times is a filter that reaches the scan."""
    start = F.unix_micros("hour") if "hour" in keys else F.unix_date("trip_date") * F.lit(MICROS_PER_DAY)
    first, last = wanted.agg(F.min(start), F.max(start)).first()
    inside = rows.where(F.col("timestamp").between(F.timestamp_micros(F.lit(first)),
                                                   F.timestamp_micros(F.lit(last + MICROS_PER_DAY))))
    named = {f"__{name}": key for name, key in keys.items()}
    return (inside.withColumns(named).join(wanted.select(*[F.col(name).alias(f"__{name}") for name in keys]),
                                           list(named), "left_semi").select(*rows.columns))


def refresh_marts(marts: GoldMarts, source: TopicSource, max_per_trigger: int | None = None) -> None:
    """Takes all messages that no earlier run took, and ends. Without new messages nothing changes."""
    topics = [feed_for_table(t).topic for t in TABLES]
    query = (read_topic_stream(marts.spark, source, topics, max_per_trigger).writeStream
             .foreachBatch(marts.apply).option("checkpointLocation", f"{marts.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    for mart in MART_BUILDERS:
        marts.spark.catalog.refreshTable(f"{marts.database}.{mart}")


@utc_job
def refresh_gold_marts(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Builds the marts over the feed tables, then brings them up to date with the topics' messages.

    Returns for each mart its rows before and after, and how many table rows or ticks it covers.
    """
    root = new_run_dir(spark, "gold")
    before = build_gold_marts(spark, tables_dir, database, root).withColumnRenamed("n_rows", "n_rows_before").collect()
    marts = GoldMarts(spark, root, {t: read_table(spark, tables_dir, t) for t in TABLES}, database)
    refresh_marts(marts, TopicSource(path=table_path(tables_dir, "feed_messages")))
    parts = [spark.table(f"`{database}`.`{row.mart}`").agg(
        F.lit(row.mart).alias("mart"), F.lit(row.n_rows_before).cast("long").alias("n_rows_before"),
        F.count(F.lit(1)).alias("n_rows_after"),
        F.coalesce(F.sum(COVERED[row.mart]), F.lit(0)).cast("long").alias("n_covered")) for row in before]
    return reduce(DataFrame.unionByName, parts)
