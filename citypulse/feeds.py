"""The five telemetry feeds: topic name, table name and fixed schema.

Every field is nullable and names are case-sensitive. Column order is part of each feed's
definition: `location` comes before `timestamp` in traffic and weather, after it elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VEHICLE_SCHEMA = _schema(
    ("id", StringType()),
    ("vehicle_id", StringType()),
    ("timestamp", TimestampType()),
    ("location", StringType()),
    ("speed", DoubleType()),
    ("direction", StringType()),
    ("make", StringType()),
    ("model", StringType()),
    ("year", IntegerType()),
    ("fuelType", StringType()),
)

GPS_SCHEMA = _schema(
    ("id", StringType()),
    ("vehicle_id", StringType()),
    ("timestamp", TimestampType()),
    ("speed", DoubleType()),
    ("direction", StringType()),
    ("vehicleType", StringType()),
)

TRAFFIC_SCHEMA = _schema(
    ("id", StringType()),
    ("vehicle_id", StringType()),
    ("camera_id", StringType()),
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("snapshot", StringType()),
)

WEATHER_SCHEMA = _schema(
    ("id", StringType()),
    ("vehicle_id", StringType()),
    ("location", StringType()),
    ("timestamp", TimestampType()),
    ("temperature", DoubleType()),
    ("weatherCondition", StringType()),
    ("precipitation", DoubleType()),
    ("windSpeed", DoubleType()),
    ("humidity", IntegerType()),
    ("airQualityIndex", DoubleType()),
)

EMERGENCY_SCHEMA = _schema(
    ("id", StringType()),
    ("vehicle_id", StringType()),
    ("incidentId", StringType()),
    ("type", StringType()),
    ("timestamp", TimestampType()),
    ("location", StringType()),
    ("status", StringType()),
    ("description", StringType()),
)

# Columns of Spark's Kafka source; an offline topic is a Parquet folder with these columns.
ENVELOPE_SCHEMA = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)


@dataclass(frozen=True)
class Feed:
    """One feed: the topic it arrives on, the table it lands in and its fixed schema."""

    table: str
    topic: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


FEEDS: dict[str, Feed] = {
    "vehicle": Feed("vehicle", "vehicle_data", VEHICLE_SCHEMA),
    "gps": Feed("gps", "gps_data", GPS_SCHEMA),
    "traffic": Feed("traffic", "traffic_data", TRAFFIC_SCHEMA),
    "weather": Feed("weather", "weather_data", WEATHER_SCHEMA),
    "emergency": Feed("emergency", "emergency_data", EMERGENCY_SCHEMA),
}

FEED_ORDER = ["vehicle", "gps", "traffic", "weather", "emergency"]

_BY_TOPIC = {feed.topic: feed for feed in FEEDS.values()}


def feed_for_topic(topic: str) -> Feed:
    """The feed published on `topic`; an unknown topic is an error, never a default."""
    try:
        return _BY_TOPIC[topic]
    except KeyError:
        raise ValueError(f"unknown topic {topic!r}; known topics: {sorted(_BY_TOPIC)}") from None


def feed_for_table(table: str) -> Feed:
    """The feed stored in `table`."""
    try:
        return FEEDS[table]
    except KeyError:
        raise ValueError(f"unknown feed table {table!r}; known tables: {FEED_ORDER}") from None


def ddl(schema: StructType) -> str:
    """Column list of `schema` as SQL DDL, with every name quoted so mixed case is kept."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
