"""Message topics.

A topic is read either from a Kafka broker or, offline, from a Parquet folder with the columns of
Spark's Kafka source (`key, value, topic, partition, offset, timestamp, timestampType`). Both give
the same envelope columns, so everything downstream is shared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.feeds import ENVELOPE_SCHEMA


@dataclass(frozen=True)
class TopicSource:
    """Where topics come from.

    fmt="kafka": `options` must hold `kafka.bootstrap.servers` (the broker) and may hold any
    other Kafka source option. Any other format: `path` is a folder of envelope rows holding
    one or more topics, read with that format.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, bootstrap_servers: str, **options: str) -> "TopicSource":
        return cls(fmt="kafka", options={"kafka.bootstrap.servers": bootstrap_servers, **options})


def read_topic_stream(spark: SparkSession, source: TopicSource, topic: str | list[str],
                      max_per_trigger: int | None = None) -> DataFrame:
    """Streams the messages of one topic, or of several, from the earliest message."""
    topics = [topic] if isinstance(topic, str) else topic
    if source.fmt == "kafka":
        reader = (spark.readStream.format("kafka").options(**source.options)
                  .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load()
    from citypulse.sources.tables import stream_location

    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format(source.fmt).options(**source.options)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    folder, pattern = stream_location(spark, source.path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder).where(F.col("topic").isin(*topics))


def read_topic(spark: SparkSession, source: TopicSource, topics: list[str] | None = None) -> DataFrame:
    """Batch read of the messages of `topics` (all topics when None)."""
    if source.fmt == "kafka":
        reader = spark.read.format("kafka").options(**source.options)
        if topics:
            reader = reader.option("subscribe", ",".join(topics))
        else:
            reader = reader.option("subscribePattern", ".*")
        return reader.option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
    df = spark.read.schema(ENVELOPE_SCHEMA).format(source.fmt).options(**source.options).load(source.path)
    if topics:
        df = df.where(F.col("topic").isin(*topics))
    return df
