"""Publishing keyed messages to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.feeds import ENVELOPE_SCHEMA
from citypulse.sinks import fs
from citypulse.sources.topics import TopicSource


def publish(messages: DataFrame, target: TopicSource, n_partitions: int = 8) -> None:
    """Appends `(topic, key, value)` messages to their topics; a failed write raises.

    To Kafka, the broker assigns partitions and offsets. Offline, messages are appended to the
    envelope folder: the partition is a hash of the key (one key, one partition) and offsets
    continue after the largest offset already stored, unique within the folder. Both come from
    the data and the task layout alone, so a retried task writes the same values.
    """
    if target.fmt == "kafka":
        (messages.select(F.col("topic"), F.col("key").cast("binary").alias("key"),
                         F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**target.options).save())
        return
    spark = messages.sparkSession
    base = 0
    if fs.exists(spark, target.path):
        top = spark.read.schema(ENVELOPE_SCHEMA).format(target.fmt).load(target.path) \
            .select(F.max("offset")).first()[0]
        base = 0 if top is None else int(top) + 1
    key = F.col("key").cast("binary")
    out = messages.select(
        key.alias("key"), F.col("value").cast("binary").alias("value"), F.col("topic"),
        F.pmod(F.xxhash64(key), F.lit(n_partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    out.write.mode("append").format(target.fmt).save(target.path)
