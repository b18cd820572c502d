"""Audits of messages and raw tables: delivery, decodability, lateness, schema drift, copies.

Message audits decode only what they need. Every feed schema starts with `id string` and has
`timestamp timestamp`, and a permissive decode of one field does not depend on the others, so
`id` and `timestamp` are read with a two-field schema: the same values as a full decode, with
less parsing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from citypulse.feeds import FEEDS, FEED_ORDER
from citypulse.functions.time import seconds_between
from citypulse.operators.messages import json_decode, payload_fields

FEED_TOPICS = [FEEDS[t].topic for t in FEED_ORDER]

KEY_FIELDS = StructType([StructField("id", StringType()), StructField("timestamp", TimestampType())])

WATERMARK_SECONDS = 120.0


def with_key_fields(messages: DataFrame) -> DataFrame:
    """Adds `is_object` (whether the payload is one JSON object) and, for messages of the feed
    topics, `record_id` and `event_time`, decoded by the same rules as when they land."""
    feed = F.col("topic").isin(*FEED_TOPICS)
    return (messages.withColumn("__rec", json_decode(F.col("value").cast("string"), KEY_FIELDS))
            .withColumn("is_object", F.col("__rec").isNotNull())
            .withColumn("record_id", F.when(feed, F.col("__rec.id")))
            .withColumn("event_time", F.when(feed, F.col("__rec.timestamp"))).drop("__rec"))


def delivery_summary(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, tombstones, NULL keys, offset and arrival ranges."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("value").isNull()).alias("n_tombstones"),
        F.count_if(F.col("key").isNull()).alias("n_null_key"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))


def message_quality_report(messages: DataFrame) -> DataFrame:
    """Per topic: messages, tombstones, undecodable payloads, missing id or event time, copies.

    Copies are counted on (key, SHA-256 of value) rather than the payload bytes, so the distinct
    count shuffles fixed-size digests instead of whole messages.
    """
    feed = F.col("topic").isin(*FEED_TOPICS)
    rows = with_key_fields(messages).select(
        "topic",
        F.col("value").isNull().alias("tomb"),
        (F.col("value").isNotNull() & ~F.col("is_object")).alias("bad"),
        (feed & F.col("record_id").isNull()).alias("no_id"),
        (feed & F.col("event_time").isNull()).alias("no_ts"),
        F.struct(F.col("key"), F.sha2(F.col("value"), 256)).alias("kv"))
    return rows.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("tomb").alias("n_tombstones"),
        F.count_if("bad").alias("n_undecodable"),
        F.count_if("no_id").alias("n_null_id"),
        F.count_if("no_ts").alias("n_null_timestamp"),
        (F.count(F.lit(1)) - F.countDistinct("kv")).alias("n_duplicates"))


def payload_field_drift(messages: DataFrame) -> DataFrame:
    """Top-level payload fields that a topic's fixed schema does not know (case-sensitive)."""
    known = F.create_map(*[x for t in FEED_ORDER
                           for x in (F.lit(FEEDS[t].topic), F.array(*[F.lit(c) for c in FEEDS[t].columns]))])
    rows = (messages.where(F.col("topic").isin(*FEED_TOPICS))
            .select("topic", "timestamp", F.array_distinct(payload_fields(F.col("value").cast("string"))).alias("fields"))
            .where(F.col("fields").isNotNull())
            .select("topic", "timestamp", F.explode(F.array_except("fields", known[F.col("topic")])).alias("field")))
    return rows.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))


def arrival_lags(messages: DataFrame) -> DataFrame:
    """`topic, lag` for feed messages with a readable event time: arrival minus event time, in
    seconds with microseconds."""
    return (with_key_fields(messages.where(F.col("topic").isin(*FEED_TOPICS)))
            .where(F.col("event_time").isNotNull())
            .select("topic", seconds_between(F.col("timestamp"), F.col("event_time")).alias("lag")))


def late_arrival_report(messages: DataFrame, watermark_seconds: float = WATERMARK_SECONDS) -> DataFrame:
    """Per topic: messages, those later than the watermark delay, early ones, max and mean lag."""
    return arrival_lags(messages).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("lag") > watermark_seconds).alias("n_late"),
        F.count_if(F.col("lag") < 0).alias("n_early"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"))


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: exact message count and approximate p50/p95/p99 arrival lag (rank error at
    most n / accuracy), from a mergeable quantile sketch."""
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (arrival_lags(messages).groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
            .select("topic", "n_messages", F.col("q")[0].alias("p50_lag_seconds"),
                    F.col("q")[1].alias("p95_lag_seconds"), F.col("q")[2].alias("p99_lag_seconds")))


def _all_null(df: DataFrame) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in df.columns])


def duplicate_audit(df: DataFrame, table_name: str) -> DataFrame:
    """One row for table `table_name`: rows, distinct ids, redeliveries, most copies, all-NULL rows.

    One aggregation by id (combined map-side, so the NULL-id group costs nothing extra), then a
    single-row aggregation over the per-id counts.
    """
    per_id = df.groupBy("id").agg(F.count(F.lit(1)).alias("c"), F.count_if(_all_null(df)).alias("a"))
    with_id = F.col("id").isNotNull()
    return per_id.agg(
        F.sum("c").alias("n_rows"),
        F.count("id").alias("n_distinct_id"),
        (F.coalesce(F.sum(F.when(with_id, F.col("c"))), F.lit(0)) - F.count("id")).alias("n_redelivered"),
        F.coalesce(F.max(F.when(with_id, F.col("c"))), F.lit(0)).alias("max_copies"),
        F.sum("a").alias("n_all_null"),
    ).select(F.lit(table_name).alias("table_name"),
             F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
             F.col("n_distinct_id").cast("bigint"), F.col("n_redelivered").cast("bigint"),
             F.col("max_copies").cast("bigint"),
             F.coalesce(F.col("n_all_null"), F.lit(0)).cast("bigint").alias("n_all_null"))


def raw_duplicate_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """`duplicate_audit` of each named table, one row per table."""
    parts = [duplicate_audit(df, name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


# Reasons a message cannot land, in the order they are tested.
REJECT_REASONS = ["tombstone", "not_json_object", "missing_id", "bad_timestamp"]


def reject_reason() -> Column:
    """Why a message with its key fields cannot land (NULL when it can)."""
    return (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(~F.col("is_object"), F.lit("not_json_object"))
            .when(F.col("record_id").isNull(), F.lit("missing_id"))
            .when(F.col("event_time").isNull(), F.lit("bad_timestamp")))


# Reference SQL (DuckDB) of the audits that need no payload decoding.
DELIVERY_SUMMARY_SQL = """
SELECT topic, partition, count(*) AS n_messages, count(*) FILTER (WHERE value IS NULL) AS n_tombstones,
       count(*) FILTER (WHERE key IS NULL) AS n_null_key, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_arrival, max(timestamp) AS last_arrival
FROM feed_messages GROUP BY 1, 2
"""


def _duplicate_audit_sql(table: str) -> str:
    all_null = " AND ".join(f"{c} IS NULL" for c in FEEDS[table].columns)
    return (f"SELECT '{table}' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_distinct_id, "
            f"count(id) - count(DISTINCT id) AS n_redelivered, "
            f"coalesce((SELECT max(c) FROM (SELECT count(*) AS c FROM {table} WHERE id IS NOT NULL GROUP BY id)), 0) "
            f"AS max_copies, count(*) FILTER (WHERE {all_null}) AS n_all_null FROM {table}")


RAW_DUPLICATE_AUDIT_SQL = " UNION ALL ".join(_duplicate_audit_sql(t) for t in FEED_ORDER)
