"""The two ingest hops, run for any of the five feeds.

Hop 1 (topic -> raw table): stream the topic from its earliest message, decode each payload with
the feed's fixed schema, declare a 2-minute event-time watermark and append to a path table with
its own checkpoint. No stateful operator follows the watermark, so it drops nothing: late rows
and redeliveries are stored as they arrived.

Hop 2 (raw table -> warehouse table): stream the raw table's committed files unchanged into a
Snappy-compressed table with its own checkpoint, registered in the catalog with an explicit
schema before any reader uses it.

Both hops are stateless projections: no shuffle, one task per input split, so they scale with the
number of topic partitions / files. Restarting on the same checkpoints resumes exactly where the
last committed batch ended, so a schedule can call `ingest_new` on one root again and again.

Other jobs may append rows to a raw table too (`append_to_raw`), with columns that it did not have
before. They are kept beside the rows that hop 1 streams in, since a streamed folder shows only
what its own stream committed, and hop 2 reads both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from citypulse.feeds import FEED_ORDER, Feed, feed_for_table
from citypulse.operators.messages import decode_payloads
from citypulse.sinks import fs
from citypulse.sinks.catalog import DEFAULT_DATABASE, add_columns, create_database, register_table, widened
from citypulse.sinks.files import start_append_stream
from citypulse.sources.tables import read_table_stream
from citypulse.sources.topics import TopicSource, read_topic_stream

WATERMARK_DELAY = "2 minutes"


@dataclass(frozen=True)
class FeedLayout:
    """Folders of the raw tables, warehouse tables and their checkpoints under one root."""

    root: str

    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def raw_checkpoint(self, table: str) -> str:
        return f"{self.root}/checkpoints/raw/{table}"

    def added_path(self, table: str) -> str:
        """Rows of the raw table that other jobs appended."""
        return f"{self.root}/raw_added/{table}"

    def warehouse_path(self, table: str) -> str:
        return f"{self.root}/warehouse/{table}"

    def warehouse_checkpoint(self, table: str) -> str:
        return f"{self.root}/checkpoints/warehouse/{table}"


def decode_topic_stream(spark: SparkSession, source: TopicSource, feed: Feed,
                        max_per_trigger: int | None = None) -> DataFrame:
    """The feed's topic as a stream of decoded rows with the 2-minute watermark."""
    messages = read_topic_stream(spark, source, feed.topic, max_per_trigger)
    return decode_payloads(messages, feed.schema).withWatermark("timestamp", WATERMARK_DELAY)


def start_raw_ingest(spark: SparkSession, feed: Feed, source: TopicSource, layout: FeedLayout,
                     trigger: dict | None = None, max_per_trigger: int | None = None,
                     fmt: str = "parquet") -> StreamingQuery:
    """Hop 1 for one feed."""
    rows = decode_topic_stream(spark, source, feed, max_per_trigger)
    return start_append_stream(rows, layout.raw_path(feed.table), layout.raw_checkpoint(feed.table), fmt=fmt,
                               trigger=trigger, query_name=None)


def raw_schema(spark: SparkSession, layout: FeedLayout, table: str, fmt: str = "parquet") -> StructType:
    """The feed's columns, then those that the raw table gained from appended rows."""
    schema, added = feed_for_table(table).schema, layout.added_path(table)
    if fs.data_files(spark, added):
        schema = widened(schema, spark.read.format(fmt).option("mergeSchema", "true").load(added).schema, table)
    return schema


def append_to_raw(df: DataFrame, layout: FeedLayout, table: str, fmt: str = "parquet") -> None:
    """Appends rows to a raw table; it gains the columns that are new. A changed type is refused."""
    widened(raw_schema(df.sparkSession, layout, table, fmt), df.schema, table)
    df.write.format(fmt).mode("append").save(layout.added_path(table))


def start_warehouse_copy(spark: SparkSession, table: str, schema: StructType, layout: FeedLayout,
                         database: str = DEFAULT_DATABASE, trigger: dict | None = None,
                         repoint: bool = False, max_per_trigger: int | None = None,
                         fmt: str = "parquet") -> StreamingQuery:
    """Hop 2 for one table: registers `database.table`, widens it to `schema` where it has fewer
    columns, then streams raw rows into it."""
    raw, added = layout.raw_path(table), layout.added_path(table)
    target = layout.warehouse_path(table)
    for folder in (raw, added, target):
        fs.mkdirs(spark, folder)
    create_database(spark, database)
    register_table(spark, database, table, schema, target, fmt=fmt, repoint=repoint)
    add_columns(spark, database, table, schema)
    rows = read_table_stream(spark, raw, schema, fmt, max_per_trigger).unionByName(
        read_table_stream(spark, added, schema, fmt, max_per_trigger))
    return start_append_stream(rows, target, layout.warehouse_checkpoint(table), fmt=fmt, trigger=trigger,
                               options={"compression": "snappy"} if fmt in ("parquet", "orc") else None)


def _drain(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.processAllAvailable()


def _stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def run_feeds(spark: SparkSession, source: TopicSource, layout: FeedLayout,
              tables: list[str] | None = None, database: str = DEFAULT_DATABASE,
              until_drained: bool = True, repoint: bool = False, max_per_trigger: int | None = None,
              fmt: str = "parquet") -> dict[str, str]:
    """Runs both hops of each feed in one application, all streams concurrently.

    `max_per_trigger` bounds each micro-batch (messages of a broker, files otherwise), and `fmt`
    is the format of the raw and warehouse tables.

    With `until_drained` the streams stop once every message available at the start has landed
    in its warehouse table (a bounded run, as a scheduled job or a test does). Otherwise they run
    until one fails, which stops all of them and raises. Returns the registered table names.
    """
    feeds = [feed_for_table(t) for t in (tables or FEED_ORDER)]
    trigger = {"processingTime": "0 seconds"}
    hop1, hop2 = [], []
    try:
        for feed in feeds:
            hop1.append(start_raw_ingest(spark, feed, source, layout, trigger, max_per_trigger, fmt))
        for feed in feeds:
            schema = raw_schema(spark, layout, feed.table, fmt)
            hop2.append(start_warehouse_copy(spark, feed.table, schema, layout, database, trigger, repoint,
                                             max_per_trigger, fmt))
        if until_drained:
            _drain(hop1)
            _drain(hop2)
        else:
            # Streams of this session that ended earlier would end the wait at once.
            spark.streams.resetTerminated()
            if all(q.isActive for q in hop1 + hop2):
                spark.streams.awaitAnyTermination()
            ended = next((q for q in hop1 + hop2 if not q.isActive and q.exception() is None), None)
            if ended:
                raise RuntimeError(f"stream {ended.id} ended by itself")
    finally:
        _stop_all(hop1 + hop2)
    failed = [q for q in hop1 + hop2 if q.exception() is not None]
    if failed:
        raise RuntimeError(f"stream {failed[0].id} failed: {failed[0].exception()}")
    for feed in feeds:
        spark.catalog.refreshTable(f"{database}.{feed.table}")
    return {feed.table: f"{database}.{feed.table}" for feed in feeds}


def ingest_new(spark: SparkSession, source: TopicSource, layout: FeedLayout, database: str = DEFAULT_DATABASE,
               repoint: bool = False, max_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """One scheduled run over a root that is kept between runs: takes what is new through both hops.

    Returns for each feed `feed, n_new, n_total, n_columns`: the rows that this run added to the
    warehouse table, its rows and its columns now.
    """
    def stored_rows(table: str) -> int:
        path = layout.warehouse_path(table)
        fs.mkdirs(spark, path)
        return spark.read.format(fmt).schema(feed_for_table(table).schema).load(path).count()

    before = {table: stored_rows(table) for table in FEED_ORDER}
    run_feeds(spark, source, layout, FEED_ORDER, database, repoint=repoint, max_per_trigger=max_per_trigger, fmt=fmt)
    rows = []
    for table in FEED_ORDER:
        now = spark.table(f"`{database}`.`{table}`")
        total = now.count()
        rows.append((table, total - before[table], total, len(now.columns)))
    return spark.createDataFrame(rows, "feed string, n_new bigint, n_total bigint, n_columns int")


def ingest_feed(spark: SparkSession, table: str, source: TopicSource, layout: FeedLayout,
                database: str = DEFAULT_DATABASE, repoint: bool = False) -> DataFrame:
    """Runs both hops for one feed until its topic is drained; returns the warehouse table."""
    run_feeds(spark, source, layout, [table], database, until_drained=True, repoint=repoint)
    return spark.table(f"`{database}`.`{table}`")


def promote_tables(spark: SparkSession, layout: FeedLayout, schemas: dict[str, StructType],
                   database: str = DEFAULT_DATABASE, repoint: bool = False) -> dict[str, str]:
    """Hop 2 alone: streams each raw table of `layout` into its registered warehouse table."""
    queries = []
    try:
        for table, schema in schemas.items():
            queries.append(start_warehouse_copy(spark, table, schema, layout, database,
                                                trigger={"availableNow": True}, repoint=repoint))
        for q in queries:
            q.awaitTermination()
    finally:
        _stop_all(queries)
    failed = [q for q in queries if q.exception() is not None]
    if failed:
        raise RuntimeError(f"stream {failed[0].id} failed: {failed[0].exception()}")
    for table in schemas:
        spark.catalog.refreshTable(f"{database}.{table}")
    return {t: f"{database}.{t}" for t in schemas}
