"""Ingest hops, sink guards, catalog registration and storage jobs."""

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from citypulse.feeds import FEED_ORDER, FEEDS, VEHICLE_SCHEMA
from citypulse.operators.messages import decode_payloads
from citypulse.plans import pipelines, streams
from citypulse.sinks import catalog, fs
from citypulse.sinks.files import claim_sink, compact, start_append_stream
from citypulse.sources.tables import read_table, read_table_stream, table_path
from citypulse.sources.topics import TopicSource
from citypulse.streaming.ingest import FeedLayout, run_feeds


def run_dir():
    return tempfile.mkdtemp(prefix="citypulse-test-")


def test_ingest_lands_one_decoded_row_per_message(spark, sf_dir):
    messages = read_table(spark, sf_dir, "feed_messages").where(F.col("topic") == "vehicle_data")
    expected = decode_payloads(messages, VEHICLE_SCHEMA)
    landed = pipelines.ingest_vehicle(spark, sf_dir)
    assert landed.columns == VEHICLE_SCHEMA.fieldNames()
    assert landed.count() == messages.count()
    assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0


def test_run_all_feeds_reports_every_feed(spark, sf_dir):
    report = {r.feed: r for r in pipelines.run_all_feeds(spark, sf_dir).collect()}
    counts = {r.topic: r["count"] for r in read_table(spark, sf_dir, "feed_messages").groupBy("topic").count().collect()}
    assert sorted(report) == sorted(FEED_ORDER)
    for feed in FEED_ORDER:
        assert report[feed].n_rows == counts.get(FEEDS[feed].topic, 0)
        assert catalog.table_location(spark, "process_data", feed) is not None


def test_restart_on_same_checkpoints_loses_and_repeats_nothing(spark, sf_dir):
    root = run_dir()
    messages = read_table(spark, sf_dir, "feed_messages").where(F.col("topic") == "vehicle_data")
    first = messages.where(F.col("offset") % 2 == 0)
    first.write.parquet(f"{root}/topic", mode="append")
    layout, source = FeedLayout(f"{root}/lake"), TopicSource(path=f"{root}/topic")
    run_feeds(spark, source, layout, ["vehicle"], repoint=True)
    assert spark.table("process_data.vehicle").count() == first.count()
    messages.where(F.col("offset") % 2 == 1).write.parquet(f"{root}/topic", mode="append")
    run_feeds(spark, source, layout, ["vehicle"], repoint=True)
    run_feeds(spark, source, layout, ["vehicle"], repoint=True)
    landed = spark.table("process_data.vehicle")
    expected = decode_payloads(messages, VEHICLE_SCHEMA)
    assert landed.count() == messages.count()
    assert landed.exceptAll(expected).count() == 0


def test_new_checkpoint_on_existing_sink_is_refused(spark, sf_dir):
    root = run_dir()
    vehicle = read_table(spark, sf_dir, "vehicle")
    stream = read_table_stream(spark, table_path(sf_dir, "vehicle"), vehicle.schema)
    start_append_stream(stream, f"{root}/out", f"{root}/ck1", trigger={"availableNow": True}).awaitTermination()
    with pytest.raises(ValueError):
        claim_sink(spark, f"{root}/out", f"{root}/ck2")


def test_changed_column_type_is_refused(spark, sf_dir):
    layout = FeedLayout(run_dir())
    vehicle = read_table(spark, sf_dir, "vehicle")
    bad = read_table(spark, sf_dir, "vehicle_ext").withColumn("year", F.col("year").cast("string"))
    with pytest.raises(ValueError):
        pipelines.append_with_new_columns(spark, layout, "vehicle", [vehicle, bad])


def test_registering_again_changes_nothing_and_other_location_is_refused(spark, sf_dir):
    before = {r.table_name: r.n_rows for r in pipelines.catalog_table_inventory(spark, sf_dir).collect()}
    loc = catalog.table_location(spark, "process_data", "vehicle")
    catalog.register_table(spark, "process_data", "vehicle", spark.table("process_data.vehicle").schema, loc)
    with pytest.raises(ValueError):
        catalog.register_table(spark, "process_data", "vehicle", VEHICLE_SCHEMA, run_dir())
    assert spark.table("process_data.vehicle").count() == before["vehicle"]


def test_compaction_keeps_rows_and_makes_few_files(spark, sf_dir):
    root = run_dir()
    vehicle = read_table(spark, sf_dir, "vehicle")
    vehicle.repartition(20).write.parquet(f"{root}/small")
    n = compact(spark, f"{root}/small", f"{root}/big", target_bytes=64 * 1024 * 1024)
    assert n == 1 and len(fs.data_files(spark, f"{root}/big")) == 1
    snap = spark.read.parquet(f"{root}/big")
    assert snap.schema == vehicle.schema
    assert snap.exceptAll(vehicle).count() == 0 and vehicle.exceptAll(snap).count() == 0
    assert len(fs.data_files(spark, f"{root}/small")) == 20


def test_partition_filter_reads_only_its_folder(spark, sf_dir):
    table = pipelines.write_partitioned_by_date(spark, sf_dir)
    day = table.where(F.col("event_date").isNotNull()).select(F.min("event_date")).first()[0]
    plan = table.where(F.col("event_date") == F.lit(day))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_upsert_by_id_is_idempotent_and_keeps_one_row_per_source_id(spark, sf_dir):
    merged = pipelines.upsert_warehouse_by_id(spark, sf_dir)
    msgs = read_table(spark, sf_dir, "feed_messages").where(F.col("topic") == "vehicle_data")
    src_ids = decode_payloads(msgs, VEHICLE_SCHEMA).where(F.col("id").isNotNull()).select("id").distinct()
    per_id = merged.join(src_ids, "id").groupBy("id").count()
    assert per_id.where(F.col("count") > 1).count() == 0
    assert per_id.count() == src_ids.count()
    target = read_table(spark, sf_dir, "vehicle")
    untouched = target.join(src_ids, "id", "left_anti")
    assert untouched.exceptAll(merged).count() == 0
    again = pipelines.merge_by_id(merged, decode_payloads(msgs, VEHICLE_SCHEMA, keep=["timestamp", "partition", "offset"])
                                  .toDF("arrival", "partition", "offset", *VEHICLE_SCHEMA.fieldNames()))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_quarantine_and_landed_rows_split_the_messages(spark, sf_dir):
    root = run_dir()
    source = TopicSource(path=table_path(sf_dir, "feed_messages"))
    q = streams.quarantine_stream(spark, source, root)
    q.awaitTermination()
    bad = streams.read_quarantine(spark, root)
    landed = sum(streams.read_validated(spark, root, t).count() for t in FEED_ORDER)
    msgs = read_table(spark, sf_dir, "feed_messages").where(F.col("topic").isin(*[FEEDS[t].topic for t in FEED_ORDER]))
    assert bad.count() + landed == msgs.count()
    # Brute force over the collected messages of this small table.
    import reference_decoder as ref

    topic_feed = {FEEDS[t].topic: FEEDS[t] for t in FEED_ORDER}
    reasons = {}
    for r in msgs.select("topic", "partition", "offset", "value").collect():
        key = (r.topic, r.partition, r.offset)
        if r.value is None:
            reasons[key] = "tombstone"
            continue
        try:
            obj = json.loads(bytes(r.value).decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            obj = None
        rec = dict(zip(topic_feed[r.topic].columns, ref.decode(r.value, topic_feed[r.topic].schema)))
        if not isinstance(obj, dict):
            reasons[key] = "not_json_object"
        elif rec["id"] is None:
            reasons[key] = "missing_id"
        elif rec["timestamp"] is None:
            reasons[key] = "bad_timestamp"
    got = {(r.topic, r.partition, r.offset): r.reason for r in bad.collect()}
    assert got == reasons


def test_a_failed_stream_stops_all_feeds_with_an_error(spark, sf_dir):
    root = run_dir()
    messages = read_table(spark, sf_dir, "feed_messages")
    messages.write.parquet(f"{root}/topic", mode="append")
    # A file made up for this test whose payload column has the wrong type, as a faulty
    # upstream writer could leave.
    messages.withColumn("value", F.col("offset")).write.parquet(f"{root}/topic", mode="append")
    layout, source = FeedLayout(f"{root}/lake"), TopicSource(path=f"{root}/topic")
    with pytest.raises(Exception):
        run_feeds(spark, source, layout, FEED_ORDER, repoint=True)
    assert not [q for q in spark.streams.active]
