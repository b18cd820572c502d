"""Streaming jobs over several bounded runs on the same checkpoint, with late and repeated rows."""

import datetime as dt
import tempfile

import pytest

from citypulse.feeds import EMERGENCY_SCHEMA, ENVELOPE_SCHEMA, TRAFFIC_SCHEMA, VEHICLE_SCHEMA
from citypulse.sources.tables import read_table_stream
from citypulse.sources.topics import TopicSource
from citypulse.streaming import jobs
from citypulse.sinks.files import start_append_stream
from citypulse.streaming.ingest import FeedLayout, append_to_raw, ingest_new

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def t(hh, mm):
    return DAY + dt.timedelta(hours=hh, minutes=mm)


def sighting(rid, when):
    return (rid, f"veh-{rid}", "CAM-1", None, when, None)


def test_hourly_density_emits_closed_hours_once_and_drops_late_rows(spark):
    root = tempfile.mkdtemp(prefix="citypulse-test-")
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"

    def run(rows):
        if rows:
            spark.createDataFrame(rows, TRAFFIC_SCHEMA).write.mode("append").parquet(src)
        stream = read_table_stream(spark, src, TRAFFIC_SCHEMA)
        jobs.run_bounded(jobs.traffic_density_stream(stream, out, ck))
        return {(r.hour.hour, r.n_sightings, r.n_vehicles) for r in spark.read.parquet(out).collect()}

    # Run 1: the watermark reaches 09:03 and closes 08:00 with two sightings.
    assert run([sighting("a", t(8, 10)), sighting("b", t(8, 50)), sighting("c", t(9, 5))]) == {(8, 2, 2)}
    # Run 2: d belongs to the closed hour and is dropped; e and the repeated c count; 09:00 closes with 3.
    got = run([sighting("d", t(8, 20)), sighting("e", t(9, 1)), sighting("c", t(9, 5)), sighting("f", t(10, 30))])
    assert got == {(8, 2, 2), (9, 3, 2)}
    # Run 3: nothing new; 10:00 is still open.
    assert run([]) == {(8, 2, 2), (9, 3, 2)}


def test_dedup_keeps_one_row_per_id_across_runs(spark):
    root = tempfile.mkdtemp(prefix="citypulse-test-")
    src, out, ck = f"{root}/in", f"{root}/out", f"{root}/ck"

    def reading(rid, when):
        return (rid, "veh-1", when, None, 10.0, None, None, None, None, None)

    for rows in ([reading("a", t(8, 0)), reading("a", t(8, 0)), reading(None, t(8, 0))],
                 [reading("a", t(8, 1)), reading("b", t(8, 2))]):
        spark.createDataFrame(rows, VEHICLE_SCHEMA).write.mode("append").parquet(src)
        stream = read_table_stream(spark, src, VEHICLE_SCHEMA)
        q = start_append_stream(jobs.dedup_within_watermark(stream), out, ck, trigger={"availableNow": True})
        jobs.run_bounded(q)
    ids = sorted(r.id for r in spark.read.parquet(out).collect())
    assert ids == ["a", "b"]


def test_changelog_table_shows_the_latest_row_of_each_key(spark):
    table = jobs.ChangelogTable(f"{tempfile.mkdtemp(prefix='citypulse-test-')}/changes", ["k"])
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    table.write_batch(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 2), ("b", 1)]


def test_incident_counts_without_incidents_are_empty_and_keep_their_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="citypulse-test-")
    quiet = [("a", "v", None, "None", t(8, 0), None, None, None)]
    spark.createDataFrame(quiet, EMERGENCY_SCHEMA).write.parquet(f"{root}/in")
    stream = read_table_stream(spark, f"{root}/in", EMERGENCY_SCHEMA)
    table = jobs.ChangelogTable(f"{root}/changes", ["window_start", "type"])
    jobs.run_bounded(jobs.incident_counts_stream(stream, table, f"{root}/ck"))
    assert table.current(spark).collect() == []
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.incident_counts_stream(stream, table, f"{root}/other-ck")


def test_repeated_ingest_on_one_root_adds_only_what_is_new(spark):
    root = tempfile.mkdtemp(prefix="citypulse-test-")
    layout, source = FeedLayout(f"{root}/lake"), TopicSource(path=f"{root}/topics")

    def deliver(*payloads, topic="vehicle_data"):  # messages made up for this test
        rows = [(None, p.encode(), topic, 0, k, t(8, k), 0) for k, p in enumerate(payloads)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.mode("append").parquet(source.path)

    def run(**options):
        found = ingest_new(spark, source, layout, "repeated_ingest", fmt="orc", **options)
        return {r.feed: (r.n_new, r.n_total, r.n_columns) for r in found.collect()}

    deliver('{"id":"a"}', '{"id":"a"}', "junk")
    deliver('{"id":"g"}', topic="gps_data")
    assert run() == {"vehicle": (3, 3, 10), "gps": (1, 1, 6), "traffic": (0, 0, 6), "weather": (0, 0, 10),
                     "emergency": (0, 0, 8)}
    deliver('{"id":"b"}')
    assert run(max_per_trigger=1)["vehicle"] == (1, 4, 10)
    with pytest.raises(ValueError, match="refusing to change"):
        append_to_raw(spark.createDataFrame([("c", "fast")], "id string, speed string"), layout, "vehicle", "orc")
    append_to_raw(spark.createDataFrame([("c", 80)], "id string, batteryLevel int"), layout, "vehicle", "orc")
    assert run()["vehicle"] == (1, 5, 11)
    assert run()["vehicle"] == (0, 5, 11)
    rows = spark.table("repeated_ingest.vehicle").select("id", "batteryLevel").collect()
    assert sorted((r.id or "", r.batteryLevel) for r in rows if r.id != "a") == [("", None), ("b", None), ("c", 80)]
