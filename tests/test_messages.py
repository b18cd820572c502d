"""Decoding and encoding of feed messages, on hand-written payloads.

All payloads below are made up for these tests, including the malformed ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citypulse.feeds import VEHICLE_SCHEMA, feed_for_topic
from citypulse.functions.geo import with_position
from citypulse.operators.messages import decode_by_topic, decode_payloads, is_json_object, json_encode_keyed
from citypulse.operators.quality import reject_reason, with_key_fields


def decode(spark, payloads):
    df = spark.createDataFrame([(None if p is None else p.encode(),) for p in payloads], "value binary")
    return decode_payloads(df, VEHICLE_SCHEMA).collect()


def test_one_row_per_payload_and_broken_payloads_are_all_null(spark):
    # Broken payloads made up for this test: junk, cut off, an array, empty, NULL.
    broken = ["not json", '{"id":"k","speed":', '[{"id":"l"}]', "{}", "", None, '"text"']
    rows = decode(spark, broken)
    assert len(rows) == len(broken)
    assert all(all(v is None for v in r) for r in rows)


def test_location_is_kept_as_compact_json_text(spark):
    rows = decode(spark, ['{"location":[51.517188, -0.145426]}', '{"location":[51.5, -0.00005]}',
                          '{"location":{"latitude": 1.50}}'])
    assert [r.location for r in rows] == ["[51.517188,-0.145426]", "[51.5,-5.0E-5]", '{"latitude":1.5}']


def test_timestamps_zone_less_offset_and_epoch_seconds(spark):
    rows = decode(spark, ['{"timestamp":"2024-01-01T08:00:30.123456"}', '{"timestamp":"2024-01-01T08:00:30"}',
                          '{"timestamp":"2024-01-01T08:00:30+02:00"}', '{"timestamp":1704096030}',
                          '{"timestamp":"nope","speed":1.5}'])
    utc = [r.timestamp for r in rows]
    assert utc[0] == dt.datetime(2024, 1, 1, 8, 0, 30, 123456)
    assert utc[1] == dt.datetime(2024, 1, 1, 8, 0, 30)
    assert utc[2] == dt.datetime(2024, 1, 1, 6, 0, 30)
    assert utc[3] == dt.datetime(2024, 1, 1, 8, 0, 30)
    assert utc[4] is None and rows[4].speed == 1.5


def test_timestamps_with_fractions_and_other_text(spark):
    rows = decode(spark, ['{"timestamp":1704096030.5}', '{"timestamp":"2024-01-01"}',
                          '{"timestamp":"2024-01-01T08:00+02:00"}', '{"timestamp":"12:30","speed":1.5}',
                          '{"timestamp":"1704096030","speed":1.5}', '{"timestamp":true,"speed":1.5}',
                          '{"timestamp":"2024-13-01T08:00","speed":1.5}', '{"timestamp":1e300,"speed":1.5}'])
    assert rows[0].timestamp == dt.datetime(2024, 1, 1, 8, 0, 30, 500000)
    assert rows[1].timestamp == dt.datetime(2024, 1, 1)
    assert rows[2].timestamp == dt.datetime(2024, 1, 1, 6, 0)
    assert [(r.timestamp, r.speed) for r in rows[3:]] == [(None, 1.5)] * 5


def test_mistyped_fields_are_null_and_others_kept(spark):
    rows = decode(spark, ['{"speed":20}', '{"speed":"12.5","year":2024}', '{"year":2024.5,"speed":1.5}',
                          '{"id":7}', '{"id":"h","fueltype":"x","extra":1}'])
    assert rows[0].speed == 20.0
    assert rows[1].speed is None and rows[1].year == 2024
    assert rows[2].year is None and rows[2].speed == 1.5
    assert rows[3].id == "7"
    assert rows[4].id == "h" and rows[4].fuelType is None


def test_unknown_topic_is_rejected(spark):
    df = spark.createDataFrame([(b"{}",)], "value binary")
    with pytest.raises(ValueError):
        decode_by_topic(df, "bus_data")
    with pytest.raises(ValueError):
        feed_for_topic("bus_data")


def test_decode_by_topic_flattens_in_schema_order(spark):
    df = spark.createDataFrame([(b'{"id":"a","camera_id":"CAM-1"}',)], "value binary")
    out = decode_by_topic(df, "traffic_data")
    assert out.columns == ["id", "vehicle_id", "camera_id", "location", "timestamp", "snapshot"]


def test_json_object_check(spark):
    df = spark.createDataFrame([('{"a":1}',), ("[1]",), ("x",), (None,), ('{"a":',)], "v string")
    assert [r[0] for r in df.select(is_json_object(F.col("v"))).collect()] == [True, False, False, False, False]


def test_encode_then_decode_gives_the_rows_back(spark, sf_dir):
    from citypulse.functions.geo import position_struct
    from citypulse.sources.tables import read_table

    vehicle = read_table(spark, sf_dir, "vehicle")
    encoded = json_encode_keyed(vehicle, VEHICLE_SCHEMA)
    assert encoded.count() == vehicle.count()
    decoded = decode_payloads(encoded.select(F.col("value").cast("binary").alias("value")), VEHICLE_SCHEMA)
    eligible = vehicle.where(F.col("location").isNull() | position_struct(F.col("location")).isNotNull())
    back = decoded.where(F.col("location").isNull() | position_struct(F.col("location")).isNotNull())
    assert eligible.exceptAll(back).count() == 0 and back.exceptAll(eligible).count() == 0


def test_encode_writes_nulls_and_six_fraction_digits(spark):
    row = spark.createDataFrame(
        [("a", None, dt.datetime(2024, 1, 1, 8, 0, 30), "[51.5,-5.0E-5]", None, None, None, None, None, None)],
        VEHICLE_SCHEMA)
    value = json_encode_keyed(row, VEHICLE_SCHEMA).first().value
    assert '"vehicle_id":null' in value
    assert '"timestamp":"2024-01-01T08:00:30.000000"' in value
    assert '"location":[51.5,-5.0E-5]' in value


def test_text_that_closes_the_parsed_array_itself_is_refused(spark):
    # Payloads made up to look complete to a lenient parser.
    crafted = ['{"id":"a"},{}] x', '{"id":"a"} xyz', '{"id":"a"}{"id":"b"}', '{"id":"a"},{"__end":0.5}] x',
               '{"id":"a"},{"__end":null}]']
    assert all(all(v is None for v in row) for row in decode(spark, crafted))
    checked = spark.createDataFrame([(c,) for c in crafted], "v string").select(is_json_object(F.col("v")))
    assert not any(r[0] for r in checked.collect())
    places = spark.createDataFrame([("[1,2],[]] x",), ("[1,2],[0.5]] x",), ("[1,2]",)], "location string")
    assert [r.lat for r in with_position(places).collect()] == [None, None, 1.0]


def test_audits_read_messages_as_they_land(spark):
    # Made-up messages: text after the object, a time without a date, fractional epoch seconds.
    values = ['{"id":"a","timestamp":"2024-01-01T08:00:30"} xyz', '{"id":"b","timestamp":"12:30"}',
              '{"id":"c","timestamp":1704096030.5}', None]
    rows = spark.createDataFrame([("vehicle_data", None if v is None else v.encode(), k) for k, v in enumerate(values)],
                                 "topic string, value binary, offset int")
    reasons = with_key_fields(rows).withColumn("reason", reject_reason()).orderBy("offset").collect()
    assert [r.reason for r in reasons] == ["not_json_object", "bad_timestamp", None, "tombstone"]
    assert reasons[2].event_time == dt.datetime(2024, 1, 1, 8, 0, 30, 500000)
