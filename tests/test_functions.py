"""Column functions: positions, zones, UTC buckets and text rules."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.functions import (condition_label, is_real_incident, is_wellformed_base64, position_struct,
                                 utc_date, utc_hour, zone_index)


def test_position_needs_exactly_two_numbers(spark):
    # Location texts made up for this test, several deliberately malformed.
    df = spark.createDataFrame([("[1.0]",), ("[1,2,3]",), ("[1,null]",), ("junk",), (None,), ("[51.6,-0.05]",),
                                ('{"latitude":1,"longitude":2}',)], "loc string")
    got = [r[0] for r in df.select(position_struct(F.col("loc"))).collect()]
    assert got[:5] == [None] * 5
    assert (got[5].lat, got[5].lon) == (51.6, -0.05)
    assert got[6] is None


def test_zone_floors_negative_longitudes(spark):
    row = spark.range(1).select(zone_index(F.lit(51.6)), zone_index(F.lit(-0.05)), zone_index(F.lit(-0.1))).first()
    assert tuple(row) == (516, -1, -1)


def test_utc_buckets_ignore_the_session_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = spark.range(1).select(F.unix_micros(utc_hour(F.lit(ts))), utc_date(F.lit(ts))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row[0] == int(dt.datetime(2024, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert row[1] == dt.date(2024, 3, 1)


def test_condition_label(spark):
    df = spark.createDataFrame([(" rain",), ("RAIN",), ("\tSnow \n",), ("  ",), (None,), ("partly cloudy",)], "c string")
    assert [r[0] for r in df.select(condition_label(F.col("c"))).collect()] == [
        "Rain", "Rain", "Snow", None, None, "Partly cloudy"]


def test_real_incident(spark):
    df = spark.createDataFrame([("None",), (None,), ("Fire",), ("none",)], "t string")
    assert [r[0] for r in df.select(is_real_incident(F.col("t"))).collect()] == [False, False, True, True]


def test_base64_shape(spark):
    df = spark.createDataFrame([("QUJD",), ("QUI=",), ("QQ==",), ("QUJ",), ("QU*D",), ("Q===",)], "s string")
    assert [r[0] for r in df.select(is_wellformed_base64(F.col("s"))).collect()] == [
        True, True, True, False, False, False]


def test_only_whole_arrays_of_two_numbers_are_positions(spark):
    from citypulse.functions.geo import position_struct
    from pyspark.sql import functions as F

    texts = ["[1.5,2.5]", " [1, -2e1] ", "[1.5,2.5] x", '["NaN","Infinity"]', "[1,2]] x", "[1,2],[3,4]", "[1,null]", "{}", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.p and tuple(r.p) for r in rows.select("i", position_struct(F.col("t")).alias("p")).collect()}
    assert got == {0: (1.5, 2.5), 1: (1.0, -20.0)} | {i: None for i in range(2, len(texts))}


def test_only_single_objects_are_decoded(spark):
    from citypulse.operators.messages import json_decode
    from pyspark.sql import functions as F
    from pyspark.sql.types import DoubleType, StringType, StructType

    schema = StructType().add("id", StringType()).add("speed", DoubleType())
    texts = ['{"id":"a","speed":1}', '{"id":"a","speed":"NaN"}', '{"id":"a"}{"id":"b"}', '{"id":"a"} x', "{'id':'a'}",
             '{"id":"a"}] x', '{"id":"a"},{"id":"b"}', "[]", "5", "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.id, r.speed) for r in rows.select("i", json_decode(F.col("t"), schema).alias("r")).select("i", "r.*").collect()}
    assert got == {0: ("a", 1.0), 1: ("a", None)} | {i: (None, None) for i in range(2, len(texts))}
