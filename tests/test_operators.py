"""Operators on small hand-built inputs, including repeated and NULL rows."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.feeds import EMERGENCY_SCHEMA, VEHICLE_SCHEMA
from citypulse.operators import journeys, vehicles

T0 = dt.datetime(2024, 1, 1, 8, 0, tzinfo=dt.timezone.utc)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def emergency_rows(spark, rows):
    full = [(f"e{i}", "veh-1", f"i{i}", t, ts, None, s, None) for i, (t, ts, s) in enumerate(rows)]
    return spark.createDataFrame(full, EMERGENCY_SCHEMA)


def test_trip_until_arrival_keeps_steps_before_first_arrival(spark):
    # Deltas from the origin: short, past on latitude only, past on both axes, short again.
    o_lat, o_lon = journeys.ORIGIN_E6
    d_lat, d_lon = journeys.DESTINATION_E6
    pos = [(d_lat - 10, d_lon + 10), (d_lat + 5, d_lon + 10), (d_lat + 5, d_lon - 5), (d_lat - 10, d_lon + 10)]
    rows, prev = [], (o_lat, o_lon)
    for step, (lat, lon) in enumerate(pos, start=1):
        rows.append(("veh-1", T0, step, 30, lat - prev[0], lon - prev[1]))
        prev = (lat, lon)
    steps = spark.createDataFrame(rows, "vehicle_id string, departure timestamp, step int, interval_s int, "
                                        "dlat_e6 int, dlon_e6 int")
    kept = journeys.trip_until_arrival(journeys.rebuild_steps(steps))
    assert sorted(r.step for r in kept.collect()) == [1, 2]


def test_event_time_and_position_start_one_step_in(spark):
    steps = spark.createDataFrame([("veh-1", T0, 2, 45, 5, -5), ("veh-1", T0, 1, 30, 10, -10)],
                                  "vehicle_id string, departure timestamp, step int, interval_s int, "
                                  "dlat_e6 int, dlon_e6 int")
    got = {r.step: r for r in journeys.rebuild_steps(steps).collect()}
    assert got[1].event_time == at(0.5).replace(tzinfo=None) and got[2].event_time == at(1.25).replace(tzinfo=None)
    assert got[2].lat_e6 == journeys.ORIGIN_E6[0] + 15 and got[2].lon_e6 == journeys.ORIGIN_E6[1] - 15


def test_sessions_split_on_gaps_longer_than_ten_minutes(spark):
    times = [0, 5, 15, 40, 50, 50]  # 10 minutes exactly stays; 25 minutes splits; a repeated row
    rows = [(f"v{i}" if i < 5 else "v4", "veh-1", at(m), None, 10.0, None, None, None, None, None)
            for i, m in enumerate(times)]
    out = vehicles.vehicle_sessions(spark.createDataFrame(rows, VEHICLE_SCHEMA)).orderBy("session_start").collect()
    assert [r.n_readings for r in out] == [3, 3]


def test_salted_attach_equals_plain_join_and_spreads_a_hot_key(spark):
    from citypulse.operators.skew import SALT, attach_per_key

    rows = spark.range(0, 2000).select(
        F.when(F.col("id") < 1500, F.lit("hot")).when(F.col("id") < 1990, (F.col("id") % 7).cast("string"))
        .alias("k"), F.col("id").alias("v"))  # ten rows have a NULL key
    per_key = spark.createDataFrame([("hot", 1.0), ("1", 2.0), ("2", 3.0)], "k string, stat double")
    for how in ["inner", "left"]:
        got = attach_per_key(rows, per_key, ["k"], how)
        want = rows.join(per_key, ["k"], how)
        assert got.count() == want.count()
        assert got.select(*want.columns).exceptAll(want).count() == 0
    salts = (rows.where(F.col("k") == "hot")
             .select(F.pmod(F.xxhash64("k", "v"), F.lit(32)).alias(SALT)).distinct().count())
    assert salts == 32


def test_zone_marts_accept_already_parsed_positions(spark, sf_dir):
    from citypulse.functions.geo import with_position
    from citypulse.operators import zones
    from citypulse.sources.tables import read_table

    vehicle = read_table(spark, sf_dir, "vehicle")
    parsed = with_position(vehicle).drop("location")
    a, b = zones.avg_speed_by_zone(vehicle), zones.avg_speed_by_zone(parsed)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
