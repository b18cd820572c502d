"""Journey fan-out, replay and publishing, checked against plain-Python recomputation and laws."""

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

import reference_decoder as ref
from citypulse.feeds import FEED_ORDER, FEEDS
from citypulse.operators import journeys
from citypulse.operators.messages import decode_payloads
from citypulse.plans import streams
from citypulse.sources.tables import read_table


def python_steps(spark, folder):
    by_vehicle = defaultdict(list)
    for r in read_table(spark, folder, "journey_steps").collect():
        by_vehicle[r.vehicle_id].append(r)
    out = []
    for vid, rows in by_vehicle.items():
        secs = lat = lon = 0
        for r in sorted(rows, key=lambda x: x.step):
            secs += r.interval_s
            lat += r.dlat_e6
            lon += r.dlon_e6
            out.append((r, r.departure + dt.timedelta(seconds=secs), journeys.ORIGIN_E6[0] + lat,
                        journeys.ORIGIN_E6[1] + lon))
    return out


def test_fan_out_matches_python(spark, sf_dir):
    want = Counter()
    for r, t, lat_e6, lon_e6 in python_steps(spark, sf_dir):
        loc = "[" + ref.java_double(lat_e6 / 1e6) + "," + ref.java_double(lon_e6 / 1e6) + "]"
        for topic, location, speed in [("vehicle_data", loc, r.speed), ("gps_data", None, r.gps_speed),
                                       ("traffic_data", loc, None), ("weather_data", loc, None),
                                       ("emergency_data", loc, None)]:
            want[(topic, r.vehicle_id, r.step, t.replace(tzinfo=None), location, speed)] += 1
    got = Counter(tuple(r) for r in streams.feed_fan_out(spark, sf_dir).collect())
    assert got == want


def test_replay_publishes_kept_steps_once_per_topic(spark, sf_dir):
    d_lat, d_lon = journeys.DESTINATION_E6
    first_arrival = {}
    rows = python_steps(spark, sf_dir)
    for r, _, lat_e6, lon_e6 in rows:
        if lat_e6 >= d_lat and lon_e6 <= d_lon:
            first_arrival[r.vehicle_id] = min(first_arrival.get(r.vehicle_id, r.step), r.step)
    kept = [(r.vehicle_id, t) for r, t, _, _ in rows if r.step < first_arrival.get(r.vehicle_id, float("inf"))]
    got = {r.topic: r for r in streams.replay_journeys_to_topics(spark, sf_dir).collect()}
    assert sorted(got) == sorted(FEEDS[t].topic for t in FEED_ORDER)
    for r in got.values():
        assert r.n_messages == len(kept)
        assert r.n_vehicles == len({v for v, _ in kept})
        assert r.first_event_time == min(t for _, t in kept).replace(tzinfo=None)
        assert r.last_event_time == max(t for _, t in kept).replace(tzinfo=None)


def test_publish_laws(spark, sf_dir):
    out = streams.publish_to_topics(spark, sf_dir)
    rows = out.collect()
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == len(rows)
    key_partition = {}
    for r in rows:
        if r.key is not None:
            assert key_partition.setdefault((r.topic, r.key), r.partition) == r.partition
    for table in FEED_ORDER:
        feed = FEEDS[table]
        src = read_table(spark, sf_dir, table)
        mine = out.where(F.col("topic") == feed.topic)
        assert mine.count() == src.count()
        decoded = decode_payloads(mine.select(F.col("value").cast("binary").alias("value")), feed.schema)
        assert decoded.exceptAll(src).count() == 0 and src.exceptAll(decoded).count() == 0
